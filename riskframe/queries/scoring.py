"""Queries that score and explain new payments and logged requests using models from the registry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.functions.payments import count_non_null
from riskframe.models.raw_trees import RawTreeModels
from riskframe.models.served import DEFAULT_MODEL
from riskframe.operators.thresholds import DECISION_COLUMNS
from riskframe.plans import scoring, submission
from riskframe.plans.calls import (
    CALLS_SCHEMA,
    EXPLANATION_TYPES,
    answer_calls,
    audit_records,
    compare_models,
    look_up,
)
from riskframe.schema import AMOUNT_COLUMN, KEY_COLUMN, TIME_COLUMN
from riskframe.session import run_concurrently
from riskframe.sources.deliveries import Delivery
from riskframe.sources.keyed import KeyedStore
from riskframe.sources.results import write_result
from riskframe.sources.storage import new_scratch_path
from riskframe.sources.tables import (
    Payments,
    new_payments,
    read_registry,
    read_table,
    table_path,
)
from riskframe.streaming.feed import FedStore
from riskframe.streaming.io import read_stream
from riskframe.streaming.replay import replay_with_delivery, replay_with_model_switch
from riskframe.streaming.service import ScoringService


def _load_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_payments(spark, data_dir).joined()


def _load_served_models(
    spark: SparkSession, data_dir: str, *names: str
) -> RawTreeModels:
    return RawTreeModels.served(*read_registry(spark, data_dir), *names)


def _create_service(spark: SparkSession, data_dir: str, folder: str) -> ScoringService:
    versions, trees = read_registry(spark, data_dir)
    return ScoringService(
        _store(spark, folder),
        versions,
        partial(RawTreeModels.load, trees=trees),
        folder,
    )


def _store(spark: SparkSession, folder: str) -> KeyedStore:
    return KeyedStore(spark, f"{folder}/payments")


def _create_populated_service(
    spark: SparkSession, data_dir: str, output: str | None
) -> ScoringService:
    folder = output or new_scratch_path(spark, "service")
    populate_store = partial(
        _store(spark, folder).add, _load_raw_payments(spark, data_dir)
    )
    return run_concurrently(
        spark, partial(_create_service, spark, data_dir, folder), populate_store
    )[0]


def _replay_request_log(
    spark: SparkSession, data_dir: str, output: str | None
) -> ScoringService:
    service = _create_populated_service(spark, data_dir, output)
    service.start(
        read_stream(spark, table_path(data_dir, "score_requests"), CALLS_SCHEMA)
    ).awaitTermination()
    return service


def score_and_decide(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Return each new payment's fraud probability and decision from one served model, or no rows if it is unavailable."""
    models = _load_served_models(spark, data_dir, model_name)
    payments = _load_raw_payments(spark, data_dir).where(
        lit(models.available(model_name) is not None)
    )
    return scoring.score_payments(payments, models).select(
        KEY_COLUMN, "model_version", *DECISION_COLUMNS
    )


def score_across_models(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ()
) -> DataFrame:
    """Score new payments with the named served models (default: all). Models that fail to load produce error rows."""
    return scoring.score_payments(
        _load_raw_payments(spark, data_dir),
        _load_served_models(spark, data_dir, *names),
    )


def compare_chosen_models(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("forest", "leafwise", "legacy", "nightly"),
) -> DataFrame:
    """Compare the named models on each logged request's payment, reporting an error for any model that cannot score.

    If ``names`` is empty, all served models are compared.
    """
    requests = read_table(spark, data_dir, "score_requests")
    return compare_models(
        requests,
        new_payments(spark, data_dir),
        _load_served_models(spark, data_dir, *names),
        names,
    )


def write_submission(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score the delivered payments listed in the sample submission and write their probabilities as CSV."""
    delivery = Delivery.from_table(read_table(spark, data_dir, "raw_lines"))
    models = _load_served_models(spark, data_dir, model_name)
    return submission.write_submission(
        delivery, models, model_name, output or new_scratch_path(spark, "submission")
    )


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up payment details for each logged request, flagging unknown transaction IDs."""
    transactions = read_table(spark, data_dir, "test_transaction")
    identity = read_table(spark, data_dir, "test_identity")
    # Count non-null values on each side before the join so that only a few columns are shuffled.
    transactions = transactions.select(
        KEY_COLUMN,
        AMOUNT_COLUMN,
        "ProductCD",
        count_non_null(transactions.columns).alias("own"),
    )
    identity = identity.select(
        KEY_COLUMN, "DeviceInfo", (count_non_null(identity.columns) - 1).alias("joined")
    )
    payments = Payments(transactions, identity, drop_repeats=True)
    requests = read_table(spark, data_dir, "score_requests").select(
        "call_id", KEY_COLUMN
    )
    enriched_requests = look_up(requests, payments.rows_among)
    return enriched_requests.selectExpr(
        "call_id",
        KEY_COLUMN,
        "is_found",
        AMOUNT_COLUMN,
        "ProductCD",
        "DeviceInfo",
        "own + coalesce(joined, 0) AS n_filled",
    )


def transaction_page(
    spark: SparkSession, data_dir: str, offset: int = 400, limit: int = 200
) -> DataFrame:
    """Return one page of labelled payments ordered by ID, with the total row count."""
    return scoring.transaction_page(
        read_table(spark, data_dir, "train_transaction"), offset, limit
    )


def what_if_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline and what-if probabilities, or an error status, for each request with overrides."""
    requests = read_table(spark, data_dir, "score_requests").where(
        "overrides IS NOT NULL"
    )
    responses = answer_calls(
        requests,
        new_payments(spark, data_dir),
        _load_served_models(spark, data_dir),
        with_base=True,
    )
    return responses.select(
        "call_id", "status", "n_overrides", "base_probability", "probability"
    )


def explain_calls(
    spark: SparkSession, data_dir: str, top: int = 20, output: str | None = None
) -> DataFrame:
    """Return the decision, applied overrides and top feature contributions for each logged request.

    Responses are written to ``output``, along with one JSON audit record per scored request.
    """
    output = output or new_scratch_path(spark, "explained-calls")
    requests = read_table(spark, data_dir, "score_requests")
    responses = answer_calls(
        requests,
        new_payments(spark, data_dir),
        _load_served_models(spark, data_dir),
        explain_top=top,
    )
    responses = write_result(responses, f"{output}/answers")
    write_result(audit_records(responses), f"{output}/audit", "json")
    result_columns = (
        "served_model",
        *DECISION_COLUMNS,
        "overrides_applied",
        *EXPLANATION_TYPES,
    )
    return responses.select("call_id", "status", *result_columns)


def explain_predictions(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, top: int = 20
) -> DataFrame:
    """Return the features with the largest exact Shapley contributions to each new payment's score."""
    models = _load_served_models(spark, data_dir, model_name)
    return scoring.explain_payments(
        _load_raw_payments(spark, data_dir), models, model_name, top
    )


def global_attribution(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Rank the served model's features by mean absolute Shapley value over all new payments."""
    return scoring.global_attribution(
        _load_raw_payments(spark, data_dir),
        _load_served_models(spark, data_dir, model_name),
        model_name,
    )


def serve_request_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream logged requests through the scoring service and return its responses."""
    return (
        _replay_request_log(spark, data_dir, output)
        .answers.read()
        .drop("received_at", "risk_level", *EXPLANATION_TYPES)
    )


def scoring_audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream logged requests through the scoring service and return its JSON audit records."""
    return _replay_request_log(spark, data_dir, output).audit.read()


def serve_growing_store(
    spark: SparkSession,
    data_dir: str,
    stop_at: str = "2025-03-16T00:00:00+00:00",
    stored_before: int = 23_587_200,
    output: str | None = None,
) -> DataFrame:
    """Stream logged requests, stopping the service partway to add the remaining payments to the store.

    Until ``stop_at``, only payments earlier than ``stored_before`` are stored; requests for others return ``not_found``.
    """
    folder = output or new_scratch_path(spark, "service")
    payments = new_payments(spark, data_dir)
    is_before_cutoff = (col(TIME_COLUMN) < stored_before).eqNullSafe(True)
    _store(spark, folder).add(payments.where(is_before_cutoff))
    requests = read_table(spark, data_dir, "score_requests")
    remaining_payments = payments.where(~is_before_cutoff)
    service_factory = partial(_create_service, spark, data_dir, folder)
    responses = replay_with_delivery(
        service_factory, requests, datetime.fromisoformat(stop_at), remaining_payments
    )
    return responses.select(
        "call_id",
        "wave",
        KEY_COLUMN,
        "status",
        "probability",
        "is_fraud",
        "served_model",
    )


def feed_payment_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream new payments and their identity rows into the scoring store and return a summary of each stored payment."""
    store = FedStore(spark, output or new_scratch_path(spark, "store"))
    store.feed(
        table_path(data_dir, "test_transaction"), table_path(data_dir, "test_identity")
    )
    payments = store.rows()
    return payments.select(
        KEY_COLUMN,
        TIME_COLUMN,
        AMOUNT_COLUMN,
        "DeviceInfo",
        count_non_null(payments.columns).alias("n_filled"),
    )


def stream_model_switch(
    spark: SparkSession,
    data_dir: str,
    switch_at: str = "2025-03-16T00:00:00+00:00",
    output: str | None = None,
) -> DataFrame:
    """Stream logged requests, switching the default model to its challenger at ``switch_at``."""
    requests = read_table(spark, data_dir, "score_requests")
    responses = replay_with_model_switch(
        _create_populated_service(spark, data_dir, output),
        requests,
        datetime.fromisoformat(switch_at),
    )
    return responses.select(
        "call_id", "wave", "status", "probability", "is_fraud", "served_model"
    )
