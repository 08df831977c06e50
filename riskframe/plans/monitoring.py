"""Monitor weekly performance decay of served and challenger models on newly delivered labelled payments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, floor, lit, size

from riskframe.models.served import ServedModels
from riskframe.operators.experiments import flatten_runs
from riskframe.operators.joins import join_identity, merge_aggregates
from riskframe.operators.promotion import CHALLENGER, served_versions
from riskframe.operators.ranking import rank_metrics
from riskframe.operators.thresholds import threshold_metrics
from riskframe.operators.validation import broken_rules
from riskframe.schema import (
    IDENTITY_COLUMNS,
    LABEL_COLUMN,
    TIME_COLUMN,
    TRANSACTION_COLUMNS,
)
from riskframe.settings import EvaluationSettings
from riskframe.sources.deliveries import Delivery, get_latest_lines, parse_typed_rows
from riskframe.sources.publishing import Export, publish
from riskframe.sources.storage import checkpoint

WEEK_SECONDS = 7 * 24 * 3600
VERSION_KEY = ["model_name", "model_version"]
REPORT, QUARANTINE = "weekly_report", "quarantine"


def monitor_decay(
    delivery: Delivery,
    versions: DataFrame,
    load_models: Callable[[DataFrame], ServedModels],
    runs: DataFrame,
    folder: str,
    settings: EvaluationSettings = EvaluationSettings(),
) -> DataFrame:
    """Evaluate the monitored versions on a delivery and publish the ``weekly_report`` and ``quarantine`` tables.

    Payments are deduplicated to their latest valid line, so a corrected label replaces the original. Invalid lines
    are quarantined with their rule violations. ``load_models`` loads models from rows of ``versions``; nothing is
    refitted. A rerun supersedes the previous report. Returns the report read back from storage.
    """
    header = delivery.header("train_transaction")
    identity_header = delivery.header("train_identity")
    lines = delivery.of_dataset("train_transaction").records.withColumn(
        "broken_rules", broken_rules(header)["rule"]
    )
    is_valid = size("broken_rules") == 0
    payments = parse_typed_rows(
        get_latest_lines(lines.where(is_valid), header), header, TRANSACTION_COLUMNS
    )
    identity_lines = get_latest_lines(
        delivery.of_dataset("train_identity").records, identity_header
    )
    raw_df = join_identity(
        payments, parse_typed_rows(identity_lines, identity_header, IDENTITY_COLUMNS)
    )

    monitored = checkpoint(get_monitored_versions(versions, runs))
    weekly_metrics = compute_weekly_metrics(
        raw_df, load_models(monitored), settings
    ).join(monitored, VERSION_KEY)
    report = weekly_metrics.selectExpr(
        *VERSION_KEY,
        *(
            "week",
            "is_served",
            "n_rows",
            "positives",
            "roc_auc",
            "average_precision",
            "precision",
            "recall",
        ),
        "expected_cost",
        "average_precision - logged_ap AS ap_change",
    )
    tables = {REPORT: Export(report), QUARANTINE: Export(lines.where(~is_valid))}
    return publish(report.sparkSession, folder, tables).read(REPORT)


def get_monitored_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return served and challenger versions, with ``is_served`` and the ``logged_ap`` of their training runs."""
    served = served_versions(versions).select("model_id", lit(True).alias("is_served"))
    flagged_versions = versions.join(served, "model_id", "left").fillna(
        False, "is_served"
    )
    monitored = flagged_versions.where(
        col("is_served") | array_contains("aliases", CHALLENGER)
    )
    return monitored.join(
        flatten_runs(runs).selectExpr("run_id", "average_precision AS logged_ap"),
        "run_id",
        "left",
    )


def compute_weekly_metrics(
    raw_df: DataFrame,
    models: ServedModels,
    settings: EvaluationSettings = EvaluationSettings(),
) -> DataFrame:
    """Compute ranking and classification metrics per model and week from raw labelled rows.

    All models score in one pass, and each is evaluated at its own threshold. Rows without a timestamp and models
    that cannot score are excluded.
    """
    with_week = raw_df.withColumn(
        "week", floor(col(TIME_COLUMN) / WEEK_SECONDS).cast("int")
    )
    # Filter after the checkpoint so Catalyst does not parse and score every row twice.
    scores = checkpoint(
        models.score_all(with_week, keep=["week", LABEL_COLUMN])
    ).dropna(subset=["week", "probability"])
    scored = scores.selectExpr(
        "model_index",
        "week",
        f"{LABEL_COLUMN} AS label",
        "rint(probability * 1e12) / 1e12 AS score",
    )
    group_keys = ["model_index", "week"]
    classification_metrics = threshold_metrics(
        scored, models.fact("threshold", "double"), by=group_keys
    )
    cost = (
        col("fp") * settings.false_alarm_cost + col("fn") * settings.miss_cost
    ) / col("n_rows")
    model_columns = {
        "model_name": models.fact("name", "string"),
        "model_version": models.fact("version", "int"),
    }
    metrics = merge_aggregates(
        [rank_metrics(scored, group_keys), classification_metrics], group_keys
    )
    return metrics.withColumns(model_columns | {"expected_cost": cost}).drop(
        "model_index"
    )
