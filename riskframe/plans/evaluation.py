"""Evaluation reports: one JSON summary per run, stored with the data tables for its charts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from riskframe.models.artifact import RiskModel
from riskframe.models.raw_trees import RawTreeModels
from riskframe.models.served import ServedModel
from riskframe.operators import ranking, thresholds
from riskframe.operators.bootstrap import bootstrap_interval
from riskframe.operators.histograms import error_profile
from riskframe.operators.joins import merge_aggregates
from riskframe.operators.splits import fold_conditions
from riskframe.schema import (
    AMOUNT_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
    TRAIN,
    VALIDATION,
)
from riskframe.session import run_concurrently, map_concurrently
from riskframe.settings import EvaluationSettings, Settings
from riskframe.sources.results import read_partitions, write_partitions
from riskframe.sources.storage import checkpoint, exists, create_local_dataframe
from riskframe.sources.tables import Payments

RUN_KEY = ["run_id"]
SUMMARY_TABLE = "report"


def write_report(
    scored: DataFrame,
    folder: str,
    settings: EvaluationSettings = EvaluationSettings(),
    segmented: DataFrame | None = None,
    extra_tables: Mapping[str, Callable[[], DataFrame]] | None = None,
    facts: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write a report for each ``run_id`` in ``scored`` and return the summaries read back from storage.

    ``segmented`` supplies the scores with segment columns if ``scored`` lacks them. ``facts`` are added to the
    summary as literal columns, and ``settings.resamples=0`` skips the bootstrap interval. A new report replaces
    the run's previous one: the summary is written last and records the ``report_id`` of the current tables.
    """
    spark = scored.sparkSession
    score_counts, sweep, top_recalls = _compute_curves(scored, settings)
    tables = {
        "threshold_curve": lambda: sweep.drop("expected_cost", "is_cheapest"),
        "cost_curve": lambda: sweep.drop("f1", "is_best_f1"),
        "roc_curve": lambda: ranking.roc_curve(score_counts, RUN_KEY),
        "precision_recall_curve": lambda: ranking.precision_recall_curve(
            score_counts, RUN_KEY
        ),
        "calibration": lambda: thresholds.calibration(
            scored, settings.calibration_bins, RUN_KEY
        ),
        **(extra_tables or {}),
    }
    segmented = scored if segmented is None else segmented
    if segments := [
        name for name in settings.segment_columns if name in segmented.columns
    ]:
        tables["segments"] = lambda: ranking.segment_metrics(
            segmented, segments, settings.min_segment_rows, RUN_KEY
        )

    report_id = uuid.uuid4().hex
    # Replace each run's partition even if it has no new rows, since a previous report may have left some.
    replace_run_ids = (
        {row.run_id for row in sweep.select(*RUN_KEY).distinct().collect()}
        if exists(spark, folder)
        else ()
    )

    def write_table(name: str) -> None:
        df = tables[name]().withColumn("report_id", lit(report_id))
        write_partitions(df, f"{folder}/{name}", "run_id", also=replace_run_ids)

    summary, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            _build_summary(scored, score_counts, sweep, top_recalls, settings)
        ),
        lambda: map_concurrently(spark, write_table, tables),
    )
    constants = {**(facts or {}), "report_id": report_id}
    summary = summary.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    write_partitions(summary, f"{folder}/{SUMMARY_TABLE}", "run_id", "json")
    stored_summary = read_partitions(
        spark, f"{folder}/{SUMMARY_TABLE}", "run_id", summary.schema, "json"
    )
    return stored_summary.where(col("report_id") == report_id).drop("report_id")


def report_summaries(
    scored: DataFrame, settings: EvaluationSettings = EvaluationSettings()
) -> DataFrame:
    """Compute the ``write_report`` summaries without writing them."""
    return _build_summary(scored, *_compute_curves(scored, settings), settings)


def _compute_curves(scored: DataFrame, settings: EvaluationSettings) -> list[DataFrame]:
    return run_concurrently(
        scored.sparkSession,
        lambda: checkpoint(ranking.counts_by_score(scored, RUN_KEY, look_ahead=True)),
        lambda: checkpoint(thresholds.threshold_sweep(scored, settings, RUN_KEY)),
        lambda: ranking.recall_at_top(scored, settings.top_percents, RUN_KEY),
    )


def _build_summary(
    scored: DataFrame,
    score_counts: DataFrame,
    sweep: DataFrame,
    top_recalls: DataFrame,
    settings: EvaluationSettings,
) -> DataFrame:
    auc_metrics = ranking.curve_areas(score_counts, RUN_KEY).selectExpr(
        *RUN_KEY,
        "n_rows AS n_val",
        "positives / n_rows AS fraud_rate",
        "roc_auc",
        "average_precision",
    )
    recall_exprs = [
        expr(f"max(IF(top_percent = {percent}, recall, NULL)) AS recall_top_{percent}")
        for percent in settings.top_percents
    ]
    aggregates = [
        auc_metrics,
        thresholds.threshold_metrics(
            scored, settings.threshold, settings.beta, RUN_KEY
        ).drop("tp", "fp", "fn", "tn"),
        thresholds.best_thresholds(sweep, RUN_KEY),
        top_recalls.groupBy(*RUN_KEY).agg(*recall_exprs),
    ]
    if settings.resamples:
        intervals = bootstrap_interval(
            score_counts, settings.resamples, settings.seed, RUN_KEY
        )
        bounds = ("ci_lower AS ap_ci_lower", "ci_upper AS ap_ci_upper")
        aggregates.append(
            intervals.where("metric = 'average_precision'").selectExpr(
                *RUN_KEY, *bounds
            )
        )
    return merge_aggregates(aggregates, RUN_KEY)


def read_report_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report table, such as ``roc_curve`` or ``segments``, filtered to each run's current report."""
    summaries = read_partitions(
        spark,
        f"{folder}/{SUMMARY_TABLE}",
        "run_id",
        "report_id string, run_id string",
        "json",
    )
    table = read_partitions(spark, f"{folder}/{name}", "run_id")
    return table.join(summaries, ["run_id", "report_id"], "left_semi").drop("report_id")


def ranked_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank features by ``importance``; ``place`` 1 is the most important."""
    df = create_local_dataframe(
        spark, importances.items(), "feature string, importance double"
    )
    return df.select(
        row_number().over(Window.orderBy(desc("importance"), "feature")).alias("place"),
        "*",
    )


def evaluate_served(
    payments: Payments,
    models: RawTreeModels,
    model: ServedModel,
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the validation fold, score it with a registered model version, and write the full report."""

    def score_fold(fold: Payments, keep: list[str]) -> DataFrame:
        probability = model.ensemble.probability("inputs").alias("probability")
        return models.with_inputs(fold.joined()).select(*keep, probability)

    facts = {"model_name": model.name, "model_version": model.version}
    run_id = f"{model.name}-{model.version}"
    return _evaluate(
        payments,
        score_fold,
        model.ensemble.split_counts(),
        run_id,
        facts,
        folder,
        settings,
    )


def evaluate_artifact(
    payments: Payments,
    model: RiskModel,
    run_id: str,
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild the validation fold, score it with a saved artifact's own feature state, and write the report."""
    return _evaluate(
        payments,
        model.score,
        model.ensemble.split_counts(),
        run_id,
        {},
        folder,
        settings,
    )


def _evaluate(
    payments: Payments,
    score_fn: Callable[[Payments, list[str]], DataFrame],
    importances: Mapping[str, float],
    run_id: str,
    facts: Mapping[str, object],
    folder: str,
    settings: Settings,
) -> DataFrame:
    spark = payments.spark
    fold_filters = fold_conditions(payments.transactions, settings.split)
    report_columns = {
        KEY_COLUMN,
        LABEL_COLUMN,
        AMOUNT_COLUMN,
        TIME_COLUMN,
        *settings.evaluation.segment_columns,
    }
    passthrough_columns = [
        name for name in payments.joined().columns if name in report_columns
    ]
    scores = score_fn(
        payments.where(fold_filters[VALIDATION]), passthrough_columns
    ).select(
        lit(run_id).alias("run_id"),
        *passthrough_columns,
        col("probability").alias("score"),
    )
    scored, n_train = run_concurrently(
        spark,
        lambda: checkpoint(scores.withColumnRenamed(LABEL_COLUMN, "label")),
        payments.transactions.where(fold_filters[TRAIN]).count,
    )
    extra_tables = {
        "feature_importance": lambda: ranked_importances(spark, importances).withColumn(
            "run_id", lit(run_id)
        ),
        "errors": lambda: error_profile(
            scored, threshold=settings.evaluation.threshold, by=RUN_KEY
        ),
    }
    facts = {
        **facts,
        "n_train": lit(n_train).cast("bigint"),
        "n_features": len(importances),
    }
    return write_report(
        scored, folder, settings.evaluation, extra_tables=extra_tables, facts=facts
    )
