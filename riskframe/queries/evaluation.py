"""Evaluation queries for the runs' stored validation scores and the served model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.functions import sqltext
from riskframe.models.learners import ROUNDS_SCHEMA, compute_round_metrics
from riskframe.models.raw_trees import RawTreeModels
from riskframe.models.served import DEFAULT_MODEL
from riskframe.operators import bootstrap, histograms, ranking, thresholds
from riskframe.operators.splits import train_and_validation
from riskframe.plans.evaluation import RUN_KEY, evaluate_served, write_report
from riskframe.plans.monitoring import monitor_decay
from riskframe.schema import AMOUNT_COLUMN, LABEL_COLUMN, TIME_COLUMN
from riskframe.settings import EvaluationSettings, Settings
from riskframe.sources.deliveries import Delivery
from riskframe.sources.storage import (
    checkpoint,
    create_local_dataframe,
    new_scratch_path,
)
from riskframe.sources.tables import read_labelled_payments, read_registry, read_table

_SERVED_REPORT_TYPES = {
    "model_version": "int",
    **dict.fromkeys(("n_train", "n_val"), "bigint"),
    **dict.fromkeys(
        ("fraud_rate", "roc_auc", "average_precision", "f1", "brier"), "double"
    ),
    **dict.fromkeys(
        ("best_threshold", "best_f1", "cost_threshold", "expected_cost"), "double"
    ),
    **dict.fromkeys(("recall_top_1", "recall_top_5"), "double"),
}


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def _read_scores_with_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    payments = read_table(spark, data_dir, "train_transaction")
    joined = ranking.with_payment_columns(
        _read_scores(spark, data_dir), payments, columns
    )
    return checkpoint(joined.select(*RUN_KEY, "label", "score", *columns))


def rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact AUC and average precision."""
    return ranking.rank_metrics(_read_scores(spark, data_dir), RUN_KEY)


def approx_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC and average precision from a bounded-size summary."""
    return ranking.approx_rank_metrics(_read_scores(spark, data_dir), RUN_KEY)


def threshold_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each run's confusion matrix, precision, recall, F1, F2 and Brier score."""
    return thresholds.threshold_metrics(
        _read_scores(spark, data_dir), threshold, by=RUN_KEY
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics and expected cost at 100 thresholds, flagging the best F1 and the lowest cost."""
    return thresholds.threshold_sweep(_read_scores(spark, data_dir), by=RUN_KEY)


def recall_at_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's fraud recall in the top 1% and 5% of payments by score."""
    return ranking.recall_at_top(_read_scores(spark, data_dir), by=RUN_KEY)


def bootstrap_interval(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's average precision and AUC."""
    return bootstrap.bootstrap_interval(
        ranking.counts_by_score(_read_scores(spark, data_dir), RUN_KEY),
        resamples,
        seed,
        RUN_KEY,
    )


def segment_metrics(
    spark: SparkSession, data_dir: str, min_rows: int = 50
) -> DataFrame:
    """Compute each run's ranking metrics by product and by card network, with the worst segment ranked first."""
    columns = EvaluationSettings().segment_columns
    return ranking.segment_metrics(
        _read_scores_with_columns(spark, data_dir, columns), columns, min_rows, RUN_KEY
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant intermediate points."""
    return ranking.roc_curve(
        ranking.counts_by_score(
            _read_scores(spark, data_dir), RUN_KEY, look_ahead=True
        ),
        RUN_KEY,
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision-recall curve."""
    return ranking.precision_recall_curve(
        ranking.counts_by_score(_read_scores(spark, data_dir), RUN_KEY), RUN_KEY
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed fraud rate in ten score bins."""
    return thresholds.calibration(_read_scores(spark, data_dir), by=RUN_KEY)


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and hour-of-day histograms of each run's correct and incorrect predictions."""
    return histograms.error_profile(
        _read_scores_with_columns(spark, data_dir, [AMOUNT_COLUMN, TIME_COLUMN]),
        by=RUN_KEY,
    )


def evaluation_report(
    spark: SparkSession, data_dir: str, resamples: int = 1000, output: str | None = None
) -> DataFrame:
    """Write each run's report, including curves and segment metrics, and return the summary metrics.

    The stored report also has a confidence interval for average precision, based on ``resamples`` bootstrap samples.
    """
    settings = EvaluationSettings(resamples=resamples)
    scores_with_segments = _read_scores_with_columns(
        spark, data_dir, settings.segment_columns
    )
    report = write_report(
        _read_scores(spark, data_dir),
        output or new_scratch_path(spark, "reports"),
        settings,
        scores_with_segments,
    )
    return report.drop("ap_ci_lower", "ap_ci_upper")


def evaluate_served_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Evaluate the served model on the validation fold, write the full report, and return the summary metrics."""
    models = RawTreeModels.served(*read_registry(spark, data_dir), settings.model_name)
    model = models.available(settings.model_name)
    if model is None:
        return create_local_dataframe(spark, [], sqltext.ddl(_SERVED_REPORT_TYPES))
    payments = read_labelled_payments(spark, data_dir)
    report = evaluate_served(
        payments, models, model, output or new_scratch_path(spark, "reports"), settings
    )
    return report.select(
        *(name for name in _SERVED_REPORT_TYPES if name in report.columns)
    )


def monitor_model_decay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute weekly metrics for the served models and their challengers on newly delivered labelled payments."""
    delivery = Delivery.from_table(read_table(spark, data_dir, "raw_lines"))
    runs = read_table(spark, data_dir, "runs")
    versions, trees = read_registry(spark, data_dir)
    load_models = partial(RawTreeModels.load, trees=trees)
    return monitor_decay(
        delivery,
        versions,
        load_models,
        runs,
        output or new_scratch_path(spark, "decay"),
    )


def boosting_round_metrics(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute the served model's AUC and average precision on both folds after each boosting round."""
    models = RawTreeModels.served(*read_registry(spark, data_dir), model_name)
    model = models.available(model_name)
    if model is None:
        return create_local_dataframe(spark, [], ROUNDS_SCHEMA)
    folds = (
        read_labelled_payments(spark, data_dir).transform(train_and_validation).joined()
    )
    model_inputs = models.with_inputs(folds).withColumnRenamed(LABEL_COLUMN, "label")
    return create_local_dataframe(
        spark,
        compute_round_metrics(model.ensemble, model_inputs, col("inputs")),
        ROUNDS_SCHEMA,
    )
