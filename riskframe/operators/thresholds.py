"""Threshold-based classification metrics and fraud decisions.

A row is flagged when ``score >= threshold``. Every operator here makes one pass over the scores and shuffles
only a few counters per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    when,
)

from riskframe.functions import sqltext
from riskframe.functions.statistics import f_score, ratio_or_zero
from riskframe.operators.ordering import with_range_index
from riskframe.operators.ranking import class_counts
from riskframe.settings import EvaluationSettings

DEFAULT_THRESHOLD = 0.5
GRID_START, GRID_END = 0.01, 0.99

# Exclusive upper bound on the distance to the threshold for each level. Decisions closer to the threshold are riskier.
RISK_LEVELS = {"critical": 0.15, "high": 0.30, "medium": 0.45}
DECISION_COLUMNS = ("probability", "threshold", "is_fraud", "confidence", "risk_level")


def _classification_metrics() -> list[Column]:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return [
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        f_score(tp, fp, fn).alias("f1"),
    ]


def threshold_metrics(
    scored_df: DataFrame,
    threshold: Column | float = DEFAULT_THRESHOLD,
    beta: float = 2.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1, F-beta (``f2`` by default) and the Brier score."""
    is_flagged = col("score") >= threshold
    is_fraud = col("label") == 1
    counts = scored_df.groupBy(*by).agg(
        count_if(is_flagged & is_fraud).alias("tp"),
        count_if(is_flagged & ~is_fraud).alias("fp"),
        count_if(~is_flagged & is_fraud).alias("fn"),
        count_if(~is_flagged & ~is_fraud).alias("tn"),
        expr("avg((score - label) * (score - label)) AS brier"),
    )
    f_beta = f_score(col("tp"), col("fp"), col("fn"), beta).alias(
        "f2" if beta == 2 else "f_beta"
    )
    return counts.select(
        *by, "tp", "fp", "fn", "tn", *_classification_metrics(), f_beta, "brier"
    )


def threshold_grid(n_points: int) -> list[float]:
    """Return evenly spaced thresholds whose endpoints are exactly ``GRID_START`` and ``GRID_END``."""
    return [
        GRID_START + i * (GRID_END - GRID_START) / (n_points - 1)
        for i in range(n_points - 1)
    ] + [GRID_END]


def threshold_sweep(
    scored_df: DataFrame,
    settings: EvaluationSettings = EvaluationSettings(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute classification metrics and expected cost at every grid threshold.

    ``is_best_f1`` and ``is_cheapest`` mark the optimal thresholds, with ties broken by the lowest threshold.
    No row is marked ``is_best_f1`` if every F1 is 0.
    """
    grid = threshold_grid(settings.grid_points)
    buckets = with_range_index(
        scored_df.select(*by, "label", "score"), "score", grid, "reached"
    )
    buckets = buckets.groupBy(*by, "reached").agg(*class_counts())
    histograms = buckets.groupBy(*by).agg(
        expr(
            "map_from_entries(collect_list(struct(reached - 1, struct(pos, neg)))) AS cells"
        ),
        expr("sum(pos) AS positives"),
        expr("sum(pos + neg) AS n_rows"),
    )
    thresholds_sql = sqltext.numbers(grid)
    grid_df = histograms.selectExpr(
        "*", f"posexplode({thresholds_sql}) AS (grid_index, threshold)"
    )

    group_window = Window.partitionBy(*by)
    desc_window = group_window.orderBy(desc("grid_index"))
    tp, fp = (
        expr(f"sum(coalesce(cells[grid_index].{field}, 0))").over(desc_window)
        for field in ("pos", "neg")
    )
    counts = grid_df.withColumns({"tp": tp, "fp": fp}).withColumn(
        "fn", expr("positives - tp")
    )
    cost = (
        col("fp") * settings.false_alarm_cost + col("fn") * settings.miss_cost
    ) / col("n_rows")
    metrics = counts.select(
        *by,
        "grid_index",
        "threshold",
        "tp",
        "fp",
        "fn",
        *_classification_metrics(),
        cost.alias("expected_cost"),
    )

    def is_top_ranked(sort_key: Column) -> Column:
        return row_number().over(group_window.orderBy(sort_key, "grid_index")) == 1

    return metrics.withColumns(
        {
            "is_best_f1": is_top_ranked(desc("f1")) & (col("f1") > 0),
            "is_cheapest": is_top_ranked(asc("expected_cost")),
        }
    )


def best_thresholds(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return two operating points from a sweep: best F1 (threshold 0.5 if every F1 is 0) and lowest expected cost."""
    return sweep_df.groupBy(*by).agg(
        expr(
            f"coalesce(max(IF(is_best_f1, threshold, NULL)), {DEFAULT_THRESHOLD}D) AS best_threshold"
        ),
        expr("max(f1) AS best_f1"),
        expr("max(IF(is_cheapest, threshold, NULL)) AS cost_threshold"),
        expr("min(expected_cost) AS expected_cost"),
    )


def calibration(
    scored_df: DataFrame, n_bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean score and observed fraud rate in equal-width, right-closed score bins."""
    bin_index_terms = [
        "0",
        *(f"int(score > {sqltext.number(edge / n_bins)})" for edge in range(1, n_bins)),
    ]
    return scored_df.groupBy(
        *by, expr(sqltext.total(bin_index_terms)).alias("bin")
    ).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("label").alias("fraud_rate"),
    )


def with_decision_columns(scored_df: DataFrame, threshold: Column | float) -> DataFrame:
    """Add ``threshold``, ``is_fraud``, ``confidence`` and ``risk_level`` based on ``probability``.

    The risk level reflects how close the probability is to the threshold, so a near-certain fraud can be ``low``.
    All four columns are null when the probability is null.
    """
    probability = col("probability")
    threshold_col = when(probability.isNotNull(), threshold)
    confidence = F.abs(probability - threshold_col)
    risk_level = reduce(
        lambda acc, level: acc.when(confidence < RISK_LEVELS[level], level),
        RISK_LEVELS,
        when(confidence.isNull(), None),
    )
    return scored_df.withColumns(
        {
            "threshold": threshold_col,
            "is_fraud": probability >= threshold_col,
            "confidence": confidence,
            "risk_level": risk_level.otherwise("low"),
        }
    )
