"""Ranking metrics for fraud scores: ROC and precision-recall curves, their areas, and recall at top k.

A *scored* table has a 0/1 ``label`` and a ``score``. Every operator takes ``by``, the grouping columns that
identify runs, segments or boosting rounds. Operators scan their input more than once, so persist scores that are
expensive to compute first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, when

from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.functions.statistics import ratio_or_zero
from riskframe.operators.joins import join_groups
from riskframe.operators.order_statistics import totals_at_ranks
from riskframe.operators.ordering import estimate_range_boundaries, with_running_totals
from riskframe.operators.reshape import to_long
from riskframe.schema import KEY_COLUMN

SUMMARY_BITS = 10
SUMMARY_BROADCAST_GROUPS = 2000


def class_counts() -> list[Column]:
    """Return the aggregates ``pos`` and ``neg``, which count the rows with label 1 and label 0."""
    return [expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg")]


def counts_by_score(
    scored_df: DataFrame, by: Sequence[str] = (), look_ahead: bool = False
) -> DataFrame:
    """Return class counts per group and distinct score, the basis of every exact ranking metric.

    ``pos`` and ``neg`` count the rows with that score, ``tp`` and ``fp`` those at or above it, and
    ``total_pos`` and ``total_neg`` the whole group.
    """
    (boundaries,) = estimate_range_boundaries(scored_df, "score")
    score_counts = scored_df.groupBy(*by, "score").agg(*class_counts())
    running_totals = with_running_totals(
        score_counts, ["score"], boundaries, ["pos", "neg"], by, True, look_ahead
    )
    return running_totals.withColumnsRenamed({"running_pos": "tp", "running_neg": "fp"})


def curve_areas(
    score_counts: DataFrame,
    by: Sequence[str] = (),
    precision_sql: str = "tp / (tp + fp)",
) -> DataFrame:
    """Compute ``rank_metrics`` from the precomputed output of ``counts_by_score``."""
    return score_counts.groupBy(*by).agg(
        expr("sum(pos + neg) AS n_rows"),
        expr("sum(pos) AS positives"),
        expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
        ),
        expr(
            f"coalesce(try_divide(sum(pos * ({precision_sql})), sum(pos)), 0) AS average_precision"
        ),
    )


def rank_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``positives``, and the exact ``roc_auc`` and ``average_precision`` per group.

    AUC gives ties half credit and is null if only one class is present. Average precision is the step-wise sum
    over distinct scores, without interpolation, and is 0 if there are no positives.
    """
    return curve_areas(counts_by_score(scored_df, by), by)


def approx_rank_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate ``rank_metrics`` from a histogram of at most 2,047 buckets per group, without shuffling the rows.

    Bucket boundaries are quantiles of the positives' scores, and each boundary value gets its own bucket. Order is
    unknown only between two boundaries, where about 0.1% of the positives lie, so the AUC error is below 0.001
    regardless of ties or skew in the scores.
    """
    n_boundaries = 2**SUMMARY_BITS - 1
    quantiles_sql = sqltext.numbers(i / (n_boundaries - 1) for i in range(n_boundaries))
    boundaries = (
        scored_df.where("label = 1")
        .groupBy(*by)
        .agg(expr(f"percentile_approx(score, {quantiles_sql}) AS cuts"))
    )
    joined_df = join_groups(
        scored_df.select(*by, "label", "score"),
        boundaries,
        by,
        "left",
        SUMMARY_BROADCAST_GROUPS,
    )

    joined_df = joined_df.withColumn("below", lit(0))
    for bit in reversed(range(SUMMARY_BITS)):
        joined_df = joined_df.withColumn(
            "below",
            expr(f"below + IF(cuts[below + {2**bit - 1}] < score, {2**bit}, 0)"),
        )
    bucket = expr("2 * below + int(get(cuts, below) <=> score) AS cell")
    desc_window = Window.partitionBy(*by).orderBy(desc("cell"))
    histogram = joined_df.groupBy(*by, bucket).agg(*class_counts())
    histogram = histogram.withColumns(
        {"tp": F.sum("pos").over(desc_window), "fp": F.sum("neg").over(desc_window)}
    )
    midpoint_precision_sql = (
        "(tp - (pos - 1) / 2) / (tp - (pos - 1) / 2 + fp - neg / 2)"
    )
    return curve_areas(
        histogram, by, f"IF(cell % 2 = 1, tp / (tp + fp), {midpoint_precision_sql})"
    )


def _with_origin(score_counts: DataFrame) -> DataFrame:
    """Duplicate each group's highest-score row and mark the copy as ``origin``, the point where nothing is flagged."""
    return score_counts.selectExpr(
        "*",
        "explode(IF(tp + fp = pos + neg, array(true, false), array(false))) AS origin",
    )


def roc_curve(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve from (0, 0), dropping intermediate points with equal steps before and after.

    ``score_counts`` must come from ``counts_by_score`` with ``look_ahead=True``.
    """
    points = _with_origin(score_counts)
    corner_points = points.where(
        "tp + fp = pos + neg OR NOT (pos <=> next_pos AND neg <=> next_neg)"
    )
    return corner_points.select(
        *by,
        expr("IF(origin, 0, tp) AS tp"),
        expr("IF(origin, 0, fp) AS fp"),
        when(col("origin"), math.inf).otherwise(col("score")).alias("threshold"),
        expr("try_divide(IF(origin, 0, tp), total_pos) AS tpr"),
        expr("try_divide(IF(origin, 0, fp), total_neg) AS fpr"),
    )


def precision_recall_curve(
    score_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one curve point per row of ``counts_by_score``, plus the endpoint with precision 1 and recall 0."""
    return _with_origin(score_counts).selectExpr(
        *map(ident, by),
        "IF(origin, 0, tp + fp) AS flagged",
        "IF(origin, NULL, score) AS threshold",
        "IF(origin, 0, tp) AS tp",
        "IF(origin, 1, tp / (tp + fp)) AS precision",
        "IF(origin, 0, coalesce(try_divide(tp, total_pos), 1)) AS recall",
    )


def recall_at_top(
    scored_df: DataFrame, percents: Sequence[float] = (1, 5), by: Sequence[str] = ()
) -> DataFrame:
    """Compute recall within the ``k`` highest scores, where ``k`` is a percentage of the group size.

    ``k`` is rounded half to even and is at least 1. Ties at the cutoff are broken by the lower id.
    """
    k_exprs = [
        f"greatest(bigint(bround(total_n * {percent}BD * 0.01BD)), 1)"
        for percent in percents
    ]
    top_k_totals = totals_at_ranks(
        scored_df, "score", "label", k_exprs, by, descending=True
    )
    return top_k_totals.select(
        *by,
        lit(list(percents))[col("slot")].alias("top_percent"),
        col("rank").alias("k"),
        col("amount_through").alias("caught"),
        ratio_or_zero(col("amount_through"), col("total_amount")).alias("recall"),
    )


def with_payment_columns(
    scored_df: DataFrame, payments_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join deduplicated payment ``columns`` onto the scored rows, dropping rows with no matching payment id."""
    return scored_df.join(
        payments_df.select(KEY_COLUMN, *columns).distinct(), KEY_COLUMN
    )


def segment_metrics(
    scored_df: DataFrame,
    columns: Sequence[str],
    min_rows: int = 50,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ranking metrics per non-null value of each column. ``place`` 1 is a group's worst segment."""
    segment_keys = ["segment_col", "segment_value"]
    long_df = to_long(
        scored_df, [*by, "label", "score"], columns, "string", *segment_keys
    ).dropna(subset=segment_keys)
    metrics = rank_metrics(long_df, [*by, *segment_keys]).where(
        col("n_rows") >= min_rows
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.round("average_precision", 9), *segment_keys
    )
    return metrics.select(
        *by,
        *segment_keys,
        "n_rows",
        expr("positives / n_rows AS fraud_rate"),
        "roc_auc",
        "average_precision",
        row_number().over(rank_window).alias("place"),
    )
