"""Exact order statistics without a global sort.

Each method counts rows in coarse buckets, keeps the few buckets that contain a target rank, and refines only
those on the next scan. Counts are aggregated map-side, so very little data is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    shiftright,
    when,
)

from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.operators.joins import join_groups
from riskframe.operators.ordering import estimate_range_boundaries, with_range_index
from riskframe.schema import INTEGER_BITS, KEY_COLUMN

HISTOGRAM_BITS = 16


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float to a fraction via its decimal representation, so that 0.2 of 15 rows is exactly 3."""
    return Fraction(str(value))


def values_at_ranks(
    df: DataFrame, column: str, ranks: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-null values at the given 1-based ranks, in ascending value order.

    Each rank is a SQL expression over ``total_n``, the group size. The result has ``by``, ``slot`` (the rank's
    index in ``ranks``), ``rank``, ``total_n`` and ``column``.
    """
    df = df.where(col(column).isNotNull()).select(*by, column, lit(0).alias("_each"))
    (bounds,) = estimate_range_boundaries(df, column)
    matched = _locate_rank_buckets(
        with_range_index(df, column, bounds, "_range"),
        [["_range"], [column]],
        ranks,
        by,
    )
    return matched.select(*by, "slot", "rank", "total_n", column)


def totals_at_ranks(
    df: DataFrame,
    column: str,
    amount_column: str,
    ranks: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    tie_break: str = KEY_COLUMN,
) -> DataFrame:
    """Return the same columns as ``values_at_ranks``, plus ``amount_through`` (the cumulative sum of
    ``amount_column`` over the first ``rank`` rows) and ``total_amount``.

    Ties are ordered by the numeric ``tie_break`` column, which is range-bucketed separately, so a heavily
    skewed value costs no more than any other.
    """
    df = df.where(col(column).isNotNull()).select(
        *by, column, tie_break, col(amount_column).alias("_each")
    )
    value_bounds, tie_bounds = estimate_range_boundaries(df, column, tie_break)
    df = with_range_index(
        with_range_index(df, column, value_bounds, "_range"),
        tie_break,
        tie_bounds,
        "_tie_range",
    )
    levels = [["_range"], [column, "_tie_range"], [tie_break, "_each"]]
    matched = _locate_rank_buckets(
        df, levels, ranks, by, reverse=["_range", column] if descending else []
    )
    cumulative_amount = expr(
        "amount_before + (rank - n_before) * _each AS amount_through"
    )
    return matched.select(
        *by, "slot", "rank", "total_n", "total_amount", column, cumulative_amount
    )


def _locate_rank_buckets(
    df: DataFrame,
    levels: Sequence[list[str]],
    ranks: Sequence[str],
    by: Sequence[str],
    reverse: Sequence[str] = (),
) -> DataFrame:
    """Find the last-level bucket containing each rank in each group, with the totals preceding that bucket.

    Each level's columns subdivide and order the buckets of the previous level. ``_each`` is the amount to sum.
    """
    stat_columns = ["total_n", "total_amount", "n_before", "amount_before"]
    contains_rank = f"exists({sqltext.array(ranks)}, rank -> rank > n_before AND rank <= n_before + n)"
    parent_keys, matched = list(by), None
    for level in levels:
        order_by = [desc(name) if name in reverse else asc(name) for name in level]
        window = Window.partitionBy(*parent_keys).orderBy(*order_by)
        aggs = [count("*").alias("n"), F.sum("_each").alias("amount")]
        if matched is None:
            group_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            initial_stats = [
                F.sum("n").over(group_window),
                F.sum("amount").over(group_window),
                lit(0),
                lit(0),
            ]
            buckets = (
                df.groupBy(*parent_keys, *level)
                .agg(*aggs)
                .withColumns(dict(zip(stat_columns, initial_stats)))
            )
        else:
            candidates = join_groups(
                df, matched.select(*parent_keys, *stat_columns), parent_keys
            )
            buckets = candidates.groupBy(*parent_keys, *level, *stat_columns).agg(*aggs)
        preceding_totals = {
            f"{name}_before": col(f"{name}_before")
            + F.sum(name).over(window)
            - col(name)
            for name in ("n", "amount")
        }
        parent_keys = parent_keys + level
        matched = buckets.withColumns(preceding_totals).where(contains_rank)
    exploded = matched.selectExpr(
        "*", f"posexplode({sqltext.array(ranks)}) AS (slot, rank)"
    )
    return exploded.where("rank > n_before AND rank <= n_before + n")


def exact_quantile(
    df: DataFrame, column: str, probability: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``quantile``, linearly interpolated at 0-based position ``probability * (n - 1)``."""
    numerator, denominator = to_exact_fraction(probability).as_integer_ratio()
    scaled_position = f"CAST(total_n - 1 AS DECIMAL(19, 0)) * {numerator}"
    lower_rank = f"{scaled_position} DIV {denominator} + 1"
    neighbours = values_at_ranks(
        df, column, [lower_rank, f"least({lower_rank} + 1, total_n)"], by
    )
    low = F.min(column).cast("double")
    high = F.max(column).cast("double")
    weight = expr(f"double(max({scaled_position} % {denominator})) / {denominator}")
    return neighbours.groupBy(*by).agg((low + weight * (high - low)).alias("quantile"))


class OrderStatistic(NamedTuple):
    """A value with the counts of rows less than and equal to it."""

    value: int | float
    n_below: int
    n_equal: int


class _Bucket(NamedTuple):
    low: int | float
    high: int | float
    n_below: int
    n_rows: int


def order_statistics(
    df: DataFrame,
    column: str,
    ranks_fn: Callable[[dict[Hashable, int]], Mapping[Hashable, int]],
    by: str | None = None,
) -> dict[Hashable, OrderStatistic]:
    """Find the exact value at one 1-based rank per group, without sorting or shuffling the input rows.

    ``ranks_fn`` maps group sizes to target ranks; groups whose rank is out of range are omitted. ``by`` must
    be a low-cardinality column, such as a label. Each pass splits the remaining value range into at most
    ``2 ** HISTOGRAM_BITS + 1`` buckets per group and keeps the one containing the rank, so a 32-bit column
    takes two scans and a 64-bit column at most four.
    """
    bits = INTEGER_BITS.get(dict(df.dtypes)[column])
    group_expr = ident(by) if by else "CAST(NULL AS INT)"
    rows = df.where(f"{ident(column)} IS NOT NULL")
    rows = rows.selectExpr(
        f"{group_expr} AS class",
        f"{'bigint' if bits else 'double'}({ident(column)}) AS value",
    )

    histograms = _collect_histograms(
        rows, shiftright("value", max(bits - HISTOGRAM_BITS, 0)) if bits else lit(0)
    )
    sizes = {
        key: sum(n_rows for _, _, n_rows in buckets)
        for key, buckets in histograms.items()
    }
    ranks = {
        key: rank
        for key, rank in ranks_fn(sizes).items()
        if 1 <= rank <= sizes.get(key, 0)
    }
    selected = {
        key: _find_bucket_for_rank(histograms[key], rank, 0)
        for key, rank in ranks.items()
    }
    while pending := {
        key: bucket for key, bucket in selected.items() if bucket.low < bucket.high
    }:
        cases = [
            when(col("class").eqNullSafe(key), _sub_bucket_column(bucket))
            for key, bucket in pending.items()
        ]
        for key, buckets in _collect_histograms(rows, coalesce(*cases)).items():
            selected[key] = _find_bucket_for_rank(
                buckets, ranks[key], pending.pop(key).n_below
            )
        if pending:
            raise RuntimeError(f"the values of {column!r} changed between two scans")
    return {
        key: OrderStatistic(bucket.low, bucket.n_below, bucket.n_rows)
        for key, bucket in selected.items()
    }


def order_statistic(
    df: DataFrame, column: str, rank_fn: Callable[[int], int]
) -> OrderStatistic | None:
    """Return the value at rank ``rank_fn(n)`` among a column's ``n`` non-null values, or None if out of range."""
    results = order_statistics(
        df, column, lambda sizes: {key: rank_fn(n) for key, n in sizes.items()}
    )
    return results.get(None)


def _collect_histograms(
    df: DataFrame, bucket_index: Column
) -> dict[Hashable, list[tuple]]:
    grouped = (
        df.withColumn("cell", bucket_index)
        .dropna(subset="cell")
        .groupBy("class", "cell")
    )
    bucket_stats = (
        grouped.agg(F.min("value"), F.max("value"), count("*")).drop("cell").toArrow()
    )
    histograms: dict[Hashable, list[tuple]] = {}
    for key, low, high, n_rows in zip(
        *(column.to_pylist() for column in bucket_stats.columns)
    ):
        histograms.setdefault(key, []).append((low, high, n_rows))
    return histograms


def _find_bucket_for_rank(buckets: list[tuple], rank: int, n_below: int) -> _Bucket:
    for low, high, n_rows in sorted(buckets):
        if rank <= n_below + n_rows:
            return _Bucket(low, high, n_below, n_rows)
        n_below += n_rows
    raise RuntimeError("rows vanished between two scans")


def _sub_bucket_column(bucket: _Bucket) -> Column:
    offset = col("value") - bucket.low
    width = bucket.high - bucket.low
    if isinstance(width, int):
        sub_bucket = shiftright(offset, max(width.bit_length() - HISTOGRAM_BITS, 0))
    elif math.isfinite(width):
        sub_bucket = floor(offset / width * 2**HISTOGRAM_BITS)
    else:
        raise ValueError("order statistics need finite values")
    return when(col("value").between(bucket.low, bucket.high), sub_bucket)
