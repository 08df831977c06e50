"""Fraud rates by category, time, capped count and quantile bucket. Each result has ``n_rows``, ``positives`` and
``fraud_rate``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lag,
    row_number,
    when,
)

from riskframe.functions.payments import cycle_step, os_family
from riskframe.operators.joins import join_groups
from riskframe.operators.order_statistics import totals_at_ranks
from riskframe.operators.reshape import to_long
from riskframe.schema import KEY_COLUMN, LABEL_COLUMN, TIME_COLUMN
from riskframe.sources.storage import checkpoint

RATE_COLUMNS = ("n_rows", "positives", "fraud_rate")

# Payment times are offsets from an undisclosed origin; calendar reports assume this date.
ASSUMED_ORIGIN = datetime(2017, 12, 1, tzinfo=UTC)
_REFERENCE_SUNDAY = datetime(1970, 1, 4, tzinfo=UTC)


def fraud_rates(
    df: DataFrame, group_keys: Sequence[Column | str], label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute the row count, fraud count and fraud rate per group."""
    counts = df.groupBy(*group_keys).agg(
        count("*").alias("n_rows"), count_if(col(label) == 1).alias("positives")
    )
    return counts.withColumn("fraud_rate", expr("positives / n_rows"))


def rate_by_category(
    df: DataFrame, columns: Sequence[str], min_rows: int = 1, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute the fraud rate per distinct value of each column, treating null as its own category."""
    long_df = to_long(df, [label], columns, "string", value="category")
    return fraud_rates(long_df, ["column_name", "category"], label).where(
        col("n_rows") >= min_rows
    )


def _top_ranked_categories(rates: DataFrame, metric: str, top: int) -> DataFrame:
    """Return each column's categories whose rank by descending ``metric`` is at most ``top``, including ties.

    Ranks are computed over the distinct metric values, so a million tied categories are ranked as one row.
    """
    rates = checkpoint(rates)
    desc_window = Window.partitionBy("column_name").orderBy(desc(metric))
    value_counts = (
        rates.groupBy("column_name", metric)
        .count()
        .withColumn("level", row_number().over(desc_window))
    )
    rank = (F.sum("count").over(desc_window) - col("count") + 1).alias("place")
    ranks = value_counts.where(col("level") <= top).select("column_name", metric, rank)
    ranked_df = join_groups(
        rates, ranks.where(col("place") <= top), ["column_name", metric]
    )
    return ranked_df.select(
        "column_name", "category", col("place").cast("int"), *RATE_COLUMNS
    )


def top_values(
    df: DataFrame,
    columns: Sequence[str],
    top: int = 10,
    skip_blank: Sequence[str] = (),
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Return each column's most frequent values, including ties. Ignore null and '' in ``skip_blank`` columns."""
    is_blank = col("column_name").isin(*skip_blank) & expr(
        "coalesce(category, '') = ''"
    )
    return _top_ranked_categories(
        rate_by_category(df, columns, label=label).where(~is_blank), "n_rows", top
    )


def riskiest_values(
    df: DataFrame,
    columns: Sequence[str],
    min_rows: int = 500,
    top: int = 10,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Return each column's non-null values with the highest fraud rates, including ties.

    Only values with at least ``min_rows`` rows and at least one fraud are ranked.
    """
    rates = rate_by_category(df, columns, min_rows, label).where(
        "category IS NOT NULL AND positives > 0"
    )
    return _top_ranked_categories(rates, "fraud_rate", top)


def rate_by_os_family(
    df: DataFrame,
    column: str = "DeviceInfo",
    min_rows: int = 100,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute the fraud rate per OS family, excluding rows without device info and families without fraud."""
    family = os_family(col(column)).alias("os_family")
    rates = fraud_rates(df.where(col(column) != ""), [family], label)
    return rates.where((col("n_rows") >= min_rows) & (col("positives") > 0))


def rate_by_time(
    df: DataFrame, origin: datetime = ASSUMED_ORIGIN, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute the fraud rate per UTC ``hour`` (0-23) and ``weekday`` (Sunday is 1), ignoring the session time zone."""
    seconds = col(TIME_COLUMN).cast("bigint") + int(
        (origin - _REFERENCE_SUNDAY).total_seconds()
    )
    time_parts = df.where(col(TIME_COLUMN).isNotNull()).select(
        label,
        cycle_step(seconds, "hour_of_day").alias("hour"),
        (cycle_step(seconds, "day_of_week") + 1).alias("weekday"),
    )
    long_df = to_long(
        time_parts, [label], ["hour", "weekday"], "int", "time_unit", "slot"
    )
    return fraud_rates(long_df, ["time_unit", "slot"], label)


def rate_by_capped_count(
    df: DataFrame,
    columns: Sequence[str],
    cap: int = 3,
    min_rows: int = 50,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute the fraud rate per count bucket (0, 1, ..., ``cap`` or more), excluding negative values."""
    value = col("value")
    bucket = (
        when(value >= cap, f"{cap}+")
        .otherwise(floor(value).cast("string"))
        .alias("count_level")
    )
    long_df = to_long(df, [label], columns, "double").where(value >= 0)
    return fraud_rates(long_df, ["column_name", bucket], label).where(
        col("n_rows") >= min_rows
    )


def rate_by_tile(
    df: DataFrame, columns: Sequence[str], n_tiles: int = 10, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute the fraud rate per quantile bucket of each column's non-null values.

    Buckets match ``ntile`` ordered by value and id. Only each bucket's first and last ranks are looked up, which
    avoids sorting the rows.
    """
    end_ranks = [
        f"{tile} * (total_n DIV {n_tiles}) + least({tile}, total_n % {n_tiles})"
        for tile in range(n_tiles + 1)
    ]
    ranks = [
        rank
        for tile in range(n_tiles)
        for rank in (f"{end_ranks[tile]} + 1", end_ranks[tile + 1])
    ]
    long_df = to_long(df, [KEY_COLUMN, label], columns, "double")
    boundary_totals = totals_at_ranks(long_df, "value", label, ranks, ["column_name"])
    running_totals = boundary_totals.groupBy(
        "column_name", expr("int(slot DIV 2) + 1 AS tile")
    ).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("rank").alias("n_rows"),
        F.max("amount_through").alias("positives"),
    )
    tile_window = Window.partitionBy("column_name").orderBy("tile")
    tile_counts = {
        name: col(name) - lag(name, 1, 0).over(tile_window)
        for name in ("n_rows", "positives")
    }
    return (
        running_totals.withColumns(tile_counts)
        .where("n_rows > 0")
        .withColumn("fraud_rate", expr("positives / n_rows"))
    )
