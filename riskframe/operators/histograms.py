"""Equal-width histograms: by class, with outliers trimmed, and by correct versus incorrect predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    log10,
    log1p,
    pmod,
    posexplode,
    when,
)

from riskframe.functions.statistics import equal_width_bin
from riskframe.operators.joins import join_groups
from riskframe.operators.order_statistics import exact_quantile
from riskframe.operators.reshape import to_long
from riskframe.schema import AMOUNT_COLUMN, LABEL_COLUMN, TIME_COLUMN

SCALES = {"linear": lambda value: value, "log10": log10, "log1p": log1p}


def histogram(
    df: DataFrame, bins: Column, series: Sequence[str], split_by: Sequence[str] = ()
) -> DataFrame:
    """Count the non-null ``value`` entries per ``bin``, with each bin's lower edge as ``bin_start``.

    Each ``series`` is binned between its own min and max. ``split_by`` breaks down the counts using the same bins.
    """
    df = df.dropna(subset="value")
    bounds = df.groupBy(*series).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low, high = col("low"), col("high")
    bin_index = equal_width_bin(col("value"), low, high, bins).alias("bin")
    counts = (
        join_groups(df, bounds, series)
        .groupBy(*series, *split_by, low, high, bin_index)
        .count()
    )
    bin_start = (low + col("bin") * (high - low) / bins).alias("bin_start")
    return counts.select(
        *series, *split_by, "bin", bin_start, col("count").alias("n_rows")
    )


def histogram_by_label(
    df: DataFrame, scales: Mapping[str, str], bins: int = 100, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute each column's histogram per class on one of ``SCALES``, dropping values outside the scale's domain."""
    scaled_cols = [
        SCALES[scale](col(name).cast("double")).alias(name)
        for name, scale in scales.items()
    ]
    long_df = to_long(df.select(label, *scaled_cols), [label], list(scales), "double")
    return histogram(long_df, lit(bins), ["column_name"], [label])


def compute_trim_limits(
    df: DataFrame, columns: Sequence[str], quantile: float = 0.99
) -> dict[str, float | None]:
    """Return each column's exact, interpolated ``quantile``, or ``None`` for a column with no values."""
    limits_df = exact_quantile(
        to_long(df, [], columns, "double"), "value", quantile, ["column_name"]
    )
    return dict.fromkeys(columns) | dict(limits_df.collect())


def below_limits(limits: Mapping[str, float | None], columns: Sequence[str]) -> Column:
    """Build a predicate that is true when all ``columns`` are strictly below their trim limits."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).cast("double") < limits[name]
    return condition


def trimmed_histograms(
    df: DataFrame,
    bins: Mapping[str, int],
    joint: Sequence[str] = (),
    quantile: float = 0.99,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute per-class histograms of long-tailed columns, excluding values at or above their ``quantile``.

    ``bins`` maps each column to its number of bins. With ``trim_mode`` ``single``, columns are trimmed independently.
    The ``joint`` columns are also reported using only the rows where all of them are below their limits.
    """
    limits = compute_trim_limits(df, list(bins), quantile)
    trim_specs = [("single", name, [name]) for name in bins] + [
        ("joint", name, joint) for name in joint
    ]
    trimmed_cols = [
        when(below_limits(limits, cols), col(name).cast("double"))
        for _, name, cols in trim_specs
    ]
    long_df = df.select(
        label, posexplode(array(*trimmed_cols)).alias("series", "value")
    )

    def lookup_by_series(values: list) -> Column:
        return lit(values)[col("series")]

    counts = histogram(
        long_df,
        lookup_by_series([bins[name] for _, name, _ in trim_specs]),
        ["series"],
        [label],
    )
    return counts.select(
        lookup_by_series([mode for mode, _, _ in trim_specs]).alias("trim_mode"),
        lookup_by_series([name for _, name, _ in trim_specs]).alias("column_name"),
        label,
        "bin",
        lookup_by_series([limits[name] for _, name, _ in trim_specs])
        .cast("double")
        .alias("upper_limit"),
        "n_rows",
    )


def error_profile(
    scored_df: DataFrame,
    columns: Sequence[str] = (AMOUNT_COLUMN,),
    bins: int = 30,
    threshold: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute histograms of ``columns`` and time of day (``hour``), split by correct and incorrect predictions."""
    is_correct = (col("score") >= threshold) == (col("label") == 1)
    evaluated_df = scored_df.withColumns(
        {"is_correct": is_correct, "hour": pmod(col(TIME_COLUMN), 86400)}
    )
    long_df = to_long(
        evaluated_df, [*by, "is_correct"], [*columns, "hour"], "double", name="feature"
    )
    counts = histogram(long_df, lit(bins), [*by, "feature", "is_correct"])
    # Time of day is binned in whole seconds to keep bin edges exact, then converted to hours.
    return counts.withColumn(
        "bin_start", expr("IF(feature = 'hour', bin_start / 3600, bin_start)")
    )
