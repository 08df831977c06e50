"""Exact row numbers and running totals without moving a whole group into one partition.

A window partitioned by run or by column would sort much of the table in a single task. These helpers instead
split the sort key into ranges of similar size and propagate only per-range totals between them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.session import parallelism
from riskframe.sources.storage import checkpoint

RANGES_PER_TASK = 4
BOUNDARY_SAMPLE_FRACTION = 0.05


def estimate_range_boundaries(df: DataFrame, *columns: str) -> list[list[float]]:
    """Estimate the boundaries that split each column into ranges with similar row counts.

    The boundaries come from a sample. Sampling error affects load balancing only, never results.
    """
    n_ranges = RANGES_PER_TASK * parallelism(df.sparkSession)
    probabilities = sqltext.numbers(step / n_ranges for step in range(1, n_ranges))
    sketches = [
        f"percentile_approx(double({ident(name)}), {probabilities}, {4 * n_ranges})"
        for name in columns
    ]
    quantiles = (
        df.select(*columns)
        .sample(BOUNDARY_SAMPLE_FRACTION, seed=0)
        .selectExpr(*sketches)
        .first()
    )
    return [
        sorted({bound for bound in bounds or () if math.isfinite(bound)})
        for bounds in quantiles
    ]


def with_range_index(
    df: DataFrame, column: str, bounds: Sequence[float], output_column: str
) -> DataFrame:
    """Add the range index as ``output_column``: the number of ascending ``bounds`` at or below ``column``."""
    if not bounds:
        return df.withColumn(output_column, lit(0))
    # Adding zero normalises -0.0 to 0.0; the binary search would otherwise treat them as different values.
    splits = [-math.inf, *(bound + 0.0 for bound in bounds), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_probe", outputCol="_found", handleInvalid="keep"
    )
    bucketed = bucketizer.transform(
        df.withColumn("_probe", col(column).cast("double") + 0.0)
    )
    return bucketed.selectExpr(
        *map(ident, df.columns), f"CAST(_found AS INT) AS {ident(output_column)}"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    bounds: Sequence[float],
    amount_columns: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    look_ahead: bool = False,
) -> DataFrame:
    """Add ``running_<amount>`` (including the current row) and ``total_<amount>`` within each group.

    ``df`` must have one row per group and ``order_by`` value, with ties already aggregated. ``bounds`` and
    ``descending`` apply to the first ``order_by`` column. Each range is prefixed with an offset row holding
    the sum of the preceding ranges, so one window per range is sufficient. With a single ``order_by`` column,
    ``look_ahead`` adds ``next_<amount>``, the amount of the following row.
    """
    direction = desc if descending else asc
    bucketed = with_range_index(df, order_by[0], bounds, "_range")
    by_group = Window.partitionBy(*by).orderBy(direction("_range"))
    by_range = Window.partitionBy(*by, "_range").orderBy(
        "_is_cell", direction(order_by[0]), *order_by[1:]
    )
    preceding_ranges = by_group.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = by_group.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running = by_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    range_aggs, offset_exprs, outputs = [], [], []
    for name in amount_columns:
        total_col = f"total_{name}"
        next_col = f"next_{name}"
        range_aggs.append(F.sum(name).alias(f"_sum_{name}"))
        offset_exprs.append(F.sum(f"_sum_{name}").over(preceding_ranges).alias(name))
        offset_exprs.append(F.sum(f"_sum_{name}").over(all_ranges).alias(total_col))
        outputs += [
            F.sum(name).over(running).alias(f"running_{name}"),
            F.max(total_col).over(running).alias(total_col),
        ]
        if look_ahead:
            range_aggs.append(
                (max_by if descending else min_by)(name, order_by[0]).alias(
                    f"_first_{name}"
                )
            )
            offset_exprs.append(lead(f"_first_{name}").over(by_group).alias(next_col))
            outputs.append(
                coalesce(
                    lead(name).over(by_range), F.max(next_col).over(running)
                ).alias(next_col)
            )

    offsets = (
        bucketed.groupBy(*by, "_range")
        .agg(*range_aggs)
        .select(*by, "_range", *offset_exprs)
    )
    unioned = bucketed.withColumn("_is_cell", lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )
    return (
        unioned.select(*df.columns, "_is_cell", *outputs)
        .where("_is_cell")
        .drop("_is_cell")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_column``, using a distributed sort.

    Tied rows must be interchangeable. Ties are broken by source partition ID, which lets the sort split even
    a very large run of duplicates across partitions.
    """
    ordered = (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order_by, "_source")
        .drop("_source")
    )
    id_columns = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    ordered = checkpoint(ordered.withColumns(id_columns))
    # One row per partition, regardless of table size.
    partition_stats = ordered.groupBy("_block").agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    offsets = partition_stats.selectExpr(
        "_block", "sum(rows) OVER (ORDER BY _block) - last AS _shift"
    )
    numbered = ordered.join(broadcast(offsets), "_block").withColumn(
        output_column, expr("_serial + _shift")
    )
    return numbered.drop("_block", "_serial", "_shift")
