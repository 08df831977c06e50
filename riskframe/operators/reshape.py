"""Reshape wide tables so that a single aggregation covers many columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.operators.joins import union_all
from riskframe.session import parallelism

# Spark uses vectorized reads and whole-stage code generation only up to 100 fields.
AGGREGATES_PER_SCAN = 96
SUMMARIES_PER_TASK_SLOT = 4


def to_long(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    sql_type: str,
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``value_columns`` into rows of ``id_columns``, the column name and its value cast to ``sql_type``."""
    values_sql = sqltext.array(
        f"CAST({ident(column)} AS {sql_type})" for column in value_columns
    )
    exploded_df = df.selectExpr(
        *map(ident, id_columns), f"posexplode({values_sql}) AS (_slot, {ident(value)})"
    )
    return exploded_df.selectExpr(
        *map(ident, id_columns),
        f"{sqltext.texts(value_columns)}[_slot] AS {ident(name)}",
        ident(value),
    )


def pack_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack numeric columns into one array per row, as input for a UDF that summarises whole partitions.

    Partitions are coalesced to a few per task slot, so the number of summaries scales with cluster size rather
    than data size.
    """
    dtypes = dict(df.dtypes)
    element_type = (
        "float"
        if all(dtypes[name] in ("float", "tinyint", "smallint") for name in columns)
        else "double"
    )
    values_sql = sqltext.array(f"{element_type}({ident(name)})" for name in columns)
    return df.selectExpr(f"{values_sql} AS row").coalesce(
        SUMMARIES_PER_TASK_SLOT * parallelism(df.sparkSession)
    )


def column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return ``column_name``, ``column_position`` and the aggregates from ``build_aggregates(name)`` per column.

    A wide table is aggregated in batches of columns. Each batch reads only its own columns, so together they
    cost one scan, and each stays narrow enough for whole-stage code generation.
    """
    agg_exprs = [build_aggregates(name) for name in columns]
    batch_size = AGGREGATES_PER_SCAN // len(agg_exprs[0])

    def aggregate_batch(start: int) -> DataFrame:
        batch = agg_exprs[start : start + batch_size]
        array_exprs = [
            f"{sqltext.array(exprs[name] for exprs in batch)} AS {name}"
            for name in batch[0]
        ]
        return df.selectExpr(f"{start} AS start", *array_exprs)

    batch_stats = union_all(
        [aggregate_batch(start) for start in range(0, len(columns), batch_size)]
    )
    exploded_df = batch_stats.selectExpr(
        "start", f"posexplode(arrays_zip({', '.join(agg_exprs[0])}))"
    )
    names_sql = sqltext.texts(columns)
    return exploded_df.selectExpr(
        f"{names_sql}[start + pos] AS column_name",
        "start + pos AS column_position",
        "col.*",
    )
