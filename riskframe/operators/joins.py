"""Skew-tolerant joins that broadcast a table only when its size is known."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskframe.schema import AMOUNT_COLUMN, CALL_ID_COLUMN, KEY_COLUMN, TIME_COLUMN
from riskframe.session import parallelism
from riskframe.sources.storage import create_local_dataframe

GROUP_BROADCAST_ROWS = 20_000
MAX_BROADCAST_IDS = 2_000_000
ROWS_PER_TASK = 250_000
MAX_HOT_KEYS = 10_000


def join_identity(
    transactions: DataFrame, identity: DataFrame, key: str | list[str] = KEY_COLUMN
) -> DataFrame:
    """Left join the identity table to the transactions.

    The identity table grows with the transactions, so it is never broadcast. Without the merge hint, Spark would
    estimate its size from the selected columns' share of the compressed files, and decompress millions of rows on
    the driver for every query that reads only a few columns. Adaptive query execution (AQE) splits partitions
    skewed by a heavily duplicated ID.
    """
    return transactions.join(identity.hint("merge"), key, "left")


def make_join_prunable(identity: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Deduplicate a table on its join key, so Catalyst can eliminate the left join when its columns are unused."""
    # The coalesce forces a separate shuffle for the join, which AQE needs to split skewed partitions.
    return identity.dropDuplicates([key]).coalesce(parallelism(identity.sparkSession))


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Each map task shuffles at most one row per group."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def deduplicate_by_key(df: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical."""
    return first_per_group(df, [key], [key])


def prefilter_by_ids(df: DataFrame, ids: DataFrame, at_most: int) -> DataFrame:
    """Prefilter ``df`` with a semi join on ``ids``, if their maximum count ``at_most`` allows a broadcast."""
    return (
        df.join(broadcast(ids.select(KEY_COLUMN)), KEY_COLUMN, "left_semi")
        if at_most <= MAX_BROADCAST_IDS
        else df
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge any number of DataFrames that each have one row per group, using a single shuffle."""
    unioned = union_all(dfs)
    return unioned.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in by]
    )


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = GROUP_BROADCAST_ROWS,
) -> DataFrame:
    """Join per-group values to ``df`` using null-safe equality on ``by``.

    ``groups`` is broadcast if it has at most ``broadcast_rows`` rows. Otherwise a shuffle join is used and AQE
    splits skewed partitions. If ``by`` is empty, the single row of ``groups`` is added as literal columns.
    """
    head = groups.limit(broadcast_rows + 1).toArrow()
    if not by:
        values = head.to_pylist()[0] if len(head) else dict.fromkeys(groups.columns)
        return df.withColumns(
            {f.name: lit(values[f.name]).cast(f.dataType) for f in groups.schema}
        )
    if len(head) <= broadcast_rows:
        groups = broadcast(df.sparkSession.createDataFrame(head, groups.schema))
    key_aliases = {name: f"_group_{name}" for name in by}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_left_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    salt_columns: Sequence[str] = (
        CALL_ID_COLUMN,
        KEY_COLUMN,
        TIME_COLUMN,
        AMOUNT_COLUMN,
    ),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join on ``keys``, salting each hot key in proportion to its row count.

    ``key_counts`` holds the keys and their expected ``n_rows``. Only the ``table`` rows of hot keys are
    replicated. Rows with a null key never match, so they are distributed across all partitions. The salt is
    a hash of ``salt_columns``, which keeps partitioning deterministic across task retries. Only the
    ``MAX_HOT_KEYS`` most frequent keys are salted. The result always equals that of a plain left join.
    """
    spark = df.sparkSession
    top_keys = (
        key_counts.where(col("n_rows") > rows_per_task)
        .orderBy(desc("n_rows"))
        .limit(MAX_HOT_KEYS)
    )
    top_keys = top_keys.select(
        *keys, ceil(col("n_rows") / rows_per_task).alias("_salts")
    )
    hot_keys = top_keys.collect()
    if hot_keys:
        hot_keys_df = broadcast(
            create_local_dataframe(spark, hot_keys, top_keys.schema)
        )
        df, table = df.join(hot_keys_df, list(keys), "left"), table.join(
            hot_keys_df, list(keys), "left"
        )
    n_salts = coalesce("_salts", lit(1)) if hot_keys else lit(1)

    row_hash = xxhash64(
        *([name for name in salt_columns if name in df.columns] or ["*"])
    )
    has_null_key = reduce(or_, [col(key).isNull() for key in keys])
    df = df.withColumn(
        "_salt", when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
    )
    table = table.withColumn(
        "_salt", explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return (
        df.drop("_salts")
        .join(table.drop("_salts"), [*keys, "_salt"], "left")
        .drop("_salt")
    )
