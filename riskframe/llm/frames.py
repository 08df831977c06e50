"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskframe.functions.sqltext import ident
from riskframe.operators.joins import deduplicate_by_key, salted_left_join, union_all
from riskframe.session import parallelism
from riskframe.sources.storage import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_GROUPS = 100_000
BROADCAST_VERDICTS = 500_000
MIN_ROWS_PER_SALT = 1_000
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def select_aliased(df: DataFrame, **columns: str) -> DataFrame:
    """Select only the given columns under internal aliases, avoiding name collisions with other input columns."""
    return df.select(
        *[col(ident(column)).alias(alias) for alias, column in columns.items()]
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``TEXT_BATCH_BYTES``, unless a limit is already configured.

    A task holds several copies of its batch outside the JVM heap, and text data fills Spark's 64 MB default.
    Batches split on row boundaries, so no text is truncated. The option stays set because evaluation is lazy.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, TEXT_BATCH_BYTES)


def map_texts(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` in small batches over rows that contain full document text."""
    use_small_batches(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def seeded_hash(seed: int, namespace: str, *columns: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that is stable across task retries. Each ``namespace`` has its own stream."""
    return xxhash64(lit(f"{namespace}:{seed}"), *columns)


def double_array_literal(values: Sequence[float]) -> Column:
    """Build a double array literal in one Py4J transfer. ``lit`` would need a call and an expression per element."""
    gateway = SparkSession.active().sparkContext._gateway
    java_array = gateway.new_array(gateway.jvm.double, len(values))
    gateway.jvm.java.nio.ByteBuffer.wrap(
        struct.pack(f">{len(values)}d", *values)
    ).asDoubleBuffer().get(java_array)
    return lit(java_array)


def create_indexed_df(
    spark: SparkSession, values: Sequence[Any], element_type: str, *names: str
) -> DataFrame:
    """Create a DataFrame of (index, value) rows from a list, in the JVM and without a Python worker."""
    parsed = from_json(
        lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )
    return spark.range(0, 1, 1, 1).select(posexplode(parsed).alias(*names))


def join_group_attributes(
    rows: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join narrow per-key attributes onto ``rows``, handling skewed join keys.

    ``groups`` must be materialised and hold each key's row count in ``n_rows``. Up to ``BROADCAST_GROUPS`` keys are
    broadcast. Above that limit, keys with more than one task's share of the rows are salted by ``spread_by``.
    """
    n_groups, n_rows = groups.agg(count("*"), F.sum("n_rows")).first()
    attributes = groups.drop("n_rows")
    if n_groups <= BROADCAST_GROUPS:
        return rows.join(broadcast(attributes), key, "left")
    rows_per_salt = max(n_rows // parallelism(rows.sparkSession), MIN_ROWS_PER_SALT)
    return salted_left_join(rows, attributes, [key], groups, [spread_by], rows_per_salt)


def apply_verdicts(
    rows: DataFrame,
    verdicts: DataFrame,
    at_most: int | None = None,
    broadcast_keys: int = BROADCAST_VERDICTS,
) -> DataFrame:
    """Emit ``sum(times)`` copies of ``row`` per ``key``, capped at ``at_most``. Rows sharing a key must be identical.

    ``verdicts`` must have one row per input row, with narrow, non-null keys. If the row count changes for at most
    ``broadcast_keys`` keys, only those keys are broadcast and the other rows are not shuffled. Otherwise one copy of
    every row is shuffled. Both paths give the same result and deduplicate hot keys before any shuffle.
    """
    target_count = least(F.sum("times"), lit(at_most)).alias("times")
    key_counts = checkpoint(
        verdicts.groupBy("key").agg(count("*").alias("n_rows"), target_count)
    )
    changed_keys = key_counts.where("times != n_rows")
    needs_dedup = expr("times % n_rows != 0")
    n_changed_keys, n_dedup_keys = changed_keys.agg(
        count("*"), count_if(needs_dedup)
    ).first()
    rows = rows.select("key", "row")
    if n_changed_keys > broadcast_keys:
        with_counts = deduplicate_by_key(rows, "key").join(key_counts, "key")
    else:
        with_counts = rows.join(broadcast(changed_keys), "key", "left").where(
            ~needs_dedup.eqNullSafe(True)
        )
        with_counts = with_counts.selectExpr(
            "row", "coalesce(times DIV n_rows, 1) AS times"
        )
        if n_dedup_keys:
            deduplicated = deduplicate_by_key(
                rows.join(broadcast(changed_keys.where(needs_dedup)), "key"), "key"
            )
            with_counts = with_counts.union(deduplicated.select("row", "times"))
    return (
        with_counts.where("times > 0")
        .select("row", explode(sequence(lit(1), "times")))
        .select("row.*")
    )


def bounded_sample(
    rows: DataFrame, n_rows: int, key: str, size: int, seed: int
) -> DataFrame:
    """Sample at most ``size`` of the ``n_rows`` input rows, taking those with the lowest ``key`` hashes.

    Rows are pre-filtered to about twice the sample size, so the final task does not receive ``size``
    candidates from every partition.
    """
    key_hash = shiftrightunsigned(seeded_hash(seed, "sample", key), 1)
    return (
        rows.where(key_hash <= 2**63 * (2 * size + 100) / max(n_rows, 1))
        .orderBy(key_hash)
        .limit(size)
    )


def sample_per_class(
    labelled: DataFrame, key: str, max_per_class: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Return the union of a ``bounded_sample`` for each ``label`` (0 and 1), and both class sizes before sampling."""
    class_filters = [col("label") == label for label in (0, 1)]
    sizes = list(labelled.agg(*map(count_if, class_filters)).first())
    samples = [
        bounded_sample(labelled.where(in_class), size, key, max_per_class, seed)
        for in_class, size in zip(class_filters, sizes)
    ]
    return union_all(samples), sizes
