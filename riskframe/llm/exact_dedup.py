"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame functions only.

The index consists of two Parquet tables in one folder.

``directory`` maps the leading bits of a key (a hash of the text) to a bucket. It starts with one entry and doubles
whenever a bucket exceeds capacity and must be split; buckets that are not split are shared by several entries.

``pages`` holds one entry per document. A bucket is a key range processed by one task, which compares all texts with
the same key byte for byte. Hash collisions are resolved by chaining: each distinct text gets its own ``link`` number.
Splitting cannot shrink a bucket filled by a single hot key, so such keys are salted across overflow pages that are
processed independently. Each overflow page stores one copy of each distinct text for comparison across pages.

A text with a unique key needs no comparison, so a Bloom filter of duplicate keys is used to drop its bytes before
the shuffle. The filter has a fixed size, and a false positive only causes a text to be shuffled unnecessarily.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    expr,
    octet_length,
    rank,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from riskframe.llm.frames import (
    ascii_lower,
    create_indexed_df,
    null_to_empty,
    select_aliased,
)
from riskframe.session import parallelism
from riskframe.sources.storage import checkpoint, new_scratch_path

BUCKET_BYTES = 64 << 20
ENTRY_BYTES = 64
BUCKETS_PER_TASK = 4
# The directory and the overflow keys are broadcast. Each has at most 2 ** MAX_DEPTH entries.
MAX_DEPTH = 20
SPARE_DEPTH = 2
# The Bloom filter of duplicate keys is also broadcast, as at most 2 ** FILTER_DEPTH 64-bit words.
FILTER_DEPTH = 20


def exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    index_folder: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 63,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents with identical text, after lowercasing A-Z if ``fold_case``, and mark the largest id as kept.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. The index is
    written to ``index_folder``, which must be new, or to shared scratch space by default. ``bucket_bytes`` and
    ``key_bits`` affect the index layout but not the result, because texts are compared byte for byte.

    Null text is treated as empty, and long texts are compared in full. Duplicate rows are all counted and returned,
    and exactly one row per group is ``kept``, even if several share the largest id. Null ids rank lowest.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 1 <= key_bits <= 63 or bucket_bytes < 1:
        raise ValueError("key_bits must be from 1 to 63 and bucket_bytes positive")
    spark = docs.sparkSession
    folder = index_folder or new_scratch_path(spark, "hash-index")
    text = ascii_lower(null_to_empty("text")) if fold_case else null_to_empty("text")
    entries = select_aliased(docs, id=id_column, text=text_column).withColumn(
        "text", text.cast("binary")
    )
    key = shiftleft(shiftrightunsigned(xxhash64("text"), 64 - key_bits), 63 - key_bits)
    build_index(entries.withColumn("key", key), folder, bucket_bytes)
    return read_groups(spark, folder).withColumnRenamed("id", id_column)


def build_index(
    entries: DataFrame, folder: str, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Index rows of ``id``, binary ``text`` and non-negative ``key``, using two scans and one shuffle of duplicates."""
    spark = entries.sparkSession
    key_load = F.sum(octet_length("text") + ENTRY_BYTES).alias("load")
    key_stats = checkpoint(
        entries.groupBy("key").agg(key_load, (count("*") > 1).alias("is_repeated"))
    )
    total_bytes = key_stats.agg(F.sum("load")).first()[0] or 0
    n_buckets = max(total_bytes / bucket_bytes, BUCKETS_PER_TASK * parallelism(spark))
    n_buckets = min(n_buckets, 2 ** (MAX_DEPTH - SPARE_DEPTH))
    capacity = max(math.ceil(total_bytes / n_buckets), 1)

    depth_limit = math.ceil(math.log2(n_buckets)) + SPARE_DEPTH
    is_hot_key = col("is_repeated") & (col("load") > capacity)
    load_by_prefix = dict(
        key_stats.where(~is_hot_key)
        .groupBy(_leading_bits(depth_limit))
        .agg(F.sum("load"))
        .collect()
    )
    directory = grow_directory(
        [load_by_prefix.get(prefix, 0) for prefix in range(2**depth_limit)], capacity
    )
    create_indexed_df(spark, directory, "int", "prefix", "bucket").write.parquet(
        f"{folder}/directory"
    )

    hot_keys = key_stats.where(is_hot_key).select(
        "key", ceil(col("load") / capacity).alias("n_pages")
    )
    bucketed = (
        nullify_unique_texts(
            entries.withColumn("text_sha256", sha2("text", 256)),
            key_stats.where("is_repeated"),
        )
        .withColumn("prefix", _leading_bits(len(directory).bit_length() - 1))
        .withColumn("draw", xxhash64("id", spark_partition_id()))
        .join(broadcast(spark.read.parquet(f"{folder}/directory")), "prefix", "left")
        .join(broadcast(hot_keys), "key", "left")
        .selectExpr(
            "bucket",
            "coalesce(1 + pmod(draw, n_pages), 0) AS page",
            "key",
            "id",
            "text_sha256",
            "text",
        )
    )
    _resolve_hash_collisions(bucketed.repartition("bucket", "page")).write.parquet(
        f"{folder}/pages"
    )


def nullify_unique_texts(entries: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Set ``text`` to null where a Bloom filter of ``duplicate_keys`` rules out the ``key``. Entries are not shuffled."""
    word_index = _leading_bits(FILTER_DEPTH).alias("word")
    mask = expr("shiftleft(1L, hash(key, 1) & 63) | shiftleft(1L, hash(key, 2) & 63)")
    bloom_filter = duplicate_keys.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    probed = entries.select("*", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    may_be_duplicate = col("bits").bitwiseAND(mask) == mask
    return probed.withColumn("text", when(may_be_duplicate, col("text"))).select(
        *entries.columns
    )


def grow_directory(loads: Sequence[int], capacity: int) -> list[int]:
    """Return the bucket id of each directory entry, given the loads of a power-of-two number of equal key ranges.

    A bucket id is a 1 bit followed by the bucket's key prefix, so it also encodes the local depth.
    """
    directory = [1]
    while (width := len(loads) // len(directory)) > 1:
        over_capacity = [
            sum(loads[start : start + width]) > capacity
            for start in range(0, len(loads), width)
        ]
        if not any(over_capacity):
            break
        entries = zip(directory, over_capacity)
        directory = [
            2 * bucket + bit if should_split else bucket
            for bucket, should_split in entries
            for bit in (0, 1)
        ]
    return directory


def _leading_bits(depth: int) -> Column:
    return shiftright("key", 63 - depth)


def _resolve_hash_collisions(entries: DataFrame) -> DataFrame:
    """Number each key's distinct texts within a bucket page, and find the largest id for each text."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("text")
    is_first_overflow_copy = (col("page") > 0) & (
        row_number().over(key_window) == rank().over(key_window)
    )
    ranked = entries.select(
        "bucket",
        "page",
        "key",
        "id",
        dense_rank().over(key_window).alias("link"),
        "text_sha256",
        when(is_first_overflow_copy, col("text")).alias("text"),
    )
    group_window = Window.partitionBy("bucket", "page", "key", "link").orderBy(
        desc_nulls_last("id")
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ranked.withColumns(
        {
            "keep_id": F.max("id").over(unbounded_window),
            "group_size": count("*").over(unbounded_window),
            "kept": row_number().over(group_window) == 1,
        }
    )


def read_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every indexed row."""
    pages = spark.read.parquet(f"{folder}/pages")
    overflow = pages.where("page > 0")
    # One row per overflow page and distinct text, regardless of the number of duplicates.
    representatives = overflow.where("text IS NOT NULL")
    text_window = Window.partitionBy("key", "text").orderBy(
        desc_nulls_last("keep_id"), "page"
    )
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = representatives.select(
        "key",
        "page",
        "link",
        F.max("keep_id").over(unbounded_window).alias("keep_id"),
        F.sum("group_size").over(unbounded_window).alias("group_size"),
        (row_number().over(text_window) == 1).alias("holds_kept"),
    )
    overflow = overflow.drop("keep_id", "group_size").join(
        merged, ["key", "page", "link"]
    )
    overflow = overflow.withColumn("kept", col("kept") & col("holds_kept"))
    columns = ["id", "keep_id", "group_size", "kept", "text_sha256"]
    return pages.where("page = 0").select(*columns).union(overflow.select(*columns))
