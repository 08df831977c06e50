"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams: one on known high-quality target documents,
one on the whole raw corpus. A document's importance weight is its likelihood ratio, normalized to a fixed length;
otherwise a long, slightly below-average text would score lower than a short, low-quality one. Adding Gumbel
noise to the normalized log weights and keeping the top k samples k documents by weight, without replacement.

Duplicates would bias both steps by inflating their n-gram counts in the raw corpus and using up the sample.
A profiling step therefore first picks one *original* from each group of exact or near duplicates. Only originals
are counted in the models and towards k, but every row is scored and can be selected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from riskframe.functions.arrays import to_lists
from riskframe.functions.sqltext import ident
from riskframe.llm.batches import hash_tokens, mix64, slice_text_batches
from riskframe.llm.frames import (
    BROADCAST_VERDICTS,
    bounded_sample,
    map_texts,
    select_aliased,
    seeded_hash,
)
from riskframe.operators.joins import deduplicate_by_key, merge_aggregates
from riskframe.operators.order_statistics import order_statistic
from riskframe.sources.storage import checkpoint

# Log weights are normalized to a document of this many n-grams, about 500 words.
REFERENCE_NGRAMS = 1_000
SHINGLE_WORDS, MIN_HASHES = 5, 8


def profile_distinct_texts(
    docs: DataFrame,
    target_ids: DataFrame,
    max_target_documents: int = 500_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per distinct text: its 64-bit ``key``, an ``id``, ``n_rows``, ``is_target`` and ``is_original``.

    A text is a target if any of its rows has an id in ``target_ids``, sampled down to ``max_target_documents`` with
    ``seed`` to bound the broadcast; null ids never match. Each MinHash value is assigned to the first text that has
    it, targets first, and a text is original if it is assigned most of its ``MIN_HASHES`` values. A group of near
    duplicates therefore has about one original, which is a target if any member is.
    """
    targets = bounded_sample(
        select_aliased(target_ids, id=id_column),
        target_ids.count(),
        "id",
        max_target_documents,
        seed,
    )
    df = select_aliased(docs, id=id_column, text=text_column).withColumn(
        "key", xxhash64("text")
    )
    sketches = map_texts(
        df,
        _minhash_batches,
        df.drop("text").schema.add("sketch", ArrayType(LongType())),
    )
    flagged = sketches.join(
        broadcast(targets.distinct().withColumn("is_other", lit(False))), "id", "left"
    )
    first_row = F.min(
        struct(isnull("is_other").alias("is_other"), "id", "sketch")
    ).alias("first")
    texts = flagged.groupBy("key").agg(count("*").alias("n_rows"), first_row)
    texts = checkpoint(texts.select("key", "n_rows", "first.*"))

    hashes = texts.select("is_other", "key", explode("sketch").alias("hash"))
    owners = hashes.groupBy("hash").agg(
        expr("coalesce(min(key) FILTER (WHERE NOT is_other), min(key)) AS key")
    )
    profile = merge_aggregates(
        [texts.drop("sketch"), owners.groupBy("key").count()], ["key"]
    )
    is_original = f"coalesce(count, 0) > {MIN_HASHES // 2} AS is_original"
    return checkpoint(
        profile.selectExpr(
            "key", "id", "n_rows", "NOT is_other AS is_target", is_original
        )
    )


def fit_log_ratios(
    docs: DataFrame,
    profile: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 20.0,
    text_column: str = "text",
) -> np.ndarray:
    """Return the log ratio of the target model's probability to the raw model's for each hash bucket.

    The raw model counts each original in ``profile`` (``profile_distinct_texts`` of ``docs``) once, and the target
    model only those that are targets. Both get ``smoothing`` pseudo-counts per bucket at the target's scale, so an
    n-gram too rare to be expected in the target is neutral. Without any target text, every ratio is 1.
    """
    if buckets < 1 or smoothing <= 0:
        raise ValueError("buckets and smoothing must be positive")
    originals = _select_originals(select_aliased(docs, text=text_column), profile)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets, np.int64)
        for batch in slice_text_batches(batches):
            bucket, text_idx = _hashed_ngrams(batch["text"], buckets)
            is_target = batch["is_target"].to_numpy(zero_copy_only=False)
            counts += np.bincount(
                2 * bucket + is_target[text_idx], minlength=len(counts)
            )
        non_target, target = counts[::2], counts[1::2]
        nonempty = np.flatnonzero(non_target + target)
        yield pa.record_batch(
            {
                "bucket": nonempty,
                "raw": (non_target + target)[nonempty],
                "target": target[nonempty],
            }
        )

    partial_counts = map_texts(
        originals, count_ngrams, "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    raw, target = np.zeros((2, buckets))
    nonempty = totals["bucket"].to_numpy()
    raw[nonempty], target[nonempty] = totals[1].to_numpy(), totals[2].to_numpy()
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + smoothing) / (expected + smoothing))


def importance_resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    size: int | float,
    profile: DataFrame | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample documents by importance weight with Gumbel top-k. ``size`` is k, or the sampling fraction if a float.

    Returns one row per input row: the id, ``n_grams``, ``log_weight``, ``gumbel_key`` and ``kept``. The log weight
    covers the whole text; the key is its mean per n-gram times ``REFERENCE_NGRAMS``, plus noise. With a ``profile``,
    the top k are sampled from the originals, and any other row is kept if its key is at least the k-th. That
    threshold is found by counting rather than sorting.

    Null and blank texts have no n-grams and a null key, and are never kept. Long texts are not truncated. The noise is
    a hash of the id, even if null, so duplicate rows get the same result: rows that tie with the k-th key are all
    kept. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            n_grams, log_weights = _compute_log_weights(
                batch["text"], broadcast_ratios.value
            )
            yield pa.record_batch(
                [batch["id"], batch["key"], n_grams, log_weights], schema.names
            )

    df = select_aliased(docs, id=id_column, text=text_column).withColumn(
        "key", xxhash64("text")
    )
    schema = (
        StructType([*df.drop("text").schema])
        .add("n_grams", "long")
        .add("log_weight", "double")
    )
    gumbel_key = _gumbel_key(try_divide("log_weight", "n_grams"), "id", seed)
    candidates = df = checkpoint(
        map_texts(df, score_batches, schema).withColumn("gumbel_key", gumbel_key)
    )
    if profile is not None:
        join_key = xxhash64("key", "id").alias("entry")
        distinct = df.groupBy(join_key).agg(F.max("gumbel_key").alias("gumbel_key"))
        candidates = checkpoint(
            distinct.join(
                profile.where("is_original").select(join_key).hint("merge"), "entry"
            )
        )

    def get_cutoff_rank(n_keys: int) -> int:
        return (
            max(
                n_keys
                - (
                    math.ceil(round(size * n_keys, 6))
                    if isinstance(size, float)
                    else size
                ),
                0,
            )
            + 1
        )

    cutoff = order_statistic(candidates, "gumbel_key", get_cutoff_rank)
    is_sampled = (
        coalesce(col("gumbel_key") >= cutoff.value, lit(False))
        if cutoff
        else lit(False)
    )
    return (
        df.drop("key").withColumn("kept", is_sampled).withColumnRenamed("id", id_column)
    )


def resampled_rows(
    docs: DataFrame,
    log_ratios: np.ndarray,
    size: int | float,
    profile: DataFrame | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` selected by ``importance_resample``, with all their columns.

    A Gumbel key depends only on its own row. Once the cutoff is known, the sample is therefore a filter on a second
    scan, and no text is shuffled or persisted, regardless of corpus size.
    """
    scored = importance_resample(
        docs, log_ratios, size, profile, seed, id_column, text_column
    )
    cutoff = scored.where("kept").agg(F.min("gumbel_key")).first()[0]
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf("double")
    def mean_log_ratio(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        scores = (
            _compute_log_weights(batch["text"], broadcast_ratios.value)
            for batch in slices
        )
        means = [
            pa.array(log_weights / np.maximum(n_grams, 1), mask=n_grams == 0)
            for n_grams, log_weights in scores
        ]
        return pa.concat_arrays(means)

    return docs.where(
        _gumbel_key(mean_log_ratio(ident(text_column)), ident(id_column), seed)
        >= lit(cutoff)
    )


def _minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with the MinHash sketch of its shingles, or of its key if it is shorter than one shingle."""
    multipliers = mix64(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in slice_text_batches(batches):
        words = hash_tokens(batch["text"], with_marks=False)
        shingles = words.hashes
        for offset in range(1, SHINGLE_WORDS):
            shingles = mix64(shingles[:-1]) + words.hashes[offset:]
        in_same_text = words.text[: len(shingles)] == words.text[SHINGLE_WORDS - 1 :]
        shingles, text_idx = (
            shingles[in_same_text],
            words.text[: len(shingles)][in_same_text],
        )
        starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        sketches = batch["key"].to_numpy().view(np.uint64)[:, None] * multipliers
        sketches[text_idx[starts]] = np.column_stack(
            [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
        )
        yield batch.drop_columns("text").append_column(
            "sketch", to_lists(sketches.view(np.int64))
        )


def _select_originals(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Return one row of ``text`` and ``is_target`` per original.

    If at most ``BROADCAST_VERDICTS`` texts are exact or near duplicates, a broadcast join avoids shuffling the rest.
    Otherwise all are shuffled. The result is the same, and each task shuffles at most one copy of a text.
    """
    df = df.withColumn("key", xxhash64("text"))
    is_unique = expr("n_rows = 1 AND is_original")
    if profile.where(~is_unique).count() > BROADCAST_VERDICTS:
        originals = deduplicate_by_key(df, "key").join(
            profile.where("is_original"), "key"
        )
    else:
        lookup = profile.where(~is_unique | col("is_target"))
        lookup = lookup.select(
            "key", "is_target", "is_original", is_unique.alias("is_lone")
        )
        df = df.join(broadcast(lookup), "key", "left").fillna(
            {"is_target": False, "is_lone": True}
        )
        originals = df.where("is_lone").union(
            deduplicate_by_key(df.where("is_original AND NOT is_lone"), "key")
        )
    return originals.select("text", "is_target")


def _gumbel_key(mean_log_ratio: Column, id_column: str, seed: int) -> Column:
    uniform = (
        shiftrightunsigned(seeded_hash(seed, "gumbel", id_column), 12) + 0.5
    ) / 2**52
    return mean_log_ratio * REFERENCE_NGRAMS - log(-log(uniform))


def _compute_log_weights(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram count and log weight."""
    bucket, text_idx = _hashed_ngrams(texts, len(log_ratios))
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx, log_ratios[bucket], len(texts)
    ).astype(np.float64)


def _hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = hash_tokens(texts, with_marks=True)
    second_idx = tokens.followers
    # Hashing the difference maps all immediate repeats to one bucket, so repetition is detected even for rare words.
    bigram_hashes = mix64(tokens.hashes[second_idx] - tokens.hashes[second_idx - 1])
    bucket = (np.concatenate([tokens.hashes, bigram_hashes]) >> 32) * np.uint64(
        buckets
    ) >> 32
    return bucket.view(np.int64), np.concatenate([tokens.text, tokens.text[second_idx]])
