"""A pair of class-conditional Kneser-Ney word bigram models that share their lowest-order backoff counts.

For class ``c``, with ``disc`` denoting a discounted count::

    P(w | h, c) = disc_c(h, w) / count_c(h)  +  backoff weight * B(w | c)
    B(w | c)    = disc_c(w) / bigram types_c +  backoff weight * shared(w)

As usual in Kneser-Ney, ``B`` uses continuation counts: the number of distinct words that a word follows. Only n-grams
that are significantly more frequent in one class get class-specific probabilities. The counts of rare and neutral
n-grams, and all discounted mass, go to the next lower order, and both classes share the lowest-order distribution.
An n-gram seen in only one class by chance therefore does not bias the likelihood ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    log,
    struct,
    try_divide,
)

from riskframe.functions.arrays import coalesce_batches
from riskframe.llm.batches import Tokens, hash_tokens, mix64, slice_text_batches
from riskframe.llm.frames import map_texts
from riskframe.sources.storage import checkpoint, lean_checkpoint

CLASSES = (0, 1)
DISCOUNT = 0.75
MIN_COUNT = 2
# An n-gram is distinctive if it reaches this log-likelihood ratio for being over MIN_RATE_RATIO times as frequent.
MIN_EVIDENCE = 4.0
MIN_RATE_RATIO = 2.0
# Log ratios are summed in fixed point with this unit, so a text's sums do not depend on other texts in the batch.
RATIO_UNIT = 2.0**-28
# A task groups this many bigrams by word at a time. The most frequent words are salted across tasks to reduce skew.
PACKED_BIGRAMS = 1 << 19
COMMON_WORDS = 256
COMMON_WORD_PARTS = 64
PROBED_TEXTS = 1000

_OCCURRENCES_SCHEMA = "label int, fold int, context long, word long"


def tokenize_words(texts: pa.Array) -> Tokens:
    """Tokenize texts into hashed lowercase words, dropping punctuation."""
    return hash_tokens(pc.utf8_lower(texts), with_marks=False)


@dataclass
class ClassModels:
    """Bigram models for both classes. Arrays have one row per class and a last column for out-of-vocabulary words."""

    vocabulary: np.ndarray
    word_probability: np.ndarray
    backoff_weight: np.ndarray
    bigrams: np.ndarray
    bigram_probability: np.ndarray

    def __post_init__(self) -> None:
        self._word_index, self._bigram_index = pd.Index(self.vocabulary), pd.Index(
            self.bigrams
        )

    def probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return ``P(word | context)`` per class, given vocabulary indices; -1 is an unknown word or no context."""
        result = self.backoff_weight.take(context, axis=1) * self.word_probability.take(
            word, axis=1
        )
        bigram_idx = self._bigram_index.get_indexer(_bigram_keys(context, word))
        matched = np.flatnonzero(bigram_idx >= 0)
        result[:, matched] += self.bigram_probability[:, bigram_idx[matched]]
        return result

    def margins(
        self, texts: pa.Array, passage_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count, overall margin and highest passage margin.

        A margin is the mean per-word log-likelihood ratio of class 1 to class 0, or 0 for a text without words.
        Passages are sliding windows of ``passage_words`` words ending at each word, zero-padded at the text's start.
        """
        tokens = tokenize_words(texts)
        word = self._word_index.get_indexer(tokens.hashes.view(np.int64))
        context = np.full_like(word, -1)
        followers = tokens.followers
        context[followers] = word[followers - 1]
        prob_0, prob_1 = self.probabilities(context, word)
        cumulative = np.append(
            0, np.rint(np.log(prob_1 / prob_0) / RATIO_UNIT).astype(np.int64).cumsum()
        )

        bounds = np.searchsorted(tokens.text, np.arange(len(texts) + 1))
        n_words = np.diff(bounds)
        best = np.zeros(len(texts), np.int64)
        starts = np.maximum(
            np.arange(len(word)) + 1 - passage_words, bounds[tokens.text]
        )
        best[n_words > 0] = np.maximum.reduceat(
            cumulative[1:] - cumulative[starts], bounds[:-1][n_words > 0]
        )
        overall = np.diff(cumulative[bounds]) / np.maximum(n_words, 1)
        return n_words, overall * RATIO_UNIT, best / passage_words * RATIO_UNIT


def _bigram_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix64(((context + 1) << 32 | (word + 1)).view(np.uint64))


def fit_class_models(
    examples: DataFrame, folds: int, max_entries: int, ratios_only: bool = False
) -> list[ClassModels]:
    """Fit on rows of ``text``, ``label`` and ``fold``: model ``f`` holds out fold ``f``, and the last uses all rows.

    Counts are aggregated in Spark. The full bigram table is several times larger than the texts, so it is computed
    twice rather than persisted. N-grams below ``MIN_COUNT`` stay in the backoff mass. The rest are counted before they
    are collected, and a model with more than ``max_entries`` words or bigrams raises ``MemoryError``.

    A word that is not distinctive, alone or in a bigram, has the same likelihood ratio as an unknown word. With
    ``ratios_only`` such words are treated as unknown, which prunes most of the vocabulary without changing any margin.
    """
    filters = {
        f"{model}_{c}": f"label = {c} AND fold != {model}"
        for model in range(folds + 1)
        for c in CLASSES
    }
    counts = [
        expr(f"count_if({predicate}) AS n{suffix}")
        for suffix, predicate in filters.items()
    ]

    def unpivot_by_model(df: DataFrame, keys: list[str], *prefixes: str) -> DataFrame:
        def build_model_struct(model: int) -> Column:
            fields = [
                col(f"{prefix}{model}_{c}").alias(f"{prefix}{c}")
                for prefix in prefixes
                for c in CLASSES
            ]
            return struct(lit(model).alias("model"), *fields)

        return df.select(
            *keys, inline(array(*map(build_model_struct, range(folds + 1))))
        )

    bigrams = (
        _occurrences_by_word(examples).groupBy("word", "part", "context").agg(*counts)
    )
    types = [expr(f"count_if(n{suffix} > 0) AS n{suffix}") for suffix in filters]
    tokens = [expr(f"sum(n{suffix}) AS seen{suffix}") for suffix in filters]
    words = unpivot_by_model(
        lean_checkpoint(bigrams.groupBy("word").agg(*types, *tokens)),
        ["word"],
        "n",
        "seen",
    )
    sums = [
        expr(sql)
        for c in CLASSES
        for sql in (f"sum(seen{c}) AS tokens{c}", f"sum(n{c}) AS types{c}")
    ]
    totals = checkpoint(words.groupBy("model").agg(*sums))

    def filter_frequent(df: DataFrame, total_prefix: str) -> DataFrame:
        df = df.where(f"n0 + n1 >= {MIN_COUNT}").join(broadcast(totals), "model")
        return df.withColumn("distinctive", _is_distinctive(total_prefix)).drop(
            *totals.columns[1:]
        )

    def check_size(entries: DataFrame) -> DataFrame:
        entries = lean_checkpoint(entries)
        if any(
            n_entries > max_entries
            for _, n_entries in entries.groupBy("model").count().collect()
        ):
            raise MemoryError(
                f"a language model has over {max_entries} entries; allow more with max_entries"
            )
        return entries

    repeated = bigrams.where(f"n{folds}_0 + n{folds}_1 >= {MIN_COUNT}")
    distinctive = check_size(
        filter_frequent(
            unpivot_by_model(repeated, ["context", "word"], "n"), "tokens"
        ).where("distinctive")
    )
    words = filter_frequent(words.select("model", "word", "n0", "n1"), "types")
    if ratios_only:
        paired = distinctive.selectExpr(
            "model", "explode(array(context, word)) AS word", "true AS paired"
        ).distinct()
        words = (
            words.join(broadcast(paired), ["model", "word"], "left")
            .where("distinctive OR paired")
            .drop("paired")
        )

    occurrences = map_texts(examples, _document_bigrams, _OCCURRENCES_SCHEMA)
    matched = occurrences.join(
        broadcast(distinctive.select("context").distinct()), "context", "left_semi"
    )
    contexts = unpivot_by_model(
        matched.groupBy("context").agg(*counts), ["context"], "n"
    )
    distinctive = distinctive.join(
        contexts.withColumnsRenamed({f"n{c}": f"after{c}" for c in CLASSES}),
        ["model", "context"],
    )

    tables = [
        df.toArrow().to_pandas() for df in (totals, check_size(words), distinctive)
    ]
    return [
        _estimate(*(table[table.model == model] for table in tables))
        for model in range(folds + 1)
    ]


def _occurrences_by_word(examples: DataFrame) -> DataFrame:
    """Return all ``_document_bigrams``, partitioned by ``word`` and ``part``, a salt derived from word and context.

    Bigrams are shuffled as one list per word, which is far more compact than one row each. The first few texts are
    used to detect hot words that need salting. This only affects load balancing, never the counts.
    """
    counts = (
        map_texts(examples.limit(PROBED_TEXTS), _document_bigrams, _OCCURRENCES_SCHEMA)
        .groupBy("word")
        .count()
    )
    hot_words = (
        counts.orderBy(desc("count")).limit(COMMON_WORDS).toArrow()["word"].to_numpy()
    )

    def pack_by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(_document_bigrams(batches), PACKED_BIGRAMS):
            label, fold, context, word = (column.to_numpy() for column in batch.columns)
            salt = context % COMMON_WORD_PARTS * pd.Index(word).isin(hot_words)
            order = np.lexsort((context, salt, word))
            word, salt = word[order], salt[order]
            starts = np.flatnonzero(
                np.append(True, (word[1:] != word[:-1]) | (salt[1:] != salt[:-1]))
            )
            offsets = np.append(starts, len(word)).astype(np.int32)
            fold_label = pa.array((2 * fold + label)[order]).cast(pa.int16())
            lists = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (context[order], fold_label)
            ]
            yield pa.record_batch(
                [word[starts], salt[starts], *lists],
                ["word", "part", "contexts", "origins"],
            )

    packed = map_texts(
        examples,
        pack_by_word,
        "word long, part long, contexts array<long>, origins array<short>",
    )
    rows = packed.repartition("word", "part").selectExpr(
        "word", "part", "inline(arrays_zip(contexts, origins))"
    )
    return rows.selectExpr(
        "word",
        "part",
        "contexts AS context",
        "origins % 2 AS label",
        "origins DIV 2 AS fold",
    )


def _document_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct bigrams, so that repeats within a document count only once."""
    for batch in slice_text_batches(batches):
        tokens = tokenize_words(batch["text"])
        context = np.zeros_like(tokens.hashes)
        followers = tokens.followers
        context[followers] = tokens.hashes[followers - 1]
        dedup_keys = mix64(mix64(context + tokens.text.view(np.uint64)) + tokens.hashes)
        _, first_idx = np.unique(dedup_keys, return_index=True)
        bigrams = batch.select(["label", "fold"]).take(tokens.text[first_idx])
        bigrams = bigrams.append_column(
            "context", pa.array(context[first_idx].view(np.int64))
        )
        yield bigrams.append_column(
            "word", pa.array(tokens.hashes[first_idx].view(np.int64))
        )


def _is_distinctive(total_prefix: str) -> Column:
    """Apply a one-sided binomial likelihood-ratio test to counts ``n0`` and ``n1``, in both directions."""

    def is_overrepresented(c: int) -> Column:
        observed = col(f"n{c}")
        other = col(f"n{1 - c}")
        scaled_total = MIN_RATE_RATIO * col(f"{total_prefix}{c}")
        expected = (observed + other) * try_divide(
            scaled_total, scaled_total + col(f"{total_prefix}{1 - c}")
        )
        terms = [(observed, expected), (other, observed + other - expected)]
        log_ratio = sum(
            coalesce(count * log(try_divide(count, mean)), lit(0.0))
            for count, mean in terms
        )
        return (observed > expected) & (log_ratio >= MIN_EVIDENCE)

    return is_overrepresented(0) | is_overrepresented(1)


def _estimate(
    totals: pd.DataFrame, words: pd.DataFrame, bigrams: pd.DataFrame
) -> ClassModels:
    def stack_classes(table: pd.DataFrame, prefix: str) -> np.ndarray:
        return np.array([table[f"{prefix}{c}"] for c in CLASSES], np.float64)

    words = words.sort_values("word")
    bigrams = bigrams.sort_values(["context", "word"])
    types = stack_classes(totals, "types").sum(axis=1, keepdims=True)
    counts = stack_classes(words, "n")
    class_mass = np.maximum(counts - DISCOUNT, 0) * words.distinctive.to_numpy(bool)
    shared_mass = np.append(
        (counts - class_mass).sum(axis=0), types.sum() - counts.sum() + 1
    )
    class_mass = np.pad(class_mass, [(0, 0), (0, 1)]) / np.maximum(types, 1)
    word_probability = (
        class_mass
        + (1 - class_mass.sum(axis=1, keepdims=True)) * shared_mass / shared_mass.sum()
    )

    vocabulary = pd.Index(words.word)
    bigrams = bigrams[bigrams.context.isin(vocabulary) & bigrams.word.isin(vocabulary)]
    context = vocabulary.get_indexer(bigrams.context)
    word = vocabulary.get_indexer(bigrams.word)
    bigram_prob = np.maximum(stack_classes(bigrams, "n") - DISCOUNT, 0) / np.maximum(
        stack_classes(bigrams, "after"), 1
    )
    backoff_weight = 1.0 - np.array(
        [np.bincount(context, mass, len(vocabulary) + 1) for mass in bigram_prob]
    )
    return ClassModels(
        vocabulary.to_numpy(),
        word_probability,
        backoff_weight,
        _bigram_keys(context, word),
        bigram_prob,
    )
