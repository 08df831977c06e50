import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from riskframe.llm import queries
from riskframe.llm.quality import (
    REFERENCE_NGRAMS,
    fit_log_ratios,
    importance_resample,
    resampled_rows,
    profile_distinct_texts,
)
from riskframe.sources.tables import read_table
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.support import assert_same_rows, physical_plan


def fitted(docs, target_condition: str, **options) -> np.ndarray:
    return fit_log_ratios(
        docs, profile_distinct_texts(docs, docs.where(target_condition)), **options
    )


def reference_sampling_key(doc_id: int, mean_log_ratio: float) -> float:
    stream_seed = xxh64_intdigest(b"gumbel:0", 42)
    uniform = (
        (xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), stream_seed) >> 12)
        + 0.5
    ) / 2**52
    return REFERENCE_NGRAMS * mean_log_ratio - math.log(-math.log(uniform))


def test_resampling_filters_held_out_documents_by_quality(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    sampling_params = queries.fit_quality_sampling(
        docs, read_table(spark, data_dir, "labels").where("doc_id % 2 = 0")
    )
    scored = (
        importance_resample(docs, *sampling_params)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    retention_rates = scored[scored.doc_id % 2 == 1].groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.2


def test_quality_sample_matches_gumbel_top_k_at_positive_label_rate(spark, tiny_dir):
    result = queries.quality_sample(spark, tiny_dir).toPandas().set_index("doc_id")
    keys = pd.Series(
        {
            doc_id: reference_sampling_key(doc_id, mean)
            for doc_id, mean in (result.log_weight / result.n_grams).items()
        }
    )
    positive_labels = read_table(spark, tiny_dir, "labels").where("quality = 1")
    original_ids = (
        profile_distinct_texts(
            read_table(spark, tiny_dir, "documents"), positive_labels
        )
        .where("is_original")
        .toPandas()
        .id
    )
    labels = pd.read_parquet(f"{tiny_dir}/labels.parquet")
    k = math.ceil(
        labels.quality[labels.doc_id.isin(original_ids)].mean()
        * keys[original_ids].count()
    )
    assert len(result) == 200 and list(result.gumbel_key) == pytest.approx(
        list(keys), nan_ok=True
    )
    assert list(result.kept) == list(keys >= keys[original_ids].nlargest(k).min())


def test_gumbel_noise_ranks_equal_weights_and_ties_at_cutoff_are_kept(spark):
    ranked_ids = sorted(
        range(30), key=lambda doc_id: -reference_sampling_key(doc_id, 0)
    )
    docs = documents(
        spark,
        [
            (doc_id, "one text")
            for doc_id in [*range(30), ranked_ids[9], ranked_ids[9], ranked_ids[10]]
        ],
    )
    for size in (10, 11, 1 / 3):
        sampled = (
            importance_resample(docs, np.zeros(1), size).where("kept").select("doc_id")
        )
        assert_same_rows(sampled, zip([*ranked_ids[:10], ranked_ids[9], ranked_ids[9]]))


def test_weights_match_ngram_likelihood_ratios(spark):
    texts = [
        "the cat sat , the end",
        "the dog sat",
        "buy ! now ! the cat",
        "the cat sat",
    ]
    ngrams = [[*words, *zip(words, words[1:])] for words in map(str.split, texts)]
    raw_counts = Counter(sum(ngrams, []))
    target_counts = Counter(sum(ngrams[:2], []))
    target_fraction = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log(
                (target_counts[ngram] + 2) / (raw_counts[ngram] * target_fraction + 2)
            )
            for ngram in doc_ngrams
        )
        for doc_ngrams in ngrams
    ]

    docs = documents(spark, enumerate(texts))
    scored = importance_resample(
        docs, fitted(docs, "doc_id < 2", smoothing=2), size=1.0
    )
    assert_same_rows(
        scored.select("doc_id", "n_grams", "log_weight"),
        zip(range(4), map(len, ngrams), expected),
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_text_is_counted_once_and_is_target_if_any_duplicate_is(
    spark, many_partitions, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("riskframe.llm.quality.BROADCAST_VERDICTS", broadcast_keys)
    originals = [(doc_id, generate_text(doc_id)) for doc_id in range(6)]
    duplicates = [(doc_id, generate_text(doc_id % 3)) for doc_id in range(6, 300)]
    duplicates += [
        (doc_id, f"{generate_text(4)} variant{doc_id}") for doc_id in range(400, 600)
    ]
    unique_docs = documents(spark, originals)
    duplicated_docs = documents(
        spark,
        [
            *originals,
            *duplicates,
            originals[3],
            (None, generate_text(0)),
            (300, None),
            (301, None),
        ],
    )
    expected = fitted(unique_docs, "doc_id IN (0, 1, 4)")
    log_ratios = fitted(duplicated_docs, "doc_id IN (0, 4, 6, 9, 151)")
    assert expected.any() and np.array_equal(log_ratios, expected)


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = documents(
        spark,
        [(doc_id, "two three" if doc_id % 2 else "one") for doc_id in range(20_000)],
    )
    # Scale the n-gram log ratios so the longer text has 4x the weight of the shorter one at the reference length.
    log_ratios = (fitted(docs, "doc_id = 1") > 0) * math.log(4) / REFERENCE_NGRAMS
    sampled = importance_resample(docs, log_ratios, size=500).where("kept").toPandas()
    assert len(sampled) == 500 and (sampled.n_grams == 3).mean() == pytest.approx(
        0.8, abs=0.06
    )


@pytest.mark.parametrize("sample_size", [21 / 81, 21])
def test_keeps_long_clean_text_and_drops_short_spam(spark, sample_size):
    # Synthetic spam documents.
    spam_rows = [(doc_id, f"buy ! now ! {doc_id}") for doc_id in range(100, 160)]
    docs = documents(
        spark,
        [
            *((doc_id, generate_text(doc_id, 500)) for doc_id in range(20)),
            (20, generate_text(20, 30_000)),
            *spam_rows,
        ],
    )
    log_ratios = fitted(docs, "doc_id < 20")
    scored = (
        importance_resample(docs, log_ratios, sample_size)
        .toPandas()
        .set_index("doc_id")
    )
    assert scored.log_weight.idxmin() == 20 and scored.log_weight[20] / scored.n_grams[
        20
    ] > math.log(0.95)
    assert sorted(scored.index[scored.kept]) == list(range(21))
    assert_same_rows(
        resampled_rows(docs, log_ratios, sample_size), docs.where("doc_id <= 20")
    )


@pytest.mark.parametrize("sample_size, n_kept", [(1.0, 8), (0, 0), (1000, 8)])
def test_all_nonempty_edge_case_rows_are_eligible_without_targets(
    spark, sample_size, n_kept
):
    docs = documents(spark, edge_case_documents())
    result = importance_resample(
        docs, fitted(docs, "doc_id IS NULL"), sample_size
    ).toPandas()
    assert (
        len(result) == len(edge_case_documents())
        and result.kept.sum() == n_kept
        and not result.log_weight.any()
    )
    assert (
        sorted(result.doc_id[result.gumbel_key.isna()]) == [1, 2, 3]
        and result.n_grams.max() == 2 * 90_000 - 1
    )


@pytest.mark.parametrize("sample_size", [0, 100, 1000])
def test_resampled_rows_returns_kept_rows_without_shuffle(spark, sample_size):
    docs = documents(
        spark,
        [
            *edge_case_documents()[:3],
            *((doc_id, generate_text(doc_id, 9)) for doc_id in range(10, 300)),
        ],
    )
    log_ratios = np.random.default_rng(0).normal(size=64)
    sampled = importance_resample(docs, log_ratios, sample_size, seed=3).where("kept")
    actual = resampled_rows(docs, log_ratios, sample_size, seed=3)
    assert_same_rows(actual, docs.join(sampled, "doc_id", "left_semi"))
    assert actual.count() == min(sample_size, 290) and "Exchange" not in physical_plan(
        actual
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert importance_resample(docs, fitted(docs, "true"), 1.0).collect() == []
