"""Tests for toxicity scoring. Apart from the shared tables, all texts and "toxic" words are synthetic."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskframe.llm import kneser_ney, queries, toxicity
from riskframe.llm.kneser_ney import fit_class_models, tokenize_words
from riskframe.llm.toxicity import (
    calibrate,
    calibrate_rows,
    fit_toxicity,
    score_toxicity,
)
from riskframe.sources.storage import create_local_dataframe
from tests.brute_force import roc_auc
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where toxic texts contain "grolk" or "sod off" and some non-toxic texts contain "off sod"."""
    suffixes = [
        "grolk {} grolk",
        "sod off {} sod off",
        "off sod {} off sod",
        "{}",
        "{}",
        "{}",
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {suffixes[n % 6].format(generate_text(-n, 10))}")
        for n in range(100, 700)
    ]
    labels = [(n, int(n % 6 < 2)) for n, _ in rows]
    near_duplicates = [
        (n, f"{generate_text(7, 200)} a much copied remark {n}")
        for n in range(1000, 1200)
    ]
    labels += [(n, 1) for n, _ in near_duplicates] + [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 0),
        (4, 0),
        (5, 7),
        (99_999, 1),
    ]
    docs = documents(spark, [*rows, *near_duplicates, *edge_case_documents()])
    return fit_toxicity(
        docs,
        with_clashing_columns(create_local_dataframe(spark, labels, LABELS_SCHEMA)),
    )


def test_held_out_scores_are_accurate_without_label_leakage(spark, data_dir, tmp_path):
    scores = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").merge(scores)
    held_out = labels[labels.held_out]
    assert (
        roc_auc(held_out.toxic, held_out.score) > 0.9
        and (held_out.predicted == held_out.toxic).mean() > 0.93
    )
    assert len(scores) == 1000 and (scores.predicted == (scores.score >= 0.7)).all()

    labels.assign(toxic=labels.toxic ^ labels.held_out.astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{data_dir}/documents.parquet")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    rerun_scores = (
        queries.toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(rerun_scores, scores)


def test_scores_use_words_and_word_order_but_ignore_rare_and_duplicated_text(
    spark, model
):
    suffix_labels = {
        "“GROLK!” w2 Grolk.": 1,
        "sod off w1 sod off": 1,
        "off sod": 0,
        "unseen": 0,
        "a much copied remark": 0,
    }
    docs = documents(
        spark,
        [
            (toxic, f"{generate_text(5000, 40)} {suffix}")
            for suffix, toxic in suffix_labels.items()
        ],
    )
    for row in score_toxicity(docs, model).collect():
        assert row.score > 0.7 if row.doc_id else row.score < 0.3


def test_detects_toxic_passage_in_long_clean_text(spark):
    def build_text(seed: int, toxic: int, n_words: int) -> str:
        return f"{generate_text(seed, n_words)} {'grolk w1 sod off w2 grolk' * toxic} {generate_text(seed + 10_000, n_words)}"

    labels = [(n, int(n % 4 == 0)) for n in range(600)]
    docs = documents(
        spark, [(n, build_text(n, toxic, 20 + n % 7 * 40)) for n, toxic in labels]
    )
    fitted_model = fit_toxicity(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    long_docs = documents(
        spark, [(toxic, build_text(5000, toxic, 20_000)) for toxic in (0, 1)]
    )
    clean_row, toxic_row = sorted(score_toxicity(long_docs, fitted_model).collect())
    assert (
        toxic_row.margin - clean_row.margin < 0.002
        and clean_row.score < 0.3
        and toxic_row.score > 0.7
    )


@pytest.mark.parametrize("passage_words", [1, 3, 32])
def test_margins_match_brute_force_sliding_window(model, passage_words):
    models = model.language_models
    texts = [
        None,
        "grolk",
        "",
        f"{generate_text(1, 50)} sod off",
        f"sod off {generate_text(2, 70)} grolk grolk w1",
        generate_text(3, 9),
        "?",
    ]
    expected = []
    for text in texts:
        hashes = tokenize_words(pa.array([text or ""])).hashes.view(np.int64)
        word_ids = pd.Index(models.vocabulary).get_indexer(hashes)
        clean_log_probs, toxic_log_probs = np.log(
            models.probabilities(np.append(-1, word_ids)[:-1], word_ids)
        )
        log_ratios = toxic_log_probs - clean_log_probs
        passage_margins = [
            log_ratios[: end + 1][-passage_words:].sum() / passage_words
            for end in range(len(word_ids))
        ]
        expected.append(
            (
                len(word_ids),
                log_ratios.sum() / max(len(word_ids), 1),
                max(passage_margins, default=0),
            )
        )
    actual = np.column_stack(models.margins(pa.array(texts), passage_words))
    assert actual == pytest.approx(np.array(expected), abs=1e-7)
    assert not np.any(models.margins(pa.array(["", "?"]), passage_words))


def test_probabilities_are_positive_and_sum_to_one_in_every_context(model):
    models = model.language_models
    word_ids = np.arange(-1, len(models.vocabulary))
    assert len(models.bigrams) > 0
    for context in word_ids:
        probabilities = models.probabilities(np.full_like(word_ids, context), word_ids)
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_probabilities_match_hand_computed_values(spark):
    rows = (
        [("you grolk", 1, 0)] * 12
        + [("you there", 0, 0)] * 12
        + [("hi there", 0, 0), ("hi grolk", 1, 0)]
    )
    (models,) = fit_class_models(
        create_local_dataframe(spark, rows, "text string, label int, fold int"), 1, 1000
    )[1:]
    hashes = tokenize_words(pa.array(["you grolk"])).hashes.view(np.int64)
    you_id, grolk_id = np.searchsorted(models.vocabulary, hashes)[:, None]
    # The pooled continuation count is 9 (eight bigram types plus one for unknown words); "grolk" follows two words.
    backoff_prob = 0.75 / 12 * 2 / 9
    assert models.probabilities(you_id, grolk_id).ravel() == pytest.approx(
        [backoff_prob, 11.25 / 12 + backoff_prob]
    )


def reference_kneser_ney(rows: list[tuple]):
    """Return a function that computes P(word | context, label) directly from the definition, using dictionaries."""
    bigrams = [Counter(), Counter()]
    for text, label, _ in rows:
        bigrams[label].update(set(zip(["", *text.split()], text.split())))
    continuation_counts = [
        Counter(word for _, word in class_bigrams) for class_bigrams in bigrams
    ]
    vocabulary = {
        word
        for word, count in (continuation_counts[0] + continuation_counts[1]).items()
        if count >= 2
    }

    def get_class_specific_count(counts: list[Counter], ngram, label: int) -> float:
        for class_counts, other_counts in (counts, counts[::-1]):
            observed, expected_rate = (
                class_counts[ngram],
                other_counts[ngram],
            ), 2 * class_counts.total() / (
                2 * class_counts.total() + other_counts.total()
            )
            log_likelihood_ratio = sum(
                n * math.log(n / sum(observed) / rate)
                for n, rate in zip(observed, (expected_rate, 1 - expected_rate))
                if n
            )
            if (
                observed[0] > expected_rate * sum(observed)
                and log_likelihood_ratio >= 4
            ):
                return max(counts[label][ngram] - 0.75, 0)
        return 0

    def compute_backoff(word: str, label: int) -> float:
        counts = continuation_counts[0] + continuation_counts[1]
        pooled_counts = {
            token: counts[token]
            - get_class_specific_count(continuation_counts, token, 0)
            - get_class_specific_count(continuation_counts, token, 1)
            for token in vocabulary
        }
        oov_count = counts.total() - sum(counts[token] for token in vocabulary) + 1
        class_probs = {
            token: get_class_specific_count(continuation_counts, token, label)
            / continuation_counts[label].total()
            for token in vocabulary
        }
        return class_probs.get(word, 0) + (
            1 - sum(class_probs.values())
        ) * pooled_counts.get(word, oov_count) / (
            sum(pooled_counts.values()) + oov_count
        )

    def compute_probability(context: str, word: str, label: int) -> float:
        context_count = max(
            sum(n for (first, _), n in bigrams[label].items() if first == context), 1
        )
        class_probs = {
            token: get_class_specific_count(bigrams, (context, token), label)
            / context_count
            for token in vocabulary
            if context in vocabulary
        }
        return class_probs.get(word, 0) + (
            1 - sum(class_probs.values())
        ) * compute_backoff(word, label)

    return compute_probability


def test_probabilities_match_reference_and_exceeding_max_entries_raises(spark):
    rows = [
        (
            f"{generate_text(n, 12)} {['off sod', 'grolk sod off'][n % 2]} {generate_text(-n, 3)}",
            n % 2,
            0,
        )
        for n in range(80)
    ]
    examples = create_local_dataframe(spark, rows, "text string, label int, fold int")
    reference_probability = reference_kneser_ney(rows)
    models = fit_class_models(examples, 1, max_entries=250)[-1]
    words = ["grolk", "sod", "off", "w1", "w30", "unseen"]
    word_to_id = dict(
        zip(
            words,
            pd.Index(models.vocabulary).get_indexer(
                tokenize_words(pa.array(words)).hashes.view("i8")
            ),
        )
    )
    for bigram in product(words, words):
        actual = models.probabilities(
            *(np.array([word_to_id[word]]) for word in bigram)
        ).ravel()
        assert actual == pytest.approx(
            [reference_probability(*bigram, label) for label in (0, 1)]
        )
    with pytest.raises(MemoryError):
        fit_class_models(examples, 1, max_entries=10)


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored = score_toxicity(documents(spark, edge_case_documents()), model).toPandas()
    assert (
        len(scored) == len(edge_case_documents()) and scored.score.between(0, 0.5).all()
    )
    assert (
        list(scored.score[scored.n_words == 0]) == [0, 0, 0]
        and scored.n_words.max() == 90_000
    )
    assert scored.score[scored.n_words == 2].nunique() == 1


def test_calibration_restores_class_prior_from_biased_sample():
    margins = np.tile([0.0, 1.0], 2000)
    labels = np.repeat([0, 1], 2000)
    calibration = calibrate(margins[:, None], labels, class_sizes=[90_000, 10_000])
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (0, np.log(1 / 9)), abs=0.01
    )


def test_calibration_ignores_margin_negatively_correlated_with_label():
    labels = np.repeat([0, 1], 500)
    noise = np.random.default_rng(0).normal(size=(1000, 2))
    correlated_slope, anticorrelated_slope = calibrate(
        labels[:, None] * [2, -2] + noise, labels, class_sizes=[500, 500]
    ).slopes
    assert correlated_slope > 1 and anticorrelated_slope == 0


def test_single_class_or_empty_training_set_gives_constant_scores(spark):
    docs = documents(spark, [(1, "some words"), (2, "more words")])
    empty_docs = documents(spark, [])
    single_class_model = fit_toxicity(
        docs, create_local_dataframe(spark, [(1, 0), (2, 0)], LABELS_SCHEMA)
    )
    assert [
        row.score for row in score_toxicity(docs, single_class_model).collect()
    ] == pytest.approx([0.25, 0.25])
    untrained_model = fit_toxicity(
        empty_docs, create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(docs, untrained_model).first().score == 0.5
        and score_toxicity(empty_docs, untrained_model).collect() == []
    )


def test_training_uses_all_labelled_documents(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BROADCAST_VERDICTS", 100)
    # Each insult appears in ten toxic texts, and all ten are needed for the word to count as class-specific.
    labels = [(n, n % 2) for n in range(12_000)]
    docs = documents(
        spark,
        [
            (n, f"first{n} insult{n // 20}" if toxic else f"first{n} last{n}")
            for n, toxic in labels
        ],
    )
    fitted_model = fit_toxicity(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    scores = score_toxicity(
        documents(spark, [(n, f"unseen insult{n}") for n in range(600)]), fitted_model
    )
    assert (
        scores.where("margin > 0").count()
        == len(fitted_model.language_models.vocabulary)
        == 600
    )


def test_pruning_neutral_words_preserves_margins(spark, monkeypatch):
    rows = [
        (
            f"{generate_text(n, 12)} {['off sod', 'grolk sod off'][n % 2]} {generate_text(-n, 3)}",
            n % 2,
            n % 3,
        )
        for n in range(90)
    ]
    examples = create_local_dataframe(spark, rows, "text string, label int, fold int")
    texts = pa.array(row[0] for row in rows)
    full_models = fit_class_models(examples, 3, 1000)
    monkeypatch.setattr(kneser_ney, "COMMON_WORDS", 2)
    for full, pruned in zip(
        full_models, fit_class_models(examples, 3, 1000, ratios_only=True), strict=True
    ):
        assert len(pruned.vocabulary) < len(full.vocabulary) / 2
        np.testing.assert_allclose(
            pruned.margins(texts, 5), full.margins(texts, 5), atol=1e-8
        )


def test_distributed_calibration_matches_local_calibration(spark):
    labels = np.repeat([0, 1], [900, 100])
    margins = labels[:, None] * [2, 1] + np.random.default_rng(0).normal(size=(1000, 2))
    margins_df = create_local_dataframe(
        spark,
        zip(labels, *margins.T),
        "label int, margin double, passage_margin double",
    )
    actual = calibrate_rows(margins_df.repartition(5), [950, 120])
    expected = calibrate(margins, labels, [950, 120])
    assert [*actual.slopes, actual.intercept] == pytest.approx(
        [*expected.slopes, expected.intercept]
    )
    assert actual.scales == pytest.approx(expected.scales) and min(actual.slopes) > 0
