from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import queries
from riskframe.llm.mixing import (
    bounded_subset_sum,
    capped_shares,
    fit_budget,
    mix_sources,
)
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.support import assert_same_rows, records


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(rows) -> dict[str | None, tuple[int, float]]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        targets = {name: budget_per_weight * weights[name] for name in sizes} | capped
        if not (
            newly_capped := {
                name: 2.0 * sizes[name]
                for name in sizes
                if targets[name] > 2 * sizes[name]
            }
        ):
            return {name: (sizes[name], targets[name]) for name in sizes}
        capped |= newly_capped


def assert_sizes_and_targets(mixed, rows) -> None:
    targets = reference_targets(rows)
    expected = [(doc_id, size(text), *targets[source]) for doc_id, text, source in rows]
    assert_same_rows(
        mixed.select(["doc_id", "size", "source_size", "target"]), expected
    )
    assert all(
        row["taken"] == row["times"] * row["size"] and row["times"] in (0, 1, 2)
        for row in mixed.to_pylist()
    )


def assert_nearest_to_targets(sampled_sizes, rows) -> None:
    """Assert that, after the full epochs, no subset of documents gets closer to a source's rounded target."""
    for name, (source_size, target) in reference_targets(rows).items():
        reachable_sums = 1
        for _, text, source in rows:
            reachable_sums |= reachable_sums << size(text) * (source == name)
        min_error = min(
            abs(total - round(target) % source_size)
            for total in range(source_size + 1)
            if reachable_sums >> total & 1
        )
        assert abs(sampled_sizes[name] - round(target)) == min_error


def test_source_mix_minimizes_deviation_from_targets(spark, data_dir):
    mixed = queries.source_mix(spark, data_dir).toArrow()
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in records(data_dir, "documents")
    ]
    assert_sizes_and_targets(mixed, rows)
    source_stats = (
        mixed.to_pandas().groupby("source").agg({"taken": "sum", "times": np.ptp})
    )
    assert_nearest_to_targets(source_stats.taken, rows)
    assert source_stats.times.max() == 1


def test_sizes_and_targets_include_all_edge_case_rows(spark):
    mixed = mix_sources(documents(spark, edge_case_documents()), **queries.MIX_SETTINGS)
    assert_sizes_and_targets(mixed.toArrow(), edge_case_documents())


def test_sampling_skewed_length_is_exact_seeded_and_partition_independent(
    spark, many_partitions
):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(0, 5), "hot" if doc_id % 10 else "left out")
            for doc_id in range(10_000)
        ],
    )

    def sample_ids(df, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in mix_sources(df, {"hot": 1}, 0.3, seed=seed)
            .where("times = 1")
            .collect()
        }

    baseline_ids = sample_ids(docs, 0)
    assert len(baseline_ids) == 3000 and all(doc_id % 10 for doc_id in baseline_ids)
    assert np.mean(list(baseline_ids)) == pytest.approx(5000, abs=200)
    assert baseline_ids == sample_ids(docs.repartition(5), 0) != sample_ids(docs, 1)


def test_capped_shares_redistributes_excess():
    weights = [Fraction(3), Fraction(1), Fraction(2), Fraction(0)]
    assert capped_shares(Fraction(120), weights, [10, 100, 70, 50]) == [10, 40, 70, 0]
    assert capped_shares(Fraction(999), weights, [10, 100, 0, 50]) == [10, 100, 0, 0]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_bounded_subset_sum_finds_nearest_sum(histogram, target):
    lengths, counts = np.array(list(histogram.items())).T
    selected_counts = bounded_subset_sum(
        lengths, counts, target, np.random.default_rng(0)
    )
    sums = sorted(
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    )
    assert (selected_counts >= 0).all() and (selected_counts <= counts).all()
    assert selected_counts @ lengths == min(sums, key=lambda total: abs(total - target))


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(3000, 0, -1)
    counts = np.full(3000, 4_000_000)
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert (
        selected_counts @ lengths == budget
        and selected_counts / counts == pytest.approx(1 / 3, abs=0.01)
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), **queries.MIX_SETTINGS).collect() == []
