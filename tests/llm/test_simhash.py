import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string
from xxhash import xxh64_intdigest

from riskframe.llm import frames, queries, simhash
from riskframe.llm.components import component_roots
from riskframe.sources.storage import create_local_dataframe
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    min_reachable_ids,
)
from tests.support import assert_same_rows, records


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance: int) -> np.ndarray:
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_dedup(rows) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            map("{:016x}".format, fingerprints),
            min_reachable_ids(ids, within_hamming_distance(fingerprints, 4)),
        )
    )


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate random walks of 3 to 6 bit flips per step, so many pairs fall on either side of the Hamming threshold."""
    rng, fingerprints = np.random.default_rng(1), []
    for i in range(count):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(3, 7), replace=False)
        )
        fingerprints.append(
            fingerprints[-1] ^ flip_mask
            if i % 100
            else int(rng.integers(2**64, dtype=np.uint64))
        )
    return np.array(fingerprints, np.uint64)


def test_near_duplicate_documents_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")]
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir), reference_dedup(rows)
    )


def test_components_match_brute_force_on_edge_cases_and_skewed_group(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_GROUPS", 0)
    monkeypatch.setattr(frames, "MIN_ROWS_PER_SALT", 10)
    rows = [
        *edge_case_documents(),
        *((100 + i, f"{generate_text(2, 900)} end{max(i, 150)}") for i in range(200)),
    ]
    actual = simhash.simhash_components(documents(spark, rows))
    assert_same_rows(
        actual.withColumn("fingerprint", format_string("%016x", "fingerprint")),
        reference_dedup(rows),
    )


@pytest.mark.parametrize("size", [1, 4, 9])
def test_shingles_span_chunk_boundaries(monkeypatch, size):
    monkeypatch.setattr(simhash, "STRETCH_BYTES", 3)
    for text in (
        generate_text(3),
        "One  two\vTHREE",
        "a b c d",
        "   a      b ",
        "tie one",
    ):
        assert simhash.fingerprint(text.encode(), size) == reference_fingerprint(
            text, size
        )


@pytest.mark.parametrize("n_pivots, distance", [(1, 4), (32, 4), (32, 9)])
def test_pivot_pruning_has_no_false_negatives(n_pivots, distance):
    fingerprints = clustered_fingerprints(600)
    pivots = np.random.default_rng(2).integers(0, 2**64, n_pivots, np.uint64)
    blocks = simhash.near_pairs(fingerprints, np.zeros(600, np.int64), pivots, distance)
    actual = sorted(tuple(sorted(pair)) for block in blocks for pair in zip(*block))
    assert actual == list(
        zip(*np.nonzero(np.triu(within_hamming_distance(fingerprints, distance), 1)))
    )


def test_splitting_oversized_cells_bounds_size_and_preserves_components(spark):
    fingerprints = np.unique(clustered_fingerprints(800))
    node_ids = fingerprints.view(np.int64).tolist()
    nodes = create_local_dataframe(spark, zip(node_ids), "node bigint")
    assert (
        simhash._bounded_cells(nodes, 4, cell_size=3)
        .groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3
    )

    roots = dict(
        component_roots(
            simhash.hamming_links(nodes, 4, pivots=8, cell_size=3)
        ).collect()
    )
    assert [roots.get(node, node) for node in node_ids] == min_reachable_ids(
        node_ids, within_hamming_distance(fingerprints, 4)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_components(documents(spark, [])).collect() == []
