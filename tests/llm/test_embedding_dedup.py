"""Tests for embedding deduplication. Apart from the shared table, all vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import embedding_dedup, frames, queries
from riskframe.llm.embedding_dedup import _filter_first_collisions, embedding_components
from riskframe.llm.lattice import NEIGHBOURS, LatticeTables, decode_e8
from riskframe.llm.vector_codes import VectorCodec
from riskframe.sources.storage import create_local_dataframe
from tests.llm.support import min_reachable_ids, with_clashing_columns
from tests.support import assert_same_rows, records


def table(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine, rng: np.random.Generator) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - np.square(cosine)) * orthogonal


def reference_dedup(ids, vectors: np.ndarray) -> list[tuple]:
    adjacency = units(vectors) @ units(vectors).T >= 0.95
    rows = zip(
        ids, (adjacency.sum(axis=1) - 1).tolist(), min_reachable_ids(ids, adjacency)
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in rows
    ]


def test_decode_e8_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = decode_e8(points)
    assert len(NEIGHBOURS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    min_neighbour_distances = np.linalg.norm(
        (points - nearest)[:, None] - NEIGHBOURS, axis=2
    ).min(axis=1)
    assert (np.linalg.norm(points - nearest, axis=1) <= min_neighbour_distances).all()


@pytest.mark.parametrize("n_buckets", [1, 20_000])
def test_planned_tables_meet_recall_at_threshold_with_few_false_positives(n_buckets):
    rng = np.random.default_rng(1)
    originals = units(rng.normal(size=(1000, 64)))
    vectors = np.vstack([originals, rotate_vectors(originals, 0.95, rng)])
    rows = np.arange(1000)
    tables = LatticeTables.plan(0.95, 0.99, n_buckets, probes=24, seed=0)

    def compute_collision_rate(paired_rows: np.ndarray) -> float:
        return 1 - len(
            _filter_first_collisions(vectors, rows, paired_rows, tables, tables.count)
        ) / len(rows)

    assert (
        compute_collision_rate(rows + 1000) >= 0.975
        and compute_collision_rate(np.roll(rows, 1)) < 0.02
    )
    assert (
        tables.count
        < LatticeTables.plan(0.95, 0.99, n_buckets, probes=0, seed=0).count / 2
    )


@pytest.mark.parametrize(
    "length, threshold, code_bytes", [(3, 0.95, 3), (64, 0.95, 64), (64, 0.999, 128)]
)
def test_quantised_vectors_give_tight_distance_bounds(length, threshold, code_bytes):
    rng = np.random.default_rng(4)
    codec = VectorCodec(threshold)
    rows = np.arange(2000)
    originals = units(rng.standard_t(2, (2000, length)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.9, 1, (2000, 1)), rng)]
    )
    encoded = pa.table(codec.encode(vectors), ["code", "slack"])
    [(_, codes)] = codec.decode(encoded)
    lower, upper = codes.distance_bounds(rows, rows + 2000)
    distance = np.linalg.norm(vectors[:2000] - vectors[2000:], axis=1)
    assert (
        (lower < distance).all()
        and (distance < upper).all()
        and len(encoded["code"][0].as_py()) == code_bytes
    )
    assert (upper - lower).max() < codec.link_distance / 3


@pytest.mark.parametrize("broadcast_doubts", [0, 10**6])
def test_anisotropic_vectors_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, broadcast_doubts
):
    monkeypatch.setattr(embedding_dedup, "BROADCAST_VERDICTS", broadcast_doubts)
    rng = np.random.default_rng(5)
    originals = rotate_vectors(
        np.repeat(units(rng.normal(size=(1, 64))), 600, axis=0), math.sqrt(0.8), rng
    )
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(originals, rng.uniform(0.94, 0.96, (600, 1)), rng),
            originals[:50],
        ]
    )
    actual = embedding_components(
        table(spark, enumerate(vectors.tolist())), recall=1 - 1e-6
    )
    assert_same_rows(actual, reference_dedup(list(range(len(vectors))), vectors))


def test_query_matches_brute_force(spark, data_dir):
    rows = records(data_dir, "embeddings")
    expected = reference_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert_same_rows(queries.near_duplicate_embeddings(spark, data_dir), expected)


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    originals = units(rng.normal(size=(800, 64)))
    cosines = np.repeat([0.950001, 0.949999], 400)[:, None]
    vectors = np.vstack([originals, 3 * rotate_vectors(originals, cosines, rng)])
    actual = (
        embedding_components(table(spark, enumerate(vectors.tolist())))
        .toPandas()
        .sort_values("vec_id")
    )
    links_above = actual.n_links[:400]
    links_below = actual.n_links[400:800]
    assert (
        links_above.mean() >= 0.98 and links_above.max() == 1 and links_below.max() == 0
    )


def test_links_are_counted_once_across_duplicates_clusters_and_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_GROUPS", 0)
    monkeypatch.setattr(frames, "MIN_ROWS_PER_SALT", 10)
    rng = np.random.default_rng(3)
    centre = np.repeat(units(rng.normal(size=(1, 16))), 300, axis=0)
    tight_cluster = rotate_vectors(centre, 0.995, rng)
    loose_cluster = rotate_vectors(centre, rng.uniform(0.93, 0.99, (300, 1)), rng)
    arc = np.zeros((12, 16))
    arc[:, 0], arc[:, 1] = np.cos(0.25 * np.arange(12)), np.sin(0.25 * np.arange(12))
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            arc,
            tight_cluster[:3],
            np.repeat(loose_cluster[:1], 300, 0),
            rng.normal(size=(100, 16)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    actual = embedding_components(
        table(spark, zip(ids, vectors.tolist())), recall=1 - 1e-7, chunk_rows=64
    )
    assert_same_rows(actual, reference_dedup(ids, vectors))


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300] * 2),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (None, None)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 22, 23, None]]
    duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(embedding_components(table(spark, rows)), singletons + duplicates)


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [])).collect() == []
