import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import frames
from riskframe.llm.batches import (
    hash_tokens,
    range_pairs,
    slice_text_batches,
    rebatch_by_key,
)
from riskframe.llm.components import UnionFind, component_roots
from riskframe.sources.storage import create_local_dataframe
from tests.llm.support import min_reachable_ids
from tests.support import assert_same_rows

HYPOTHESIS_SETTINGS = settings(max_examples=200, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.text("aaaaab é東.,“« \n", max_size=40), min_size=1, max_size=6
    )
)
def test_token_hashes_match_iff_tokens_match(texts):
    expected = [
        (i, token)
        for i, text in enumerate(texts)
        for token in re.findall(r"\w+|[^\w\s]+", text or "")
    ]
    tokens = hash_tokens(
        pa.array(["skipped", *texts], pa.string())[1:], with_marks=True
    )
    assert tokens.text.tolist() == [i for i, _ in expected]
    words = [token for _, token in expected]
    hashes = tokens.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_batch_slicing_does_not_split_texts():
    texts = ["a" * 5, None, "b" * 50, "", "c" * 9, "d" * 9]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts})], slice_bytes=10
        )
    ]
    assert len(slices) > 1 and list(chain(*slices)) == texts


@pytest.mark.parametrize("chosen_size, most_rows", [(None, 3), ("64m", 12)])
def test_map_texts_preserves_texts_and_uses_small_batches_unless_configured(
    spark, chosen_size, most_rows
):
    session = spark.newSession()
    if chosen_size:
        session.conf.set(frames.BATCH_BYTES_OPTION, chosen_size)

    def compute_lengths(batches):
        return (
            pa.record_batch({"lengths": [pc.binary_length(batch["text"]).to_pylist()]})
            for batch in batches
        )

    texts = session.range(0, 12, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    batches = [
        row.lengths
        for row in frames.map_texts(
            texts, compute_lengths, "lengths array<bigint>"
        ).collect()
    ]
    assert (
        list(chain(*batches)) == [1_000_000] * 12
        and max(map(len, batches)) == most_rows
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert list(chain(*rebatched)) == sorted(keys) and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))


def test_range_pairs_yields_bounded_blocks():
    starts = np.array([0, 3, 3, 1, 9])
    stops = np.array([4, 3, 8, 2, 9])
    blocks = [list(zip(*block)) for block in range_pairs(starts, stops, block=3)]
    assert list(chain(*blocks)) == [
        (i, j) for i in range(5) for j in range(starts[i], stops[i])
    ]
    assert max(map(len, blocks)) <= 5


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=30)
)
def test_union_find_root_is_smallest_node_in_component(edges):
    left, right = np.array(edges).T
    union_find = UnionFind(20)
    adjacency = np.zeros((20, 20), bool)
    union_find.link(left, right)
    adjacency[left, right] = adjacency[right, left] = True
    assert union_find.roots.tolist() == min_reachable_ids(range(20), adjacency)


def test_component_roots_handles_long_path_and_salted_high_degree_node(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_GROUPS", 0)
    monkeypatch.setattr(frames, "MIN_ROWS_PER_SALT", 10)
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    roots = component_roots(
        create_local_dataframe(spark, edges, "node bigint, neighbour bigint")
    )
    assert_same_rows(
        roots,
        [(node, 0) for node in path]
        + [(node, 100) for node in [900, *range(100, 400)]],
    )
