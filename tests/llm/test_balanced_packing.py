import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import balanced_packing, queries
from riskframe.llm.balanced_packing import (
    AttentionCost,
    assign_by_cost,
    pack_balanced,
    sequence_loads,
    sequence_sizes,
)
from riskframe.llm.packing import assemble_sequences, best_fit
from riskframe.llm.tokens import tokenizer_path
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.llm.test_packing import count_valid_sequences
from tests.support import assert_same_rows, physical_plan, records


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(queries.BALANCED_TOKENIZER_FILE)


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def reference_placements(
    lengths: list[int], capacities: list[int], cost: AttentionCost
) -> list[tuple]:
    pending = [(length, document, 0) for document, length in enumerate(lengths)]
    remaining = list(capacities)
    loads = [0.0] * len(capacities)
    placements = []
    while pending:
        pending.sort(key=lambda chunk: (chunk[0], -chunk[1]))
        length, document, start = pending.pop()
        chunk_length = min(length, max(remaining))
        sequence = min(
            (i for i in range(len(remaining)) if remaining[i] >= chunk_length),
            key=loads.__getitem__,
        )
        placements.append(
            (
                document,
                start,
                chunk_length,
                sequence,
                capacities[sequence] - remaining[sequence],
            )
        )
        remaining[sequence] -= chunk_length
        loads[sequence] += cost.of(chunk_length)
        pending += [(length - chunk_length, document, start + chunk_length)] * (
            chunk_length < length
        )
    return placements


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 70), max_size=40),
    st.integers(1, 50),
    st.sampled_from([0.0, 0.01, 5.0]),
)
def test_heap_assignment_matches_linear_scan(lengths, capacity, quadratic):
    capacities = [capacity] * (sum(lengths) // capacity) + [sum(lengths) % capacity + 1]
    cost = AttentionCost(quadratic=quadratic)
    assert assign_by_cost(lengths, capacities, cost) == reference_placements(
        lengths, capacities, cost
    )


def test_quadratic_cost_prefers_fuller_sequence_with_shorter_chunks():
    def get_last_sequence(quadratic: float) -> int:
        return assign_by_cost(
            [6, 4, 3, 1], [10, 10], AttentionCost(quadratic=quadratic)
        )[-1].sequence

    assert (get_last_sequence(0.0), get_last_sequence(1.0)) == (0, 1)


def test_cost_variance_is_lower_than_best_fit():
    lengths = sorted(
        np.random.default_rng(0).integers(10, 900, 3000).tolist(), reverse=True
    )
    cost = AttentionCost()
    capacities = [2048] * (sum(lengths) // 2048 + 1)
    _, _, chunk_lengths, sequence_ids, _ = np.array(
        assign_by_cost(lengths, capacities, cost)
    ).T
    best_fit_costs = np.bincount(best_fit(lengths, 2048)[0], cost.of(np.array(lengths)))
    assert (
        np.bincount(sequence_ids, cost.of(chunk_lengths)).std()
        < best_fit_costs[best_fit_costs > 0].std() / 4
    )


def test_query_preserves_all_tokens_without_padding(spark, data_dir, tokenizer_file):
    layout = queries.balanced_layout(spark, data_dir)
    assert physical_plan(layout).count("Exchange") == 1
    packed = layout.toPandas().sort_values("start")
    rows = records(data_dir, "documents")
    chunks_by_doc = dict(iter(packed.groupby("doc_id")))
    for row, ids in zip(
        rows,
        reference_token_ids(tokenizer_file, [row["text"] for row in rows]),
        strict=True,
    ):
        chunks = chunks_by_doc[row["doc_id"]]
        assert [*chunks.start, len(ids)] == [0, *chunks.length.cumsum()] and set(
            chunks.doc_tokens
        ) == {len(ids)}
        assert list(chunks.ids_crc32) == [
            zlib.crc32(chunk)
            for chunk in np.split(np.array(ids, "<u4"), chunks.start[1:])
        ]
    n_full, remainder = divmod(int(packed.length.sum()), 2048)
    assert count_valid_sequences(packed, 2048) == n_full + remainder.bit_count()
    assert {
        size.bit_count() for size in packed.groupby("sequence_id").length.sum().tolist()
    } == {1}
    assert (packed.length == packed.doc_tokens).sum() > 0.75 * packed.query(
        "doc_tokens <= 2048"
    ).doc_id.nunique()


def test_edge_case_and_skewed_rows_round_trip_across_tasks_and_windows(
    spark, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(balanced_packing, "MIN_TASK_BYTES", 100_000)
    monkeypatch.setattr(balanced_packing, "SLICE_BYTES", 500)
    rows = [
        *edge_case_documents(),
        *[(7, generate_text(7, 20), "web")] * 200,
        *((i, generate_text(i, i), "web") for i in range(10, 99)),
    ]
    packed = pack_balanced(
        documents(spark, rows),
        tokenizer_file,
        capacity=100,
        end_id=1,
        window_tokens=700,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    chunks = packed.collect()
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, *token)
        for chunk in chunks
        for token in enumerate(
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length].tolist(),
            chunk.start,
        )
    )
    encoded = zip(rows, reference_token_ids(tokenizer_file, [row[1] for row in rows]))
    assert actual == Counter(
        (row[0], len(ids), *token) for row, ids in encoded for token in enumerate(ids)
    )

    task_ids = {
        chunk.sequence_id // balanced_packing.SEQUENCES_PER_TASK
        for chunk in chunks
        if chunk.doc_id == 7
    }
    assert len(task_ids) > 2 and sum(
        len(ids) != 100 for ids in sequences.values()
    ) <= len(task_ids)


def test_sequence_loads_report_no_padding_for_power_of_two_lengths(
    spark, tokenizer_file
):
    def compute_loads(n_documents: int):
        packed = pack_balanced(
            documents(spark, [(1, None)] * n_documents),
            tokenizer_file,
            16,
            1,
            AttentionCost(1, 1),
        )
        return sequence_loads(packed, 16).drop("sequence_id")

    assert_same_rows(compute_loads(20), [(16, 16, 32.0, 0), (4, 4, 8.0, 0)])
    assert_same_rows(compute_loads(3), [(3, 3, 6.0, 13)])


@settings(deadline=None, database=None)
@given(st.integers(0, 5000), st.integers(1, 300))
def test_split_tail_covers_all_tokens_with_distinct_powers_of_two(n_tokens, capacity):
    sizes = sequence_sizes(n_tokens, capacity, split_tail=True)
    tail = sizes[n_tokens // capacity :]
    assert sum(sizes) == n_tokens and len(set(tail)) == len(tail)
    assert all(size.bit_count() == 1 and size < capacity for size in tail)


def test_split_tail_avoids_padding_in_all_tasks(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(balanced_packing, "MIN_TASK_BYTES", 100_000)
    rows = edge_case_documents()
    packed = pack_balanced(
        documents(spark, rows),
        tokenizer_file,
        100,
        1,
        window_tokens=700,
        split_tail=True,
    )
    n_tokens = sum(
        map(len, reference_token_ids(tokenizer_file, [row[1] for row in rows]))
    )
    assert_same_rows(
        sequence_loads(packed, 100).selectExpr("sum(tokens)", "sum(padding)"),
        [(n_tokens, 0)],
    )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_balanced(documents(spark, []), tokenizer_file, 16, 1).collect() == []
