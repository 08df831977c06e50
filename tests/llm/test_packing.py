import math
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import queries
from riskframe.llm.__main__ import main
from riskframe.llm.packing import assemble_sequences, best_fit, pack_best_fit
from riskframe.llm.tokens import Encoder, token_pieces, tokenizer_path
from riskframe.sources.storage import create_local_dataframe
from tests.llm.support import documents, edge_case_documents, with_clashing_columns
from tests.support import assert_same_rows, records

# Synthetic fragments that cover edge cases in the tokenizer's splitting rules.
FRAGMENTS = [
    *"  \n\t,'",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "a",
    "é",
    "東",
    "1",
    "'s",
    ".",
    "<|endoftext|>",
]
FRAGMENTS += ["Σ", "İ", "\N{COMBINING ACUTE ACCENT}", "S", "×"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_chunks(rows, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        stops = sorted(range(len(ids), 0, -max_length))
        spans = enumerate(zip([0, *stops], stops))
        chunks += [
            (doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes())
            for chunk_index, (start, stop) in spans
        ]
    return chunks


def count_valid_sequences(packed: pd.DataFrame, capacity: int) -> int:
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        packed.offset == end_offsets - packed.length
    ).all() and end_offsets.max() <= capacity
    return packed.sequence_id.nunique()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_packed_sequences_preserves_all_tokens_with_low_padding(spark, data_dir):
    packed = queries.packed_sequences(spark, data_dir).toPandas()
    chunks = reference_chunks(
        [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")], 1024
    )
    actual = packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
        index=False
    )
    assert_same_rows(actual, [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks])
    assert count_valid_sequences(packed, 1024) <= 1.02 * math.ceil(
        packed.length.sum() / 1024
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    chunks = token_pieces(
        documents(spark, edge_case_documents()),
        tokenizer_path(queries.TOKENIZER_FILE),
        512,
        end_id=2,
    )
    packed = pack_best_fit(chunks, 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed.collect()
    ]
    assert_same_rows(actual, reference_chunks(edge_case_documents(), 512))


def test_cli_writes_token_id_sequences(spark, tmp_path):
    rows = [(1, "a longer made-up text"), (2, "short")]
    documents(spark, rows).write.parquet(f"{tmp_path}/in")
    main(["sequences", f"{tmp_path}/in", f"{tmp_path}/out"])
    (*_, first_length, first_ids), (*_, second_ids) = reference_chunks(rows, 1024)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("ids", "offsets"),
        [(first_ids + second_ids, [0, first_length])],
    )


def test_best_fit_prefers_tightest_bin_over_first_fit():
    assert best_fit([6, 7, 3, 4, 10, 1], capacity=10) == (
        [0, 1, 1, 0, 4, 5],
        [0, 0, 7, 6, 0, 0],
    )


def test_underfull_bins_are_merged_hierarchically(spark):
    items = create_local_dataframe(spark, [(3,)] * 90, "length int")
    packed = pack_best_fit(items, capacity=1000, group_items=10).toPandas()
    assert len(packed) == 90 and count_valid_sequences(packed, 1000) == 1


def test_bins_not_promoted_to_next_level_are_emitted_as_sequences(spark):
    lengths = [60] * 300 + np.random.default_rng(0).integers(1, 101, 200).tolist()
    packed = pack_best_fit(
        create_local_dataframe(spark, zip(lengths), "length int"), 100, group_items=64
    ).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    assert count_valid_sequences(packed, 100) <= 1.02 * len(
        set(best_fit(sorted(lengths, reverse=True), 100)[0])
    )


@pytest.mark.parametrize("group_items", [40, 1000])
def test_no_mergeable_sequences_remain_regardless_of_group_size(spark, group_items):
    lengths = [60] * 400 + [45] * 9 + [30] * 3
    packed = pack_best_fit(
        create_local_dataframe(spark, zip(lengths), "length int"),
        100,
        group_items=group_items,
    ).toPandas()
    assert count_valid_sequences(packed, 100) == 405


def test_invalid_lengths_are_unassigned_and_extra_columns_are_preserved(spark):
    items = create_local_dataframe(
        spark,
        [(length, "old") for length in (None, 0, -1, 11, 10, 4)],
        "length int, offset string",
    )
    items = with_clashing_columns(items)
    packed = pack_best_fit(items, 10)
    assert packed.columns == [*items.columns, "sequence_id"]
    actual = packed.selectExpr("length", "offset", "sequence_id IS NOT NULL", "size")
    unassigned = [(length, None, False, "extra") for length in (None, 0, -1, 11)]
    assert_same_rows(
        actual, [*unassigned, (10, 0, True, "extra"), (4, 0, True, "extra")]
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(documents(spark, [])).collect() == []
