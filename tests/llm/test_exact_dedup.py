from collections import Counter
from hashlib import sha256

import pytest

from riskframe.llm import exact_dedup, queries, queries_sql
from riskframe.llm.exact_dedup import (
    exact_duplicates,
    grow_directory,
    nullify_unique_texts,
)
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.support import assert_same_rows, connect


def reference_dedup(rows, fold_case=True) -> list[tuple]:
    ids_by_content = {}
    for doc_id, text, *_ in rows:
        content = (text or "").encode()
        ids_by_content.setdefault(content.lower() if fold_case else content, []).append(
            doc_id
        )
    expected = []
    for content, ids in ids_by_content.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = sha256(content).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


def test_query_matches_reference_sql(spark, data_dir):
    expected = connect(data_dir).sql(queries_sql.EXACT_DUPLICATE_DOCUMENTS).fetchall()
    assert_same_rows(queries.exact_duplicate_documents(spark, data_dir), expected)


@pytest.mark.parametrize("key_bits, fold_case", [(63, True), (1, True), (6, False)])
def test_byte_comparison_handles_edge_cases_and_hash_collisions(
    spark, key_bits, fold_case
):
    rows = [
        *edge_case_documents(),
        (20, "école"),
        (21, "École"),
        (22, "éCOLE"),
        (22, "éCOLE"),
        (None, "x"),
        (None, "X"),
    ]
    rows += [(100 + i, generate_text(i % 40, 3)) for i in range(100)]
    actual = exact_duplicates(documents(spark, rows), fold_case, key_bits=key_bits)
    assert_same_rows(actual, reference_dedup(rows, fold_case))


def test_skewed_key_is_split_across_overflow_pages(spark, tmp_path, many_partitions):
    rows = [(i, generate_text(i % 2 and i, 10)) for i in range(2000)] + [
        (5000, generate_text(0, 10))
    ] * 20
    actual = exact_duplicates(documents(spark, rows), index_folder=f"{tmp_path}/index")
    assert_same_rows(actual, reference_dedup(rows))

    pages = spark.read.parquet(f"{tmp_path}/index/pages").collect()
    assert max(Counter((entry.bucket, entry.page) for entry in pages).values()) < 100
    directory = dict(spark.read.parquet(f"{tmp_path}/index/directory").collect())
    depth = len(directory).bit_length() - 1
    assert all(directory[entry.key >> 63 - depth] == entry.bucket for entry in pages)


def test_keeps_text_for_duplicate_keys_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_DEPTH", 8)
    entries = spark.range(10_000).selectExpr(
        "id", "shiftrightunsigned(xxhash64(id), 1) AS key", "X'00' AS text"
    )
    has_text = (
        nullify_unique_texts(entries, entries.where("id < 1000"))
        .toPandas()
        .set_index("id")
        .text.notna()
        .sort_index()
    )
    assert (
        len(has_text) == 10_000
        and has_text[:1000].all()
        and has_text[1000:].mean() < 0.03
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_DEPTH", 0)
    rows = [
        *edge_case_documents(),
        *((100 + i, generate_text(i % 700, 10)) for i in range(1000)),
    ]
    assert_same_rows(exact_duplicates(documents(spark, rows)), reference_dedup(rows))


def test_directory_doubles_and_splits_only_overflowing_buckets():
    assert grow_directory([1, 1, 1, 1, 1, 1, 1, 1], capacity=8) == [0b1]
    assert grow_directory([1, 1, 1, 1, 1, 1, 1, 2], capacity=8) == [0b10, 0b11]
    assert grow_directory([1, 1, 1, 1, 1, 1, 5, 5], capacity=8) == [
        *[0b10] * 4,
        0b110,
        0b110,
        0b1110,
        0b1111,
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
