import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.llm import queries, sharding
from riskframe.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import documents, edge_case_documents
from tests.support import assert_same_rows, physical_plan, records


def round_robin_placements(n_rows: int, n_shards: int) -> list[tuple[int, int]]:
    return [(i % n_shards, i // n_shards) for i in range(n_rows)]


def test_shuffled_shards_assigns_each_document_a_unique_slot(spark, data_dir):
    result = queries.shuffled_shards(spark, data_dir).toArrow()
    texts = {
        row["doc_id"]: row["text"].encode() for row in records(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    assert_same_rows(
        result.select(["shard", "slot"]), round_robin_placements(len(texts), 24)
    )


@pytest.mark.parametrize("max_cells, exchanges", [(30, 1), (29, 2)])
def test_skewed_input_is_shuffled_uniformly_with_one_exchange_per_level(
    spark, max_cells, exchanges
):
    skewed_df = spark.range(0, 8000, 1, 1).union(spark.range(8000, 12_002, 1, 9))
    sharded = shuffle_into_shards(skewed_df, 3, max_cells=max_cells)
    plan = physical_plan(sharded)
    assert (
        plan.count("Exchange") - plan.count("BroadcastExchange") == exchanges
        and "Python" not in plan
    )

    result = sharded.toPandas().sort_values(["shard", "slot"], ignore_index=True)
    assert_same_rows(
        result[["shard", "slot"]].itertuples(index=False),
        round_robin_placements(12_002, 3),
    )
    assert sorted(result.id) == list(range(12_002))
    bin_counts, *_ = np.histogram2d(result.id, result.index, 10)
    assert (
        45 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 130
        and abs(result.id.autocorr()) < 0.04
    )

    def get_shuffled_ids(seed: int) -> list[int]:
        return [
            row.id
            for row in shuffle_into_shards(skewed_df, 3, seed, max_cells)
            .orderBy("shard", "slot")
            .collect()
        ]

    assert get_shuffled_ids(0) == list(result.id) != get_shuffled_ids(1)


@pytest.mark.parametrize("max_cells", [1 << 25, 1])
def test_task_count_matches_input_partition_count(spark, monkeypatch, max_cells):
    monkeypatch.setattr(sharding, "CELLS_PER_FILE", 100)
    monkeypatch.setattr(sharding, "RANKS_PER_ARRAY", 64)
    sharded = shuffle_into_shards(spark.range(0, 14_003, 1, 70), 7, max_cells=max_cells)
    result = sharded.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert_same_rows(
        result[["shard", "slot"]].itertuples(index=False),
        round_robin_placements(14_003, 7),
    )
    assert (
        result.id.nunique() == 14_003
        and result.task.nunique() == 70
        and result.task.value_counts().max() < 280
    )


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    top_left_counts = Counter(
        int(communication_matrix([3, 0, 3], [2, 4], rng)[0, 0]) for _ in range(4000)
    )
    assert [top_left_counts[value] / 4000 for value in range(3)] == pytest.approx(
        [0.2, 0.6, 0.2], abs=0.03
    )


def test_communication_matrix_is_exact_for_tens_of_billions_of_rows():
    matrix = communication_matrix([10**9] * 40, [10**9] * 40, np.random.default_rng(0))
    assert set(matrix.sum(axis=0)) == set(matrix.sum(axis=1)) == {10**9}
    assert matrix.var() == pytest.approx(10**9 / 40 * (39 / 40) ** 2, rel=0.15)


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, edge_case_documents() * 3)
    sharded = shuffle_into_shards(docs.selectExpr("*", "'old' AS slot"), 2)
    assert sharded.columns == [*docs.columns, "slot", "shard"]
    write_shards(sharded, f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(stored.drop("shard", "slot"), docs)
    assert_same_rows(stored.select("shard", "slot"), round_robin_placements(33, 2))
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert set(np.diff(pq.ParquetFile(file).read()["slot"])) <= {1}


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards_leaves_trailing_shards_empty(spark, n_rows):
    sharded = shuffle_into_shards(documents(spark, [(None, None)] * n_rows), 24)
    assert_same_rows(
        sharded.select("shard", "slot"), round_robin_placements(n_rows, 24)
    )
