from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from riskframe.session import map_concurrently
from riskframe.sources import results, storage
from tests.support import assert_same_rows


def test_scratch_paths_are_unique_and_under_checkpoint_root(spark):
    root = storage.get_shared_root(spark)
    assert (
        storage.new_scratch_path(spark, "x").startswith(root)
        and root in spark.sparkContext.getCheckpointDir()
    )
    assert storage.new_scratch_path(spark, "x") != storage.new_scratch_path(spark, "x")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_truncated_document_is_treated_as_missing(spark, tmp_path):
    # The JSON is deliberately truncated to simulate a partial write.
    (tmp_path / "stage.json").write_text('{"result": {"n_ro')
    assert storage.read_document(spark, f"{tmp_path}/stage.json") is None


def test_get_or_create_folder_is_idempotent_and_ignores_interrupted_attempts(
    spark, tmp_path
):
    attempts = []

    def fail_once(folder: str) -> None:
        attempts.append(folder)
        if len(attempts) == 1:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        storage.get_or_create_folder(spark, str(tmp_path), "model", fail_once)
    folders = [
        storage.get_or_create_folder(spark, str(tmp_path), "model", fail_once)
        for _ in range(2)
    ]
    assert len(set(attempts)) == 2 and folders == [attempts[1]] * 2


def test_rewrite_supersedes_only_written_partitions_without_deleting_files(
    spark, tmp_path
):
    def create_df(*rows):
        return storage.create_local_dataframe(spark, rows, "x int, name string")

    # These partition values are deliberate edge cases for path handling.
    unchanged_rows = [(2, "a}b,{c"), (3, "50% *é"), (4, "007")]
    results.write_partitions(
        create_df((1, "plain"), *unchanged_rows), str(tmp_path), "name"
    )
    files_before = set(tmp_path.rglob("*"))
    results.write_partitions(create_df((5, "plain")), str(tmp_path), "name")
    uncommitted_writer = create_df((6, "plain")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/_revisions/revision=3", partitionBy="name")

    assert_same_rows(
        results.read_partitions(spark, str(tmp_path), "name"),
        [(5, "plain"), *unchanged_rows],
    )
    assert files_before <= set(tmp_path.rglob("*"))
    (superseded_path,) = results.superseded(spark, str(tmp_path))
    assert "revision=00000001" in superseded_path and superseded_path.endswith(
        "/name=plain"
    )


def test_direct_parquet_read_cannot_return_superseded_rows(spark, tmp_path):
    for n_rows in (3, 2):
        results.write_result(spark.range(n_rows), str(tmp_path))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))
    assert (
        len(pq.read_table(tmp_path)) == 0
        and results.read_result(spark, str(tmp_path)).count() == 2
    )
    assert (
        results.superseded(spark, str(tmp_path))
        == results.list_revisions(spark, str(tmp_path))[:1]
    )


def test_concurrent_writes_preserve_all_partitions(spark, tmp_path):
    def write_partition(name: str) -> None:
        results.write_partitions(
            storage.create_local_dataframe(spark, [(1, name)], "x int, name string"),
            str(tmp_path),
            "name",
        )

    map_concurrently(spark, write_partition, "abcdef")
    assert_same_rows(
        results.read_partitions(spark, str(tmp_path), "name"),
        [(1, name) for name in "abcdef"],
    )
