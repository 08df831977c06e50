"""Shared storage utilities: scratch folders, reliable checkpoints and small JSON documents.

Paths are resolved through the Hadoop FileSystem API, so they can point to any storage the cluster can access.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="riskframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_root(spark)}/riskframe/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint on shared storage, so it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def lean_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files without waiting for garbage collection."""
    # Use a separate plan so that no other consumer of ``df`` depends on the deleted shuffle files.
    isolated_df = df.select("*")
    checkpointed_df = checkpoint(isolated_df)
    isolated_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def temporary_checkpoints() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``lean_checkpoint`` wrapper whose checkpoint files are deleted on exit.

    Intended for large DataFrames that are only read inside the ``with`` block.
    """
    checkpoint_locations: list[tuple[Any, Any]] = []

    def create_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = lean_checkpoint(df)
        checkpoint_locations.append(
            _get_filesystem_and_path(
                df.sparkSession,
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )
        )
        return checkpointed_df

    try:
        yield create_checkpoint
    finally:
        for fs, hadoop_path in checkpoint_locations:
            fs.delete(hadoop_path, True)


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames, and unpersist them on exit.

    Use it in place of ``checkpoint`` for work that completes inside the ``with`` block.
    """
    cached_dfs: list[DataFrame] = []

    def cache(df: DataFrame) -> DataFrame:
        cached_dfs.append(df.persist())
        return df

    try:
        yield cache
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. Raises ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def get_encoded_file_name(spark: SparkSession, path: str) -> str:
    """Return the URL-encoded file name, as Spark reports it in ``_metadata.file_name``."""
    return (
        _get_filesystem_and_path(spark, path)[1].toUri().getRawPath().rpartition("/")[2]
    )


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read only the first line of a plain or compressed text file, or return ``None`` if it is empty."""
    jvm, (fs, hadoop_path) = spark._jvm, _get_filesystem_and_path(spark, path)
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(spark._jsc.hadoopConfiguration())
    codec = codec_factory.getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        reader = getattr(jvm, "java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(getattr(jvm, "java.io.BufferedReader")(reader)) as buffered_reader:
            return buffered_reader.readLine()


def next_sequence_number(spark: SparkSession, folder: str, prefix: str) -> int:
    """Return the next sequence number for ``folder/<prefix><number>`` paths, ignoring any ``_suffix``."""
    paths = glob_paths(spark, f"{folder}/{prefix}[0-9]*")
    return (
        max(
            (int(path.rpartition(prefix)[2].partition("_")[0]) for path in paths),
            default=0,
        )
        + 1
    )


def next_numbered_folder(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return the next subfolder path in sort order. A random suffix prevents collisions between concurrent writers."""
    return f"{folder}/{prefix}{next_sequence_number(spark, folder, prefix):08d}_{uuid.uuid4().hex[:8]}"


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Move this job's staged output to ``target`` unless it already exists, and return whether it was moved."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        return False
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_document(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(content, indent=2))


def commit_document(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a new JSON file, so it can serve as a commit marker."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_document(spark, temp_path, content)
    if not move_if_absent(spark, temp_path, path):
        raise FileExistsError(path)


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, or return ``None`` if it is missing or malformed, such as after a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def fingerprint(content: Any) -> str:
    """Return a short, deterministic hash of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()[:20]


def get_or_create_folder(
    spark: SparkSession, folder: str, name: str, populate: Callable[[str], None]
) -> str:
    """Return the subfolder from an earlier run, or create it with ``populate``. Incomplete attempts are ignored."""
    pointer_path = f"{folder}/{name}.json"
    subfolder = read_document(spark, pointer_path)
    if subfolder is None:
        subfolder = f"{name}-{uuid.uuid4().hex}"
        populate(f"{folder}/{subfolder}")
        write_document(spark, pointer_path, subfolder)
    return f"{folder}/{subfolder}"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only Parquet table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_local_dataframe(spark, [], schema)
    )
