"""Versioned result tables that can be overwritten without deleting data.

Each write creates a new revision under the table, which supersedes earlier revisions once it is committed.
Readers therefore see either the old or the new data, never a mix, and a failed or misconfigured job cannot lose
data. Revisions are stored in a folder with a leading underscore, which Spark, Hive and pyarrow ignore, so a direct
read of the table cannot accidentally include superseded rows. ``superseded`` lists the folders eligible for cleanup.

Each revision is itself a plain table. ``StoredTable`` tracks the current revisions, and ``publishing`` exposes
them to other tools.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract
from pyspark.sql.types import StructType

from riskframe.sources.storage import (
    create_folder,
    create_local_dataframe,
    glob_paths,
    next_numbered_folder,
    qualify_path,
    read_document,
    write_document,
)

logger = logging.getLogger(__name__)

# Options that preserve nulls, empty strings, quotes, line breaks and whitespace across a write/read round trip.
WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# Spark needs a null marker to distinguish an empty CSV field from a quoted empty string. Use a Unicode noncharacter.
READ_OPTIONS = WRITE_OPTIONS | {"csv": WRITE_OPTIONS["csv"] | {"nullValue": "\ufdd0"}}

REVISIONS_DIR = "_revisions"
# Per-revision file that records the format, schema and partition column.
METADATA_FILE = "_description"
BATCH_COLUMN = "batch"

Schema = StructType | str


def list_revisions(spark: SparkSession, path: str) -> list[str]:
    """List the committed revision folders of all tables matching ``path``, oldest first within each table."""
    markers = glob_paths(spark, f"{path}/{REVISIONS_DIR}/revision=*/_SUCCESS")
    return sorted(marker.removesuffix("/_SUCCESS") for marker in markers)


def build_reader(
    spark: SparkSession, schema: Schema | None, file_format: str
) -> DataFrameReader:
    """Return a reader configured for files written by this module."""
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    return reader.schema(schema) if schema else reader


def _write_revision(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    partitions_to_clear: Sequence[str] = (),
) -> str:
    folder = next_numbered_folder(
        df.sparkSession, f"{path}/{REVISIONS_DIR}", "revision="
    )
    metadata = {
        "format": file_format,
        "schema": df.schema.toNullable().jsonValue(),
        "partition_by": partition_by,
    }
    write_document(df.sparkSession, f"{folder}/{METADATA_FILE}", metadata)
    for partition in partitions_to_clear:
        create_folder(df.sparkSession, f"{folder}/{partition}")
    # With a single data column, nulls need the explicit marker because readers skip blank lines.
    options = (
        READ_OPTIONS if len(df.columns) - bool(partition_by) == 1 else WRITE_OPTIONS
    )
    df.write.save(folder, file_format, "append", partition_by, **options[file_format])
    logger.info("wrote %s", folder)
    return folder


def write_result(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads the new revision."""
    folder = _write_revision(df, path, file_format)
    return build_reader(df.sparkSession, df.schema, file_format).load(folder)


def read_result(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the latest revision committed by ``write_result`` at ``path``."""
    revisions = list_revisions(spark, path)
    if not revisions:
        raise FileNotFoundError(f"no finished table in {path}")
    return build_reader(spark, schema, file_format).load(revisions[-1])


def write_partitions(
    df: DataFrame,
    path: str,
    column: str,
    file_format: str = "parquet",
    also: Collection[str] = (),
) -> None:
    """Overwrite the partitions present in ``df``, plus those listed by value in ``also`` even if they become empty."""
    existing = (
        [
            folder.rpartition("/")[2]
            for folder in list_current_partitions(df.sparkSession, path)
        ]
        if also
        else []
    )
    _write_revision(
        df,
        path,
        file_format,
        column,
        [name for name in existing if _parse_partition_value(name) in also],
    )


def _parse_partition_value(partition: str) -> str:
    return unquote(partition.partition("=")[2])


def list_current_partitions(spark: SparkSession, path: str) -> list[str]:
    """List each partition's folder from the latest committed revision that contains it."""
    return _get_latest_partitions(
        _list_partitions(spark, path, list_revisions(spark, path))
    )


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List a table's committed revision or partition folders that new readers no longer use."""
    revisions = list_revisions(spark, path)
    partitions = _list_partitions(spark, path, revisions)
    return (
        sorted(set(partitions) - set(_get_latest_partitions(partitions)))
        if partitions
        else revisions[:-1]
    )


def _list_partitions(
    spark: SparkSession, path: str, revisions: Sequence[str]
) -> list[str]:
    """List the partition folders of the given revisions, oldest first, using a single glob."""
    parents = set(revisions)
    folders = glob_paths(spark, f"{path}/{REVISIONS_DIR}/revision=*/*=*")
    return sorted(folder for folder in folders if folder.rpartition("/")[0] in parents)


def _get_latest_partitions(partitions: Sequence[str]) -> list[str]:
    return list({folder.rpartition("/")[2]: folder for folder in partitions}.values())


def read_partitions(
    spark: SparkSession,
    path: str,
    column: str,
    schema: Schema | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the current rows of a table that ``write_partitions`` partitioned by a non-null string column.

    If ``schema`` is given, an empty or missing table yields an empty DataFrame.
    """
    folders = list_current_partitions(spark, path)
    if schema is None:
        if not folders:
            raise FileNotFoundError(f"no rows have been stored in {path}")
        schema = StructType.fromJson(
            read_document(spark, f"{folders[-1].rpartition('/')[0]}/{METADATA_FILE}")[
                "schema"
            ]
        )
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not folders:
        return create_local_dataframe(spark, [], struct)
    stored_df = (
        build_reader(spark, struct, file_format)
        .load(folders, basePath=f"{path}/{REVISIONS_DIR}")
        .drop("revision")
    )
    # Spark writes empty strings to the null partition, so convert them back.
    restored_df = stored_df.withColumn(column, coalesce(column, lit("")))
    return (
        restored_df
        if restored_df.columns == struct.names
        else restored_df.select(*struct.names)
    )


@dataclass(frozen=True)
class StoredTable:
    """Metadata needed to locate and read a table's current rows.

    ``versions`` maps each ``partition_column`` value to its folders, oldest first. An unpartitioned table has a
    single entry.
    """

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType
    partition_column: str | None
    versions: Mapping[str, Sequence[str]]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an unpartitioned, partitioned or micro-batch table. Micro-batch tables get a ``batch`` column."""
        path = qualify_path(spark, path)
        root_revisions = list_revisions(spark, path)
        revisions = root_revisions or list_revisions(spark, f"{path}/{BATCH_COLUMN}=*")
        if not revisions:
            raise FileNotFoundError(f"no finished table in {path}")
        metadata = read_document(spark, f"{revisions[-1]}/{METADATA_FILE}")
        schema = StructType.fromJson(metadata["schema"])
        column = metadata["partition_by"]
        if not root_revisions:
            schema = schema.add(BATCH_COLUMN, "long")
            column = BATCH_COLUMN
            partition_folders = [
                (folder.split("/")[-3], folder) for folder in revisions
            ]
        elif column:
            partition_folders = [
                (folder.rpartition("/")[2], folder)
                for folder in _list_partitions(spark, path, revisions)
            ]
        else:
            partition_folders = [("", folder) for folder in revisions]
        versions: dict[str, list[str]] = {}
        for partition, folder in partition_folders:
            versions.setdefault(_parse_partition_value(partition), []).append(folder)
        return cls(spark, path, metadata["format"], schema, column, versions)

    @property
    def folders(self) -> list[str]:
        """The latest folder of each partition."""
        return [versions[-1] for versions in self.versions.values()]

    def rows(self) -> DataFrame:
        """Read the table's current rows."""
        if self.partition_column not in (None, BATCH_COLUMN):
            return read_partitions(
                self.spark,
                self.path,
                self.partition_column,
                self.schema,
                self.file_format,
            )
        data_schema = StructType(
            [field for field in self.schema if field.name != self.partition_column]
        )
        df = build_reader(self.spark, data_schema, self.file_format).load(self.folders)
        batch_id = regexp_extract(
            "_metadata.file_path", rf"/{BATCH_COLUMN}=(\d+)/{REVISIONS_DIR}/", 1
        ).cast("bigint")
        return df.withColumn(BATCH_COLUMN, batch_id) if self.partition_column else df


def discover_tables(
    spark: SparkSession, folder: str, depth: int = 3
) -> dict[str, StoredTable]:
    """Find committed tables up to ``depth`` levels below a job's folder, named after their relative paths.

    For example, ``reports/roc_curve`` becomes ``reports_roc_curve``. If ``folder`` is itself a table, its base name
    is used.
    """
    folder = qualify_path(spark, folder)
    revisions = (
        revision
        for level in range(depth + 1)
        for revision in list_revisions(spark, folder + "/*" * level)
    )
    tables = {}
    for path in sorted(
        {
            re.sub(rf"(/{BATCH_COLUMN}=\d+)?/{REVISIONS_DIR}/[^/]+$", "", revision)
            for revision in revisions
        }
    ):
        name = (path.removeprefix(folder) or path.rpartition("/")[2]).removesuffix(
            ".parquet"
        )
        tables[re.sub(r"[^A-Za-z0-9]+", "_", name).strip("_")] = StoredTable.open(
            spark, path
        )
    if not tables:
        raise FileNotFoundError(f"no finished table in {folder}")
    return tables
