"""An append-only Parquet table, partitioned by source file, that any Parquet reader can open directly.

Each file's rows are written to a staging directory and the partition is then renamed into the table, so appends
are atomic and idempotent per source file. All files in the table share one schema. A schema change creates a new
schema version (a *generation*) in its own directory; the old directory is retained, with a marker file that
points to the new one.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions import sqltext
from riskframe.sources.storage import (
    commit_document,
    exists,
    glob_paths,
    move_if_absent,
    read_document,
    read_or_empty,
    write_document,
)

logger = logging.getLogger(__name__)

SOURCE = "file_name"


class SchemaVersion(NamedTuple):
    """One version of a table's schema: its column ``types`` and the ``location`` of its data."""

    number: int
    location: str
    types: dict[str, str]


@dataclass(frozen=True)
class EvolvingTable:
    """A schema-versioned table in ``folder``, initially at ``<name>.parquet``. Assumes a single writer."""

    spark: SparkSession
    folder: str
    name: str

    def current(self) -> SchemaVersion | None:
        """Return the current schema version, or ``None`` before the first write."""
        latest_path = max(
            glob_paths(self.spark, f"{self._records}/[0-9]*.json"), default=None
        )
        if latest_path is None:
            return None
        metadata = read_document(self.spark, latest_path)
        return SchemaVersion(
            metadata["number"],
            f"{self.folder}/{metadata['subfolder']}",
            metadata["types"],
        )

    def read(self, version: SchemaVersion) -> DataFrame:
        """Read a schema version's rows, with the source file name as the last column."""
        return read_or_empty(
            self.spark,
            version.location,
            sqltext.ddl(version.types | {SOURCE: "string"}),
        )

    def add(self, rows: DataFrame) -> None:
        """Append rows from source files not yet in the table. They must match the current schema, if there is one."""
        version = self.current() or self._begin(rows)
        if _get_column_types(rows) != version.types:
            raise ValueError(f"the rows do not have the columns of {version.location}")
        staging_dir = f"{self.folder}/_staging/{uuid.uuid4().hex}"
        rows.write.partitionBy(SOURCE).parquet(staging_dir)
        for partition in glob_paths(self.spark, f"{staging_dir}/{SOURCE}=*"):
            move_if_absent(
                self.spark,
                partition,
                f"{version.location}/{partition.rpartition('/')[2]}",
            )
        logger.info("added to %s", version.location)

    def supersede(self, previous_version: SchemaVersion, rows: DataFrame) -> None:
        """Write ``rows``, which may have any schema, as the full contents of the next schema version."""
        subfolder = (
            f"{self.name}-{previous_version.number + 1}-{uuid.uuid4().hex[:8]}.parquet"
        )
        rows.write.partitionBy(SOURCE).parquet(f"{self.folder}/{subfolder}")
        new_version = self._commit(previous_version.number + 1, subfolder, rows)
        write_document(
            self.spark,
            f"{previous_version.location}/_SUPERSEDED_BY",
            new_version.location,
        )
        logger.warning(
            "the columns of %s changed, so its current rows are now in %s",
            self.name,
            new_version.location,
        )

    @property
    def _records(self) -> str:
        return f"{self.folder}/_generations/{self.name}"

    def _begin(self, rows: DataFrame) -> SchemaVersion:
        subfolder = f"{self.name}.parquet"
        if exists(self.spark, f"{self.folder}/{subfolder}"):
            raise FileExistsError(
                f"{self.folder}/{subfolder} was written by something else"
            )
        return self._commit(1, subfolder, rows)

    def _commit(self, number: int, subfolder: str, rows: DataFrame) -> SchemaVersion:
        metadata = {
            "number": number,
            "subfolder": subfolder,
            "types": _get_column_types(rows),
        }
        commit_document(self.spark, f"{self._records}/{number:08d}.json", metadata)
        return SchemaVersion(number, f"{self.folder}/{subfolder}", metadata["types"])


def _get_column_types(rows: DataFrame) -> dict[str, str]:
    return {name: sql_type for name, sql_type in rows.dtypes if name != SOURCE}
