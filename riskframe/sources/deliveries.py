"""Read delivered CSV files as raw lines so that malformed records can be detected before parsing.

Each file is read using its own header, so the files of a dataset may have reordered, missing or extra columns.
A small file-to-layout lookup table is broadcast-joined to the lines, and the fields of any differing layout are
aligned by name to the dataset's canonical column order. Lines already in that order are left unchanged.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from riskframe.functions.csv_text import reorder_fields
from riskframe.operators.joins import first_per_group, union_all
from riskframe.operators.validation import parse_line_key, parse_lines
from riskframe.schema import DECLARED_COLUMNS, KEY_COLUMN, declared_type
from riskframe.session import map_concurrently
from riskframe.sources.growing import SOURCE
from riskframe.sources.storage import (
    first_line,
    create_local_dataframe,
    glob_paths,
    get_encoded_file_name,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
DATASETS = (
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
    "sample_submission",
)
LINES_SCHEMA = (
    "line_id bigint, dataset string, file_name string, line_no bigint, line_text string"
)
# Size limits for the broadcast header lookup. Exceeding either raises an error.
MAX_FILES, MAX_LAYOUTS = 1_000_000, 10_000
# Headers are read on the driver for up to this many files, and with a distributed scan above that.
DRIVER_OPENED_FILES = 1_000


def filter_data_lines(raw_lines_df: DataFrame, dataset: str) -> DataFrame:
    """Return the non-empty, non-header lines of one dataset."""
    return raw_lines_df.where(
        (col("dataset") == dataset) & expr("line_no > 0 AND line_text != ''")
    )


class HeaderLayout(NamedTuple):
    """The column ``names`` shared by one or more files of a dataset. Unnamed fields are ignored.

    ``names`` is empty if the header lacks the key column, has duplicate names or uses the reserved ``file_name``.
    """

    dataset: str
    names: tuple[str, ...]


def _parse_layouts(
    headers: Iterable[tuple[str, str, Sequence[str]]],
) -> dict[str, HeaderLayout]:
    """Map each file to its layout, given ``(dataset, header line, file names)`` tuples.

    Column names are case-insensitive, as in Spark. Each takes its declared casing, or else the first one seen.
    """
    canonical_names = {name.lower(): name for name in (*DECLARED_COLUMNS, SOURCE)}
    layouts = {}
    for dataset, header, files in sorted(
        headers, key=lambda row: (row[0], row[1].removeprefix(BYTE_ORDER_MARK))
    ):
        fields = [
            name.strip()
            for name in next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]), [])
        ]
        names = tuple(canonical_names.setdefault(name.lower(), name) for name in fields)
        non_empty_names = [name for name in names if name]
        is_valid = (
            KEY_COLUMN in non_empty_names
            and SOURCE not in non_empty_names
            and len(set(non_empty_names)) == len(non_empty_names)
        )
        layouts |= dict.fromkeys(
            files, HeaderLayout(dataset, names if is_valid else ())
        )
    return layouts


def _collect_grouped_headers(header_lines_df: DataFrame) -> Sequence[tuple]:
    """Collect file names by dataset and header line, capped at one past each limit so that overflow is detectable."""
    files = F.slice(collect_list("file_name"), 1, MAX_FILES + 1)
    return (
        header_lines_df.groupBy("dataset", "line_text")
        .agg(files)
        .limit(MAX_LAYOUTS + 1)
        .collect()
    )


def _read_file_headers(
    spark: SparkSession, paths: Mapping[str, Sequence[str]]
) -> Sequence[tuple]:
    """Group file names like ``_collect_grouped_headers``, reading only the first line of each file."""

    def read_header(path: str) -> tuple[str, str | None]:
        return get_encoded_file_name(spark, path), first_line(spark, path)

    files_by_header: dict[tuple[str, str], list[str]] = {}
    for dataset, dataset_paths in paths.items():
        for file_name, header in map_concurrently(spark, read_header, dataset_paths):
            if header is not None:
                files_by_header.setdefault((dataset, header), []).append(file_name)
    return [
        (*group_key, file_names) for group_key, file_names in files_by_header.items()
    ]


def _is_file_start(files: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag rows whose file id is non-zero and differs from that of the previous row in the task."""
    previous_id = 0
    for batch in files:
        file_ids = np.append(previous_id, batch.to_numpy())
        previous_id = file_ids[-1]
        yield pa.array((file_ids[1:] != file_ids[:-1]) & (file_ids[1:] != 0))


@dataclass(frozen=True)
class Delivery:
    """A batch of delivered CSV files, read as raw lines.

    ``scan`` has ``dataset``, ``file_name`` and ``line_text``. Evaluated against it, ``is_header`` flags each file's
    first line and ``line_id`` increases in delivery order. ``files`` maps each ``file_name`` to a ``layout`` index
    into ``layouts``. ``headers`` holds each dataset's canonical column order: the union of its layouts' columns,
    starting with the most common layout.
    """

    scan: DataFrame
    is_header: Column
    line_id: Column
    files: DataFrame
    layouts: Sequence[HeaderLayout]
    headers: Mapping[str, Sequence[str]]

    @classmethod
    def from_table(cls, raw_lines_df: DataFrame) -> Delivery:
        """Create a delivery from a landing table that follows ``LINES_SCHEMA``."""
        is_header = col("line_no") == 0
        headers = _collect_grouped_headers(
            raw_lines_df.where(is_header & col("dataset").isin(*DATASETS))
        )
        return cls._of(raw_lines_df, is_header, col("line_id"), headers)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, dataset: str | None = None
    ) -> Delivery:
        """Create a delivery from a folder's ``<dataset>*.csv`` files, optionally compressed, ordered by file name.

        If ``dataset`` is given, all CSV files belong to it regardless of name. Splittable files are read in parallel,
        so line numbers are unavailable. A file's header is the first line that a task reads from its first split.
        """
        prefixes = {dataset: "[^._]"} if dataset else {name: name for name in DATASETS}
        patterns = {
            name: f"{folder}/{prefix}*.{{csv,csv.gz,csv.bz2}}"
            for name, prefix in prefixes.items()
        }
        paths = {
            name: matches
            for name, pattern in patterns.items()
            if (matches := list(glob_paths(spark, pattern)))
        }
        no_files_error = FileNotFoundError(
            f"{folder} holds no CSV file of {dataset or ', '.join(DATASETS)}"
        )
        if not paths:
            raise no_files_error

        columns = (
            "_metadata.file_name",
            "_metadata.file_block_start",
            col("value").alias("line_text"),
        )
        dataset_dfs = [
            spark.read.text(patterns[name]).select(lit(name).alias("dataset"), *columns)
            for name in paths
        ]
        scan = union_all(dataset_dfs)
        is_file_start_udf = arrow_udf(_is_file_start, "boolean").asNondeterministic()
        is_header = is_file_start_udf(
            expr("IF(file_block_start = 0, xxhash64(file_name) | 1, 0)")
        )
        line_id = struct(
            "file_name",
            "file_block_start",
            monotonically_increasing_id().alias("serial"),
        )
        if sum(map(len, paths.values())) <= DRIVER_OPENED_FILES:
            headers = _read_file_headers(spark, paths)
        else:
            headers = _collect_grouped_headers(
                scan.withColumn("is_header", is_header).where("is_header")
            )
        if not headers:
            raise no_files_error
        return cls._of(scan, is_header, line_id, headers)

    @classmethod
    def _of(
        cls,
        scan: DataFrame,
        is_header: Column,
        line_id: Column,
        headers: Sequence[tuple],
    ) -> Delivery:
        if (
            len(headers) > MAX_LAYOUTS
            or sum(len(files) for *_, files in headers) > MAX_FILES
        ):
            raise ValueError(
                f"a delivery may have {MAX_FILES} files and {MAX_LAYOUTS} different headers"
            )
        layout_by_file = _parse_layouts(headers)
        layout_ids = {
            layout: layout_id
            for layout_id, (layout, _) in enumerate(
                Counter(layout_by_file.values()).most_common()
            )
        }
        columns_by_dataset: dict[str, dict[str, None]] = {}
        for dataset, names in layout_ids:
            columns_by_dataset.setdefault(dataset, {}).update(
                dict.fromkeys(filter(None, names))
            )
        file_rows = [
            (file_name, layout_ids[layout])
            for file_name, layout in layout_by_file.items()
        ]
        files = create_local_dataframe(
            scan.sparkSession, file_rows, "file_name string, layout int"
        )
        return cls(
            scan,
            is_header,
            line_id,
            files,
            [*layout_ids],
            {
                key: [*columns] or [KEY_COLUMN]
                for key, columns in columns_by_dataset.items()
            },
        )

    def of_files(self, keep: Callable[[DataFrame], DataFrame]) -> Delivery:
        """Apply the ``keep`` filter on ``dataset`` and ``file_name``. Excluded files in a folder are not scanned."""
        return replace(self, scan=keep(self.scan))

    def of_dataset(self, *datasets: str) -> Delivery:
        """Filter the delivery to the given datasets."""
        return self.of_files(lambda scan: scan.where(col("dataset").isin(*datasets)))

    def without(self, columns: Collection[str]) -> Delivery:
        """Return a copy of the delivery with the given columns dropped."""
        pruned_headers = {
            dataset: [name for name in names if name not in columns]
            for dataset, names in self.headers.items()
        }
        return replace(self, headers=pruned_headers)

    def header(self, dataset: str) -> Sequence[str]:
        """Return the column names of a dataset's ``records``, or just the key column if it has no files."""
        return self.headers.get(dataset, [KEY_COLUMN])

    @property
    def lines(self) -> DataFrame:
        """All lines, with columns ``dataset``, ``file_name``, ``line_text``, ``is_record`` and ``line_id``.

        A record is a line that is neither empty nor a header. Its fields are aligned to its dataset's ``header``.
        """
        is_record = (~self.is_header & (col("line_text") != "")).alias("is_record")
        lines_df = self.scan.select(
            "dataset",
            "file_name",
            "line_text",
            is_record,
            self.line_id.alias("line_id"),
        )
        reorderings = []
        for layout_id, (dataset, names) in enumerate(self.layouts):
            if list(names) != self.headers[dataset]:
                positions = {name: position for position, name in enumerate(names)}
                reorderings.append(
                    (layout_id, [positions.get(name) for name in self.headers[dataset]])
                )
        if not reorderings:
            return lines_df
        reorderings_df = create_local_dataframe(
            lines_df.sparkSession, reorderings, "layout int, positions array<int>"
        )
        joined_df = lines_df.join(broadcast(self.files), "file_name", "left").join(
            broadcast(reorderings_df), "layout", "left"
        )
        text, positions = col("line_text"), col("positions")
        needs_reorder = col("is_record") & positions.isNotNull()
        aligned_text = coalesce(
            reorder_fields(when(needs_reorder, text), positions), text
        )
        return joined_df.withColumn("line_text", aligned_text).select(*lines_df.columns)

    @property
    def records(self) -> DataFrame:
        """The non-empty, non-header ``lines``."""
        return self.lines.where("is_record").drop("is_record")


def get_latest_lines(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Deduplicate by key, returning each key with its latest ``line_text``. Non-integer keys are dropped."""
    keyed_df = records_df.select(
        parse_line_key(header).alias(KEY_COLUMN), "line_id", "line_text"
    ).where(col(KEY_COLUMN).isNotNull())
    return first_per_group(keyed_df, [KEY_COLUMN], [desc("line_id")]).drop("line_id")


def parse_typed_rows(
    lines_df: DataFrame, header: Sequence[str], expected_columns: Sequence[str]
) -> DataFrame:
    """Parse ``get_latest_lines`` output into the declared types. ``expected_columns`` missing from all files are null."""
    types = {
        name: declared_type(name)
        for name in [*expected_columns, *header]
        if name != KEY_COLUMN
    }
    return parse_lines(lines_df, types, keep=[KEY_COLUMN], header=header)
