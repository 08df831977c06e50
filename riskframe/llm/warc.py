"""Write web pages to WARC archives, and read archives in parallel with multiple tasks per file.

Tasks access files through ``pyarrow.fs``, so the folder must be on a filesystem that it supports and that every
executor can reach, such as a shared mount, HDFS or S3.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    sequence,
    sha2,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.llm.batches import slice_text_batches
from riskframe.llm.frames import join_group_attributes, select_aliased
from riskframe.llm.warc_records import (
    Record,
    encode_record,
    payload_digest,
    records_in_range,
    split_message,
)
from riskframe.sources.storage import checkpoint, create_folder

RECORD_ID_PREFIX = "urn:riskframe:page:"
MIN_SPLIT_BYTES = 1 << 17
MAX_SPLIT_BYTES = 1 << 27
SPLITS_PER_CORE = 3
BUFFER_BYTES = 1 << 20
BATCH_BYTES = 1 << 22

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> int:
    """Write one record per row to a new folder, one ``.warc.gz`` file per partition, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a ``response`` and
    the others are ``revisit`` records that refer to it. Each file is written to a temporary path and renamed when
    complete, so task retries cannot produce duplicate or partial records.

    Null payloads are written as empty, and long ones are not truncated. A null URL becomes ``about:blank``; spaces,
    control and non-ASCII characters are percent-encoded. Duplicate rows produce duplicate records. A revisit never
    refers to its own id or to a page with a null id. Other columns are ignored, and empty input produces an empty
    folder.
    """
    uri = create_folder(pages.sparkSession, folder)
    df = select_aliased(pages, id=id_column, url=url_column, text=payload_column)
    df = df.withColumn("text", coalesce(col("text").cast("binary"), lit(b"")))
    # Deduplicate on SHA-256, because payloads with SHA-1 collisions exist on the web.
    df = df.withColumn(
        "digest",
        when(octet_length("text") >= min_revisit_bytes, unhex(sha2("text", 256))),
    )
    groups = df.groupBy("digest").agg(
        F.min("id").alias("original"), count("digest").alias("n_rows")
    )
    df = join_group_attributes(
        df, checkpoint(groups.where("n_rows > 1")), "digest", spread_by="id"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder=uri, date=date, level=compression_level
    )
    record_counts = df.select("id", "url", "text", "original").mapInArrow(
        write_partition, "n_records long"
    )
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def _open_store(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, rest = quote(uri, safe=punctuation).partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    fs, path = _open_store(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as archive:
        for batch in chain([first_batch], slices):
            archive.write(
                b"".join(
                    encode_record(*_page_record(page, date), level)
                    for page in batch.to_pylist()
                )
            )
            n_records += batch.num_rows
    fs.move(temp_path, f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"n_records": [n_records]})


def _page_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    payload = page["text"]
    is_revisit = page["original"] not in (None, page["id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Refers-To"] = _record_id(page["original"])
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Truncated"] = "length"
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return headers, http_head.encode() + (b"" if is_revisit else payload)


def _record_id(page_id: object) -> str:
    return (
        f"<{RECORD_ID_PREFIX}{'' if page_id is None else quote(str(page_id), safe='')}>"
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id as a string from a record id generated by ``write_warc``. Return null for other ids."""
    return url_decode(
        nullif(regexp_extract(record_id, f"^<{RECORD_ID_PREFIX}(.*)>$", 1), lit(""))
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files in a folder into a DataFrame with ``RECORD_SCHEMA``.

    Files are split into ranges of ``split_bytes`` without an index. Each task scans its range for the gzip magic
    bytes, validates each candidate by decoding it, and reads the records that start inside the range, so every
    record is read exactly once regardless of the split boundaries.

    ``payload`` is the record block without its HTTP header, and its size and digest are computed from the bytes
    read. A revisit has a null payload, with the size and digest that it declares for the original. A folder without
    archives returns an empty result, and a corrupt archive raises an error.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = files.where("length > 0").selectExpr(
        "_metadata.file_path AS archive", "length AS size"
    )
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    task_bytes = total_bytes // (
        SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    task_bytes = min(max(task_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    split_bytes = split_bytes or task_bytes
    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    splits = splits.withColumn("stop", least(col("start") + split_bytes, "size"))
    splits = splits.repartition(math.ceil(total_bytes / task_bytes) or 1)
    return splits.mapInArrow(_read_ranges, from_arrow_schema(RECORD_SCHEMA))


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_range(**split):
            rows.append(_record_row(split["archive"], record))
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_range(archive: str, size: int, start: int, stop: int) -> Iterator[Record]:
    fs, path = _open_store(archive)
    with io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES) as file:
        try:
            yield from records_in_range(file, size, start, stop)
        except ValueError as error:
            raise ValueError(f"{archive} is damaged: {error}") from None


def _record_row(archive: str, record: Record) -> dict:
    headers = record.fields
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    if headers.get("warc-type") == "revisit":
        content_length = http_headers.get("content-length", "")
        size = (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        )
        payload = None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
