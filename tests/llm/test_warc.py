"""WARC read/write tests. Pages outside the shared table are synthetic, and some archives are deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from riskframe.llm import frames, queries, queries_sql, warc
from riskframe.llm.warc import parse_page_id, read_warc, write_warc
from riskframe.llm.warc_records import GZIP_MAGIC, encode_record, records_in_range
from riskframe.sources.storage import create_local_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, connect, records


def pages(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def build_archive(blocks: list[bytes], level: int) -> bytes:
    return b"".join(
        encode_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes]:
    size, file = len(archive), io.BytesIO(archive)
    ranges = (
        records_in_range(file, size, start, min(start + split_bytes, size))
        for start in range(0, size, split_bytes)
    )
    return [record.block for range_records in ranges for record in range_records]


def test_archived_pages_matches_reference_sql_and_payload_digests(spark, data_dir):
    result = queries.archived_pages(spark, data_dir).toArrow()
    expected = connect(data_dir).sql(queries_sql.REVISITED_PAGES).fetchall()
    assert_same_rows(result.drop_columns("payload_digest"), expected)
    digests = {
        row["page_id"]: hashlib.sha1(row["html"].encode()).digest()
        for row in records(data_dir, "pages")
    }
    assert {
        row["page_id"]: base64.b32decode(row["payload_digest"])
        for row in result.to_pylist()
    } == digests


@pytest.mark.parametrize("split", [1, 2, 7, 100, 10_000])
def test_each_record_is_read_once_for_any_split_size(split):
    blocks = [
        b"",
        GZIP_MAGIC * 5,
        b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        build_archive([b"a", b"b"], 6),
        b"z",
    ]
    assert read_in_ranges(build_archive(blocks, level=0), split) == blocks


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(0)
    nested_archive = build_archive([rng.randbytes(3000) for _ in range(70)], 6)
    blocks = [b"first", nested_archive, *(rng.randbytes(3000) for _ in range(40))]
    assert read_in_ranges(build_archive(blocks, level=0), 20_000) == blocks


@pytest.mark.parametrize("split", [1, 90, 10_000])
def test_corrupt_archive_raises_instead_of_dropping_records(split):
    first = build_archive([b"first"], 6)
    second = build_archive([b"second"], 6)
    for corrupt_archive in (
        first + second[:-1],
        first + b"\0" + second[1:] + first,
        b"junk" + first,
    ):
        with pytest.raises(ValueError, match="no whole gzip member"):
            read_in_ranges(corrupt_archive, split)


def test_round_trip_handles_edge_case_pages_and_payload_skew(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_GROUPS", 0)
    monkeypatch.setattr(frames, "MIN_ROWS_PER_SALT", 10)
    large_html = random.Random(0).randbytes(300_000).hex()
    url = "http://a.example/"
    rows = [
        (-1, None, None),
        (2, url, ""),
        (3, url + "é \r\nWARC-Type: x", large_html),
        (None, url, "<p>é</p>\r\n\r\n"),
    ]
    rows += [(4, url, "twice")] * 2 + [
        (page_id, url, "hot") for page_id in range(10, 200)
    ]
    output_dir = f"{tmp_path}/crawl é 100%"
    assert write_warc(pages(spark, rows), output_dir) == len(rows)

    id_cols = [
        parse_page_id(name).cast("bigint") for name in ("record_id", "refers_to")
    ]
    actual = read_warc(spark, output_dir, split_bytes=5000).select(
        *id_cols, "target_uri", "payload_bytes", "payload"
    )
    expected = [
        (-1, None, "about:blank", 0, b""),
        (2, -1, url, 0, None),
        (10, None, url, 3, b"hot"),
    ]
    expected += [
        (3, None, url + "%C3%A9%20%0D%0AWARC-Type:%20x", 600_000, large_html.encode())
    ]
    expected += [
        (None, None, url, 13, "<p>é</p>\r\n\r\n".encode()),
        *[(4, None, url, 5, b"twice")] * 2,
    ]
    assert_same_rows(
        actual, expected + [(page_id, 10, url, 3, None) for page_id in range(11, 200)]
    )


def test_writes_standard_warc_without_revisits_for_small_payloads(spark, tmp_path):
    rows = [
        (page_id, "http://a.example/", html)
        for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    write_warc(
        pages(spark, rows).coalesce(1),
        f"{tmp_path}/out",
        4,
        datetime(2025, 1, 2, tzinfo=UTC),
    )
    (file,) = (tmp_path / "out").iterdir()
    content = gzip.decompress(file.read_bytes())
    assert (
        content.count(b"WARC-Type: response") == 3
        and content.count(b"WARC-Refers-To: <urn:riskframe:page:2>") == 1
    )
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:riskframe:page:0>\r\n"
        b"WARC-Date: 2025-01-02T00:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n"
        b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Content-Type: application/http; msgtype=response\r\nContent-Length: 81\r\n\r\n"
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1"
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), f"{tmp_path}/out")


def test_task_retry_is_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda: 0})
    )
    batch = pa.record_batch(
        {"id": [1], "url": ["http://a.example/"], "text": [b"page"], "original": [1]}
    )

    def fail_after_first_batch():
        yield batch
        raise InterruptedError

    with pytest.raises(InterruptedError):
        list(
            warc._write_archive(
                fail_after_first_batch(), tmp_path.as_uri(), "2025-01-02T00:00:00Z", 6
            )
        )
    for _ in range(2):
        list(
            warc._write_archive(
                iter([batch]), tmp_path.as_uri(), "2025-01-02T00:00:00Z", 6
            )
        )
    assert_same_rows(read_warc(spark, str(tmp_path)).select("payload"), [(b"page",)])


def test_empty_table_writes_no_records(spark, tmp_path):
    assert (
        write_warc(pages(spark, []), f"{tmp_path}/out") == 0
        and read_warc(spark, f"{tmp_path}/out").collect() == []
    )
