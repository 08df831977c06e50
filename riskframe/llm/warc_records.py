"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
MAX_STORED_BLOCK = 65_535
READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A WARC record: its byte range in the archive, headers keyed by lowercase name, and content block."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1, the conventional WARC digest format."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a single gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]),
        level,
        GZIP_FORMAT,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    raw_headers, _, body = message.partition(BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def records_in_range(
    archive: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[Record]:
    """Yield the records whose gzip member starts in ``[start, stop)``, even if it ends past ``stop``.

    The next range's reader cannot distinguish a corrupt first record from the tail of an earlier one, so that
    record is validated here. Corruption anywhere in an archive therefore raises instead of silently dropping records.
    """
    offset = 0
    if start:
        offset = next(
            (
                pos
                for pos in _magic_offsets(archive, start, stop)
                if _is_record_boundary(archive, file_size, pos)
            ),
            None,
        )
        if offset is None:
            return
    while offset < stop and (record := _read_record_at(archive, offset)):
        yield record
        offset = record.end
    if not _is_record_boundary(archive, file_size, offset):
        raise ValueError(
            f"no whole gzip member with one WARC record at or soon after byte {offset}"
        )


def _magic_offsets(archive: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for window_start in range(start, stop, READ_BYTES):
        archive.seek(window_start)
        window = archive.read(
            min(READ_BYTES, stop - window_start) + len(GZIP_MAGIC) - 1
        )
        match_index = -1
        while (match_index := window.find(GZIP_MAGIC, match_index + 1)) >= 0:
            yield window_start + match_index


def _is_record_boundary(archive: BinaryIO, file_size: int, offset: int) -> bool:
    """Return whether consecutive valid records run from ``offset`` to EOF or span more than one stored deflate block.

    An archive nested in a record's payload can appear verbatim in the file, but never for more than one block.
    """
    scan_end = min(offset + MAX_STORED_BLOCK + 1, file_size)
    while offset < scan_end:
        if not (record := _read_record_at(archive, offset)):
            return False
        offset = record.end
    return True


def _read_record_at(archive: BinaryIO, offset: int) -> Record | None:
    """Return the record at ``offset``, or ``None`` if its gzip header, checksum, WARC header or length is invalid."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    content = bytearray()
    while not decompressor.eof:
        compressed = archive.read(READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not VERSION_PREFIX.startswith(
            content[: len(VERSION_PREFIX)]
        ):
            return None
    headers, body = split_message(bytes(content))
    length = headers.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
        return None
    return Record(
        offset,
        archive.tell() - len(decompressor.unused_data),
        headers,
        body[: int(length)],
    )
