"""Vectorised helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_SPACE, _WORD, _MARK = range(3)
_BYTE_CLASSES = bytes(
    (
        _WORD
        if byte > 127 or chr(byte).isalnum()
        else _SPACE if chr(byte).isspace() else _MARK
    )
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """The tokens of several texts, end to end: each one's 64-bit hash and the position of its text."""

    hashes: np.ndarray
    text: np.ndarray

    @property
    def followers(self) -> np.ndarray:
        """The positions of the tokens that have a predecessor in their own text."""
        return np.flatnonzero(self.text[1:] == self.text[:-1]) + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: a one-to-one hash of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, laid end to end: each member's group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offsets between the texts. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between the given byte offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``slice_bytes`` of ``text``, or one longer text."""
    for batch in batches:
        if batch.num_rows:
            _, bounds = text_bytes(batch["text"])
            starts = np.flatnonzero(
                np.diff(bounds[:-1] // slice_bytes, prepend=-1)
            ).tolist()
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                yield batch.slice(start, stop - start)


def hash_tokens(texts: pa.Array, with_marks: bool) -> Tokens:
    """Split texts into runs of letters and digits and, ``with_marks``, runs of punctuation, and hash each run."""
    data, bounds = text_bytes(texts)
    padded = data.tobytes() + b" " * 8
    kinds = _classify_bytes(padded)
    is_edge = np.ones(len(data) + 1, bool)
    is_edge[1:] = kinds[1 : len(data) + 1] != kinds[: len(data)]
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    run_kinds = kinds[edges[:-1]]
    runs = np.flatnonzero(run_kinds != _SPACE if with_marks else run_kinds == _WORD)
    starts = edges[runs]
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    return Tokens(_hash_spans(padded, starts, edges[runs + 1] - starts), text)


def _classify_bytes(padded: bytes) -> np.ndarray:
    """Each byte's kind. Beyond ASCII, the Latin-1, general and CJK punctuation blocks are marks, the rest letters."""
    data = np.frombuffer(padded, np.uint8)
    kinds = np.frombuffer(bytearray(padded).translate(_BYTE_CLASSES), np.uint8)
    latin = np.flatnonzero(data == 0xC2)
    wide = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    kinds[latin[:, None] + np.arange(2)] = _MARK
    kinds[wide[data[wide + 1] == 0x80, None] + np.arange(3)] = _MARK
    return kinds


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    owner, place = expand_group_indices((lengths[long] - 1) // 8)
    span, skip = long[owner], 8 * (place + 1)
    rest = (
        eight_bytes_at[starts[span] + skip]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skip, 8)]
    )
    np.add.at(hashes, span, mix64(rest ^ mix64(skip.astype(np.uint64))))
    return hashes


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches in which equal ``key``s are adjacent, so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held = [batch.slice(starts[-1])]
        elif len(keys):
            if held and held[0][key][0].as_py() != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def range_pairs(
    starts: np.ndarray, stops: np.ndarray, block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every ``(i, j)`` with ``starts[i] <= j < stops[i]``, about ``block`` pairs at a time."""
    counts = stops - starts
    firsts = np.flatnonzero(
        np.diff((np.cumsum(counts) - counts) // block, prepend=-1)
    ).tolist()
    for first, last in zip(firsts, [*firsts[1:], len(counts)]):
        left, place = expand_group_indices(counts[first:last])
        yield left + first, starts[left + first] + place
