"""Scalar quantization of vectors, with a bound on the quantization error.

A *code* is a quantized vector that normally uses one byte per dimension, a quarter of a float32. Its error bound,
*slack*, limits the distance between the normalised code and the original unit vector. By the triangle inequality,
the codes alone are enough to decide whether most pairs are within a given distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE_SCHEMA = "code binary, slack int"
ERROR_BOUND_UNIT = 2.0**-14


class QuantizedVectors(NamedTuple):
    """Codes of equal dimension: their ``integers``, ``norms``, unit vectors (``units``) and error bounds (``slack``)."""

    integers: np.ndarray
    norms: np.ndarray
    units: np.ndarray
    slack: np.ndarray

    def distance_bounds(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's unit vector distance. Deterministic across machines."""
        dot_products = np.einsum(
            "ij,ij->i", self.integers[left], self.integers[right], dtype=np.int64
        )
        distance = np.sqrt(
            np.maximum(2 - 2 * dot_products / (self.norms[left] * self.norms[right]), 0)
        )
        error_bound = self.slack[left] + self.slack[right]
        return distance - error_bound, distance + error_bound


class VectorCodec(NamedTuple):
    """Encodes and decodes quantized vectors for a search at a given cosine similarity ``threshold``."""

    threshold: float

    @property
    def link_distance(self) -> float:
        """The Euclidean distance between two unit vectors whose cosine similarity equals the threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    def encode(self, vectors: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Quantize unit vectors of equal dimension and return the ``CODE_SCHEMA`` columns."""
        dtype = self._integer_type(vectors.shape[1])
        rounded = np.rint(
            vectors / np.abs(vectors).max(axis=1, keepdims=True) * np.iinfo(dtype).max
        )
        error = np.linalg.norm(
            rounded / np.linalg.norm(rounded, axis=1, keepdims=True) - vectors, axis=1
        )
        quantized = rounded.astype(dtype)
        codes = pa.Array.from_buffers(
            pa.binary(quantized[0].nbytes),
            len(vectors),
            [None, pa.py_buffer(quantized)],
        )
        # Add one unit as a safety margin, which far exceeds any floating-point error.
        return codes.cast(pa.binary()), pa.array(
            np.ceil(error / ERROR_BOUND_UNIT).astype(np.int32) + 1
        )

    def decode(
        self, table: pa.Table | pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, QuantizedVectors]]:
        """Group rows by vector dimension and yield each group's row indices and quantized vectors."""
        table = pa.table(table)
        sizes = pc.binary_length(table["code"]).to_numpy()
        slack = table["slack"].to_numpy() * ERROR_BOUND_UNIT
        for size in np.unique(sizes).tolist():
            indices = np.flatnonzero(sizes == size)
            buffer = (
                table["code"]
                .take(indices)
                .cast(pa.binary(size))
                .combine_chunks()
                .buffers()[1]
            )
            codes = np.frombuffer(
                buffer[: len(indices) * size], self._integer_type(size)
            )
            codes = codes.reshape(len(indices), -1)
            norms = np.sqrt(np.einsum("ij,ij->i", codes, codes, dtype=np.int64))
            yield indices, QuantizedVectors(
                codes, norms, codes / norms[:, None].astype(np.float32), slack[indices]
            )

    def _integer_type(self, size: int) -> np.dtype:
        """Return int16 if the int8 error at this dimension could exceed a quarter of the link distance, else int8.

        An int16 code has more bytes than dimensions, so passing a code's size in bytes selects the same dtype.
        """
        return np.dtype(
            "i1" if math.sqrt(size / 12) / 127 <= self.link_distance / 4 else "<i2"
        )


def unit_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised matrix."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(indices))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
