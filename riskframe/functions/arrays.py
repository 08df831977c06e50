"""Conversion of equal-length arrays between Arrow and NumPy inside a Spark task.

Wide rows are passed to Python as a single array column, which Spark converts about twice as fast as hundreds of
separate columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null list. Null elements become NaN."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    n_rows = len(list_array) - list_array.null_count
    return values.reshape(n_rows, len(values) // max(n_rows, 1))


def to_columns(list_array: pa.Array) -> np.ndarray:
    """Return the transpose of ``to_matrix`` as float64, with each input column contiguous in memory."""
    return np.array(to_matrix(list_array).T, dtype=np.float64, order="C")


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, matrix.ravel()
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least ``min_rows`` rows each. The last may be smaller but is never empty."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield combined
    if buffered_rows:
        yield pa.concat_batches(buffer)
