"""Single-pass means, variances and pairwise-complete correlations for hundreds of columns.

339 columns form 57,291 pairs, too many to compute with aggregate expressions. Instead, each task reduces its
Arrow batches to co-moment matrices with a few matrix products. The partial results are then shuffled by matrix
row and merged with the update rule of Chan, Golub and LeVeque (1979).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.functions import sqltext
from riskframe.functions.arrays import to_columns, to_lists, to_matrix
from riskframe.operators.reshape import pack_numeric_columns

# Indices of the statistics in a partial result. Each has one entry per pair (x, y), over the rows where both are
# non-null. A mean is stored as an anchor (a value from the data) plus a small offset, so large means keep precision.
_N, _ANCHOR_X, _OFFSET_X, _SQUARES_X, _ANCHOR_Y, _OFFSET_Y, _SQUARES_Y, _PRODUCTS = (
    range(8)
)
_NUM_STATISTICS = 8
_PARTIAL_SCHEMA = "position int, layers array<double>"

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_MIN_CONDITION = 1e-5


@dataclass(frozen=True)
class Moments:
    """Summary statistics for k columns. ``n`` and ``r`` are k-by-k; undefined entries are NaN."""

    columns: tuple[str, ...]
    n: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    r: np.ndarray

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Return one row per pair with ``column_a``, ``column_b``, ``n_rows``, ``r`` and both column positions."""
        rows = pa.table(
            {
                "position_a": np.arange(len(self.n)),
                "n": to_lists(self.n),
                "r": to_lists(self.r),
            }
        )
        names = sqltext.texts(self.columns)
        pairs_df = spark.createDataFrame(rows).selectExpr(
            "int(position_a) AS position_a",
            "posexplode(arrays_zip(n, r)) AS (position_b, pair)",
        )
        return pairs_df.where("position_a < position_b").selectExpr(
            f"{names}[position_a] AS column_a",
            f"{names}[position_b] AS column_b",
            "pair.n AS n_rows",
            "nanvl(pair.r, NULL) AS r",
            "position_a",
            "position_b",
        )


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of numeric columns.

    Each pair uses the rows where both columns are non-null, centred on the means of those rows. The number of
    partial results scales with cluster size rather than data size, and only the merged k-by-k summary is collected.
    """
    partials = pack_numeric_columns(df, columns).mapInArrow(
        _summarise_partition, _PARTIAL_SCHEMA
    )
    merged = (
        partials.repartition("position")
        .mapInArrow(_merge_partition, _PARTIAL_SCHEMA)
        .toArrow()
    )

    k = len(columns)
    stats = np.zeros((_NUM_STATISTICS, k, k))
    for batch in merged.to_batches():
        for position, row in _decode(batch):
            stats[:, position] = row
    with np.errstate(divide="ignore", invalid="ignore"):
        denominator = np.sqrt(stats[_SQUARES_X]) * np.sqrt(stats[_SQUARES_Y])
        r = np.where(
            denominator > 0, np.clip(stats[_PRODUCTS] / denominator, -1, 1), np.nan
        )
        diagonal = stats.diagonal(axis1=1, axis2=2)
        mean = np.where(
            diagonal[_N] > 0, diagonal[_ANCHOR_X] + diagonal[_OFFSET_X], np.nan
        )
        variance = np.where(
            diagonal[_N] > 1, diagonal[_SQUARES_X] / (diagonal[_N] - 1), np.nan
        )
    np.fill_diagonal(r, np.where(variance > 0, 1.0, np.nan))
    return Moments(tuple(columns), stats[_N].astype(np.int64), mean, variance, r)


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every column pair; null if either is constant on the ``n_rows`` shared rows."""
    return moments(df, columns).pairs(df.sparkSession).drop("position_a", "position_b")


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            partial = _summarise(to_columns(batch.column(0)))
            total = partial if total is None else _merge(total, partial)
    if total is not None:
        yield _encode(dict(enumerate(total.transpose(1, 0, 2))))


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for position, partial in _decode(batch):
            totals[position] = (
                _merge(totals[position], partial) if position in totals else partial
            )
    if totals:
        yield _encode(totals)


def _encode(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    stats = to_lists(np.stack([row.ravel() for row in rows.values()]))
    return pa.record_batch(
        {"position": pa.array(list(rows), pa.int32()), "layers": stats}
    )


def _decode(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for position, row in zip(
        batch.column("position").to_pylist(), to_matrix(batch.column("layers"))
    ):
        yield position, row.reshape(_NUM_STATISTICS, -1)


def _summarise(values: np.ndarray) -> np.ndarray:
    """Compute the partial statistics of one batch. ``values`` has one row per column, with NaN for null."""
    not_null = ~np.isnan(values)
    first_values = np.nan_to_num(
        values[np.arange(len(values)), not_null.argmax(axis=1)]
    )
    shifted = np.where(not_null, values - first_values[:, None], 0.0)

    # Groups of columns share the same null pattern, so the matrix products need only the distinct masks.
    mask_to_id: dict[bytes, int] = {}
    mask_ids = [
        mask_to_id.setdefault(mask.tobytes(), i)
        for i, mask in enumerate(np.packbits(not_null, axis=1))
    ]
    distinct_ids, mask_index = np.unique(mask_ids, return_inverse=True)
    masks = not_null[distinct_ids].astype(np.float64)

    n = (masks @ masks.T)[np.ix_(mask_index, mask_index)]
    sums = (shifted @ masks.T)[:, mask_index]
    raw_squares = (np.square(shifted) @ masks.T)[:, mask_index]
    anchor = np.repeat(first_values[:, None], len(values), axis=1)
    offset = sums / np.maximum(n, 1)
    squares = raw_squares - sums * offset
    products = shifted @ shifted.T - sums * offset.T

    ill_conditioned = squares < _MIN_CONDITION * raw_squares
    for x, y in np.argwhere(np.triu(ill_conditioned | ill_conditioned.T)):
        pair = values[[x, y]][:, not_null[x] & not_null[y]]
        pair_indices = ([x, y], [y, x])
        anchor[pair_indices] = pair[:, 0]
        pair = pair - pair[:, :1]
        offset[pair_indices] = pair.mean(axis=1)
        pair -= offset[pair_indices][:, None]
        squares[pair_indices] = np.square(pair).sum(axis=1)
        products[pair_indices] = pair[0] @ pair[1]
    return np.stack(
        [n, anchor, offset, squares, anchor.T, offset.T, squares.T, products]
    )


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the partial statistics of two disjoint sets of rows."""
    fraction_b = b[_N] / np.maximum(a[_N] + b[_N], 1)
    weight = a[_N] * fraction_b
    delta_x = (b[_ANCHOR_X] - a[_ANCHOR_X]) + (b[_OFFSET_X] - a[_OFFSET_X])
    delta_y = (b[_ANCHOR_Y] - a[_ANCHOR_Y]) + (b[_OFFSET_Y] - a[_OFFSET_Y])
    merged = a.copy()
    merged[_N] += b[_N]
    merged[_OFFSET_X] += delta_x * fraction_b
    merged[_OFFSET_Y] += delta_y * fraction_b
    merged[_SQUARES_X] += b[_SQUARES_X] + weight * delta_x * delta_x
    merged[_SQUARES_Y] += b[_SQUARES_Y] + weight * delta_y * delta_y
    merged[_PRODUCTS] += b[_PRODUCTS] + weight * delta_x * delta_y
    return np.where(a[_N] > 0, merged, b)
