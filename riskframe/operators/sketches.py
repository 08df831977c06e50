"""Outlier limits for hundreds of columns, computed from histograms of bounded size.

Each column is bucketed by the leading bits of its values. The bucket containing the target rank gives the limit
if it has a single distinct value or few enough rows; otherwise the next scan subdivides it using more bits.
There is no sampling, so the result depends only on the values and not on the file layout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from riskframe.functions import sqltext
from riskframe.functions.arrays import to_columns
from riskframe.operators.reshape import pack_numeric_columns
from riskframe.sources.storage import create_local_dataframe

# Number of low-order bits of a double that each scan ignores. A scan yields at most 2 ** 18 buckets per column.
IGNORED_BITS = (46, 34, 17, 0)
BELOW, ABOVE = -(2**63), 2**63 - 1

LIMITS_SCHEMA = "column_name string, n_values bigint, upper_limit double, n_kept bigint"

ValueRange = tuple[float, float]


def approx_trim_limits(
    df: DataFrame,
    columns: Sequence[str],
    quantile: float = 0.99,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's ``quantile`` to within ``rank_error``, with the exact count of values below it."""
    limits = {name: (0, None, 0) for name in columns}
    spans: dict[str, ValueRange] = dict.fromkeys(columns, (-np.inf, np.inf))
    for ignored_bits in IGNORED_BITS:
        names, buckets = list(spans), (
            _find_quantile_buckets(df, spans, ignored_bits, quantile) if spans else []
        )
        limits |= {
            names[bucket.slot]: (bucket.n_values, bucket.low, bucket.n_below)
            for bucket in buckets
        }
        to_refine = (
            bucket
            for bucket in buckets
            if bucket.low < bucket.high and bucket.n > rank_error * bucket.n_values + 1
        )
        spans = {names[bucket.slot]: (bucket.low, bucket.high) for bucket in to_refine}
    return create_local_dataframe(
        df.sparkSession,
        [(name, *limit) for name, limit in limits.items()],
        LIMITS_SCHEMA,
    )


def _find_quantile_buckets(
    df: DataFrame, spans: dict[str, ValueRange], ignored_bits: int, quantile: float
) -> list[Row]:
    count_fn = partial(
        _count_by_bucket, spans=list(spans.values()), ignored_bits=ignored_bits
    )
    counts = pack_numeric_columns(df, list(spans)).mapInArrow(
        count_fn, "slot long, cell long, n long, low double, high double"
    )
    histogram = counts.groupBy("slot", "cell").agg(
        *map(expr, ["sum(n) AS n", "min(low) AS low", "max(high) AS high"])
    )
    histogram = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY slot ORDER BY cell) - n AS n_below",
        "sum(n) OVER (PARTITION BY slot) AS n_values",
    )
    rank_sql = f"greatest(ceil({sqltext.number(quantile)} * n_values), 1)"
    return histogram.where(
        f"n_below < {rank_sql} AND {rank_sql} <= n_below + n"
    ).collect()


def _count_by_bucket(
    batches: Iterator[pa.RecordBatch], spans: list[ValueRange], ignored_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's bucket counts per column, with underflow and overflow buckets for values outside ``spans``."""
    for batch in batches:
        histograms = []
        for column_index, (column, (low, high)) in enumerate(
            zip(to_columns(batch.column(0)), spans)
        ):
            values = np.sort(column[~np.isnan(column)]) + 0.0
            # Doubles viewed as int64 sort in numeric order once the non-sign bits of negative values are flipped.
            bits = values.view(np.int64)
            bucket_ids = np.where(bits < 0, bits ^ ABOVE, bits) >> ignored_bits
            bucket_ids[values < low], bucket_ids[values > high] = BELOW, ABOVE
            bucket_ids, starts, counts = np.unique(
                bucket_ids, return_index=True, return_counts=True
            )
            histograms.append(
                (
                    np.full(len(bucket_ids), column_index),
                    bucket_ids,
                    counts,
                    values[starts],
                    values[starts + counts - 1],
                )
            )
        if histograms:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*histograms))),
                ["slot", "cell", "n", "low", "high"],
            )
