"""Exact ranking metrics for rows that hold an array of scores, such as one per boosting round.

Exploding the arrays would multiply the row count, and every row would be hashed, shuffled and sorted. Instead, each
task sorts its scores locally and splits them into ranges, and only the sorted chunks are shuffled. Each chunk also
records how many of its task's scores lie above it, so every range can be evaluated independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskframe.functions.arrays import coalesce_batches, to_columns
from riskframe.operators.ordering import RANGES_PER_TASK
from riskframe.session import parallelism

ROWS_PER_SORT = 50_000
ROWS_PER_RANGE = 1_000_000
SAMPLED_PER_RANGE = 50

_PIECES_SCHEMA = (
    "position int, range int, label int, n_above bigint, scores binary, counts binary"
)
_SUMS_SCHEMA = (
    "position int, pos bigint, neg bigint, ordered_pairs double, precisions double"
)


def rank_metrics_by_position(
    scored_df: DataFrame, scores: str, by: str, decimals: int
) -> DataFrame:
    """Compute ``rank_metrics`` per value of ``by`` and ``position`` in the ``scores`` arrays.

    Scores are rounded to ``decimals`` places. The arrays must have equal length and ``by`` must have low
    cardinality. The input is scanned more than once, so persist it first.
    """
    rows = scored_df.select(
        col(by).alias("group"), "label", col(scores).alias("scores")
    )
    group_field = f"group {rows.schema['group'].dataType.simpleString()}"
    boundaries = _estimate_range_boundaries(rows)

    def split_into_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, ROWS_PER_SORT):
            groups = batch["group"].dictionary_encode(null_encoding="encode")
            for (group_index, group), label in product(
                enumerate(groups.dictionary), (0, 1)
            ):
                mask = pc.and_(
                    pc.equal(groups.indices, group_index),
                    pc.equal(batch["label"], label),
                )
                class_scores = batch["scores"].filter(mask)
                for position, values in enumerate(
                    to_columns(class_scores).reshape(
                        len(batch["scores"][0]), len(class_scores)
                    )
                ):
                    rounded = np.rint(values * 10.0**decimals) / 10.0**decimals
                    yield _summarise_ranges(
                        group,
                        position,
                        label,
                        rounded,
                        boundaries[position] if boundaries.size else [],
                    )

    range_chunks = rows.mapInArrow(
        split_into_ranges, f"{group_field}, {_PIECES_SCHEMA}"
    )
    partial_sums = range_chunks.groupBy("group", "position", "range").applyInArrow(
        _compute_partial_metrics, f"{group_field}, {_SUMS_SCHEMA}"
    )
    return partial_sums.groupBy(col("group").alias(by), "position").agg(
        expr("sum(pos + neg) AS n_rows"),
        expr("sum(pos) AS positives"),
        expr("try_divide(sum(ordered_pairs), double(sum(pos)) * sum(neg)) AS roc_auc"),
        expr("coalesce(try_divide(sum(precisions), sum(pos)), 0) AS average_precision"),
    )


def _estimate_range_boundaries(rows: DataFrame) -> np.ndarray:
    """Estimate boundaries of similarly sized ranges per position. They affect load balancing only, never results."""
    n_rows = rows.count()
    n_ranges = min(
        math.ceil(n_rows / ROWS_PER_RANGE),
        RANGES_PER_TASK * parallelism(rows.sparkSession),
    )
    if n_ranges <= 1:
        return np.empty((0, 0))
    sample = (
        rows.select("scores")
        .sample(min(SAMPLED_PER_RANGE * n_ranges / n_rows, 1.0), seed=0)
        .toArrow()
    )
    sorted_scores = np.sort(to_columns(sample["scores"].combine_chunks()), axis=1)
    return sorted_scores[:, SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]


def _summarise_ranges(
    group: pa.Scalar,
    position: int,
    label: int,
    values: np.ndarray,
    boundaries: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per range, even if empty, with its distinct scores, their counts and the count above it."""
    distinct_scores, counts = np.unique(values, return_counts=True)
    offsets = np.array(
        [0, *np.searchsorted(distinct_scores, boundaries), len(distinct_scores)],
        np.int32,
    )
    n_ranges = len(offsets) - 1

    def pack_by_range(array: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * array.itemsize), pa.py_buffer(array)]
        return pa.Array.from_buffers(pa.binary(), n_ranges, buffers)

    return pa.record_batch(
        {
            "group": pa.repeat(group, n_ranges),
            "position": np.full(n_ranges, position, np.int32),
            "range": np.arange(n_ranges, dtype=np.int32),
            "label": np.full(n_ranges, label, np.int32),
            "n_above": len(values) - np.append(0, counts.cumsum())[offsets[1:]],
            "scores": pack_by_range(distinct_scores),
            "counts": pack_by_range(counts.astype(np.int32)),
        }
    )


def _compute_partial_metrics(pieces: pa.Table) -> pa.Table:
    """Compute one range's partial sums for AUC and average precision."""
    (neg_scores, neg, neg_above), (pos_scores, pos, pos_above) = (
        _levels(pieces, label) for label in (0, 1)
    )
    neg_below = np.append(0, neg.cumsum())
    fp, fp_strict = (
        neg_above + neg.sum() - neg_below[neg_scores.searchsorted(pos_scores, side)]
        for side in ("left", "right")
    )
    tp = pos_above + pos[::-1].cumsum()[::-1]
    partial_sums = {
        "pos": int(pos.sum()),
        "neg": int(neg.sum()),
        "ordered_pairs": float(
            pos_above * neg.sum()
            + (pos * (neg_above + neg.sum() - (fp + fp_strict) / 2)).sum()
        ),
        "precisions": float((pos * (tp / (tp + fp))).sum()),
    }
    group_keys = {name: pieces[name][:1] for name in ("group", "position")}
    return pa.table(
        group_keys | {name: [value] for name, value in partial_sums.items()}
    )


def _levels(pieces: pa.Table, label: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a class's distinct scores in a range (ascending), their counts, and its row count above the range."""
    class_chunks = pieces.filter(pc.equal(pieces["label"], label))
    score_bytes, count_bytes = (
        b"".join(class_chunks[name].to_pylist()) for name in ("scores", "counts")
    )
    distinct_scores, inverse = np.unique(
        np.frombuffer(score_bytes, np.float64), return_inverse=True
    )
    return (
        distinct_scores,
        np.bincount(inverse, np.frombuffer(count_bytes, np.int32)),
        pc.sum(class_chunks["n_above"]).as_py(),
    )
