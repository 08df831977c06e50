"""Pack items into fixed-capacity sequences by hierarchical residual best-fit.

Items are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing. Nearly full
bins are final. Underfull bins from several groups are repacked as items at the next level, until no two of them fit
together. Only item ids and sizes are shuffled in those rounds.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskframe.functions.sqltext import ident
from riskframe.sources.storage import checkpoint


def pack_best_fit(
    items: DataFrame,
    capacity: int,
    length_column: str = "length",
    min_fill: float = 0.98,
    group_items: int = 32_768,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every item, so that each sequence is contiguous and fits ``capacity``.

    A bin below ``min_fill`` is underfull, and is repacked unless it has no room for even the smallest such bin.
    Each level is split into groups of about ``group_items`` items, so every group fits in one task.

    Every row is a separate item, so duplicates are each placed; length ties are broken by input order. An item
    whose length is null, below 1 or above ``capacity`` gets nulls in both columns. All input columns are preserved,
    except that ``sequence_id`` and ``offset`` are overwritten. Empty input returns no rows.
    """
    if capacity < 1 or group_items < 2:
        raise ValueError("capacity must be positive, and group_items at least 2")
    size = col(ident(length_column)).cast("bigint").alias("size")
    df = checkpoint(
        items.select(
            struct("*").alias("row"), size, monotonically_increasing_id().alias("item")
        )
    )
    pending = df.where(col("size").between(1, capacity - 1))
    n_pending, rounds = pending.count(), []
    pack_group = _make_group_packer(capacity, min_fill * capacity)
    while n_pending > 1 or not rounds:
        n_groups = max(math.ceil(n_pending / group_items), 1)
        group = pmod(xxhash64("item", lit(len(rounds))), lit(n_groups)).alias("group")
        groups = pending.select("item", "size", group).groupBy("group")
        rounds.append(
            checkpoint(
                groups.applyInArrow(
                    pack_group, "item long, bin long, place long, residual long"
                )
            )
        )
        if n_groups == 1:
            break
        pending = (
            rounds[-1]
            .where("residual > 0")
            .selectExpr("bin AS item", "residual AS size")
        )
        pending = pending.where(
            col("size") + lit(pending.agg(F.min("size")).first()[0]) <= capacity
        )
        n_pending = pending.count()

    placements = rounds.pop().select("item", "bin", "place")
    for child_placements in reversed(rounds):
        parent_placements = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "place AS shift"
        )
        placements = child_placements.join(parent_placements, "bin", "left")
        placements = placements.selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "place + coalesce(shift, 0) AS place",
        )

    is_full_length = col("size") == capacity
    output_row = col("row").withField(
        "sequence_id", when(is_full_length, col("item")).otherwise(col("bin"))
    )
    output_row = output_row.withField(
        "offset", when(is_full_length, 0).otherwise(col("place"))
    )
    return (
        df.join(placements, "item", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token chunks into training sequences: ``sequence_id``, ``ids`` and chunk ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = (
        packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(chunks)
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that has room for it.

    Returns each item's bin, identified by the index of the bin's first item, and its offset within that bin.
    """
    bins, offsets = [], []
    gaps: list[int] = []
    bins_by_gap: dict[int, list[int]] = {}
    for item_idx, size in enumerate(sizes):
        gap_idx = bisect_left(gaps, size)
        if gap_idx == len(gaps):
            gap, bin_id = capacity, item_idx
        else:
            gap = gaps[gap_idx]
            bin_id = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_idx]
        bins.append(bin_id)
        offsets.append(capacity - gap)
        if not bins_by_gap.setdefault(gap - size, []):
            insort(gaps, gap - size)
        bins_by_gap[gap - size].append(bin_id)
    return bins, offsets


def _make_group_packer(
    capacity: int, min_fill_size: float
) -> Callable[[pa.Table], pa.Table]:
    """Build a function to pack one group. ``residual`` is an underfull bin's size on its first item's row, else 0."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
        residuals = np.where(bin_sizes < min_fill_size, bin_sizes, 0)
        columns = [group["item"], group["item"].take(bins), offsets, residuals]
        return pa.table(columns, ["item", "bin", "place", "residual"])

    return pack_group
