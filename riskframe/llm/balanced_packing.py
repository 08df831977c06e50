"""Pack documents into full training sequences with balanced compute cost.

When attention is restricted to each document, a sequence's cost is the sum of a linear and a quadratic term in
the length of each segment. Sequences with the same token count can therefore differ in cost, and each training
step is bottlenecked by the most expensive one. To balance the load, the minimum number of sequences is allocated
and documents are assigned, longest first, to the lowest-cost sequence with enough remaining capacity.

Round-robin repartitioning gives each task a representative sample of the corpus, so tasks can balance
independently. That is the only shuffle: each task tokenises, packs and emits one bounded window at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, make_valid_utf8, when
from pyspark.sql.types import StructType

from riskframe.llm.batches import to_binary_array, text_bytes, slice_text_batches
from riskframe.llm.frames import Batches, map_texts, select_aliased, seeded_hash
from riskframe.llm.tokens import SLICE_BYTES, TOKEN_ID, distribute_encoder
from riskframe.session import parallelism

# A task's final sequences are underfilled, so enforce a minimum input size per task.
MIN_TASK_BYTES = 4 << 20
MAX_TASK_BYTES = 512 << 20
SEQUENCES_PER_TASK = 1 << 33

_PIECE_COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a segment of ``n`` tokens: ``linear * n + quadratic * n * n``.

    A transformer layer with hidden size ``d`` spends ``24 d d n`` operations on its weights and ``4 d n n`` on
    attention. The defaults reflect that ratio for a hidden size of 768.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def __post_init__(self) -> None:
        if min(self.linear, self.quadratic) < 0:
            raise ValueError("costs must not be negative")

    def of(self, length: int | Column) -> float | Column:
        """Return the compute cost of a segment of ``length`` tokens."""
        return (self.linear + self.quadratic * length) * length


class Placement(NamedTuple):
    """A contiguous segment of a document's tokens, with its target sequence and offset."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_balanced(
    docs_df: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    cost: AttentionCost = AttentionCost(),
    window_tokens: int = 1 << 21,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    split_tail: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and pack all tokens into sequences of ``capacity`` tokens.

    Returns one row per segment: the id, ``start`` (token offset within the document), ``length``, ``ids``
    (little-endian uint32 values), ``doc_tokens``, ``sequence_id``, ``offset`` and ``cost``. A document is split only
    when it fits in no sequence, and every sequence is full except the last of each task. Costs are balanced within
    windows of about ``window_tokens`` tokens. The result is deterministic for the same input partitions and seed,
    including across task retries.

    Use ``split_tail`` if the trainer accepts any power-of-two sequence length. Each task's remaining tokens then
    fill one such sequence per set bit of their count, so no padding is needed.

    Null or empty text produces only ``end_id``, and long texts are tokenised whole. Each row is treated as a
    separate document, even with a duplicate or null id, and ties in length are broken in a seeded order. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 1 <= capacity <= window_tokens:
        raise ValueError("capacity must be positive and at most window_tokens")
    text_df = select_aliased(docs_df, id=id_column, text=text_column).withColumn(
        "text", make_valid_utf8("text")
    )
    n_bytes = text_df.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*)"
    ).first()[0]
    n_tasks = max(
        min(parallelism(docs_df.sparkSession), n_bytes // MIN_TASK_BYTES),
        math.ceil(n_bytes / MAX_TASK_BYTES),
        1,
    )
    shuffled_df = text_df.repartition(n_tasks).sortWithinPartitions(
        seeded_hash(seed, "pack", "id", "text"), "id", "text"
    )
    get_encoder = distribute_encoder(docs_df.sparkSession, tokenizer_file)

    def tokenise_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lengths = np.diff(offsets)
            id_bytes = to_binary_array(ids, offsets * TOKEN_ID.itemsize)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "start": np.zeros_like(lengths),
                    "length": lengths,
                    "ids": id_bytes,
                    "doc_tokens": lengths,
                }
            )

    def pack_partition(batches: Batches) -> Batches:
        first_sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        return _pack_windows(
            tokenise_batches(batches),
            capacity,
            cost,
            window_tokens,
            first_sequence_id,
            split_tail,
        )

    segments_df = map_texts(
        shuffled_df,
        pack_partition,
        StructType([text_df.schema["id"], *StructType.fromDDL(_PIECE_COLUMNS)]),
    )
    return segments_df.withColumn("cost", cost.of(col("length"))).withColumnRenamed(
        "id", id_column
    )


def sequence_loads(segments_df: DataFrame, capacity: int) -> DataFrame:
    """Compute ``pieces``, ``tokens``, ``cost`` and ``padding`` per sequence. Power-of-two lengths need no padding."""
    loads_df = segments_df.groupBy("sequence_id").agg(
        count("*").alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    return loads_df.withColumn(
        "padding", when(bit_count("tokens") == 1, 0).otherwise(capacity - col("tokens"))
    )


def sequence_sizes(n_tokens: int, capacity: int, split_tail: bool = False) -> list[int]:
    """Return sequence lengths that sum to ``n_tokens``: full sequences followed by the remainder.

    With ``split_tail``, the remainder is split into descending powers of two.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    tail = (
        [remainder & (1 << bit) for bit in reversed(range(remainder.bit_length()))]
        if split_tail
        else [remainder]
    )
    return [capacity] * n_full + [size for size in tail if size]


def assign_by_cost(
    lengths: Sequence[int], capacities: Sequence[int], cost: AttentionCost
) -> list[Placement]:
    """Greedily assign each document, longest first, to the lowest-cost sequence with enough remaining capacity.

    If a document fits in no sequence, it is split to fill the one with the most free space, and the remainder is
    requeued by its new length. Ties are broken by lowest document and sequence index. The sum of ``capacities``
    must be at least the sum of ``lengths``.
    """
    document_heap = [(-length, document, 0) for document, length in enumerate(lengths)]
    # Sequences stay in ``capacity_heap``, most free space first, until the documents are short enough to fit.
    capacity_heap = [
        (-free_space, 0.0, sequence) for sequence, free_space in enumerate(capacities)
    ]
    heapify(document_heap)
    heapify(capacity_heap)
    cost_heap: list[tuple[float, int, int]] = []
    placements = []
    while document_heap:
        neg_size, document, start = heappop(document_heap)
        length = -neg_size
        while capacity_heap and (-capacity_heap[0][0] >= length or not cost_heap):
            neg_size, load, sequence = heappop(capacity_heap)
            heappush(cost_heap, (load, sequence, -neg_size))
        load, sequence, free_space = heappop(cost_heap)
        n_assigned = min(length, free_space)
        placements.append(
            Placement(
                document, start, n_assigned, sequence, capacities[sequence] - free_space
            )
        )
        if n_assigned < length:
            heappush(document_heap, (n_assigned - length, document, start + n_assigned))
        if n_assigned < free_space:
            heappush(
                capacity_heap,
                (n_assigned - free_space, load + cost.of(n_assigned), sequence),
            )
    return placements


def _pack_windows(
    runs: Batches,
    capacity: int,
    cost: AttentionCost,
    window_tokens: int,
    first_sequence_id: int,
    split_tail: bool,
) -> Batches:
    """Pack a task's token batches window by window, carrying any incomplete sequence over to the next window."""
    window, n_tokens = [], 0
    for batch in runs:
        window.append(batch)
        n_tokens += int(batch["length"].to_numpy().sum())
        if n_tokens >= window_tokens:
            segments = _pack_window(
                window, sequence_sizes(n_tokens, capacity), cost, first_sequence_id
            )
            n_full, n_tokens = divmod(n_tokens, capacity)
            first_sequence_id += n_full
            is_complete = segments["sequence_id"].to_numpy() < first_sequence_id
            window = [segments.filter(~is_complete).select(batch.column_names)]
            yield segments.filter(is_complete)
    if n_tokens:
        yield _pack_window(
            window,
            sequence_sizes(n_tokens, capacity, split_tail),
            cost,
            first_sequence_id,
        )


def _pack_window(
    window: Iterable[pa.RecordBatch],
    capacities: Sequence[int],
    cost: AttentionCost,
    first_sequence_id: int,
) -> pa.RecordBatch:
    (batch,) = pa.Table.from_batches(window).combine_chunks().to_batches()
    placements = assign_by_cost(batch["length"].to_pylist(), capacities, cost)
    # Sorted by document, the segments cover the window's token buffer contiguously, so slicing is zero-copy.
    document, start, length, sequence, offset = np.array(sorted(placements)).T
    return pa.record_batch(
        {
            "id": batch["id"].take(document),
            "start": batch["start"].to_numpy()[document] + start,
            "length": length,
            "ids": to_binary_array(
                text_bytes(batch["ids"])[0],
                np.append(0, length.cumsum()) * TOKEN_ID.itemsize,
            ),
            "doc_tokens": batch["doc_tokens"].take(document),
            "sequence_id": first_sequence_id + sequence,
            "offset": offset,
        }
    )
