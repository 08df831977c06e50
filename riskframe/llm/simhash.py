"""Near-duplicate text detection using SimHash and pivot distance tables.

The pivot table stores the Hamming distance from each distinct fingerprint to a set of pivots. By the triangle
inequality, the largest difference between two fingerprints' pivot distances is a lower bound on their distance.
This prunes most pairs, and only the remaining candidates are compared directly.

Pivot filtering still checks every input pair, so fingerprints are first partitioned into cells of bounded size.
Two fingerprints that differ in ``d`` bits must match on at least one of any ``d + 1`` disjoint bit blocks.
Oversized cells can therefore be split recursively on each such block without missing any match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    explode_outer,
    expr,
    lit,
)
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from riskframe.llm.batches import range_pairs, slice_text_batches, rebatch_by_key
from riskframe.llm.components import UnionFind, with_component_ids
from riskframe.llm.frames import (
    join_group_attributes,
    map_texts,
    null_to_empty,
    select_aliased,
)
from riskframe.operators.joins import union_all
from riskframe.sources.storage import checkpoint

BITS = 64
SHINGLE_SEED = 42
STRETCH_BYTES = 1 << 18
PAIRS_PER_BLOCK = 1 << 18

_WHITE_SPACE = re.compile(rb"\s")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    cell_size: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: the id, ``fingerprint`` (64 bits, as a signed long) and ``component_id``, the
    smallest id in the component. ``pivots`` and ``cell_size`` affect performance only, not the result.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are not truncated.
    Duplicate rows are preserved and get identical results. Rows with null ids are linked normally, but
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS or pivots < 1 or cell_size < 1:
        raise ValueError(
            "shingle_words, pivots and cell_size must be positive, and max_distance from 0 to 63"
        )
    df = select_aliased(docs, id=id_column, text=text_column).withColumn(
        "text", null_to_empty("text").cast("binary")
    )
    schema = StructType([df.schema["id"]]).add("node", "long")
    df = checkpoint(
        map_texts(
            df, partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )
    nodes = checkpoint(
        df.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    edges = hamming_links(nodes.select("node"), max_distance, pivots, cell_size)
    labelled = join_group_attributes(
        df, checkpoint(with_component_ids(nodes, edges)), "node", spread_by="id"
    )
    return labelled.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes, counting duplicates."""
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Yield shingle hashes one text chunk at a time. A non-blank text with fewer than ``size`` words is one shingle."""
    words: list[bytes] = []
    start = n_words = 0
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + STRETCH_BYTES)
        stop = boundary.end() if boundary else len(text)
        chunk_words = text[start:stop].lower().split()
        words = words[max(len(words) - size + 1, 0) :] + chunk_words
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
        start, n_words = stop, n_words + len(chunk_words)
    if 0 < n_words < size:
        yield np.array([xxh64_intdigest(b" ".join(words), SHINGLE_SEED)], "<u8")


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        fingerprints = np.array(
            [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()],
            np.uint64,
        )
        yield pa.record_batch({"id": batch["id"], "node": fingerprints.view(np.int64)})


def hamming_links(
    nodes: DataFrame, max_distance: int, pivots: int, cell_size: int
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges giving the same components as all pairs within ``max_distance`` bits."""
    pivot_values = np.random.default_rng(0).integers(0, 1 << BITS, pivots, np.uint64)
    cells = (
        _bounded_cells(nodes, max_distance, cell_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    find_edges = partial(_link_cells, pivots=pivot_values, max_distance=max_distance)
    return cells.mapInArrow(find_edges, "node bigint, neighbour bigint")


def _bounded_cells(nodes: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Return (``cell``, ``node``) rows such that every pair within ``max_distance`` bits shares a cell."""
    completed = []
    df = nodes.select(lit(0).cast("bigint").alias("cell"), "node")
    while True:
        varying_bits = bit_or("node").bitwiseXOR(bit_and("node")).alias("varying")
        cell_stats = df.groupBy("cell").agg(F.count("*").alias("n_rows"), varying_bits)
        oversized = cell_stats.where(
            (col("n_rows") > cell_size) & (bit_count("varying") > max_distance)
        )
        oversized = checkpoint(
            oversized.select(
                "cell",
                "n_rows",
                _split_bitmask("varying", max_distance + 1).alias("blocks"),
            )
        )
        if not oversized.count():
            return union_all([*completed, df])
        if completed:
            df = join_group_attributes(df, oversized, "cell", spread_by="node")
        else:
            # The initial cell contains every row, so its blocks can be added as a literal.
            df = df.withColumn(
                "blocks", lit(oversized.first()["blocks"]).cast("array<bigint>")
            )
        df = df.select("cell", "node", explode_outer("blocks").alias("block"))
        df = df.selectExpr(
            "xxhash64(cell, block, node & block) AS cell",
            "node",
            "block IS NULL AS fits",
        )
        df = checkpoint(df)
        completed.append(df.where("fits").drop("fits"))
        df = df.where("NOT fits").drop("fits")


def _split_bitmask(mask_column: str, count: int) -> Column:
    """Distribute the set bits of a mask round-robin across ``count`` masks."""
    set_bits = f"filter(transform(sequence(0, {BITS - 1}), i -> shiftleft(1L, i)), bit -> ({mask_column} & bit) != 0)"
    block_mask = f"aggregate(filter({set_bits}, (bit, i) -> i % {count} = k), 0L, (mask, bit) -> mask | bit)"
    return expr(f"transform(sequence(0, {count - 1}), k -> {block_mask})")


def _link_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        _, cell_ids = np.unique(batch["cell"].to_numpy(), return_inverse=True)
        union_find = UnionFind(len(nodes))
        for left, right in near_pairs(
            nodes.view(np.uint64)[node_indices], cell_ids, pivots, max_distance
        ):
            union_find.link(node_indices[left], node_indices[right])
        is_non_root = union_find.roots != np.arange(len(nodes))
        yield pa.record_batch(
            {
                "node": nodes[is_non_root],
                "neighbour": nodes[union_find.roots[is_non_root]],
            }
        )


def near_pairs(
    fingerprints: np.ndarray,
    cell_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints in the same cell and within ``max_distance`` bits. Cell ids must be dense."""
    # Sorting by distance to the first pivot turns its filter into a range lookup, so pruned pairs are never generated.
    sort_keys = cell_ids * 4 * BITS + np.bitwise_count(fingerprints ^ pivots[0])
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    fingerprints = fingerprints[order]
    pivot_distances = np.bitwise_count(pivots[1:, None] ^ fingerprints).view(np.int8)
    range_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    for left, right in range_pairs(
        np.arange(len(sort_keys)) + 1, range_ends, PAIRS_PER_BLOCK
    ):
        for distances in pivot_distances:
            candidates = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= max_distance
            )
            left, right = left[candidates], right[candidates]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield order[left[is_match]], order[right[is_match]]
