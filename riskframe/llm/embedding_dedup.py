"""Near-duplicate detection for embeddings, using E8 lattice hashing for candidates and cosine similarity to verify.

The search shuffles compact quantized codes, whose error bounds place nearly every candidate pair above or below the
threshold. Full vectors are fetched only for the remaining ambiguous pairs, which are verified in a second pass.

Pairs are never shuffled. Each is counted in the first hash table where it collides, and a task emits one row per
linked vector, with its link count and one edge of a spanning forest. Three steps limit skew from large groups:

* Identical vectors are deduplicated before the search and weighted by their row count.
* Vectors within half the threshold angle of a centre form a *ball* and are all linked by the triangle inequality.
  Members of a large ball are counted without pairwise comparison and compared only with vectors outside it.
* A route that is still too large is split into chunks, and each pair of chunks is processed as a separate *tile*.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

from riskframe.llm.batches import range_pairs, mix64, rebatch_by_key
from riskframe.llm.components import UnionFind, with_component_ids
from riskframe.llm.frames import (
    BROADCAST_VERDICTS,
    join_group_attributes,
    select_aliased,
)
from riskframe.llm.lattice import LatticeTables
from riskframe.llm.vector_codes import (
    CODE_SCHEMA,
    VectorCodec,
    QuantizedVectors,
    unit_vectors,
)
from riskframe.operators.joins import deduplicate_by_key
from riskframe.sources.storage import checkpoint

# Number of distinct vectors sampled to find ball centres and estimate the typical cosine similarity.
BALL_SAMPLE = 2048
MIN_SAMPLED_MEMBERS = 4
NO_BALL = -1
BUCKET_ROWS = 512
# Ratio of chunk size to average route size. Central routes hold more rows than average and need the headroom.
ROUTE_HEADROOM = 2
VALUES_PER_CHUNK = 1 << 24
VALUES_PER_BLOCK = 1 << 22
ENTRY_SCHEMA = "tile bigint, side tinyint, routing int, node bigint, ball bigint"


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    probes: int = 24,
    chunk_rows: int = 65_536,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least ``threshold`` and find connected components.

    Returns one row per input row: the id, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    smallest id in the component) and ``kept`` (whether the row has that id). Pairs below the threshold are never
    linked. A pair exactly at the threshold is found with probability ``recall`` at any table size, more similar
    pairs with higher probability, and identical vectors always.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other and get identical results. A null id is linked as usual
    but is not chosen as a component id. Other columns are ignored, and empty input returns an empty result.
    """
    if not (
        0 < threshold <= 1 and 0 < recall < 1 and 0 <= probes <= 240 and chunk_rows > 0
    ):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), probes in [0, 240] and chunk_rows above 0"
        )
    is_valid = expr(
        "forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    )
    digest = when(is_valid, unhex(sha2(col("vector").cast("string"), 256)))
    rows = select_aliased(vectors, id=id_column, vector=vector_column).withColumn(
        "digest", digest
    )
    codec = VectorCodec(threshold)
    valid_rows = rows.where(is_valid)
    distinct = checkpoint(
        _distinct_codes(valid_rows, codec).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    n_vectors, max_code_length = distinct.selectExpr(
        "count(*)", "coalesce(max(length(code)), 1)"
    ).first()
    n_buckets = n_vectors / BUCKET_ROWS
    chunk_rows = min(chunk_rows, math.ceil(VALUES_PER_CHUNK / max_code_length))
    sampled_codes = (
        distinct.orderBy("digest").limit(BALL_SAMPLE).select("code", "slack").toArrow()
    )
    sample = [
        codes.units.astype(np.float64) for _, codes in codec.decode(sampled_codes)
    ]
    buckets_per_route = chunk_rows / ROUTE_HEADROOM / BUCKET_ROWS
    tables = LatticeTables.plan(
        threshold,
        recall,
        n_buckets,
        probes,
        seed,
        buckets_per_route,
        _median_cosine(sample),
    )
    centres = _ball_centres(
        sample,
        threshold,
        max(len(sampled_codes) / max(n_buckets, 4), MIN_SAMPLED_MEMBERS),
    )
    hashed = checkpoint(
        _with_bucket_keys(
            distinct.select("node", "n_rows", "code", "slack"), tables, centres, codec
        )
    )

    first_pass = checkpoint(
        _search_tiles(_assign_tiles(hashed, chunk_rows), tables, codec)
    )
    links = first_pass.unionByName(_ball_links(hashed), allowMissingColumns=True)
    ambiguous = first_pass.where("in_doubt")
    if n_ambiguous := ambiguous.count():
        verified = _search_tiles(
            _with_vectors(ambiguous, n_ambiguous, distinct, valid_rows), tables, codec
        )
        links = links.unionByName(checkpoint(verified))
    links = links.where("n_links > 0").select("node", "neighbour", "n_links")

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    results = with_component_ids(distinct.drop("code", "slack"), links).join(
        link_counts, "node", "left"
    )
    results = results.selectExpr(
        "digest",
        "n_rows",
        "coalesce(n_links, 0) + n_rows - 1 AS n_links",
        "component_id",
    )
    labelled = join_group_attributes(
        rows.drop("vector"), checkpoint(results), "digest", spread_by="id"
    )
    component_id = coalesce("component_id", "id")
    return labelled.select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _distinct_codes(rows: DataFrame, codec: VectorCodec) -> DataFrame:
    """Quantize vectors and deduplicate by ``digest``, returning each code with its ``first_id`` and ``n_rows``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, units in unit_vectors(batch["vector"]):
                keys, (code, slack) = batch.drop_columns("vector").take(
                    indices
                ), codec.encode(units)
                yield keys.append_column("code", code).append_column("slack", slack)

    encoded = rows.mapInArrow(
        encode_batches, f"{rows.drop('vector').schema.toDDL()}, {CODE_SCHEMA}"
    )
    agg_exprs = first(struct("code", "slack")).alias("coded"), F.min("id").alias(
        "first_id"
    )
    distinct = encoded.groupBy("digest").agg(*agg_exprs, count("*").alias("n_rows"))
    return distinct.select("digest", "coded.*", "first_id", "n_rows")


def _median_cosine(sample: Sequence[np.ndarray]) -> float:
    """Estimate median cosine similarity for the sample's most common dimension. Robust to a large cluster."""
    units = max(sample, key=len, default=())
    return (
        float(np.median(np.einsum("ij,ij->i", units[1:], units[:-1])))
        if len(units) > 1
        else 0.0
    )


def _ball_centres(
    sample: Sequence[np.ndarray], threshold: float, min_members: float
) -> dict[int, np.ndarray]:
    """Return the centres of dense clusters in the sample, keyed by dimension. Used only as an optimization."""
    centres: dict[int, list[np.ndarray]] = {}
    for units in sample:
        adjacency = units @ units.T >= threshold
        while (
            members := np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        ).size >= min_members:
            centre = units[members].sum(axis=0)
            centres.setdefault(units.shape[1], []).append(
                centre / np.linalg.norm(centre)
            )
            adjacency[:, members] = False
    return {dim: np.array(dim_centres) for dim, dim_centres in centres.items()}


def _with_bucket_keys(
    distinct: DataFrame,
    tables: LatticeTables,
    centres: dict[int, np.ndarray],
    codec: VectorCodec,
) -> DataFrame:
    """Add each vector's ``ball`` id and a ``routes`` array with one route key per routing."""
    radius = 2 * math.sin(math.acos(codec.threshold) / 4)

    def assign_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, codes in codec.decode(batch):
                dim = codes.units.shape[1]
                ball = np.full(len(indices), NO_BALL)
                if dim in centres:
                    cosines = codes.integers @ centres[dim].T / codes.norms[:, None]
                    in_ball = (
                        np.sqrt(np.maximum(2 - 2 * cosines, 0)) + codes.slack[:, None]
                        <= radius
                    )
                    ball = np.where(
                        in_ball.any(axis=1),
                        dim * BALL_SAMPLE + in_ball.argmax(axis=1),
                        NO_BALL,
                    )
                routes = np.column_stack(
                    [
                        tables.routes(codes.units, routing)
                        for routing in range(tables.routings)
                    ]
                )
                routes = pa.ListArray.from_arrays(
                    np.arange(0, routes.size + 1, tables.routings), routes.ravel()
                )
                yield batch.take(indices).append_column(
                    "ball", pa.array(ball)
                ).append_column("routes", routes)

    return distinct.mapInArrow(
        assign_keys, f"{distinct.schema.toDDL()}, ball bigint, routes array<bigint>"
    )


def _ball_links(hashed: DataFrame) -> DataFrame:
    """Return the links within each ball. The sample size bounds the number of balls, so the broadcast is small."""
    members = hashed.where(col("ball") != NO_BALL)
    ball_stats = members.groupBy("ball").agg(
        F.min("node").alias("neighbour"), F.sum("n_rows").alias("ball_rows")
    )
    return members.join(broadcast(ball_stats), "ball").selectExpr(
        "node", "neighbour", "ball_rows - n_rows AS n_links"
    )


def _assign_tiles(hashed: DataFrame, chunk_rows: int) -> DataFrame:
    """Explode to one row per vector, ``routing`` and ``tile``. Rows are compared if their ``side`` values sum to 0.

    In an oversized route, the last chunks are reserved for the largest ball and are not paired with each other.
    """
    entries = hashed.select("*", posexplode("routes").alias("routing", "route")).drop(
        "routes"
    )
    ball_sizes = entries.groupBy("route", "ball").agg(count("*").alias("size"))
    largest_ball = F.max(when(col("ball") != NO_BALL, struct("size", "ball")))
    route_stats = ball_sizes.groupBy("route").agg(
        F.sum("size").alias("n_rows"), largest_ball.alias("core")
    )
    oversized_routes = route_stats.where(col("n_rows") > chunk_rows).selectExpr(
        "route",
        "n_rows",
        "core.ball AS core_ball",
        f"ceil(coalesce(core.size, 0) / {chunk_rows}) AS core_chunks",
        f"greatest(ceil((n_rows - coalesce(core.size, 0)) / {chunk_rows}), 1) AS loose_chunks",
    )
    entries = join_group_attributes(
        entries, checkpoint(oversized_routes), "route", spread_by="node"
    )
    entries = entries.fillna({"core_chunks": 0, "loose_chunks": 1})
    core_chunk = "loose_chunks + pmod(xxhash64(node), core_chunks)"
    non_core_chunk = "pmod(xxhash64(node), loose_chunks)"
    entries = entries.withColumn(
        "chunk", expr(f"if(ball = core_ball, {core_chunk}, {non_core_chunk})")
    )
    partner_chunks = expr(
        "sequence(0L, loose_chunks + if(chunk < loose_chunks, core_chunks, 0) - 1)"
    )
    return entries.withColumn("partner", explode(partner_chunks)).selectExpr(
        "xxhash64(route, least(chunk, partner), greatest(chunk, partner)) AS tile",
        "tinyint(sign(chunk - partner)) AS side",
        "routing",
        "node",
        "n_rows",
        "ball",
        "code",
        "slack",
    )


def _with_vectors(
    ambiguous: DataFrame, n_ambiguous: int, distinct: DataFrame, rows: DataFrame
) -> DataFrame:
    """Join the code and full ``vector`` onto each tile row that belongs to an ambiguous pair.

    With at most ``BROADCAST_VERDICTS`` such rows, only their vectors are shuffled. Otherwise all are shuffled once.
    """
    nodes = distinct.drop("first_id")
    vectors = rows.select("digest", "vector")
    if n_ambiguous <= BROADCAST_VERDICTS:
        nodes = nodes.join(broadcast(ambiguous.select("node")), "node", "left_semi")
        vectors = vectors.join(broadcast(nodes.select("digest")), "digest", "left_semi")
    node_vectors = nodes.join(
        deduplicate_by_key(vectors, "digest").hint("merge"), "digest"
    )
    return ambiguous.drop("neighbour", "n_links", "in_doubt").join(
        node_vectors.hint("merge"), "node"
    )


def _search_tiles(
    tiles: DataFrame, tables: LatticeTables, codec: VectorCodec
) -> DataFrame:
    """Return ``n_links``, a ``neighbour`` and an ``in_doubt`` flag for each linked or ambiguous vector in each tile.

    Without a ``vector`` column, finds the links the codes alone confirm. With one, verifies the remaining pairs.
    """
    schema = f"{ENTRY_SCHEMA}, neighbour bigint, n_links bigint, in_doubt boolean"
    partitioned = tiles.repartition("tile").sortWithinPartitions("routing", "tile")
    return partitioned.mapInArrow(
        partial(_link_tiles, tables=tables, codec=codec), schema
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], tables: LatticeTables, codec: VectorCodec
) -> Iterator[pa.RecordBatch]:
    for tile_batch in rebatch_by_key(batches, "tile"):
        for routing in pc.unique(tile_batch["routing"]).to_pylist():
            routing_rows = pa.table(tile_batch).filter(
                pc.equal(tile_batch["routing"], routing)
            )
            for indices, codes in codec.decode(routing_rows):
                yield from _link_rows(
                    routing_rows.take(indices), codes, tables, routing, codec
                ).to_batches()


def _link_rows(
    rows: pa.Table,
    codes: QuantizedVectors,
    tables: LatticeTables,
    routing: int,
    codec: VectorCodec,
) -> pa.Table:
    nodes = rows["node"].to_numpy()
    row_counts = rows["n_rows"].to_numpy()
    exact_units = (
        next(unit_vectors(rows["vector"]))[1] if "vector" in rows.column_names else None
    )
    union_find = UnionFind(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    is_ambiguous = np.zeros(len(nodes), bool)
    for table in tables.of_routing(routing):
        for left, right, is_confirmed in _near_pairs(
            rows, codes, tables, table, codec.link_distance
        ):
            is_link = is_confirmed
            if exact_units is not None:
                left = left[~is_confirmed]
                right = right[~is_confirmed]
                is_link = (
                    np.einsum("ij,ij->i", exact_units[left], exact_units[right])
                    >= codec.threshold
                )
            new_pairs = _filter_first_collisions(
                codes.units, left, right, tables, table
            )
            unconfirmed = new_pairs[~is_link[new_pairs]]
            linked = new_pairs[is_link[new_pairs]]
            is_ambiguous[left[unconfirmed]] = is_ambiguous[right[unconfirmed]] = (
                exact_units is None
            )
            np.add.at(n_links, left[linked], row_counts[right[linked]])
            np.add.at(n_links, right[linked], row_counts[left[linked]])
            union_find.link(left[linked], right[linked])
    entry_columns = {
        name: rows[name] for name in ("tile", "side", "routing", "node", "ball")
    }
    result = pa.table(
        {
            **entry_columns,
            "neighbour": nodes[union_find.roots],
            "n_links": n_links,
            "in_doubt": is_ambiguous,
        }
    )
    return result.filter((n_links > 0) | is_ambiguous)


def _near_pairs(
    rows: pa.Table,
    codes: QuantizedVectors,
    tables: LatticeTables,
    table: int,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of colliding pairs that may be within ``max_distance``, flagging those guaranteed to be."""
    tile, side, ball = (rows[name].to_numpy() for name in ("tile", "side", "ball"))
    buckets = tables.buckets(codes.units, table)
    cells = tables.cells(codes.units, table)
    home_cell = cells[:, 0]
    build_keys = mix64((tile + side).view(np.uint64)) + buckets + home_cell
    probe_keys = (
        (mix64((tile - side).view(np.uint64)) + buckets)[:, None] + cells
    ).ravel()
    # When two vectors are in different cells, only the one with the lower cell key probes the other.
    probes = np.flatnonzero(cells >= home_cell[:, None])
    probes, build_order = probes[np.argsort(probe_keys[probes])], np.argsort(build_keys)
    starts, stops = (
        np.searchsorted(build_keys[build_order], probe_keys[probes], bound)
        for bound in ("left", "right")
    )

    block_size = max(VALUES_PER_BLOCK // codes.units.shape[1], 1)
    buffer = []
    n_buffered = 0
    for probe_indices, build_indices in range_pairs(starts, stops, block_size):
        left = probes[probe_indices] // cells.shape[1]
        right = build_order[build_indices]
        in_same_ball = (ball[left] == ball[right]) & (ball[left] != NO_BALL)
        should_compare = (
            (home_cell[left] != home_cell[right]) | (left < right)
        ) & ~in_same_ball
        left = left[should_compare]
        right = right[should_compare]
        lower_bound, upper_bound = codes.distance_bounds(left, right)
        candidates = np.flatnonzero(lower_bound <= max_distance)
        buffer.append(
            (
                left[candidates],
                right[candidates],
                upper_bound[candidates] <= max_distance,
            )
        )
        if (n_buffered := n_buffered + len(candidates)) >= block_size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _filter_first_collisions(
    units: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    tables: LatticeTables,
    table: int,
) -> np.ndarray:
    """Return the indices of the pairs that do not collide in any earlier hash table."""
    is_new = np.ones(len(left), bool)
    for routing in range(math.ceil(table / tables.per_routing)):
        pairs = _filter_matching_keys(
            partial(tables.routes, routing=routing),
            units,
            left,
            right,
            np.flatnonzero(is_new),
        )
        for other_table in tables.of_routing(routing):
            if other_table < table and len(pairs := pairs[is_new[pairs]]):
                is_new[
                    _filter_table_candidates(
                        units, left, right, pairs, tables, other_table
                    )
                ] = False
    return np.flatnonzero(is_new)


def _filter_table_candidates(
    units: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pairs: np.ndarray,
    tables: LatticeTables,
    table: int,
) -> np.ndarray:
    """Filter ``pairs`` to those that collide in ``table``. Each pair must already share a route."""
    pairs = _filter_matching_keys(
        partial(tables.buckets, table=table), units, left, right, pairs
    )
    vector_indices, inverse = np.unique(
        np.concatenate([left[pairs], right[pairs]]), return_inverse=True
    )
    left, right = np.split(inverse, 2)
    cells = tables.cells(units[vector_indices], table)
    home_cell = cells[:, 0]
    probe_rows = np.where(home_cell[left] < home_cell[right], left, right)
    return pairs[
        (
            cells[probe_rows] == np.maximum(home_cell[left], home_cell[right])[:, None]
        ).any(axis=1)
    ]


def _filter_matching_keys(
    key: Callable[[np.ndarray], np.ndarray],
    units: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pairs: np.ndarray,
) -> np.ndarray:
    """Filter ``pairs`` to those whose two vectors have the same key."""
    if not len(pairs):
        return pairs
    vector_indices, inverse = np.unique(
        np.concatenate([left[pairs], right[pairs]]), return_inverse=True
    )
    return pairs[np.equal(*np.split(key(units[vector_indices])[inverse], 2))]
