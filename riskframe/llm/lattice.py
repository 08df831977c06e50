"""Locality-sensitive hashing of unit vectors on the E8 lattice.

Each hash table projects a vector onto a few random blocks of eight coordinates and decodes each block to its nearest
lattice point (Conway and Sloane, 1982). The first blocks form the *route*, the partition key that assigns the vector
to a task, and the next ones its *bucket* within that route. The last block is the *cell* within the bucket, where a
vector also probes the closest of the 240 neighbouring cells. Several tables share one *routing* (partitioning scheme).
A vector is shuffled once per routing, so most tables, and all probes, cost only memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from riskframe.llm.batches import mix64

# The lattice scale, as a multiple of the distance between two unit vectors at the similarity threshold.
CELL_WIDTH = 6.5
# The mean squared quantization error of E8 per coordinate.
SECOND_MOMENT = 929 / 12960
CALIBRATION_PAIRS = 20_000
# Both projection operands are rounded to this grid, so sums are exact and every machine decodes the same point.
GRID = 2.0**20
# One block spreads unrelated vectors over at most this many lattice points; finer partitioning needs more blocks.
SUBSPACES_PER_BLOCK = 256
# Minimum number of routes over the whole unit sphere, so that small datasets are also spread over many tasks.
MIN_BUCKETS = 128
# Each routing gets enough tables to reach this recall on threshold pairs that share a route.
BUCKET_RECALL = 0.9
ROWS_PER_SLICE = 2048
ROUTE, BUCKET, CELL = range(3)

_CANDIDATES = np.array(
    [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
)
NEIGHBOURS = _CANDIDATES[
    ((_CANDIDATES**2).sum(axis=1) == 2) & (_CANDIDATES.sum(axis=1) % 2 == 0)
]


def decode_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: the closer of the best integer and half-integer candidates."""
    integer = _decode_d8(points)
    half_integer = _decode_d8(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


def _decode_d8(points: np.ndarray) -> np.ndarray:
    """Round to integers with an even sum, rounding the coordinate with the largest error the other way if needed."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    error = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(error).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, error[np.arange(len(odd_rows)), max_error_idx]
    )
    return rounded


def _keys(lattice_points: np.ndarray) -> np.ndarray:
    """Hash each row to a 64-bit key. The hash is linear, so a neighbour's key is the sum of two keys."""
    multipliers = mix64(np.arange(1, lattice_points.shape[1] + 1, dtype=np.uint64))
    return (2 * lattice_points).astype(np.int64).view(np.uint64) @ multipliers


def probed_cells(points: np.ndarray, probes: int) -> np.ndarray:
    """Return each row's cell key, followed by the keys of the ``probes`` nearest neighbouring cells."""
    lattice_points = decode_e8(points)
    nearest = np.argpartition(
        (lattice_points - points) @ NEIGHBOURS.T, max(probes - 1, 0), axis=1
    )[:, :probes]
    cell_keys = _keys(lattice_points)[:, None]
    return np.hstack([cell_keys, cell_keys + _keys(NEIGHBOURS)[nearest]])


def _collision_rate(distance: float, probes: int) -> float:
    """Estimate the collision probability of points whose coordinates differ with standard deviation ``distance``."""
    rng = np.random.default_rng(0)
    points = rng.uniform(0, 2, (CALIBRATION_PAIRS, 8))
    perturbed_keys = _keys(decode_e8(points + rng.normal(0, distance, points.shape)))
    cells = np.vstack([probed_cells(chunk, probes) for chunk in _slice_rows(points)])
    return float((cells == perturbed_keys[:, None]).any(axis=1).mean())


def _slice_rows(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(ROWS_PER_SLICE, len(rows), ROWS_PER_SLICE))


class HashBlocks(NamedTuple):
    """Hash blocks of one lattice ``width``, and the probability that a pair at the threshold collides in all."""

    count: int
    width: float
    keeps_pair: float

    @classmethod
    def splitting(
        cls, n_partitions: float, baseline_distance: float, threshold_distance: float
    ) -> HashBlocks:
        """Build blocks where vectors at ``baseline_distance`` collide with probability about ``1 / n_partitions``."""
        if n_partitions < 2:
            return cls(0, math.inf, 1.0)
        count = math.ceil(math.log(n_partitions, SUBSPACES_PER_BLOCK))
        # Derived from a normal density in eight dimensions, whose variance includes both quantization errors.
        width = baseline_distance / math.sqrt(
            n_partitions ** (1 / (4 * count)) / (2 * math.pi) - 2 * SECOND_MOMENT
        )
        return cls(
            count, width, _collision_rate(threshold_distance / width, 0) ** count
        )


@dataclass(frozen=True)
class LatticeTables:
    """A family of hash tables. It holds no arrays: tasks derive the projections from the seed."""

    routings: int
    per_routing: int
    route: HashBlocks
    bucket: HashBlocks
    cell_width: float
    probes: int
    seed: int

    @classmethod
    def plan(
        cls,
        threshold: float,
        recall: float,
        n_buckets: float,
        probes: int,
        seed: int,
        buckets_per_route: float = 32,
        baseline_cosine: float = 0.0,
    ) -> LatticeTables:
        """Choose blocks that spread unrelated vectors over ``n_buckets``, and enough tables to find a pair at exactly
        the cosine ``threshold`` with probability ``recall``. Closer pairs have higher recall.

        ``baseline_cosine`` is the similarity of unrelated vectors. A shared direction raises it, for a finer lattice.
        """
        threshold_dist = math.sqrt(2 - 2 * min(threshold, 0.999))
        # Hashing cannot distinguish vectors closer than this from true matches.
        baseline_dist = max(
            math.sqrt(max(2 - 2 * baseline_cosine, 0)), 2 * threshold_dist
        )
        rounding_term = 4 * math.pi * SECOND_MOMENT
        min_routes = (
            rounding_term
            + (MIN_BUCKETS**0.25 - rounding_term) * min(baseline_dist**2 / 2, 1)
        ) ** 4
        n_routes = max(n_buckets / max(buckets_per_route, 1), min_routes, 2)
        route, bucket = (
            HashBlocks.splitting(n, baseline_dist, threshold_dist)
            for n in (n_routes, n_buckets / n_routes)
        )

        table_miss_rate = 1 - bucket.keeps_pair * _collision_rate(
            1 / CELL_WIDTH, probes
        )
        per_routing = math.ceil(math.log(1 - BUCKET_RECALL, table_miss_rate))
        routing_miss_rate = 1 - route.keeps_pair * (1 - table_miss_rate**per_routing)
        routings = math.ceil(math.log(1 - recall, routing_miss_rate))
        return cls(
            routings,
            per_routing,
            route,
            bucket,
            CELL_WIDTH * threshold_dist,
            probes,
            seed,
        )

    @property
    def count(self) -> int:
        """The number of tables."""
        return self.routings * self.per_routing

    def of_routing(self, routing: int) -> range:
        """Return the indices of the tables that share a routing."""
        return range(routing * self.per_routing, (routing + 1) * self.per_routing)

    def routes(self, vectors: np.ndarray, routing: int) -> np.ndarray:
        """Return each unit vector's route key. Keys are distinct across routings and vector dimensions."""
        keys = self._decoded(vectors, self.route, ROUTE, routing)
        return mix64(keys ^ np.uint64(routing << 32 | vectors.shape[1])).view(np.int64)

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's bucket within its route."""
        return self._decoded(vectors, self.bucket, BUCKET, table)

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's cell within its bucket, followed by the cells that it probes."""
        projected = self._project(vectors, self.cell_width, CELL, table, 0)
        return np.vstack(
            [probed_cells(points, self.probes) for points in _slice_rows(projected)]
        )

    def _decoded(
        self, vectors: np.ndarray, blocks: HashBlocks, *seed_parts: int
    ) -> np.ndarray:
        points = [
            decode_e8(self._project(vectors, blocks.width, *seed_parts, block))
            for block in range(blocks.count)
        ]
        return (
            mix64(_keys(np.hstack(points)))
            if points
            else np.zeros(len(vectors), np.uint64)
        )

    def _project(
        self, vectors: np.ndarray, width: float, *seed_parts: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, *seed_parts])
        shift = rng.uniform(0, 2, 8)
        directions = np.rint(rng.standard_normal((vectors.shape[1], 8)) * GRID)
        projected = np.vstack(
            [np.rint(chunk * GRID) @ directions for chunk in _slice_rows(vectors)]
        ) / (GRID * GRID * width)
        return np.rint((projected + shift) * GRID) / GRID
