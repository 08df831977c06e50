"""Uniform random shuffle into exact-size shards using a hypergeometric communication matrix.

In a uniformly random permutation, the row counts sent from each source partition to each shard follow a
multivariate hypergeometric distribution. Sampling that matrix first, permuting each source, sending consecutive
runs of the sampled lengths, and permuting each shard gives a uniform permutation with one exchange and no global
sort (Gustedt, "Efficient sampling of random permutations", 2008). Rows are processed only by DataFrame functions.

Each shard is permuted in parallel: rows are randomly assigned to its *blocks*, and each block is sorted by a
random key. If the matrix would be too large, it is sampled in multiple levels. Rows are then first routed to
*spans* of adjacent shards, and each span's blocks become the sources of its own, smaller matrix.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from riskframe.llm.frames import create_indexed_df, seeded_hash
from riskframe.session import parallelism
from riskframe.sources.storage import checkpoint, new_scratch_path, write_text

# monotonically_increasing_id stores the row number within a partition in its low bits.
ROW_NUMBER_MASK = (1 << 33) - 1
# NumPy's hypergeometric sampler requires a population below this size.
MAX_URN = 10**9
CELLS_PER_FILE = 1 << 20
RANKS_PER_ARRAY = 1 << 16


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, max_cells: int = 1 << 25
) -> DataFrame:
    """Shuffle rows uniformly and add ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Shard sizes differ by at most one row, with larger shards first. Every step has at least as many tasks as there
    are non-empty input partitions. The matrix is sampled from row counts alone and broadcast at four bytes per cell.
    If partitions times shards exceeds ``max_cells``, it is sampled in levels of that size, with one exchange per
    level. For a million partitions, the default supports 33 shards in one level and 1,000 in two. The result is
    deterministic for the same input partitions, parallelism and seed.

    Column values are never inspected, so nulls, long texts, duplicates and hot keys need no special handling. All
    columns are preserved, except that existing ``shard`` and ``slot`` columns are overwritten. With fewer rows than
    shards, the trailing shards are empty. Empty input returns an empty result.
    """
    if shards < 1 or max_cells < 1:
        raise ValueError("shards and max_cells must be positive")
    spark = rows.sparkSession
    rng = np.random.default_rng(seed)
    # Checkpoint to pin the partitions, so the counts stay valid if an executor is lost before the exchange.
    source_df = checkpoint(_permute_partitions(rows, seed))
    sizes = _count_rows_per_task(source_df, "source", 1).reshape(1, -1)
    n_tasks, spans = max(sizes.size, parallelism(spark)), [
        np.array(_split_evenly(int(sizes.sum()), shards))
    ]

    for level in count():
        fan_out = min(max(max_cells // sizes.size, 2), max(map(len, spans)))
        subspans = [np.array_split(span, min(fan_out, len(span))) for span in spans]
        runs = _materialize_runs(spark, _sample_runs(sizes, subspans, rng), fan_out)
        spans = [subspan for group in subspans for subspan in group]
        per_span = math.ceil(n_tasks / len(spans))
        assign_blocks = partial(
            _with_blocks,
            runs=runs,
            fan_out=fan_out,
            per_span=per_span,
            seed=seed,
            level=level,
        )

        sizes = _count_rows_per_task(
            assign_blocks(_all_ranks(runs, n_tasks)), "block", len(spans) * per_span
        ).reshape(len(spans), per_span)
        shuffled_df = (
            assign_blocks(source_df)
            .select("row", "block", "draw")
            .repartitionById(sizes.size, "block")
        )
        rank = (
            row_number()
            .over(Window.partitionBy("block").orderBy("draw"))
            .cast("bigint")
            - 1
        )
        source_df = shuffled_df.select(
            "row", col("block").alias("source"), rank.alias("rank")
        )
        if len(spans) == shards:
            return _with_shard_and_slot(source_df, sizes)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write a new Parquet directory partitioned by ``shard``. Each file holds a sorted, contiguous range of slots."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def communication_matrix(
    source_sizes: Sequence[int], target_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each source sends to each target under a uniform permutation."""
    capacity = np.array(target_sizes, np.int64)
    matrix = np.zeros((len(source_sizes), len(capacity)), np.int64)
    for source, size in enumerate(source_sizes):
        while remaining := size - int(matrix[source].sum()):
            sampled_counts = _sample_hypergeometric(
                capacity, min(remaining, MAX_URN // 2), rng
            )
            matrix[source] += sampled_counts
            capacity -= sampled_counts
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    # Binomial thinning gives a uniform subset, so sampling from it is equivalent to sampling from the population.
    subset = population
    while not size <= subset.sum() < MAX_URN:
        subset = rng.binomial(population, (size + MAX_URN) / 2 / population.sum())
    return rng.multivariate_hypergeometric(subset, size)


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (i < total % n_parts) for i in range(n_parts)]


def _permute_partitions(rows: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` as a struct, with its ``source`` partition id and a random ``rank`` within that partition."""
    sort_key = seeded_hash(seed, "send", monotonically_increasing_id()).alias("draw")
    permuted_df = rows.select(struct("*").alias("row"), sort_key).sortWithinPartitions(
        "draw"
    )
    rank = monotonically_increasing_id().bitwiseAND(ROW_NUMBER_MASK).alias("rank")
    return permuted_df.select("row", spark_partition_id().alias("source"), rank)


def _count_rows_per_task(
    rows: DataFrame, task_column: str, min_tasks: int
) -> np.ndarray:
    """Return row counts indexed by the zero-based task id in ``task_column``."""
    counts = dict(rows.groupBy(task_column).count().collect())
    sizes = np.zeros(max(max(counts, default=0) + 1, min_tasks), np.int64)
    sizes[list(counts)] = list(counts.values())
    return sizes


def _sample_runs(
    sizes: np.ndarray,
    subspans: Sequence[Sequence[np.ndarray]],
    rng: np.random.Generator,
) -> Iterator[dict]:
    """For each source, yield the end ranks of its runs and the span that receives the first run.

    ``sizes`` has one row per current span, and ``subspans`` lists the smaller spans that each is split into.
    """
    source_ids, first_span = count(), 0
    for source_sizes, targets in zip(sizes, subspans):
        for lengths in communication_matrix(
            source_sizes.tolist(), [target.sum() for target in targets], rng
        ):
            yield {
                "source": next(source_ids),
                "first_span": first_span,
                "ends": lengths.cumsum().tolist(),
            }
        first_span += len(targets)


def _materialize_runs(
    spark: SparkSession, runs: Iterator[dict], fan_out: int
) -> DataFrame:
    """Write the matrix to shared storage and read it back, since a literal would be copied with every query plan."""
    folder = new_scratch_path(spark, "matrix")
    file_ids = count()
    while lines := [
        json.dumps(run) for run in islice(runs, math.ceil(CELLS_PER_FILE / fan_out))
    ]:
        write_text(spark, f"{folder}/{next(file_ids)}.json", "\n".join(lines))
    return spark.read.json(
        folder, "source int, first_span int, ends array<int>", mode="FAILFAST"
    )


def _all_ranks(runs: DataFrame, n_tasks: int) -> DataFrame:
    """Generate every row's ``source`` and ``rank``.

    These determine the row's block, so block sizes can be counted without scanning the data.
    """
    sizes = runs.selectExpr("source", "bigint(element_at(ends, -1)) AS size").where(
        "size > 0"
    )
    starts = sizes.withColumn(
        "start", expr(f"explode(sequence(0L, size - 1, {RANKS_PER_ARRAY}))")
    )
    rank_expr = (
        f"explode(sequence(start, least(start + {RANKS_PER_ARRAY}, size) - 1)) AS rank"
    )
    return starts.repartition(n_tasks, "source", "start").selectExpr(
        "source", rank_expr
    )


def _with_blocks(
    rows: DataFrame, runs: DataFrame, fan_out: int, per_span: int, seed: int, level: int
) -> DataFrame:
    """Add a random key (``draw``) and a ``block`` in the target span, found by binary search for the row's run."""
    rows = rows.join(broadcast(runs), "source").withColumn("run", lit(0))
    run = col("run")
    for bit in reversed(range(fan_out.bit_length())):
        candidate = run + (1 << bit)
        rows = rows.withColumn(
            "run",
            when(get("ends", candidate - 1) <= col("rank"), candidate).otherwise(run),
        )
    rows = rows.withColumn(
        "draw", seeded_hash(seed, f"receive {level}", "source", "rank")
    )
    return rows.withColumn(
        "block", expr(f"int((first_span + run) * {per_span} + pmod(draw, {per_span}))")
    )


def _with_shard_and_slot(blocks: DataFrame, block_sizes: np.ndarray) -> DataFrame:
    """Return the original columns plus ``shard`` and ``slot``, computed from each shard's block sizes."""
    first_slots = (block_sizes.cumsum(axis=1) - block_sizes).ravel().tolist()
    offsets = create_indexed_df(
        blocks.sparkSession, first_slots, "bigint", "source", "first_slot"
    )
    shard = expr(f"int(source DIV {block_sizes.shape[1]})")
    slot = col("first_slot") + col("rank")
    output_row = col("row").withField("shard", shard).withField("slot", slot)
    return (
        blocks.join(broadcast(offsets), "source", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )
