"""Mix sources to target weights by subset-sum budget fitting.

Each source's target is a number of full passes plus a remainder. To fill the remainder, its documents are counted
by exact length. Most of it is allocated proportionally across lengths, and a bounded knapsack over the unused
counts fills the rest. Seeded sampling then selects the documents of each length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_count,
    row_number,
    when,
)

from riskframe.llm.frames import WORD, null_to_empty, select_aliased, seeded_hash
from riskframe.operators.order_statistics import to_exact_fraction
from riskframe.sources.storage import checkpoint, create_local_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# One row per source is collected and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 1_000_000
# Number of words in a remainder reserved for the knapsack on its first and second attempts.
KNAPSACK_WORDS = 1 << 13
WIDE_KNAPSACK_WORDS = 1 << 19
# Documents of one source and length are ranked in this many independent slices, with counts aggregated into bands.
SLICES, SLICES_PER_BAND = 4096, 64


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how often each document appears in a mix of ``budget`` times the corpus's word count.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources, sorted by code
    point with null last; missing weights default to 0. Each target is capped at ``max_repeats`` times its source's
    size, and the excess is redistributed. Returns one row per input row: the id, ``size`` (words),
    ``source_size``, ``target``, ``taken`` (words, including repeats), ``times`` and ``source``. The same rows and seed
    give the same result on any cluster.

    Null is treated as a separate source. Null and blank texts have size 0 and are never selected, and long texts are
    not truncated. Every row is a separate document, so duplicate rows and null ids are counted and sampled as usual,
    and identical rows may differ in ``times`` by one. Other columns are ignored, and empty input returns no rows.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "budget must not be negative, and max_repeats must be at least 1"
        )
    df = select_aliased(docs, id=id_column, text=text_column, source=source_column)
    word_count = regexp_count(null_to_empty("text"), lit(WORD)).cast("bigint")
    df = checkpoint(
        df.select("id", col("source").cast("string"), word_count.alias("size"))
    )

    plan = _plan_sources(df, weights, budget, max_repeats)
    df = df.join(broadcast(plan), col("source").eqNullSafe(col("name")))
    df = df.withColumn("draw", seeded_hash(seed, "mix", "id")).withColumn(
        "slice", pmod("draw", lit(SLICES))
    )
    keys = ["source_no", "size", "slice"]
    df = df.join(_slice_quotas(df, seed), keys, "left")
    is_sampled = row_number().over(
        Window.partitionBy(*keys).orderBy("draw", "id")
    ) <= coalesce("quota", lit(0))
    df = df.withColumn(
        "times",
        when(col("size") > 0, col("passes") + is_sampled.cast("int")).otherwise(0),
    )
    sampled_words = (col("size") * col("times")).alias("taken")
    return df.select(
        col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        sampled_words,
        "times",
        "source",
    )


def capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess to shares below their caps."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[i] = min(total * weights[i] / remaining_weight, Fraction(caps[i]))
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def _plan_sources(
    df: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    sizes = dict(
        df.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    names = sorted(sizes, key=lambda name: (name is None, name))
    source_weights = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("weights must not be negative")
    targets = capped_shares(
        to_exact_fraction(budget) * sum(sizes.values()),
        [to_exact_fraction(source_weights.get(name, 0)) for name in names],
        [max_repeats * sizes[name] for name in names],
    )
    plan = [
        (
            name,
            source_no,
            sizes[name],
            float(target),
            *divmod(round(target), sizes[name] or 1),
        )
        for source_no, (name, target) in enumerate(zip(names, targets))
    ]
    schema = "name string, source_no int, source_size long, target double, passes int, remainder long"
    return create_local_dataframe(df.sparkSession, plan, schema)


def _slice_quotas(df: DataFrame, seed: int) -> DataFrame:
    """Compute how many documents to sample per source, length and slice, in addition to the full passes."""
    slices = (
        df.where("size > 0 AND remainder > 0")
        .groupBy("source_no", "remainder", "size", "slice")
        .count()
    )
    slices = slices.withColumn("band", expr(f"slice DIV {SLICES_PER_BAND}"))
    bands = slices.groupBy("source_no", "remainder", "size", "band").agg(
        F.sum("count").alias("count")
    )
    # A source of n words has fewer than sqrt(2n) distinct lengths, so its histogram fits in one task.
    histograms = bands.groupBy("source_no", "remainder", "size").agg(
        F.sum("count").alias("count")
    )

    def fit_remainder(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("size", "descending")])
        rng = np.random.default_rng([seed, histogram["source_no"][0].as_py()])
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        sample_counts = fit_budget(
            lengths, counts, histogram["remainder"][0].as_py(), rng
        )
        return pa.table(
            {
                "source_no": histogram["source_no"],
                "size": lengths,
                "wanted": sample_counts,
            }
        )

    length_quotas = histograms.groupBy("source_no").applyInArrow(
        fit_remainder, "source_no int, size long, wanted long"
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("source_no", "size").orderBy("band")
    ) - col("count")
    by_band = bands.join(length_quotas, ["source_no", "size"]).withColumn(
        "wanted", col("wanted") - preceding_count
    )
    band_keys = ["source_no", "size", "band"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*band_keys).orderBy("slice")
    ) - col("count")
    quotas = slices.join(
        by_band.where("wanted > 0").select(*band_keys, "wanted"), band_keys
    )
    quotas = quotas.withColumn("quota", col("wanted") - preceding_count)
    return quotas.where("quota > 0").select("source_no", "size", "slice", "quota")


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select, longest first, so their word counts sum to ``budget``.

    If the knapsack cannot fill the gap left by proportional allocation, retry once with a much larger reserve
    (the whole budget for a small source) and keep the result closest to the budget.
    """
    best = np.zeros_like(counts)
    for reserve in (KNAPSACK_WORDS, WIDE_KNAPSACK_WORDS + 2 * int(lengths.max())):
        selected = _proportional_counts(lengths, counts, max(budget - reserve, 0), rng)
        selected += bounded_subset_sum(
            lengths, counts - selected, budget - int(selected @ lengths), rng
        )
        best = min(
            selected, best, key=lambda candidate: abs(int(candidate @ lengths) - budget)
        )
        if 2 * abs(int(best @ lengths) - budget) <= np.gcd.reduce(lengths):
            break
    return best


def _proportional_counts(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate the same fraction of every length, with stochastic rounding, without exceeding ``budget``."""
    selected = np.zeros_like(counts)
    available = int(lengths @ counts)
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        selected[i] = min(
            int(count * budget / available + rng.random()), count, budget // length
        )
        budget = budget - int(selected[i]) * length
        available = available - count * length
    return selected


def bounded_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Select at most ``counts`` of each length, with the sum closest to ``target``. Ties go to the lower sum."""
    # Binary splitting: bundles of 1, 2, 4, ... cover every count. A sum above twice the target is worse than zero.
    bundles = []
    for i in rng.permutation(len(lengths)).tolist():
        remaining = min(int(counts[i]), 2 * target // int(lengths[i]))
        bundle_size = 1
        while remaining:
            bundles.append((i, min(bundle_size, remaining)))
            remaining = max(remaining - bundle_size, 0)
            bundle_size = 2 * bundle_size

    reachable = np.zeros(2 * target + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_idx, (i, bundle_size) in enumerate(bundles):
        if reachable[target]:
            break
        n_words = bundle_size * lengths[i]
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - target).argmin()]
    selected = np.zeros_like(counts)
    while total:
        i, bundle_size = bundles[backpointers[total]]
        selected[i] += bundle_size
        total -= bundle_size * lengths[i]
    return selected
