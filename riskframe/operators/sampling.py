"""Deterministic random sampling with exact sample sizes.

Payments are ordered by a seeded hash of their id, and a sample takes the lowest hashes. Finding the cutoff
requires no sort, and the result is independent of row order, file layout and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from riskframe.operators.joins import deduplicate_by_key
from riskframe.operators.order_statistics import order_statistics
from riskframe.operators.ordering import with_row_number
from riskframe.schema import KEY_COLUMN, LABEL_COLUMN
from riskframe.session import map_concurrently
from riskframe.sources.storage import checkpoint

ClassSizes = Mapping[Hashable, int]


def random_sort_key(seed: int, salt: str = "draw") -> Column:
    """Return a seeded hash of the payment id as a sort key. It is one-to-one on 64-bit ids, so ids never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), col(KEY_COLUMN).cast("bigint"))


def allocate_proportional_quotas(
    sizes: ClassSizes, sample_size: int
) -> dict[Hashable, int]:
    """Allocate ``sample_size`` across classes in proportion to their sizes, using the largest remainder method."""
    population = sum(sizes.values())
    sample_size = min(sample_size, population)
    quotas = {
        stratum: size * sample_size // population for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (
            -(sizes[stratum] * sample_size % population),
            str(stratum),
        ),
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def build_sample_filter(
    df: DataFrame,
    quota_fn: Callable[[ClassSizes], ClassSizes],
    seed: int,
    by: str | None = None,
) -> Column:
    """Build a filter that selects exactly ``quota_fn(sizes)`` distinct ids from each class of ``df``.

    Duplicate rows count once and are included or excluded together.
    """
    return build_sample_filters(df, [quota_fn], random_sort_key(seed), by)[0]


def build_sample_filters(
    df: DataFrame,
    quota_fns: Sequence[Callable[[ClassSizes], ClassSizes]],
    sort_key: Column,
    by: str | None = None,
) -> list[Column]:
    """Build one filter per quota function, as in ``build_sample_filter``.

    Each filter selects the lowest ``sort_key`` values, so larger samples contain smaller ones.
    """
    candidates = checkpoint(
        df.select(*([by] if by else []), sort_key.alias("place")).distinct()
    )
    stratum_col = col(by) if by else lit(None)

    def build_filter(quota_fn: Callable[[ClassSizes], ClassSizes]) -> Column:
        cutoffs = order_statistics(candidates, "place", quota_fn, by)
        conditions = [
            stratum_col.eqNullSafe(stratum) & (sort_key <= cutoff.value)
            for stratum, cutoff in cutoffs.items()
        ]
        return reduce(or_, conditions, lit(False))

    return map_concurrently(df.sparkSession, build_filter, quota_fns)


def uniform_sample(df: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Sample ``size`` distinct payments regardless of class. Return all if there are fewer or ``size`` is 0."""
    if size:
        df = df.where(
            build_sample_filter(
                df, lambda sizes: allocate_proportional_quotas(sizes, size), seed
            )
        )
    return deduplicate_by_key(df)


def stratified_cap(
    df: DataFrame, size: int, seed: int = 0, label: str = LABEL_COLUMN
) -> DataFrame:
    """Sample ``size`` distinct payments, stratified by class. Return all if there are fewer or ``size`` is 0."""
    if size:
        df = df.where(
            build_sample_filter(
                df,
                lambda sizes: allocate_proportional_quotas(sizes, size),
                seed,
                by=label,
            )
        )
    return deduplicate_by_key(df)


def stratified_sample(
    df: DataFrame, size: int = 5000, seed: int = 42, label: str = LABEL_COLUMN
) -> DataFrame:
    """Return a stratified sample with at least one fraud, if any exists, and a random ``sample_position`` per row."""
    if size < 1:
        raise ValueError("a sample needs a size of at least 1")

    def compute_quotas(sizes: ClassSizes) -> ClassSizes:
        population = sum(sizes.values())
        positives = sizes.get(1, 0)
        n_sampled = min(size, population)
        n_frauds = min(
            max(round(Fraction(n_sampled * positives, population or 1)), 1), positives
        )
        return {1: n_frauds, 0: n_sampled - n_frauds}

    sample_df = deduplicate_by_key(
        df.where(build_sample_filter(df, compute_quotas, seed, by=label))
    )
    return with_row_number(
        sample_df, [random_sort_key(seed, "order")], "sample_position"
    )
