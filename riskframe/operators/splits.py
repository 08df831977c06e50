"""Split payments into folds and summarise the folds."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.operators.joins import deduplicate_by_key
from riskframe.operators.order_statistics import to_exact_fraction, order_statistic
from riskframe.operators.ordering import with_row_number
from riskframe.operators.sampling import (
    ClassSizes,
    build_sample_filters,
    build_sample_filter,
    allocate_proportional_quotas,
    random_sort_key,
)
from riskframe.schema import (
    DROPPED,
    FOLD_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
    TRAIN,
    VALIDATION,
)
from riskframe.settings import SplitSettings


def _time_boundary(df: DataFrame, settings: SplitSettings) -> int | float | None:
    if settings.time_column not in df.columns:
        raise ValueError(
            f"cannot split by time: column {settings.time_column!r} is absent"
        )
    train_fraction = 1 - to_exact_fraction(settings.validation_share)
    cutoff = order_statistic(
        df, settings.time_column, lambda n: math.floor(n * train_fraction) + 1
    )
    return cutoff.value if cutoff else None


def _time_conditions(
    boundary: int | float | None, settings: SplitSettings
) -> dict[str, Column]:
    time = col(settings.time_column)
    train_end = None if boundary is None else boundary - settings.embargo_seconds
    return {TRAIN: time < train_end, VALIDATION: time >= boundary}


def _random_conditions(
    df: DataFrame, settings: SplitSettings, label: str = LABEL_COLUMN
) -> dict[str, Column]:
    validation_fraction = to_exact_fraction(settings.validation_share)

    def compute_quotas(sizes: ClassSizes) -> ClassSizes:
        return allocate_proportional_quotas(
            sizes, math.ceil(validation_fraction * sum(sizes.values()))
        )

    is_validation = build_sample_filter(df, compute_quotas, settings.seed, by=label)
    return {TRAIN: ~is_validation, VALIDATION: is_validation}


def _fold_name(conditions: Mapping[str, Column]) -> Column:
    return (
        when(conditions[VALIDATION], VALIDATION)
        .when(conditions[TRAIN], TRAIN)
        .otherwise(DROPPED)
    )


def fold_conditions(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> dict[str, Column]:
    """Return the filter conditions for the ``train`` and ``validation`` folds.

    For a temporal split these are range predicates that are pushed down to the scan, so a job that needs one
    fold skips the files of the other.
    """
    if settings.strategy == "random":
        return _random_conditions(df, settings)
    return _time_conditions(_time_boundary(df, settings), settings)


def temporal_split(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``fold`` and ``boundary``, the start time of the validation fold.

    Labels arrive late and fraud comes in bursts, so rows in the embargo period just before the boundary are
    marked ``dropped``, as are rows with a null time. Rows with equal times are always in the same fold.
    """
    boundary = _time_boundary(df, settings)
    typed_boundary = lit(boundary).cast(df.schema[settings.time_column].dataType)
    return df.withColumns(
        {
            FOLD_COLUMN: _fold_name(_time_conditions(boundary, settings)),
            "boundary": typed_boundary,
        }
    )


def stratified_split(
    df: DataFrame, settings: SplitSettings = SplitSettings(), label: str = LABEL_COLUMN
) -> DataFrame:
    """Add ``fold``, holding out a random fraction of the ids for validation, stratified by class."""
    return df.withColumn(
        FOLD_COLUMN, _fold_name(_random_conditions(df, settings, label))
    )


def fold_number(
    df: DataFrame,
    folds: int = 5,
    seed: int = 42,
    shuffle: bool = True,
    label: str = LABEL_COLUMN,
) -> Column:
    """Return each row's zero-based fold index. Id counts per fold differ by at most 1, overall and in each class.

    A fold is a range of sort keys within each class, so the index is derived from the row alone. Wide rows need
    no join, and rows with the same id get the same fold without being colocated.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")

    def compute_cumulative_quotas(fold: int, sizes: ClassSizes) -> ClassSizes:
        def count_before_fold(n_ids: int) -> int:
            return n_ids // folds * fold + min(n_ids % folds, fold)

        # Fold sizes match a round-robin assignment in which each class starts where the previous one ended.
        quotas, offset = {}, 0
        for stratum in sorted(sizes, key=str):
            quotas[stratum] = count_before_fold(
                offset + sizes[stratum]
            ) - count_before_fold(offset)
            offset += sizes[stratum]
        return quotas

    sort_key = random_sort_key(seed, "deal") if shuffle else col(KEY_COLUMN)
    filters = build_sample_filters(
        df,
        [partial(compute_cumulative_quotas, fold) for fold in range(1, folds)],
        sort_key,
        by=label,
    )
    return sum((~in_earlier_fold).cast("int") for in_earlier_fold in filters)


def stratified_kfold(
    df: DataFrame,
    folds: int = 5,
    seed: int = 42,
    shuffle: bool = True,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Deduplicate by id and add each row's ``fold_number`` as ``fold``."""
    return deduplicate_by_key(df).withColumn(
        FOLD_COLUMN, fold_number(df, folds, seed, shuffle, label)
    )


def earliest_rows(
    df: DataFrame,
    limit: int,
    time_column: str = TIME_COLUMN,
    among: Column | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows by time, then id. Return all if fewer have a time or ``limit`` is 0.

    If ``among`` is given, the limit applies only to rows matching that condition and all others are kept. The
    limit is applied as a time filter, so only rows tied at the cutoff time are sorted.
    """
    in_scope = lit(True) if among is None else among
    cutoff = (
        order_statistic(df.where(in_scope), time_column, lambda _: limit)
        if limit
        else None
    )
    if cutoff is None:
        return df
    time = col(time_column)
    if cutoff.n_below + cutoff.n_equal == limit:
        return df.where(~in_scope | (time <= cutoff.value))
    ties_df = with_row_number(
        df.where(in_scope & (time == cutoff.value)), [KEY_COLUMN], "_place"
    )
    selected_ties_df = ties_df.where(col("_place") <= limit - cutoff.n_below).drop(
        "_place"
    )
    return df.where(~in_scope | (time < cutoff.value)).unionByName(selected_ties_df)


def fold_rows(folds: DataFrame, name: str) -> DataFrame:
    """Return the rows of the named fold."""
    return folds.where(col(FOLD_COLUMN) == name)


def cap_train_fold(
    folds: DataFrame, limit: int, time_column: str = TIME_COLUMN
) -> DataFrame:
    """Keep the earliest ``limit`` train rows and the whole validation fold."""
    return earliest_rows(folds, limit, time_column, among=col(FOLD_COLUMN) == TRAIN)


def train_and_validation(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the train and validation rows with their ``fold``."""
    conditions = fold_conditions(df, settings)
    folds = df.where(conditions[TRAIN] | conditions[VALIDATION]).withColumn(
        FOLD_COLUMN, _fold_name(conditions)
    )
    if settings.max_train_rows:
        return cap_train_fold(folds, settings.max_train_rows, settings.time_column)
    return folds


def fold_summary(
    folds: DataFrame, time_column: str = TIME_COLUMN, label: str = LABEL_COLUMN
) -> DataFrame:
    """Summarise each fold's size, fraud rate, time range and class weights, plus the train-validation time gap."""
    totals = folds.groupBy(FOLD_COLUMN).agg(
        count("*").alias("n_rows"),
        count_if(col(label) == 1).alias("positives"),
        F.min(time_column).alias("min_time"),
        F.max(time_column).alias("max_time"),
    )
    train_end_sql = f"max(IF(fold = '{TRAIN}', max_time, NULL)) OVER ()"
    return totals.selectExpr(
        FOLD_COLUMN,
        "n_rows",
        "positives",
        "positives / n_rows AS fraud_rate",
        "min_time",
        "max_time",
        f"IF(fold = '{VALIDATION}', bigint(min_time) - {train_end_sql}, NULL) AS gap_seconds",
        "try_divide(n_rows - positives, positives) AS positive_weight",
        "try_divide(n_rows, 2 * (n_rows - positives)) AS balanced_weight_0",
        "try_divide(n_rows, 2 * positives) AS balanced_weight_1",
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the values of ``columns``. Spark's hash skips nulls, so the null mask is hashed as well."""
    null_mask_sql = sqltext.array(f"{ident(name)} IS NULL" for name in columns)
    return expr(f"xxhash64({null_mask_sql}, {', '.join(map(ident, columns))})")


def content_digest(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and a ``digest`` of all other columns per group, independent of row order and file layout.

    Row hashes are summed rather than XORed, so duplicate rows do not cancel out.
    """
    hashed_df = df.select(
        *by, row_hash([name for name in df.columns if name not in by]).alias("_hash")
    )
    digest_sql = "sha2(concat_ws(':', string(count(*)), string(sum(CAST(_hash AS DECIMAL(28, 0))))), 256)"
    return hashed_df.groupBy(*by).agg(
        count("*").alias("n_rows"), expr(digest_sql).alias("digest")
    )
