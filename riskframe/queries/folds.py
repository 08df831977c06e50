"""Queries that split and sample the labelled payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import sampling, splits
from riskframe.operators.ordering import with_row_number
from riskframe.plans.sample import write_scoring_sample
from riskframe.schema import (
    AMOUNT_COLUMN,
    FOLD_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
    TRAIN,
    VALIDATION,
)
from riskframe.session import run_concurrently
from riskframe.settings import SplitSettings
from riskframe.sources.storage import new_scratch_path
from riskframe.sources.tables import read_labelled_payments, read_table


def _read_split_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = read_table(spark, data_dir, "train_transaction")
    return transactions.select(
        *(
            name
            for name in (KEY_COLUMN, TIME_COLUMN, LABEL_COLUMN)
            if name in transactions.columns
        )
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment to a fold, holding out the latest 20% after a two-day embargo."""
    return splits.temporal_split(_read_split_columns(spark, data_dir)).select(
        KEY_COLUMN, TIME_COLUMN, FOLD_COLUMN, "boundary"
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud rate, time range and class weights of each temporal fold."""
    return splits.fold_summary(
        splits.temporal_split(_read_split_columns(spark, data_dir))
    )


def fold_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash for each of the train and validation folds."""
    payments = read_labelled_payments(spark, data_dir)
    transaction_hash = splits.row_hash(payments.transactions.columns).alias(
        "transaction"
    )
    hashed = payments.transform(
        lambda df: splits.train_and_validation(df).select(
            KEY_COLUMN, FOLD_COLUMN, transaction_hash
        )
    )
    return splits.content_digest(hashed.joined(), [FOLD_COLUMN])


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign each distinct payment to a fold, holding out a random 20% stratified by label."""
    payments = (
        _read_split_columns(spark, data_dir).select(KEY_COLUMN, LABEL_COLUMN).distinct()
    )
    return splits.stratified_split(payments, SplitSettings(seed=seed))


def stratified_kfold(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Randomly assign distinct payments to equal-sized folds, stratified by label."""
    return splits.stratified_kfold(
        _read_split_columns(spark, data_dir).select(KEY_COLUMN, LABEL_COLUMN),
        folds,
        seed,
    )


def earliest_train_rows(
    spark: SparkSession, data_dir: str, cap: int = 200_000
) -> DataFrame:
    """Return the earliest ``cap`` rows of the train fold, ranked by time. A cap of 0 returns all rows."""
    train = splits.fold_rows(
        splits.temporal_split(_read_split_columns(spark, data_dir)), TRAIN
    ).select(KEY_COLUMN, TIME_COLUMN, LABEL_COLUMN)
    ranked = with_row_number(
        splits.earliest_rows(train, cap), [TIME_COLUMN, KEY_COLUMN], "time_rank"
    )
    return ranked.select("time_rank", KEY_COLUMN, TIME_COLUMN, LABEL_COLUMN)


def monitoring_samples(
    spark: SparkSession,
    data_dir: str,
    validation_rows: int = 20_000,
    train_rows: int = 50_000,
) -> DataFrame:
    """Draw deterministic samples for monitoring training: stratified from validation, uniform from train."""
    folds = splits.train_and_validation(_read_split_columns(spark, data_dir)).drop(
        TIME_COLUMN
    )

    def add_sample_position(sample: DataFrame) -> DataFrame:
        return with_row_number(sample, [KEY_COLUMN], "place").selectExpr(
            FOLD_COLUMN, "int(place) AS sample_position", KEY_COLUMN, LABEL_COLUMN
        )

    train, validation = run_concurrently(
        spark,
        lambda: add_sample_position(
            sampling.uniform_sample(splits.fold_rows(folds, TRAIN), train_rows, seed=42)
        ),
        lambda: add_sample_position(
            sampling.stratified_cap(
                splits.fold_rows(folds, VALIDATION), validation_rows, seed=0
            )
        ),
    )
    return train.union(validation)


def build_scoring_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 5000,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Write a stratified sample of full validation rows and return a subset of its columns."""
    sample = write_scoring_sample(
        read_labelled_payments(spark, data_dir),
        output or new_scratch_path(spark, "sample"),
        size,
        seed,
    )
    return sample.selectExpr(
        "int(sample_position) AS sample_position",
        KEY_COLUMN,
        LABEL_COLUMN,
        TIME_COLUMN,
        AMOUNT_COLUMN,
        "DeviceType",
    )
