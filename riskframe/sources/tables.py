"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskframe.functions.csv_text import as_number
from riskframe.operators.joins import (
    join_identity,
    deduplicate_by_key,
    prefilter_by_ids,
    make_join_prunable,
)
from riskframe.schema import (
    IDENTITY_COLUMNS,
    TEXT_COLUMNS,
    TRANSACTION_COLUMNS,
    text_columns,
)
from riskframe.sources.deliveries import DATASETS
from riskframe.sources.growing import EvolvingTable
from riskframe.sources.results import read_partitions, list_revisions


@dataclass(frozen=True)
class Payments:
    """Transactions and their identity table, which has one row per id.

    The tables are kept separate so that a job can split, filter or project the wide side before joining, or skip
    the join entirely. Pass pre-joined rows as ``transactions`` with no ``identity``. With ``drop_repeats``, both
    tables are deduplicated at join time, using the same shuffle as the join.
    """

    transactions: DataFrame
    identity: DataFrame | None = None
    drop_repeats: bool = False

    @property
    def spark(self) -> SparkSession:
        """The Spark session shared by both tables."""
        return self.transactions.sparkSession

    def transform(self, func: Callable[..., DataFrame], *args: Any) -> Payments:
        """Return a copy with ``transactions`` replaced by ``func(transactions, *args)``."""
        return replace(self, transactions=func(self.transactions, *args))

    def where(self, condition: Column) -> Payments:
        """Filter payments by a condition on the transaction columns."""
        return replace(self, transactions=self.transactions.where(condition))

    @cached_property
    def schema(self) -> StructType:
        """The schema of the joined raw rows."""
        return self.joined().schema

    def rows_among(self, ids_df: DataFrame, n_ids: int) -> DataFrame:
        """Return a superset of the raw rows for the given ids.

        Both scans are prefiltered if the id set is small enough to broadcast.
        """
        identity_df = self.identity and prefilter_by_ids(self.identity, ids_df, n_ids)
        return replace(
            self,
            transactions=prefilter_by_ids(self.transactions, ids_df, n_ids),
            identity=identity_df,
        ).joined()

    def joined(self, many_passes: bool = False) -> DataFrame:
        """Return the raw rows: every transaction joined with its identity columns.

        Set ``many_passes`` for jobs that read the result several times with different columns. The join is then
        pruned from passes that use no identity columns.
        """
        transactions_df = (
            deduplicate_by_key(self.transactions)
            if self.drop_repeats
            else self.transactions
        )
        if self.identity is None:
            return transactions_df
        identity_df = (
            deduplicate_by_key(self.identity) if self.drop_repeats else self.identity
        )
        return join_identity(
            transactions_df,
            make_join_prunable(identity_df) if many_passes else identity_df,
        )


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: plain Parquet, a dataset written by ``prepare``, or the scores in a tracker's folder."""
    path = table_path(data_dir, name)
    prepared_table = EvolvingTable(spark, data_dir, name)
    if name in DATASETS:
        generation = prepared_table.current()
        return (
            to_raw_rows(prepared_table.read(generation))
            if generation
            else spark.read.parquet(path)
        )
    return (
        read_partitions(spark, path, "run_id")
        if list_revisions(spark, path)
        else spark.read.parquet(path)
    )


def to_raw_rows(prepared_df: DataFrame) -> DataFrame:
    """Drop the ``file_name`` partition column and cast numeric columns stored as strings to double.

    Numeric columns with malformed values are stored as strings to avoid data loss. Those values become null here.
    """
    declared_columns = {*TRANSACTION_COLUMNS, *IDENTITY_COLUMNS}
    columns_to_cast = [
        name
        for name in text_columns(prepared_df, exclude=TEXT_COLUMNS)
        if name in declared_columns
    ]
    return prepared_df.drop("file_name").withColumns(
        {name: as_number(col(name), "double") for name in columns_to_cast}
    )


def read_labelled_payments(spark: SparkSession, data_dir: str) -> Payments:
    """Read the payments that have a fraud label, keeping duplicates."""
    return Payments(
        read_table(spark, data_dir, "train_transaction"),
        read_table(spark, data_dir, "train_identity"),
    )


def new_payments(spark: SparkSession, data_dir: str) -> Payments:
    """Read the payments to score. Both tables are deduplicated at join time."""
    identity_df = read_table(spark, data_dir, "test_identity")
    return Payments(
        read_table(spark, data_dir, "test_transaction"), identity_df, drop_repeats=True
    )


def read_registry(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the model registry's version and tree tables."""
    return read_table(spark, data_dir, "model_versions"), read_table(
        spark, data_dir, "model_trees"
    )
