"""Helpers for comparing tables and reading the shared test data outside Spark."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_joined_payments(data_dir: str, prefix: str = "train") -> pd.DataFrame:
    transactions = pd.read_parquet(f"{data_dir}/{prefix}_transaction.parquet")
    identity = pd.read_parquet(f"{data_dir}/{prefix}_identity.parquet").drop_duplicates(
        "TransactionID"
    )
    return transactions.merge(identity, on="TransactionID", how="left")


def with_time_folds(payments: pd.DataFrame) -> pd.DataFrame:
    times = payments.TransactionDT
    cutoff = times.dropna().sort_values().iloc[times.count() * 4 // 5]
    train = payments[times < cutoff - 172_800]
    validation = payments[times >= cutoff]
    return pd.concat(
        [train.assign(fold="train"), validation.assign(fold="validation")],
        ignore_index=True,
    )


def to_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        -math.inf if value is None else value
        for value in row
        if value is None or isinstance(value, float)
    ]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""
    actual = sorted(to_tuples(actual), key=_row_sort_key)
    expected = sorted(to_tuples(expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
