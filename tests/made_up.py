"""Test data builders. All payments, devices, runs and models are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskframe.models.ensemble import NODES_TYPE
from riskframe.schema import declared_type
from riskframe.sources.registry import VERSIONS_SCHEMA
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tracker import RUNS_SCHEMA

PAYMENT_TABLES = (
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
)
RECORD_TABLES = (
    "raw_lines",
    "runs",
    "metric_history",
    "run_scores",
    "model_versions",
    "model_trees",
    "score_requests",
)

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "smallint": "int16",
    "tinyint": "int8",
}
START = datetime(2025, 1, 1, tzinfo=UTC)


def write_parts(table: pa.Table, folder: Path, num_parts: int = 3) -> None:
    folder.mkdir(exist_ok=True)
    for part, indices in enumerate(np.array_split(np.arange(len(table)), num_parts)):
        pq.write_table(table.take(indices), folder / f"part-{part}.parquet")


def create_noisy_copy(source_dir: str, folder: Path) -> str:
    """Copy the tables into shuffled part files, adding nulls, negative times and one heavily duplicated payment."""
    rng = np.random.default_rng(7)
    for name in PAYMENT_TABLES + RECORD_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in PAYMENT_TABLES:
            ids = table["TransactionID"].to_numpy()
            non_null_cols = {
                "TransactionID",
                "isFraud",
                *(["TransactionAmt"] if name == "train_transaction" else []),
            }
            for position, field in enumerate(table.schema):
                values = table[position]
                if field.name == "TransactionDT":
                    values = pc.if_else(ids % 97 == 0, pc.negate(values), values)
                if field.name not in non_null_cols:
                    values = pc.if_else((ids + position) % 41 == 0, None, values)
                table = table.set_column(position, field, values)
        indices = np.arange(len(table))
        if name in ("train_transaction", "test_transaction", "test_identity"):
            indices = np.concatenate(
                [indices, np.full(len(indices) // 2, len(indices) // 3)]
            )
        write_parts(table.take(rng.permutation(indices)), folder / f"{name}.parquet")
    return str(folder)


def make_narrow_payments(
    num_rows: int, first_id: int, start_time: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Generate payments with a few columns of each type, where fraud depends on ``C1``, ``V2`` and ``ProductCD``."""
    rng = np.random.default_rng(first_id)

    def sample(*choices) -> list:
        return [choices[i] for i in rng.integers(len(choices), size=num_rows)]

    count = rng.poisson(2, num_rows)
    measure = rng.normal(size=num_rows)
    product = sample("W", "W", "C", None)
    odds = np.exp(-5.5 + 0.9 * count + 1.5 * measure + 1.5 * (np.array(product) == "C"))
    transactions = pd.DataFrame(
        {
            "TransactionID": first_id + np.arange(num_rows),
            "isFraud": (rng.random(num_rows) < odds / (1 + odds)).astype(int),
            "TransactionDT": pd.array(
                start_time + 7200 * rng.integers(num_rows, size=num_rows), "Int64"
            ),
            "TransactionAmt": rng.choice([10, 25.5, 99.99, 250], num_rows),
            "ProductCD": product,
            "card1": pd.array(sample(1, 1, 1, 2, 3, 4, None), "Int64"),
            "card2": sample(10.0, 20.0, None),
            "card4": sample("alpha", "beta"),
            "P_emaildomain": sample("mail.example", " Live.example", "nan", None),
            "R_emaildomain": sample("mail.example", "msn.example", "", None),
            "C1": count,
            "C2": 2 * count,
            "M1": sample("T", "F", "t", None),
            "V1": 0.0,
            "V2": measure,
            "V3": np.where(rng.random(num_rows) < 0.2, np.nan, 3 * measure),
            "V10": rng.random(num_rows),
        }
    )
    transactions.loc[5, "TransactionDT"] = None
    identity = pd.DataFrame(
        {
            "TransactionID": transactions.TransactionID,
            "id_01": sample(-5.0, 20.0, 100.0, None),
            "DeviceType": sample("mobile", "desktop", None),
            "DeviceInfo": sample("iPhone", "SM-X1 Build/A", "Tablette Élan", "", None),
        }
    )
    return pd.concat([transactions, transactions.iloc[[1, 1, 2]]]), identity.iloc[::3]


def to_typed_table(pdf: pd.DataFrame) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES.get(declared_type(name), declared_type(name)))
        for name in pdf
    ]
    return pa.Table.from_pandas(
        pdf, pa.schema(fields), preserve_index=False
    ).replace_schema_metadata()


def write_narrow_tables(source_dir: str, folder: Path) -> str:
    """Write narrow payment tables and what-if scoring requests, and copy the runs and registry from ``source_dir``."""
    train, train_identity = make_narrow_payments(2500, 2**33, 0)
    test, test_identity = make_narrow_payments(120, 2**34, 20_000_000)
    test = test.drop(columns="isFraud")
    test.loc[[10, 11, 12], "TransactionAmt"] = [np.nan, 0.0, -7.0]
    test.loc[13, ["ProductCD", "card1"]] = ["never seen", 999]
    pdfs = [
        train,
        train_identity,
        test,
        pd.concat([test_identity, test_identity.head(4)]),
    ]
    for name, pdf in zip(PAYMENT_TABLES, pdfs):
        write_parts(to_typed_table(pdf), folder / f"{name}.parquet")
    overrides = [
        '{"C1": 12, "V2": "3"}',
        "{}",
        '{"V99": 1}',
        '{"ProductCD": "C", "card1": 3}',
    ]
    requests = pd.DataFrame(
        {"call_id": range(40), "request_id": "request", "received_at": START}
    )
    requests = requests.assign(
        TransactionID=2**34 + requests.call_id,
        model_name="leafwise",
        overrides=overrides * 10,
    )
    requests.to_parquet(folder / "score_requests.parquet", coerce_timestamps="us")
    for name in ("runs", "model_versions"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"), folder / f"{name}.parquet"
        )
    return str(folder)


def scored(spark: SparkSession, labels, scores, run_id: str = "run") -> DataFrame:
    rows = [
        (run_id, i, int(label), float(score))
        for i, (label, score) in enumerate(zip(labels, scores))
    ]
    return create_local_dataframe(
        spark, rows, "run_id string, TransactionID bigint, label tinyint, score double"
    )


def runs(spark: SparkSession, *entries: tuple[dict, dict, dict]) -> DataFrame:
    """Build runs ``r0``, ``r1``, ... in start-time order from ``(params, tags, metrics)`` tuples."""
    rows = [
        (
            f"r{i}",
            None,
            START + timedelta(hours=i),
            *([*mapping.items()] for mapping in entry),
        )
        for i, entry in enumerate(entries)
    ]
    return create_local_dataframe(spark, rows, RUNS_SCHEMA)


def versions(spark: SparkSession, *entries: dict) -> DataFrame:
    """Build model registry versions with IDs 0, 1, ..., where each entry overrides the default fields."""
    rows = []
    for i, entry in enumerate(entries):
        defaults = {
            "model_name": "leafwise",
            "model_version": i + 1,
            "status": "READY",
            "aliases": [],
        }
        defaults |= {
            "run_id": None,
            "kind": "boosted",
            "base_margin": 0.0,
            "threshold": None,
        }
        rows.append((i, *(defaults | entry).values(), START))
    return create_local_dataframe(spark, rows, VERSIONS_SCHEMA)


def trees(
    spark: SparkSession, trees_by_model: dict[int, list[list[dict]]]
) -> DataFrame:
    rows = [
        (model_id, i + 1, nodes)
        for model_id, model in trees_by_model.items()
        for i, nodes in enumerate(model)
    ]
    return create_local_dataframe(
        spark, rows, f"model_id bigint, tree_no int, nodes {NODES_TYPE}"
    )


_BLANK_NODE = dict.fromkeys(
    ("feature", "threshold", "category", "left_child", "right_child", "leaf_value")
)


def leaf(value: float, cover: int = 1) -> dict:
    return _BLANK_NODE | {"leaf_value": value, "cover": cover}


def split(
    feature: str, split_value: float | str, left: int, right: int, cover: int = 2
) -> dict:
    condition = {
        "category" if isinstance(split_value, str) else "threshold": split_value
    }
    return (
        _BLANK_NODE
        | condition
        | {"feature": feature, "left_child": left, "right_child": right, "cover": cover}
    )
