"""Queries for CSV ingestion, validation and the identity join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from riskframe.features.derived import identity_flag
from riskframe.functions.payments import count_non_null
from riskframe.operators import joins, validation
from riskframe.plans.layout_audit import audit_layouts
from riskframe.plans.preparation import prepare
from riskframe.schema import (
    AMOUNT_COLUMN,
    DEVICE_COLUMNS,
    IDENTITY_COLUMNS,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
)
from riskframe.session import spread
from riskframe.sources.deliveries import LINES_SCHEMA, Delivery, filter_data_lines
from riskframe.sources.storage import new_scratch_path
from riskframe.sources.tables import read_table, table_path
from riskframe.streaming.ingest import PaymentIngest
from riskframe.streaming.io import read_stream


def prepare_csv_drops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the raw CSV files to typed Parquet tables and report each file as written or rejected."""
    delivery = Delivery.from_table(read_table(spark, data_dir, "raw_lines"))
    return prepare(delivery, output or new_scratch_path(spark, "prepared"))


def audit_csv_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV header with the expected columns and count lines with too few or too many fields."""
    return audit_layouts(Delivery.from_table(read_table(spark, data_dir, "raw_lines")))


def validate_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ID, label or amount rule violation in the raw payment lines, with the invalid value."""
    lines = filter_data_lines(
        read_table(spark, data_dir, "raw_lines"), "train_transaction"
    )
    violations = lines.select("*", inline(validation.broken_rules()))
    return violations.select("line_id", "rule", "file_name", "line_no", "found")


def validate_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate keys in each payment and identity table and in the raw identity lines."""
    table_names = (
        "train_transaction",
        "train_identity",
        "test_transaction",
        "test_identity",
    )
    sources = {name: read_table(spark, data_dir, name) for name in table_names}
    identity_lines = filter_data_lines(
        read_table(spark, data_dir, "raw_lines"), "train_identity"
    )
    sources["raw_train_identity"] = identity_lines.select(
        validation.parse_line_key(IDENTITY_COLUMNS).alias(KEY_COLUMN)
    )
    keys = joins.union_all(
        [
            table.select(lit(name).alias("source"), KEY_COLUMN)
            for name, table in sources.items()
        ]
    )
    return validation.find_duplicate_keys(keys, by=["source"])


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that can store each CSV column without data loss."""
    delivery = Delivery.from_table(read_table(spark, data_dir, "raw_lines"))
    return validation.infer_column_types(spread(delivery.records), delivery.headers)


def join_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment with its device columns, identity match flags and non-null column count."""
    transactions = read_table(spark, data_dir, "train_transaction")
    identity = read_table(spark, data_dir, "train_identity")
    # Count non-null values on each side first, so the join only transfers a few columns.
    joined = joins.join_identity(
        transactions.select(
            KEY_COLUMN,
            LABEL_COLUMN,
            AMOUNT_COLUMN,
            count_non_null(transactions.columns).alias("in_payment"),
        ),
        identity.select(
            KEY_COLUMN,
            *DEVICE_COLUMNS,
            (count_non_null(identity.columns) - 1).alias("in_identity"),
        ),
    )
    derived_columns = {
        "identity_matched": col("in_identity").isNotNull(),
        **identity_flag(joined),
        "n_filled": expr("in_payment + coalesce(in_identity, 0)"),
    }
    return joined.withColumns(derived_columns).drop("in_payment", "in_identity")


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw lines into a table deduplicated by ID and return a subset of its columns."""
    ingest = PaymentIngest(spark, output or new_scratch_path(spark, "ingest"))
    ingest.start(
        read_stream(spark, table_path(data_dir, "raw_lines"), LINES_SCHEMA)
    ).awaitTermination()
    return ingest.payments().select(
        KEY_COLUMN,
        "line_id",
        LABEL_COLUMN,
        TIME_COLUMN,
        AMOUNT_COLUMN,
        "ProductCD",
        "card1",
        "V339",
    )
