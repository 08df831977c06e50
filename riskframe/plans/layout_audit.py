"""Audit delivered CSV files against their own headers and the expected columns before conversion.

Conversion resolves fields by name and tolerates short and long lines. This masks upstream column renames, which
add a new column and leave the old one null, and unquoted commas, which shift later fields. The audit detects both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    expr,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from riskframe.functions import sqltext
from riskframe.functions.csv_text import csv_fields
from riskframe.schema import (
    IDENTITY_COLUMNS,
    KEY_COLUMN,
    LABEL_COLUMN,
    TRANSACTION_COLUMNS,
    UNLABELLED_COLUMNS,
)
from riskframe.sources.deliveries import BYTE_ORDER_MARK, Delivery
from riskframe.sources.growing import SOURCE

EXPECTED_COLUMNS = {
    "train_transaction": TRANSACTION_COLUMNS,
    "train_identity": IDENTITY_COLUMNS,
    "test_transaction": UNLABELLED_COLUMNS,
    "test_identity": IDENTITY_COLUMNS,
    "sample_submission": (KEY_COLUMN, LABEL_COLUMN),
}


def audit_layouts(
    delivery: Delivery, expected: Mapping[str, Sequence[str]] = EXPECTED_COLUMNS
) -> DataFrame:
    """Return one audit row per file, using a single scan that shuffles only row counts by file and field count.

    - ``header_problem``: why conversion would reject the header (``no_id``, ``repeated_name``, ``reserved_name``).
    - ``n_columns``: the number of header fields, including unnamed ones.
    - ``missing_columns`` and ``new_columns``: comma-separated, case-insensitive differences from ``expected``.
    - ``is_reordered``: whether the expected columns present in the file are out of order.
    - ``data_rows``, of which ``short_rows`` have fewer fields than the header and ``long_rows`` have more.
    """
    text = col("line_text")
    # For unquoted lines, count commas to avoid allocating hundreds of strings per line.
    n_commas = octet_length(text) - octet_length(replace(text, lit(",")))
    n_fields = (
        when(text.contains('"'), size(csv_fields(text)))
        .otherwise(n_commas + 1)
        .alias("n_fields")
    )
    lines = delivery.of_dataset(*expected).scan.withColumn(
        "is_header", delivery.is_header
    )
    field_counts = lines.groupBy("file_name", "dataset", n_fields).agg(
        expr("count_if(NOT is_header AND line_text != '') AS n_rows"),
        collect_list(when(col("is_header"), text)).alias("headers"),
    )
    files = field_counts.groupBy("file_name", "dataset").agg(
        expr("coalesce(get(flatten(collect_list(headers)), 0), '') AS header"),
        collect_list(struct("n_fields", "n_rows")).alias("widths"),
    )

    fields = csv_fields(regexp_replace("header", f"^{BYTE_ORDER_MARK}", ""))
    when_clauses = " ".join(
        f"WHEN {sqltext.text(name)} THEN {sqltext.texts(columns)}"
        for name, columns in expected.items()
    )
    names = array_remove(
        transform(fields, lambda name: regexp_replace(name, r"(?U)^\s+|\s+\z", "")), ""
    )
    files = files.withColumns(
        {
            "n_columns": size(fields),
            "names": names,
            "usual": expr(f"CASE dataset {when_clauses} END"),
        }
    )
    files = files.withColumns(
        {f"lower_{column}": transform(column, lower) for column in ("names", "usual")}
    )

    def build_row_count_sql(condition: str) -> str:
        return f"aggregate(widths, 0L, (total, width) -> total + IF({condition}, width.n_rows, 0))"

    return files.selectExpr(
        "file_name",
        "dataset",
        f"""CASE WHEN NOT array_contains(lower_names, '{KEY_COLUMN.lower()}') THEN 'no_id'
            WHEN array_distinct(lower_names) != lower_names THEN 'repeated_name'
            WHEN array_contains(lower_names, '{SOURCE}') THEN 'reserved_name' END AS header_problem""",
        "n_columns",
        "array_join(filter(usual, name -> NOT array_contains(lower_names, lower(name))), ',') AS missing_columns",
        "array_join(filter(names, name -> NOT array_contains(lower_usual, lower(name))), ',') AS new_columns",
        "array_intersect(lower_names, lower_usual) != array_intersect(lower_usual, lower_names) AS is_reordered",
        f"{build_row_count_sql('true')} AS data_rows",
        f"{build_row_count_sql('width.n_fields < n_columns')} AS short_rows",
        f"{build_row_count_sql('width.n_fields > n_columns')} AS long_rows",
    )
