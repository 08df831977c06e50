"""Column profiling: missing values, class balance, value ranges and categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from riskframe.functions import sqltext
from riskframe.functions.payments import any_not_null
from riskframe.functions.sqltext import ident
from riskframe.operators.joins import merge_aggregates
from riskframe.operators.reshape import column_statistics, to_long
from riskframe.schema import (
    KEY_COLUMN,
    LABEL_COLUMN,
    columns_with_prefix,
    numeric_columns,
    text_columns,
)
from riskframe.sources.storage import create_local_dataframe


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n_null`` and ``null_share`` for each column; ``place`` 1 has the most nulls."""
    counts = column_statistics(
        df,
        columns or df.columns,
        lambda name: {"n_values": f"count({ident(name)})", "n_rows": "count(*)"},
    )
    return counts.selectExpr(
        "column_name",
        "n_rows - n_values AS n_null",
        "try_divide(n_rows - n_values, n_rows) AS null_share",
        "row_number() OVER (ORDER BY n_values, column_position) AS place",
    )


def missing_patterns(
    df: DataFrame, top: int = 50, profile: DataFrame | None = None
) -> DataFrame:
    """Count the rows per null pattern across the ``top`` columns with the most nulls.

    A ``pattern`` has one character per column, by descending null count, with ``1`` for null. Pass a stored
    ``missing_profile`` result as ``profile`` to save a scan.
    """
    profile = missing_profile(df) if profile is None else profile
    sparsest_columns = [
        row.column_name for row in profile.orderBy("place").limit(top).collect()
    ]
    null_flags = sqltext.array(f"{ident(name)} IS NULL" for name in sparsest_columns)
    counts = (
        df.selectExpr(f"{null_flags} AS gaps")
        .groupBy("gaps")
        .agg(count("*").alias("n_rows"))
    )
    return counts.selectExpr(
        "array_join(transform(gaps, gap -> IF(gap, '1', '0')), '') AS pattern",
        "size(array_remove(gaps, false)) AS n_missing",
        "n_rows",
        f"try_divide(n_rows, {df.count()}L) AS row_share",
    )


def class_balance(df: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Compute each class's row count and share, and how many of its rows have any non-null ``id_`` column."""
    has_id = any_not_null(columns_with_prefix(df.columns, "id_"))
    class_counts = df.groupBy(label).agg(
        count("*").alias("n_rows"), count_if(has_id).alias("n_with_id")
    )
    return class_counts.selectExpr(
        ident(label),
        "n_rows",
        "n_rows / sum(n_rows) OVER () AS row_share",
        "n_with_id",
        "n_with_id / n_rows AS id_share",
    )


def column_catalog(df: DataFrame, importances: DataFrame) -> DataFrame:
    """List the data type, range or categories, and feature importance of every column except the key and label.

    ``importances`` has ``feature`` and ``importance``; ``place`` 1 is the most important column.
    """
    dtypes = [
        (name, sql_type)
        for name, sql_type in df.dtypes
        if name not in (KEY_COLUMN, LABEL_COLUMN)
    ]
    base_rows = [
        (name, sql_type, position, None, None, None)
        for position, (name, sql_type) in enumerate(dtypes)
    ]
    schema = (
        "column_name string, data_type string, position int, "
        "min_value double, max_value double, categories array<string>"
    )
    base_df = create_local_dataframe(df.sparkSession, base_rows, schema)
    metadata_dfs = [
        base_df,
        importances.selectExpr("feature AS column_name", "importance"),
    ]
    # Ranking runs in a single task, so rank only the metadata and add the potentially large category lists afterwards.
    metadata = (
        merge_aggregates(metadata_dfs, ["column_name"])
        .where("data_type IS NOT NULL")
        .fillna(0, "importance")
    )
    parts = [
        metadata.selectExpr(
            "*", "row_number() OVER (ORDER BY importance DESC, position) AS place"
        )
    ]
    if numeric_features := numeric_columns(df, exclude=[KEY_COLUMN, LABEL_COLUMN]):
        parts.append(column_statistics(df, numeric_features, value_range))
    if text_features := text_columns(df, exclude=[KEY_COLUMN, LABEL_COLUMN]):
        values = to_long(df, [], text_features, "string").dropna().distinct()
        parts.append(
            values.groupBy("column_name").agg(
                expr("sort_array(collect_list(value)) AS categories")
            )
        )
    return merge_aggregates(parts, ["column_name"]).selectExpr(
        *("column_name", "data_type", "min_value", "max_value"),
        "IF(data_type = 'string', coalesce(categories, array()), NULL) AS categories",
        *("importance", "place"),
    )


def column_values(df: DataFrame) -> DataFrame:
    """Count the rows (``n_rows``) for each non-null ``value`` of every text column.

    These are the catalog's categories in long format, so high-cardinality columns stay distributed across tasks.
    """
    values = to_long(
        df, [], text_columns(df, exclude=[KEY_COLUMN, LABEL_COLUMN]), "string"
    ).dropna()
    return values.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def value_range(name: str) -> dict[str, str]:
    """Return the SQL aggregate expressions for a numeric column's minimum and maximum."""
    return {
        "min_value": f"double(min({ident(name)}))",
        "max_value": f"double(max({ident(name)}))",
    }
