"""Parse what-if overrides from a caller's JSON object and apply them to a payment's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from riskframe.functions import sqltext
from riskframe.functions.csv_text import as_number
from riskframe.functions.sqltext import ident

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _parse_json_entries(json: Column) -> Column:
    """Parse a JSON object into ordered key-value strings, keeping duplicate keys; null for any other input."""
    # Spark's parser ignores trailing content after the first value. Wrapping it in an array makes that an error.
    objects = from_json(
        concat(lit("["), json, lit(",{}]")), "array<map<string,string>>", _STRICT_JSON
    )
    return when(
        json.rlike(r"\}\s*+\z") & (size(objects) == 2), map_entries(get(objects, 0))
    )


def parse_overrides(
    calls: DataFrame, numeric_columns: Sequence[str], text_columns: Sequence[str]
) -> DataFrame:
    """Parse the JSON in ``overrides`` and validate it against the overridable columns.

    Adds the maps ``number_overrides`` and ``text_overrides``, the entry count ``n_overrides``, and
    ``override_error``: ``bad_request`` (not a JSON object), ``unknown_column``, ``bad_value`` or null.
    Numeric columns accept a number, a numeric string or a boolean; text columns accept any non-null value.
    For duplicate keys the last value is used. A null ``overrides`` value is a no-op.
    """
    json = col("overrides")
    # Values are parsed as strings, so "true" and true look the same. A copy with emptied strings distinguishes them.
    masked_json = regexp_replace(json, _JSON_STRING, '""')
    entries = when(json.isNull(), array()).otherwise(_parse_json_entries(json))
    parsed = calls.withColumns(
        {"_entries": entries, "_bare": _parse_json_entries(masked_json)}
    )

    def contains_key(columns: Sequence[str], key: Column) -> Column:
        return array_contains(expr(sqltext.texts(columns)), key)

    def parse_entry(entry: Column, index: Column) -> Column:
        literal = get("_bare", index)["value"]
        number = when(literal == "true", 1.0).when(literal == "false", 0.0)
        return struct(
            entry["key"].alias("key"),
            entry["value"].alias("text"),
            number.otherwise(as_number(entry["value"], "double")).alias("number"),
            contains_key(numeric_columns, entry["key"]).alias("is_number"),
            contains_key(text_columns, entry["key"]).alias("is_text"),
            (size("_keys") - array_position("_keys", entry["key"]) == index).alias(
                "is_last"
            ),
        )

    keyed = parsed.withColumn("_keys", expr("reverse(_entries.key)"))
    deduped = keyed.withColumn(
        "_values", F.filter(transform("_entries", parse_entry), lambda x: x["is_last"])
    )
    error_expr = """CASE
        WHEN _values IS NULL THEN 'bad_request'
        WHEN exists(_values, v -> NOT (v.is_number OR v.is_text)) THEN 'unknown_column'
        WHEN exists(_values, v -> IF(v.is_number, v.number IS NULL, v.text IS NULL)) THEN 'bad_value' END"""
    map_exprs = [
        f"map_from_entries(transform(filter(_values, v -> v.is_{kind}), v -> (v.key, v.{kind}))) AS {kind}_overrides"
        for kind in ("number", "text")
    ]
    return deduped.selectExpr(
        *map(ident, calls.columns),
        *map_exprs,
        "array_size(_values) AS n_overrides",
        f"{error_expr} AS override_error",
    )


def applied_overrides() -> Column:
    """Combine the maps from ``parse_overrides`` into one array sorted by column name; null if both are empty."""
    names = "sort_array(concat(map_keys(number_overrides), map_keys(text_overrides)))"
    entry = "struct(name AS column_name, number_overrides[name] AS number_value, text_overrides[name] AS text_value)"
    return expr(f"IF(n_overrides > 0, transform({names}, name -> {entry}), NULL)")


def apply_overrides(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply the maps from ``parse_overrides`` to ``columns``, casting the numeric ones to double."""
    overridable = set(columns)

    def build_override_expr(name: str, sql_type: str) -> str:
        if name not in overridable:
            return ident(name)
        if sql_type == "string":
            return f"coalesce(text_overrides[{sqltext.text(name)}], {ident(name)}) AS {ident(name)}"
        return f"coalesce(number_overrides[{sqltext.text(name)}], double({ident(name)})) AS {ident(name)}"

    return df.selectExpr(
        *(build_override_expr(name, sql_type) for name, sql_type in df.dtypes)
    )
