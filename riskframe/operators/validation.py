"""Validation and type inference for raw CSV lines. Operators expect a ``line_text`` column and no header rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from riskframe.functions.csv_text import (
    as_number,
    csv_fields,
    field_at,
    float_fields,
    is_number,
    plain_line_pattern,
)
from riskframe.functions.sqltext import ident
from riskframe.operators.joins import merge_aggregates
from riskframe.schema import (
    AMOUNT_COLUMN,
    INTEGER_BITS,
    INTEGER_TYPES,
    KEY_COLUMN,
    LABEL_COLUMN,
    TRANSACTION_COLUMNS,
    declared_type,
)
from riskframe.sources.storage import create_local_dataframe

# Validation rules for labelled payments: rule name -> (column, predicate on the raw field).
PAYMENT_RULES = {
    "key_not_integer": (KEY_COLUMN, lambda text: as_number(text, "bigint").isNotNull()),
    "label_not_binary": (
        LABEL_COLUMN,
        lambda text: as_number(text, "bigint").isin(0, 1),
    ),
    "amount_not_positive": (
        AMOUNT_COLUMN,
        lambda text: is_number(text) & (text.try_cast("double") > 0),
    ),
}


def _get_field_by_name(fields: Column, header: Sequence[str], name: str) -> Column:
    return (
        field_at(fields, header.index(name))
        if name in header
        else lit(None).cast("string")
    )


def _parse_required_fields(header: Sequence[str], names: Sequence[str]) -> Column:
    last_position = max(
        (header.index(name) for name in names if name in header), default=0
    )
    return csv_fields(col("line_text"), needed=last_position + 1)


def broken_rules(header: Sequence[str] = TRANSACTION_COLUMNS) -> Column:
    """Return a line's payment rule violations as an array of (``rule``, ``found`` text); empty if it is valid."""

    def collect_violations(fields: Column) -> Column:
        violations = []
        for rule, (name, predicate) in PAYMENT_RULES.items():
            text = _get_field_by_name(fields, header, name)
            violation = struct(lit(rule).alias("rule"), text.alias("found"))
            violations.append(when(~predicate(text).eqNullSafe(True), violation))
        return F.filter(array(*violations), lambda violation: violation.isNotNull())

    # Bind the fields to a lambda variable so the line is split only once, even when inlined into a filter.
    fields = _parse_required_fields(
        header, [name for name, _ in PAYMENT_RULES.values()]
    )
    return transform(array(fields), collect_violations)[0]


def parse_line_key(header: Sequence[str]) -> Column:
    """Parse a line's key, returning null if it is not an integer."""
    return as_number(
        _get_field_by_name(
            _parse_required_fields(header, [KEY_COLUMN]), header, KEY_COLUMN
        ),
        "bigint",
    )


def find_duplicate_keys(
    df: DataFrame, key: str = KEY_COLUMN, by: Sequence[str] = ()
) -> DataFrame:
    """Return null or duplicate keys with their row count, ``n_rows``."""
    counts = df.groupBy(*by, key).agg(count("*").alias("n_rows"))
    return counts.where(col(key).isNull() | (col("n_rows") > 1))


def infer_column_types(
    lines: DataFrame, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Infer the narrowest safe ``stored_type`` for each column of each ``dataset``, with supporting counts.

    A column stays a string if any value is non-numeric. An integer column is widened to double if it has nulls
    or a value that does not fit. All other columns keep their declared type.
    """
    declared_columns = [
        (
            dataset,
            name,
            position,
            declared_type(name),
            INTEGER_BITS.get(declared_type(name)),
        )
        for dataset, header in headers.items()
        for position, name in enumerate(header)
    ]
    schema = "dataset string, column_name string, column_position int, declared string, bits int"
    integer_positions = {
        position
        for _, name, position, _, _ in declared_columns
        if name in INTEGER_TYPES
    }

    cells = lines.select(
        "dataset",
        posexplode(csv_fields(col("line_text"))).alias("column_position", "text"),
    )
    # Keep the first field even when empty: every line has one, so it provides the row count.
    cells = cells.where("text != '' OR column_position = 0")
    text = col("text")
    integer_value = when(
        col("column_position").isin(*integer_positions), as_number(text, "bigint")
    )
    observed_stats = (
        cells.withColumn("whole", integer_value)
        .groupBy("dataset", "column_position")
        .agg(
            count("*").alias("n_cells"),
            count_if(text != "").alias("n_filled"),
            count(when(is_number(text), 1)).alias("n_numbers"),
            count("whole").alias("n_whole"),
            expr("max(greatest(whole, ~whole)) AS magnitude"),
        )
    )
    columns = merge_aggregates(
        [
            create_local_dataframe(lines.sparkSession, declared_columns, schema),
            observed_stats,
        ],
        ["dataset", "column_position"],
    ).fillna(0, ["n_cells", "n_filled", "n_numbers", "n_whole", "magnitude"])
    column_stats = columns.where("column_name IS NOT NULL").selectExpr(
        "*",
        "max(n_cells) OVER (PARTITION BY dataset) - n_filled AS n_null",
        "n_filled - n_numbers AS n_not_number",
    )
    stored_type = """CASE
        WHEN n_not_number > 0 THEN 'string'
        WHEN bits IS NULL THEN declared
        WHEN n_null = 0 AND n_whole = n_filled AND shiftright(magnitude, bits - 1) = 0 THEN declared
        ELSE 'double' END AS stored_type"""
    return column_stats.selectExpr(
        "dataset",
        "column_name",
        "column_position",
        "n_null",
        "n_not_number",
        stored_type,
    )


def misfits(header: Sequence[str]) -> Column:
    """Return the ``position`` and required ``stored_type`` of each field that does not fit its declared type.

    Applies the ``infer_column_types`` rules without the counts. A regex fast path avoids fully splitting most lines.
    """
    types = [declared_type(name) for name in header]
    line = col("line_text")
    integer_positions = [
        position for position, sql_type in enumerate(types) if sql_type in INTEGER_BITS
    ]

    def build_mismatch(position: Column, stored_type: str) -> Column:
        return struct(position.alias("position"), lit(stored_type).alias("stored_type"))

    def check_numeric_field(text: Column, position: Column) -> Column:
        return when((text != "") & ~is_number(text), build_mismatch(position, "string"))

    def check_integer_fields(fields: Column) -> Column:
        checks = {
            position: as_number(get(fields, position), types[position]).isNull()
            for position in integer_positions
        }
        return array(
            *[
                when(failed, build_mismatch(lit(position), "double"))
                for position, failed in checks.items()
            ]
        )

    is_plain = line.rlike(
        plain_line_pattern([sql_type == "string" for sql_type in types])
    )
    mismatches = when(is_plain, array()).otherwise(
        transform(csv_fields(line), check_numeric_field)
    )
    if integer_positions:
        mismatches = concat(
            mismatches,
            transform(
                array(csv_fields(line, needed=integer_positions[-1] + 1)),
                check_integer_fields,
            )[0],
        )
    return array_compact(mismatches)


def wider_type(first: str, second: str) -> str:
    """Return the wider of two stored types for the same column."""
    return next(
        (sql_type for sql_type in ("string", "double") if sql_type in (first, second)),
        first,
    )


def parse_lines(
    lines: DataFrame,
    types: Mapping[str, str],
    keep: Sequence[str] = (),
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Parse CSV lines into one column per entry of ``types``, passing through the ``keep`` columns.

    Field order comes from ``header``, defaulting to the order of ``types``. Values that do not fit their type and
    columns missing from the header are null.
    """
    positions = {name: position for position, name in enumerate(header or types)}
    # Nearly all fields are floats, so convert them in bulk and split out strings only up to the last non-float field.
    last_position = max(
        (
            positions.get(name, 0)
            for name, sql_type in types.items()
            if sql_type != "float"
        ),
        default=0,
    )
    line = col("line_text")
    split_lines = lines.select(
        *keep,
        csv_fields(line, last_position + 1).alias("_texts"),
        float_fields(line).alias("_floats"),
    )
    cast_columns, select_exprs = {}, []
    for name, sql_type in types.items():
        if (position := positions.get(name)) is None:
            source_expr = f"CAST(NULL AS {sql_type})"
        elif sql_type == "string":
            source_expr = f"nullif(get(_texts, {position}), '')"
        elif sql_type == "float":
            source_expr = f"get(_floats, {position})"
        else:
            source_expr = f"_field_{position}"
            cast_columns[source_expr] = as_number(get("_texts", position), sql_type)
        select_exprs.append(f"{source_expr} AS {ident(name)}")
    return split_lines.withColumns(cast_columns).selectExpr(
        *map(ident, keep), *select_exprs
    )
