"""CSV line splitting and strict field parsing.

Spark's built-in casts accept strings such as ``NaN``, ``1d`` or ``0x1p3``. These indicate malformed input, so
fields are validated against a strict numeric grammar first.

Spark interprets higher-order array functions one element at a time, which is slow for lines with hundreds of fields.
Operations that touch every field therefore run on Arrow batches, except for lines that contain quotes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from riskframe.schema import INTEGER_BITS

_INTEGER = r"^ *+[+-]?+[0-9]++ *+\z"
_NUMBER = r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
# The same grammar for Arrow, whose regex engine never backtracks and has no possessive quantifiers.
_ARROW_NUMBER = r"^ *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
# Fast path for the common case: a short decimal cannot overflow, so it needs only one cast.
_SHORT_DECIMAL = r"^-?+[0-9]{1,30}+(?:\.[0-9]++)?+\z"
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"

# Process each batch in chunks of this many lines so that their fields stay in the CPU cache.
LINES_PER_CHUNK = 256


def csv_fields(line: Column, needed: int | None = None) -> Column:
    """Split a line into an array of unquoted fields. If ``needed`` is set, only that many leading fields are reliable."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    plain_fields = split(line, ",", -1 if needed is None else needed + 1)
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"^{_QUOTED}\z"), unescaped).otherwise(field)


def _map_unquoted_lines(
    kernel: Callable[..., pa.Array],
    result_type: str,
    line: Column,
    *extra_columns: Column,
) -> Column:
    """Split each batch of lines into fields and apply an Arrow kernel. Lines containing quotes are passed as null."""

    def apply(lines: pa.Array, *args: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + LINES_PER_CHUNK)
            for start in range(0, max(len(lines), 1), LINES_PER_CHUNK)
        )
        return pa.concat_arrays(
            [
                kernel(
                    pc.split_pattern(lines[chunk], ","), *(arg[chunk] for arg in args)
                )
                for chunk in chunks
            ]
        )

    return arrow_udf(apply, result_type)(
        when(~line.contains('"'), line), *extra_columns
    )


def _join_fields_at(fields: pa.ListArray, positions: pa.ListArray) -> pa.Array:
    values = fields.values
    offsets = fields.offsets.to_numpy()
    lengths = positions.value_lengths().fill_null(0).to_numpy()
    flat_positions = positions.flatten().fill_null(-1).to_numpy()
    in_bounds = (flat_positions >= 0) & (
        flat_positions < np.diff(offsets).repeat(lengths)
    )
    indices = np.where(
        in_bounds, flat_positions + offsets[:-1].repeat(lengths), len(values)
    )
    reordered = pa.concat_arrays([values, pa.array([""], values.type)]).take(indices)
    is_null = pc.or_(fields.is_null(), positions.is_null())
    list_array = pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()), reordered, mask=is_null
    )
    return pc.binary_join(list_array, pa.scalar(",", values.type))


def reorder_fields(line: Column, positions: Column) -> Column:
    """Rebuild a line from the fields at the zero-based ``positions``. Null or out-of-range positions yield empty fields."""

    def quote_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.contains('"') | field.contains(","), quoted).otherwise(field)

    def join_fields(fields: Column) -> Column:
        return array_join(
            transform(positions, lambda position: get(fields, position)), ",", ""
        )

    # Re-quote fields so that two unescaped quotes cannot enclose the fields between them after reordering.
    requoted = transform(array(transform(csv_fields(line), quote_field)), join_fields)[
        0
    ]
    return when(line.contains('"'), requoted).otherwise(
        _map_unquoted_lines(_join_fields_at, "string", line, positions)
    )


def _as_floats(fields: pa.ListArray) -> pa.ListArray:
    encoded = fields.values.dictionary_encode()
    numeric_strings = pc.if_else(
        pc.match_substring_regex(encoded.dictionary, _ARROW_NUMBER),
        encoded.dictionary,
        None,
    )
    floats = pc.ascii_trim(numeric_strings, " +").cast(pa.float32())
    finite = pc.if_else(pc.is_finite(floats), floats, None)
    return pa.ListArray.from_arrays(
        fields.offsets, finite.take(encoded.indices), mask=fields.is_null()
    )


def float_fields(line: Column) -> Column:
    """Parse every field of a line as a float, using the same rules as ``as_number``."""
    quoted_fallback = transform(
        csv_fields(line), lambda field: when(field != "", as_number(field, "float"))
    )
    return when(line.contains('"'), quoted_fallback).otherwise(
        _map_unquoted_lines(_as_floats, "array<float>", line)
    )


def field_at(fields: Column, position: int) -> Column:
    """Return the field at a zero-based position, or null if it is empty or out of range."""
    return nullif(get(fields, position), lit(""))


def is_number(field: Column) -> Column:
    """Check whether a string is a decimal number with an optional sign, fraction, exponent and surrounding spaces."""
    return field.rlike(_NUMBER)


def plain_line_pattern(string_mask: Sequence[bool]) -> str:
    """Build a regex matching unquoted lines whose fields are empty or plain numbers wherever ``string_mask`` is false."""
    patterns = {
        True: '[^,"]*+',
        False: r"(?:-?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)?+",
    }
    runs = (
        rf"(?:{patterns[is_string]}(?:,|\z)){{{len(list(run))}}}+"
        for is_string, run in groupby(string_mask)
    )
    return rf"^{''.join(runs)}\z"


def as_number(field: Column, sql_type: str) -> Column:
    """Cast a string to a numeric SQL type, returning null if it is malformed or out of range for the type."""
    value = field.try_cast(sql_type)
    if sql_type in INTEGER_BITS:
        return when(field.rlike(_INTEGER), value)
    return when(
        field.rlike(_SHORT_DECIMAL) | (is_number(field) & (F.abs(value) < math.inf)),
        value,
    )
