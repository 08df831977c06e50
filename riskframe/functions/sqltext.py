"""Helpers for building safely quoted Spark SQL fragments.

Projections over hundreds of columns are written as SQL text: building them from ``Column`` objects costs
several JVM calls per node, which adds up to seconds for one payment row.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ ./+-]*")


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string constant. Text with special characters is hex-encoded to avoid escaping and variable expansion."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def literal(value: str) -> str:
    """Build an escaped string literal for clauses that do not accept expressions, such as a table's location."""
    return (
        "'"
        + "".join(
            char if _PLAIN_TEXT.fullmatch(char) else _escape_char(char)
            for char in value
        )
        + "'"
    )


def _escape_char(character: str) -> str:
    return (
        rf"\u{ord(character):04x}"
        if ord(character) <= 0xFFFF
        else rf"\U{ord(character):08x}"
    )


def number(value: float | None) -> str:
    """Build a double constant that preserves the full precision of ``value``."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D"
        if math.isfinite(value)
        else f"CAST('{float(value)}' AS DOUBLE)"
    )


def array(items: Iterable[str]) -> str:
    """Build an array from the given SQL expressions."""
    return f"array({', '.join(items)})"


def texts(values: Iterable[str]) -> str:
    """Build a constant array of strings, cast so that an empty array keeps its element type."""
    return f"CAST({array(map(text, values))} AS ARRAY<STRING>)"


def numbers(values: Iterable[float | None]) -> str:
    """Build a constant array of doubles."""
    return array(map(number, values))


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree to limit expression depth."""
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and SQL types."""
    return ", ".join(f"{ident(name)} {sql_type}" for name, sql_type in types.items())
