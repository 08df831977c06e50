"""Names, order and stored types of the payment and identity columns."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import Protocol

from pyspark.sql.types import NumericType, StringType, StructType

from riskframe.functions import sqltext

KEY_COLUMN = "TransactionID"
CALL_ID_COLUMN = "call_id"
LABEL_COLUMN = "isFraud"
TIME_COLUMN = "TransactionDT"
AMOUNT_COLUMN = "TransactionAmt"

FOLD_COLUMN = "fold"
TRAIN = "train"
VALIDATION = "validation"
DROPPED = "dropped"

# What a model reads in place of a null.
MISSING_NUMBER = -999
MISSING_TEXT = "missing"


def numbered_columns(
    prefix: str, numbers: Iterable[int], width: int = 1
) -> tuple[str, ...]:
    """Column names such as ``C1, C2`` or, with ``width=2``, ``id_01, id_02``."""
    return tuple(f"{prefix}{number:0{width}d}" for number in numbers)


EMAIL_COLUMNS = ("P_emaildomain", "R_emaildomain")
DEVICE_COLUMNS = ("DeviceType", "DeviceInfo")
MATCH_COLUMNS = numbered_columns("M", range(1, 10))
ID_COLUMNS = numbered_columns("id_", range(1, 39), width=2)

TRANSACTION_COLUMNS = (
    *(KEY_COLUMN, LABEL_COLUMN, TIME_COLUMN, AMOUNT_COLUMN, "ProductCD"),
    *numbered_columns("card", range(1, 7)),
    *("addr1", "addr2", "dist1", "dist2"),
    *EMAIL_COLUMNS,
    *numbered_columns("C", range(1, 15)),
    *numbered_columns("D", range(1, 16)),
    *MATCH_COLUMNS,
    *numbered_columns("V", range(1, 340)),
)
UNLABELLED_COLUMNS = tuple(name for name in TRANSACTION_COLUMNS if name != LABEL_COLUMN)
IDENTITY_COLUMNS = (KEY_COLUMN, *ID_COLUMNS, *DEVICE_COLUMNS)
DECLARED_COLUMNS = (*TRANSACTION_COLUMNS, *IDENTITY_COLUMNS[1:])

# Stored types. Every column that is not named here is a float.
INTEGER_TYPES = {
    KEY_COLUMN: "bigint",
    LABEL_COLUMN: "tinyint",
    TIME_COLUMN: "int",
    "card1": "smallint",
}
DOUBLE_COLUMNS = frozenset(("C3", *numbered_columns("D", (6, 7, 8, 9, 12, 13, 14))))
TEXT_COLUMNS = frozenset(
    (
        *("ProductCD", "card4", "card6"),
        *EMAIL_COLUMNS,
        *MATCH_COLUMNS,
        *numbered_columns(
            "id_", (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)
        ),
        *DEVICE_COLUMNS,
    )
)

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def declared_type(name: str) -> str:
    """The narrow SQL type in which a clean column of this name is stored."""
    if name in TEXT_COLUMNS:
        return "string"
    if name in DOUBLE_COLUMNS:
        return "double"
    return INTEGER_TYPES.get(name, "float")


def declared_schema(columns: Iterable[str]) -> str:
    """A DDL schema that gives each column its declared type."""
    return sqltext.ddl({name: declared_type(name) for name in columns})


def sort_columns_by_schema(columns: Iterable[str]) -> list[str]:
    """The declared columns in their order, followed by any others by name."""
    wanted = set(columns)
    return [name for name in DECLARED_COLUMNS if name in wanted] + sorted(
        wanted.difference(DECLARED_COLUMNS)
    )


def columns_with_prefix(columns: Iterable[str], prefix: str) -> list[str]:
    """The columns named ``prefix`` plus a number, by ascending number. Case matters."""
    members = [
        name for name in columns if re.fullmatch(re.escape(prefix) + r"\d+", name)
    ]
    return sorted(members, key=lambda name: int(name.removeprefix(prefix)))


class HasDtypes(Protocol):
    """A DataFrame, or anything else that has typed columns."""

    schema: StructType


def numeric_columns(df: HasDtypes, exclude: Iterable[str] = ()) -> list[str]:
    """The numeric columns of ``df``, in table order."""
    skipped = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in skipped
    ]


def text_columns(df: HasDtypes, exclude: Iterable[str] = ()) -> list[str]:
    """The string columns of ``df``, in table order."""
    skipped = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in skipped
    ]
