"""Sentinel imputation and type downcasting for tables that are stored without nulls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from riskframe.features.stages import Stage, declare_param
from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.operators.profiling import value_range
from riskframe.operators.reshape import column_statistics
from riskframe.schema import INTEGER_BITS, MISSING_NUMBER, MISSING_TEXT


def _sentinel_literal(
    sql_type: str, numeric_fill: int = MISSING_NUMBER, string_fill: str = MISSING_TEXT
) -> str:
    if sql_type == "string":
        return sqltext.text(string_fill)
    if sql_type in ("float", "double"):
        return f"{sql_type}({numeric_fill})"
    return str(numeric_fill) if sql_type in INTEGER_BITS else "NULL"


def impute_sentinels(
    df: DataFrame, numeric_fill: int = MISSING_NUMBER, string_fill: str = MISSING_TEXT
) -> DataFrame:
    """Replace nulls with ``numeric_fill`` or ``string_fill``, by column type. Small integer types widen to int."""
    fill_exprs = [
        f"coalesce({ident(name)}, {_sentinel_literal(dtype, numeric_fill, string_fill)}) AS {ident(name)}"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*fill_exprs)


class TypeNarrower(Estimator, Stage):
    """Chooses the storage types of an imputed table at fit time, so that later batches get the same schema.

    Doubles become floats. A bigint becomes an int if its values lie strictly inside the int range. A tinyint
    with nulls becomes a smallint, since the sentinel would not fit.
    """

    def _fit(self, dataset: DataFrame) -> NarrowingModel:
        types = {
            name: "float" if dtype == "double" else dtype
            for name, dtype in dataset.dtypes
        }
        templates = {
            "bigint": f"IF(some({{0}} <= {-(2**31)} OR {{0}} >= {2**31 - 1}), 'bigint', 'int')",
            "tinyint": "IF(some({0} IS NULL), 'smallint', 'tinyint')",
        }
        type_exprs = {
            name: templates[dtype].format(ident(name))
            for name, dtype in types.items()
            if dtype in templates
        }
        if type_exprs:
            types.update(
                zip(type_exprs, dataset.selectExpr(*type_exprs.values()).first())
            )
        return NarrowingModel(types)


class NarrowingModel(Model, Stage):
    """Imputes nulls with sentinels and casts columns to the fitted storage types."""

    storedTypes = declare_param(
        "storedTypes", "the SQL type of each column; any other column keeps its own"
    )

    def __init__(self, types: Mapping[str, str] | None = None) -> None:
        super().__init__()
        self._set(storedTypes=dict(types or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        types = {
            name: self.getOrDefault(self.storedTypes).get(name, dtype)
            for name, dtype in dataset.dtypes
        }
        casts = [
            f"CAST({ident(name)} AS {dtype}) AS {ident(name)}"
            for name, dtype in types.items()
        ]
        return impute_sentinels(dataset).selectExpr(*casts)


def sentinel_profile(df: DataFrame) -> DataFrame:
    """Profile each column of an imputed table: type, null and sentinel counts, and min and max if numeric."""
    types = dict(df.dtypes)

    def build_stat_exprs(name: str) -> dict[str, str]:
        range_exprs = value_range(name)
        return {
            "n_null": f"count(*) - count({ident(name)})",
            "n_sentinel": f"count(IF({ident(name)} = {_sentinel_literal(types[name])}, 1, NULL))",
            **(
                dict.fromkeys(range_exprs, "double(NULL)")
                if types[name] == "string"
                else range_exprs
            ),
        }

    return column_statistics(df, df.columns, build_stat_exprs).selectExpr(
        "column_name",
        f"{sqltext.texts(types.values())}[column_position] AS stored_type",
        *("n_null", "n_sentinel", "min_value", "max_value"),
    )
