"""Encoders that are fitted on the training fold and can then be applied to any rows.

Fitted state can grow with the data, so it is kept in DataFrames. Each table's size is measured at fit time
and determines the lookup strategy: a map literal in the plan, a broadcast join, or a salted join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from riskframe.features.stages import Stage, declare_param
from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.operators.joins import salted_left_join
from riskframe.operators.ordering import with_row_number
from riskframe.operators.reshape import to_long
from riskframe.schema import AMOUNT_COLUMN, MISSING_TEXT
from riskframe.settings import FeatureSettings
from riskframe.sources.storage import (
    checkpoint,
    create_local_dataframe,
    read_document,
    write_document,
)

# Spark scans a map literal linearly, so only small maps are faster than a join.
INLINE_ENTRIES = 256
INLINE_BYTES = 64 * 1024
# Above this count, lookups run in a loop; unrolling them makes the generated method too large for the JIT.
UNROLLED_LOOKUPS = 12
BROADCAST_BYTES = 64 * 1024 * 1024
ENTRY_OVERHEAD_BYTES = 64

GROUP_STATISTICS = {
    "count": "count({})",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    "max": "max({})",
    "sum": "coalesce(sum({}), 0)",
}

Statistics = Sequence[str] | Mapping[str, Sequence[str]]

_ENTRY_SCHEMA = "column_name string, value string, n_rows bigint, number bigint"


@dataclass(frozen=True)
class ValueLookupTable:
    """Maps each ``value`` to a ``number``, per column. ``sizes`` holds each column's entry count and size in bytes."""

    entries: DataFrame
    sizes: Mapping[str, Sequence[int]]

    @classmethod
    def count(cls, df: DataFrame, value_exprs: Mapping[str, str]) -> ValueLookupTable:
        """Count occurrences of each non-null value of the named string expressions in a single aggregation."""
        if not value_exprs:
            return cls(create_local_dataframe(df.sparkSession, [], _ENTRY_SCHEMA), {})
        values_df = df.selectExpr(
            *(f"{expr} AS {ident(name)}" for name, expr in value_exprs.items())
        )
        counts = (
            to_long(values_df, [], list(value_exprs), "string")
            .dropna()
            .groupBy("column_name", "value")
            .count()
        )
        entries = checkpoint(
            counts.selectExpr(
                "column_name", "value", "count AS n_rows", "count AS number"
            )
        )
        sizes_df = entries.groupBy("column_name").agg(
            F.count("*"), F.sum(octet_length("value") + ENTRY_OVERHEAD_BYTES)
        )
        sizes = {
            name: (n_entries, n_bytes)
            for name, n_entries, n_bytes in sizes_df.collect()
        }
        return cls(entries, {name: sizes.get(name, (0, 0)) for name in value_exprs})

    def numbered_in_order(self) -> ValueLookupTable:
        """Return a table that maps each value to its zero-based index within its column, in code-point order."""
        if all(n_bytes <= BROADCAST_BYTES for _, n_bytes in self.sizes.values()):
            ordinal = F.expr(
                "row_number() OVER (PARTITION BY column_name ORDER BY value) - 1L"
            )
            return ValueLookupTable(
                self.entries.withColumn("number", ordinal), self.sizes
            )
        offset_entries, offset = [], 1
        for name in sorted(self.sizes):
            offset_entries.append(f"{sqltext.text(name)}, {offset}L")
            offset += self.sizes[name][0]
        numbered_df = with_row_number(self.entries, ["column_name", "value"], "number")
        ordinal = F.expr(f"number - map({', '.join(offset_entries)})[column_name]")
        return ValueLookupTable(numbered_df.withColumn("number", ordinal), self.sizes)

    def by_size(
        self, held_back: Sequence[str] = ()
    ) -> tuple[ValueLookupTable, ValueLookupTable]:
        """Split into columns small enough to inline and the rest. ``held_back`` columns always go in the latter."""
        small = {
            name: (n_entries, n_bytes)
            for name, (n_entries, n_bytes) in self.sizes.items()
            if n_entries <= INLINE_ENTRIES
            and n_bytes <= INLINE_BYTES
            and name not in held_back
        }
        large = {name: size for name, size in self.sizes.items() if name not in small}
        return ValueLookupTable(self.entries, small), ValueLookupTable(
            self.entries, large
        )

    @cached_property
    def _constants(self) -> dict[str, str]:
        """A SQL map literal for each column small enough to inline, most frequent value first."""
        map_entries = {name: [] for name in self.by_size()[0].sizes}
        rows = (
            self.entries.where(col("column_name").isin(*map_entries)).collect()
            if map_entries
            else []
        )
        for row in sorted(rows, key=lambda row: (-row.n_rows, row.value)):
            map_entries[row.column_name].append(
                f"{sqltext.text(row.value)}, {row.number}L"
            )
        return {
            name: f"CAST(map({', '.join(pairs)}) AS MAP<STRING, BIGINT>)"
            for name, pairs in map_entries.items()
        }

    def look_up(
        self, df: DataFrame, value_exprs: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with any required joins, and a lookup expression per column (null for unseen values)."""
        inlined = [name for name in value_exprs if name in self._constants]
        lookup_exprs = {
            name: f"{self._constants[name]}[{value_exprs[name]}]" for name in inlined
        }
        if len(inlined) > UNROLLED_LOOKUPS:
            maps, keys = (
                sqltext.array(exprs[name] for name in inlined)
                for exprs in (self._constants, value_exprs)
            )
            df = df.selectExpr(
                "*",
                f"zip_with({maps}, {keys}, (numbers, key) -> numbers[key]) AS _numbers",
            )
            lookup_exprs = {
                name: f"_numbers[{index}]" for index, name in enumerate(inlined)
            }
        for index, (name, expr) in enumerate(value_exprs.items()):
            if name in inlined:
                continue
            lookup_exprs[name] = f"_number_{index}"
            entries = self.entries.where(col("column_name") == name).withColumnRenamed(
                "value", "_value"
            )
            lookup_df = entries.selectExpr("_value", f"number AS {lookup_exprs[name]}")
            keyed_df = df.selectExpr("*", f"{expr} AS _value")
            if self.sizes[name][1] <= BROADCAST_BYTES:
                df = keyed_df.join(broadcast(lookup_df), "_value", "left").drop(
                    "_value"
                )
            else:
                df = salted_left_join(
                    keyed_df, lookup_df, ["_value"], key_counts=entries
                ).drop("_value")
        return df, {name: lookup_exprs[name] for name in value_exprs}

    def save(self, folder: str) -> None:
        """Write the lookup table to a new directory."""
        self.entries.write.parquet(f"{folder}/entries")
        write_document(
            self.entries.sparkSession, f"{folder}/sizes.json", dict(self.sizes)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ValueLookupTable:
        """Load a lookup table written by ``save``."""
        entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/entries")
        return cls(entries, read_document(spark, f"{folder}/sizes.json"))


def _string_cast_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build string casts for the ``columns`` in ``df``. Numbers go via double, so their type width is irrelevant."""
    types = dict(df.dtypes)
    present = [name for name in columns if name in types]
    return {
        name: (
            ident(name)
            if types[name] == "string"
            else f"string(double({ident(name)}) + 0)"
        )
        for name in present
    }


def _with_expressions(
    df: DataFrame, columns: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    projection = {name: ident(name) for name in columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expression} AS {ident(name)}" for name, expression in projection.items())
    )


class FrequencyEncoder(Estimator, HasInputCols, Stage):
    """Counts how often each value of ``columns`` occurs."""

    def __init__(self, columns: Sequence[str] = ()) -> None:
        super().__init__()
        self._set(inputCols=list(columns))

    def _fit(self, dataset: DataFrame) -> FrequencyModel:
        return FrequencyModel(
            ValueLookupTable.count(
                dataset, _string_cast_exprs(dataset, self.getInputCols())
            )
        )


class FrequencyModel(Model, Stage):
    """Adds ``<column>_freq``, the value's count in the training data. Null and unseen values default to 1."""

    def __init__(self, counts: ValueLookupTable) -> None:
        super().__init__()
        self.counts = counts

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df, count_exprs = self.counts.look_up(
            dataset, _string_cast_exprs(dataset, list(self.counts.sizes))
        )
        frequency_exprs = {
            f"{name}_freq": f"coalesce({expr}, 1)" for name, expr in count_exprs.items()
        }
        return _with_expressions(joined_df, dataset.columns, frequency_exprs)

    def write_state(self, spark: SparkSession, folder: str) -> None:
        self.counts.save(folder)

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {"counts": ValueLookupTable.load(spark, folder)}


def _filled_string_exprs(
    df: DataFrame, columns: Sequence[str], missing: str
) -> dict[str, str]:
    return {
        name: f"coalesce({expr}, {sqltext.text(missing)})"
        for name, expr in _string_cast_exprs(df, columns).items()
    }


class _HasMissingText(Params):
    missingText = declare_param(
        "missingText", "the text that a null reads as", TypeConverters.toString
    )

    @property
    def missing(self) -> str:
        """The placeholder string that replaces nulls."""
        return self.getOrDefault(self.missingText)


class OrdinalEncoder(Estimator, HasInputCols, _HasMissingText, Stage):
    """Builds a sorted vocabulary for each of ``columns``, replacing nulls with ``missing``."""

    def __init__(
        self, columns: Sequence[str] = (), missing: str = MISSING_TEXT
    ) -> None:
        super().__init__()
        self._set(inputCols=list(columns), missingText=missing)

    def _fit(self, dataset: DataFrame) -> OrdinalModel:
        value_counts = ValueLookupTable.count(
            dataset, _filled_string_exprs(dataset, self.getInputCols(), self.missing)
        )
        return OrdinalModel(value_counts.numbered_in_order(), self.missing)


class OrdinalModel(Model, _HasMissingText, Stage):
    """Replaces each value with its vocabulary index, or -1 if it was not seen in training."""

    def __init__(
        self, vocabularies: ValueLookupTable, missing: str = MISSING_TEXT
    ) -> None:
        super().__init__()
        self.vocabularies = vocabularies
        self._set(missingText=missing)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value_exprs = _filled_string_exprs(
            dataset, list(self.vocabularies.sizes), self.missing
        )
        joined_df, index_exprs = self.vocabularies.look_up(dataset, value_exprs)
        encoded_exprs = {
            name: f"int(coalesce({expr}, -1))" for name, expr in index_exprs.items()
        }
        return _with_expressions(joined_df, dataset.columns, encoded_exprs)

    def write_state(self, spark: SparkSession, folder: str) -> None:
        self.vocabularies.save(folder)

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {"vocabularies": ValueLookupTable.load(spark, folder)}


def card_features(statistics: Statistics) -> dict[str, tuple[str, str]]:
    """Map each card feature name to its ``(statistic, column)`` pair. A plain list applies to the amount column."""
    by_column = (
        statistics if isinstance(statistics, Mapping) else {AMOUNT_COLUMN: statistics}
    )
    requested = [
        (name, column) for column, names in by_column.items() for name in names
    ]
    if unknown := {name for name, _ in requested} - set(GROUP_STATISTICS):
        raise ValueError(
            f"unknown statistics {sorted(unknown)}; choose from {list(GROUP_STATISTICS)}"
        )
    return {
        f"card_{name}_{column.lower()}": (name, column) for name, column in requested
    }


class _HasCardKeys(Params):
    keyCols = declare_param(
        "keyCols", "the columns that together name a card", TypeConverters.toListString
    )

    @property
    def keys(self) -> list[str]:
        """The columns of the composite key that identifies a card."""
        return self.getOrDefault(self.keyCols)


class CardStatistics(Estimator, _HasCardKeys, Stage):
    """Computes per-card aggregates from ``GROUP_STATISTICS``, grouping by the composite key ``keys``.

    All statistics are computed in a single aggregation. Columns missing from the input are skipped.
    """

    statistics = declare_param(
        "statistics",
        "the statistics of the amount, or a map from columns to their statistics",
    )

    def __init__(
        self,
        keys: Sequence[str] = FeatureSettings.card_keys,
        statistics: Statistics = FeatureSettings.card_statistics,
    ) -> None:
        super().__init__()
        self._set(keyCols=list(keys), statistics=statistics)

    def _fit(self, dataset: DataFrame) -> CardStatisticsModel:
        aggregates = [
            F.expr(
                GROUP_STATISTICS[statistic].format(f"double({ident(column)})")
            ).alias(name)
            for name, (statistic, column) in card_features(
                self.getOrDefault(self.statistics)
            ).items()
            if column in dataset.columns
        ]
        valid_df = dataset.where(
            " AND ".join(f"{ident(key)} IS NOT NULL" for key in self.keys)
        )
        stats_df = checkpoint(
            valid_df.groupBy(*self.keys).agg(*aggregates, F.count("*").alias("n_rows"))
        )
        return CardStatisticsModel(stats_df, stats_df.count(), self.keys)


class CardStatisticsModel(Model, _HasCardKeys, Stage):
    """Left-joins per-card statistics onto each row. They are null if the card is unseen or any key column is null."""

    def __init__(
        self, cards: DataFrame, n_cards: int, keys: Sequence[str] = ()
    ) -> None:
        super().__init__()
        self.cards = cards
        self.n_cards = n_cards
        self._set(keyCols=list(keys))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not set(self.keys) <= set(dataset.columns):
            return dataset
        stats_df = self.cards.drop("n_rows")
        if (
            self.n_cards * (ENTRY_OVERHEAD_BYTES + 8 * len(stats_df.columns))
            <= BROADCAST_BYTES
        ):
            joined_df = dataset.join(broadcast(stats_df), self.keys, "left")
        else:
            joined_df = salted_left_join(
                dataset, stats_df, self.keys, key_counts=self.cards
            )
        stat_columns = [name for name in stats_df.columns if name not in self.keys]
        return joined_df.selectExpr(*map(ident, [*dataset.columns, *stat_columns]))

    def write_state(self, spark: SparkSession, folder: str) -> None:
        self.cards.write.parquet(f"{folder}/entries")
        write_document(
            spark,
            f"{folder}/cards.json",
            {"n_cards": self.n_cards, "types": dict(self.cards.dtypes)},
        )

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        metadata = read_document(spark, f"{folder}/cards.json")
        stats_df = spark.read.schema(sqltext.ddl(metadata["types"])).parquet(
            f"{folder}/entries"
        )
        return {"cards": stats_df, "n_cards": metadata["n_cards"]}
