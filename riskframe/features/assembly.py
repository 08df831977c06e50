"""Apply fitted feature transformers with minimal per-row overhead.

Every operator copies a 434-column row field by field. To limit that cost, each of the two tables computes its
features and packs them into arrays directly after the scan, before the tables are joined. The joins then carry
only about twenty fields, and the identity features are computed for only a quarter of the rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from itertools import groupby

from pyspark.sql import DataFrame, Row

from riskframe.features.derived import RowFeatures
from riskframe.features.encoders import (
    CardStatisticsModel,
    FrequencyModel,
    OrdinalModel,
)
from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.schema import CALL_ID_COLUMN, KEY_COLUMN, columns_with_prefix
from riskframe.settings import FeatureSettings
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tables import Payments


def without_measures(table: DataFrame, *added: str) -> DataFrame:
    """Drop the anonymised ``V`` columns, which no feature step reads, and append the ``added`` SQL expressions."""
    v_columns = set(columns_with_prefix(table.columns, "V"))
    return table.selectExpr(
        *(ident(name) for name in table.columns if name not in v_columns), *added
    )


class FeatureAssembler:
    """Builds the ``features`` array for the given ``names`` from fitted transformers."""

    def __init__(
        self,
        settings: FeatureSettings,
        names: Sequence[str],
        frequencies: FrequencyModel,
        cards: CardStatisticsModel | None,
        codes: OrdinalModel,
    ) -> None:
        card_keys = cards.keys if cards else []
        small_counts, large_counts = frequencies.counts.by_size()
        small_vocabs, large_vocabs = codes.vocabularies.by_size(held_back=card_keys)
        self.names = names
        self.sentinel = f"{float(settings.missing_number)!r}F"
        self.plain_steps = [
            RowFeatures(settings),
            FrequencyModel(small_counts),
            OrdinalModel(small_vocabs, codes.missing),
        ]
        self.joining_steps = [
            cards,
            FrequencyModel(large_counts),
            OrdinalModel(large_vocabs, codes.missing),
        ]
        self.coded_later = set(large_vocabs.sizes)
        self.join_inputs = {
            CALL_ID_COLUMN,
            KEY_COLUMN,
            *card_keys,
            *large_counts.sizes,
            *large_vocabs.sizes,
        }

    def matrix(self, payments: Payments, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns unchanged, plus the assembled ``features`` array."""
        v_ranges = self._runs(columns_with_prefix(self.names, "V"))
        transactions_df = payments.transactions.selectExpr(
            "*", *map(self._packed, v_ranges)
        )
        transactions_df, transaction_ranges = self._finish(
            transactions_df,
            keep,
            also=[_slot_range_column_name(slots) for slots in v_ranges],
        )
        array_exprs = {
            slots: _slot_range_column_name(slots)
            for slots in v_ranges + transaction_ranges
        }
        identity_df = None
        if payments.identity is not None:
            identity_df, identity_ranges = self._finish(
                payments.identity, [name for name in keep if name != KEY_COLUMN]
            )
            identity_defaults = self._without_identity(payments.identity)
            for slots in identity_ranges:
                default = f"CAST({sqltext.numbers(identity_defaults[_slot_range_column_name(slots)])} AS ARRAY<FLOAT>)"
                array_exprs[slots] = (
                    f"coalesce({_slot_range_column_name(slots)}, {default})"
                )

        concat_args = ", ".join(
            array_exprs[slots] for slots in sorted(array_exprs, key=min)
        )
        passthrough_exprs = [
            f"{ident('_kept_' + name)} AS {ident(name)}" for name in keep
        ]
        joined_df = replace(
            payments, transactions=transactions_df, identity=identity_df
        ).joined()
        return joined_df.selectExpr(
            *passthrough_exprs, f"concat({concat_args}) AS features"
        )

    def _finish(
        self, table: DataFrame, keep: Sequence[str], also: Sequence[str] = ()
    ) -> tuple[DataFrame, list[range]]:
        """Project a table to its join keys, passthrough columns and feature arrays; return it with the slot ranges."""
        # The transformers overwrite columns, so alias the passthrough columns to preserve their original values.
        aliases = {f"_kept_{name}": name for name in keep if name in table.columns}
        df = without_measures(
            table,
            *(f"{ident(name)} AS {ident(alias)}" for alias, name in aliases.items()),
        )
        for step in self.plain_steps:
            df = step.transform(df)
        pre_join_columns = set(df.columns) - self.coded_later
        pre_join_ranges = self._runs(pre_join_columns)
        required_columns = [
            ident(name)
            for name in df.columns
            if name in {*also, *aliases, *self.join_inputs}
        ]
        df = df.selectExpr(*required_columns, *map(self._packed, pre_join_ranges))

        for step in filter(None, self.joining_steps):
            df = step.transform(df)
        post_join_ranges = self._runs(set(df.columns) - pre_join_columns)
        return (
            df.selectExpr("*", *map(self._packed, post_join_ranges)),
            pre_join_ranges + post_join_ranges,
        )

    def _without_identity(self, identity_df: DataFrame) -> Row:
        """Compute the default identity features for payments with no matching identity row."""
        dtypes = dict(identity_df.dtypes)
        null_row_df = create_local_dataframe(
            identity_df.sparkSession, [[None] * len(dtypes)], sqltext.ddl(dtypes)
        )
        return self._finish(null_row_df, keep=[])[0].first()

    def _runs(self, available_columns: Collection[str]) -> list[range]:
        """Return the contiguous slot ranges whose features are in ``available_columns``."""
        groups = groupby(
            range(len(self.names)),
            key=lambda slot: self.names[slot] in available_columns,
        )
        available_groups = [
            list(group) for is_available, group in groups if is_available
        ]
        return [range(slots[0], slots[-1] + 1) for slots in available_groups]

    def _packed(self, slots: range) -> str:
        array_expr = sqltext.array(
            f"coalesce(float({ident(self.names[slot])}), {self.sentinel})"
            for slot in slots
        )
        return f"{array_expr} AS {_slot_range_column_name(slots)}"


def _slot_range_column_name(slots: range) -> str:
    return f"_from_slot_{slots.start}"
