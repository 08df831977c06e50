"""Feature pipeline that transforms raw payments into the numeric ``features`` array used by models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession

from riskframe.features.assembly import FeatureAssembler, without_measures
from riskframe.features.derived import RowFeatures
from riskframe.features.encoders import (
    CardStatistics,
    CardStatisticsModel,
    FrequencyEncoder,
    FrequencyModel,
    OrdinalEncoder,
    OrdinalModel,
    card_features,
)
from riskframe.features.selection import select_features, check_redundancy
from riskframe.features.stages import HasFeatureSettings, Stage, declare_param, is_saved
from riskframe.functions.sqltext import ident
from riskframe.schema import (
    FOLD_COLUMN,
    IDENTITY_COLUMNS,
    KEY_COLUMN,
    LABEL_COLUMN,
    text_columns,
)
from riskframe.session import run_concurrently, map_concurrently
from riskframe.settings import FeatureSettings
from riskframe.sources.storage import read_document, write_document
from riskframe.sources.tables import Payments

_FITTED_STEPS = {
    "frequencies": FrequencyModel,
    "cards": CardStatisticsModel,
    "codes": OrdinalModel,
}


def _raw_types(payments: Payments) -> dict[str, str]:
    types = payments.transactions.dtypes + (
        [] if payments.identity is None else payments.identity.dtypes
    )
    return {
        name: dtype
        for name, dtype in types
        if name not in (KEY_COLUMN, LABEL_COLUMN, FOLD_COLUMN)
    }


class _FeatureParams(HasFeatureSettings):
    asVector = declare_param(
        "asVector",
        "whether transform gives the vector that MLlib reads",
        TypeConverters.toBoolean,
    )


class FeaturePipeline(Estimator, _FeatureParams, Stage):
    """Fits all feature stages on the input, which should contain only the training fold.

    ``fit`` takes a DataFrame of joined raw rows, as MLlib pipelines require; ``learn`` takes ``Payments``.
    """

    def __init__(
        self, settings: FeatureSettings = FeatureSettings(), as_vector: bool = False
    ) -> None:
        super().__init__()
        self.settings = settings
        self._set(asVector=as_vector)

    def _fit(self, dataset: DataFrame) -> FeatureModel:
        return self.learn(Payments(dataset))

    def learn(self, train: Payments) -> FeatureModel:
        """Fit all stages. They are independent, so they run concurrently and each scans only its own columns."""
        settings = self.settings
        derived_df = self._derived(train)
        categorical_columns = select_features(text_columns(derived_df), [], settings)
        card_keys = self._card_keys(train.transactions)
        card_estimator = CardStatistics(card_keys, settings.card_statistics)
        names, *encoders = run_concurrently(
            train.spark,
            lambda: self._choose(train, derived_df),
            lambda: FrequencyEncoder(self._counted_columns(derived_df)).fit(derived_df),
            lambda: (
                card_estimator.fit(self._derived(Payments(train.transactions)))
                if card_keys
                else None
            ),
            lambda: OrdinalEncoder(categorical_columns, settings.missing_text).fit(
                derived_df
            ),
        )
        return self._copyValues(FeatureModel(names, _raw_types(train), *encoders))

    def feature_names(self, train: Payments) -> list[str]:
        """Return the feature names that fitting on ``train`` would produce, without fitting any encoder."""
        return self._choose(train, self._derived(train))

    def _derived(self, train: Payments) -> DataFrame:
        return RowFeatures(self.settings).transform(
            train.transform(without_measures).joined()
        )

    def _counted_columns(self, df: DataFrame) -> list[str]:
        requested = (
            self.settings.frequency_columns if self.settings.frequency_encoding else ()
        )
        return [name for name in requested if name in df.columns]

    def _card_keys(self, df: DataFrame) -> list[str]:
        return (
            [name for name in self.settings.card_keys if name in df.columns]
            if self._card_features(df)
            else []
        )

    def _card_features(self, df: DataFrame) -> list[str]:
        requested = (
            card_features(self.settings.card_statistics)
            if self.settings.card_aggregations
            else {}
        )
        return [name for name, (_, column) in requested.items() if column in df.columns]

    def _choose(self, train: Payments, derived_df: DataFrame) -> list[str]:
        available = {*train.transactions.columns, *derived_df.columns}
        available.update(f"{name}_freq" for name in self._counted_columns(derived_df))
        if self._card_keys(train.transactions):
            available.update(self._card_features(train.transactions))
        return select_features(
            available,
            check_redundancy(train.transactions, self.settings),
            self.settings,
        )


class FeatureModel(Model, _FeatureParams, Stage):
    """Fitted feature pipeline. It uses only projections and left joins, so it supports both batch and streaming.

    ``transform`` returns the ID, fold and label columns, where present, plus ``features``.
    """

    def __init__(
        self,
        names: Sequence[str],
        input_types: Mapping[str, str],
        frequencies: FrequencyModel,
        cards: CardStatisticsModel | None,
        codes: OrdinalModel,
    ) -> None:
        super().__init__()
        self.settings = FeatureSettings()
        self._setDefault(asVector=False)
        self.names = list(names)
        self.input_types = dict(input_types)
        self.frequencies = frequencies
        self.cards = cards
        self.codes = codes
        self._assemblers: dict[str, FeatureAssembler] = {}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = self.matrix(
            Payments(dataset),
            [
                name
                for name in (KEY_COLUMN, FOLD_COLUMN, LABEL_COLUMN)
                if name in dataset.columns
            ],
        )
        as_vector = self.getOrDefault(self.asVector)
        return (
            features_df.withColumn("features", array_to_vector("features"))
            if as_vector
            else features_df
        )

    @property
    def _assembler(self) -> FeatureAssembler:
        """The assembler for the current settings, cached so that small lookup tables are read only once."""
        settings = self.settings
        if (key := repr(settings)) not in self._assemblers:
            self._assemblers[key] = FeatureAssembler(
                settings, self.names, self.frequencies, self.cards, self.codes
            )
        return self._assemblers[key]

    def matrix(self, payments: Payments, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns unchanged, plus a ``features`` array with one non-null float per feature.

        Raw columns seen in training but missing from ``payments`` are treated as null.
        """
        actual_types = _raw_types(payments)
        missing = [name for name in self.input_types if name not in actual_types]
        missing_identity = (
            []
            if payments.identity is None
            else [name for name in missing if name in IDENTITY_COLUMNS]
        )
        transactions = self._with_nulls(
            payments.transactions,
            [name for name in missing if name not in missing_identity],
        )
        identity = self._with_nulls(payments.identity, missing_identity)
        return self._assembler.matrix(
            replace(payments, transactions=transactions, identity=identity), keep
        )

    def _with_nulls(
        self, table: DataFrame | None, names: Sequence[str]
    ) -> DataFrame | None:
        null_exprs = [
            f"CAST(NULL AS {self.input_types[name]}) AS {ident(name)}" for name in names
        ]
        return table.selectExpr("*", *null_exprs) if null_exprs else table

    def named_columns(self, features_df: DataFrame) -> DataFrame:
        """Replace the ``features`` array with one column per feature."""
        passthrough = [
            ident(name)
            for name in features_df.columns
            if name != "features" and name not in self.names
        ]
        return features_df.selectExpr(
            *passthrough,
            *(f"features[{i}] AS {ident(name)}" for i, name in enumerate(self.names)),
        )

    def write_state(self, spark: SparkSession, folder: str) -> None:
        stages = [
            (name, stage) for name in _FITTED_STEPS if (stage := getattr(self, name))
        ]
        map_concurrently(
            spark,
            lambda item: item[1].write().session(spark).save(f"{folder}/{item[0]}"),
            stages,
        )
        write_document(
            spark,
            f"{folder}/columns.json",
            {"names": self.names, "input_types": self.input_types},
        )

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        state = read_document(spark, f"{folder}/columns.json")
        for name, model_cls in _FITTED_STEPS.items():
            path = f"{folder}/{name}"
            state[name] = (
                model_cls.read().session(spark).load(path)
                if is_saved(spark, path)
                else None
            )
        return state
