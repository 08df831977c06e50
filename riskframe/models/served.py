"""Registry model versions, loaded once and used to score raw payments.

A version is backed either by trees over raw columns, stored in a registry table, or by an artifact saved by
a training run. ``ServedModels`` gives scoring jobs a common interface to both.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, get, lit

from riskframe.models.ensemble import Ensemble
from riskframe.operators.thresholds import DEFAULT_THRESHOLD
from riskframe.schema import KEY_COLUMN

logger = logging.getLogger(__name__)

DEFAULT_MODEL = "leafwise"
MAX_MODELS = 1000


@dataclass(frozen=True)
class ServedModel:
    """A model version from the registry. ``ensemble`` is ``None`` if it failed to load."""

    name: str
    version: int
    run_id: str | None
    threshold: float
    ensemble: Ensemble | None

    @classmethod
    def of(cls, version: Row, ensemble: Ensemble | None) -> ServedModel:
        """Build a model from a registry row."""
        threshold = (
            DEFAULT_THRESHOLD if version.threshold is None else version.threshold
        )
        return cls(
            version.model_name,
            version.model_version,
            version.run_id,
            threshold,
            ensemble,
        )

    @classmethod
    def unavailable(cls, version: Row, error: Exception) -> ServedModel:
        """Log a load failure and return a placeholder. Calls to it get an error; other models are unaffected."""
        logger.warning(
            "model %s:%s is unavailable: %s",
            version.model_name,
            version.model_version,
            error,
        )
        return cls.of(version, None)


def list_served_versions(versions: DataFrame) -> list[Row]:
    """Collect the versions to serve, sorted by model name."""
    rows = versions.orderBy("model_name").take(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ValueError(f"cannot serve more than {MAX_MODELS} models at once")
    return rows


@dataclass(frozen=True)
class ServedModels(ABC):
    """Loaded model versions. Rows reference a model by ``model_index``, its position in ``models``.

    Scoring calls select a model by name, so only one version per name can serve them.
    """

    models: tuple[ServedModel, ...]

    def available(self, name: str) -> ServedModel | None:
        """Return the named model, or ``None`` if it is unknown or failed to load."""
        return next(
            (model for model in self.models if model.name == name and model.ensemble),
            None,
        )

    def fact(self, attribute: str, sql_type: str) -> Column:
        """Look up a model attribute by each row's ``model_index``. A null index yields null."""
        values = [getattr(model, attribute) for model in self.models]
        return get(lit(values).cast(f"array<{sql_type}>"), col("model_index"))

    def probabilities_by_model(self, raw: DataFrame) -> DataFrame:
        """Return each id with a ``probabilities`` map keyed by ``model_index``. Ids in ``raw`` must be unique."""
        probability_map = expr(
            "map_from_entries(collect_list((model_index, probability))) AS probabilities"
        )
        if self.models:
            return self.score_all(raw).groupBy(KEY_COLUMN).agg(probability_map)
        return raw.selectExpr(
            KEY_COLUMN, "CAST(map() AS MAP<INT, DOUBLE>) AS probabilities"
        )

    @abstractmethod
    def score_all(
        self, raw: DataFrame, keep: Sequence[str] = (KEY_COLUMN,)
    ) -> DataFrame:
        """Return ``keep``, ``model_index`` and ``probability`` (null for unavailable models) per row and model."""

    @abstractmethod
    def lookup_table(self, raw: DataFrame, with_base: bool = False) -> DataFrame:
        """Project raw rows, one per id, to the columns required by ``score_calls`` and ``call_features``."""

    @abstractmethod
    def call_features(
        self, calls: DataFrame, index: int, keep: Sequence[str]
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``features`` for the model at ``index``, with overrides applied.

        ``texts`` is an array aligned with ``features``: the string value for categorical features, otherwise null.
        """

    @abstractmethod
    def score_calls(
        self, calls: DataFrame, keep: Sequence[str], with_base: bool
    ) -> DataFrame:
        """Return the ``keep`` columns and each call's ``probability``, which is null if ``model_index`` is null.

        ``calls`` must include the parsed overrides and the joined ``lookup_table`` columns. ``with_base`` adds
        ``base_probability``, the score without the overrides.
        """
