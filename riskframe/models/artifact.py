"""Trained model artifact that bundles the fitted feature pipeline, trees and threshold to score raw rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.ml import Model
from pyspark.ml.param.shared import HasThreshold
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, size

from riskframe.features.pipeline import FeatureModel
from riskframe.features.stages import Stage
from riskframe.models import shapley
from riskframe.models.ensemble import NODES_TYPE, Ensemble
from riskframe.models.served import ServedModel, ServedModels, list_served_versions
from riskframe.operators.joins import union_all
from riskframe.operators.overrides import apply_overrides
from riskframe.operators.thresholds import DEFAULT_THRESHOLD, with_decision_columns
from riskframe.schema import KEY_COLUMN
from riskframe.session import run_concurrently
from riskframe.sources.storage import (
    checkpoint,
    create_local_dataframe,
    read_document,
    write_document,
)
from riskframe.sources.tables import Payments

logger = logging.getLogger(__name__)

_TREES_SCHEMA = f"tree_no int, nodes {NODES_TYPE}"


class RiskModel(Model, HasThreshold, Stage):
    """Scores raw payments. The ID and label columns are optional; ``transform`` retains the ID if present."""

    def __init__(
        self,
        feature_model: FeatureModel,
        ensemble: Ensemble,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__()
        self.feature_model = feature_model
        self.ensemble = ensemble
        self._set(threshold=threshold)

    @property
    def version(self) -> str:
        """A name for this model that follows from its trees, wherever it is saved and whether or not registered."""
        return f"{self.ensemble.kind}:{self.ensemble.trees.digest()[:12]}"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(
            Payments(dataset), [KEY_COLUMN] if KEY_COLUMN in dataset.columns else []
        )

    def score(
        self, payments: Payments, keep: Sequence[str] = (KEY_COLUMN,)
    ) -> DataFrame:
        """Return the ``keep`` columns, the fraud ``probability`` and the decision at the model's threshold."""
        features_df = self.feature_model.matrix(payments, keep)
        scored_df = features_df.select(
            *keep, self.ensemble.probability("features").alias("probability")
        )
        return with_decision_columns(scored_df, self.getThreshold())

    def explain(
        self, payments: Payments, top_n: int = 20, keep: Sequence[str] = (KEY_COLUMN,)
    ) -> DataFrame:
        """Return each row's probability and the ``top_n`` engineered features that contribute most to it."""
        features_df = self.feature_model.matrix(payments, keep)
        return shapley.with_top_features(
            features_df, self.ensemble, keep, self.ensemble.features, top_n
        )

    def write_state(self, spark: SparkSession, folder: str) -> None:
        trees_df = create_local_dataframe(
            spark, enumerate(self.ensemble.to_stored(), start=1), _TREES_SCHEMA
        )
        run_concurrently(
            spark,
            lambda: self.feature_model.write()
            .session(spark)
            .save(f"{folder}/features"),
            lambda: trees_df.write.parquet(f"{folder}/trees"),
        )
        metadata = {
            "kind": self.ensemble.kind,
            "base_margin": self.ensemble.base_margin,
        }
        write_document(spark, f"{folder}/ensemble.json", metadata)
        logger.info(
            "saving a model of %d trees in %s", len(self.ensemble.trees), folder
        )

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        metadata = read_document(spark, f"{folder}/ensemble.json")
        feature_model = FeatureModel.read().session(spark).load(f"{folder}/features")
        trees_table = (
            spark.read.schema(_TREES_SCHEMA)
            .parquet(f"{folder}/trees")
            .toArrow()
            .sort_by("tree_no")
        )
        stored_trees = (tree.as_py() for tree in trees_table["nodes"])
        ensemble = Ensemble.from_stored(
            metadata["kind"], metadata["base_margin"], stored_trees, feature_model.names
        )
        return {"feature_model": feature_model, "ensemble": ensemble}


@dataclass(frozen=True)
class SavedModels(ServedModels):
    """Registry versions backed by saved artifacts, keyed by ``model_index``. Each has its own feature pipeline."""

    artifacts: Mapping[int, RiskModel]

    @classmethod
    def load(
        cls, versions_df: DataFrame, get_artifact_path: Callable[[str], str]
    ) -> SavedModels:
        """Load each version's artifact from ``get_artifact_path(run_id)``."""
        models, artifacts = [], {}
        for model_index, version in enumerate(list_served_versions(versions_df)):
            try:
                artifacts[model_index] = RiskModel.load(
                    get_artifact_path(version.run_id)
                )
                models.append(ServedModel.of(version, artifacts[model_index].ensemble))
            except (AnalysisException, FileNotFoundError, ValueError) as error:
                models.append(ServedModel.unavailable(version, error))
        return cls(tuple(models), artifacts)

    def score_all(
        self, raw_df: DataFrame, keep: Sequence[str] = (KEY_COLUMN,)
    ) -> DataFrame:
        failed_indices = lit(
            [i for i in range(len(self.models)) if i not in self.artifacts]
        ).cast("array<int>")
        unscored_df = raw_df.where(size(failed_indices) > 0).select(
            *keep, explode(failed_indices).alias("model_index")
        )
        result_dfs = [unscored_df.selectExpr("*", "double(NULL) AS probability")]
        for model_index, artifact in self.artifacts.items():
            scored_df = artifact.score(Payments(raw_df), keep)
            result_dfs.append(
                scored_df.selectExpr(
                    *keep, f"{model_index} AS model_index", "probability"
                )
            )
        return union_all(result_dfs)

    def lookup_table(self, raw_df: DataFrame, with_base: bool = False) -> DataFrame:
        if not with_base:
            return raw_df
        # Compute each payment's baseline score (no overrides) once, however many calls reference it.
        raw_df = checkpoint(raw_df)
        return raw_df.join(self.probabilities_by_model(raw_df), KEY_COLUMN, "left")

    def call_features(
        self, calls_df: DataFrame, model_index: int, keep: Sequence[str]
    ) -> DataFrame:
        feature_model = self.artifacts[model_index].feature_model
        features_df = feature_model.matrix(
            Payments(apply_overrides(calls_df, list(feature_model.input_types))), keep
        )
        return features_df.selectExpr(
            "*", f"array_repeat(string(NULL), {len(feature_model.names)}) AS texts"
        )

    def score_calls(
        self, calls_df: DataFrame, keep: Sequence[str], with_base: bool
    ) -> DataFrame:
        if with_base:
            calls_df = calls_df.withColumn(
                "base_probability", expr("probabilities[model_index]")
            )
            keep = [*keep, "base_probability"]
        result_dfs = [
            calls_df.where("model_index IS NULL").selectExpr(
                *keep, "double(NULL) AS probability"
            )
        ]
        for model_index, artifact in self.artifacts.items():
            features_df = self.call_features(
                calls_df.where(col("model_index") == model_index), model_index, keep
            )
            result_dfs.append(
                features_df.select(
                    *keep,
                    artifact.ensemble.probability("features").alias("probability"),
                )
            )
        return union_all(result_dfs)
