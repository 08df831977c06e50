"""Persistent model registry. Each change is written as a complete new revision, so readers never see partial updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.operators.promotion import apply_quality_gate, promote_approved_runs
from riskframe.settings import QualityGateSettings
from riskframe.sources.results import read_result, list_revisions, write_result
from riskframe.sources.storage import checkpoint, create_local_dataframe, read_or_empty

VERSIONS_SCHEMA = (
    "model_id bigint, model_name string, model_version int, status string, aliases array<string>, "
    "run_id string, kind string, base_margin double, threshold double, created_at timestamp"
)
DECISIONS_SCHEMA = "run_id string, model_name string, validation_status string"


@dataclass(frozen=True)
class Registry:
    """A model registry stored in ``folder`` and seeded from ``initial_versions``. Assumes a single writer."""

    spark: SparkSession
    folder: str
    initial_versions: DataFrame | None = None

    def versions(self) -> DataFrame:
        """Return the current model versions."""
        if list_revisions(self.spark, self._path):
            return read_result(self.spark, self._path, VERSIONS_SCHEMA)
        if self.initial_versions is None:
            return create_local_dataframe(self.spark, [], VERSIONS_SCHEMA)
        return self.initial_versions

    def decisions(self) -> DataFrame:
        """Return the quality gate decisions (``approved`` or ``rejected``) for submitted runs."""
        return read_or_empty(self.spark, f"{self.folder}/decisions", DECISIONS_SCHEMA)

    def offer(
        self,
        runs: DataFrame,
        quality_gate: QualityGateSettings = QualityGateSettings(),
        run_ids: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply the quality gate to runs and register those that pass. This operation is idempotent.

        ``run_ids`` restricts the candidates, but all ``runs`` are still used to look up the champions' metrics.
        Returns the merged registry, with ``is_new`` flagging the added versions.
        """
        versions_df = self.versions()
        candidates_df = (
            runs if run_ids is None else runs.where(col("run_id").isin(*run_ids))
        )
        decisions_df = checkpoint(
            apply_quality_gate(candidates_df, versions_df, quality_gate)
        )
        merged_df = checkpoint(promote_approved_runs(versions_df, decisions_df, runs))

        prior_decisions_df = self.decisions()
        decisions_df.select(*prior_decisions_df.columns).subtract(
            prior_decisions_df
        ).write.parquet(f"{self.folder}/decisions", "append")
        if (
            not list_revisions(self.spark, self._path)
            or not merged_df.where("is_new").isEmpty()
        ):
            write_result(merged_df.drop("is_new"), self._path)
        return merged_df

    @property
    def _path(self) -> str:
        return f"{self.folder}/versions"
