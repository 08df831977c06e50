"""Publish a tracker's scores, reports and run table for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from riskframe.operators.experiments import flatten_runs
from riskframe.operators.joins import merge_aggregates
from riskframe.plans.evaluation import RUN_KEY, report_summaries
from riskframe.settings import EvaluationSettings
from riskframe.sources.publishing import Export, Release, publish
from riskframe.sources.release_history import ROW_COUNT_DELTA_COLUMN, changed_rows
from riskframe.sources.storage import checkpoint


@dataclass(frozen=True)
class RunResults:
    """Publishable run results: validation ``scores``, ``reports`` (one row per scored run) and the ``run_table``."""

    scores: DataFrame
    reports: DataFrame
    run_table: DataFrame

    @classmethod
    def of(
        cls,
        runs: DataFrame,
        scores: DataFrame,
        settings: EvaluationSettings = EvaluationSettings(resamples=0),
    ) -> RunResults:
        """Compute and checkpoint the reports once so they can be reused across releases."""
        run_table = flatten_runs(runs).selectExpr(
            *RUN_KEY, "run_name", "roc_auc AS logged_auc"
        )
        return cls(scores, checkpoint(report_summaries(scores, settings)), run_table)

    def publish(
        self,
        destination: str,
        leave_out: Sequence[str] = (),
        database: str | None = None,
        by_run: bool = False,
    ) -> Release:
        """Publish ``run_scores`` as Parquet, ``reports`` as JSON and ``runs`` as CSV.

        Run IDs in ``leave_out`` are excluded. ``reports`` and ``runs`` have one row per run and are each written as a
        single file. If ``database`` is set, its catalog tables of the same names are pointed at the new release.
        If ``by_run`` is set, scores are written incrementally, for new and changed runs only.
        """
        is_included = ~col("run_id").isin(*leave_out)
        exports = {
            "run_scores": Export(
                self.scores.where(is_included), by="run_id" if by_run else None
            ),
            "reports": Export(
                self.reports.where(is_included)
                .coalesce(1)
                .sortWithinPartitions(*RUN_KEY),
                "json",
            ),
            "runs": Export(
                self.run_table.where(is_included)
                .coalesce(1)
                .sortWithinPartitions(*RUN_KEY),
                "csv",
            ),
        }
        release = publish(self.scores.sparkSession, destination, exports)
        if database:
            release.register(database)
        return release


def summarise_published_runs(release: Release) -> DataFrame:
    """Summarise each run across the three published tables, with nulls where a run is missing from a table."""
    totals = (
        release.read("run_scores")
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(label = 1) AS positives"),
            F.sum("score").alias("score_sum"),
        )
    )
    metrics = release.read("reports").select(
        *RUN_KEY, "roc_auc", "average_precision", "best_threshold"
    )
    return merge_aggregates([release.read("runs"), totals, metrics], RUN_KEY)


def diff_release_scores(earlier: Release, later: Release) -> DataFrame:
    """Compare the scores of two releases per run.

    Returns the row count in ``later``, the number of rows added and removed since ``earlier``, and the number of
    rows physically written by ``later``.
    """
    changes = (
        changed_rows(earlier, later, "run_scores")
        .groupBy(*RUN_KEY)
        .agg(
            expr(f"sum(greatest({ROW_COUNT_DELTA_COLUMN}, 0)) AS rows_added"),
            expr(f"sum(greatest(-{ROW_COUNT_DELTA_COLUMN}, 0)) AS rows_removed"),
        )
    )
    is_written = col("_metadata.file_path").contains(
        f"/{later.folder.rpartition('/')[2]}/"
    )
    later_scores = later.read("run_scores").select(
        *RUN_KEY, is_written.alias("is_written")
    )
    totals = later_scores.groupBy(*RUN_KEY).agg(
        count("*").alias("n_rows"), count_if("is_written").alias("rows_written")
    )
    return merge_aggregates([totals, changes], RUN_KEY).fillna(0)
