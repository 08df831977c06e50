"""Experiment tracker that stores runs, metric histories and validation scores as Parquet tables.

The tables use the same names and layout as a data folder, so run comparisons can read a tracker directly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_entries

from riskframe.schema import KEY_COLUMN
from riskframe.sources.results import read_partitions, write_partitions
from riskframe.sources.storage import create_local_dataframe, read_or_empty
from riskframe.sources.tables import table_path

RUNS_SCHEMA = (
    "run_id string, run_name string, start_time timestamp, params array<struct<key: string, value: string>>, "
    "tags array<struct<key: string, value: string>>, metrics array<struct<key: string, value: double>>"
)
HISTORY_SCHEMA = (
    "run_id string, metric string, step int, metric_value double, logged_at timestamp"
)
SCORES_SCHEMA = f"run_id string, {KEY_COLUMN} bigint, label tinyint, score double"

# Spark appends to the same folder share temporary files, so serialize writes from concurrent training runs.
_APPEND_LOCK = Lock()


@dataclass
class Run:
    """Metadata and metrics for one training run. ``history`` holds (metric, step, value) entries."""

    name: str
    params: dict[str, str]
    tags: dict[str, str]
    metrics: dict[str, float | None] = field(default_factory=dict)
    history: list[tuple[str, int, float | None]] = field(default_factory=list)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))


@dataclass(frozen=True)
class Tracker:
    """Experiment tracker stored in ``folder``. ``earlier_runs`` is read-only and included in ``runs()``."""

    spark: SparkSession
    folder: str
    earlier_runs: DataFrame | None = None

    def record(self, runs: Sequence[Run]) -> None:
        """Append runs and their metric histories, skipping metrics that are ``None``."""
        now = datetime.now(UTC)
        self._append(
            "metric_history",
            HISTORY_SCHEMA,
            [
                (run.run_id, *entry, now)
                for run in runs
                for entry in run.history
                if None not in entry
            ],
        )
        rows = []
        for run in runs:
            metrics = [
                (name, float(value))
                for name, value in run.metrics.items()
                if value is not None
            ]
            rows.append(
                (
                    run.run_id,
                    run.name,
                    run.start_time,
                    [*run.params.items()],
                    [*run.tags.items()],
                    metrics,
                )
            )
        self._append("runs", RUNS_SCHEMA, rows)

    @contextmanager
    def recording(self, *runs: Run) -> Iterator[None]:
        """Record runs on exit with status ``finished``, or ``aborted`` if the block fails or is interrupted."""
        status = "aborted"
        try:
            yield
            status = "finished"
        finally:
            for run in runs:
                run.tags["status"] = status
            self.record(runs)

    def runs(self) -> DataFrame:
        """Return all runs, including ``earlier_runs``."""
        runs_df = read_or_empty(
            self.spark, table_path(self.folder, "runs"), RUNS_SCHEMA
        )
        return (
            runs_df
            if self.earlier_runs is None
            else self.earlier_runs.unionByName(runs_df)
        )

    def finished_runs(self, tag: str, value: str) -> list[Run]:
        """Return finished runs with the given tag value, excluding ``earlier_runs``. Histories are not loaded."""
        runs_df = read_or_empty(
            self.spark, table_path(self.folder, "runs"), RUNS_SCHEMA
        )
        tags = map_from_entries("tags")
        matching_rows = runs_df.where(
            (tags[tag] == value) & (tags["status"] == "finished")
        ).collect()
        return [
            Run(
                row.run_name,
                dict(row.params),
                dict(row.tags),
                dict(row.metrics),
                [],
                row.run_id,
                row.start_time,
            )
            for row in matching_rows
        ]

    def history(self) -> DataFrame:
        """Return the metrics logged per boosting round by this tracker's runs."""
        return read_or_empty(
            self.spark, table_path(self.folder, "metric_history"), HISTORY_SCHEMA
        )

    def save_scores(self, scores_df: DataFrame) -> None:
        """Write validation scores, overwriting only the ``run_id`` partitions present in ``scores_df``."""
        typed_df = scores_df.selectExpr(
            "run_id",
            f"bigint({KEY_COLUMN}) AS {KEY_COLUMN}",
            "tinyint(label) AS label",
            "score",
        )
        write_partitions(typed_df, table_path(self.folder, "run_scores"), "run_id")

    def scores(self, *run_ids: str) -> DataFrame:
        """Read the scores for ``run_ids`` using partition pruning, or for all runs if none are given."""
        scores_df = read_partitions(
            self.spark, table_path(self.folder, "run_scores"), "run_id", SCORES_SCHEMA
        )
        return scores_df.where(col("run_id").isin(*run_ids)) if run_ids else scores_df

    def _append(self, table: str, schema: str, rows: Sequence[tuple]) -> None:
        if rows:
            df = create_local_dataframe(self.spark, rows, schema).coalesce(1)
            with _APPEND_LOCK:
                df.write.parquet(table_path(self.folder, table), "append")
