"""Comparison reports for tracked runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.operators.blending import seed_bag
from riskframe.operators.experiments import (
    deduplicate_runs,
    paired_test,
    seed_pairs,
    variant_summary,
)
from riskframe.session import run_concurrently
from riskframe.sources.results import write_result
from riskframe.sources.storage import checkpoint


def compare_runs(
    runs: DataFrame, scores: DataFrame, folder: str, experiment: str | None = None
) -> DataFrame:
    """Write the run table, variant summary and seed bagging results as CSV, and return the run table."""
    run_table = checkpoint(deduplicate_runs(runs, experiment))
    run_concurrently(
        runs.sparkSession,
        lambda: write_result(run_table, f"{folder}/runs", "csv"),
        lambda: write_result(
            variant_summary(run_table), f"{folder}/variant_summary", "csv"
        ),
        lambda: write_result(seed_bag(run_table, scores), f"{folder}/seed_bag", "csv"),
    )
    return run_table


def compare_with_control(
    runs: DataFrame,
    folder: str,
    control: str,
    candidates: Sequence[str] = (),
    variants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pair candidate experiments (default: all) with the control by seed, write the pairs and run a paired test."""
    pairs = seed_pairs(deduplicate_runs(runs), control, variants)
    if candidates:
        pairs = pairs.where(col("experiment").isin(*candidates))
    return paired_test(write_result(pairs, f"{folder}/seed_pairs"))
