"""Queries on experiment tracker runs and the model registry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, desc

from riskframe.operators import blending, experiments, promotion
from riskframe.plans import comparison
from riskframe.plans.publication import (
    RunResults,
    summarise_published_runs,
    diff_release_scores,
)
from riskframe.schema import KEY_COLUMN
from riskframe.sources.publishing import Export, Release, publish
from riskframe.sources.registry import Registry
from riskframe.sources.storage import new_scratch_path
from riskframe.sources.tables import read_registry, read_table
from riskframe.sources.tracker import Tracker


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def store_run_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all scores to a tracker, rewrite the first run to simulate a retry, and aggregate stored scores by run."""
    tracker = Tracker(spark, output or new_scratch_path(spark, "tracker"))
    scores = read_table(spark, data_dir, "run_scores")
    tracker.save_scores(scores)
    tracker.save_scores(
        scores.where(col("run_id") == scores.agg(F.min("run_id")).first()[0])
    )
    stored = tracker.scores()
    return stored.groupBy("run_id").agg(
        count("*").alias("n_rows"),
        count_if(col("label") == 1).alias("positives"),
        F.sum("score").alias("score_sum"),
        F.min(KEY_COLUMN).alias("min_id"),
        F.max(KEY_COLUMN).alias("max_id"),
    )


def publish_run_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish all runs as plain files, republish without aborted runs, and summarise the output consumers see."""
    runs = _runs(spark, data_dir)
    output = output or new_scratch_path(spark, "published")
    results = RunResults.of(runs, read_table(spark, data_dir, "run_scores"))
    results.publish(output, database=database)
    return summarise_published_runs(
        results.publish(output, _get_aborted_run_ids(runs), database)
    )


def _get_aborted_run_ids(runs: DataFrame) -> list[str]:
    return [
        run.run_id
        for run in experiments.flatten_runs(runs)
        .where("is_aborted")
        .select("run_id")
        .collect()
    ]


def republish_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the published scores incrementally and return the changes for each run.

    The first release excludes the latest scored run. The second adds that run and removes
    the aborted runs.
    """
    runs = _runs(spark, data_dir)
    scores = read_table(spark, data_dir, "run_scores")
    output = output or new_scratch_path(spark, "published")
    runs_by_recency = runs.join(scores.select("run_id").distinct(), "run_id").orderBy(
        desc("start_time"), desc("run_id")
    )

    def publish_excluding(run_ids: Sequence[str]) -> Release:
        included_scores = scores.where(~col("run_id").isin(*run_ids))
        return publish(
            spark, output, {"run_scores": Export(included_scores, by="run_id")}
        )

    return diff_release_scores(
        publish_excluding([run.run_id for run in runs_by_recency.take(1)]),
        publish_excluding(_get_aborted_run_ids(runs)),
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run by the parameters that differ from the most common values in its experiment."""
    labelled = experiments.label_variants(_runs(spark, data_dir))
    return labelled.select("run_id", "experiment", "variant", "is_complete")


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    experiment: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate runs by experiment, variant and seed, and write them as CSV with the summary and seed bags."""
    scores = read_table(spark, data_dir, "run_scores")
    return comparison.compare_runs(
        _runs(spark, data_dir),
        scores,
        output or new_scratch_path(spark, "runs"),
        experiment,
    )


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each variant's logged metrics across seeds and flag the best variant per experiment."""
    return experiments.variant_summary(
        experiments.deduplicate_runs(_runs(spark, data_dir))
    )


def ablation_summary(
    spark: SparkSession, data_dir: str, experiment: str = "D_ablation"
) -> DataFrame:
    """Summarise the logged ablation runs by feature group, with metric deltas against the baseline."""
    return experiments.ablation_summary(_runs(spark, data_dir), experiment)


def paired_seed_test(
    spark: SparkSession,
    data_dir: str,
    control: str = "A_baseline",
    candidates: Sequence[str] = (),
    variants: Mapping[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Test whether each candidate experiment significantly outperforms the control, pairing runs by seed."""
    output_dir = output or new_scratch_path(spark, "pairs")
    return comparison.compare_with_control(
        _runs(spark, data_dir), output_dir, control, candidates, variants
    )


def seed_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each variant's scores after averaging them across seeds."""
    run_table = experiments.deduplicate_runs(_runs(spark, data_dir))
    return blending.seed_bag(run_table, read_table(spark, data_dir, "run_scores"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's model families and their mean ensemble by evaluating their stored scores."""
    return blending.leaderboard(
        _runs(spark, data_dir), read_table(spark, data_dir, "run_scores")
    )


def best_iteration(
    spark: SparkSession, data_dir: str, patience: int = 100
) -> DataFrame:
    """Replay early stopping over each run's logged AUC to find its best step and stopping step."""
    curves = experiments.get_latest_metric_values(
        read_table(spark, data_dir, "metric_history")
    )
    return experiments.best_iteration(curves, patience)


def mean_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each variant's logged validation AUC across seeds at each step."""
    run_table = experiments.deduplicate_runs(_runs(spark, data_dir))
    return experiments.mean_curve(
        run_table, read_table(spark, data_dir, "metric_history")
    )


def promote_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the finished runs into a saved copy of the registry and return its versions and aliases."""
    versions = read_table(spark, data_dir, "model_versions")
    registry = Registry(spark, output or new_scratch_path(spark, "registry"), versions)
    return registry.offer(_runs(spark, data_dir)).select(
        "model_name",
        "model_version",
        "run_id",
        "is_new",
        array_contains("aliases", promotion.CHAMPION)
        .eqNullSafe(True)
        .alias("is_champion"),
        array_contains("aliases", promotion.CHALLENGER)
        .eqNullSafe(True)
        .alias("is_challenger"),
    )


def served_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's served version with its threshold, logged metrics and most used features."""
    return promotion.describe_served(
        *read_registry(spark, data_dir), _runs(spark, data_dir)
    )
