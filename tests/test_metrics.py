import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from riskframe.operators import ranking, thresholds
from riskframe.operators.joins import union_all
from riskframe.plans.evaluation import read_report_table, write_report
from riskframe.queries import evaluation
from riskframe.settings import EvaluationSettings
from tests import brute_force, made_up
from tests.support import assert_same_rows

RUN_KEYS = ["run_id"]


def noisy_scores(n_rows: int, fraud_rate: float) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(n_rows)
    labels = (rng.random(n_rows) < fraud_rate).astype(int)
    return labels, 1 / (1 + np.exp(1 - 2 * labels - rng.normal(size=n_rows)))


def union_run_scores(spark, runs: dict):
    return union_all(
        [made_up.scored(spark, *run, run_id=name) for name, run in runs.items()]
    )


def test_rank_metrics_match_brute_force(spark, many_partitions):
    labels, scores = noisy_scores(1500, 0.1)
    runs = {
        "distinct": (labels, scores),
        "tied": (labels, scores.round(1)),
        "constant": (labels, np.zeros(1500)),
        "perfect": ([0, 0, 1, 1], [0.1, 0.2, 0.9, 0.8]),
        "no fraud": ([0, 0], [0.1, 0.2]),
        "only fraud": ([1], [1.0]),
    }
    expected = [
        (name, brute_force.roc_auc(*run), brute_force.average_precision(*run))
        for name, run in runs.items()
    ]
    assert_same_rows(
        ranking.rank_metrics(union_run_scores(spark, runs), RUN_KEYS).drop(
            "n_rows", "positives"
        ),
        expected,
    )


def test_approx_rank_metrics_are_within_tolerance_for_clustered_scores(spark):
    labels, scores = noisy_scores(20_000, 0.2)
    distributions = {
        "plain": scores,
        "low": scores * 1e-12,
        "high": 1 - 1e-9 * (1 - scores),
        "tied": scores.round(2),
    }
    runs = {name: (labels, values) for name, values in distributions.items()} | {
        "no fraud": ([0, 0], [0.1, 0.2])
    }
    scored = union_run_scores(spark, runs)
    assert_same_rows(
        ranking.approx_rank_metrics(scored, RUN_KEYS),
        ranking.rank_metrics(scored, RUN_KEYS),
        tolerance=1e-3,
    )


def test_approx_rank_metrics_are_exact_with_few_positives(spark, data_dir):
    assert_same_rows(
        evaluation.approx_rank_metrics(spark, data_dir),
        evaluation.rank_metrics(spark, data_dir),
    )


def test_bootstrap_interval_contains_exact_metric_for_each_run(spark, data_dir):
    runs = dict(
        iter(pd.read_parquet(f"{data_dir}/run_scores.parquet").groupby("run_id"))
    )
    intervals = evaluation.bootstrap_interval(spark, data_dir).collect()
    assert len(intervals) == 2 * len(runs)
    for run_id, metric, estimate, lower, upper in intervals:
        assert estimate == pytest.approx(
            getattr(brute_force, metric)(runs[run_id].label, runs[run_id].score)
        )
        assert (
            (lower, upper) == (None, None)
            if estimate is None
            else 0 <= lower <= estimate <= upper <= 1
        )


def test_recall_at_top_rounds_row_count_half_to_even(spark):
    scored = made_up.scored(spark, [1] * 4 + [0] * 6, np.linspace(1, 0, 10))
    assert_same_rows(
        ranking.recall_at_top(scored, [1, 25, 35]),
        [(1, 1, 1, 0.25), (25, 2, 2, 0.5), (35, 4, 4, 1.0)],
    )


def test_threshold_metrics_return_zero_on_zero_division(spark):
    result = thresholds.threshold_metrics(
        made_up.scored(spark, [0, 0, 0, 1], [0.25] * 4)
    )
    assert_same_rows(result, [(0, 0, 1, 3, 0.0, 0.0, 0.0, 0.0, 0.1875)])


def test_best_thresholds_break_ties_by_lowest_threshold(spark):
    runs = {
        "separable": ([0, 0, 1, 1], [0.1, 0.2, 0.8, 0.99]),
        "no fraud": ([0], [0.01]),
    }
    best = thresholds.best_thresholds(
        thresholds.threshold_sweep(union_run_scores(spark, runs), by=RUN_KEYS), RUN_KEYS
    )
    grid = thresholds.threshold_grid(100)
    assert_same_rows(
        best,
        [
            ("separable", grid[20], 1.0, grid[20], 0.0),
            ("no fraud", 0.5, 0.0, grid[1], 0.0),
        ],
    )


def test_risk_level_reflects_distance_from_threshold(spark):
    scored = made_up.scored(spark, [0] * 4, [0.5, 0.25, 0.875, 1.0]).withColumnRenamed(
        "score", "probability"
    )
    decisions = thresholds.with_decision_columns(scored, 0.5).select(
        "is_fraud", "risk_level"
    )
    assert_same_rows(
        decisions,
        [(True, "critical"), (False, "high"), (True, "medium"), (True, "low")],
    )


def test_write_report_overwrites_only_matching_run(spark, tmp_path):
    settings = EvaluationSettings(resamples=0, min_segment_rows=50)
    runs = {"007": noisy_scores(80, 0.3), "other/run": noisy_scores(90, 0.3)}
    write_report(
        union_run_scores(spark, runs).withColumn("ProductCD", lit("W")),
        str(tmp_path),
        settings,
    )
    new_scores = union_run_scores(spark, {"007": ([0, 1], [0.2, 0.7])}).withColumn(
        "ProductCD", lit("W")
    )
    summary = write_report(new_scores, str(tmp_path), settings)

    assert_same_rows(summary.select("run_id", "n_val", "roc_auc"), [("007", 2, 1.0)])
    row_counts = (
        read_report_table(spark, str(tmp_path), "calibration")
        .groupBy("run_id")
        .sum("n_rows")
    )
    assert_same_rows(row_counts, [("007", 2), ("other/run", 90)])
    assert_same_rows(
        read_report_table(spark, str(tmp_path), "segments").select("run_id"),
        [("other/run",)],
    )
