"""Tests for peak executor memory and disk usage in studies that fit many models."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from riskframe.models import learners
from riskframe.models import matrix as matrices
from riskframe.operators.splits import train_and_validation
from riskframe.plans import ablation
from riskframe.plans.training import Project
from riskframe.queries import training
from riskframe.session import cache_bytes
from riskframe.sources.storage import checkpoint, lean_checkpoint, temporary_checkpoints
from riskframe.sources.tables import read_labelled_payments

TINY_SETTINGS = training.UNSTOPPED.changed(
    search={"trials": 3},
    model={"trees": 2, "max_depth": 2, "min_leaf_rows": 20},
    evaluation={"resamples": 0},
)


@pytest.fixture
def crowding(monkeypatch) -> list[int]:
    """Limit the cache to a single fit and record the number of concurrent fits as each one starts."""
    running = set()
    concurrency_counts = []
    original_fit = GBTClassifier.fit

    def spy_fit(estimator, df):
        running.add(estimator.uid)
        concurrency_counts.append(len(running))
        time.sleep(0.3)
        try:
            return original_fit(estimator, df)
        finally:
            running.remove(estimator.uid)

    monkeypatch.setattr(matrices, "cache_bytes", lambda _: 1000)
    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    return concurrency_counts


@pytest.fixture
def study(spark, narrow_dir, tmp_path) -> tuple:
    return (
        read_labelled_payments(spark, narrow_dir),
        Project(spark, str(tmp_path)),
        TINY_SETTINGS,
    )


def get_checkpoint_path(df) -> Path:
    return Path(urlparse(df._jdf.logicalPlan().rdd().getCheckpointFile().get()).path)


@pytest.fixture
def matrix_folders(monkeypatch) -> list[Path]:
    """Record the checkpoint paths of every matrix built by `FoldMatrix.of_folds`."""
    paths = []
    original_of_folds = matrices.FoldMatrix.of_folds

    def spy_of_folds(*args):
        matrix = original_of_folds(*args)
        paths.extend(
            [get_checkpoint_path(matrix.rows), get_checkpoint_path(matrix.validation)]
        )
        return matrix

    monkeypatch.setattr(matrices.FoldMatrix, "of_folds", spy_of_folds)
    return paths


def test_concurrent_fits_share_half_of_cache(spark):
    row_capacity = cache_bytes(spark) // (4 * 100)
    assert [
        matrices.max_concurrent_fits(spark, n_rows, 100)
        for n_rows in (row_capacity // 9, row_capacity // 3, 50 * row_capacity)
    ] == [4, 1, 1]


def test_lean_checkpoint_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    files_before = {
        path for local_dir in local_dirs for path in Path(local_dir).glob("*/shuffle_*")
    }
    checkpointed_df = lean_checkpoint(spark.range(100).repartition(3).distinct())
    assert {
        path for local_dir in local_dirs for path in Path(local_dir).glob("*/shuffle_*")
    } <= files_before
    assert checkpointed_df.count() == 100


def test_temporary_checkpoints_remove_only_their_own_files(spark):
    with temporary_checkpoints() as create_temp_checkpoint:
        temporary_df = create_temp_checkpoint(spark.range(10))
        persistent_df = checkpoint(temporary_df.where("id < 4"))
        create_temp_checkpoint(persistent_df)
        assert get_checkpoint_path(temporary_df).exists()
    assert not get_checkpoint_path(temporary_df).exists() and persistent_df.count() == 4


def test_experiment_arms_run_sequentially_when_memory_is_limited(
    spark, narrow_dir, crowding
):
    assert training.run_seed_experiment(
        spark, narrow_dir, TINY_SETTINGS, seeds=[40]
    ).count() == 2 and crowding == [1, 1]


def test_tuning_trials_run_sequentially_when_memory_is_limited(
    spark, narrow_dir, crowding
):
    assert (
        training.tune_hyperparameters(spark, narrow_dir, TINY_SETTINGS).count() == 3
        and crowding == [1] * 4
    )


def test_ablation_variants_run_sequentially_when_memory_is_limited(study, crowding):
    assert ablation.feature_ablation(
        *study, [40], ["v_features"]
    ).count() == 2 and crowding == [1, 1]


def test_forest_tree_batches_run_sequentially_when_memory_is_limited(
    spark, narrow_dir, crowding, monkeypatch
):
    monkeypatch.setattr(learners, "TREES_PER_GROVE", 1)
    assert training.train_forest(
        spark, narrow_dir, TINY_SETTINGS
    ).first().n_trees == 2 and crowding == [1, 1]
