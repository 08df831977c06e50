"""Queries that train models on the labelled payments and run inference with them.

Every query fits full-size models unless its ``settings`` say otherwise. See ``previews`` for shorter runs of most.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.artifact import RiskModel
from riskframe.models.learners import ROUNDS_SCHEMA, fit_and_validate, fit_importances
from riskframe.models.matrix import FoldMatrix
from riskframe.operators.joins import deduplicate_by_key
from riskframe.operators.promotion import served_versions
from riskframe.plans import ablation, seed_experiment, studies, training, tuning
from riskframe.plans.calls import answer_calls
from riskframe.plans.evaluation import ranked_importances
from riskframe.plans.ledger import artifact_for
from riskframe.plans.rebuild import rebuild
from riskframe.plans.training import Project
from riskframe.schema import (
    FOLD_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
    TRAIN,
    VALIDATION,
)
from riskframe.settings import DISABLED_QUALITY_GATE, Settings
from riskframe.sources.deliveries import Delivery
from riskframe.sources.storage import (
    create_local_dataframe,
    new_scratch_path,
    get_shared_root,
)
from riskframe.sources.tables import (
    read_labelled_payments,
    new_payments,
    read_table,
    table_path,
)
from riskframe.streaming.payments import DecisionStream, payment_stream

# Early stopping is disabled so that the validation fold does not influence the model.
UNSTOPPED = Settings().changed(stopping={"enabled": False})


def _build_fold_matrix(
    spark: SparkSession, data_dir: str, settings: Settings
) -> FoldMatrix:
    return FoldMatrix.of_payments(read_labelled_payments(spark, data_dir), settings)


def _project(spark: SparkSession, output: str | None) -> Project:
    return Project(spark, output or new_scratch_path(spark, "project"))


def _open_project_with_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> Project:
    history_tables = read_table(spark, data_dir, "runs"), read_table(
        spark, data_dir, "model_versions"
    )
    return Project(spark, output or new_scratch_path(spark, "project"), *history_tables)


def _validation_scores(
    matrix: FoldMatrix, settings: Settings, tree_count_column: str
) -> DataFrame:
    scored_df, n_trees, _ = fit_and_validate(matrix, settings)
    return deduplicate_by_key(scored_df).selectExpr(
        KEY_COLUMN,
        f"label AS {LABEL_COLUMN}",
        "score",
        f"{matrix.size(TRAIN)}L AS n_train",
        f"{n_trees} AS {tree_count_column}",
    )


def _get_or_train_artifact(
    spark: SparkSession, data_dir: str, settings: Settings, output: str | None
) -> str:
    """Return the artifact path for this data and settings. Without ``output``, it is shared per Spark application."""
    models_dir = (
        output
        or f"{get_shared_root(spark)}/riskframe/models-{spark.sparkContext.applicationId}"
    )
    return artifact_for(read_labelled_payments(spark, data_dir), settings, models_dir)


def train_boosted(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train class-weighted boosted trees and return the validation scores.

    The validation fold is not used to fit the trees, but with early stopping it determines how many are kept.
    """
    return _validation_scores(
        _build_fold_matrix(spark, data_dir, settings), settings, "rounds"
    )


def train_forest(
    spark: SparkSession, data_dir: str, settings: Settings = UNSTOPPED
) -> DataFrame:
    """Train a class-balanced random forest and return the validation scores."""
    forest_settings = settings.changed(
        model={"kind": "forest", "class_weight": "balanced"}
    )
    return _validation_scores(
        _build_fold_matrix(spark, data_dir, settings), forest_settings, "n_trees"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit a model and return its normalized impurity-based feature importances in descending order."""
    return ranked_importances(
        spark, fit_importances(_build_fold_matrix(spark, data_dir, settings), settings)
    )


def early_stopped_fit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Fit with early stopping, save the best model and history, and return train and validation AUC per round."""
    settings = settings.changed(
        model={"kind": "boosted"}, stopping={"enabled": True, "watch_train": True}
    )
    project = _project(spark, output)
    run = training.create_run(settings)
    with project.tracker.recording(run):
        trained = training.train_model(
            _build_fold_matrix(spark, data_dir, settings), settings
        )
        training.save_run(project, run, trained, settings.model_name)
    history_df = create_local_dataframe(spark, trained.history, ROUNDS_SCHEMA)
    auc_by_round_df = (
        history_df.groupBy("round_no")
        .pivot(FOLD_COLUMN, [TRAIN, VALIDATION])
        .agg(F.max("roc_auc"))
    )
    return auc_by_round_df.selectExpr(
        "round_no",
        "train AS train_auc",
        "validation AS val_auc",
        f"round_no = {len(trained.model.ensemble.trees)} AS is_best",
        f"{settings.stopping.patience} AS patience",
        f"{settings.model.trees} AS max_rounds",
    )


def train_full_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Train the production model with early stopping, publish it with its model card, and return validation scores."""
    return training.issue_model(
        read_labelled_payments(spark, data_dir), _project(spark, output), settings
    )


def run_seed_experiment(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = UNSTOPPED,
    candidate: Mapping[str, object] | None = None,
    seeds: Sequence[int] = seed_experiment.SEEDS,
    output: str | None = None,
) -> DataFrame:
    """Compare candidate settings (by default ``min_leaf_rows=200``) with the baseline across several seeds."""
    variants = settings, settings.changed(
        **(candidate or {"model": {"min_leaf_rows": 200}})
    )
    payments_df = read_labelled_payments(spark, data_dir)
    project = _project(spark, output)
    return seed_experiment.run_seed_experiment(payments_df, project, *variants, seeds)


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Run the full training pipeline and submit the run to a persisted copy of the model registry."""
    project = _open_project_with_history(spark, data_dir, output)
    return training.train_and_register(
        read_labelled_payments(spark, data_dir), project, settings
    )


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Tune hyperparameters for the best validation AUC, train the final model, and return the trials."""
    trials_df = tuning.tune(
        read_labelled_payments(spark, data_dir), _project(spark, output), settings
    )
    return trials_df.drop(
        "patience", "max_rounds", "best_round", "last_round", "last_auc"
    )


def tune_and_register(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Tune with early stopping, run full training with the best settings, and submit the run to the registry."""
    settings = settings.changed(model={"kind": "boosted"}, stopping={"enabled": True})
    project = _open_project_with_history(spark, data_dir, output)
    return tuning.tune_and_register(
        read_labelled_payments(spark, data_dir), project, settings
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    seeds: Sequence[int] = seed_experiment.SEEDS,
    output: str | None = None,
) -> DataFrame:
    """Measure each feature group's contribution per seed. ``split.max_train_rows`` caps the train fold."""
    return ablation.feature_ablation(
        read_labelled_payments(spark, data_dir),
        _project(spark, output),
        settings,
        seeds,
    )


def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = UNSTOPPED,
    output: str | None = None,
) -> DataFrame:
    """Rank two boosted models, a random forest and their averaging ensemble on the same folds."""
    return studies.compare_model_families(
        read_labelled_payments(spark, data_dir), _project(spark, output), settings
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = UNSTOPPED,
    output: str | None = None,
) -> DataFrame:
    """Return the average precision after training on increasing fractions of the train fold."""
    return studies.learning_curve(
        read_labelled_payments(spark, data_dir), _project(spark, output), settings
    )


def importance_stability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = UNSTOPPED,
    fits: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Return the top 20 features and the stability of their importances across seeds."""
    return studies.importance_stability(
        read_labelled_payments(spark, data_dir), _project(spark, output), settings, fits
    )


def split_strategy_gap(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = UNSTOPPED,
    output: str | None = None,
) -> DataFrame:
    """Measure how much a random split overestimates model performance compared with a temporal split."""
    return studies.split_strategy_gap(
        read_labelled_payments(spark, data_dir), _project(spark, output), settings
    )


def cross_validated_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = UNSTOPPED,
    folds: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Return AUC and average precision per stratified fold, refitting the whole pipeline on the other folds."""
    return studies.cross_validate(
        read_labelled_payments(spark, data_dir),
        _project(spark, output),
        settings,
        folds,
    )


def adversarial_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Run adversarial validation: test whether a random forest can distinguish validation rows from train rows."""
    return studies.adversarial_drift(
        _build_fold_matrix(spark, data_dir, settings),
        output or new_scratch_path(spark, "drift"),
    )


def held_out_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Run adversarial validation on held-out rows, excluding features that leak the fold by construction.

    These are the time features, plus the frequency encodings and card aggregates, which cover only the train rows.
    """
    disabled_features = dict.fromkeys(
        ("time_parts", "cyclical", "frequency_encoding", "card_aggregations"), False
    )
    matrix = _build_fold_matrix(
        spark,
        data_dir,
        settings.changed(
            features=disabled_features | {"excluded_columns": [TIME_COLUMN]}
        ),
    )
    return studies.adversarial_drift(
        matrix, output or new_scratch_path(spark, "drift"), held_out=True
    )


def rebuild_from_raw(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = UNSTOPPED,
    output: str | None = None,
) -> DataFrame:
    """Build, evaluate and save a model from the raw files, reusing any stages already completed in ``output``."""
    delivery = Delivery.from_table(read_table(spark, data_dir, "raw_lines"))
    return rebuild(delivery, output or new_scratch_path(spark, "rebuild"), settings)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Score new payments with a saved model artifact, training it first if it is not in ``output``."""
    artifact_path = _get_or_train_artifact(spark, data_dir, settings, output)
    return RiskModel.load(artifact_path).score(new_payments(spark, data_dir))


def explain_saved_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Explain a saved model's score for each new payment in terms of its engineered features."""
    artifact_path = _get_or_train_artifact(spark, data_dir, settings, output)
    return RiskModel.load(artifact_path).explain(new_payments(spark, data_dir))


def what_if_with_trained_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Train and register a model with the quality gate disabled, then score the logged what-if requests."""
    project = _project(spark, output)
    run = training.create_run(settings)
    with project.tracker.recording(run):
        trained = training.train_model(
            _build_fold_matrix(spark, data_dir, settings), settings
        )
        training.save_run(project, run, trained, settings.model_name)
    versions_df = project.registry.offer(
        project.tracker.runs(), DISABLED_QUALITY_GATE, [run.run_id]
    )
    models = project.load_versions(served_versions(versions_df))
    requests_df = read_table(spark, data_dir, "score_requests").where(
        "overrides IS NOT NULL"
    )
    responses_df = answer_calls(
        requests_df, new_payments(spark, data_dir), models, with_base=True
    )
    return responses_df.select(
        "call_id",
        "status",
        "n_overrides",
        "base_probability",
        "probability",
        "served_model",
    )


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Score a stream of new payments with a saved model, recording every decision for audit."""
    artifact_path = _get_or_train_artifact(spark, data_dir, settings, output)
    stream = DecisionStream(
        spark, artifact_path, output or new_scratch_path(spark, "decisions")
    )
    identity_df = read_table(spark, data_dir, "test_identity")
    stream.start(
        payment_stream(table_path(data_dir, "test_transaction"), identity_df)
    ).awaitTermination()
    return stream.decisions.read().select(
        KEY_COLUMN, "probability", "threshold", "is_fraud"
    )
