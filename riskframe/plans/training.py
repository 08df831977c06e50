"""Training pipeline: split, featurise, fit, evaluate, save, track and register."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.functions import sqltext
from riskframe.models.artifact import RiskModel, SavedModels
from riskframe.models.ensemble import Ensemble
from riskframe.models.learners import fit_trees, fit_with_early_stopping
from riskframe.models.matrix import FoldMatrix, feature_array
from riskframe.operators.experiments import LOGGED_METRICS
from riskframe.operators.promotion import served_versions
from riskframe.operators.ranking import rank_metrics
from riskframe.operators.splits import content_digest, fold_conditions
from riskframe.operators.thresholds import best_thresholds, threshold_sweep
from riskframe.plans.evaluation import ranked_importances, write_report
from riskframe.plans.model_card import write_model_card
from riskframe.schema import FOLD_COLUMN, KEY_COLUMN, LABEL_COLUMN, TRAIN, VALIDATION
from riskframe.session import run_concurrently
from riskframe.settings import RANK_METRICS, Settings
from riskframe.sources.registry import Registry
from riskframe.sources.storage import checkpoint, create_local_dataframe
from riskframe.sources.tables import Payments
from riskframe.sources.tracker import Run, Tracker

OUTCOME_TYPES = {
    **dict.fromkeys(("n_train", "n_val"), "bigint"),
    "fraud_rate": "double",
    **dict.fromkeys(("n_features", "rounds"), "int"),
    **dict.fromkeys((*RANK_METRICS, "best_threshold"), "double"),
    "outcome": "string",
    "model_version": "int",
}


class Project:
    """A team's workspace, containing its experiment tracker, model registry, saved models and reports.

    ``runs`` and ``versions`` provide read-only history from an existing tracker and registry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame | None = None,
        versions: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tracker = Tracker(spark, f"{folder}/tracker", runs)
        self.registry = Registry(spark, f"{folder}/registry", versions)
        self.reports = f"{folder}/reports"

    def model_folder(self, run_id: str) -> str:
        """Return the path to a run's model artifact."""
        return f"{self.folder}/models/{run_id}"

    def load_versions(self, versions: DataFrame) -> SavedModels:
        """Load the artifacts of the given registry versions for scoring."""
        return SavedModels.load(versions, self.model_folder)

    def served_model(self, name: str) -> RiskModel:
        """Load the artifact of the version that the registry serves under ``name``."""
        served_version = (
            served_versions(self.registry.versions())
            .where(col("model_name") == name)
            .first()
        )
        if served_version is None:
            raise LookupError(f"the registry serves no version of {name!r}")
        return RiskModel.load(self.model_folder(served_version.run_id))


@dataclass(frozen=True)
class TrainedModel:
    """A trained model with its validation ``scores`` and best F1.

    With early stopping, ``history`` holds per-round metrics and ``all_trees`` includes trees past the best round.
    """

    model: RiskModel
    scores: DataFrame
    best_f1: float
    history: Sequence[Row]
    all_trees: Ensemble
    seconds: float


def train_model(matrix: FoldMatrix, settings: Settings) -> TrainedModel:
    """Fit on the train fold and select the threshold that maximises F1 on the validation fold."""
    start_time = time.monotonic()
    if settings.stops_early:
        ensemble, all_trees, _, history = fit_with_early_stopping(
            matrix, settings.model, settings.stopping
        )
    else:
        ensemble = fit_trees(matrix, settings.model).export(matrix.rows.sparkSession)
        all_trees, history = ensemble, []
    elapsed_seconds = time.monotonic() - start_time
    scored = matrix.validation.withColumn(
        "score", ensemble.probability(feature_array())
    )
    scores = checkpoint(scored.drop("features", FOLD_COLUMN))
    best = best_thresholds(threshold_sweep(scores, settings.evaluation)).first()
    model = RiskModel(matrix.feature_model, ensemble, best.best_threshold)
    return TrainedModel(
        model, scores, best.best_f1, history, all_trees, elapsed_seconds
    )


def create_run(settings: Settings, purpose: str = "train") -> Run:
    """Create a run record with a name, parameters and tags derived from the settings."""
    tags = {"experiment": settings.experiment, "kind": settings.model.kind}
    return Run(
        f"{settings.model_name}_{purpose}_s{settings.model.seed}",
        settings.as_params(),
        tags,
    )


def to_metric_entries(history: Sequence[Row]) -> list[tuple[str, int, float | None]]:
    """Convert per-round metrics to ``(name, round, value)`` tracker entries."""
    prefixes = {TRAIN: "train", VALIDATION: "val"}
    return [
        (f"{prefixes[row.fold]}/{name}", row.round_no, value)
        for row in history
        for name, value in (
            ("auc", row.roc_auc),
            ("average_precision", row.average_precision),
        )
    ]


def save_run(
    project: Project, run: Run, trained: TrainedModel, model_name: str
) -> None:
    """Save a run's artifact and scores, and update its metrics, tags and history.

    The ``model_name`` tag makes a run eligible for registration, so it is set only after the artifact is saved.
    """
    validation_metrics, *_ = run_concurrently(
        project.spark,
        lambda: rank_metrics(trained.scores).first(),
        lambda: trained.model.save(project.model_folder(run.run_id)),
        lambda: project.tracker.save_scores(
            trained.scores.withColumn("run_id", lit(run.run_id))
        ),
    )
    metrics = {
        "roc_auc": validation_metrics.roc_auc,
        "average_precision": validation_metrics.average_precision,
        "f1_best": trained.best_f1,
        "best_iteration": len(trained.model.ensemble.trees),
        "elapsed_s": trained.seconds,
    }
    run.metrics.update({LOGGED_METRICS[name]: value for name, value in metrics.items()})
    run.tags.update(model_name=model_name, threshold=repr(trained.model.getThreshold()))
    run.history = to_metric_entries(trained.history)


def write_training_report(
    trained: TrainedModel,
    matrix: FoldMatrix,
    run_id: str,
    folder: str,
    settings: Settings,
) -> DataFrame:
    """Write the full evaluation report for a newly trained model."""
    importances = ranked_importances(
        matrix.rows.sparkSession, trained.model.ensemble.split_counts()
    )
    return write_report(
        checkpoint(trained.scores.withColumn("run_id", lit(run_id))),
        folder,
        settings.evaluation,
        extra_tables={
            "feature_importance": lambda: importances.withColumn("run_id", lit(run_id))
        },
        facts={
            "model_name": settings.model_name,
            "split_strategy": settings.split.strategy,
            "n_train": matrix.size(TRAIN),
            "n_features": len(matrix.names),
        },
    )


def train_and_save(
    project: Project, run: Run, matrix: FoldMatrix, settings: Settings
) -> TrainedModel:
    """Train a model, save its artifact, model card, scores and report, and update the run record."""
    trained = train_model(matrix, settings)
    _, digests, report = run_concurrently(
        project.spark,
        lambda: save_run(project, run, trained, settings.model_name),
        content_digest(matrix.rows, [FOLD_COLUMN]).collect,
        lambda: write_training_report(
            trained, matrix, run.run_id, project.reports, settings
        ).first(),
    )
    write_model_card(
        project.spark, project.model_folder(run.run_id), trained.model, report, settings
    )
    run.tags.update({f"{row.fold}_digest": row.digest for row in digests})
    return trained


def submit_for_promotion(
    project: Project, run: Run, settings: Settings
) -> dict[str, object]:
    """Apply the quality gate to a tracked run and return its ``rounds``, metrics, ``outcome`` and ``model_version``.

    The outcome is ``champion``, ``challenger`` or ``rejected``. A previously registered run keeps its version,
    and is ``superseded`` if its alias has since been reassigned.
    """
    versions = project.registry.offer(
        project.tracker.runs(), settings.gate, [run.run_id]
    )
    version = versions.where(col("run_id") == run.run_id).first()
    return {
        "rounds": int(run.metrics[LOGGED_METRICS["best_iteration"]]),
        **{name: run.metrics.get(LOGGED_METRICS[name]) for name in RANK_METRICS},
        "outcome": next(iter(version.aliases), "superseded") if version else "rejected",
        "model_version": version.model_version if version else None,
    }


def issue_model(
    payments: Payments, project: Project, settings: Settings = Settings()
) -> DataFrame:
    """Train a boosted model with early stopping, save it with its model card, and reload it for verification.

    Returns every validation row, including duplicates. ``score`` comes from applying the reloaded artifact to the raw
    row, and ``last_score`` uses all trees up to the stopping round. The best and last rounds and their AUCs are the
    values recorded during training.
    """
    settings = settings.changed(model={"kind": "boosted"}, stopping={"enabled": True})
    run = create_run(settings)
    with project.tracker.recording(run):
        matrix = FoldMatrix.of_payments(payments, settings)
        trained = train_and_save(project, run, matrix, settings)
    artifact = RiskModel.load(project.model_folder(run.run_id))
    validation = payments.where(
        fold_conditions(payments.transactions, settings.split)[VALIDATION]
    )
    rounds = {
        "best": len(artifact.ensemble.trees),
        "last": len(trained.all_trees.trees),
    }
    return artifact.feature_model.matrix(validation, [KEY_COLUMN, LABEL_COLUMN]).select(
        KEY_COLUMN,
        LABEL_COLUMN,
        artifact.ensemble.probability("features").alias("score"),
        trained.all_trees.probability("features").alias("last_score"),
        lit(matrix.size(TRAIN)).cast("bigint").alias("n_train"),
        *(lit(round_no).alias(f"{name}_round") for name, round_no in rounds.items()),
        *(
            lit(trained.history[round_no - 1].roc_auc)
            .cast("double")
            .alias(f"{name}_auc")
            for name, round_no in rounds.items()
        ),
    )


def train_and_register(
    payments: Payments, project: Project, settings: Settings = Settings()
) -> DataFrame:
    """Run the full training pipeline on raw payments and submit the model to the registry.

    The ``outcome`` is ``champion``, ``challenger`` or, if the model fails the quality gate, ``rejected``. A failed
    or interrupted run is recorded as aborted and registers nothing.
    """
    run = create_run(settings)
    with project.tracker.recording(run):
        matrix = FoldMatrix.of_payments(payments, settings)
        trained = train_and_save(project, run, matrix, settings)
    summary = submit_for_promotion(project, run, settings) | {
        "n_train": matrix.size(TRAIN),
        "n_val": matrix.size(VALIDATION),
        "fraud_rate": matrix.size(VALIDATION, 1) / matrix.size(VALIDATION),
        "n_features": len(matrix.names),
        "best_threshold": trained.model.getThreshold(),
    }
    return create_local_dataframe(
        project.spark,
        [[summary[name] for name in OUTCOME_TYPES]],
        sqltext.ddl(OUTCOME_TYPES),
    )
