"""Train gradient-boosted trees and random forests with MLlib, with early stopping on a ranking metric."""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, element_at, expr, least, lit, when

from riskframe.functions import sqltext
from riskframe.models.ensemble import Ensemble, StoredTree
from riskframe.models.matrix import FoldMatrix, feature_array, max_concurrent_fits
from riskframe.operators.sampling import stratified_cap, uniform_sample
from riskframe.operators.score_arrays import rank_metrics_by_position
from riskframe.schema import FOLD_COLUMN, TRAIN, VALIDATION
from riskframe.session import map_concurrently
from riskframe.settings import RANK_METRICS, ModelSettings, Settings, StoppingSettings
from riskframe.sources.storage import checkpoint, new_scratch_path

logger = logging.getLogger(__name__)

# Declaring both classes saves MLlib a scan and lets it fit data that contains only one class.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# MLlib stores a sample count per row and tree, so large forests are trained as smaller sub-forests.
TREES_PER_GROVE = 125

# Larger folds support more rounds. At this size or above, validation is unlikely to peak within `patience` rounds.
LARGE_FOLD_ROWS = 100_000

# Each row holds one score per round in a block, so this limits checkpoint and shuffle size.
ROUNDS_PER_BLOCK = 64
ROUNDS_SCHEMA = (
    "fold string, round_no int, n_rows bigint, roc_auc double, average_precision double"
)


def class_weights(
    class_weight: float | str, n_negative: int, n_positive: int
) -> tuple[float, float]:
    """Return the (legitimate, fraud) class weights.

    ``ratio`` and ``balanced`` both give the classes equal total weight: ``ratio`` upweights fraud, while
    ``balanced`` preserves the overall total.
    """
    if not isinstance(class_weight, str):
        return 1.0, float(class_weight)
    if not (n_negative and n_positive):
        return 1.0, 1.0
    if class_weight == "ratio":
        return 1.0, n_negative / n_positive
    return (n_negative + n_positive) / (2 * n_negative), (n_negative + n_positive) / (
        2 * n_positive
    )


@dataclass(frozen=True)
class FittedTrees:
    """Fitted MLlib models that form one ensemble, and their feature names.

    ``parts`` holds a single model for boosted trees, or one per sub-forest for a random forest.
    """

    parts: Sequence[GBTClassificationModel | RandomForestClassificationModel]
    names: Sequence[str]

    @property
    def _shares(self) -> list[float]:
        tree_counts = [part.getNumTrees for part in self.parts]
        return [n_trees / sum(tree_counts) for n_trees in tree_counts]

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``score``, the fraud probability."""
        scored_df = rows.withColumn("score", lit(0.0))
        for part, weight in zip(self.parts, self._shares):
            cumulative_score = least(
                col("score") + weight * vector_to_array("probability")[1], lit(1.0)
            )
            scored_df = part.transform(scored_df).select(
                *rows.columns, cumulative_score.alias("score")
            )
        return scored_df.drop("features")

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances."""
        importances = np.average(
            [part.featureImportances.toArray() for part in self.parts],
            axis=0,
            weights=self._shares,
        )
        return dict(zip(self.names, importances.tolist()))

    def importances_through(self, spark: SparkSession, rounds: int) -> dict[str, float]:
        """Return the feature importances of a boosted model's first ``rounds`` trees."""
        splits_df = _read_saved_nodes(spark, self.parts[0]).where(
            f"treeID < {rounds} AND leftChild >= 0"
        )
        gains = dict(
            splits_df.groupBy("split.featureIndex")
            .agg(expr("sum(gain * impurityStats[0])"))
            .collect()
        )
        total_gain = sum(gains.values()) or 1.0
        return {
            name: gains.get(feature_index, 0.0) / total_gain
            for feature_index, name in enumerate(self.names)
        }

    def export(self, spark: SparkSession) -> Ensemble:
        """Convert the model to an equivalent ``Ensemble``."""
        kind = (
            "boosted" if isinstance(self.parts[0], GBTClassificationModel) else "forest"
        )
        trees = (
            tree for part in self.parts for tree in self._stored_trees(spark, part)
        )
        return Ensemble.from_stored(kind, 0.0, trees, self.names)

    def _stored_trees(self, spark: SparkSession, part: Model) -> Iterator[StoredTree]:
        if isinstance(part, GBTClassificationModel):
            # MLlib's boosting margin is half the log-odds.
            leaf_value_expr = (
                f"2 * {sqltext.numbers(part.treeWeights)}[treeID] * prediction"
            )
        else:
            leaf_value_expr = "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0)"
        nodes = _read_saved_nodes(spark, part).selectExpr(
            "treeID",
            "id",
            f"get({sqltext.texts(self.names)}, split.featureIndex) AS feature",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
            "string(NULL) AS category",
            "leftChild AS left_child",
            "rightChild AS right_child",
            f"{leaf_value_expr} AS leaf_value",
            "rawCount AS cover",
        )
        nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
        root_offsets = np.flatnonzero(nodes["id"].to_numpy() == 0).tolist()
        return (
            nodes[start:stop].to_pylist()
            for start, stop in zip(root_offsets, [*root_offsets[1:], len(nodes)])
        )


def _read_saved_nodes(spark: SparkSession, model: Model) -> DataFrame:
    """Save an MLlib ensemble and read back one row per node. Only the saved format exposes cover and gain."""
    model_path = new_scratch_path(spark, "trees")
    model.write().session(spark).save(model_path)
    return spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")


def fit_rows(
    rows: DataFrame,
    names: Sequence[str],
    settings: ModelSettings,
    weights: tuple[float, float] = (1.0, 1.0),
) -> FittedTrees:
    """Fit a model on the ``label`` and ``features`` columns, with class ``weights`` for labels 0 and 1."""
    params = {
        "weightCol": "weight",
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInstancesPerNode": settings.min_leaf_rows,
        "subsamplingRate": settings.row_share,
        "featureSubsetStrategy": repr(float(settings.column_share)),
    }
    if settings.kind == "boosted":
        params |= {"maxIter": settings.trees, "stepSize": settings.learning_rate}
        estimators = [GBTClassifier(seed=settings.seed, **params)]
    else:
        subforests = np.array_split(
            range(settings.trees), math.ceil(settings.trees / TREES_PER_GROVE)
        )
        # MLlib adds the partition index to its seed, so sub-forest seeds must not be close together.
        seeds = [
            settings.seed,
            *random.Random(settings.seed).sample(range(2**30), len(subforests) - 1),
        ]
        estimators = [
            RandomForestClassifier(numTrees=len(tree_ids), seed=seed, **params)
            for tree_ids, seed in zip(subforests, seeds)
        ]
    train_df = rows.select(
        col("label").cast("double").alias("label", metadata=_TWO_CLASSES),
        when(col("label") == 1, weights[1]).otherwise(weights[0]).alias("weight"),
        "features",
    )
    spark = rows.sparkSession
    parallelism = (
        max_concurrent_fits(spark, rows.count(), len(names) + TREES_PER_GROVE)
        if len(estimators) > 1
        else 1
    )
    return FittedTrees(
        map_concurrently(
            spark, lambda estimator: estimator.fit(train_df), estimators, parallelism
        ),
        names,
    )


def fit_trees(matrix: FoldMatrix, settings: ModelSettings) -> FittedTrees:
    """Fit a model on the full training fold without reading any validation rows."""
    if not matrix.size(TRAIN):
        raise ValueError("the train fold is empty")
    weights = class_weights(
        settings.class_weight, matrix.size(TRAIN, 0), matrix.size(TRAIN, 1)
    )
    return fit_rows(matrix.train, matrix.names, settings, weights)


class RoundEvaluator:
    """Computes exact AUC and average precision per ``fold`` and boosting round, as ``ROUNDS_SCHEMA`` rows.

    Rounds are evaluated in blocks. Until ``last_round`` is reached, each block checkpoints every row's inputs and
    cumulative margin for the next, so the rows are computed once and each tree is evaluated once per row.
    """

    def __init__(self, rows: DataFrame, inputs: Column, last_round: int) -> None:
        self._carried = rows.select(
            FOLD_COLUMN, "label", inputs.alias("inputs"), lit(0.0).alias("margin")
        )
        self._last_round = last_round
        self._measured = 0

    def measure(self, model: Ensemble) -> Iterator[Row]:
        """Lazily yield metrics for rounds not yet evaluated. ``model`` must start with the previous call's trees."""
        while self._measured < len(model.trees):
            block = slice(
                self._measured, min(self._measured + ROUNDS_PER_BLOCK, len(model.trees))
            )
            margins = model.running_sums("inputs", col("margin"), block).alias("sums")
            margins_df = self._carried.select(
                FOLD_COLUMN,
                "label",
                margins,
                *(["inputs"] if block.stop < self._last_round else []),
            )
            margins_df = checkpoint(margins_df)
            self._carried, self._measured = (
                margins_df.withColumn("margin", element_at("sums", -1)),
                block.stop,
            )

            # Round to 9 decimals so floating-point error does not break ties.
            metrics_df = rank_metrics_by_position(
                margins_df, "sums", FOLD_COLUMN, decimals=9
            )
            metrics_df = metrics_df.selectExpr(
                FOLD_COLUMN,
                f"position + {block.start + 1} AS round_no",
                "n_rows",
                *RANK_METRICS,
            )
            yield from sorted(
                metrics_df.collect(), key=lambda row: (row.round_no, row.fold)
            )


def compute_round_metrics(
    model: Ensemble, rows: DataFrame, inputs: Column
) -> Iterator[Row]:
    """Evaluate every round of a trained model with a ``RoundEvaluator``."""
    return RoundEvaluator(rows, inputs, len(model.trees)).measure(model)


class EarlyStoppingResult(NamedTuple):
    """A boosted model truncated at its ``best`` and ``last`` rounds, with per-round metrics.

    ``fitted`` holds the underlying MLlib model, which may include rounds past the stopping point.
    """

    best: Ensemble
    last: Ensemble
    fitted: FittedTrees
    history: Sequence[Row]


def fit_with_early_stopping(
    matrix: FoldMatrix, settings: ModelSettings, stopping: StoppingSettings
) -> EarlyStoppingResult:
    """Fit boosted trees until the validation metric has not improved for ``patience`` rounds.

    The history lists validation metrics up to the stopping round, then training metrics if requested. MLlib can
    neither monitor a ranking metric nor resume training, but a longer fit with the same seed starts with the same
    trees. So start with a short fit and refit with twice the best round so far until early stopping triggers.
    A fit that is too short must be redone from scratch, so on a large fold the first fit allows for a best round of
    ``2 * patience`` rather than ``patience``. Fit lengths affect only the runtime, not the result.
    """
    spark = matrix.rows.sparkSession
    validation_df = matrix.validation
    if not matrix.size(VALIDATION):
        raise ValueError("the validation fold is empty")
    if stopping.validation_rows:
        validation_df = checkpoint(
            stratified_cap(validation_df, stopping.validation_rows, label="label")
        )

    evaluator = RoundEvaluator(validation_df, feature_array(), settings.trees)
    history = []
    best_round = 1
    min_rounds = (3 if matrix.size(TRAIN) >= LARGE_FOLD_ROWS else 2) * stopping.patience
    while len(history) < min(best_round + stopping.patience, settings.trees):
        rounds = max(2 * best_round, min_rounds)
        # When close to the maximum, train all rounds rather than risk needing both fits.
        rounds = settings.trees if 3 * rounds > 2 * settings.trees else rounds
        fitted = fit_trees(matrix, replace(settings, trees=rounds))
        model = fitted.export(spark)
        for round_metrics in evaluator.measure(model):
            history.append(round_metrics)
            if (round_metrics[stopping.metric] or 0) > (
                history[best_round - 1][stopping.metric] or 0
            ):
                best_round = len(history)
            if len(history) == best_round + stopping.patience:
                break
        logger.info(
            "fitted %d rounds; the best of %d measured is round %d",
            rounds,
            len(history),
            best_round,
        )
    last_model = model.first(len(history))
    if stopping.watch_train:
        train_df = (
            checkpoint(uniform_sample(matrix.train, stopping.train_rows))
            if stopping.train_rows
            else matrix.train
        )
        history += compute_round_metrics(last_model, train_df, feature_array())
    return EarlyStoppingResult(model.first(best_round), last_model, fitted, history)


class ValidationResult(NamedTuple):
    """Validation rows with their ``score``, the number of trees retained, and any early stopping history."""

    scores: DataFrame
    rounds: int
    history: Sequence[Row] = ()


def fit_and_validate(matrix: FoldMatrix, settings: Settings) -> ValidationResult:
    """Fit with optional early stopping and score the validation fold, for studies that do not need the model."""
    if not settings.stops_early:
        return ValidationResult(
            fit_trees(matrix, settings.model).score(matrix.validation),
            settings.model.trees,
        )
    model, *_, history = fit_with_early_stopping(
        matrix, settings.model, replace(settings.stopping, watch_train=False)
    )
    scored_df = matrix.validation.withColumn(
        "score", model.probability(feature_array())
    ).drop("features")
    return ValidationResult(scored_df, len(model.trees), history)


def fit_importances(matrix: FoldMatrix, settings: Settings) -> dict[str, float]:
    """Fit with optional early stopping and return the feature importances of the retained trees."""
    if not settings.stops_early:
        return fit_trees(matrix, settings.model).importances()
    result = fit_with_early_stopping(
        matrix, settings.model, replace(settings.stopping, watch_train=False)
    )
    return result.fitted.importances_through(
        matrix.rows.sparkSession, len(result.best.trees)
    )
