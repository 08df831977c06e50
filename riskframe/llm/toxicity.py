"""Toxicity scoring with class-conditional Kneser-Ney language models.

A margin is the per-word log-likelihood under the toxic model minus that under the non-toxic model. Each text has
two: one for the full text and one for its most toxic passage, which cannot be diluted by surrounding benign text.
A monotonic calibration function maps both to a probability. It is fitted on out-of-fold margins, because a model
is far more confident on its training data than on unseen text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import islice, product
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, make_valid_utf8, pmod, when
from pyspark.sql.types import StructType

from riskframe.functions.arrays import to_lists, to_matrix
from riskframe.llm.batches import mix64, slice_text_batches
from riskframe.llm.frames import (
    BROADCAST_VERDICTS,
    map_texts,
    null_to_empty,
    select_aliased,
    seeded_hash,
)
from riskframe.llm.kneser_ney import ClassModels, fit_class_models, tokenize_words
from riskframe.operators.joins import first_per_group
from riskframe.sources.storage import checkpoint, lean_checkpoint, temporary_checkpoints

MARGINS = ("margin", "passage_margin")
CALIBRATION_FOLDS = 3
NEWTON_STEPS = 100
STEP_HALVINGS = 12
# Stop iterating once the relative decrease in loss falls below this tolerance.
LOSS_TOLERANCE = 1e-12
# Prior standard deviation of each margin's slope around the mean slope.
SLOPE_SPREAD = 1.0
SHINGLE_WORDS = 5
SKETCH_SHINGLES = 16

# Computes statistics from a batch of margins and labels. They must be additive over any partitioning of the examples.
SummaryFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration whose log odds are linear in each margin after ``_squash_margin``."""

    slopes: Sequence[float]
    intercept: float
    scales: Sequence[float]

    def probability(self, margins: Sequence[Column]) -> Column:
        """Return the probability that a text with these margins is toxic."""
        terms = (
            slope * _squash_margin(margin, scale)
            for margin, slope, scale in zip(margins, self.slopes, self.scales)
        )
        return 1 / (1 + exp(-sum(terms, self.intercept)))


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and non-toxic language models, and the calibration that maps their margins to a probability."""

    language_models: ClassModels
    passage_words: int
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_entries: int = 2_000_000,
    passage_words: int = 32,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the full text of all labelled documents.

    ``labels`` contains the id and a label, 1 for toxic and 0 for non-toxic; rows with a null id or any other label
    are dropped. Duplicate rows and exact or near-duplicate texts are deduplicated. The model is broadcast, so more
    than ``max_entries`` discriminative words or bigrams raises an error. ``passage_words`` is the passage length,
    typically a sentence or two. If a class is missing, the model scores every text with the smoothed fraction of
    toxic labels.
    """
    if passage_words < 1:
        raise ValueError("passage_words must be positive")
    label_df = select_aliased(labels, id=id_column, label=label_column).where(
        "id IS NOT NULL"
    )
    label_df = label_df.withColumn("label", col("label").try_cast("int")).where(
        "label IN (0, 1)"
    )
    class_sizes = list(
        label_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    texts = select_aliased(docs, id=id_column, text=text_column).join(
        _broadcast_if_small(label_df, sum(class_sizes)), "id"
    )
    fold = pmod(seeded_hash(seed, "fold", "text"), lit(CALIBRATION_FOLDS)).cast("int")

    with temporary_checkpoints() as outer_checkpoint:
        with temporary_checkpoints() as inner_checkpoint:
            deduplicated = inner_checkpoint(
                first_per_group(_with_valid_text(texts), ["id", "label"], ["text"])
            )
            examples = outer_checkpoint(
                _drop_near_duplicates(deduplicated).select(
                    "label", "text", fold.alias("fold")
                )
            )
        *cv_models, final_model = fit_class_models(
            examples, CALIBRATION_FOLDS, max_entries, ratios_only=True
        )
        margins = _compute_margins(
            examples.selectExpr("label AS id", "text", "fold AS model"),
            cv_models,
            passage_words,
        )
        margins = checkpoint(
            margins.where("n_words > 0").selectExpr("id AS label", *MARGINS)
        )
    return ToxicityModel(
        final_model, passage_words, calibrate_rows(margins, class_sizes)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every text in one pass, without a shuffle.

    Returns one row per input row: the id, ``n_words``, the ``MARGINS`` and ``score``, the toxicity probability.

    The score depends only on the text, so duplicate rows and null ids do not affect it. Text without words (null,
    empty or only punctuation) scores 0, and long texts are not truncated. Other columns are ignored, and empty
    input returns an empty result.
    """
    texts = _with_valid_text(select_aliased(docs, id=id_column, text=text_column))
    margins = _compute_margins(
        texts.withColumn("model", lit(0)), [model.language_models], model.passage_words
    )
    probability = model.calibration.probability([col(name) for name in MARGINS])
    scored = margins.withColumn(
        "score", when(col("n_words") > 0, probability).otherwise(0.0)
    )
    return scored.withColumnRenamed("id", id_column)


def _with_valid_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", make_valid_utf8(null_to_empty("text")))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that mostly overlap lower-id examples of the same class, using bottom-k shingle sketches.

    Otherwise a heavily duplicated text would make all of its wording look typical of its class.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = tokenize_words(batch["text"])
            shingles = words.hashes.copy()
            non_initial = words.followers
            for _ in range(SHINGLE_WORDS - 1):
                shingles[non_initial] = (
                    mix64(shingles[non_initial - 1]) + words.hashes[non_initial]
                )
            per_text = np.split(
                shingles.view(np.int64),
                np.searchsorted(words.text, np.arange(1, batch.num_rows)),
            )
            bottom_k = pa.array(
                [np.unique(hashes)[:SKETCH_SHINGLES] for hashes in per_text],
                pa.list_(pa.int64()),
            )
            yield batch.drop_columns("text").append_column("sketch", bottom_k)

    sketches = map_texts(
        examples,
        compute_sketches,
        f"{examples.drop('text').schema.toDDL()}, sketch array<bigint>",
    )
    shingles = sketches.selectExpr(
        "label",
        "struct(id, size(sketch) AS size) AS owner",
        "explode(sketch) AS shingle",
    )
    first_seen = (
        shingles.groupBy("label", "shingle")
        .agg(F.min("owner").alias("owner"))
        .select("label", "owner.*")
    )
    novel = lean_checkpoint(
        first_seen.groupBy("id", "label", "size").count().where("2 * count > size")
    )
    return examples.join(
        _broadcast_if_small(novel.select("id", "label"), novel.count()),
        ["id", "label"],
        "left_semi",
    )


def _broadcast_if_small(keys: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a small key table to avoid shuffling the texts, or a sort-merge join otherwise."""
    return keys.hint("broadcast" if n_rows <= BROADCAST_VERDICTS else "merge")


def _compute_margins(
    rows: DataFrame, models: Sequence[ClassModels], passage_words: int
) -> DataFrame:
    """Return ``id``, ``n_words`` and ``MARGINS`` for each ``text``. The ``model`` column indexes into ``models``."""
    # Broadcast plain arrays so that executors do not need to import the model class.
    broadcast_models = rows.sparkSession.sparkContext.broadcast(
        [astuple(model) for model in models]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_models = [ClassModels(*fields) for fields in broadcast_models.value]
        for batch in slice_text_batches(batches):
            for model_index in pc.unique(batch["model"]).to_pylist():
                model_batch = batch.filter(pc.equal(batch["model"], model_index))
                metrics = local_models[model_index].margins(
                    model_batch["text"], passage_words
                )
                yield pa.record_batch(
                    [model_batch["id"], *metrics], ["id", "n_words", *MARGINS]
                )

    schema = StructType(
        [
            rows.schema["id"],
            *StructType.fromDDL("n_words long, margin double, passage_margin double"),
        ]
    )
    return map_texts(rows, score_batches, schema)


def _squash_margin(
    margin: Column | np.ndarray, scale: float | np.ndarray
) -> Column | np.ndarray:
    """Apply a monotonic transform that saturates beyond ``scale``, so outliers cannot dominate the calibration."""
    return margin / (margin * margin + scale * scale) ** 0.5


def calibrate(
    margins: np.ndarray, labels: np.ndarray, class_sizes: Sequence[int]
) -> Calibration:
    """Fit Platt scaling on one column per margin type, reweighting the classes to match ``class_sizes``.

    The margins are highly correlated, so a prior shrinks their slopes towards each other until there are enough
    labels to distinguish them. Slopes are non-negative. If no margin increases with the label, the result is an
    intercept-only model based on the class sizes.
    """
    return _platt_scaling(
        lambda summary_fn: summary_fn(margins, labels), margins.shape[1], class_sizes
    )


def calibrate_rows(margins_df: DataFrame, class_sizes: Sequence[int]) -> Calibration:
    """Distributed version of ``calibrate`` for a materialised DataFrame of ``label`` and ``MARGINS``.

    Each iteration collects only a few partial sums per core.
    """
    rows = margins_df.coalesce(margins_df.sparkSession.sparkContext.defaultParallelism)

    def aggregate(summary_fn: SummaryFn) -> np.ndarray:
        zero_value = summary_fn(np.empty((0, len(MARGINS))), np.empty(0, int))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = zero_value
            for batch in batches:
                margins = np.column_stack([batch[name].to_numpy() for name in MARGINS])
                sums = sums + summary_fn(margins, batch["label"].to_numpy())
            yield pa.record_batch({"sums": to_lists(sums.reshape(1, -1))})

        partial_sums = (
            rows.mapInArrow(sum_partition, "sums array<double>")
            .toArrow()["sums"]
            .combine_chunks()
        )
        return sum(
            (
                partial_sum.reshape(zero_value.shape)
                for partial_sum in to_matrix(partial_sums)
            ),
            zero_value,
        )

    return _platt_scaling(aggregate, len(MARGINS), class_sizes)


def _platt_scaling(
    agg_fn: Callable[[SummaryFn], np.ndarray], n_slopes: int, class_sizes: Sequence[int]
) -> Calibration:
    """Run Newton's method on all margin subsets at once. ``agg_fn`` sums a ``SummaryFn`` over all examples."""
    class_stats = agg_fn(
        lambda margins, labels: np.eye(2)[labels].T
        @ np.insert(np.abs(margins), 0, 1, axis=1)
    )
    counts = class_stats[:, 0]
    initial_coefs = np.append(
        np.zeros(n_slopes), np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
    )
    if not counts.all():
        return Calibration([0.0] * n_slopes, float(initial_coefs[-1]), [1.0] * n_slopes)
    scales = class_stats[1, 1:] / counts[1]
    scales[scales == 0] = 1
    class_weights = np.array(class_sizes) / counts
    # Label smoothing keeps the slopes finite when the classes are separable.
    targets = np.array([1 / (counts[0] + 2), 1 - 1 / (counts[1] + 2)])
    penalty = (
        np.pad(np.eye(n_slopes) - 1 / n_slopes, (0, 1))
        * sum(class_sizes)
        / counts.sum()
        / SLOPE_SPREAD**2
    )

    def evaluate(candidate_coefs: np.ndarray) -> list[_LinearFit]:
        def compute_loss_stats(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
            design = np.column_stack(
                [_squash_margin(margins, scales), np.ones(len(margins))]
            )
            logits = candidate_coefs @ design.T
            weight = class_weights[labels]
            target = targets[labels]
            probs = np.exp(-np.logaddexp(0, -logits))
            outer_products = (design[:, :, None] * design[:, None]).reshape(
                len(design), penalty.size
            )
            loss = (np.logaddexp(0, logits) - target * logits) @ weight
            gradient = weight * (probs - target) @ design
            return np.column_stack(
                [loss, gradient, weight * probs * (1 - probs) @ outer_products]
            )

        def apply_prior(coefs: np.ndarray, sums: np.ndarray) -> _LinearFit:
            (loss,), gradient, hess = np.split(sums, [1, 1 + len(coefs)])
            reg_grad = penalty @ coefs
            return _LinearFit(
                coefs,
                loss + coefs @ reg_grad / 2,
                gradient + reg_grad,
                hess.reshape(penalty.shape) + penalty,
            )

        return list(map(apply_prior, candidate_coefs, agg_fn(compute_loss_stats)))

    (initial_fit,) = evaluate(initial_coefs[None])
    best_fits = {
        (*mask, True): initial_fit
        for mask in product((False, True), repeat=n_slopes)
        if any(mask)
    }
    unconverged = list(best_fits)
    for _ in range(NEWTON_STEPS):
        if not unconverged:
            break
        candidates = iter(
            evaluate(
                np.concatenate(
                    [best_fits[is_free].steps(is_free) for is_free in unconverged]
                )
            )
        )
        for is_free in list(unconverged):
            next_fit = min(
                best_fits[is_free],
                *islice(candidates, STEP_HALVINGS),
                key=attrgetter("loss"),
            )
            if next_fit.loss >= best_fits[is_free].loss * (1 - LOSS_TOLERANCE):
                unconverged.remove(is_free)
            best_fits[is_free] = next_fit
    feasible_fits = [
        fit for fit in (initial_fit, *best_fits.values()) if (fit.terms[:-1] >= 0).all()
    ]
    *slopes, intercept = min(feasible_fits, key=attrgetter("loss")).terms.tolist()
    return Calibration(slopes, intercept, scales.tolist())


@dataclass(frozen=True)
class _LinearFit:
    """Coefficients (slopes, then the intercept) with the calibration loss, gradient and Hessian at that point."""

    terms: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    def steps(self, is_free: Sequence[bool]) -> np.ndarray:
        """Return line search candidates from a Newton step on the free coefficients and its successive halvings."""
        step = (
            np.linalg.lstsq(self.curvature * np.outer(is_free, is_free), self.gradient)[
                0
            ]
            * is_free
        )
        return self.terms - step / 2.0 ** np.arange(STEP_HALVINGS)[:, None]
