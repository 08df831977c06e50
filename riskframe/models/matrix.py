"""Featurised folds, checkpointed once with deterministic partitioning and ordering for reproducible training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, when

from riskframe.features.pipeline import FeatureModel, FeaturePipeline
from riskframe.operators.splits import fold_rows, train_and_validation
from riskframe.schema import FOLD_COLUMN, KEY_COLUMN, LABEL_COLUMN, TRAIN, VALIDATION
from riskframe.session import cache_bytes, run_concurrently, memoize
from riskframe.settings import Settings
from riskframe.sources.storage import lean_checkpoint, temporary_checkpoints
from riskframe.sources.tables import Payments

# MLlib samples rows per partition, so the partition count may depend on the training fold but not on the cluster.
# Each partition shuffles its own split statistics, so small folds use only a few partitions.
MAX_PARTITION_ROWS = 200_000
MIN_PARTITION_ROWS = 8_000
SMALL_FOLD_PARTITIONS = 8
# Duplicates of a payment are spread across partitions in chunks of this size to limit skew.
COPIES_PER_CHUNK = 100_000
# Fraction of the executor cache available to concurrent fits. The rest is reserved for sorts and joins.
FITS_CACHE_SHARE = 0.5


def max_concurrent_fits(spark: SparkSession, n_rows: int, width: int) -> int:
    """Return how many concurrent fits on ``n_rows`` x ``width`` values the executor cache allows (at least one).

    MLlib caches four bytes per value and scans them all at every level of every tree. Fits that evict each other's
    cached data read it from disk instead, which is much slower than running them sequentially.
    """
    return max(
        int(FITS_CACHE_SHARE * cache_bytes(spark) / max(4 * n_rows * width, 1)), 1
    )


def max_concurrent_fits_for_payments(payments: Payments) -> int:
    """Estimate ``max_concurrent_fits`` before featurisation, assuming one feature per raw column."""
    return max_concurrent_fits(
        payments.spark, payments.transactions.count(), len(payments.schema)
    )


@dataclass(frozen=True)
class FoldMatrix:
    """Feature matrix whose ``rows`` hold the ID, ``fold``, ``label``, report segment columns and ``features`` vector.

    Validation rows are read much more often, so ``stored_validation`` also checkpoints them separately
    on first access.
    """

    rows: DataFrame
    stored_validation: Callable[[], DataFrame]
    feature_model: FeatureModel
    names: Sequence[str]
    class_sizes: Mapping[tuple[str, int], int]

    @classmethod
    def of_payments(
        cls, payments: Payments, settings: Settings = Settings()
    ) -> FoldMatrix:
        """Split raw payments into training and validation folds and featurise both."""
        return cls.of_folds(
            payments.transform(train_and_validation, settings.split), settings
        )

    @classmethod
    @contextmanager
    def temporary(
        cls, folds: Payments, settings: Settings = Settings()
    ) -> Iterator[FoldMatrix]:
        """Yield an ``of_folds`` matrix and release its checkpoints on exit, for studies that build many matrices."""
        with temporary_checkpoints() as store:
            yield cls.of_folds(folds, settings, store)

    @classmethod
    def of_folds(
        cls,
        folds: Payments,
        settings: Settings = Settings(),
        store: Callable[[DataFrame], DataFrame] = lean_checkpoint,
    ) -> FoldMatrix:
        """Fit the feature pipeline on the training fold and transform both folds."""
        key_counts_df = folds.transactions.groupBy(
            FOLD_COLUMN, LABEL_COLUMN, KEY_COLUMN
        ).count()
        skewed_keys_agg = collect_list(
            when(col("count") > COPIES_PER_CHUNK, col(KEY_COLUMN))
        )
        feature_model, class_stats = run_concurrently(
            folds.spark,
            lambda: FeaturePipeline(settings.features).learn(
                folds.transform(fold_rows, TRAIN)
            ),
            key_counts_df.groupBy(FOLD_COLUMN, LABEL_COLUMN)
            .agg(F.sum("count"), skewed_keys_agg)
            .collect,
        )
        n_train = sum(n_rows for fold, _, n_rows, _ in class_stats if fold == TRAIN)
        min_partitions = min(
            math.ceil(n_train / MIN_PARTITION_ROWS), SMALL_FOLD_PARTITIONS
        )
        n_partitions = max(min_partitions, math.ceil(n_train / MAX_PARTITION_ROWS), 1)

        segment_cols = [
            name
            for name in settings.evaluation.segment_columns
            if name in feature_model.input_types
        ]
        rows = feature_model.matrix(
            folds, [KEY_COLUMN, FOLD_COLUMN, LABEL_COLUMN, *segment_cols]
        ).withColumnRenamed(LABEL_COLUMN, "label")
        rows = _repartition_and_sort(
            rows, n_partitions, [key for *_, keys in class_stats for key in keys]
        )
        rows = store(rows.withColumn("features", array_to_vector("features")))
        class_sizes = {(fold, label): n_rows for fold, label, n_rows, _ in class_stats}
        return cls(
            rows,
            memoize(lambda: store(fold_rows(rows, VALIDATION))),
            feature_model,
            feature_model.names,
            class_sizes,
        )

    def size(self, fold: str, label: int | None = None) -> int:
        """Return the row count of a fold, or of one class within it, including duplicates."""
        return sum(
            n
            for (fold_name, class_label), n in self.class_sizes.items()
            if fold_name == fold and label in (None, class_label)
        )

    @property
    def train(self) -> DataFrame:
        """Rows in the training fold."""
        return fold_rows(self.rows, TRAIN)

    @property
    def validation(self) -> DataFrame:
        """Rows in the validation fold."""
        return self.stored_validation()

    def only(self, names: Sequence[str]) -> FoldMatrix:
        """Return a matrix with the same rows and only the named features."""
        feature_indices = [self.names.index(name) for name in names]
        slicer = VectorSlicer(
            inputCol="all_features", outputCol="features", indices=feature_indices
        )

        def select_features(rows: DataFrame) -> DataFrame:
            return slicer.transform(
                rows.withColumnRenamed("features", "all_features")
            ).drop("all_features")

        return replace(
            self,
            rows=select_features(self.rows),
            stored_validation=lambda: select_features(self.validation),
            names=names,
        )


def _repartition_and_sort(
    rows: DataFrame, n_partitions: int, skewed_keys: Sequence[int]
) -> DataFrame:
    """Repartition by ID, salted by chunk offset, and sort so that row placement is independent of other payments.

    Only ``skewed_keys`` have more than one chunk. Their duplicates are collapsed into counts before the shuffle
    and exploded back into rows, chunk by chunk, afterwards.
    """
    is_skewed = expr(
        f"coalesce({KEY_COLUMN} IN ({', '.join(map(str, skewed_keys)) or 'NULL'}), false)"
    )
    counts_df = rows.where(is_skewed).groupBy(*rows.columns).count()
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {COPIES_PER_CHUNK}L)) AS earlier"
    )
    chunks_df = chunks_df.selectExpr(
        *rows.columns,
        "earlier",
        f"least(count - earlier, {COPIES_PER_CHUNK}) AS copies",
    )
    chunks_df = chunks_df.union(rows.where(~is_skewed).selectExpr("*", "0L", "1L"))
    partitioned_df = chunks_df.repartition(
        n_partitions, expr(f"{KEY_COLUMN} ^ earlier")
    ).sortWithinPartitions(KEY_COLUMN, "label", "features")
    return partitioned_df.selectExpr("*", "explode(sequence(1L, copies))").select(
        *rows.columns
    )


def feature_array() -> Column:
    """Convert a fold matrix's ``features`` vector to the array column that ``Ensemble`` expects."""
    return vector_to_array("features", "float32")
