"""Registry model versions whose trees split on raw columns and a few derived features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from riskframe.functions import payments, sqltext
from riskframe.functions.arrays import to_lists
from riskframe.functions.sqltext import ident
from riskframe.models.ensemble import Ensemble, apply_batch_kernel
from riskframe.models.served import ServedModel, ServedModels, list_served_versions
from riskframe.operators.overrides import apply_overrides
from riskframe.operators.promotion import served_versions
from riskframe.schema import (
    AMOUNT_COLUMN,
    DEVICE_COLUMNS,
    KEY_COLUMN,
    MISSING_NUMBER,
    MISSING_TEXT,
    TIME_COLUMN,
)

# Maps each derived feature to the raw columns it is computed from.
DERIVED_INPUTS = {
    "hour_of_day": (TIME_COLUMN,),
    "is_round_amount": (AMOUNT_COLUMN,),
    "has_identity": DEVICE_COLUMNS,
}
# All served models must fit in one machine's memory at once; this many nodes take about 3 GB.
MAX_SERVED_NODES = 100_000_000


@dataclass(frozen=True)
class RawTreeModels(ServedModels):
    """Models that share one ``inputs`` feature vector, so it is assembled only once per payment."""

    features: tuple[str, ...]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def served(
        cls, versions: DataFrame, trees: DataFrame, *names: str
    ) -> RawTreeModels:
        """Load the served version of each named model, or of all models if no names are given."""
        return cls.load(
            served_versions(
                versions.where(col("model_name").isin(*names)) if names else versions
            ),
            trees,
        )

    @classmethod
    def load(cls, versions: DataFrame, trees: DataFrame) -> RawTreeModels:
        """Load the given versions, raising ``MemoryError`` up front if their trees exceed ``MAX_SERVED_NODES``."""
        node_counts = trees.groupBy("model_id").agg(
            expr("sum(size(nodes.cover)) AS n_nodes")
        )
        version_rows = list_served_versions(
            versions.join(node_counts, "model_id", "left")
        )
        if (
            n_nodes := sum(version.n_nodes or 0 for version in version_rows)
        ) > MAX_SERVED_NODES:
            raise MemoryError(
                f"the models have {n_nodes} nodes, over {MAX_SERVED_NODES}; serve fewer at once"
            )
        stored = trees.where(
            col("model_id").isin([version.model_id for version in version_rows])
        )
        stored = (
            stored.select("model_id", "tree_no", "nodes").toArrow().sort_by("tree_no")
        )

        nodes = pc.list_flatten(stored["nodes"])
        rules = pa.table(
            {name: pc.struct_field(nodes, name) for name in ("feature", "category")}
        )
        splits = [
            tuple(split.values())
            for split in rules.group_by(rules.column_names).aggregate([]).to_pylist()
        ]
        features = tuple(sorted({name for name, _ in splits if name is not None}))
        categories: dict[str, list[str]] = {}
        for name, category in sorted(split for split in splits if None not in split):
            categories.setdefault(name, []).append(category)

        models = []
        for version in version_rows:
            model_trees = (
                tree.as_py()
                for tree in stored.filter(
                    pc.equal(stored["model_id"], version.model_id)
                )["nodes"]
            )
            try:
                ensemble = Ensemble.from_stored(
                    version.kind, version.base_margin, model_trees, features, categories
                )
                models.append(ServedModel.of(version, ensemble))
            except ValueError as error:
                models.append(ServedModel.unavailable(version, error))
        return cls(tuple(models), features, categories)

    @property
    def texts(self) -> str:
        """SQL for an array with each categorical feature's null-filled string value, and null for other features."""
        return sqltext.array(
            _text_input(name) if name in self.categories else "string(NULL)"
            for name in self.features
        )

    def with_inputs(self, raw: DataFrame) -> DataFrame:
        """Add ``inputs``, the feature vector shared by the models."""
        inputs = f"CAST({sqltext.array(map(self._input, self.features))} AS ARRAY<DOUBLE>) AS inputs"
        return self._with_derived(raw).selectExpr("*", inputs)

    def score_all(
        self, raw: DataFrame, keep: Sequence[str] = (KEY_COLUMN,)
    ) -> DataFrame:
        def score_batch(
            ensembles: list[Ensemble | None], batch: np.ndarray
        ) -> pa.Array:
            result = np.full((batch.shape[1], len(ensembles)), np.nan)
            for index, ensemble in enumerate(ensembles):
                if ensemble:
                    result[:, index] = ensemble.probabilities(batch)
            return to_lists(result)

        scores = self.with_inputs(raw).select(
            *keep, self._column(score_batch, "array<double>", "inputs").alias("scores")
        )
        # A plain explode would make Catalyst infer a filter that scores every row a second time.
        per_model = scores.selectExpr(
            *keep, "posexplode_outer(scores) AS (model_index, probability)"
        )
        return per_model.dropna(subset="model_index").withColumn(
            "probability", expr("nanvl(probability, NULL)")
        )

    def lookup_table(self, raw: DataFrame, with_base: bool = False) -> DataFrame:
        return self.with_inputs(raw).select(
            KEY_COLUMN,
            "inputs",
            *dict.fromkeys([*self._derived_from, *self.categories]),
        )

    def call_features(
        self, calls: DataFrame, index: int, keep: Sequence[str]
    ) -> DataFrame:
        df = self._with_derived(
            apply_overrides(calls, [*self._derived_from, *self.categories])
        )
        return df.select(
            *keep,
            self._overridden_inputs().alias("features"),
            expr(self.texts).alias("texts"),
        )

    def score_calls(
        self, calls: DataFrame, keep: Sequence[str], with_base: bool
    ) -> DataFrame:
        df = self._with_derived(apply_overrides(calls, self._derived_from))
        base_cols = (
            [self._call_probability(col("inputs")).alias("base_probability")]
            if with_base
            else []
        )
        return df.select(
            *keep,
            *base_cols,
            self._call_probability(self._overridden_inputs()).alias("probability"),
        )

    def _overridden_inputs(self) -> Column:
        """Update only the overridden slots of ``inputs``, which is assembled once per payment before the lookup."""
        name = f"{sqltext.texts(self.features)}[slot]"
        categories = sqltext.array(
            sqltext.texts(self.categories.get(feature, ())) for feature in self.features
        )
        encoded = f"double(array_position(CAST({categories} AS ARRAY<ARRAY<STRING>>)[slot], text_overrides[{name}]))"
        value_sql = f"coalesce(number_overrides[{name}], {encoded}, stored)"
        for slot, feature in enumerate(self.features):
            if feature in DERIVED_INPUTS:
                value_sql = f"IF(slot = {slot}, {self._input(feature)}, {value_sql})"
        return expr(
            f"IF(n_overrides > 0, transform(inputs, (stored, slot) -> {value_sql}), inputs)"
        )

    def _call_probability(self, inputs: Column) -> Column:
        def score_batch(
            ensembles: list[Ensemble | None], batch: np.ndarray, indices: pa.Array
        ) -> pa.Array:
            model_indices = indices.drop_null().to_numpy()
            scores = np.empty(len(model_indices))
            for index in np.unique(model_indices):
                row_indices = np.flatnonzero(model_indices == index)
                scores[row_indices] = ensembles[index].probabilities(
                    batch.take(row_indices, axis=1)
                )
            return pc.replace_with_mask(
                pa.nulls(len(indices), pa.float64()), indices.is_valid(), scores
            )

        model_index = col("model_index")
        return self._column(
            score_batch, "double", when(model_index.isNotNull(), inputs), model_index
        )

    def _column(
        self, kernel: Callable[..., pa.Array], result_type: str, *inputs: Column | str
    ) -> Column:
        """Call ``apply_batch_kernel`` with task-local copies of all ensembles as the kernel's first argument."""
        loaders = [
            model.ensemble and model.ensemble.on_executors for model in self.models
        ]
        return apply_batch_kernel(
            lambda: partial(kernel, [load and load() for load in loaders]),
            result_type,
            *inputs,
        )

    @property
    def _derived_from(self) -> list[str]:
        return [
            column for name in self.features for column in DERIVED_INPUTS.get(name, ())
        ]

    def _with_derived(self, raw: DataFrame) -> DataFrame:
        derived = {
            "hour_of_day": payments.cycle_step(col(TIME_COLUMN), "hour_of_day"),
            "is_round_amount": payments.is_round_amount(col(AMOUNT_COLUMN)),
            "has_identity": payments.any_not_null(DEVICE_COLUMNS),
        }
        return raw.withColumns(
            {
                feature: derived[feature]
                for feature in derived
                if feature in self.features
            }
        )

    def _input(self, feature: str) -> str:
        if feature in self.categories:
            return f"double(array_position({sqltext.texts(self.categories[feature])}, {_text_input(feature)}))"
        return f"coalesce(double({ident(feature)}), {MISSING_NUMBER}D)"


def _text_input(name: str) -> str:
    return f"coalesce({ident(name)}, {sqltext.text(MISSING_TEXT)})"
