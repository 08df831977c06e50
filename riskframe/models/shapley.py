"""Exact Shapley (SHAP) values for tree ensembles.

The value function follows Lundberg, Erion and Lee (2018): a coalition's value is the margin obtained by following
the row at splits on the coalition's features and taking the cover-weighted average of the children elsewhere. For
one leaf, that value is a product over the features on its path, with factor ``follows`` (0 or 1) for a member and
the cover ``fraction`` for a non-member. The Shapley value of a product game is the integral of a polynomial
(Owen, 1972), which Gauss-Legendre quadrature computes exactly.

Each task stores all root-to-leaf paths in one array per depth, with sibling nodes adjacent, and evaluates them in
chunks. A path's contributions depend only on a row's left/right decisions at its splits. If a batch has more rows
than there are decision patterns, each pattern is evaluated once and the rows read from that lookup table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskframe.functions import sqltext
from riskframe.functions.arrays import to_lists
from riskframe.models.ensemble import Ensemble, Kernel

# Chunk sizing for path evaluation: the target number of output values and the maximum number of paths.
VALUES_PER_STEP, MAX_PATHS_PER_STEP = 1 << 19, 64
# Rows per lookup chunk, sized to keep their values in the CPU cache.
ROWS_PER_LOOKUP = 1024

_EXPLANATION_TYPE = (
    "struct<base_value: double, margin: double, probability: double, "
    "slots: array<int>, contributions: array<double>, other_contribution: double>"
)


class Explainer:
    """Computes Shapley values for one model. Reusable across batches."""

    def __init__(self, model: Ensemble) -> None:
        self.model = model
        self._nodes = nodes = model.trees.arrays
        scale = 1 / len(model.trees) if model.kind == "forest" else 1.0
        self._outputs = np.where(nodes.slot < 0, nodes.value * scale, 0.0)

        siblings = nodes.children[nodes.slot >= 0]
        self._shares = np.ones(len(nodes.slot))
        covers = model.trees.nodes["cover"][siblings]
        self._shares[siblings] = covers / covers.sum(axis=1, keepdims=True)

        roots = model.trees.bounds[:-1]
        self._levels = list(self._paths_by_depth(roots))
        leaf_terms = (
            self._outputs[paths[..., -1]] * self._shares[paths].prod(axis=-1)
            for paths in self._levels
        )
        base_margin = 0.0 if model.kind == "forest" else model.base_margin
        self._base_value = float(
            base_margin + self._outputs[roots].sum() + sum(map(np.sum, leaf_terms))
        )

    def _paths_by_depth(self, roots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per depth, the paths to both children of each split with a leaf, shaped (split, child, step)."""
        is_leaf = self._nodes.slot < 0
        paths = roots[:, None].astype(np.int32)
        while len(paths := paths[~is_leaf[paths[:, -1]]]):
            children = self._nodes.children[paths[:, -1]].astype(np.int32)
            child_paths = np.concatenate(
                [paths[:, None].repeat(2, axis=1), children[..., None]], axis=2
            )
            yield child_paths[is_leaf[children].any(axis=1)]
            paths = child_paths.reshape(-1, child_paths.shape[2])

    def values(self, inputs: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the base value (the empty coalition's value) and the contributions, shaped (feature, payment)."""
        values = np.zeros_like(inputs)
        for level in self._levels:
            depth = level.shape[2] - 1
            points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
            chunk_size = min(
                VALUES_PER_STEP // (depth * max(inputs.shape[1], 1)) + 1,
                MAX_PATHS_PER_STEP,
            )
            for start in range(0, len(level), chunk_size):
                self._add(
                    values,
                    inputs,
                    level[start : start + chunk_size],
                    (points + 1) / 2,
                    weights / 2,
                )
        return self._base_value, values

    def _add(
        self,
        values: np.ndarray,
        inputs: np.ndarray,
        paths: np.ndarray,
        *quadrature: np.ndarray,
    ) -> None:
        """Add the contributions of a chunk of equal-depth paths to ``values`` in place."""
        splits, n_rows = paths[:, 0, :-1], inputs.shape[1]
        (n_paths, depth), slots = splits.shape, self._nodes.slot[splits]
        # Adjacent paths share most of their splits, so evaluate each distinct split only once.
        nodes, inverse = np.unique(splits, return_inverse=True)
        decisions = self._nodes.goes_left(
            nodes[:, None], inputs[self._nodes.slot[nodes]]
        )[inverse.reshape(splits.shape)]
        features = np.unique(slots)
        one_hot = (features[:, None] == slots.ravel()).astype(float)
        if 2**depth >= n_rows:
            values[features] += one_hot @ self._contributions(
                paths, decisions, *quadrature
            ).reshape(-1, n_rows)
            return

        bits = np.arange(depth, dtype=np.min_scalar_type(2**depth - 1))[:, None]
        patterns = np.arange(2**depth) >> bits & 1
        lookup = (
            self._contributions(paths, patterns[None], *quadrature)
            .transpose(0, 2, 1)
            .reshape(-1, depth)
        )
        lookup_indices = (decisions * (1 << bits)).sum(axis=1, dtype=bits.dtype).T + (
            np.arange(n_paths) << depth
        )
        for start in range(0, n_rows, ROWS_PER_LOOKUP):
            rows = slice(start, start + ROWS_PER_LOOKUP)
            values[features, rows] += (
                one_hot
                @ lookup.take(lookup_indices[rows], axis=0).reshape(-1, slots.size).T
            )

    def _contributions(
        self,
        paths: np.ndarray,
        decisions: np.ndarray,
        points: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the Shapley value of each step in each split's paths, per column of ``decisions`` (1 = left).

        Repeated splits on a feature are merged into its first step. Later ones count as always followed, with a
        cover fraction of 1.
        """
        splits, steps = paths[:, 0, :-1], paths[:, :, 1:]
        slots = self._nodes.slot[splits]
        same_feature = slots[:, :, None] == slots[:, None, :]
        merge_mask = (
            same_feature
            & (same_feature.argmax(axis=2) == np.arange(slots.shape[1]))[..., None]
        )[:, None]
        fractions = (
            np.where(merge_mask, self._shares[steps][:, :, None], 1.0)
            .prod(axis=3)
            .clip(1e-100)[..., None]
        )

        # A row follows a feature if its decisions match the path's direction at every split on that feature.
        is_left = (steps == self._nodes.children[splits, 1][:, None])[:, :, None]
        agreement = (merge_mask * np.where(is_left, 1.0, -1.0)) @ decisions[
            :, None
        ].astype(float)
        follows = (
            agreement == (merge_mask & is_left).sum(axis=3, keepdims=True)
        ).astype(float)

        # At point t, a feature's factor is fraction + (follows - fraction) * t. The log product is linear in follows.
        off_path_factors = fractions * (1 - points)
        products = np.log1p(points / off_path_factors).swapaxes(2, 3) @ follows
        products += np.log(off_path_factors).sum(axis=2)[..., None]
        np.exp(products, out=products)
        scale = self._outputs[steps[..., -1]][..., None, None] * weights / (1 - points)
        follows *= (scale / (off_path_factors + points)) @ products
        return follows.sum(axis=1) - (scale @ products).sum(axis=1)


def contributions(model: Ensemble, inputs: Column | str) -> Column:
    """Return each row's Shapley values as an array in the model's feature order."""

    def make_kernel(ensemble: Ensemble) -> Kernel:
        explainer = Explainer(ensemble)
        return lambda batch: to_lists(explainer.values(batch)[1].T)

    return model.column(make_kernel, "array<double>", inputs)


def explanation_column(
    model: Ensemble,
    inputs: Column | str,
    among: Collection[str],
    top: int = 20,
    decimals: int | None = 9,
) -> Column:
    """Return the ``slots`` and ``contributions`` of each row's ``top`` features, and the sum of the rest.

    The candidate features in ``among`` are ranked by descending absolute contribution, rounded to ``decimals``,
    with ties broken by name.
    """
    candidate_slots = np.array(
        [model.features.index(name) for name in sorted(among)], dtype=np.int32
    )

    def explain_batch(explainer: Explainer, batch: np.ndarray) -> pa.Array:
        base_value, values = explainer.values(batch)
        values = np.ascontiguousarray(values[candidate_slots].T)
        magnitudes = (
            np.abs(values) if decimals is None else np.abs(values).round(decimals)
        )
        order = np.argsort(-magnitudes, axis=1, kind="stable")
        ranked = np.take_along_axis(values, order, axis=1)
        margins = explainer.model.margins(batch)
        fields = {
            "base_value": np.full(len(margins), base_value),
            "margin": margins,
            "probability": explainer.model.link(margins),
            "slots": to_lists(candidate_slots[order[:, :top]]),
            "contributions": to_lists(ranked[:, :top]),
            "other_contribution": ranked[:, top:].sum(axis=1),
        }
        return pa.record_batch(fields).to_struct_array()

    return model.column(
        lambda ensemble: partial(explain_batch, Explainer(ensemble)),
        _EXPLANATION_TYPE,
        inputs,
    )


def with_top_features(
    rows: DataFrame,
    model: Ensemble,
    keep: Sequence[str],
    among: Collection[str],
    top: int = 20,
) -> DataFrame:
    """Compute each row's probability and ``top_features`` from its ``features`` array.

    ``base_value``, the listed contributions and ``other_contribution`` sum to the model's margin.
    """
    name = f"{sqltext.texts(model.features)}[slot]"
    value = "double(features[slot])"
    struct_sql = f"struct({name} AS feature, {value} AS feature_value, why.contributions[place] AS contribution)"
    return rows.withColumn(
        "why", explanation_column(model, "features", among, top, decimals=None)
    ).selectExpr(
        *map(sqltext.ident, keep),
        "why.probability",
        "why.base_value",
        f"{len(among)} AS n_features",
        f"transform(why.slots, (slot, place) -> {struct_sql}) AS top_features",
        "why.other_contribution",
    )
