"""A tree ensemble in the registry's node schema, evaluated on Arrow batches.

Models trained here are exported to the same schema, so they share a scorer and explainer with registry models.
Trees are represented as data because Spark cannot compile a ``CASE`` expression for a thousand deep trees. They are
stored in one flat array that is broadcast once to each executor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from riskframe.functions.arrays import to_columns, to_lists

NODES_TYPE = (
    "array<struct<feature: string, threshold: double, category: string, "
    "left_child: int, right_child: int, leaf_value: double, cover: bigint>>"
)

# Structured dtype matching the fields of Node. Leaves use slot -1.
_NODE_LAYOUT = np.dtype(
    [
        ("slot", "i4"),
        ("value", "f8"),
        ("cover", "i8"),
        ("is_category", "?"),
        ("left", "i4"),
        ("right", "i4"),
    ]
)

# Approximate working array size (trees x rows), which determines how many trees are traversed at once.
CELLS_PER_CHUNK = 1 << 15
# Broadcast size limit, at 29 bytes per node. Larger models raise an error.
MAX_BROADCAST_NODES = 50_000_000

StoredTree = Sequence[Mapping[str, Any]]
Kernel = Callable[..., pa.Array]


class Node(NamedTuple):
    """A split on feature index ``slot``, or a leaf if that is ``None``. ``value`` is the split value or leaf output."""

    slot: int | None
    value: float
    cover: int
    is_category: bool = False
    left: int = 0
    right: int = 0


class NodeArrays(NamedTuple):
    """Nodes in columnar form. ``children`` holds each node's child indices in (right, left) order.

    An input goes left if ``floor <= input <= value``. Leaves point to themselves, so further traversal is a no-op.
    """

    slot: np.ndarray
    floor: np.ndarray
    value: np.ndarray
    children: np.ndarray

    def goes_left(self, node_ids: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return a mask of the inputs that take the left branch of their node."""
        return (inputs <= self.value.take(node_ids)) & (
            inputs >= self.floor.take(node_ids)
        )


@dataclass(frozen=True, eq=False)
class Trees:
    """The concatenated nodes of all trees, with tree offsets in ``bounds``. Iteration yields one tree at a time."""

    nodes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, trees: Iterable[Sequence[Node]]) -> Trees:
        """Pack trees into a flat array. Raise ``ValueError`` if there are no trees or any tree is empty."""
        records = (
            [
                (-1 if feature_index is None else feature_index, *rest)
                for feature_index, *rest in tree
            ]
            for tree in trees
        )
        tree_arrays = [np.array(tree, _NODE_LAYOUT) for tree in records]
        if not tree_arrays or not all(map(len, tree_arrays)):
            raise ValueError("a model needs trees, and a tree needs nodes")
        return cls(np.concatenate(tree_arrays), np.cumsum([0, *map(len, tree_arrays)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[list[Node]]:
        for start, stop in zip(self.bounds, self.bounds[1:]):
            yield [
                Node(None if feature_index < 0 else feature_index, *rest)
                for feature_index, *rest in self.nodes[start:stop].tolist()
            ]

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Trees) and self.digest() == other.digest()

    def first(self, n_trees: int) -> Trees:
        """Return the first ``n_trees`` trees."""
        bounds = self.bounds[: n_trees + 1]
        return Trees(self.nodes[: bounds[-1]], bounds)

    @cached_property
    def arrays(self) -> NodeArrays:
        """Columnar node arrays for batch evaluation, built once per task."""
        feature_indices = self.nodes["slot"].astype(np.intp)
        values = self.nodes["value"].copy()
        children = np.column_stack([self.nodes["right"], self.nodes["left"]]).astype(
            np.intp
        )
        children += self.bounds[:-1, None].repeat(np.diff(self.bounds), axis=0)
        children[feature_indices < 0] = np.flatnonzero(feature_indices < 0)[:, None]
        return NodeArrays(
            feature_indices,
            np.where(self.nodes["is_category"], values, -np.inf),
            values,
            children,
        )

    def digest(self) -> str:
        """Return a SHA-256 content hash that identifies these trees."""
        return hashlib.sha256(self.bounds.tobytes() + self.nodes.tobytes()).hexdigest()


def apply_batch_kernel(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    inputs: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply a kernel, built once per task, to an array column. Each batch is passed as a (features, rows) matrix."""
    kernel_cache: list[Kernel] = []

    def process_batch(feature_lists: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        if not kernel_cache:
            kernel_cache.append(kernel_factory())
        return kernel_cache[0](to_columns(feature_lists), *extra_arrays)

    return arrow_udf(process_batch, return_type)(inputs, *extra_cols)


@dataclass(frozen=True)
class Ensemble:
    """Boosted trees or a random forest over an input array whose elements are named by ``features``.

    Categorical features are encoded as a 1-based index into their ``categories``, with 0 for unknown values.
    """

    kind: str
    base_margin: float
    trees: Trees
    features: tuple[str, ...]
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_stored(
        cls,
        kind: str,
        base_margin: float,
        trees: Iterable[StoredTree],
        features: Sequence[str],
        categories: Mapping[str, Sequence[str]] | None = None,
    ) -> Ensemble:
        """Deserialize trees from the ``NODES_TYPE`` schema. Raise ``ValueError`` for missing or malformed trees."""
        feature_to_index = {
            name: feature_index for feature_index, name in enumerate(features)
        }

        def parse_node(record: Mapping[str, Any], node_id: int, n_nodes: int) -> Node:
            name = record["feature"]
            category = record["category"]
            if name is None:
                return Node(None, record["leaf_value"], record["cover"])
            children = record["left_child"], record["right_child"]
            if not all(child in range(node_id + 1, n_nodes) for child in children):
                raise ValueError(f"node {node_id} does not have two later children")
            split_value = (
                record["threshold"]
                if category is None
                else categories[name].index(category) + 1
            )
            return Node(
                feature_to_index[name],
                split_value,
                record["cover"],
                category is not None,
                *children,
            )

        parsed_trees = Trees.of(
            [parse_node(record, i, len(tree)) for i, record in enumerate(tree or ())]
            for tree in trees
        )
        return cls(kind, base_margin, parsed_trees, tuple(features), categories or {})

    def to_stored(self) -> Iterator[StoredTree]:
        """Serialize the trees to the ``NODES_TYPE`` schema."""

        def serialize_node(node: Node) -> dict[str, Any]:
            if node.slot is None:
                return {"leaf_value": node.value, "cover": node.cover}
            name = self.features[node.slot]
            split = {
                "feature": name,
                "left_child": node.left,
                "right_child": node.right,
                "cover": node.cover,
            }
            if node.is_category:
                return split | {"category": self.categories[name][int(node.value) - 1]}
            return split | {"threshold": node.value}

        return ([serialize_node(node) for node in tree] for tree in self.trees)

    def first(self, rounds: int) -> Ensemble:
        """Return the model truncated to its first ``rounds`` trees."""
        return replace(self, trees=self.trees.first(rounds))

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature."""
        counts = np.bincount(
            self.trees.nodes["slot"] + 1, minlength=len(self.features) + 1
        )
        return dict(zip(self.features, counts[1:].tolist()))

    def used_features(self) -> list[str]:
        """Return the features used in at least one split."""
        return [name for name, n_splits in self.split_counts().items() if n_splits]

    def leaf_values(
        self, inputs: np.ndarray, trees: slice = slice(None)
    ) -> Iterator[np.ndarray]:
        """Yield each selected tree's leaf values for a batch. Trees are traversed in chunks, level by level."""
        nodes = self.trees.arrays
        roots = self.trees.bounds[:-1][trees]
        n_rows = inputs.shape[1]
        flat_inputs = inputs.ravel()
        row_indices = np.arange(n_rows)
        trees_per_chunk = CELLS_PER_CHUNK // max(n_rows, 1) + 1
        for start in range(0, len(roots), trees_per_chunk):
            node_ids = roots[start : start + trees_per_chunk, None].repeat(
                n_rows, axis=1
            )
            while (feature_indices := nodes.slot.take(node_ids)).max(initial=-1) >= 0:
                node_ids = nodes.children.take(
                    2 * node_ids
                    + nodes.goes_left(
                        node_ids,
                        flat_inputs.take(feature_indices * n_rows + row_indices),
                    )
                )
            yield from nodes.value.take(node_ids)

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds for boosted trees, or the mean leaf value for a forest."""
        if self.kind == "forest":
            return sum(self.leaf_values(inputs)) / len(self.trees)
        return sum(self.leaf_values(inputs), start=self.base_margin)

    def link(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to probabilities."""
        with np.errstate(over="ignore"):
            return margins if self.kind == "forest" else 1 / (1 + np.exp(-margins))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the fraud probability for each row in a batch."""
        return self.link(self.margins(inputs))

    @cached_property
    def on_executors(self) -> Callable[[], Ensemble]:
        """A lightweight loader that rebuilds the model from a broadcast. Kernels capture it instead of the model."""
        if len(self.trees.nodes) > MAX_BROADCAST_NODES:
            raise MemoryError(
                f"the model has {len(self.trees.nodes)} nodes, over {MAX_BROADCAST_NODES}"
            )
        broadcast_trees = SparkSession.active().sparkContext.broadcast(
            (self.trees.nodes, self.trees.bounds)
        )
        empty_model = self.first(0)
        return lambda: replace(empty_model, trees=Trees(*broadcast_trees.value))

    def column(
        self,
        kernel_factory: Callable[[Ensemble], Kernel],
        return_type: str,
        *inputs: Column | str,
    ) -> Column:
        """Call ``apply_batch_kernel`` with a kernel that each task builds from its copy of the model."""
        load_model = self.on_executors
        return apply_batch_kernel(
            lambda: kernel_factory(load_model()), return_type, *inputs
        )

    def probability(self, inputs: Column | str) -> Column:
        """Return the fraud probability as a column expression."""
        return self.column(
            lambda model: lambda batch: pa.array(model.probabilities(batch)),
            "double",
            inputs,
        )

    def running_sums(
        self, inputs: Column | str, initial_sum: Column, trees: slice
    ) -> Column:
        """Return each row's cumulative leaf value sums, starting from ``initial_sum``. Only ``trees`` are evaluated."""

        def accumulate_leaf_values(
            model: Ensemble, batch: np.ndarray, initial_sums: pa.Array
        ) -> pa.Array:
            terms = np.column_stack(
                [initial_sums.to_numpy(), *model.leaf_values(batch, trees)]
            )
            return to_lists(terms.cumsum(axis=1)[:, 1:])

        return self.column(
            lambda model: partial(accumulate_leaf_values, model),
            "array<double>",
            inputs,
            initial_sum,
        )
