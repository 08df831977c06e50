"""Connected components using spanning forests within tasks and star contraction across tasks.

The distributed algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least

from riskframe.llm.frames import join_group_attributes
from riskframe.sources.storage import checkpoint


class UnionFind:
    """Union-find over the rows of one batch. It lets a task emit one edge per row instead of one per pair."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def component_roots(links: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its connected component.

    ``links`` is an undirected edge list of ``node`` and ``neighbour`` and may contain duplicates. No step collects a
    node's neighbours in one task: minima use partial aggregation, and the join back spreads high-degree nodes
    across tasks.
    """
    for step in cycle([_large_star, _small_star]):
        links = links.where("node != neighbour")
        links = links.selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        links = checkpoint(links.distinct())
        bidirectional_df = links.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        nodes_df = bidirectional_df.groupBy("node").agg(
            least("node", F.min("neighbour")).alias("root"),
            count("*").alias("n_rows"),
            count_if(col("neighbour") < col("node")).alias("n_smaller"),
        )
        nodes_df = checkpoint(nodes_df)
        # Converged once the graph is a star forest: every node with a smaller neighbour has degree 1.
        if not nodes_df.where("n_smaller > 0 AND n_rows > 1").count():
            return nodes_df.select("node", "root")
        links = step(
            join_group_attributes(
                bidirectional_df,
                nodes_df.drop("n_smaller"),
                "node",
                spread_by="neighbour",
            )
        )


def _large_star(links: DataFrame) -> DataFrame:
    return links.where("neighbour > node").selectExpr(
        "neighbour AS node", "root AS neighbour"
    )


def _small_star(links: DataFrame) -> DataFrame:
    node_expr = "if(neighbour = root, node, neighbour) AS node"
    return links.where("neighbour < node").selectExpr(node_expr, "root AS neighbour")


def with_component_ids(nodes_df: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``first_id`` with ``component_id``, the minimum ``first_id`` in its component."""
    linked_df = checkpoint(
        nodes_df.select("node", "first_id").join(component_roots(links), "node")
    )
    components_df = linked_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_rows")
    )
    labels_df = join_group_attributes(
        linked_df, checkpoint(components_df), "root", spread_by="node"
    ).select("node", "component_id")
    labelled_df = nodes_df.join(labels_df, "node", "left")
    return labelled_df.withColumn(
        "component_id", coalesce("component_id", "first_id")
    ).drop("first_id")
