"""Test data builders and reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.sources.storage import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Names of the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "id",
        "key",
        "row",
        "node",
        "size",
        "kept",
        "score",
        "label",
        "times",
        "draw",
        "digest",
        "bucket",
        "rank",
    ),
    *("component_id", "host", "verdict", "target", "odd.name"),
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ],
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra columns to test for name collisions."""
    return with_clashing_columns(
        create_local_dataframe(
            spark, [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA
        )
    )


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(400 ** rng.random())}" for _ in range(n_words))


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, duplicate rows and ids, and extreme ids."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, "Two words", ""),
        (4, "Two words", ""),
        (4, "the same id, another text", "web"),
        (None, "a text without an id", None),
        (None, "TWO WORDS", "web"),
        (5, "ÉCOLE\xa0İstanbul 東京 😀 \x00\x1f", "é"),
        (-(2**63), generate_text(1, 90_000), "books"),
        (2**63 - 1, "x" * 70_000, "books"),
    ]


def min_reachable_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(ids))
    neighbour_mask = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        new_labels := np.where(neighbour_mask, labels, len(ids)).min(axis=1), labels
    ):
        labels = new_labels
    ids_by_component: dict[int, list[int]] = {}
    for component, row_id in zip(labels, ids):
        ids_by_component.setdefault(component, []).extend(
            [] if row_id is None else [row_id]
        )
    return [min(ids_by_component[component], default=None) for component in labels]
