"""Audit overlap between document filters by counting what each removes at each step of every filter order.

The texts are scanned once to compute a bitmask of failed filters per document. Documents are then aggregated by
mask, so all later work runs on at most ``2 ** filters`` rows per corpus partition.

Each mask is a matrix row with 0 for a failed filter and infinity for a passed one. Each order is a matrix column of
filter positions (its inverse permutation). The min-plus product of the two matrices gives the step at which each
order removes each mask. All counts are derived by scatter-adding the mask weights into those steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    unhex,
    when,
)

from riskframe.functions import sqltext
from riskframe.llm.frames import (
    WORD,
    join_group_attributes,
    null_to_empty,
    select_aliased,
)
from riskframe.sources.storage import checkpoint

# The only condition that needs the whole table: a document fails if one with a smaller id has the same text.
REPEATED_TEXT = "repeated text"
# Eight filters already have 40,320 permutations.
MAX_FILTERS = 8


def failure_masks(
    docs: DataFrame,
    conditions: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """Evaluate every filter independently on every document and return a bitmask of the failures.

    Each condition defines when a document fails. It is either ``REPEATED_TEXT`` or a SQL predicate over ``text`` and
    ``words``, where a null result counts as a pass. Returns one row per input row: the id, ``part`` and ``mask``,
    with bit ``i`` set if condition ``i`` is true.

    A null text or part is treated as empty, and long texts are evaluated in full. Texts are compared by SHA-256.
    All rows with a text's smallest id pass ``REPEATED_TEXT``. Null ids also pass and never count as the smallest.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 1 <= len(conditions) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    rows = select_aliased(docs, id=id_column, text=text_column, part=part_column)
    rows = rows.withColumns(
        {name: null_to_empty(col(name).cast("string")) for name in ("text", "part")}
    )
    rows = rows.withColumn("words", regexp_extract_all("text", lit(WORD), 0))
    row_mask = _build_bitmask(
        {
            bit: expr(condition)
            for bit, condition in enumerate(conditions)
            if condition != REPEATED_TEXT
        }
    )
    rows = rows.select(
        "id", "part", row_mask.alias("mask"), unhex(sha2("text", 256)).alias("digest")
    )

    if duplicate_bits := [
        bit for bit, condition in enumerate(conditions) if condition == REPEATED_TEXT
    ]:
        rows = checkpoint(rows.withColumn("serial", monotonically_increasing_id()))
        text_stats = rows.groupBy("digest").agg(
            F.min("id").alias("first_id"), count("*").alias("n_rows")
        )
        rows = join_group_attributes(
            rows,
            checkpoint(text_stats.where("n_rows > 1")),
            "digest",
            spread_by="serial",
        )
        rows = rows.withColumn(
            "mask",
            col("mask")
            + _build_bitmask(dict.fromkeys(duplicate_bits, expr("id > first_id"))),
        )
    return rows.select(col("id").alias(id_column), "part", "mask")


def _build_bitmask(conditions: Mapping[int, Column]) -> Column:
    return sum(
        (
            when(condition, 1 << bit).otherwise(0)
            for bit, condition in conditions.items()
        ),
        lit(0),
    )


def audit_orders(
    masks: DataFrame,
    names: Sequence[str],
    labels: DataFrame | None = None,
    losses: Mapping[str, str] | None = None,
    separator: str = "",
    id_column: str = "doc_id",
) -> DataFrame:
    """Compute per-step document counts from ``failure_masks`` output for every order of the filters in ``names``.

    Returns one row per ``part``, ``filter_order`` (the names joined by ``separator``) and 1-based ``step``, including
    rows with zero counts. Each row has the step's ``filter`` and these document counts:

    - ``kept`` and ``removed``: remaining after the step, and removed by it;
    - ``redundant``: fail this filter but were removed at an earlier step;
    - ``unique_fails``: fail only this filter;
    - one column per entry of ``losses``: removed at this step, with a ``labels`` row matching the SQL condition;
    - ``shapley``: removed by this filter, summed over all orders. Divide by the number of orders to get the
      filter's Shapley value.

    Duplicate rows are each counted, while duplicate labels count once. Null ids match no label. Other columns are
    ignored, and empty input returns an empty result.
    """
    losses = losses or {}
    if not 1 <= len(set(names)) == len(names) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters with different names"
        )
    if losses and labels is None:
        raise ValueError("losses need labels")
    rows = select_aliased(masks, id=id_column, part="part", mask="mask")
    flag_columns = [f"mark_{i}" for i in range(len(losses))]
    if losses:
        flag_exprs = [
            bool_or(expr(condition)).alias(flag)
            for flag, condition in zip(flag_columns, losses.values())
        ]
        label_flags = labels.groupBy(col(sqltext.ident(id_column)).alias("id")).agg(
            *flag_exprs
        )
        # Pre-aggregate so that even a heavily duplicated id contributes only a few rows to the join.
        rows = (
            rows.groupBy("id", "part", "mask").count().join(label_flags, "id", "left")
        )
    else:
        rows = rows.withColumn("count", lit(1))
    weights = [
        F.sum("count"),
        *(F.sum(when(col(flag), col("count")).otherwise(0)) for flag in flag_columns),
    ]
    histogram = rows.groupBy("part", "mask").agg(array(*weights).alias("weights"))

    count_columns = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    column_types = {
        "part": "string",
        "filter_order": "string",
        "step": "int",
    } | dict.fromkeys(count_columns, "bigint")
    audit_group = partial(
        _audit_part, names=tuple(names), separator=separator, counts=count_columns
    )
    return histogram.groupBy("part").applyInArrow(
        lambda group: audit_group(group),
        sqltext.ddl(column_types | {"filter": "string"}),
    )


def order_costs(
    audit: DataFrame, costs: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute the evaluation cost of each ``filter_order`` per ``part`` from the output of ``audit_orders``.

    All orders keep the same documents, but a filter skips those already removed. ``checks`` counts the filter
    evaluations, and ``cost`` weights each by its filter's entry in ``costs``, which defaults to 1.
    """
    unit_cost = coalesce(
        *(when(col("filter") == name, cost) for name, cost in (costs or {}).items()),
        lit(1.0),
    )
    n_checks = col("kept") + col("removed")
    return audit.groupBy("part", "filter_order").agg(
        F.sum(n_checks).alias("checks"), F.sum(n_checks * unit_cost).alias("cost")
    )


def removal_steps(failures: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the min-plus product of masks (rows) and orders (columns). Masks with no failures get the filter count."""
    n_filters = len(positions)
    penalties = np.where(failures, 0, n_filters).astype(np.int8)
    return (penalties[:, :, None] + positions.astype(np.int8)).min(axis=1)


def _audit_part(
    histogram: pa.Table, names: Sequence[str], separator: str, counts: Sequence[str]
) -> pa.Table:
    n_filters = len(names)
    orders = np.array(list(permutations(range(n_filters))))
    positions = orders.argsort(axis=1).T
    order_indices = np.arange(len(orders))
    failures = (
        histogram["mask"].to_numpy()[:, None] >> np.arange(n_filters) & 1
    ).astype(bool)
    weights = np.array(histogram["weights"].to_pylist(), np.int64)
    doc_counts = weights[:, 0]

    # The extra slot after the last step accumulates documents that pass every filter.
    step_totals = np.zeros((len(orders), n_filters + 1, weights.shape[1]), np.int64)
    redundant = np.zeros(orders.shape, np.int64)
    for failed, steps, weight in zip(
        failures, removal_steps(failures, positions), weights
    ):
        step_totals[order_indices, steps] += weight
        redundant[order_indices, positions[failed]] += weight[0] * (
            positions[failed] > steps
        )
    removed, *loss_counts = np.moveaxis(step_totals[:, :-1], 2, 0)

    kept = doc_counts.sum() - removed.cumsum(axis=1)
    unique_fails = (doc_counts * (failures.sum(axis=1) == 1)) @ failures
    shapley = removed[order_indices, positions].sum(axis=1)
    metrics = [
        kept,
        removed,
        redundant,
        unique_fails[orders],
        *loss_counts,
        shapley[orders],
    ]
    return pa.table(
        {
            "part": pa.repeat(histogram["part"][0], orders.size),
            "filter_order": pa.array(map(separator.join, permutations(names))).take(
                order_indices.repeat(n_filters)
            ),
            "step": np.tile(np.arange(1, n_filters + 1, dtype=np.int32), len(orders)),
            **{name: matrix.ravel() for name, matrix in zip(counts, metrics)},
            "filter": pa.array(names).take(orders.ravel()),
        }
    )
