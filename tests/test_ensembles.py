"""Check scoring, per-round metrics and Shapley values of random synthetic trees against brute-force references."""

import sys

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskframe.models import learners, shapley
from riskframe.models.ensemble import Ensemble
from riskframe.models.shapley import Explainer
from riskframe.sources.storage import create_local_dataframe
from tests import brute_force
from tests.made_up import leaf, split
from tests.support import assert_same_rows

FEATURE_NAMES = ["kind", "x1", "x2", "x3", "x4", "unused"]
CATEGORIES = ["other", "a", "b", "c"]


def random_tree(
    rng: np.random.Generator, depth: int, stop_chance: float = 0.25
) -> list[dict]:
    """Build a possibly unbalanced tree that reuses a few features, one of them categorical, along each path."""
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(leaf(rng.normal(), int(rng.integers(1, 500))))
        if remaining_depth and rng.random() >= stop_chance:
            feature = FEATURE_NAMES[rng.integers(5)]
            children = (
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
            )
            split_value = (
                CATEGORIES[rng.integers(1, 4)]
                if feature == "kind"
                else float(rng.integers(3))
            )
            nodes[node_index] = split(
                feature,
                split_value,
                *children,
                sum(nodes[child]["cover"] for child in children)
            )
        return node_index

    build_subtree(depth)
    return nodes


def ensemble(trees: list[list[dict]]) -> Ensemble:
    return Ensemble.from_stored(
        "boosted", -0.5, trees, FEATURE_NAMES, {"kind": CATEGORIES[1:]}
    )


def batch(num_rows: int) -> np.ndarray:
    return (
        np.random.default_rng(num_rows)
        .integers(4, size=(len(FEATURE_NAMES), num_rows))
        .astype(float)
    )


def to_feature_dict(vector: np.ndarray) -> dict:
    return dict(zip(FEATURE_NAMES, vector)) | {"kind": CATEGORIES[int(vector[0])]}


@pytest.fixture(scope="module")
def trees() -> list[list[dict]]:
    rng = np.random.default_rng(1)
    return [random_tree(rng, depth) for depth in (0, 1, 2, 3, 5, 6, 7, 9, 9, 4)]


@pytest.mark.parametrize("rows", [1, 40, 9000])
def test_vectorised_leaf_values_match_naive_traversal(trees, rows):
    inputs = batch(rows)
    actual = np.array(list(ensemble(trees).leaf_values(inputs)))
    for row in (0, rows // 2, rows - 1):
        values = to_feature_dict(inputs[:, row])
        assert actual[:, row].tolist() == [
            brute_force.expected_tree_output(tree, values, values) for tree in trees
        ]


@pytest.mark.parametrize("rows", [1, 40, 2500])
def test_packed_path_shapley_values_match_brute_force(trees, rows, monkeypatch):
    monkeypatch.setattr(shapley, "MAX_PATHS_PER_STEP", 5)
    model, inputs = ensemble(trees), batch(rows)
    base_value, values = Explainer(model).values(inputs)

    assert base_value == pytest.approx(
        -0.5 + sum(brute_force.expected_tree_output(tree, {}, ()) for tree in trees),
        abs=1e-12,
    )
    np.testing.assert_allclose(
        base_value + values.sum(axis=0), model.margins(inputs), atol=1e-11
    )
    assert not values[-1].any()
    for row in {0, rows - 1}:
        expected = brute_force.shapley(trees, to_feature_dict(inputs[:, row]))
        np.testing.assert_allclose(
            values[:-1, row],
            [expected[name] for name in FEATURE_NAMES[:-1]],
            atol=1e-12,
        )


def test_batch_uses_far_fewer_python_calls_than_tree_nodes():
    model = ensemble(
        [
            random_tree(np.random.default_rng(seed), 8, stop_chance=0)
            for seed in range(40)
        ]
    )
    explainer, calls = Explainer(model), []

    def record_call(frame, event, _):
        if event == "call" and "riskframe" in frame.f_code.co_filename:
            calls.append(frame.f_code.co_name)

    sys.setprofile(record_call)
    try:
        explainer.values(batch(100))
        model.margins(batch(100))
    finally:
        sys.setprofile(None)
    assert len(calls) < len(model.trees.nodes) / 50


def test_round_metrics_scan_input_once_and_evaluate_each_tree_once(
    spark, trees, monkeypatch
):
    monkeypatch.setattr(learners, "ROUNDS_PER_BLOCK", 4)
    inputs = batch(60)
    tree_slices = []
    running_sums = Ensemble.running_sums
    monkeypatch.setattr(
        Ensemble,
        "running_sums",
        lambda *args: tree_slices.append(args[-1]) or running_sums(*args),
    )
    labels = (inputs[1] + inputs[5] > 3).astype(int)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for record_batch in batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    df = create_local_dataframe(
        spark,
        zip(["validation"] * 60, labels, inputs.T),
        "fold string, label int, x array<double>",
    )
    evaluator = learners.RoundEvaluator(
        df.mapInArrow(count_rows, df.schema), col("x"), 10
    )
    model = ensemble(trees)
    actual = [*evaluator.measure(model.first(6)), *evaluator.measure(model)]

    tree_outputs = [
        [
            brute_force.expected_tree_output(
                tree, to_feature_dict(row), to_feature_dict(row)
            )
            for row in inputs.T
        ]
        for tree in trees
    ]
    expected = [
        (
            "validation",
            round_no,
            60,
            brute_force.roc_auc(labels, sums),
            brute_force.average_precision(labels, sums),
        )
        for round_no, sums in enumerate(np.cumsum(tree_outputs, axis=0).round(9), 1)
    ]
    assert_same_rows(actual, expected)
    assert (
        tree_slices == [slice(0, 4), slice(4, 6), slice(6, 10)]
        and rows_read.value == 60
    )
