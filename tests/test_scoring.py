import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import array, col

from riskframe.models import raw_trees
from riskframe.models.ensemble import Ensemble, Trees
from riskframe.models.raw_trees import RawTreeModels
from riskframe.models.shapley import Explainer
from riskframe.plans.scoring import explain_payments, global_attribution, score_payments
from riskframe.plans.submission import write_submission
from riskframe.queries import evaluation, scoring
from riskframe.schema import IDENTITY_COLUMNS, KEY_COLUMN, UNLABELLED_COLUMNS
from riskframe.settings import Settings
from riskframe.sources.results import read_result
from riskframe.sources.storage import create_local_dataframe
from tests import brute_force, made_up
from tests.made_up import leaf, split
from tests.support import assert_same_rows, physical_plan, records, to_tuples

PAYMENT_SCHEMA = "TransactionID bigint, TransactionDT int, TransactionAmt float, DeviceType string, DeviceInfo string"
PAYMENTS = [
    (1, 3600, 10.0, None, None),
    (2, None, None, "mobile", ""),
    (3, -1, 99.5, "missing", None),
]

TREES = [
    [
        split("TransactionAmt", 50.0, 1, 2, cover=10),
        split("TransactionAmt", 0.1, 3, 4, cover=7),
        leaf(2.0, 3),
        leaf(-1.0, 2),
        split("DeviceType", "missing", 5, 6, cover=5),
        leaf(0.5, 4),
        leaf(-0.25, 1),
    ],
    [
        split("hour_of_day", 12.0, 1, 2, 4),
        leaf(0.3, 1),
        split("has_identity", 0.5, 3, 4, 3),
        leaf(0.7, 2),
        leaf(-0.2),
    ],
    [split("is_round_amount", 0.5, 1, 2), leaf(0.11), leaf(-0.13)],
    [leaf(0.05)],
]


@pytest.fixture(scope="module")
def payments(spark):
    return create_local_dataframe(spark, PAYMENTS, PAYMENT_SCHEMA)


@pytest.fixture(scope="module")
def models(spark) -> RawTreeModels:
    version_overrides = [
        {"base_margin": -0.8},
        {"model_name": "lost"},
        {"model_name": "broken"},
    ]
    cyclic_trees = [[split("TransactionAmt", 1.0, 0, 1), leaf(0.0)]]
    return RawTreeModels.served(
        made_up.versions(spark, *version_overrides),
        made_up.trees(spark, {0: TREES, 2: cyclic_trees}),
    )


def test_unavailable_models_return_error_rows_without_affecting_other_models(
    payments, models
):
    error_counts = (
        score_payments(payments, models).groupBy("model_name", "error").count()
    )
    expected = [
        ("leafwise", None, 3),
        ("lost", "model_unavailable", 3),
        ("broken", "model_unavailable", 3),
    ]
    assert_same_rows(error_counts, expected)


def test_request_explanations_are_additive_and_report_feature_values(
    spark, tiny_dir, tmp_path
):
    rows = brute_force.load_new_payments(tiny_dir)
    served = brute_force.served(brute_force.registry(tiny_dir))
    responses = (
        scoring.explain_calls(spark, tiny_dir, top=1000, output=str(tmp_path))
        .toArrow()
        .sort_by("call_id")
    )
    requests = sorted(
        records(tiny_dir, "score_requests"), key=lambda request: request["call_id"]
    )
    for request, response in zip(requests, responses.to_pylist(), strict=True):
        expected = brute_force.expected_response(request, rows, served)
        assert response["status"] == expected["status"]
        if response["status"] != "ok":
            assert set(list(response.values())[2:]) == {None}
            continue
        overrides = [
            (name, *as_number_and_text(value))
            for name, value in sorted(expected["values"].items())
        ]
        assert [
            tuple(entry.values()) for entry in response["overrides_applied"] or []
        ] == overrides
        assert (response["overrides_applied"] is None) == (not overrides)
        inputs = brute_force.tree_inputs(
            rows[request["TransactionID"]] | expected["values"]
        )
        for name, *feature_value, _ in map(dict.values, response["top_features"]):
            assert tuple(feature_value) == as_number_and_text(inputs[name])
        margin = response["base_value"] + sum(
            entry["contribution"] for entry in response["top_features"]
        )
        is_forest = (
            served[response["served_model"].partition(":")[0]]["kind"] == "forest"
        )
        probability = margin if is_forest else 1 / (1 + math.exp(-margin))
        assert margin == pytest.approx(response["margin"])
        assert [probability, response["probability"]] == pytest.approx(
            [expected["probability"]] * 2
        )
    audit_counts = (
        read_result(spark, f"{tmp_path}/audit", file_format="json")
        .groupBy("shap_computed")
        .count()
    )
    assert_same_rows(
        audit_counts, [(True, responses["status"].to_pylist().count("ok"))]
    )


def as_number_and_text(value: float | str) -> tuple:
    return (None, value) if isinstance(value, str) else (float(value), None)


@pytest.mark.parametrize(
    "names", [("forest", "Leafwise", "legacy", "leafwise", "forest"), ("nobody",), ()]
)
def test_selected_models_are_compared_per_request(spark, tiny_dir, names):
    rows = brute_force.load_new_payments(tiny_dir)
    served = brute_force.served(brute_force.registry(tiny_dir))
    expected = []
    for request, (position, name) in product(
        records(tiny_dir, "score_requests"), enumerate(names or sorted(served), 1)
    ):
        row = rows.get(request["TransactionID"])
        model = served.get(name)
        errors = {
            "not_found": not row,
            "not registered": not model,
            "model_unavailable": model and not model["trees"],
        }
        if error := next((error for error, applies in errors.items() if applies), None):
            expected.append((request["call_id"], position, name, error, *[None] * 5))
        else:
            score = brute_force.probability(model, row)
            threshold = model["threshold"] or 0.5
            result_fields = (
                model["model_version"],
                model["run_id"],
                score,
                threshold,
                score >= threshold,
            )
            expected.append((request["call_id"], position, name, None, *result_fields))
    assert_same_rows(
        scoring.compare_chosen_models(spark, tiny_dir, names).drop(
            "confidence", "risk_level"
        ),
        expected,
    )


def test_full_dataset_submission_matches_brute_force(spark, data_dir):
    latest = {"sample_submission": {}, "test_transaction": {}, "test_identity": {}}
    headers = {
        "sample_submission": [KEY_COLUMN],
        "test_transaction": UNLABELLED_COLUMNS,
        "test_identity": IDENTITY_COLUMNS,
    }
    for line in sorted(
        records(data_dir, "raw_lines"), key=lambda line: line["line_id"]
    ):
        if line["dataset"] in latest and line["line_no"] and line["line_text"]:
            row = brute_force.parse_line(line["line_text"], headers[line["dataset"]])
            latest[line["dataset"]][row[KEY_COLUMN]] = row
    model = brute_force.served(brute_force.registry(data_dir))["leafwise"]
    expected = []
    for key in latest["sample_submission"].keys() - {None}:
        payment = latest["test_transaction"].get(key)
        identity = latest["test_identity"].get(key, dict.fromkeys(IDENTITY_COLUMNS))
        expected.append(
            (key, payment and brute_force.probability(model, identity | payment))
        )
    assert_same_rows(scoring.write_submission(spark, data_dir), expected)


def test_requested_ids_filter_both_scans_before_any_shuffle(
    spark, tiny_dir, session_option
):
    session_option("spark.sql.maxMetadataStringLength", "10000")
    plan = physical_plan(scoring.what_if_scores(spark, tiny_dir))
    assert "IsNotNull(overrides)" in plan
    for table in ("test_transaction", "test_identity"):
        plan_above_scan = plan[: plan.index(f"{table}.parquet")]
        assert plan_above_scan.rindex("LeftSemi") > plan_above_scan.rindex("Exchange")


def test_oversized_models_raise_instead_of_returning_empty_result(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(raw_trees, "MAX_SERVED_NODES", 10)
    with pytest.raises(MemoryError):
        scoring.score_and_decide(spark, tiny_dir)


def test_large_model_is_broadcast_to_executors(spark):
    small = Ensemble.from_stored(
        "forest", 0.0, [[split("x", 0.5, 1, 2), leaf(0.25), leaf(0.75)]], ["x"]
    )
    large = replace(
        small,
        trees=Trees(
            np.tile(small.trees.nodes, 1_500_000), np.arange(0, 4_500_001, 15_000)
        ),
    )
    scores = spark.range(0, 2, 1, 1).select(
        large.probability(array(col("id").cast("double")))
    )
    assert (
        to_tuples(scores) == [(0.25,), (0.75,)]
        and len(cloudpickle.dumps(large.on_executors)) < 100_000
    )


def test_what_if_scores_match_brute_force(spark, rough_dir):
    rows = brute_force.load_new_payments(rough_dir)
    served = brute_force.served(brute_force.registry(rough_dir))
    result = scoring.what_if_scores(spark, rough_dir)
    expected = [
        (
            request["call_id"],
            *map(
                brute_force.expected_response(request, rows, served).get,
                result.columns[1:],
            ),
        )
        for request in records(rough_dir, "score_requests")
        if request["overrides"] is not None
    ]
    assert_same_rows(result, expected)


def test_explanations_match_brute_force_shapley_values(payments, models):
    expected, shap_by_feature = [], {}
    base_value = -0.8 + sum(
        brute_force.expected_tree_output(tree, {}, ()) for tree in TREES
    )
    for row in payments.collect():
        inputs = brute_force.tree_inputs(row.asDict())
        shap_values = brute_force.shapley(TREES, inputs)
        margin = base_value + sum(shap_values.values())
        for rank, name in enumerate(
            sorted(
                shap_values, key=lambda name: (-round(abs(shap_values[name]), 9), name)
            ),
            1,
        ):
            feature_value = (
                (None, inputs[name])
                if name == "DeviceType"
                else (float(inputs[name]), None)
            )
            expected.append(
                (
                    row.TransactionID,
                    rank,
                    name,
                    *feature_value,
                    shap_values[name],
                    base_value,
                    margin,
                )
            )
            shap_by_feature.setdefault(name, []).append(shap_values[name])
    assert_same_rows(
        explain_payments(payments, models, top=4),
        [row for row in expected if row[1] <= 4],
    )
    means = [
        (name, 3, np.abs(shap_values).mean(), np.mean(shap_values))
        for name, shap_values in shap_by_feature.items()
    ]
    assert_same_rows(global_attribution(payments, models).drop("place"), means)


@pytest.mark.parametrize("rows", [3, 600])
def test_deep_forest_shapley_values_are_exact_for_small_and_large_batches(rows):
    rng = np.random.default_rng(0)
    features = [f"x{i}" for i in range(8)]
    nodes = []
    for depth, name in enumerate([*features, "x0", "x3"]):
        nodes += [
            split(name, rng.normal() - 1, 2 * depth + 1, 2 * depth + 2, 11 - depth),
            leaf(rng.random()),
        ]
    forest = [[*nodes, leaf(0.9)], [leaf(0.5)]]
    inputs = rng.normal(size=(8, rows))
    model = Ensemble.from_stored("forest", 0.0, forest, features)
    explainer = Explainer(model)
    explainer.values(rng.normal(size=(8, 20)))
    base_value, shap_values = explainer.values(inputs)

    np.testing.assert_allclose(
        base_value + shap_values.sum(axis=0), model.margins(inputs)
    )
    for row in range(3):
        expected = brute_force.shapley(forest, dict(zip(features, inputs[:, row])))
        np.testing.assert_allclose(
            shap_values[:, row], [expected[name] / 2 for name in features], atol=1e-12
        )


def test_served_model_explanations_are_additive(spark, tiny_dir):
    model = brute_force.served(brute_force.registry(tiny_dir))["leafwise"]
    rows = brute_force.load_new_payments(tiny_dir)
    explanations = scoring.explain_predictions(spark, tiny_dir, top=1000).toPandas()
    assert set(explanations.TransactionID) == set(rows)
    for transaction_id, group in explanations.groupby("TransactionID"):
        p = brute_force.probability(model, rows[transaction_id])
        assert group.base_value.iloc[0] + group.contribution.sum() == pytest.approx(
            math.log(p / (1 - p)), abs=1e-9
        )
    means = explanations.groupby("feature").contribution.agg(
        ["count", lambda values: values.abs().mean(), "mean"]
    )
    assert_same_rows(
        scoring.global_attribution(spark, tiny_dir).drop("place"), means.itertuples()
    )


def test_unregistered_model_returns_empty_result(spark, tiny_dir):
    assert evaluation.evaluate_served_model(
        spark, tiny_dir, Settings(model_name="unregistered")
    ).isEmpty()
    for query in (
        scoring.score_and_decide,
        scoring.explain_predictions,
        evaluation.boosting_round_metrics,
    ):
        assert query(spark, tiny_dir, model_name="unregistered").isEmpty()
