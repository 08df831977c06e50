"""Edge-case tests that compare results on small synthetic inputs with hand-computed values."""

import math
from datetime import timedelta

import pytest

from riskframe.features.pipeline import FeatureModel, FeaturePipeline
from riskframe.functions.payments import device_brand, device_os
from riskframe.operators import (
    experiments,
    histograms,
    profiling,
    ranking,
    rates,
    thresholds,
)
from riskframe.operators.splits import fold_summary
from riskframe.plans.evaluation import read_report_table
from riskframe.queries import evaluation, features, scoring
from riskframe.queries import experiments as experiment_queries
from riskframe.queries import profiling as profile_queries
from riskframe.settings import Settings
from riskframe.sources.results import read_partitions
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tables import read_labelled_payments
from riskframe.sources.tracker import HISTORY_SCHEMA
from tests import brute_force, made_up
from tests.made_up import leaf, split
from tests.support import assert_same_rows, to_tuples

SECONDS_PER_WEEK = 7 * 86_400
RUN_TABLE_SCHEMA = (
    "experiment string, variant string, run_id string, roc_auc double, average_precision double, f1_best double, "
    "best_iteration double"
)


@pytest.fixture(scope="module")
def ten_payments(spark, tmp_path_factory) -> str:
    """Write weekly payments with amounts 1 to 10; 3, 8 and 10 are fraud, and the last two form the validation fold."""
    folder = tmp_path_factory.mktemp("by_hand")
    cards = enumerate([7, None, 1, None, 1, None, 1, None, 1, None], start=1)
    payments = [
        (n, int(n in (3, 8, 10)), n * SECONDS_PER_WEEK, float(n), "W", card, None, None)
        for n, card in cards
    ]
    columns = "isFraud tinyint, TransactionDT int, TransactionAmt float, ProductCD string, card1 smallint, C1 float"
    identity_schema = "TransactionID bigint, DeviceType string, DeviceInfo string"
    trees = [
        [split("TransactionAmt", threshold, 1, 2), leaf(-value), leaf(value)]
        for threshold, value in ((6.5, 1.0), (9.5, 2.0))
    ]
    versions = (
        {"aliases": ["champion"], "run_id": "r0"},
        {},
        {"model_name": "old", "threshold": 0.3},
    )
    test_rows = [(1, 5.0, "W"), (1, 5.0, "W"), (2, None, None)]
    tables = {
        "train_transaction": create_local_dataframe(
            spark, payments, f"TransactionID bigint, {columns}, card4 string"
        ),
        "train_identity": create_local_dataframe(spark, [], identity_schema),
        "test_transaction": create_local_dataframe(
            spark,
            test_rows,
            "TransactionID bigint, TransactionAmt float, ProductCD string",
        ),
        "test_identity": create_local_dataframe(
            spark, [(1, None, "x"), (1, None, "x"), (3, "a", "b")], identity_schema
        ),
        "score_requests": create_local_dataframe(
            spark, enumerate([1, 1, 2, 3, None]), "call_id bigint, TransactionID bigint"
        ),
        "model_versions": made_up.versions(
            spark, *versions, {"model_name": "old", "status": "FAILED"}
        ),
        "model_trees": made_up.trees(spark, {0: trees}),
        "runs": made_up.runs(spark, ({}, {}, {"val/roc_auc": 0.9})),
        "run_scores": made_up.scored(spark, [0, 1] * 20, [n / 40 for n in range(40)]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def labelled(spark, values, sql_type: str, column_name: str = "x"):
    """Build one payment per value, labelling only the first as fraud."""
    rows = [(int(position == 0), value) for position, value in enumerate(values)]
    return create_local_dataframe(
        spark, rows, f"isFraud tinyint, {column_name} {sql_type}"
    )


def test_fold_summary(spark):
    rows = [
        ("train", 1, -5),
        ("train", 0, 0),
        ("train", 0, 10),
        ("train", 0, 10),
        ("validation", 0, 30),
    ]
    summary = fold_summary(
        create_local_dataframe(
            spark, rows, "fold string, isFraud tinyint, TransactionDT int"
        )
    )
    expected_train = ("train", 4, 1, 0.25, -5, 10, None, 3.0, 2 / 3, 2.0)
    assert_same_rows(
        summary,
        [expected_train, ("validation", 1, 0, 0.0, 30, 30, 20, None, 0.5, None)],
    )


def test_missing_values_and_class_balance(spark):
    rows = [(1, None, ""), (0, None, None), (0, 1.0, None), (0, 2.0, "a")]
    df = create_local_dataframe(
        spark, rows, "isFraud tinyint, id_02 float, id_01 string"
    )
    expected_profile = [
        ("id_02", 2, 0.5, 1),
        ("id_01", 2, 0.5, 2),
        ("isFraud", 0, 0.0, 3),
    ]
    assert_same_rows(profiling.missing_profile(df), expected_profile)
    expected_patterns = [
        ("10", 1, 1, 0.25),
        ("11", 2, 1, 0.25),
        ("01", 1, 1, 0.25),
        ("00", 0, 1, 0.25),
    ]
    assert_same_rows(profiling.missing_patterns(df, top=2), expected_patterns)
    assert_same_rows(
        profiling.class_balance(df), [(1, 1, 0.25, 1, 1.0), (0, 3, 0.75, 2, 2 / 3)]
    )


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    df = labelled(spark, [100.0, 1.0, 9.0, 10.0, 100.0, 0.0, None], "float")
    actual = histograms.histogram_by_label(df, {"x": "log10"}, bins=2)
    assert_same_rows(
        actual, [("x", 1, 1, 1.0, 1), ("x", 0, 0, 0.0, 2), ("x", 0, 1, 1.0, 2)]
    )


def test_trimmed_histograms_exclude_upper_bound(spark):
    df = spark.range(101).selectExpr(
        "tinyint(0) AS isFraud", "id AS a", "100 - id AS b"
    )
    actual = histograms.trimmed_histograms(df, {"a": 2, "b": 1}, joint=["a", "b"])
    single = [
        ("single", "a", 0, 0, 99.0, 49),
        ("single", "a", 0, 1, 99.0, 50),
        ("single", "b", 0, 0, 99.0, 99),
    ]
    joint = [
        ("joint", "a", 0, 0, 99.0, 48),
        ("joint", "a", 0, 1, 99.0, 49),
        ("joint", "b", 0, 0, 99.0, 97),
    ]
    assert_same_rows(actual, single + joint)


def test_rate_by_category_requires_201_rows_and_includes_null_category(spark, tmp_path):
    products = labelled(
        spark, ["W"] * 201 + ["C"] * 200 + [None] * 201, "string", "ProductCD"
    )
    unique_cols = [
        f"string(monotonically_increasing_id()) AS {name}"
        for name in ("card4", "card6")
    ]
    products.selectExpr("1L AS TransactionID", "*", *unique_cols).write.parquet(
        f"{tmp_path}/train_transaction.parquet"
    )
    spark.sql("SELECT 1L AS TransactionID, 'mobile' AS DeviceType").write.parquet(
        f"{tmp_path}/train_identity.parquet"
    )
    expected = [("ProductCD", "W", 201, 1, 1 / 201), ("ProductCD", None, 201, 0, 0.0)]
    actual = profile_queries.rate_by_category(spark, str(tmp_path))
    assert_same_rows(actual, [*expected, ("DeviceType", "mobile", 602, 1, 1 / 602)])


def test_riskiest_values_require_500_rows_and_at_least_one_fraud(spark):
    counts = {
        "a": (500, 5),
        "tied": (1000, 10),
        "next": (500, 4),
        "rare": (499, 99),
        "clean": (500, 0),
        None: (500, 99),
    }
    rows = [
        (int(n < frauds), value)
        for value, (size, frauds) in counts.items()
        for n in range(size)
    ]
    actual = rates.riskiest_values(
        create_local_dataframe(spark, rows, "isFraud tinyint, x string"), ["x"], top=4
    )
    expected = [("a", 1, 0.01), ("tied", 1, 0.01), ("next", 3, 0.008)]
    assert_same_rows(actual.select("category", "place", "fraud_rate"), expected)


def test_os_families_match_in_priority_order_and_require_100_rows(spark):
    counts = {
        "Android rv:11": 60,
        "TRIDENT": 40,
        "iPhone": 99,
        "xt9": 100,
        "": 100,
        None: 100,
    }
    rows = [
        (int(n == 0), text) for text, size in counts.items() for n in range(size)
    ] + [(0, "MacOS")] * 100
    actual = rates.rate_by_os_family(
        create_local_dataframe(spark, rows, "isFraud tinyint, DeviceInfo string")
    )
    assert_same_rows(actual, [("Windows/IE", 100, 2, 0.02), ("Android", 100, 1, 0.01)])


def test_every_device_marker_is_recognised(spark):
    for classify, markers in (
        (device_os, brute_force.OS_MARKERS),
        (device_brand, brute_force.BRAND_MARKERS),
    ):
        rows = [
            (f"({text.lower()})", name)
            for name, texts in markers.items()
            for text in texts
        ]
        df = create_local_dataframe(spark, rows, "text string, name string")
        assert to_tuples(df.select("text", classify(df.text))) == rows


def test_transaction_epoch_is_friday_midnight(spark):
    actual = rates.rate_by_time(
        labelled(spark, [-1, 0, 3599, 3600, 2 * 86_400, None], "int", "TransactionDT")
    )
    hours = [("hour", 23, 1, 1, 1.0), ("hour", 0, 3, 0, 0.0), ("hour", 1, 1, 0, 0.0)]
    assert_same_rows(
        actual,
        [
            *hours,
            ("weekday", 5, 1, 1, 1.0),
            ("weekday", 6, 3, 0, 0.0),
            ("weekday", 1, 1, 0, 0.0),
        ],
    )


def test_count_buckets_are_capped_at_three_and_require_50_rows(spark):
    values = (
        [3.0] * 25 + [900.0] * 25 + [2.0] * 49 + [2.9] + [1.0] * 49 + [-1.0, None] * 50
    )
    actual = rates.rate_by_capped_count(labelled(spark, values, "float"), ["x"])
    assert_same_rows(actual, [("x", "3+", 50, 1, 0.02), ("x", "2", 50, 0, 0.0)])


def test_curves_drop_only_points_between_equal_steps(spark):
    scored = made_up.scored(spark, [1, 1, 1, 0, 0, 0], [0.9, 0.8, 0.7, 0.3, 0.1, 0.1])
    counts = ranking.counts_by_score(scored, look_ahead=True)
    roc_points = [
        (0, 0, math.inf, 0.0, 0.0),
        (1, 0, 0.9, 1 / 3, 0.0),
        (3, 0, 0.7, 1.0, 0.0),
        (3, 1, 0.3, 1.0, 1 / 3),
    ]
    assert_same_rows(ranking.roc_curve(counts), [*roc_points, (3, 3, 0.1, 1.0, 1.0)])
    pr_points = [
        (0, None, 0, 1.0, 0.0),
        (1, 0.9, 1, 1.0, 1 / 3),
        (2, 0.8, 2, 1.0, 2 / 3),
        (3, 0.7, 3, 1.0, 1.0),
    ]
    assert_same_rows(
        ranking.precision_recall_curve(counts),
        [*pr_points, (4, 0.3, 3, 0.75, 1.0), (6, 0.1, 3, 0.5, 1.0)],
    )


def test_calibration_bins_are_right_closed(spark):
    scored = made_up.scored(
        spark, [0, 1, 0, 0, 1, 1], [0, 0.1, 0.10001, 0.3, 0.1 + 0.2, 1]
    )
    expected = [
        (0, 2, 0.05, 0.5),
        (1, 1, 0.10001, 0.0),
        (2, 1, 0.3, 0.0),
        (3, 1, 0.3, 1.0),
        (9, 1, 1.0, 1.0),
    ]
    assert_same_rows(thresholds.calibration(scored), expected)


def test_segments_require_50_rows_and_rank_worst_first(spark):
    segments = {"best": (50, 49), "worst": (50, 45), "small": (49, 0), None: (50, 0)}
    rows = [
        (name, int(n == fraud_index), n / 50)
        for name, (size, fraud_index) in segments.items()
        for n in range(size)
    ]
    actual = ranking.segment_metrics(
        create_local_dataframe(spark, rows, "x string, label tinyint, score double"),
        ["x"],
    )
    assert_same_rows(
        actual,
        [
            ("x", "worst", 50, 0.02, 45 / 49, 0.2, 1),
            ("x", "best", 50, 0.02, 1.0, 1.0, 2),
        ],
    )


def test_correct_and_incorrect_predictions_use_separate_bin_ranges(spark):
    rows = [(1, 0.5, 10.0, 0), (0, 0.49, 30.0, -3600), (0, 0.5, 500.0, 86_400 + 5400)]
    scored = create_local_dataframe(
        spark,
        rows,
        "label tinyint, score double, TransactionAmt float, TransactionDT int",
    )
    amounts = [
        ("TransactionAmt", *bucket, 1)
        for bucket in ((True, 0, 10.0), (True, 1, 20.0), (False, 0, 500.0))
    ]
    hours = [
        ("hour", *bucket, 1)
        for bucket in ((True, 0, 0.0), (True, 1, 11.5), (False, 0, 1.5))
    ]
    assert_same_rows(histograms.error_profile(scored, bins=2), amounts + hours)


def test_variant_summary_and_mean_curve(spark):
    runs = [
        ("a", "r1", 0.6),
        ("a", "r2", 0.8),
        ("a", "killed", None),
        ("once", "r3", 0.99),
    ]
    runs_df = create_local_dataframe(
        spark, [("e", *run, None, None, None) for run in runs], RUN_TABLE_SCHEMA
    )
    summary = experiments.variant_summary(runs_df).select(
        "variant", "n_runs", "auc_mean", "auc_std", "is_best"
    )
    assert_same_rows(summary, [("a", 2, 0.7, 0.1, True), ("once", 1, 0.99, 0.0, False)])

    history = [
        ("r1", 10, 0.9),
        ("r1", 10, 0.5),
        ("r2", 10, 0.7),
        ("r1", 200, 0.6),
        ("r1", 15, 1.0),
        ("r1", 210, 1.0),
    ]
    rows = [
        (run, "val/auc", step, value, made_up.START + timedelta(seconds=offset))
        for offset, (run, step, value) in enumerate([*history, ("killed", 10, 0.0)])
    ]
    curve = experiments.mean_curve(
        runs_df, create_local_dataframe(spark, rows, HISTORY_SCHEMA)
    )
    assert_same_rows(
        curve,
        [("e", "a", 10, 2, 0.6, 0.02**0.5, True), ("e", "a", 200, 1, 0.6, None, False)],
    )


def test_lookup_deduplicates_payments_and_reports_unknown_ids(spark, ten_payments):
    matched = [
        (0, 1, True, 5.0, "W", "x", 4),
        (1, 1, True, 5.0, "W", "x", 4),
        (2, 2, True, None, None, None, 1),
    ]
    unmatched = [(3, 3, False, *[None] * 4), (4, None, False, *[None] * 4)]
    assert_same_rows(scoring.lookup_requests(spark, ten_payments), matched + unmatched)


def test_serves_champion_or_falls_back_to_latest_ready_version(spark, ten_payments):
    champion = ("leafwise", 1, True, "r0", 0.5, 0.9, None, 2, ["TransactionAmt"])
    expected = [champion, ("old", 3, False, None, 0.3, None, None, 0, [])]
    assert_same_rows(experiment_queries.served_models(spark, ten_payments), expected)


def test_each_boosting_round_is_evaluated_on_both_folds(spark, ten_payments):
    train = [("train", round_no, 8, 8 / 12, 0.375) for round_no in (1, 2)]
    validation = [("validation", 1, 2, 0.5, 0.5), ("validation", 2, 2, 1.0, 1.0)]
    assert_same_rows(
        evaluation.boosting_round_metrics(spark, ten_payments), train + validation
    )


def test_evaluate_served_model_returns_report_and_writes_tables(
    spark, ten_payments, tmp_path
):
    low = 1 / (1 + math.exp(1))
    high = 1 / (1 + math.exp(-3))
    settings = Settings().changed(evaluation={"min_segment_rows": 2, "resamples": 20})
    report = evaluation.evaluate_served_model(
        spark, ten_payments, settings, str(tmp_path)
    )
    brier = (low**2 + (1 - high) ** 2) / 2
    threshold = 0.01 + 27 * 0.98 / 99
    assert_same_rows(
        report,
        [
            (
                1,
                8,
                2,
                0.5,
                1.0,
                1.0,
                1.0,
                brier,
                threshold,
                1.0,
                threshold,
                0.0,
                1.0,
                1.0,
            )
        ],
    )

    def read_table(name: str):
        return read_report_table(spark, str(tmp_path), name).drop("run_id")

    assert_same_rows(read_table("calibration"), [(2, 1, low, 0.0), (9, 1, high, 1.0)])
    assert_same_rows(
        read_table("roc_curve"),
        [(0, 0, math.inf, 0.0, 0.0), (1, 0, high, 1.0, 0.0), (1, 1, low, 1.0, 1.0)],
    )
    assert_same_rows(read_table("segments"), [("ProductCD", "W", 2, 0.5, 1.0, 1.0, 1)])
    assert_same_rows(read_table("feature_importance"), [(1, "TransactionAmt", 2.0)])
    expected_counts = {
        "threshold_curve": 100,
        "cost_curve": 100,
        "precision_recall_curve": 3,
        "errors": 3,
    }
    assert {
        name: read_table(name).count() for name in expected_counts
    } == expected_counts


def test_stored_run_report_includes_bootstrap_interval(spark, ten_payments, tmp_path):
    report_df = evaluation.evaluation_report(spark, ten_payments, output=str(tmp_path))
    stored = read_partitions(
        spark, f"{tmp_path}/report", "run_id", file_format="json"
    ).first()
    assert (
        stored.ap_ci_lower < stored.average_precision < stored.ap_ci_upper
        and "ap_ci_lower" not in report_df.columns
    )


def test_card_profiles_aggregate_multiple_columns_into_feature_matrix(
    spark, ten_payments, tmp_path
):
    amount_stats = [
        (1, "TransactionAmt", 3, 5.0, 2.0, 3.0, 7.0, 15.0),
        (7, "TransactionAmt", 1, 1.0, None, 1.0, 1.0, 1.0),
    ]
    empty_stats = [(card, "C1", 0, None, None, None, None, 0.0) for card in (1, 7)]
    assert_same_rows(
        features.card_profiles(spark, ten_payments, keys=["card1"]),
        amount_stats + empty_stats,
    )

    statistics = {"TransactionAmt": ["min"], "C1": ["count", "sum"], "D1": ["mean"]}
    payments = read_labelled_payments(spark, ten_payments)
    settings = Settings().changed(features={"card_statistics": statistics}).features
    FeaturePipeline(settings).learn(payments).save(f"{tmp_path}/state")
    model = FeatureModel.load(f"{tmp_path}/state")
    row = (
        model.named_columns(model.matrix(payments, ["TransactionID"]))
        .where("TransactionID = 9")
        .first()
        .asDict()
    )
    actual = {name: value for name, value in row.items() if name.startswith("card_")}
    assert actual == {
        "card_min_transactionamt": 3.0,
        "card_count_c1": 0.0,
        "card_sum_c1": 0.0,
    }
