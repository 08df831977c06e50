import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import col, when

from riskframe.features import derived, encoders, selection
from riskframe.features.imputation import TypeNarrower
from riskframe.features.pipeline import FeatureModel, FeaturePipeline
from riskframe.operators.splits import fold_rows, train_and_validation
from riskframe.queries import features
from riskframe.settings import FeatureSettings
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tables import Payments, read_labelled_payments
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_joined_payments,
    physical_plan,
    to_tuples,
    with_time_folds,
)


def apply_step(spark, step, schema: str, rows) -> list[tuple]:
    df = create_local_dataframe(spark, rows, schema)
    return to_tuples(
        df.select(*(column.alias(name) for name, column in step(df).items()))
    )


@pytest.fixture(scope="module")
def folds(spark, narrow_dir) -> Payments:
    return read_labelled_payments(spark, narrow_dir).transform(train_and_validation)


@pytest.fixture(scope="module")
def model(folds) -> FeatureModel:
    return FeaturePipeline().learn(folds.transform(fold_rows, "train"))


def test_email_features_normalize_domains(spark):
    # Synthetic domains, some with leading or trailing whitespace.
    cases = {
        ("Outlook.com", "\thotmail.example\xa0"): ("microsoft", "microsoft", 1.0),
        ("live.mx.example", " ÉCOLE.example　"): (
            "live.mx.example",
            "école.example",
            0.0,
        ),
        (" NaN ", "  "): (" NaN ", "  ", 0.0),
        (None, "a.example"): (None, "a.example", None),
    }
    schema = "P_emaildomain string, R_emaildomain string"
    assert apply_step(spark, derived.email_features, schema, cases) == list(
        cases.values()
    )
    assert apply_step(
        spark, derived.email_features, schema, [row[:2] for row in cases.values()]
    ) == list(cases.values())


def test_device_features_use_first_matching_rule(spark):
    cases = {
        "iphone": ("ios", "apple"),
        "SM-G950U Build/NRD90M": ("android", "samsung"),
        "Mac OS X": ("macos", "other"),
        "Bulgarian Huawei on Linux": ("linux", "lg"),
        "Redmi ": ("unknown", "xiaomi"),
        "": ("unknown", "other"),
        "x" * 9000 + "WOW64": ("windows", "other"),
        None: ("missing", "missing"),
    }
    assert apply_step(
        spark, derived.device_features, "DeviceInfo string", zip(cases)
    ) == list(cases.values())


def test_log_amount_is_null_when_undefined(spark):
    result = apply_step(
        spark,
        derived.amount_features,
        "TransactionAmt float",
        zip([0.0, -1.0, -2.5, None]),
    )
    assert result == [(0.0, 1.0), (None, 1.0), (None, 0.0), (None, None)]


def test_codes_are_formatted_as_shortest_positional_decimal(spark):
    rng = np.random.default_rng(3)
    samples = rng.normal(size=3000) * 10.0 ** rng.integers(-30, 30, 3000)
    values = np.float32(
        [-5, 93.25, 0.1, 1e7, 33554432, 123456789, 1e-4, 3e38, *samples]
    )
    result = apply_step(
        spark,
        derived.codes_as_categories,
        "id_01 float",
        zip([None, -0.0, *values.tolist()]),
    )
    assert [text for (text,) in result] == [
        None,
        "0.0",
        *(np.format_float_positional(v, trim="0") for v in values),
    ]


def test_row_features_avoid_python_udfs_and_skip_missing_columns(spark, folds):
    assert "Python" not in physical_plan(
        derived.RowFeatures().transform(folds.joined())
    )
    assert derived.RowFeatures().transform(spark.range(1)).columns == ["id"]


@pytest.mark.parametrize("way", ["constant", "broadcast", "salted"])
def test_encoder_output_matches_across_lookup_strategies(
    spark, monkeypatch, session_option, way
):
    session_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    if way != "constant":
        monkeypatch.setattr(encoders, "INLINE_ENTRIES", 0)
    if way == "salted":
        monkeypatch.setattr(encoders, "BROADCAST_BYTES", 0)
    # Synthetic strings chosen to break naive quoting and UTF-16 ordering.
    quoted = "it's \\ ${x}"
    astral = "\U0001f600"
    private_use = ""
    schema = "card1 int, text string, TransactionAmt float"
    train_rows = [
        (100, quoted, 10.0),
        (200, astral, 30.0),
        (100, private_use, 20.0),
        (None, None, 5.0),
    ]
    train_df = create_local_dataframe(spark, train_rows, schema)
    stages = [
        encoders.FrequencyEncoder(["card1", "absent"]),
        encoders.CardStatistics(["card1"], ["mean", "std", "count"]),
        encoders.OrdinalEncoder(["text", "card1"]),
    ]
    result = (
        Pipeline(stages=stages)
        .fit(train_df)
        .transform(
            create_local_dataframe(spark, [*train_rows, (999, "new", 1.0)], schema)
        )
    )

    assert ("SortMergeJoin" in physical_plan(result)) == (way == "salted")
    expected = [
        (0, 0, 10.0, 2, 15.0, 50**0.5, 2),
        (1, 3, 30.0, 1, 30.0, None, 1),
        (0, 2, 20.0, 2, 15.0, 50**0.5, 2),
        (2, 1, 5.0, 1, None, None, None),
        (-1, -1, 1.0, 1, None, None, None),
    ]
    assert_same_rows(result, expected)


def test_narrowed_types_fit_values_and_sentinel(spark):
    rows = [(1, 2**31 - 1, 1, 1, 0.5, "a"), (None, 0, None, 0, None, None)]
    df = create_local_dataframe(
        spark,
        rows,
        "small bigint, large bigint, gappy tinyint, full tinyint, x double, t string",
    )
    result = TypeNarrower().fit(df).transform(df)
    assert [dtype for _, dtype in result.dtypes] == [
        "int",
        "bigint",
        "smallint",
        "tinyint",
        "float",
        "string",
    ]
    assert to_tuples(result)[1] == (-999, 0, -999, 0, -999.0, "missing")


def test_column_correlated_with_dropped_column_is_also_dropped(spark):
    base, noise, extra_noise = np.random.default_rng(0).normal(size=(3, 4000))
    data = np.column_stack(
        [np.zeros(4000), base, base + 0.28 * noise, base + 0.28 * (noise + extra_noise)]
    )
    df = create_local_dataframe(
        spark, data.tolist(), "C1 double, V1 double, V2 double, V3 double"
    )
    verdicts = [
        (v.column_name, v.verdict, v.correlated_with)
        for v in selection.check_redundancy(df)
    ]
    assert verdicts[0] == ("C1", "kept", None)
    assert verdicts[1:] == [
        ("V1", "kept", None),
        ("V2", "correlated", "V1"),
        ("V3", "correlated", "V2"),
    ]


def test_feature_matrix_matches_pandas(spark, rough_dir, tmp_path):
    payments = with_time_folds(read_joined_payments(rough_dir)).sort_values(
        "TransactionID"
    )
    train = payments[payments.fold == "train"]
    dropped = brute_force.redundant_columns(
        train, "C", 0.99
    ) | brute_force.redundant_columns(train, "V", 0.95)
    verdicts = features.redundant_column_filter(spark, rough_dir).where(
        "verdict != 'kept'"
    )
    assert dict(verdicts.select("column_name", "correlated_with").collect()) == dropped

    matrix = (
        features.build_feature_matrix(spark, rough_dir, output=str(tmp_path))
        .toArrow()
        .sort_by("TransactionID")
    )
    names = FeatureModel.load(str(tmp_path)).names
    assert names == [
        row.feature
        for row in sorted(features.select_features(spark, rough_dir).collect())
    ]
    assert names[:2] == ["TransactionAmt", "TransactionDT"] and not {
        *dropped,
        "C3",
        "DeviceInfo",
    } & set(names)
    v_columns = sorted(f"V{i}" for i in range(1, 340) if f"V{i}" not in dropped)
    assert names[-len(v_columns) - 1 :] == ["card_count_transactionamt", *v_columns]
    assert matrix["fold"].to_pylist() == list(payments.fold)
    expected = brute_force.feature_matrix(train, payments, names)
    np.testing.assert_allclose(
        np.stack(matrix["features"].to_numpy()), expected, rtol=1e-6, atol=1e-6
    )


def test_reloaded_model_produces_same_features_on_joined_input(
    spark, folds, model, tmp_path
):
    model.save(str(tmp_path))
    loaded = FeatureModel.load(str(tmp_path))
    assert_same_rows(
        loaded.transform(folds.joined()),
        model.matrix(folds, ["TransactionID", "fold", "isFraud"]),
    )


def test_salted_lookups_produce_same_matrix(folds, model, monkeypatch):
    expected = model.matrix(
        folds, ["TransactionID", "ProductCD", "DeviceType"]
    ).toArrow()
    monkeypatch.setattr(encoders, "INLINE_ENTRIES", 3)
    monkeypatch.setattr(encoders, "BROADCAST_BYTES", 0)
    refitted = FeaturePipeline().learn(folds.transform(fold_rows, "train"))
    assert_same_rows(
        refitted.matrix(folds, ["TransactionID", "ProductCD", "DeviceType"]), expected
    )


def test_validation_rows_and_labels_do_not_leak_into_train_features(folds, model):
    is_validation = col("fold") == "validation"
    changes = {
        "TransactionAmt": when(is_validation, 1.0)
        .otherwise(col("TransactionAmt"))
        .cast("float"),
        "ProductCD": when(is_validation, "A").otherwise(col("ProductCD")),
        "isFraud": 1 - col("isFraud"),
    }
    altered = folds.transform(lambda df: df.withColumns(changes))
    refitted = FeaturePipeline().learn(altered.transform(fold_rows, "train"))
    keep_cols = ["TransactionID", "fold"]
    assert_same_rows(
        fold_rows(refitted.matrix(altered, keep_cols), "train"),
        fold_rows(model.matrix(folds, keep_cols), "train"),
    )


def test_missing_columns_are_treated_as_null(folds, model):
    row = model.named_columns(
        model.transform(folds.transactions.select("TransactionAmt").limit(1))
    ).first()
    assert (row.V2, row.has_identity, row.card1_freq, row.card_mean_transactionamt) == (
        -999,
        0,
        1,
        -999,
    )


def test_all_feature_groups_can_be_disabled(folds):
    flags = {
        name: False
        for name, value in vars(FeatureSettings()).items()
        if isinstance(value, bool)
    }
    minimal_model = FeaturePipeline(FeatureSettings(**flags)).learn(folds)
    assert set(minimal_model.names) == set(folds.joined().columns) & set(
        selection.RAW_FEATURES
    ) - {"DeviceInfo"}
    assert len(minimal_model.matrix(folds).first().features) == len(minimal_model.names)


def test_audit_passes_on_built_matrix(spark, narrow_dir):
    audit = {
        row.feature: row for row in features.audit_features(spark, narrow_dir).collect()
    }
    verdicts = [
        audit[name].verdict for name in ("isFraud", "C1", "C2", "DeviceInfo", "V2")
    ]
    assert verdicts == ["excluded", "ok", "lost", "lost", "undeclared"]
    assert {row.n_null for row in audit.values()} == {0, None}


def test_audit_detects_missing_values_and_label_leakage(spark):
    rows = [
        ([1.0, None, 0.0],),
        ([float("nan"), None, 1.0],),
        ([1.0, 2.0],),
        ([1.0, 2.0, 0.0],),
    ]
    audit = selection.audit_features(
        create_local_dataframe(spark, rows, "features array<float>"),
        ["a", "b", "isFraud"],
        ["a"],
    )
    expected = [
        ("TransactionID", "excluded", None),
        ("isFraud", "leak", 1),
        ("a", "ok", 1),
        ("b", "undeclared", 2),
    ]
    assert_same_rows(audit.select("feature", "verdict", "n_null"), expected)
