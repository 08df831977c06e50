"""Tests for using the library's estimators and models as MLlib pipeline stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.tuning import ParamGridBuilder

from riskframe.features.derived import RowFeatures
from riskframe.features.encoders import (
    CardStatistics,
    FrequencyEncoder,
    OrdinalEncoder,
    OrdinalModel,
)
from riskframe.features.imputation import TypeNarrower
from riskframe.features.pipeline import FeaturePipeline
from riskframe.models.artifact import RiskModel
from riskframe.models.ensemble import Ensemble
from riskframe.settings import FeatureSettings
from riskframe.sources.tables import read_labelled_payments, new_payments
from tests.made_up import leaf, split
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def train(spark, narrow_dir):
    return read_labelled_payments(spark, narrow_dir).joined()


@pytest.fixture(scope="module")
def unseen(spark, narrow_dir):
    return new_payments(spark, narrow_dir).joined()


@pytest.fixture(scope="module")
def classifier(train) -> PipelineModel:
    features = FeaturePipeline(
        FeatureSettings(card_aggregations=False, missing_number=-1.0), as_vector=True
    )
    return Pipeline(
        stages=[features, DecisionTreeClassifier(labelCol="isFraud", maxDepth=2)]
    ).fit(train)


def test_feature_stages_round_trip_before_and_after_fit(train, unseen, tmp_path):
    stages = [
        RowFeatures(FeatureSettings(cyclical=False)),
        FrequencyEncoder(["card1", "DeviceInfo"]),
        CardStatistics(["card1", "card2"], {"C1": ["max"], "TransactionAmt": ["sum"]}),
        OrdinalEncoder(["ProductCD", "device_os"], missing="Absent"),
        TypeNarrower(),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    fitted = Pipeline.load(f"{tmp_path}/unfitted").fit(train)
    fitted.save(f"{tmp_path}/fitted")
    loaded = PipelineModel.load(f"{tmp_path}/fitted")

    result = loaded.transform(unseen)
    assert [stage.uid for stage in loaded.stages] == [
        stage.uid for stage in fitted.stages
    ]
    assert {"card_max_c1", "DeviceInfo_freq"} <= set(
        result.columns
    ) and "hour_of_day_sin" not in result.columns
    assert (
        loaded.stages[3].missing == "Absent"
        and result.dtypes == fitted.transform(unseen).dtypes
    )
    assert_same_rows(result, fitted.transform(unseen), tolerance=0)


def test_feature_pipeline_round_trips_with_mllib_classifier(
    classifier, unseen, tmp_path
):
    classifier.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    predictions = [
        sorted(model.transform(unseen).collect()) for model in (classifier, loaded)
    ]
    assert (
        predictions[0] == predictions[1]
        and len({row.probability[1] for row in predictions[1]}) > 1
    )
    assert (
        loaded.stages[0].settings == classifier.stages[0].settings
        and loaded.stages[0].cards is None
    )


def test_risk_model_is_pipeline_stage_with_threshold_param(
    classifier, unseen, tmp_path
):
    features = classifier.stages[0]
    ensemble = Ensemble.from_stored(
        "forest",
        0.0,
        [[split("C1", 2.0, 1, 2), leaf(0.25), leaf(0.75)]],
        features.names,
    )
    PipelineModel([RiskModel(features, ensemble, threshold=0.7)]).save(
        f"{tmp_path}/model"
    )
    (model,) = PipelineModel.load(f"{tmp_path}/model").stages
    predictions = model.transform(unseen).select("TransactionID", "is_fraud")
    assert_same_rows(predictions, unseen.selectExpr("TransactionID", "C1 > 2"))
    assert model.transform(unseen, {model.threshold: 0.8}).where("is_fraud").isEmpty()


def test_param_grid_toggles_feature_groups_without_mutating_stage(train):
    stage = RowFeatures()
    grid = ParamGridBuilder().addGrid(stage.time_parts, [False, True]).build()
    assert [
        "hour_of_day" in stage.transform(train, param_map).columns for param_map in grid
    ] == [False, True]
    assert stage.settings == FeatureSettings() and "time_parts" in stage.explainParams()


def test_saved_stage_cannot_be_overwritten_or_loaded_as_another_class(spark, tmp_path):
    OrdinalEncoder(["a"]).save(str(tmp_path))
    with pytest.raises(FileExistsError):
        OrdinalEncoder(["b"]).save(str(tmp_path))
    with pytest.raises(NotImplementedError):
        OrdinalEncoder(["b"]).write().overwrite()
    with pytest.raises(FileNotFoundError):
        OrdinalModel.load(str(tmp_path))
    assert OrdinalEncoder.load(str(tmp_path)).getInputCols() == ["a"]
