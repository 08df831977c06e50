import inspect
import json
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from riskframe.features import encoders
from riskframe.models import learners
from riskframe.models import matrix as matrices
from riskframe.models.artifact import RiskModel
from riskframe.models.ensemble import Ensemble
from riskframe.models.matrix import FoldMatrix, feature_array
from riskframe.operators.experiments import flatten_runs
from riskframe.operators.splits import train_and_validation
from riskframe.plans import ablation
from riskframe.plans import training as training_plan
from riskframe.plans.evaluation import evaluate_artifact, read_report_table
from riskframe.plans.scoring import score_payments
from riskframe.plans.training import Project
from riskframe.queries import features, training
from riskframe.settings import ModelSettings, StoppingSettings
from riskframe.sources.results import read_result
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tables import (
    Payments,
    read_labelled_payments,
    new_payments,
    read_table,
)
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    read_joined_payments,
    physical_plan,
    with_time_folds,
)

SMALL_SETTINGS = training.UNSTOPPED.changed(
    search={"trials": 3},
    model={"trees": 3, "max_depth": 3, "min_leaf_rows": 20, "class_weight": "ratio"},
    evaluation={"resamples": 50},
    gate={"min_roc_auc": 0.7, "min_average_precision": 0.0},
)


@pytest.fixture(scope="module")
def matrix(spark, narrow_dir) -> FoldMatrix:
    return FoldMatrix.of_payments(read_labelled_payments(spark, narrow_dir))


@pytest.fixture(scope="module")
def folds(narrow_dir) -> dict[str, pd.DataFrame]:
    return dict(iter(with_time_folds(read_joined_payments(narrow_dir)).groupby("fold")))


@pytest.fixture(scope="module")
def artifact(spark, narrow_dir, tmp_path_factory) -> tuple[str, str]:
    """Train and save a model, then return the output directory and the model directory."""
    output_dir = tmp_path_factory.mktemp("artifact")
    training.score_with_saved_model(spark, narrow_dir, SMALL_SETTINGS, str(output_dir))
    return str(output_dir), str(next(output_dir.glob("model-*/")))


def test_class_weights():
    assert learners.class_weights(27.6, 90, 10) == (1.0, 27.6)
    assert learners.class_weights("ratio", 90, 10) == (1.0, 9.0)
    assert learners.class_weights("balanced", 80, 20) == (0.625, 2.5)
    assert learners.class_weights("balanced", 80, 0) == (1.0, 1.0)


@pytest.mark.parametrize("kind", ["boosted", "forest"])
def test_exported_trees_match_mllib_scores(spark, matrix, kind, monkeypatch):
    monkeypatch.setattr(learners, "TREES_PER_GROVE", 3)
    fitted = learners.fit_trees(
        matrix, replace(SMALL_SETTINGS.model, kind=kind, trees=5)
    )
    ensemble = fitted.export(spark)
    assert len(set(map(tuple, ensemble.trees))) == 5 and sum(
        fitted.importances().values()
    ) == pytest.approx(1)
    exported_scores = matrix.validation.select(
        "TransactionID", ensemble.probability(feature_array())
    )
    assert_same_rows(
        exported_scores,
        fitted.score(matrix.validation).select("TransactionID", "score"),
        tolerance=1e-12,
    )
    for tree in ensemble.trees:
        split_nodes = [node for node in tree if node.slot is not None]
        assert all(
            node.cover == tree[node.left].cover + tree[node.right].cover
            for node in split_nodes
        )
        assert min(node.cover for node in tree) >= SMALL_SETTINGS.model.min_leaf_rows


def test_importances_of_first_rounds_match_shorter_fit(spark, matrix):
    expected = learners.fit_trees(
        matrix, replace(SMALL_SETTINGS.model, trees=2)
    ).importances()
    assert learners.fit_trees(matrix, SMALL_SETTINGS.model).importances_through(
        spark, 2
    ) == pytest.approx(expected)


def test_trees_are_independent_of_partitioning_and_validation_labels(
    spark, narrow_dir, matrix, folds
):
    validation_start = folds["validation"].TransactionDT.min()

    def repartition_and_flip_labels(df):
        flipped_label = f"tinyint(IF(TransactionDT >= {validation_start}, 1 - isFraud, isFraud)) AS isFraud"
        return df.repartition(7).selectExpr(*df.drop("isFraud").columns, flipped_label)

    perturbed = FoldMatrix.of_payments(
        read_labelled_payments(spark, narrow_dir).transform(repartition_and_flip_labels)
    )
    assert learners.fit_trees(perturbed, SMALL_SETTINGS.model).export(
        spark
    ) == learners.fit_trees(matrix, SMALL_SETTINGS.model).export(spark)


def test_hot_key_is_spread_across_partitions_and_fit_stays_deterministic(
    spark, narrow_dir, folds, monkeypatch
):
    monkeypatch.setattr(matrices, "COPIES_PER_CHUNK", 100)
    monkeypatch.setattr(matrices, "MIN_PARTITION_ROWS", 800)
    hot_ids = {name: fold.TransactionID.iloc[9] for name, fold in folds.items()}

    def build_skewed_matrix(num_partitions: int, validation_copies: int) -> FoldMatrix:
        copies_sql = f"decode(TransactionID, {hot_ids['train']}, 1950, {hot_ids['validation']}, {validation_copies}, 1)"

        def duplicate_hot_rows(df):
            return (
                df.selectExpr("*", f"explode(sequence(1, {copies_sql}))")
                .drop("col")
                .repartition(num_partitions)
            )

        split_payments = read_labelled_payments(spark, narrow_dir).transform(
            train_and_validation
        )
        return FoldMatrix.of_folds(split_payments.transform(duplicate_hot_rows))

    first = build_skewed_matrix(2, 1)
    second = build_skewed_matrix(7, 450)
    partition_counts = (
        first.train.where(f"TransactionID = {hot_ids['train']}")
        .groupBy(spark_partition_id())
        .count()
    )
    assert (
        partition_counts.agg(F.sum("count")).first()[0] == 1950
        and partition_counts.agg(F.max("count")).first()[0] < 975
    )
    assert second.validation.count() == first.validation.count() + 449
    assert learners.fit_trees(first, SMALL_SETTINGS.model).export(
        spark
    ) == learners.fit_trees(second, SMALL_SETTINGS.model).export(spark)


def test_early_stopping_extends_fit_from_best_round_and_evaluates_each_round_once(
    matrix, monkeypatch
):
    tree_limits, evaluated_rounds = [], []

    def fake_fit_trees(_, settings):
        tree_limits.append(settings.trees)
        ensemble = Ensemble.from_stored(
            "boosted", 0.0, [[made_up.leaf(1.0)]] * settings.trees, []
        )
        return SimpleNamespace(export=lambda _: ensemble)

    def fake_measure(_, model):
        for round_no in range(len(evaluated_rounds) + 1, len(model.trees) + 1):
            evaluated_rounds.append(round_no)
            yield {"roc_auc": min(round_no, 150) / 200}

    monkeypatch.setattr(learners, "fit_trees", fake_fit_trees)
    monkeypatch.setattr(learners.RoundEvaluator, "measure", fake_measure)
    model, *_ = learners.fit_with_early_stopping(
        matrix, ModelSettings(), StoppingSettings()
    )
    assert (len(model.trees), tree_limits, evaluated_rounds) == (
        150,
        [200, 300],
        list(range(1, 251)),
    )


@pytest.mark.parametrize(
    "peak, lengths",
    [
        (40, [300]),
        (120, [300]),
        (200, [300]),
        (450, [300, 600]),
        (950, [300, 600, 1000]),
    ],
)
def test_large_fold_is_refitted_only_when_best_round_exceeds_twice_the_patience(
    matrix, monkeypatch, peak, lengths
):
    tree_limits, evaluated_rounds = [], []

    def fake_fit_trees(_, settings):
        tree_limits.append(settings.trees)
        ensemble = Ensemble.from_stored(
            "boosted", 0.0, [[made_up.leaf(1.0)]] * settings.trees, []
        )
        return SimpleNamespace(export=lambda _: ensemble)

    def fake_measure(_, model):
        for round_no in range(len(evaluated_rounds) + 1, len(model.trees) + 1):
            evaluated_rounds.append(round_no)
            yield {"roc_auc": min(round_no, peak) / 1000}

    monkeypatch.setattr(learners, "fit_trees", fake_fit_trees)
    monkeypatch.setattr(learners.RoundEvaluator, "measure", fake_measure)
    large_matrix = replace(
        matrix, class_sizes={**matrix.class_sizes, ("train", 0): 500_000}
    )
    fit = learners.fit_with_early_stopping(
        large_matrix, ModelSettings(), StoppingSettings()
    )
    assert (len(fit.best.trees), len(fit.last.trees), tree_limits) == (
        peak,
        min(peak + 100, 1000),
        lengths,
    )


def test_initial_tree_limit_does_not_affect_trees_or_history(matrix, monkeypatch):
    overfit_settings = ModelSettings(learning_rate=1.0, max_depth=4, min_leaf_rows=2)
    stopping = StoppingSettings(patience=2)
    short_fit = learners.fit_with_early_stopping(matrix, overfit_settings, stopping)
    monkeypatch.setattr(learners, "LARGE_FOLD_ROWS", 1)
    long_fit = learners.fit_with_early_stopping(matrix, overfit_settings, stopping)
    assert (long_fit.best, long_fit.last, long_fit.history) == (
        short_fit.best,
        short_fit.last,
        short_fit.history,
    )


def test_early_stopping_keeps_best_round_and_stops_well_below_tree_limit(
    matrix, monkeypatch
):
    tree_limits = []
    original_fit_trees = learners.fit_trees
    monkeypatch.setattr(
        learners,
        "fit_trees",
        lambda *args: tree_limits.append(args[1].trees) or original_fit_trees(*args),
    )
    overfit_settings = ModelSettings(
        trees=1000, learning_rate=1.0, max_depth=4, min_leaf_rows=2
    )
    monkeypatch.setattr(learners, "ROUNDS_PER_BLOCK", 3)
    stopping = StoppingSettings(patience=2, watch_train=True, train_rows=500)
    model, *_, history = learners.fit_with_early_stopping(
        matrix, overfit_settings, stopping
    )

    history = create_local_dataframe(
        matrix.rows.sparkSession, history, learners.ROUNDS_SCHEMA
    )
    curve = history.where("fold = 'validation'").orderBy("round_no").toPandas()
    assert (
        len(model.trees) == curve.roc_auc.idxmax() + 1 == len(curve) - 2
        and sum(tree_limits) < 100
    )
    assert history.where("fold = 'train'").first().n_rows == 500
    scores = matrix.validation.select(
        "label", model.probability(feature_array()).alias("score")
    ).toPandas()
    assert brute_force.roc_auc(scores.label, scores.score.round(12)) == pytest.approx(
        curve.roc_auc.max()
    )


def test_early_stopped_fit_logs_metric_history(spark, narrow_dir, tmp_path):
    rounds = training.early_stopped_fit(
        spark,
        narrow_dir,
        SMALL_SETTINGS.changed(stopping={"patience": 2}),
        str(tmp_path),
    )
    logged_auc = (
        Project(spark, str(tmp_path)).tracker.history().where("metric = 'val/auc'")
    )
    assert_same_rows(
        logged_auc.select("step", "metric_value"), rounds.select("round_no", "val_auc")
    )
    assert [
        row.is_best for row in rounds.orderBy(-rounds.val_auc, "round_no").collect()
    ] == [True, False, False]


def test_train_full_model_stops_early_and_writes_model_card(
    spark, narrow_dir, folds, tmp_path
):
    overfit_params = {"trees": 1000, "learning_rate": 1.0, "min_leaf_rows": 2}
    settings = SMALL_SETTINGS.changed(model=overfit_params, stopping={"patience": 2})
    predictions = training.train_full_model(
        spark, narrow_dir, settings, str(tmp_path)
    ).toPandas()
    first_row = predictions.iloc[0]
    assert sorted(predictions.TransactionID) == sorted(
        folds["validation"].TransactionID
    )
    assert (
        first_row.last_round == first_row.best_round + 2
        and first_row.last_auc <= first_row.best_auc
    )
    recomputed_aucs = [
        brute_force.roc_auc(predictions.isFraud, scores.round(12))
        for scores in (predictions.score, predictions.last_score)
    ]
    assert recomputed_aucs == pytest.approx(
        [first_row.best_auc, first_row.last_auc], abs=1e-6
    )
    assert (
        Project(spark, str(tmp_path))
        .tracker.history()
        .where("metric = 'val/auc'")
        .count()
        == first_row.last_round
    )

    (model_dir,) = tmp_path.glob("models/*")
    card = json.loads((model_dir / "model_card.json").read_text())
    markdown = (model_dir / "model_card.md").read_text()
    assert (card["sizes"]["n_train"], card["sizes"]["trees"]) == (
        len(folds["train"]),
        first_row.best_round,
    )
    assert (
        card["thresholds"]["best_threshold"]
        == RiskModel.load(str(model_dir)).getThreshold()
    )
    assert (
        len(card["top_features"]) == 10 and {"C1", "V2"} <= card["top_features"].keys()
    )
    assert (
        f"| roc_auc | {card['metrics']['roc_auc']:.4g} |" in markdown
        and "| C1 |" in markdown
    )


def test_saved_model_scores_edge_case_rows_without_transaction_ids(
    spark, narrow_dir, artifact
):
    decisions = training.score_with_saved_model(
        spark, narrow_dir, SMALL_SETTINGS, artifact[0]
    ).toPandas()
    assert (
        len(decisions) == 120
        and decisions.probability.between(0, 1).all()
        and decisions.probability.nunique() > 1
    )
    assert (decisions.is_fraud == (decisions.probability >= decisions.threshold)).all()

    payments_without_ids = (
        new_payments(spark, narrow_dir).joined().drop("TransactionID")
    )
    rescored = RiskModel.load(artifact[1]).transform(payments_without_ids)
    assert_same_rows(
        rescored, decisions.drop(columns="TransactionID").itertuples(index=False)
    )


def test_saved_model_explanations_match_exact_shapley_values(
    spark, narrow_dir, artifact
):
    model = RiskModel.load(artifact[1])
    explanations = training.explain_saved_model(
        spark, narrow_dir, SMALL_SETTINGS, artifact[0]
    ).collect()
    features_by_id = dict(
        model.feature_model.matrix(
            new_payments(spark, narrow_dir), ["TransactionID"]
        ).collect()
    )
    trees = [
        [{"feature": None, "category": None} | node for node in tree]
        for tree in model.ensemble.to_stored()
    ]
    for row in explanations[:15]:
        feature_values = dict(
            zip(model.feature_model.names, features_by_id[row.TransactionID])
        )
        shapley_values = brute_force.shapley(trees, feature_values)
        assert len(row.top_features) == 20
        assert row.top_features == sorted(
            row.top_features,
            key=lambda entry: (-abs(entry.contribution), entry.feature),
        )
        for name, value, contribution in row.top_features:
            assert (value, contribution) == pytest.approx(
                (feature_values[name], shapley_values.get(name, 0.0))
            )
        log_odds = (
            row.base_value
            + sum(entry.contribution for entry in row.top_features)
            + row.other_contribution
        )
        assert log_odds == pytest.approx(
            np.log(row.probability / (1 - row.probability))
        )


def test_streamed_features_match_pandas_after_restart(
    spark, narrow_dir, folds, matrix, tmp_path
):
    features.stream_features(spark, narrow_dir, output=str(tmp_path))
    streamed = (
        features.stream_features(spark, narrow_dir, output=str(tmp_path))
        .toArrow()
        .sort_by("TransactionID")
    )
    test_payments = read_joined_payments(narrow_dir, "test").sort_values(
        "TransactionID"
    )
    expected = brute_force.feature_matrix(folds["train"], test_payments, matrix.names)
    np.testing.assert_allclose(
        np.stack(streamed["features"].to_numpy()), expected, rtol=1e-6, atol=1e-6
    )


def test_training_registers_model_that_reproduces_reported_metrics(
    spark, narrow_dir, folds, tmp_path
):
    result = training.train_and_register(
        spark, narrow_dir, SMALL_SETTINGS, str(tmp_path)
    ).first()
    project = Project(spark, str(tmp_path))
    scores = project.tracker.scores().toPandas()
    assert (result.n_train, result.n_val, len(scores)) == (
        len(folds["train"]),
        *[len(folds["validation"])] * 2,
    )
    assert result.roc_auc == pytest.approx(
        brute_force.roc_auc(scores.label, scores.score)
    )

    previous_versions = pd.read_parquet(f"{narrow_dir}/model_versions.parquet").query(
        "model_name == 'leafwise'"
    )
    version = (
        project.registry.versions().where(f"run_id = '{scores.run_id[0]}'").first()
    )
    assert (
        result.model_version
        == version.model_version
        == previous_versions.model_version.max() + 1
    )
    assert (version.aliases, version.threshold) == (
        [result.outcome],
        result.best_threshold,
    )
    assert (
        read_report_table(spark, project.reports, "feature_importance").count()
        == result.n_features
    )

    model = RiskModel.load(project.model_folder(version.run_id))
    report = evaluate_artifact(
        read_labelled_payments(spark, narrow_dir),
        model,
        "again",
        project.reports,
        SMALL_SETTINGS,
    ).first()
    assert (report.roc_auc, report.best_threshold) == pytest.approx(
        (result.roc_auc, result.best_threshold)
    )
    assert report.ap_ci_lower < report.average_precision < report.ap_ci_upper


def test_what_if_responses_match_registered_model_scores_on_modified_rows(
    spark, narrow_dir, tmp_path
):
    responses = training.what_if_with_trained_model(
        spark, narrow_dir, SMALL_SETTINGS, str(tmp_path)
    ).toPandas()
    responses = responses.sort_values("call_id").reset_index()
    model = Project(spark, str(tmp_path)).served_model("leafwise")
    payments_df = new_payments(spark, narrow_dir).joined()

    def score_with_overrides(**overrides) -> pd.Series:
        modified_df = payments_df.withColumns(
            {name: lit(value) for name, value in overrides.items()}
        )
        return (
            model.transform(modified_df)
            .orderBy("TransactionID")
            .toPandas()
            .probability.head(40)
        )

    assert list(responses.status) == ["ok", "ok", "unknown_column", "ok"] * 10
    np.testing.assert_allclose(
        responses.base_probability,
        score_with_overrides().where(responses.status == "ok"),
    )
    np.testing.assert_allclose(
        responses.probability[0::4], score_with_overrides(C1=12, V2=3)[0::4]
    )
    np.testing.assert_allclose(
        responses.probability[3::4], score_with_overrides(ProductCD="C", card1=3)[3::4]
    )
    assert (responses.probability - responses.base_probability)[0::4].mean() > 0.2


def test_calls_for_same_payment_are_salted_by_call_id(
    spark, narrow_dir, matrix, monkeypatch, session_option
):
    session_option("spark.sql.debug.maxToStringFields", "1000")
    monkeypatch.setattr(encoders, "BROADCAST_BYTES", 0)
    calls = (
        new_payments(spark, narrow_dir)
        .joined()
        .withColumn("call_id", monotonically_increasing_id())
    )
    assert "xxhash64(call_id" in physical_plan(
        matrix.feature_model.matrix(Payments(calls), ["call_id"])
    )


def test_failed_training_run_is_marked_aborted_and_registers_no_model(
    spark, narrow_dir, tmp_path
):
    project = Project(spark, str(tmp_path))
    empty_train_settings = SMALL_SETTINGS.changed(split={"embargo_seconds": 10**9})
    with pytest.raises(ValueError, match="train fold is empty"):
        training_plan.train_and_register(
            read_labelled_payments(spark, narrow_dir), project, empty_train_settings
        )
    assert (
        flatten_runs(project.tracker.runs()).first().is_aborted
        and project.registry.versions().isEmpty()
    )


def test_tuning_respects_time_limit_and_serves_best_model(spark, narrow_dir, tmp_path):
    time_limited_settings = SMALL_SETTINGS.changed(
        model={"trees": 2}, search={"trials": 50, "time_limit_seconds": 0}
    )
    trials = training.tune_hyperparameters(
        spark, narrow_dir, time_limited_settings, str(tmp_path)
    ).toPandas()
    assert list(trials.trial) == [0, 1, 2] and list(trials.trial[trials.is_best]) == [
        trials.val_auc.idxmax()
    ]
    assert (
        json.loads((tmp_path / "best_settings.json").read_text())["val_auc"]
        == trials.val_auc.max()
        > 0.7
    )

    project = Project(spark, str(tmp_path))
    runs = flatten_runs(project.tracker.runs()).toPandas()
    assert (
        len(runs) == 4
        and runs.roc_auc[runs.run_name.str.contains("tuned")].item()
        == trials.val_auc.max()
    )
    assert len(project.served_model("leafwise").ensemble.trees) == 2


def test_tuning_stops_trials_early_and_registers_best_model(
    spark, narrow_dir, tmp_path
):
    low_patience_settings = SMALL_SETTINGS.changed(
        model={"trees": 6, "learning_rate": 0.3}, stopping={"patience": 1}
    )
    trials = training.tune_and_register(
        spark, narrow_dir, low_patience_settings, str(tmp_path)
    ).toPandas()
    assert (
        list(trials.last_round) == list((trials.best_round + 1).clip(upper=6))
        and trials.last_round.min() < 6
    )
    assert (trials.last_auc <= trials.val_auc).all() and list(
        trials.outcome.notna()
    ) == list(trials.is_best)
    best_trial = trials.loc[trials.val_auc.idxmax()]
    assert best_trial.is_best and (
        best_trial.rounds,
        best_trial.roc_auc,
    ) == pytest.approx((best_trial.best_round, best_trial.val_auc))

    project = Project(spark, str(tmp_path))
    runs = flatten_runs(project.tracker.runs()).collect()
    (parent_run,) = (run for run in runs if "parent_run_id" not in run.tags)
    child_best_rounds = [
        run.best_iteration
        for run in runs
        if run.tags.get("parent_run_id") == parent_run.run_id
    ]
    assert sorted(child_best_rounds) == sorted(trials.best_round) and parent_run.params[
        "model.max_depth"
    ] == str(best_trial.max_depth)
    assert (
        project.registry.versions()
        .where(f"run_id = '{parent_run.run_id}'")
        .first()
        .model_version
        == best_trial.model_version
    )
    assert (
        read_report_table(spark, project.reports, "roc_curve").first().run_id
        == parent_run.run_id
    )


def test_ablation_fits_stop_early_and_log_best_round(spark, narrow_dir, tmp_path):
    overfit_params = {"trees": 1000, "learning_rate": 1.0, "min_leaf_rows": 2}
    settings = SMALL_SETTINGS.changed(
        model=overfit_params, stopping={"enabled": True, "patience": 2}
    )
    project = Project(spark, str(tmp_path))
    result = ablation.feature_ablation(
        read_labelled_payments(spark, narrow_dir), project, settings, [40], []
    ).first()
    curve = (
        project.tracker.history()
        .where("metric = 'val/auc'")
        .toPandas()
        .set_index("step")
        .metric_value.sort_index()
    )
    assert (
        result.rounds
        == flatten_runs(project.tracker.runs()).first().best_iteration
        == curve.idxmax()
    )
    assert len(curve) == result.rounds + 2 and result.val_auc == pytest.approx(
        curve.max()
    )


def test_ablation_removes_each_feature_group_and_reports_auc_delta(
    spark, narrow_dir, tmp_path
):
    project = Project(spark, str(tmp_path))
    results = training.feature_ablation(
        spark, narrow_dir, SMALL_SETTINGS, seeds=[40], output=str(tmp_path)
    )
    by_variant = {row.variant: row for row in results.collect()}
    baseline = by_variant["baseline"]
    assert (
        len(by_variant)
        == 13
        == project.tracker.scores().select("run_id").distinct().count()
    )
    assert by_variant["v_features"].removed_columns == ["V10", "V2"]
    assert by_variant["email_domain"].removed_columns == ["p_r_domain_match"]
    assert (
        len(by_variant["cyclical"].removed_columns) == 6
        and by_variant["id_codes_encoding"].removed_columns == []
    )
    assert by_variant["count_corr_filter"].n_features == baseline.n_features + 1
    summaries = read_result(spark, f"{tmp_path}/ablation_summary", file_format="csv")
    summary = summaries.where("variant = 'v_features'").first()
    assert float(summary.delta_auc) == pytest.approx(
        by_variant["v_features"].val_auc - baseline.val_auc
    )
    assert float(summary.delta_auc) < -0.03


def test_model_families_are_registered_and_ranked_with_mean_ensemble(
    spark, narrow_dir, tmp_path
):
    leaderboard = (
        training.compare_model_families(
            spark, narrow_dir, SMALL_SETTINGS, str(tmp_path)
        )
        .orderBy("place")
        .toPandas()
    )
    assert (
        list(leaderboard.place) == [1, 2, 3, 4]
        and leaderboard.roc_auc.is_monotonic_decreasing
        and leaderboard.roc_auc.min() > 0.7
    )
    project = Project(spark, str(tmp_path))
    assert {row.model_name for row in project.registry.versions().collect()} == set(
        leaderboard.model
    ) - {"ensemble"}
    scores = project.tracker.scores().toPandas()
    mean_scores = scores.assign(
        score=scores.groupby("TransactionID").score.transform("mean").round(12)
    )
    assert leaderboard.roc_auc[leaderboard.model == "ensemble"].item() == pytest.approx(
        brute_force.roc_auc(mean_scores.label, mean_scores.score)
    )

    versions = project.registry.versions().union(
        made_up.versions(spark, {"model_name": "lost"})
    )
    predictions = score_payments(
        new_payments(spark, narrow_dir).joined(), project.load_versions(versions)
    )
    assert_same_rows(
        predictions.groupBy("error").count(), [(None, 360), ("model_unavailable", 120)]
    )


def test_learning_curve_uses_exact_train_percentages(spark, narrow_dir, folds):
    curve = (
        training.learning_curve(spark, narrow_dir, SMALL_SETTINGS)
        .orderBy("train_percent")
        .toPandas()
    )
    assert list(curve.n_train) == [
        len(folds["train"]) * percent // 100 for percent in (10, 20, 30, 50, 70, 100)
    ]
    assert set(curve.n_val) == {len(folds["validation"])}
    assert curve.val_ap.iloc[-1] > 2 * folds["validation"].isFraud.mean()


def test_fit_handles_two_row_single_class_train_fold(spark, narrow_dir):
    tiny_matrix = FoldMatrix.of_payments(
        read_labelled_payments(spark, narrow_dir),
        SMALL_SETTINGS.changed(split={"max_train_rows": 2}),
    )
    scores = (
        learners.fit_trees(tiny_matrix, ModelSettings(trees=8, row_share=0.3))
        .score(tiny_matrix.validation)
        .toPandas()
    )
    assert tiny_matrix.size("train") == 2 and scores.score.between(0, 1).all()


def test_split_strategies_count_distinct_ids_and_are_fitted_once(
    spark, narrow_dir, folds, tmp_path
):
    first_run, second_run = (
        training.split_strategy_gap(
            spark, narrow_dir, SMALL_SETTINGS, str(tmp_path)
        ).collect()
        for _ in range(2)
    )
    assert (
        first_run == second_run
        and spark.read.parquet(f"{tmp_path}/tracker/runs.parquet").count() == 2
    )
    gaps = {row.strategy: row for row in first_run}
    assert (gaps["random"].train_ids, gaps["random"].val_ids) == (2000, 500)
    assert (
        gaps["temporal"].train_ids == folds["train"].TransactionID.nunique()
        and gaps["temporal"].auc_gap == 0
    )
    assert gaps["random"].auc_gap == gaps["random"].roc_auc - gaps["temporal"].roc_auc


def test_cross_validation_holds_every_row_out_once(spark, narrow_dir):
    result = training.cross_validated_metrics(
        spark, narrow_dir, SMALL_SETTINGS, folds=2
    ).toPandas()
    assert (
        sorted(result.fold) == [0, 1]
        and result.n_rows.sum() == 2503
        and result.roc_auc.min() > 0.7
    )


def test_feature_importance_ranks_informative_features_first(spark, narrow_dir):
    importances = (
        training.feature_importance(spark, narrow_dir, SMALL_SETTINGS)
        .orderBy("place")
        .toPandas()
    )
    assert set(importances.feature[:2]) == {
        "C1",
        "V2",
    } and importances.importance.sum() == pytest.approx(1)
    stability = (
        training.importance_stability(spark, narrow_dir, SMALL_SETTINGS, fits=3)
        .orderBy("place")
        .toPandas()
    )
    assert (
        set(stability.feature[:2]) == {"C1", "V2"}
        and len(stability) == 20
        and set(stability.n_fits) == {3}
    )
    assert stability.rank_std[0] < 1


def test_stationary_data_shows_drift_only_with_time_features(
    spark, narrow_dir, tmp_path
):
    result = training.adversarial_drift(spark, narrow_dir, output=str(tmp_path)).first()
    histogram = (
        read_result(spark, f"{tmp_path}/score_histogram").groupBy("fold").sum("n_rows")
    )
    assert (
        result.drift
        and training.held_out_drift(spark, narrow_dir).first().drift is False
    )
    assert_same_rows(
        histogram, [("train", result.n_train), ("validation", result.n_val)]
    )


def test_injected_drift_is_detected_without_time_features(
    spark, narrow_dir, folds, tmp_path
):
    # Inject drift by shifting the synthetic V10 feature in the validation period.
    shifted_v10 = expr(
        f"float(V10 + IF(TransactionDT >= {folds['validation'].TransactionDT.min()}, 0.7, 0))"
    )
    payments = read_labelled_payments(spark, narrow_dir)
    payments.transactions.withColumn("V10", shifted_v10).write.parquet(
        f"{tmp_path}/train_transaction.parquet"
    )
    payments.identity.write.parquet(f"{tmp_path}/train_identity.parquet")
    result = training.held_out_drift(spark, str(tmp_path)).first()
    assert result.drift is True and result.adversarial_auc > 0.85
