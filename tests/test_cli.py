import re

import pandas as pd
import pytest

from riskframe.cli import available_queries, main
from riskframe.settings import Settings, load_settings
from riskframe.sources.results import write_result
from tests.support import assert_same_rows


def test_settings_precedence_is_overrides_then_file_then_defaults(tmp_path):
    config = tmp_path / "run.toml"
    config.write_text('experiment = "deep"\n[model]\ntrees = 50\nmax_depth = 12\n')
    overrides = [
        "model.trees=7",
        "model.row_share=1",
        "model.class_weight=ratio",
        'features.card_keys=["card1"]',
    ]
    model = {"trees": 7, "max_depth": 12, "row_share": 1.0, "class_weight": "ratio"}
    expected = Settings().changed(
        experiment="deep", model=model, features={"card_keys": ("card1",)}
    )
    assert load_settings(str(config), overrides) == expected


@pytest.mark.parametrize(
    "override",
    [
        "model.num_leaves=31",
        "model.trees=many",
        "model.row_share=2",
        "model",
        "model=1",
    ],
)
def test_rejects_unknown_or_invalid_settings(override):
    with pytest.raises(ValueError):
        load_settings(overrides=[override])


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        available_queries()
    )


def test_query_command_accepts_options_and_saves_result(spark, narrow_dir, tmp_path):
    options = [
        "--option",
        "offset=2490",
        "--option",
        "limit=50",
        "--save",
        f"{tmp_path}/page",
    ]
    main(["query", "transaction_page", narrow_dir, *options])
    page = spark.read.parquet(f"{tmp_path}/page").collect()
    assert sorted(row.row_position for row in page) == list(range(2490, 2500))


def test_trained_model_supports_scoring_and_run_comparison(
    spark, narrow_dir, tmp_path, capsys
):
    settings = [
        "model.trees=2",
        "model.max_depth=2",
        "stopping.enabled=false",
        "evaluation.resamples=0",
    ]
    main(
        [
            "train",
            narrow_dir,
            f"{tmp_path}/project",
            *(arg for setting in settings for arg in ("--set", setting)),
        ]
    )
    model_dir = next(tmp_path.glob("project/models/*"))
    main(["score", narrow_dir, str(model_dir), "--save", f"{tmp_path}/decisions"])
    assert spark.read.parquet(f"{tmp_path}/decisions").count() == 120
    main(["compare-runs", f"{tmp_path}/project/tracker", f"{tmp_path}/comparison"])
    assert model_dir.name in capsys.readouterr().out

    main(["register", f"{tmp_path}/project", "project"])
    main(["export", f"{tmp_path}/project", f"{tmp_path}/exported"])
    (report,) = spark.sql("SELECT run_id, n_val FROM project.reports_report").collect()
    assert spark.sql(
        "SELECT run_id, count(*) FROM project.tracker_run_scores GROUP BY run_id"
    ).collect() == [report]
    assert (
        list(pd.read_parquet(*tmp_path.glob("exported/*/tracker_run_scores")).run_id)
        == [model_dir.name] * report.n_val
    )


def test_written_table_can_be_exported_and_registered(spark, tmp_path, capsys):
    for num_rows in (5, 2):
        write_result(spark.range(num_rows), f"{tmp_path}/table")
    main(["export", f"{tmp_path}/table", f"{tmp_path}/exported", "--format", "csv"])
    (export_path,) = re.findall(rf"{tmp_path}/exported/[^ |]+", capsys.readouterr().out)
    main(["register", f"{tmp_path}/table", "from_the_command_line"])
    assert (
        spark.read.csv(export_path, header=True).count()
        == 2
        == spark.table("from_the_command_line.table").count()
    )


def test_merge_monitor_and_publish_commands(spark, tiny_dir, tmp_path, capsys):
    # Both payments are synthetic.
    lines = "TransactionAmt,isFraud,TransactionID,TransactionDT", "5,0,1,9", "7,1,2,9"
    (tmp_path / "train_transaction.csv").write_text("\n".join(lines))
    main(["merge", str(tmp_path), f"{tmp_path}/tables"])
    assert f"{tmp_path}/tables/train_transaction.parquet" in capsys.readouterr().out
    main(["monitor", tiny_dir, str(tmp_path), f"{tmp_path}/decay"])
    assert set(pd.read_parquet(*tmp_path.glob("decay/*/weekly_report")).n_rows) == {2}

    excluded_run, *published_runs = pd.read_parquet(
        f"{tiny_dir}/run_scores.parquet"
    ).run_id.unique()
    main(
        [
            "publish",
            tiny_dir,
            f"{tmp_path}/shared",
            "--leave-out",
            excluded_run,
            "--database",
            "shared",
        ]
    )
    assert_same_rows(
        spark.sql("SELECT run_id FROM shared.reports"), zip(published_runs)
    )


def test_answer_stream_scores_requests_from_payment_store(spark, tiny_dir, tmp_path):
    requests_path = f"{tiny_dir}/score_requests.parquet"
    store_path = f"{tmp_path}/store"
    main(["store-payments", tiny_dir, store_path])
    main(
        [
            "answer-stream",
            tiny_dir,
            store_path,
            requests_path,
            f"{tmp_path}/job",
            "--explain",
            "3",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    responses = pd.read_parquet(tmp_path / "out")
    assert len(responses) == len(pd.read_parquet(requests_path)) and set(
        responses.top_features.dropna().map(len)
    ) == {3}
