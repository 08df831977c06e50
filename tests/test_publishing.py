"""Tests for publishing. Output tables are read with standard readers such as pandas and csv, never through riskframe."""

import csv
import json
from pathlib import Path

import pandas as pd
import pytest
from riskframe.plans.publication import RunResults
from riskframe.sources.results import write_partitions, write_result
from riskframe.sources.storage import create_local_dataframe
from tests import made_up

# Synthetic strings chosen to break a naive CSV writer, paired with floats that require full precision.
EDGE_CASE_ROWS = [
    (' a, "b" ', 0.1 + 0.2),
    ("two\nlines", 1e-300),
    ("back\\slash \\N", -0.0),
    ("東京 😀", None),
    (None, 5e22),
]
EDGE_CASE_ROWS += [("carriage\rreturn", 1.0), ("# both\r\nends\r", 2.0)]


def read_csv_rows(folder: str) -> list[dict]:
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_rows(folder: str) -> list[dict]:
    return [
        json.loads(line)
        for path in Path(folder).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]


def test_excluded_runs_are_omitted_from_all_published_tables(spark, tmp_path):
    runs = made_up.runs(
        spark, ({}, {}, {"val/roc_auc": 0.75}), ({}, {}, {}), ({}, {}, {})
    )
    scores = made_up.scored(spark, [0, 1], [0.25, 0.5], "r0").union(
        made_up.scored(spark, [1], [0.5], "r1")
    )
    release = RunResults.of(runs, scores).publish(str(tmp_path), leave_out=["r1"])

    assert list(pd.read_parquet(release.location("run_scores")).run_id) == ["r0", "r0"]
    assert [
        (row["run_id"], row["roc_auc"])
        for row in read_json_rows(release.location("reports"))
    ] == [("r0", 1.0)]
    assert [[*row.values()] for row in read_csv_rows(release.location("runs"))] == [
        ["r0", "", "0.75"],
        ["r2", "", ""],
    ]
