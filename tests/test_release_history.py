"""Tests for releases that reuse unchanged partitions. Files are read via the manifest, as an external tool would."""

import json
import shutil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from riskframe.plans.publication import RunResults, summarise_published_runs
from riskframe.sources.release_history import (
    changed_rows,
    check_release_integrity,
    list_unreferenced_releases,
    restore,
)
from riskframe.sources.storage import create_local_dataframe
from tests import made_up
from tests.support import assert_same_rows

SCHEMA = "run_id string, score double"
# Synthetic run IDs that need special handling in paths and SQL.
UNCHANGED_ROWS = [("it's ${x} 50%", 0.5), ("é/😀", None), ("007", 0.25), ("007", 0.25)]


def test_excluding_published_run_does_not_rewrite_scores(spark, tmp_path):
    runs = made_up.runs(spark, ({}, {}, {}), ({}, {}, {}))
    scores = made_up.scored(spark, [0, 1], [0.25, 0.5], "r0").union(
        made_up.scored(spark, [1], [0.5], "r1")
    )
    results = RunResults.of(runs, scores)
    results.publish(str(tmp_path), by_run=True)
    second_release = results.publish(str(tmp_path), ["r1"], by_run=True)
    assert not Path(second_release.folder, "run_scores").exists()
    assert_same_rows(
        summarise_published_runs(second_release).select("run_id", "n_rows"), [("r0", 2)]
    )
