"""Tests that ranking metrics over synthetic score arrays match those computed from exploded rows."""

import numpy as np
import pytest

from riskframe.operators import score_arrays
from riskframe.operators.ranking import rank_metrics
from riskframe.sources.storage import create_local_dataframe
from tests.support import assert_same_rows, physical_plan

SCHEMA = "fold string, label tinyint, sums array<double>"


@pytest.mark.parametrize("rows_per_range", [100, 10_000])
def test_rank_metrics_by_position_match_exploded_metrics(
    spark, monkeypatch, rows_per_range
):
    monkeypatch.setattr(score_arrays, "ROWS_PER_RANGE", rows_per_range)
    rng = np.random.default_rng(0)
    rows = [
        (
            ["train", None][n % 2],
            label,
            [0.0, rng.integers(3) + n % 3 * 1e-12, rng.normal() + label],
        )
        for n, label in enumerate((rng.random(900) < 0.2).astype(int).tolist())
    ]
    rows += [
        ("no fraud", 0, [1.0, -0.0, 3.0]),
        ("all fraud", 1, [1.0, 2.0, 3.0]),
        ("train", None, [0.0, 0.0, 0.0]),
    ]
    scored = create_local_dataframe(spark, rows, SCHEMA).repartition(3)
    result = score_arrays.rank_metrics_by_position(scored, "sums", "fold", decimals=9)

    exploded = scored.selectExpr(
        "*",
        "posexplode(transform(sums, x -> rint(x * 1e9) / 1e9)) AS (position, score)",
    )
    assert "Generate" not in physical_plan(result)
    assert_same_rows(result, rank_metrics(exploded, ["fold", "position"]))


def test_empty_input_returns_no_metrics(spark):
    assert score_arrays.rank_metrics_by_position(
        create_local_dataframe(spark, [], SCHEMA), "sums", "fold", decimals=9
    ).isEmpty()
