import pytest

from riskframe.llm.frames import apply_verdicts
from riskframe.sources.storage import create_local_dataframe
from tests.support import assert_same_rows, physical_plan

# Verdicts (output repeat counts) by key, with one entry per duplicate input row.
TIMES = {
    1: [0],
    2: [1],
    3: [2],
    4: [0, 0],
    5: [1, 1],
    6: [1, 0, 0],
    7: [2, 1],
    8: [2, 2],
    9: [0] * 3000 + [1],
}


def tables(spark, verdicts_by_key):
    rows = [
        (key, f"text {key}", repeats)
        for key, verdicts in verdicts_by_key.items()
        for repeats in verdicts
    ]
    df = create_local_dataframe(spark, rows, "key bigint, text string, times int")
    return df.selectExpr("key", "struct(key, text, 'extra' AS times) AS row"), df.drop(
        "text"
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
@pytest.mark.parametrize("at_most", [None, 1])
def test_row_counts_match_verdicts_with_and_without_broadcast(
    spark, many_partitions, at_most, broadcast_keys
):
    expected = [
        (key, f"text {key}", "extra")
        for key, counts in TIMES.items()
        for _ in range(sum(counts))[:at_most]
    ]
    assert_same_rows(
        apply_verdicts(*tables(spark, TIMES), at_most, broadcast_keys), expected
    )


def test_small_change_set_avoids_shuffle(spark):
    result = apply_verdicts(*tables(spark, {key: [key % 3] for key in range(30)}))
    assert result.count() == 30 and "Exchange hashpartitioning" not in physical_plan(
        result
    )
