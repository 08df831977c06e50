import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import count, spark_partition_id

from riskframe.operators import ordering
from riskframe.operators.joins import join_groups, make_join_prunable, salted_left_join
from riskframe.operators.order_statistics import (
    exact_quantile,
    order_statistic,
    totals_at_ranks,
)
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tables import Payments, read_labelled_payments
from tests.support import assert_same_rows, physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_span_ranges_and_preserve_null_group(spark, descending):
    rows = [
        (group, float(value), value % 5 + 1)
        for group in ("a", None)
        for value in range(-20, 20)
    ]
    df = create_local_dataframe(spark, rows, "group string, value double, n bigint")
    result = ordering.with_running_totals(
        df, ["value"], [-7.0, 0.0, 0.5, 11.0], ["n"], ["group"], descending, True
    )

    expected = []
    for group in ("a", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: row[1],
            reverse=descending,
        )
        counts = [n for *_, n in group_rows]
        expected += [
            (*row, *rest)
            for row, *rest in zip(
                group_rows, accumulate(counts), [120] * 40, [*counts[1:], None]
            )
        ]
    assert_same_rows(result, expected)


def test_row_numbers_are_consecutive_when_most_rows_are_duplicates(spark):
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, id, 1500) AS value"
    )
    numbered = sorted(
        ordering.with_row_number(df, ["value"], "place")
        .select("place", "value")
        .collect()
    )
    assert [row.place for row in numbered] == list(range(1, 3001))
    assert [row.value for row in numbered] == sorted(row.value for row in numbered)


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        ("int", [-(2**31), 2**31 - 1, 0, 0, 0, -1, 65_536, 65_535]),
        ("bigint", [-(2**63), 2**63 - 1, 2**53, 2**53 + 1, 2**53 + 2**30, 5, 5, 6]),
        ("double", [0.1, 0.1 + 1e-16, 0.1 + 1e-9, -3.5, 1e18, 2.0, 2.0, 7.0]),
    ],
)
def test_order_statistic_is_exact(spark, sql_type, values):
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], f"x {sql_type}"
    )
    for rank in (1, 3, 6, 8):
        value = sorted(values)[rank - 1]
        expected = (value, sum(other < value for other in values), values.count(value))
        assert order_statistic(df, "x", lambda _, rank=rank: rank) == expected
    assert order_statistic(df, "x", lambda n: n + 1) is None


def test_totals_at_ranks_handle_ties_and_duplicates(spark):
    rng = random.Random(1)
    rows = [
        (i, float(rng.choice([0, 0, 0, 1, 2])), rng.randrange(2)) for i in range(600)
    ]
    rows += [(300, 0.0, 1)] * 300
    df = create_local_dataframe(
        spark, rows, "TransactionID bigint, value double, label int"
    )
    ranks = [1, 250, 400, 700, 900]
    result = totals_at_ranks(df, "value", "label", list(map(str, ranks)))

    sorted_rows = sorted(rows, key=lambda row: (row[1], row[0], row[2]))
    expected = [
        (rank, sorted_rows[rank - 1][1], sum(row[2] for row in sorted_rows[:rank]))
        for rank in ranks
    ]
    assert_same_rows(result.select("rank", "value", "amount_through"), expected)


def test_exact_quantile_interpolates(spark):
    groups = {
        "one": [4.0],
        "tied": [0.1] * 50,
        "spread": np.random.default_rng(0).exponential(size=333).tolist(),
    }
    df = create_local_dataframe(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "name string, x double",
    )
    expected = [(name, float(np.quantile(xs, 0.99))) for name, xs in groups.items()]
    assert_same_rows(exact_quantile(df, "x", 0.99, ["name"]), expected)


def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, session_option
):
    session_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(9000).selectExpr(
        "id AS TransactionID", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS found")
    key_counts = skewed_df.groupBy("key").agg(count("*").alias("n_rows"))
    joined = salted_left_join(
        skewed_df, lookup_df, ["key"], key_counts, rows_per_task=50
    )

    assert_same_rows(joined, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        )
        < 1800
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_groups_are_broadcast_only_within_row_limit(
    spark, session_option, limit, is_broadcast
):
    session_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = create_local_dataframe(
        spark, [("a", 1), (None, 2), ("c", 3)], "group string, x int"
    )
    groups_df = create_local_dataframe(
        spark, [("a", 10), (None, 20)], "group string, y int"
    )
    joined = join_groups(df, groups_df, ["group"], broadcast_rows=limit)
    assert ("Broadcast" in physical_plan(joined)) == is_broadcast
    assert_same_rows(joined, [("a", 1, 10), (None, 2, 20)])


def test_prunable_join_is_eliminated_when_right_columns_are_unused(spark):
    right_df = make_join_prunable(
        spark.range(5).selectExpr("id AS TransactionID", "id AS fact")
    )
    joined = (
        spark.range(9).toDF("TransactionID").join(right_df, "TransactionID", "left")
    )
    assert "Join" not in physical_plan(joined.select("TransactionID"))
    assert "Join" in physical_plan(joined)


@pytest.mark.parametrize("many_passes", [False, True])
def test_identity_join_splits_skewed_partition(spark, session_option, many_passes):
    session_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_option("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    session_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 60_000, numPartitions=8)
    transactions = df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS TransactionID", "xxhash64(id) AS payload"
    )
    identity = spark.range(20_000).selectExpr("id AS TransactionID", "id AS fact")
    joined = Payments(transactions, identity).joined(many_passes)
    assert len(joined.toArrow()) == 60_000 and "skew=true" in physical_plan(joined)


@pytest.mark.parametrize("many_passes", [False, True])
def test_identity_is_not_broadcast_even_when_files_are_small(
    spark, data_dir, many_passes
):
    devices = (
        read_labelled_payments(spark, data_dir)
        .joined(many_passes)
        .select("isFraud", "DeviceType")
    )
    assert "Broadcast" not in physical_plan(
        devices
    ) and "SortMergeJoin" in physical_plan(devices)
