"""Tests that each CSV file is parsed using its own header. All data is synthetic; some lines are deliberately malformed."""

import csv
import gzip
import io

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from riskframe.cli import main
from riskframe.functions.csv_text import (
    as_number,
    csv_fields,
    float_fields,
    reorder_fields,
)
from riskframe.plans.layout_audit import audit_layouts
from riskframe.plans.preparation import (
    merge_payment_files,
    prepare_folder,
    read_prepared,
    table_locations,
)
from riskframe.queries import ingest, ingest_sql
from riskframe.sources import deliveries, growing
from riskframe.sources.deliveries import LINES_SCHEMA, Delivery
from riskframe.sources.storage import create_local_dataframe
from tests.support import assert_same_rows, connect, physical_plan, to_tuples
from tests.test_preparation import write_delivery

HEADER = "TransactionID,isFraud,TransactionAmt,card1,card6"
LINES = ['1,0,2.5,7,"a, ""b"""', "2,1,3,8, nan ,surplus", "3,0,4,9"]
PAYMENTS = [(1, 0, 2.5, 7, 'a, "b"'), (2, 1, 3.0, 8, " nan "), (3, 0, 4.0, 9, None)]


def read_published_rows(spark, destination) -> list[tuple]:
    """Read payments from the reported table location, asserting that plain Spark and pandas return the same rows."""
    location = table_locations(spark, str(destination))["train_transaction"]
    pandas_df = pd.read_parquet(location).drop(columns="file_name").astype(object)
    rows = to_tuples(spark.read.parquet(location).drop("file_name"))
    assert sorted(rows) == sorted(
        pandas_df.where(pandas_df.notna(), None).itertuples(index=False, name=None)
    )
    return rows


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(st.text('a ,"é', max_size=12), min_size=50, max_size=80),
    st.permutations([*range(5), None]),
)
def test_reorder_fields_preserves_values(spark, lines, positions):
    df = create_local_dataframe(spark, zip([*lines, 'x",a,"y']), "line string")
    line = col("line")
    for before, after in to_tuples(
        df.select(csv_fields(line), csv_fields(reorder_fields(line, lit(positions))))
    ):
        assert after == [
            before[i] if i in range(len(before)) else "" for i in positions
        ]


def test_reordered_columns_produce_same_rows_from_folder_or_table(
    spark, tmp_path, session_option
):
    session_option("spark.sql.files.maxPartitionBytes", "50")
    reordered = [
        'card6,,"card1", transactionamt ,isFraud,TransactionID',
        '"a, ""b""",x,7,2.5,0,1',
        " nan ,,8,3,1,2,x",
    ]
    files = {
        "train_transaction_a": [HEADER, *LINES],
        "train_transaction b%": [*reordered, "", ",,9,4,0,3"],
    }
    report = prepare_folder(
        spark, write_delivery(tmp_path / "source", **files), f"{tmp_path}/tables"
    )
    assert to_tuples(report.select("status", "stored_rows")) == [("written", 3)] * 2
    assert [*table_locations(spark, f"{tmp_path}/tables").values()] == [
        f"{tmp_path}/tables/train_transaction.parquet"
    ]
    assert_same_rows(read_published_rows(spark, tmp_path / "tables"), 2 * PAYMENTS)

    lines = [
        (0, "train_transaction", name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines)
    ]
    delivery = Delivery.from_table(create_local_dataframe(spark, lines, LINES_SCHEMA))
    text = "\n".join(
        line for (line,) in to_tuples(delivery.records.select("line_text"))
    )
    reader = csv.DictReader(io.StringIO(text), delivery.header("train_transaction"))
    assert_same_rows(
        [(int(row["card1"]), row["card6"] or None) for row in reader],
        [row[3:] for row in 2 * PAYMENTS],
    )


def test_single_layout_skips_join_and_file_limit_is_enforced(
    spark, tmp_path, monkeypatch
):
    source = write_delivery(
        tmp_path,
        train_transaction_a=[HEADER, *LINES],
        train_transaction_b=[HEADER, *LINES],
    )
    assert "Join" not in physical_plan(Delivery.from_folder(spark, source).records)
    monkeypatch.setattr(deliveries, "MAX_FILES", 1)
    with pytest.raises(ValueError, match="a delivery may have"):
        Delivery.from_folder(spark, source)


def test_validation_uses_column_names_and_only_accepted_files_add_columns(
    spark, tmp_path
):
    source = write_delivery(
        tmp_path / "source",
        usual=[HEADER, *LINES],
        swapped=["isFraud,TransactionID,TransactionAmt,V1", "7,1,1,0.5"],
        unlabelled=["TransactionID,TransactionAmt", "8,1"],
        ambiguous=["TransactionID,isFraud,TransactionAmt,isfraud", "9,0,1,1"],
    )
    newer_csv = (
        "note,V340,TransactionAmt,isFraud,TransactionID\nlate,n/a,5,1,4\n,0.25,6,0,5\n"
    )
    (tmp_path / "source" / "newer.csv.gz").write_bytes(
        gzip.compress(newer_csv.encode())
    )

    for _ in range(2):
        report = merge_payment_files(spark, source, f"{tmp_path}/tables")
    assert_same_rows(
        report.where("status = 'written'").select("file_name"),
        zip(["newer.csv.gz", "usual.csv"]),
    )
    stored = read_prepared(spark, f"{tmp_path}/tables", "train_transaction")
    assert stored.dtypes[3:] == [
        ("card1", "smallint"),
        ("card6", "string"),
        ("V340", "float"),
        ("note", "string"),
    ]
    newer_rows = [
        (4, 1, 5.0, None, None, None, "late"),
        (5, 0, 6.0, None, None, 0.25, None),
    ]
    assert_same_rows(
        read_published_rows(spark, tmp_path / "tables"),
        [*((*row, None, None) for row in PAYMENTS), *newer_rows],
    )


def test_new_files_are_appended_and_schema_evolution_changes_table_location(
    spark, tmp_path, monkeypatch
):
    def merge_file(name: str, *lines: str) -> str:
        merge_payment_files(
            spark,
            write_delivery(tmp_path / name, **{name: list(lines)}),
            f"{tmp_path}/tables",
        )
        return table_locations(spark, f"{tmp_path}/tables")["train_transaction"]

    initial_location = merge_file("a", HEADER, *LINES[:2])
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "tables").rglob("part-*")
    }
    assert (
        merge_file("b", "card1,TransactionAmt,isFraud,TransactionID", "9,4,0,3")
        == initial_location
    )

    new_column_file = "c", "V7,TransactionID,isFraud,TransactionAmt", "1.5,4,0,1"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(growing, "commit_document", lambda *_: 1 / 0)
        merge_file(*new_column_file)
    assert_same_rows(read_published_rows(spark, tmp_path / "tables"), PAYMENTS)

    assert merge_file(*new_column_file) != initial_location and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    expected = [*((*row, None) for row in PAYMENTS), (4, 0, 1.0, None, None, 1.5)]
    assert_same_rows(read_published_rows(spark, tmp_path / "tables"), expected)


def test_adding_to_externally_written_table_raises(spark, tmp_path):
    (tmp_path / "train_transaction.parquet").mkdir()
    with pytest.raises(FileExistsError):
        growing.EvolvingTable(spark, str(tmp_path), "train_transaction").add(
            spark.range(1)
        )


EDGE_CASE_FILES = {
    "usual": [HEADER, *LINES, ""],
    "renamed": ['isFraud, transactionid ,,"Amount, net",card1', "0,1,,2,3"],
    "no_id": ["card1", "7"],
    "twice": ["TransactionID,card1,CARD1"],
    "reserved": ["TransactionID,file_name", "1"],
}


def test_headers_read_on_executors_match_headers_read_on_driver(
    spark, tmp_path, monkeypatch, session_option
):
    session_option("spark.sql.files.maxPartitionBytes", "40")
    source = write_delivery(
        tmp_path,
        **EDGE_CASE_FILES,
        **{"with mark%": [deliveries.BYTE_ORDER_MARK + HEADER, LINES[0]]},
    )
    (tmp_path / "empty.csv").touch()
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"card1,TransactionID\r\n5,6\r\n")
    )
    driver_delivery = Delivery.from_folder(spark, source, "train_transaction")

    monkeypatch.setattr(deliveries, "DRIVER_OPENED_FILES", 0)
    monkeypatch.setattr(
        deliveries,
        "first_line",
        lambda *_: pytest.fail("a file was opened outside a task"),
    )
    executor_delivery = Delivery.from_folder(spark, source, "train_transaction")
    assert (executor_delivery.layouts, executor_delivery.headers) == (
        driver_delivery.layouts,
        driver_delivery.headers,
    )
    assert_same_rows(executor_delivery.files, driver_delivery.files)
    assert_same_rows(
        executor_delivery.records.drop("line_id"),
        driver_delivery.records.drop("line_id"),
    )
    assert executor_delivery.records.count() == 8


def test_layout_audit_reports_anomalies_per_file(spark, tmp_path, session_option):
    session_option("spark.sql.files.maxPartitionBytes", "40")
    delivery = Delivery.from_folder(
        spark, write_delivery(tmp_path, **EDGE_CASE_FILES), "train_transaction"
    )
    audit = audit_layouts(delivery, {"train_transaction": HEADER.split(",")}).drop(
        "dataset"
    )
    expected = [
        ("usual.csv", None, 5, "", "", False, 3, 1, 1),
        ("renamed.csv", None, 5, "TransactionAmt,card6", "Amount, net", True, 1, 0, 0),
        (
            "no_id.csv",
            "no_id",
            1,
            "TransactionID,isFraud,TransactionAmt,card6",
            "",
            False,
            1,
            0,
            0,
        ),
        (
            "twice.csv",
            "repeated_name",
            3,
            "isFraud,TransactionAmt,card6",
            "",
            False,
            0,
            0,
            0,
        ),
        (
            "reserved.csv",
            "reserved_name",
            2,
            "isFraud,TransactionAmt,card1,card6",
            "file_name",
            False,
            1,
            1,
            0,
        ),
    ]
    assert_same_rows(audit, expected)
    invalid_files = {
        name
        for name, layout in to_tuples(delivery.files)
        if not delivery.layouts[layout].names
    }
    assert invalid_files == {name for name, problem, *_ in expected if problem}


def test_layout_audit_matches_reference_sql_on_edge_cases(spark, tmp_path):
    lines = [
        (0, "train_transaction", f"{name}.csv", *line)
        for name, file_lines in EDGE_CASE_FILES.items()
        for line in enumerate(file_lines)
    ]
    create_local_dataframe(spark, lines, LINES_SCHEMA).write.parquet(
        f"{tmp_path}/raw_lines.parquet"
    )
    expected = connect(str(tmp_path)).sql(ingest_sql.AUDIT_CSV_LAYOUTS).fetchall()
    assert_same_rows(ingest.audit_csv_layouts(spark, str(tmp_path)), expected)

    source = write_delivery(tmp_path / "source", **EDGE_CASE_FILES)
    main(
        [
            "inspect",
            source,
            "--dataset",
            "train_transaction",
            "--save",
            f"{tmp_path}/audit",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/audit"), expected)


def test_batch_float_parsing_matches_strict_cast(spark):
    edge_cases = [
        "",
        " ",
        "+.5",
        " -1. ",
        "1e+2",
        "1e",
        "++1",
        "1+",
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        "é",
        "-0.0",
    ]
    extremes = [
        "1e39",
        "-1e999999999999",
        "1e-46",
        "1e-45",
        "3.4028235e38",
        "3.4028236e38",
        "9" * 50,
        "16777217",
    ]
    lines = [
        ",".join(edge_cases),
        ",".join(extremes),
        "1.00000005960464477539062500001",
        None,
        "",
        '"1.5","2,5",3',
    ]
    lines += [f"{number / 7},{number}e-{number % 50}" for number in range(600)]
    df = create_local_dataframe(spark, zip(lines), "line string").coalesce(1)
    line = col("line")
    strict_cast = transform(csv_fields(line), lambda text: as_number(text, "float"))
    for actual, expected in df.select(float_fields(line), strict_cast).collect():
        assert repr(actual) == repr(expected)


def test_reorder_fields_uses_per_row_positions_within_batch(spark):
    cases = [
        ("a,é,c", [2, None, 1, 3, 0], "c,,é,,a"),
        (None, [0], None),
        ("a,b", None, None),
        ('"a,b",c', [1, 0], 'c,"a,b"'),
        ("", [1, 0, -1], ",,"),
    ]
    df = create_local_dataframe(
        spark, cases * 150, "line string, positions array<int>, expected string"
    ).coalesce(1)
    assert_same_rows(
        df.withColumn("expected", reorder_fields(col("line"), col("positions"))), df
    )


def test_merge_sorts_lines_before_batch_float_parsing(spark, tmp_path, monkeypatch):
    plans = []
    original_add = growing.EvolvingTable.add
    monkeypatch.setattr(
        growing.EvolvingTable,
        "add",
        lambda *args: plans.append(physical_plan(args[1])) or original_add(*args),
    )
    (tmp_path / "first.csv").write_text("\n".join([HEADER, *LINES]))
    (tmp_path / "second.csv").write_bytes(
        b"card6,card1,TransactionAmt,isFraud,TransactionID\n\xff,6,5E-1,1,4"
    )
    merge_payment_files(spark, str(tmp_path), f"{tmp_path}/merged")

    assert sorted(read_published_rows(spark, tmp_path / "merged")) == [
        *PAYMENTS,
        (4, 1, 0.5, 6, "\N{REPLACEMENT CHARACTER}"),
    ]
    assert plans[0].index("ArrowEvalPython") < plans[0].index("Sort [file_name")


def test_merge_validates_rows_and_widens_only_undeclared_columns(spark, tmp_path):
    header = "card1,note,V340,TransactionAmt,isFraud,TransactionID"
    (tmp_path / "good.csv").write_text(f"{header}\nx,1.50,y,2.5,0,1\n7,late,3,4,1,2")
    (tmp_path / "bad.csv").write_text(f"{header}\n7,1,3,4,2,3")
    report = merge_payment_files(spark, str(tmp_path), f"{tmp_path}/merged")

    assert_same_rows(
        report.select("file_name", "bad_rows"), [("good.csv", 0), ("bad.csv", 1)]
    )
    merged = read_prepared(spark, f"{tmp_path}/merged", "train_transaction").select(
        *header.split(",")
    )
    assert_same_rows(
        merged, [(None, "1.50", None, 2.5, 0, 1), (7, "late", 3.0, 4.0, 1, 2)]
    )
