"""Tests for CSV preparation and rebuilds. All CSV data is synthetic; many lines are deliberately malformed."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskframe.functions.csv_text import as_number, csv_fields
from riskframe.operators.validation import infer_column_types
from riskframe.plans import preparation, rebuild
from riskframe.plans.preparation import prepare_folder, read_prepared
from riskframe.queries import ingest_sql, training
from riskframe.settings import Settings
from riskframe.sources.deliveries import LINES_SCHEMA, Delivery
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tables import read_labelled_payments, read_table
from tests import made_up
from tests.support import assert_same_rows, connect, to_tuples

PAYMENT_HEADER = "TransactionID,isFraud,TransactionAmt,card1,V1"


def write_delivery(folder, **files: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


@pytest.fixture
def source(tmp_path) -> str:
    return write_delivery(
        tmp_path / "source",
        train_transaction_a=[PAYMENT_HEADER, '1,0,"2.5",7,1.50', "", "2,1, 3e1 ,8"],
        train_transaction_b=[PAYMENT_HEADER, "3,0,1,text,", "4,5,1,1,", "x,0,-50,1,"],
        train_transaction_c=["other,columns", "5,0,1,1,"],
        train_identity_a=["TransactionID,DeviceInfo", '1,"a ""b"", c",surplus'],
        train_identity_b=["TransactionID,DeviceInfo", "2,x", "2,x", ",y"],
        sample_submission=["TransactionID,isFraud"],
    )


FIRST_REPORT = [
    ("train_transaction_a.csv", "train_transaction", 2, 0, "written", 2),
    ("train_transaction_b.csv", "train_transaction", 3, 2, "rejected", 0),
    ("train_transaction_c.csv", "train_transaction", 1, 1, "rejected", 0),
    ("train_identity_a.csv", "train_identity", 1, 0, "written", 1),
    ("train_identity_b.csv", "train_identity", 3, 3, "rejected", 0),
    ("sample_submission.csv", "sample_submission", 0, 0, "written", 0),
]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é\\', max_size=5), min_size=1, max_size=6),
        min_size=30,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    records = [*records, ['",' * 20_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    df = create_local_dataframe(
        spark, zip(buffer.getvalue().splitlines()), "line string"
    )
    assert [
        fields for (fields,) in to_tuples(df.select(csv_fields(col("line"))))
    ] == records


def test_numbers_are_parsed_strictly(spark):
    cases = {
        " +12 ": (12, 12.0),
        "1.5e1": (None, 15.0),
        "40000": (None, 40000.0),
        **dict.fromkeys(
            ["1e50", "NaN", "Infinity", "1d", "0x10", "1 2", "\t1", "1\n", "", None],
            (None, None),
        ),
    }
    df = create_local_dataframe(spark, zip(cases), "x string")
    parsed = df.select(as_number(col("x"), "smallint"), as_number(col("x"), "float"))
    assert to_tuples(parsed) == list(cases.values())


def test_invalid_files_are_rejected_and_rerun_is_idempotent(spark, source, tmp_path):
    destination = tmp_path / "tables"
    assert_same_rows(prepare_folder(spark, source, str(destination)), FIRST_REPORT)
    stored = read_labelled_payments(spark, str(destination)).joined()
    assert [dtype for _, dtype in stored.dtypes] == [
        "bigint",
        "tinyint",
        "float",
        "smallint",
        "float",
        "string",
    ]
    assert_same_rows(
        stored, [(1, 0, 2.5, 7, 1.5, 'a "b", c'), (2, 1, 30.0, 8, None, None)]
    )

    files = set(destination.rglob("*"))
    assert_same_rows(prepare_folder(spark, source, str(destination)), FIRST_REPORT)
    assert set(destination.rglob("*")) == files


def test_restart_after_interruption_writes_no_duplicates(
    spark, source, tmp_path, monkeypatch
):
    original_store = preparation._store

    def store_then_interrupt(*args):
        original_store(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preparation, "_store", store_then_interrupt)
        prepare_folder(spark, source, f"{tmp_path}/tables")
    monkeypatch.setattr(preparation, "MAX_LISTED_FILES", 0)
    assert_same_rows(prepare_folder(spark, source, f"{tmp_path}/tables"), FIRST_REPORT)


def test_incremental_load_widens_types_and_rejects_duplicate_identity(
    spark, source, tmp_path
):
    destination = f"{tmp_path}/tables"
    prepare_folder(spark, source, destination)
    new_files = {
        "train_transaction_d": [PAYMENT_HEADER, "9,0,1,,n/a"],
        "train_identity_c": ["TransactionID,DeviceInfo", "1,z"],
    }
    with pytest.raises(ValueError, match="earlier files"):
        prepare_folder(
            spark, write_delivery(tmp_path / "apart", **new_files), destination
        )

    report = prepare_folder(
        spark, write_delivery(tmp_path / "source", **new_files), destination
    )
    assert (
        report.where("file_name = 'train_identity_c.csv'").first().status == "rejected"
    )
    stored = read_prepared(spark, destination, "train_transaction").select(
        "card1", "V1"
    )
    assert_same_rows(stored, [(7.0, "1.50"), (8.0, None), (None, "n/a")])
    assert_same_rows(
        read_labelled_payments(spark, destination).transactions.select("V1"),
        [(1.5,), (None,), (None,)],
    )


def test_folder_and_table_sources_match_on_header_edge_cases(
    spark, tmp_path, session_option
):
    session_option("spark.sql.files.maxPartitionBytes", "40")
    files = {
        "sample_submission_0": ["no,id", "1,0.5"],
        "sample_submission_a": [
            "TransactionID,isFraud",
            "1,0.5",
            " ",
            *["TransactionID,isFraud"] * 2,
        ],
        "sample_submission_b": ['"TransactionID","isFraud"', "2,0.5", "3,0.5"],
        "train_transaction_a": [PAYMENT_HEADER, "1,0,1,1,", PAYMENT_HEADER, "2,0,1,1,"],
        "train_transaction_b": [
            "\N{BYTE ORDER MARK}" + PAYMENT_HEADER,
            "3,1,2,70000,1e3",
        ],
    }
    expected = [
        ("sample_submission_0.csv", "sample_submission", 1, 1, "rejected", 0),
        ("sample_submission_a.csv", "sample_submission", 4, 0, "written", 4),
        ("sample_submission_b.csv", "sample_submission", 2, 0, "written", 2),
        ("train_transaction_a.csv", "train_transaction", 3, 1, "rejected", 0),
        ("train_transaction_b.csv", "train_transaction", 1, 0, "written", 1),
    ]
    lines = [
        (0, name[:-2], f"{name}.csv", *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines)
    ]
    deliveries = {
        "folder": Delivery.from_folder(
            spark, write_delivery(tmp_path / "source", **files)
        ),
        "table": Delivery.from_table(
            create_local_dataframe(spark, lines, LINES_SCHEMA)
        ),
    }
    for name, delivery in deliveries.items():
        assert_same_rows(preparation.prepare(delivery, f"{tmp_path}/{name}"), expected)
        stored = read_prepared(spark, f"{tmp_path}/{name}", "train_transaction")
        assert [dtype for _, dtype in stored.dtypes] == [
            "bigint",
            "tinyint",
            "float",
            "double",
            "float",
        ]
        assert to_tuples(stored) == [(3, 1, 2.0, 70000.0, 1000.0)]


def test_types_resolved_from_cast_failures_match_full_inference(spark, tiny_dir):
    delivery = Delivery.from_table(read_table(spark, tiny_dir, "raw_lines"))
    validated = preparation.validate_files(
        delivery, create_local_dataframe(spark, [], "TransactionID bigint")
    )
    types = preparation._resolve_stored_types(validated, delivery)
    inferred = infer_column_types(delivery.records, delivery.headers).select(
        "dataset", "column_name", "stored_type"
    )
    assert_same_rows(
        [(dataset, *column) for dataset in types for column in types[dataset].items()],
        inferred,
    )


def test_empty_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        prepare_folder(spark, str(tmp_path), f"{tmp_path}/tables")


def test_rebuild_skips_up_to_date_stages(spark, tmp_path, monkeypatch):
    transactions, identity = made_up.make_narrow_payments(1500, 1, 0)
    transactions["V10"] = transactions.V10.astype(str).where(
        transactions.TransactionID != 50, "broken"
    )
    transactions.to_csv(tmp_path / "train_transaction.csv", index=False)
    identity.to_csv(tmp_path / "train_identity.csv", index=False)
    fast_settings = Settings().changed(
        model={"trees": 2}, stopping={"enabled": False}, evaluation={"resamples": 0}
    )
    stage_calls = []
    interruptions = [InterruptedError()]

    def spy_on_stage(name: str):
        stage = getattr(rebuild, name)

        def wrapper(*args):
            stage_calls.append(name)
            if name == "_train" and interruptions:
                raise interruptions.pop()
            return stage(*args)

        monkeypatch.setattr(rebuild, name, wrapper)

    def run_rebuild(run_settings: Settings):
        return rebuild.rebuild(
            Delivery.from_folder(spark, str(tmp_path)), f"{tmp_path}/work", run_settings
        ).first()

    spy_on_stage("_prepare")
    spy_on_stage("_train")
    with pytest.raises(InterruptedError):
        run_rebuild(fast_settings)
    result = run_rebuild(fast_settings)
    assert (result.files_written, result.n_rows, result.n_with_identity) == (
        2,
        1503,
        500,
    ) and result.roc_auc > 0.7
    assert run_rebuild(fast_settings) == result and stage_calls == [
        "_prepare",
        "_train",
        "_train",
    ]
    run_rebuild(fast_settings.changed(model={"trees": 1}))
    assert stage_calls[3:] == ["_train"]


def test_rebuild_trains_on_accepted_files_from_full_delivery(spark, data_dir):
    files = connect(data_dir).sql(ingest_sql.PREPARE_CSV_DROPS).df()
    result = training.rebuild_from_raw(
        spark, data_dir, training.UNSTOPPED.changed(model={"trees": 2})
    ).first()
    assert {"written": result.files_written, "rejected": result.files_rejected} == dict(
        files.status.value_counts()
    )
    assert (
        result.n_rows == files.stored_rows[files.dataset == "train_transaction"].sum()
    )
    assert (
        result.n_rows / 5
        <= result.n_val
        < result.n_train
        <= result.n_rows - result.n_val
    )
