"""Convert delivered CSV files to validated Parquet tables with compact column types.

The destination holds one plain ``<dataset>.parquet`` table per dataset, partitioned by source file, and a ledger of
converted files. The job is idempotent and can be restarted at any point: the ledger is written last and files that
are already stored are skipped. A table's schema is the union of its files' columns. If later files add or widen
columns, the table is rewritten to a new folder, which ``table_locations`` reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    inline_outer,
    size,
    when,
    xxhash64,
)

from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident
from riskframe.operators import validation
from riskframe.operators.joins import merge_aggregates, union_all
from riskframe.schema import (
    DECLARED_COLUMNS,
    KEY_COLUMN,
    declared_type,
    columns_with_prefix,
    sort_columns_by_schema,
)
from riskframe.session import map_concurrently, spread
from riskframe.sources.deliveries import DATASETS, Delivery
from riskframe.sources.growing import SchemaVersion, EvolvingTable
from riskframe.sources.storage import checkpoint, create_local_dataframe, read_or_empty
from riskframe.sources.tables import table_path

LEDGER_SCHEMA = "file_name string, dataset string, data_rows bigint, bad_rows bigint"
MAX_LISTED_FILES = 10_000


def prepare_folder(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Run ``prepare`` on the CSV files in a folder. Raises an error if there are none."""
    return prepare(Delivery.from_folder(spark, source), destination)


def merge_payment_files(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Run ``prepare`` on a folder's CSV files as labelled payments with the declared types, regardless of layout."""
    return prepare(
        Delivery.from_folder(spark, source, "train_transaction"),
        destination,
        widen=False,
    )


def prepare(delivery: Delivery, destination: str, widen: bool = True) -> DataFrame:
    """Convert all valid, unconverted files and return a status row per file.

    A file with any invalid line is ``rejected`` in full without affecting other files. ``stored_rows`` is counted
    from the output table. Column types are widened to fit all values. With ``widen=False``, declared columns and
    new anonymized ``V`` columns keep their types, and values that do not fit become null.
    """
    if not delivery.headers:
        raise ValueError("the delivery holds no files")
    spark = delivery.scan.sparkSession
    ledger_path = table_path(destination, "converted_files")
    converted = read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    pending = delivery.of_files(
        lambda scan: _filter_by_files(scan, converted, keep=False)
    )
    # A column affects validation or type inference only if a rule reads it or its type can be widened.
    pending = pending.without(
        _fixed_type_columns(delivery, widen)
        - {name for name, _ in validation.PAYMENT_RULES.values()}
    )
    known_identities = _filter_by_files(
        _read_stored_dataset(spark, destination, "train_identity"), converted
    )
    validation_results = checkpoint(validate_files(pending, known_identities))
    file_stats = validation_results.drop("layout", "misfits")

    accepted = file_stats.where("bad_rows = 0")
    if types := _resolve_stored_types(
        validation_results.where("bad_rows = 0"), pending, widen
    ):

        def write_dataset(dataset: str) -> None:
            dataset_files = (
                files.where(col("dataset") == dataset)
                for files in (accepted, converted)
            )
            _store(
                delivery.of_dataset(dataset),
                EvolvingTable(spark, destination, dataset),
                types[dataset],
                *dataset_files,
            )

        map_concurrently(spark, write_dataset, types)
        accepted.write.parquet(ledger_path, "append")

    stored_rows = union_all(
        [
            _read_stored_dataset(spark, destination, dataset).select("file_name")
            for dataset in DATASETS
        ]
    )
    files = merge_aggregates(
        [converted, file_stats, stored_rows.groupBy("file_name").count()], ["file_name"]
    )
    return files.dropna(subset="dataset").selectExpr(
        *file_stats.columns,
        "IF(bad_rows > 0, 'rejected', 'written') AS status",
        "coalesce(count, 0) AS stored_rows",
    )


def table_locations(spark: SparkSession, destination: str) -> dict[str, str]:
    """Map each prepared dataset to the folder holding exactly its current rows, readable by any Parquet reader."""
    versions = {
        dataset: EvolvingTable(spark, destination, dataset).current()
        for dataset in DATASETS
    }
    return {
        dataset: version.location for dataset, version in versions.items() if version
    }


def read_prepared(spark: SparkSession, destination: str, dataset: str) -> DataFrame:
    """Read a prepared dataset. If no files were accepted, return an empty DataFrame with only the key column."""
    return _read_stored_dataset(spark, destination, dataset).drop("file_name")


def validate_files(delivery: Delivery, known_identities: DataFrame) -> DataFrame:
    """Count each file's ``data_rows`` and ``bad_rows`` and collect its type mismatches (``misfits``) in one pass.

    Labelled payments must satisfy the payment rules. Labelled identities need an integer key that is unique across
    the delivery and ``known_identities``. If a file has no usable header, all its rows are invalid.
    """
    is_record = col("is_record")
    violations = validation.broken_rules(delivery.header("train_transaction"))
    mismatches = [
        when(col("dataset") == name, validation.misfits(header))
        for name, header in delivery.headers.items()
    ]
    lines = spread(delivery.of_dataset(*delivery.headers).lines).select(
        "file_name",
        "dataset",
        "is_record",
        (
            is_record & (col("dataset") == "train_transaction") & (size(violations) > 0)
        ).alias("is_bad"),
        when(is_record, coalesce(*mismatches)).alias("misfits"),
    )
    # Each line explodes to one row per mismatch (or one row if it has none), so count only its first row.
    exploded = lines.selectExpr("*", "posexplode_outer(misfits) AS (number, misfit)")
    files = exploded.groupBy("file_name", "dataset").agg(
        expr("count_if(is_record AND coalesce(number, 0) = 0) AS data_rows"),
        expr("count_if(is_bad AND coalesce(number, 0) = 0) AS bad_payments"),
        collect_set("misfit").alias("misfits"),
    )

    key = validation.parse_line_key(delivery.header("train_identity")).alias(KEY_COLUMN)
    keys = delivery.of_dataset("train_identity").records.select("file_name", key)
    invalid_keys = validation.find_duplicate_keys(
        keys.select(KEY_COLUMN).union(known_identities.select(KEY_COLUMN))
    )
    key_counts = keys.groupBy("file_name", KEY_COLUMN).count()
    invalid_counts = key_counts.join(
        invalid_keys.selectExpr(f"{KEY_COLUMN} AS clash"),
        expr(f"{KEY_COLUMN} <=> clash"),
        "left_semi",
    )
    bad_identities = invalid_counts.groupBy("file_name").agg(
        F.sum("count").alias("bad_identities")
    )
    has_header = col("layout").isin(
        [index for index, layout in enumerate(delivery.layouts) if layout.names]
    )
    files = merge_aggregates(
        [files, bad_identities, delivery.files], ["file_name"]
    ).dropna(subset="dataset")
    return files.withColumn("has_header", has_header).selectExpr(
        "file_name",
        "dataset",
        "data_rows",
        "IF(has_header, bad_payments + coalesce(bad_identities, 0), data_rows) AS bad_rows",
        "layout",
        "misfits",
    )


def _fixed_type_columns(delivery: Delivery, widen: bool) -> set[str]:
    """Return the columns that keep their declared type regardless of their values."""
    v_columns = (
        name
        for header in delivery.headers.values()
        for name in columns_with_prefix(header, "V")
    )
    return set() if widen else {*DECLARED_COLUMNS, *v_columns}


def _resolve_stored_types(
    files: DataFrame, delivery: Delivery, widen: bool = True
) -> dict[str, dict[str, str]]:
    """Return column types for each dataset in the validated files, widening declared types to resolve mismatches."""
    mismatches = (
        files.dropna(subset="layout")
        .select("layout", inline_outer("misfits"))
        .distinct()
        .collect()
    )
    types: dict[str, dict[str, str]] = {}
    for dataset, names in {delivery.layouts[row.layout] for row in mismatches}:
        types.setdefault(dataset, {}).update(
            {name: declared_type(name) for name in (KEY_COLUMN, *names) if name}
        )
    fixed_columns = _fixed_type_columns(delivery, widen)
    for layout, position, stored_type in mismatches:
        dataset = delivery.layouts[layout].dataset
        header = delivery.headers[dataset]
        dataset_types = types[dataset]
        if (
            position in range(len(header))
            and (name := header[position]) in dataset_types
            and name not in fixed_columns
        ):
            dataset_types[name] = validation.wider_type(
                dataset_types[name], stored_type
            )
    return types


def _store(
    delivery: Delivery,
    table: EvolvingTable,
    types: Mapping[str, str],
    accepted: DataFrame,
    converted: DataFrame,
) -> None:
    """Write a dataset's accepted files, migrating existing rows to a new schema if a column is added or widened."""
    current_version = table.current()
    current_types = current_version.types if current_version else {}
    names = sort_columns_by_schema([*types, *current_types])
    types = {
        name: validation.wider_type(
            types.get(name) or current_types[name], current_types.get(name, "")
        )
        for name in names
    }

    def parse_files(files: DataFrame) -> DataFrame:
        records = delivery.of_files(lambda scan: _filter_by_files(scan, files)).records
        # The writer needs rows sorted by file. Sort before parsing, as raw lines are much smaller than typed rows.
        records = spread(
            records, "file_name", xxhash64("line_text")
        ).sortWithinPartitions("file_name")
        return validation.parse_lines(
            records, types, ["file_name"], delivery.header(table.name)
        )

    if current_version is None or types == current_types:
        table.add(parse_files(accepted))
    elif any(types[name] == "string" != current_types[name] for name in current_types):
        # Stored numbers lose their original formatting, so widening to string requires reparsing the source files.
        files_to_reparse = converted.where("data_rows > 0")
        if not files_to_reparse.join(
            delivery.files, "file_name", "left_anti"
        ).isEmpty():
            raise ValueError(
                f"new files turn columns of {table.name} to text; deliver its earlier files with them"
            )
        table.supersede(
            current_version, parse_files(accepted.unionByName(files_to_reparse))
        )
    else:
        table.supersede(
            current_version,
            parse_files(accepted).union(
                _migrate_stored_rows(table, current_version, types, converted)
            ),
        )


def _migrate_stored_rows(
    table: EvolvingTable,
    version: SchemaVersion,
    types: Mapping[str, str],
    files: DataFrame,
) -> DataFrame:
    """Cast the stored rows from ``files`` to the new ``types``, filling missing columns with null."""
    source_exprs = {
        name: ident(name) if name in version.types else "NULL" for name in types
    }
    columns = [
        f"CAST({source_exprs[name]} AS {sql_type}) AS {ident(name)}"
        for name, sql_type in types.items()
    ]
    return _filter_by_files(table.read(version), files).selectExpr(
        "file_name", *columns
    )


def _read_stored_dataset(
    spark: SparkSession, destination: str, dataset: str
) -> DataFrame:
    table = EvolvingTable(spark, destination, dataset)
    version = table.current()
    return (
        table.read(version)
        if version
        else create_local_dataframe(spark, [], f"{KEY_COLUMN} bigint, file_name string")
    )


def _filter_by_files(rows: DataFrame, files: DataFrame, keep: bool = True) -> DataFrame:
    """Keep or exclude rows from the given files. Short lists use an ``IN`` predicate so Spark can prune files."""
    file_rows = files.select("file_name").take(MAX_LISTED_FILES + 1)
    if len(file_rows) > MAX_LISTED_FILES:
        return rows.join(files, "file_name", "left_semi" if keep else "left_anti")
    names = ", ".join(sqltext.text(row.file_name) for row in file_rows)
    is_listed = expr(f"file_name IN ({names})" if file_rows else "false")
    return rows.where(is_listed if keep else ~is_listed)
