"""DuckDB statements for the CSV ingestion, validation and identity join queries."""

from riskframe.plans.layout_audit import EXPECTED_COLUMNS
from riskframe.queries.shared_sql import (
    FINDINGS_CTE,
    PARSED_LINES_CTE,
    NUMBER_PATTERN_SQL,
    RAW_COLUMNS,
    RAW_TEXT_COLUMNS,
    integer_in,
    number_in,
)

VALIDATE_TRANSACTION_LINES = (
    f"WITH {PARSED_LINES_CTE}, {FINDINGS_CTE} SELECT * EXCLUDE (holds) FROM findings"
)

VALIDATE_UNIQUE_KEYS = f"""
WITH {PARSED_LINES_CTE}, ids AS (
    SELECT 'train_transaction' AS source, TransactionID FROM train_transaction
    UNION ALL SELECT 'train_identity', TransactionID FROM train_identity
    UNION ALL SELECT 'test_transaction', TransactionID FROM test_transaction
    UNION ALL SELECT 'test_identity', TransactionID FROM test_identity
    UNION ALL SELECT 'raw_train_identity', {integer_in("fields[1]")} FROM records WHERE dataset = 'train_identity')
SELECT source, TransactionID, count(*) AS n_rows FROM ids
GROUP BY source, TransactionID HAVING n_rows > 1 OR TransactionID IS NULL"""

PREPARE_CSV_DROPS = f"""
WITH {PARSED_LINES_CTE}, {FINDINGS_CTE}, bad AS (
    SELECT line_id FROM findings
    UNION SELECT line_id FROM (
        SELECT line_id, {integer_in("fields[1]")} AS id FROM records WHERE dataset = 'train_identity')
    QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) > 1)
SELECT file_name, dataset, count(*) FILTER (line_no > 0 AND line_text != '') AS data_rows,
    count(bad.line_id) AS bad_rows, if(bad_rows > 0, 'rejected', 'written') AS status,
    if(bad_rows > 0, 0, data_rows) AS stored_rows
FROM raw_lines LEFT JOIN bad ON bad.line_id = raw_lines.line_id GROUP BY file_name, dataset"""

_EXPECTED_COLUMN_VALUES = ", ".join(
    f"('{dataset}', {list(columns)})" for dataset, columns in EXPECTED_COLUMNS.items()
)

AUDIT_CSV_LAYOUTS = f"""
WITH {PARSED_LINES_CTE}, headers AS (
    SELECT file_name, dataset, usual, len(fields)::INT AS n_columns,
        [trim(name) FOR name IN fields IF trim(name) != ''] AS names,
        [lower(trim(name)) FOR name IN fields IF trim(name) != ''] AS own, [lower(name) FOR name IN usual] AS wanted
    FROM lines JOIN (VALUES {_EXPECTED_COLUMN_VALUES}) AS datasets(dataset, usual) USING (dataset) WHERE line_no = 0),
sizes AS (
    SELECT file_name, count(line_id) AS data_rows, count(*) FILTER (len(fields) < n_columns) AS short_rows,
        count(*) FILTER (len(fields) > n_columns) AS long_rows
    FROM headers LEFT JOIN records USING (file_name) GROUP BY file_name)
SELECT file_name, dataset,
    CASE WHEN 'transactionid' NOT IN own THEN 'no_id' WHEN list_unique(own) < len(own) THEN 'repeated_name'
         WHEN 'file_name' IN own THEN 'reserved_name' END AS header_problem,
    n_columns,
    coalesce(array_to_string([name FOR name IN usual IF lower(name) NOT IN own], ','), '') AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF lower(name) NOT IN wanted], ','), '') AS new_columns,
    [name FOR name, place IN own IF name IN wanted AND place = list_position(own, name)]
        != [name FOR name IN wanted IF name IN own] AS is_reordered,
    data_rows, short_rows, long_rows
FROM headers JOIN sizes USING (file_name)"""

CSV_COLUMN_TYPES = f"""
WITH {PARSED_LINES_CTE}, headers AS (
    SELECT DISTINCT dataset, unnest(fields) AS column_name, unnest(range(len(fields)))::INT AS column_position
    FROM lines WHERE line_no = 0),
texts AS (
    SELECT dataset, unnest(range({len(RAW_COLUMNS)})) AS column_position, unnest(fields) AS x, line_id FROM records),
profile AS (
    SELECT dataset, column_name, column_position, count(line_id) - count(x) AS n_null,
        count(*) FILTER (NOT regexp_full_match(x, {NUMBER_PATTERN_SQL})) AS n_not_number,
        count(line_id) = count(CASE column_name
            WHEN 'TransactionID' THEN {integer_in("x")} WHEN 'TransactionDT' THEN {integer_in("x", "INT")}
            WHEN 'card1' THEN {integer_in("x", "SMALLINT")} WHEN 'isFraud' THEN {integer_in("x", "TINYINT")}
        END) AS fits
    FROM headers LEFT JOIN texts USING (dataset, column_position) GROUP BY dataset, column_name, column_position)
SELECT * EXCLUDE (fits), CASE
    WHEN n_not_number > 0 OR column_name IN {RAW_TEXT_COLUMNS} THEN 'string'
    WHEN column_name = 'TransactionID' THEN if(fits, 'bigint', 'double')
    WHEN column_name = 'TransactionDT' THEN if(fits, 'int', 'double')
    WHEN column_name = 'card1' THEN if(fits, 'smallint', 'double')
    WHEN column_name = 'isFraud' THEN if(fits, 'tinyint', 'double')
    WHEN column_name IN ('C3', 'D6', 'D7', 'D8', 'D9', 'D12', 'D13', 'D14') THEN 'double'
    ELSE 'float' END AS stored_type
FROM profile"""

JOIN_IDENTITY = f"""
SELECT t.TransactionID, isFraud, TransactionAmt, DeviceType, DeviceInfo,
    i.TransactionID IS NOT NULL AS identity_matched,
    (DeviceType IS NOT NULL OR DeviceInfo IS NOT NULL)::TINYINT AS has_identity,
    (1 + list_sum([{", ".join(f"({name} IS NOT NULL)::INT" for name in RAW_COLUMNS[1:])}]))::INT AS n_filled
FROM train_transaction t LEFT JOIN train_identity i ON i.TransactionID = t.TransactionID"""

STREAM_INGEST_LINES = f"""
WITH {PARSED_LINES_CTE}, {FINDINGS_CTE}
SELECT {integer_in("fields[1]")} AS TransactionID, line_id, {integer_in("fields[2]", "TINYINT")} AS isFraud,
    {integer_in("fields[3]", "INT")} AS TransactionDT, {number_in("fields[4]", "FLOAT")} AS TransactionAmt,
    fields[5] AS ProductCD, {integer_in("fields[6]", "SMALLINT")} AS card1, {number_in("fields[394]", "FLOAT")} AS V339
FROM records ANTI JOIN findings USING (line_id) WHERE dataset = 'train_transaction'
QUALIFY line_id = max(line_id) OVER (PARTITION BY TransactionID)"""
