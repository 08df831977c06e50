"""DuckDB statements for the feature groups."""

from collections.abc import Sequence

from riskframe.features.derived import ID_CODE_COLUMNS
from riskframe.functions.payments import BRAND_MARKERS, OS_MARKERS
from riskframe.queries.shared_sql import (
    FOLDS_CTES,
    LABELLED_CTE,
    RAW_NUMERIC_COLUMNS,
    RAW_TEXT_COLUMNS,
    cells,
)
from riskframe.settings import FeatureSettings


def _normalise_domain_sql(column: str) -> str:
    cleaned = rf"lower(regexp_replace({column}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))"
    return f"""CASE WHEN {cleaned} IN ('', 'nan') THEN {column}
        WHEN regexp_full_match({cleaned}, '(outlook|hotmail|live|msn)[.](com|example)') THEN 'microsoft'
        ELSE {cleaned} END AS {column}"""


EMAIL_FEATURES = f"""
SELECT *, (P_emaildomain = R_emaildomain)::FLOAT AS p_r_domain_match
FROM (SELECT TransactionID, {_normalise_domain_sql("P_emaildomain")}, {_normalise_domain_sql("R_emaildomain")} FROM train_transaction)"""


def _match_device_marker_sql(markers: dict, fallback: str) -> str:
    rules = [
        (substring, category)
        for category, substrings in markers.items()
        for substring in substrings
    ]
    cases = " ".join(
        f"WHEN contains(upper(DeviceInfo), '{substring}') THEN '{category}'"
        for substring, category in rules
    )
    return f"CASE WHEN DeviceInfo IS NULL THEN 'missing' {cases} ELSE '{fallback}' END"


DEVICE_FEATURES = f"""
WITH {LABELLED_CTE}
SELECT TransactionID, {_match_device_marker_sql(OS_MARKERS, "unknown")} AS device_os,
    {_match_device_marker_sql(BRAND_MARKERS, "other")} AS device_brand
FROM labelled"""

MATCH_FLAGS = """
SELECT TransactionID, (coalesce(list_position(['F', 'T'], COLUMNS('^M[1-3]$')), 0) - 1)::TINYINT,
    if(M4 IN ('M0', 'M1', 'M2'), M4, 'missing') AS M4,
    (coalesce(list_position(['F', 'T'], COLUMNS('^M[5-9]$')), 0) - 1)::TINYINT
FROM train_transaction"""

TIME_FEATURES = """
SELECT TransactionID,
    ((floor(TransactionDT / 3600) % 24 + 24) % 24)::INT AS hour_of_day,
    ((floor(TransactionDT / 86400) % 7 + 7) % 7)::INT AS day_of_week,
    ((floor(TransactionDT / 86400) % 30 + 30) % 30)::INT AS day_of_month,
    sin(2 * pi() * hour_of_day / 24) AS hour_of_day_sin, cos(2 * pi() * hour_of_day / 24) AS hour_of_day_cos,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
    sin(2 * pi() * day_of_month / 30) AS day_of_month_sin, cos(2 * pi() * day_of_month / 30) AS day_of_month_cos
FROM train_transaction"""

AMOUNT_FEATURES = """
SELECT source, TransactionID, ln(if(amount > -1, 1 + amount, NULL))::FLOAT AS TransactionAmt_log,
    (amount = floor(amount))::FLOAT AS is_round_amount
FROM (SELECT 'train' AS source, TransactionID, TransactionAmt::DOUBLE AS amount FROM train_transaction
      UNION ALL SELECT 'test', TransactionID, TransactionAmt FROM test_transaction)"""

IMPUTE_AND_NARROW = f"""
WITH {LABELLED_CTE}, numbers AS (
    SELECT column_name, if(column_name IN ('TransactionID', 'TransactionDT'), x, x::FLOAT::DOUBLE).ifnull(-999) AS x
    FROM {cells("labelled", "1", ("TransactionID", "isFraud", *RAW_NUMERIC_COLUMNS))})
SELECT column_name,
    CASE column_name WHEN 'isFraud' THEN 'tinyint' WHEN 'card1' THEN 'smallint' WHEN 'TransactionDT' THEN 'int'
        WHEN 'TransactionID' THEN if(min(x) > -2147483648 AND max(x) < 2147483647, 'int', 'bigint')
        ELSE 'float' END AS stored_type,
    0::BIGINT AS n_null, count(*) FILTER (x = -999) AS n_sentinel, min(x) AS min_value, max(x) AS max_value
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, 'string', 0, count(*) FILTER (coalesce(x, 'missing') = 'missing'), NULL, NULL
FROM {cells("labelled", "1", RAW_TEXT_COLUMNS, "VARCHAR")} GROUP BY column_name"""

_FREQUENCIES = ", ".join(
    f"greatest(count({name}) FILTER (fold = 'train') OVER (PARTITION BY {name}), 1) AS {name}_freq"
    for name in FeatureSettings().frequency_columns
)
FREQUENCY_ENCODE = (
    f"WITH {FOLDS_CTES} SELECT TransactionID, fold, {_FREQUENCIES} FROM folds"
)

CARD_AMOUNT_STATS = f"""
WITH {FOLDS_CTES}, cards AS (
    SELECT card1, card2, card3, card5,
        avg(TransactionAmt::DOUBLE) AS card_mean_transactionamt,
        stddev_samp(TransactionAmt::DOUBLE) AS card_std_transactionamt,
        max(TransactionAmt::DOUBLE) AS card_max_transactionamt, count(*) AS card_count_transactionamt
    FROM folds WHERE fold = 'train' GROUP BY ALL)
SELECT TransactionID, fold, COLUMNS('^card_') FROM folds LEFT JOIN cards USING (card1, card2, card3, card5)"""


def _encode_categories_sql(columns: Sequence[str]) -> str:
    numbered_rows_sql = "(SELECT row_number() OVER () AS row_no, * FROM folds)"
    return f"""
WITH {FOLDS_CTES}, texts AS MATERIALIZED (
    SELECT * REPLACE (coalesce(if(x = '-0.0', '0.0', x), 'missing') AS x)
    FROM {cells(numbered_rows_sql, "row_no, TransactionID, fold", columns, "VARCHAR")}),
vocabulary AS (
    SELECT slot, x, row_number() OVER (PARTITION BY slot ORDER BY x) - 1 AS code
    FROM texts WHERE fold = 'train' GROUP BY slot, x)
SELECT TransactionID, fold, list(coalesce(code, -1)::INT ORDER BY slot) AS codes
FROM texts LEFT JOIN vocabulary USING (slot, x) GROUP BY row_no, TransactionID, fold"""


ORDINAL_ENCODE = _encode_categories_sql(RAW_TEXT_COLUMNS)

ID_CODE_CATEGORIES = _encode_categories_sql(ID_CODE_COLUMNS)
