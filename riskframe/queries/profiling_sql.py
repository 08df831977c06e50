"""DuckDB reference queries for the exploratory analysis. Correlation-based queries are tested against pandas instead."""

from riskframe.plans.exploration import (
    LONG_TAILED_COUNTS,
    NEAR_BINARY_COUNTS,
    WELL_POPULATED_DELAYS,
)
from riskframe.queries.shared_sql import (
    LABELLED_CTE,
    FRAUD_RATE_AGGREGATES,
    RAW_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    RAW_TEXT_COLUMNS,
    SERVED_MODEL_CTE,
    cells,
)
from riskframe.schema import EMAIL_COLUMNS, ID_COLUMNS

_MISSING_VALUE_CTES = f"""{LABELLED_CTE}, gaps AS (
    SELECT row_no, column_name, slot, x IS NULL AS is_gap
    FROM {cells("(SELECT row_number() OVER () AS row_no, * FROM labelled)", "row_no", RAW_COLUMNS, "VARCHAR")}),
profile AS (
    SELECT column_name, count(*) FILTER (is_gap) AS n_null, n_null / count(*) AS null_share,
        (row_number() OVER (ORDER BY n_null DESC, slot))::INT AS place
    FROM gaps GROUP BY column_name, slot)"""

MISSING_PROFILE = f"WITH {_MISSING_VALUE_CTES} SELECT * FROM profile"

MISSING_PATTERNS = f"""
WITH {_MISSING_VALUE_CTES}, patterns AS (
    SELECT string_agg(is_gap::INT, '' ORDER BY place) AS pattern, sum(is_gap::INT)::INT AS n_missing
    FROM gaps JOIN profile USING (column_name) WHERE place <= 50 GROUP BY row_no)
SELECT pattern, n_missing, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS row_share
FROM patterns GROUP BY pattern, n_missing"""

CLASS_BALANCE = f"""
WITH {LABELLED_CTE}
SELECT isFraud, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS row_share,
    count(coalesce({", ".join(f"{name}::VARCHAR" for name in ID_COLUMNS)})) AS n_with_id, n_with_id / n_rows AS id_share
FROM labelled GROUP BY isFraud"""

COLUMN_CATALOG = f"""
WITH {LABELLED_CTE}, {SERVED_MODEL_CTE}, described AS (
    SELECT column_name, min(x) AS min_value, max(x) AS max_value, NULL AS categories
    FROM {cells("labelled", "1", RAW_NUMERIC_COLUMNS)} GROUP BY column_name
    UNION ALL SELECT column_name, NULL, NULL, list_sort(list_distinct(list(x)))
    FROM {cells("labelled", "1", RAW_TEXT_COLUMNS, "VARCHAR")} GROUP BY column_name),
types AS (FROM (DESCRIBE train_transaction) UNION ALL FROM (DESCRIBE train_identity)),
splits AS (
    SELECT unnest(nodes).feature AS feature
    FROM model_trees JOIN served USING (model_id) WHERE model_name = 'leafwise'),
counted AS (SELECT *, (SELECT count(*) FROM splits WHERE feature = column_name) AS importance FROM described)
SELECT column_name, replace(lower(column_type), 'integer', 'int').replace('varchar', 'string') AS data_type,
    min_value, max_value, categories, importance,
    (row_number() OVER (ORDER BY importance DESC, list_position({list(RAW_COLUMNS)}, column_name)))::INT AS place
FROM counted JOIN types USING (column_name)"""

COLUMN_VALUES = f"""
WITH {LABELLED_CTE}
SELECT column_name, x AS value, count(*) AS n_rows
FROM {cells("labelled", "1", RAW_TEXT_COLUMNS, "VARCHAR")} WHERE x IS NOT NULL GROUP BY column_name, x"""

HISTOGRAM_BY_LABEL = f"""
WITH scaled AS (
    SELECT column_name, isFraud, if(column_name = 'TransactionAmt', log10(x), ln(1 + x)) AS y,
        min(y) OVER (PARTITION BY column_name) AS low, max(y) OVER (PARTITION BY column_name) AS high
    FROM {cells("train_transaction", "isFraud", ("TransactionAmt", "C1", "C2"))}
    WHERE x > if(column_name = 'TransactionAmt', 0, -1))
SELECT column_name, isFraud, bin, low + bin * (high - low) / 100 AS bin_start, count(*) AS n_rows
FROM (SELECT *, if(high = low, 0, least(floor(100 * (y - low) / (high - low)), 99))::INT AS bin FROM scaled)
GROUP BY ALL"""

_TRIMMED_COLUMNS = LONG_TAILED_COUNTS + NEAR_BINARY_COUNTS + WELL_POPULATED_DELAYS
TRIMMED_HISTOGRAMS = f"""
WITH tails AS {cells("train_transaction", "isFraud, C1, C2", _TRIMMED_COLUMNS)},
sorted AS (
    SELECT column_name, list(x ORDER BY x) AS xs, 99 * (count(*) - 1) AS hundredths
    FROM tails WHERE x IS NOT NULL GROUP BY column_name),
limits AS (
    SELECT column_name, xs[hundredths // 100 + 1] AS below,
        below + hundredths % 100 / 100 * (coalesce(xs[hundredths // 100 + 2], below) - below) AS upper_limit,
        CASE WHEN column_name LIKE 'D%' THEN 50 WHEN column_name IN {NEAR_BINARY_COUNTS} THEN 10 ELSE 60 END AS bins
    FROM sorted),
kept AS (
    SELECT 'single' AS trim_mode, * FROM tails JOIN limits USING (column_name) WHERE x < upper_limit
    UNION ALL SELECT 'joint', * FROM tails JOIN limits USING (column_name) WHERE column_name IN ('C1', 'C2')
        AND C1::DOUBLE < (SELECT upper_limit FROM limits WHERE column_name = 'C1')
        AND C2::DOUBLE < (SELECT upper_limit FROM limits WHERE column_name = 'C2')),
ranged AS (SELECT *, min(x) OVER w AS low, max(x) OVER w AS high FROM kept WINDOW w AS (PARTITION BY trim_mode, slot))
SELECT trim_mode, column_name, isFraud,
    if(high = low, 0, least(floor(bins * (x - low) / (high - low)), bins - 1))::INT AS bin,
    upper_limit, count(*) AS n_rows
FROM ranged GROUP BY ALL"""

TOP_VALUES = f"""
WITH {LABELLED_CTE}
SELECT column_name, x AS category, (rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC))::INT AS place, {FRAUD_RATE_AGGREGATES}
FROM {cells("labelled", "isFraud", ("DeviceInfo", *EMAIL_COLUMNS), "VARCHAR")}
WHERE column_name != 'DeviceInfo' OR x != '' GROUP BY column_name, x QUALIFY place <= 10"""

RATE_BY_CATEGORY = f"""
WITH {LABELLED_CTE}
SELECT column_name, x AS category, {FRAUD_RATE_AGGREGATES}
FROM {cells("labelled", "isFraud", ("ProductCD", "card4", "card6", "DeviceType"), "VARCHAR")}
GROUP BY column_name, x HAVING n_rows > 200"""

RISKIEST_DOMAINS = f"""
SELECT column_name, x AS mail_domain,
    (rank() OVER (PARTITION BY column_name ORDER BY sum(isFraud) / count(*) DESC))::INT AS place, {FRAUD_RATE_AGGREGATES}
FROM {cells("train_transaction", "isFraud", EMAIL_COLUMNS, "VARCHAR")}
WHERE x IS NOT NULL GROUP BY column_name, x HAVING n_rows >= 500 AND positives > 0 QUALIFY place <= 10"""

RATE_BY_OS_FAMILY = f"""
WITH {LABELLED_CTE}
SELECT CASE WHEN regexp_matches(DeviceInfo, 'windows|trident|rv:', 'i') THEN 'Windows/IE'
        WHEN regexp_matches(DeviceInfo, 'ios device|iphone|ipad', 'i') THEN 'iOS'
        WHEN regexp_matches(DeviceInfo, 'macos|mac os', 'i') THEN 'MacOS'
        WHEN regexp_matches(DeviceInfo, 'android|build/|sm-|samsung|redmi|lenovo|lg-|xt[0-9]', 'i') THEN 'Android'
        ELSE 'Other' END AS os_family, {FRAUD_RATE_AGGREGATES}
FROM labelled WHERE DeviceInfo != '' GROUP BY os_family HAVING n_rows >= 100 AND positives > 0"""

RATE_BY_TIME = f"""
WITH instants AS (
    SELECT isFraud, TIMESTAMP '2017-12-01' + to_seconds(TransactionDT) AS instant,
        hour(instant) AS hour, dayofweek(instant) + 1 AS weekday
    FROM train_transaction WHERE TransactionDT IS NOT NULL)
SELECT column_name AS time_unit, x AS slot, {FRAUD_RATE_AGGREGATES}
FROM {cells("instants", "isFraud", ("hour", "weekday"), "INT")} GROUP BY column_name, x"""

RATE_BY_CAPPED_COUNT = f"""
SELECT column_name, if(x >= 3, '3+', floor(x)::INT::VARCHAR) AS count_level, {FRAUD_RATE_AGGREGATES}
FROM {cells("train_transaction", "isFraud", NEAR_BINARY_COUNTS)}
WHERE x >= 0 GROUP BY column_name, count_level HAVING n_rows >= 50"""

RATE_BY_DECILE = f"""
SELECT column_name, decile, min(x) AS min_value, max(x) AS max_value, {FRAUD_RATE_AGGREGATES}
FROM (
    SELECT *, (ntile(10) OVER (PARTITION BY column_name ORDER BY x, TransactionID))::INT AS decile
    FROM {cells("train_transaction", "TransactionID, isFraud", LONG_TAILED_COUNTS + WELL_POPULATED_DELAYS)}
    WHERE x IS NOT NULL)
GROUP BY column_name, decile"""
