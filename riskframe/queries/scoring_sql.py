"""DuckDB reference queries for scoring. Shapley values are tested against a brute-force implementation instead."""

from riskframe.queries.shared_sql import (
    PARSED_LINES_CTE,
    NEW_PAYMENTS_CTE,
    RAW_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    RAW_TEXT_COLUMNS,
    SERVED_MODEL_CTE,
    latest_typed_records_sql,
    number_in,
    probabilities,
)
from riskframe.schema import IDENTITY_COLUMNS, UNLABELLED_COLUMNS

_NON_NULL_FLAGS = ", ".join(f"({name} IS NOT NULL)::INT" for name in RAW_COLUMNS[2:])
_NON_NULL_COUNT = f"(1 + list_sum([{_NON_NULL_FLAGS}]))::INT AS n_filled"

SCORE_ACROSS_MODELS = f"""
WITH RECURSIVE {NEW_PAYMENTS_CTE}, {SERVED_MODEL_CTE}, {probabilities("new_payments", "served")},
expected AS (SELECT TransactionID, unnest((SELECT list(model_id) FROM served)) AS model_id FROM new_payments),
scored AS (
    SELECT TransactionID, model_name, model_version, probability,
        if(probability IS NULL, NULL, coalesce(threshold, 0.5)) AS threshold
    FROM expected JOIN served USING (model_id) LEFT JOIN probabilities USING (TransactionID, model_id))
SELECT *, probability >= threshold AS is_fraud, abs(probability - threshold) AS confidence,
    CASE WHEN confidence < 0.15 THEN 'critical' WHEN confidence < 0.30 THEN 'high'
         WHEN confidence < 0.45 THEN 'medium' WHEN confidence >= 0.45 THEN 'low' END AS risk_level,
    if(probability IS NULL, 'model_unavailable', NULL) AS error
FROM scored"""

SCORE_AND_DECIDE = f"""
SELECT * EXCLUDE (model_name, error) FROM ({SCORE_ACROSS_MODELS}) WHERE model_name = 'leafwise' AND error IS NULL"""

LOOKUP_REQUESTS = f"""
WITH {NEW_PAYMENTS_CTE}, described AS (
    SELECT TransactionID, TransactionAmt, ProductCD, DeviceInfo, {_NON_NULL_COUNT} FROM new_payments)
SELECT call_id, TransactionID, n_filled IS NOT NULL AS is_found, TransactionAmt, ProductCD, DeviceInfo, n_filled
FROM score_requests LEFT JOIN described USING (TransactionID)"""

TRANSACTION_PAGE = """
SELECT row_number() OVER (ORDER BY TransactionID) - 1 AS row_position, TransactionID,
    round_even(TransactionAmt::DOUBLE * 100, 0) / 100 AS amount, ProductCD AS product_cd, isFraud = 1 AS is_fraud,
    count(*) OVER () AS total
FROM (SELECT DISTINCT TransactionID, TransactionAmt, ProductCD, isFraud FROM train_transaction)
QUALIFY row_position BETWEEN 400 AND 599"""

FEED_PAYMENT_STORE = f"""
WITH {NEW_PAYMENTS_CTE} SELECT TransactionID, TransactionDT, TransactionAmt, DeviceInfo, {_NON_NULL_COUNT} FROM new_payments"""

WRITE_SUBMISSION = f"""
WITH RECURSIVE {PARSED_LINES_CTE}, {SERVED_MODEL_CTE},
chosen AS (SELECT * FROM served SEMI JOIN model_trees USING (model_id) WHERE model_name = 'leafwise'),
delivered AS (
    SELECT * FROM {latest_typed_records_sql("records", "test_transaction", UNLABELLED_COLUMNS)}
    LEFT JOIN {latest_typed_records_sql("records", "test_identity", IDENTITY_COLUMNS)} USING (TransactionID)),
{probabilities("delivered", "chosen")}
SELECT TransactionID, probability AS isFraud
FROM {latest_typed_records_sql("records", "sample_submission", ["TransactionID"])} LEFT JOIN probabilities USING (TransactionID)
WHERE TransactionID IS NOT NULL AND EXISTS (FROM chosen)"""

_OVERRIDDEN_COLUMNS = ", ".join(
    [
        f"coalesce(numbers['{name}'], {name}::DOUBLE) AS {name}"
        for name in RAW_NUMERIC_COLUMNS
    ]
    + [f"coalesce(texts['{name}'], {name}) AS {name}" for name in RAW_TEXT_COLUMNS]
)
_ALWAYS_SERVED = "SELECT *, unnest([1, 2]) AS wave FROM served"
_CHALLENGER_IN_WAVE_2 = f"""
    SELECT * FROM ({_ALWAYS_SERVED} UNION ALL BY NAME
        SELECT *, 2 AS wave, true AS is_switched FROM model_versions SEMI JOIN model_trees USING (model_id)
        WHERE model_name = 'leafwise' AND list_contains(aliases, 'challenger'))
    QUALIFY row_number() OVER (PARTITION BY model_name, wave ORDER BY is_switched NULLS LAST) = 1"""


def _build_answers_ctes(is_stored: str = "true", models: str = _ALWAYS_SERVED) -> str:
    """Build CTEs ending in ``answers``, given the payments and models available to each ``wave`` of requests.

    Each request is scored as a separate payment, using ``call_id`` as its transaction ID.
    """
    return f"""{NEW_PAYMENTS_CTE}, {SERVED_MODEL_CTE}, active AS ({models}),
    calls AS (
        SELECT * REPLACE (coalesce(model_name, 'leafwise') AS model_name),
            if(epoch(received_at) < epoch(DATE '2025-03-16'), 1, 2) AS wave,
            CASE WHEN overrides IS NULL THEN '{{}}' WHEN try(json_type(overrides)) = 'OBJECT' THEN overrides END AS body
        FROM score_requests),
    entries AS (
        SELECT call_id, key, value ->> '$' AS text, key IN {("TransactionID", *RAW_NUMERIC_COLUMNS)} AS is_number,
            if(type = 'BOOLEAN', (text = 'true')::INT, {number_in("text")}) AS number
        FROM calls, json_each(body) QUALIFY row_number() OVER (PARTITION BY call_id, key ORDER BY id DESC) = 1),
    what_ifs AS (
        SELECT call_id, map(list(key), list(number)) AS numbers, map(list(key), list(text)) AS texts,
            CASE WHEN bool_or(NOT is_number AND key NOT IN {RAW_TEXT_COLUMNS}) THEN 'unknown_column'
                 WHEN bool_or(if(is_number, isfinite(number) IS NOT true, text IS NULL)) THEN 'bad_value' END AS error
        FROM entries GROUP BY call_id),
    routed AS MATERIALIZED (
        SELECT *, CASE WHEN TransactionID IS NULL OR body IS NULL THEN 'bad_request'
            WHEN (is_known AND ({is_stored})) IS NOT true THEN 'not_found'
            WHEN model_id IS NULL THEN 'unknown_model' WHEN error IS NOT NULL THEN error
            WHEN model_id NOT IN (SELECT model_id FROM model_trees) THEN 'model_unavailable' ELSE 'ok' END AS status
        FROM calls LEFT JOIN what_ifs USING (call_id)
        LEFT JOIN (SELECT *, true AS is_known FROM new_payments) USING (TransactionID)
        LEFT JOIN (SELECT * EXCLUDE (status) FROM active) USING (model_name, wave)),
    asked AS (SELECT call_id AS TransactionID, {_OVERRIDDEN_COLUMNS} FROM routed WHERE status = 'ok'),
    {probabilities("asked", "active")},
    answers AS (
        SELECT call_id, request_id, routed.TransactionID, wave, status, probability,
            probability >= coalesce(threshold, 0.5) AS is_fraud,
            if(status = 'ok', model_name || ':' || model_version, NULL) AS served_model,
            if(status = 'ok', numbers IS NOT NULL, NULL) AS overrides_used
        FROM routed LEFT JOIN probabilities p ON p.TransactionID = call_id AND p.model_id = routed.model_id)"""


SERVE_REQUEST_STREAM = (
    f"WITH RECURSIVE {_build_answers_ctes()} SELECT * EXCLUDE (wave) FROM answers"
)

SCORING_AUDIT_LOG = f"""
WITH RECURSIVE {_build_answers_ctes()}
SELECT request_id, TransactionID AS transaction_id, round_even(probability, 6) AS probability, is_fraud, served_model,
    overrides_used, false AS shap_computed
FROM answers WHERE status = 'ok'"""

SERVE_GROWING_STORE = f"""
WITH RECURSIVE {_build_answers_ctes(is_stored="wave = 2 OR TransactionDT < 23587200")}
SELECT call_id, wave, TransactionID, status, probability, is_fraud, served_model FROM answers"""

STREAM_MODEL_SWITCH = f"""
WITH RECURSIVE {_build_answers_ctes(models=_CHALLENGER_IN_WAVE_2)}
SELECT call_id, wave, status, probability, is_fraud, served_model FROM answers"""
