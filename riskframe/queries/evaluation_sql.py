"""DuckDB reference queries for evaluating stored scores and the served model."""

from riskframe.queries.shared_sql import (
    FINDINGS_CTE,
    FOLDS_CTES,
    PARSED_LINES_CTE,
    SERVED_MODEL_CTE,
    rank_metrics_sql,
    cells,
    latest_typed_records_sql,
    build_leaves_ctes,
    score_counts_sql,
    probabilities,
)
from riskframe.schema import IDENTITY_COLUMNS, TRANSACTION_COLUMNS

_CONFUSION_COUNTS = """count(*) FILTER (score >= threshold AND label = 1) AS tp,
    count(*) FILTER (score >= threshold AND label = 0) AS fp, count(*) FILTER (score < threshold AND label = 1) AS fn"""

_CLASSIFICATION_METRICS = """coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

_DEFAULT_MODEL = (
    f"{SERVED_MODEL_CTE}, model AS (SELECT * FROM served WHERE model_name = 'leafwise')"
)


def _threshold_metrics_sql(source: str) -> str:
    return f"""
SELECT run_id, {_CONFUSION_COUNTS}, count(*) - tp - fp - fn AS tn, {_CLASSIFICATION_METRICS},
    coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2, avg((score - label) ** 2) AS brier
FROM (SELECT *, 0.5 AS threshold FROM {source}) GROUP BY run_id"""


def _threshold_sweep_sql(source: str) -> str:
    return f"""
SELECT *, f1 > 0 AND row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1 AS is_best_f1,
    row_number() OVER (PARTITION BY run_id ORDER BY expected_cost, threshold) = 1 AS is_cheapest
FROM (
    SELECT run_id, grid_index, threshold, {_CONFUSION_COUNTS}, {_CLASSIFICATION_METRICS}, (fp + 10 * fn) / count(*) AS expected_cost
    FROM (
        SELECT *, if(grid_index = 99, 0.99::DOUBLE, 0.01::DOUBLE + grid_index * 0.98::DOUBLE / 99) AS threshold
        FROM (SELECT run_id, label, score, unnest(range(100))::INT AS grid_index FROM {source}))
    GROUP BY run_id, grid_index, threshold)"""


def _recall_at_top_sql(source: str) -> str:
    return f"""
SELECT run_id, top_percent, k, count(*) FILTER (place <= k AND label = 1) AS caught,
    coalesce(caught / nullif(sum(label), 0), 0) AS recall
FROM (
    SELECT *, greatest(round_even(n * top_percent / 100, 0), 1)::BIGINT AS k
    FROM (SELECT *, unnest([1, 5]) AS top_percent FROM (
        SELECT *, count(*) OVER (PARTITION BY run_id) AS n,
            row_number() OVER (PARTITION BY run_id ORDER BY score DESC, TransactionID) AS place
        FROM {source})))
GROUP BY run_id, top_percent, k"""


def _report_sql(source: str) -> str:
    return f"""
SELECT run_id, n_rows AS n_val, positives / n_rows AS fraud_rate, roc_auc, average_precision,
    precision, recall, f1, f2, brier, best_threshold, best_f1, cost_threshold, expected_cost,
    recalls[1] AS recall_top_1, recalls[2] AS recall_top_5
FROM {rank_metrics_sql(source, "run_id")} JOIN ({_threshold_metrics_sql(source)}) USING (run_id)
JOIN (SELECT run_id, list(recall ORDER BY top_percent) AS recalls FROM ({_recall_at_top_sql(source)}) GROUP BY ALL) USING (run_id)
JOIN (
    SELECT run_id, coalesce(min(threshold) FILTER (is_best_f1), 0.5) AS best_threshold, max(f1) AS best_f1,
        min(threshold) FILTER (is_cheapest) AS cost_threshold, min(expected_cost) AS expected_cost
    FROM ({_threshold_sweep_sql(source)}) GROUP BY run_id) USING (run_id)"""


RANK_METRICS = f"SELECT * FROM {rank_metrics_sql('run_scores', 'run_id')}"

THRESHOLD_METRICS = _threshold_metrics_sql("run_scores")

THRESHOLD_SWEEP = _threshold_sweep_sql("run_scores")

RECALL_AT_TOP = _recall_at_top_sql("run_scores")

EVALUATION_REPORT = _report_sql("run_scores")

ROC_POINTS = f"""
WITH points AS {score_counts_sql("run_scores", "run_id")}, kept AS (
    SELECT run_id, tp, fp, score AS threshold, all_pos, all_neg FROM points
    WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY (2 * tp = lag(tp) OVER w + lead(tp) OVER w AND 2 * fp = lag(fp) OVER w + lead(fp) OVER w) IS NOT true
    UNION ALL SELECT DISTINCT run_id, 0, 0, 'infinity'::DOUBLE, all_pos, all_neg FROM points)
SELECT run_id, tp, fp, threshold, tp / nullif(all_pos, 0) AS tpr, fp / nullif(all_neg, 0) AS fpr FROM kept"""

PRECISION_RECALL_POINTS = f"""
SELECT run_id, tp + fp AS flagged, score AS threshold, tp, tp / flagged AS precision,
    if(all_pos = 0, 1, tp / all_pos) AS recall
FROM {score_counts_sql("run_scores", "run_id")}
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 1, 0 FROM run_scores"""

CALIBRATION_BINS = """
SELECT run_id, len(list_filter(range(1, 10), lambda edge: edge / 10 < score))::INT AS bin,
    count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS fraud_rate
FROM run_scores GROUP BY ALL"""

SEGMENT_METRICS = f"""
WITH joined AS (
    FROM run_scores
    JOIN (SELECT DISTINCT TransactionID, ProductCD, card4 FROM train_transaction) USING (TransactionID)),
segmented AS {cells("joined", "run_id, label, score", ("ProductCD", "card4"), "VARCHAR")}
SELECT run_id, column_name AS segment_col, x AS segment_value, n_rows, positives / n_rows AS fraud_rate,
    roc_auc, average_precision,
    (row_number() OVER (PARTITION BY run_id ORDER BY round(average_precision, 9), column_name, x))::INT AS place
FROM {rank_metrics_sql("segmented", "run_id, column_name, x")} WHERE x IS NOT NULL AND n_rows >= 50"""

ERROR_PROFILE = f"""
WITH payments AS (
    SELECT DISTINCT TransactionID, TransactionAmt, (TransactionDT % 86400 + 86400) % 86400 AS hour
    FROM train_transaction),
judged AS (SELECT *, (score >= 0.5) = (label = 1) AS is_correct FROM run_scores JOIN payments USING (TransactionID)),
binned AS (
    SELECT *, min(x) OVER w AS low, max(x) OVER w AS high,
        if(high = low, 0, least(floor(30 * (x - low) / (high - low)), 29))::INT AS bin
    FROM {cells("judged", "run_id, is_correct", ("TransactionAmt", "hour"))}
    WHERE x IS NOT NULL WINDOW w AS (PARTITION BY run_id, slot, is_correct))
SELECT run_id, column_name AS feature, is_correct, bin,
    (low + bin * (high - low) / 30) / if(column_name = 'hour', 3600, 1) AS bin_start, count(*) AS n_rows
FROM binned GROUP BY ALL"""

EVALUATE_SERVED_MODEL = f"""
WITH RECURSIVE {FOLDS_CTES}, {_DEFAULT_MODEL}, {probabilities("folds WHERE fold = 'validation'", "model")},
scored AS MATERIALIZED (
    SELECT model_version AS run_id, TransactionID, isFraud AS label, probability AS score
    FROM train_transaction JOIN probabilities USING (TransactionID) JOIN model USING (model_id))
SELECT run_id AS model_version, (SELECT count(*) FROM folds WHERE fold = 'train') AS n_train,
    * EXCLUDE (run_id, precision, recall, f2)
FROM ({_report_sql("scored")})"""

BOOSTING_ROUND_METRICS = f"""
WITH RECURSIVE {FOLDS_CTES}, {_DEFAULT_MODEL}, {build_leaves_ctes("folds", "model")},
sums AS (
    SELECT TransactionID, tree_no AS round_no,
        round(sum(leaf_value) OVER (PARTITION BY TransactionID ORDER BY tree_no), 9) AS score
    FROM leaves),
scored AS (SELECT fold, round_no, isFraud AS label, score FROM folds JOIN sums USING (TransactionID))
SELECT * EXCLUDE (positives) FROM {rank_metrics_sql("scored", "fold, round_no")}"""

MONITOR_MODEL_DECAY = f"""
WITH RECURSIVE {PARSED_LINES_CTE}, {FINDINGS_CTE}, {SERVED_MODEL_CTE},
delivered AS MATERIALIZED (
    FROM {latest_typed_records_sql("records ANTI JOIN findings USING (line_id)", "train_transaction", TRANSACTION_COLUMNS)}
    LEFT JOIN {latest_typed_records_sql("records", "train_identity", IDENTITY_COLUMNS)} USING (TransactionID)),
watched AS (
    SELECT *, model_id IN (SELECT model_id FROM served) AS is_served FROM model_versions
    WHERE model_id IN (SELECT model_id FROM served) OR list_contains(aliases, 'challenger')),
{probabilities("delivered", "watched")},
scored AS (
    SELECT model_id, floor(TransactionDT / 604800)::INT AS week, isFraud AS label, round(probability, 12) AS score,
        coalesce(threshold, 0.5) AS threshold
    FROM probabilities JOIN delivered USING (TransactionID) JOIN watched USING (model_id)),
decided AS (SELECT *, {_CLASSIFICATION_METRICS} FROM (SELECT model_id, week, {_CONFUSION_COUNTS} FROM scored GROUP BY ALL))
SELECT model_name, model_version, week, is_served, n_rows, positives, roc_auc, average_precision, precision, recall,
    (fp + 10 * fn) / n_rows AS expected_cost,
    average_precision - map_from_entries(metrics)['val/average_precision'] AS ap_change
FROM {rank_metrics_sql("scored", "model_id, week")} JOIN decided USING (model_id, week)
JOIN watched USING (model_id) LEFT JOIN runs USING (run_id)"""
