"""DuckDB statements for the non-random splits."""

from riskframe.queries.shared_sql import FOLDS_CTES, FRAUD_RATE_AGGREGATES

TEMPORAL_SPLIT = (
    f"WITH {FOLDS_CTES} SELECT TransactionID, TransactionDT, fold, boundary FROM split"
)

FOLD_SUMMARY = f"""
WITH {FOLDS_CTES}
SELECT fold, {FRAUD_RATE_AGGREGATES}, min(TransactionDT) AS min_time, max(TransactionDT) AS max_time,
    if(fold = 'validation', min_time::BIGINT - (SELECT max(TransactionDT) FROM split WHERE fold = 'train'), NULL)
        AS gap_seconds,
    (n_rows - positives) / nullif(positives, 0) AS positive_weight,
    n_rows / nullif(2 * (n_rows - positives), 0) AS balanced_weight_0,
    n_rows / nullif(2 * positives, 0) AS balanced_weight_1
FROM split GROUP BY fold"""

EARLIEST_TRAIN_ROWS = f"""
WITH {FOLDS_CTES}
SELECT row_number() OVER (ORDER BY TransactionDT, TransactionID) AS time_rank, TransactionID, TransactionDT, isFraud
FROM split WHERE fold = 'train' QUALIFY time_rank <= 200000"""
