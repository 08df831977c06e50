"""Shared SQL fragments for the DuckDB reference queries. They favour simplicity over performance."""

from __future__ import annotations

from collections.abc import Sequence

from riskframe.schema import (
    IDENTITY_COLUMNS,
    TEXT_COLUMNS,
    TRANSACTION_COLUMNS,
    declared_type,
)

RAW_COLUMNS = (*TRANSACTION_COLUMNS, *IDENTITY_COLUMNS[1:])
RAW_TEXT_COLUMNS = tuple(name for name in RAW_COLUMNS if name in TEXT_COLUMNS)
RAW_NUMERIC_COLUMNS = tuple(
    name for name in RAW_COLUMNS[2:] if name not in TEXT_COLUMNS
)

FRAUD_RATE_AGGREGATES = (
    "count(*) AS n_rows, sum(isFraud)::BIGINT AS positives, avg(isFraud) AS fraud_rate"
)

LABELLED_CTE = "labelled AS (SELECT * FROM train_transaction LEFT JOIN train_identity USING (TransactionID))"

NEW_PAYMENTS_CTE = """new_payments AS (
    SELECT * FROM (SELECT DISTINCT * FROM test_transaction)
    LEFT JOIN (SELECT DISTINCT * FROM test_identity) USING (TransactionID))"""

FOLDS_CTES = f"""{LABELLED_CTE},
    cut AS (
        SELECT TransactionDT AS boundary FROM train_transaction WHERE TransactionDT IS NOT NULL
        QUALIFY row_number() OVER (ORDER BY TransactionDT) = count(*) OVER () * 4 // 5 + 1),
    split AS NOT MATERIALIZED (
        SELECT *, CASE WHEN TransactionDT >= boundary THEN 'validation'
                       WHEN TransactionDT < boundary::BIGINT - 172800 THEN 'train' ELSE 'dropped' END AS fold
        FROM labelled LEFT JOIN cut ON true),
    folds AS NOT MATERIALIZED (SELECT * FROM split WHERE fold != 'dropped')"""

SERVED_MODEL_CTE = """served AS (
    SELECT *, list_contains(aliases, 'champion') AS by_alias FROM model_versions WHERE by_alias OR status = 'READY'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY by_alias DESC, model_version DESC) = 1)"""


def cells(
    source: str, id_columns: str, columns: Sequence[str], sql_type: str = "DOUBLE"
) -> str:
    """Build a subquery that unpivots ``columns`` of ``source`` into ``column_name``, ``slot`` (index) and ``x`` (value)."""
    values = ", ".join(f"{name}::{sql_type}" for name in columns)
    return f"""(SELECT {id_columns}, unnest({list(columns)}) AS column_name, unnest(range({len(columns)})) AS slot,
        unnest([{values}]) AS x FROM {source})"""


def score_counts_sql(source: str, group_by: str) -> str:
    """Build a subquery with class counts per distinct score and cumulative counts at or above that score."""
    return f"""(SELECT {group_by}, score, sum(label)::BIGINT AS pos, count(*) - pos AS neg,
            (sum(pos) OVER from_top)::BIGINT AS tp, (sum(neg) OVER from_top)::BIGINT AS fp,
            sum(pos) OVER (PARTITION BY {group_by}) AS all_pos, sum(neg) OVER (PARTITION BY {group_by}) AS all_neg
        FROM {source} GROUP BY {group_by}, score WINDOW from_top AS (PARTITION BY {group_by} ORDER BY score DESC))"""


def rank_metrics_sql(source: str, group_by: str) -> str:
    """Build a subquery with the row count, ROC AUC and average precision of each group."""
    return f"""(SELECT {group_by}, sum(pos + neg)::BIGINT AS n_rows, sum(pos)::BIGINT AS positives,
            sum(pos * (all_neg - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
            coalesce(sum(tp / (tp + fp) * pos / nullif(all_pos, 0)), 0) AS average_precision
        FROM {score_counts_sql(source, group_by)} GROUP BY ALL)"""


def build_leaves_ctes(payments_table: str, models_table: str) -> str:
    """Build CTEs ending in ``leaves``, which holds the leaf each distinct payment reaches in each tree."""
    features_sql = f"""(SELECT DISTINCT *, (floor(TransactionDT / 3600) % 24 + 24) % 24 AS hour_of_day,
        TransactionAmt = floor(TransactionAmt) AS is_round_amount,
        coalesce(DeviceType, DeviceInfo) IS NOT NULL AS has_identity FROM {payments_table})"""
    numeric_features = (
        *RAW_NUMERIC_COLUMNS,
        "hour_of_day",
        "is_round_amount",
        "has_identity",
    )
    return f"""derived AS MATERIALIZED {features_sql},
    tree_nodes AS MATERIALIZED (
        SELECT model_id, tree_no, unnest(range(len(nodes))) AS node, unnest(nodes, recursive := true)
        FROM model_trees SEMI JOIN {models_table} USING (model_id)),
    inputs AS MATERIALIZED (
        SELECT TransactionID, column_name AS feature, coalesce(x, -999) AS number, NULL::VARCHAR AS text
        FROM {cells("derived", "TransactionID", numeric_features)} WHERE column_name IN (SELECT feature FROM tree_nodes)
        UNION ALL SELECT TransactionID, column_name, NULL, coalesce(x, 'missing')
        FROM {cells("derived", "TransactionID", RAW_TEXT_COLUMNS, "VARCHAR")}),
    walk AS (
        SELECT TransactionID, model_id, tree_no, node FROM derived JOIN tree_nodes ON node = 0
        UNION ALL
        SELECT TransactionID, model_id, tree_no, if(number <= threshold OR text = category, left_child, right_child)
        FROM walk JOIN tree_nodes USING (model_id, tree_no, node) JOIN inputs USING (TransactionID, feature)),
    leaves AS (
        SELECT TransactionID, model_id, tree_no, leaf_value
        FROM walk JOIN tree_nodes USING (model_id, tree_no, node) WHERE feature IS NULL)"""


def probabilities(payments_table: str, models_table: str) -> str:
    """Build CTEs ending in ``probabilities``, with one row per distinct payment and model that has trees."""
    return f"""{build_leaves_ctes(payments_table, models_table)},
    probabilities AS (
        SELECT TransactionID, model_id, if(kind = 'forest', avg(leaf_value),
            1 / (1 + exp(-base_margin - sum(leaf_value ORDER BY tree_no)))) AS probability
        FROM leaves JOIN model_versions USING (model_id) GROUP BY TransactionID, model_id, kind, base_margin)"""


PARSED_LINES_CTE = """lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM raw_lines),
    records AS (SELECT * FROM lines WHERE line_no > 0 AND line_text != '')"""

NUMBER_PATTERN_SQL = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"


def integer_in(field: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({field}, ' *[+-]?[0-9]+ *'), try_cast(trim({field}) AS {sql_type}), NULL)"


def number_in(field: str, sql_type: str = "DOUBLE") -> str:
    return f"if(regexp_full_match({field}, {NUMBER_PATTERN_SQL}), try_cast(trim({field}) AS {sql_type}), NULL)"


FINDINGS_CTE = f"""findings AS (
    SELECT * FROM (
        SELECT line_id, unnest(['key_not_integer', 'label_not_binary', 'amount_not_positive']) AS rule,
            file_name, line_no, unnest([fields[1], fields[2], fields[4]]) AS found,
            unnest([{integer_in("fields[1]")} IS NOT NULL, {integer_in("fields[2]")} IN (0, 1),
                    {number_in("fields[4]")} > 0]) AS holds
        FROM records WHERE dataset = 'train_transaction')
    WHERE holds IS NOT true)"""


def latest_typed_records_sql(
    records_table: str, dataset: str, columns: Sequence[str]
) -> str:
    """Build a subquery that keeps a dataset's latest record per integer ID and casts columns to their declared types."""

    def cast_field(field: str, sql_type: str) -> str:
        return (
            field
            if sql_type == "string"
            else (integer_in if "int" in sql_type else number_in)(field, sql_type)
        )

    select_list = ", ".join(
        f"{cast_field(f'fields[{index}]', declared_type(name))} AS {name}"
        for index, name in enumerate(columns, 1)
    )
    return f"""(SELECT {select_list} FROM {records_table} WHERE dataset = '{dataset}'
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {integer_in("fields[1]")}))"""
