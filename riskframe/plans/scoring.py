"""Batch scoring and feature attribution with the served models, plus transaction pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, when

from riskframe.functions import sqltext
from riskframe.models import shapley
from riskframe.models.raw_trees import RawTreeModels
from riskframe.models.served import DEFAULT_MODEL, ServedModels
from riskframe.operators.joins import deduplicate_by_key
from riskframe.operators.order_statistics import order_statistic
from riskframe.operators.thresholds import DECISION_COLUMNS, with_decision_columns
from riskframe.schema import AMOUNT_COLUMN, KEY_COLUMN, LABEL_COLUMN
from riskframe.sources.storage import checkpoint, create_local_dataframe

EXPLANATION_SCHEMA = (
    f"{KEY_COLUMN} bigint, place int, feature string, number_value double, text_value string, "
    "contribution double, base_value double, margin double"
)
ATTRIBUTION_SCHEMA = "feature string, n_rows bigint, mean_abs_contribution double, mean_contribution double, place int"


def score_payments(payments: DataFrame, models: ServedModels) -> DataFrame:
    """Score every payment with every model, applying each model's own decision threshold.

    Rows for a model without usable trees have no decision, and ``error`` is set to ``model_unavailable``.
    """
    return with_decision_columns(
        models.score_all(payments), models.fact("threshold", "double")
    ).select(
        KEY_COLUMN,
        models.fact("name", "string").alias("model_name"),
        models.fact("version", "int").alias("model_version"),
        *DECISION_COLUMNS,
        when(col("probability").isNull(), "model_unavailable").alias("error"),
    )


def explain_payments(
    payments: DataFrame,
    models: RawTreeModels,
    model_name: str = DEFAULT_MODEL,
    top: int = 20,
) -> DataFrame:
    """Return each payment's ``top`` features by absolute Shapley contribution, with their model input values."""
    model = models.available(model_name)
    if not (used_features := model and model.ensemble.used_features()):
        return create_local_dataframe(payments.sparkSession, [], EXPLANATION_SCHEMA)
    model_inputs = models.with_inputs(payments).selectExpr(
        KEY_COLUMN, "inputs", f"{models.texts} AS texts"
    )
    explanations = model_inputs.withColumn(
        "why", shapley.explanation_column(model.ensemble, "inputs", used_features, top)
    )
    return explanations.selectExpr(
        "*", "posexplode_outer(why.slots) AS (position, slot)"
    ).selectExpr(
        KEY_COLUMN,
        "position + 1 AS place",
        f"{sqltext.texts(models.features)}[slot] AS feature",
        "IF(texts[slot] IS NULL, inputs[slot], NULL) AS number_value",
        "texts[slot] AS text_value",
        "why.contributions[position] AS contribution",
        "why.base_value",
        "why.margin",
    )


def global_attribution(
    payments: DataFrame, models: RawTreeModels, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Rank a model's features by mean absolute Shapley contribution over all payments."""
    model = models.available(model_name)
    if not (used_features := model and model.ensemble.used_features()):
        return create_local_dataframe(payments.sparkSession, [], ATTRIBUTION_SCHEMA)
    contributions = models.with_inputs(payments).select(
        shapley.contributions(model.ensemble, "inputs").alias("shares")
    )
    exploded = contributions.selectExpr("posexplode_outer(shares) AS (slot, value)")
    means = exploded.groupBy("slot").agg(
        expr(f"{sqltext.texts(models.features)}[slot] AS feature"),
        count("*").alias("n_rows"),
        expr("avg(abs(value)) AS mean_abs_contribution"),
        expr("avg(value) AS mean_contribution"),
    )
    rank_window = Window.orderBy(F.round("mean_abs_contribution", 9).desc(), "feature")
    used_feature_means = means.where(
        f"array_contains({sqltext.texts(used_features)}, feature)"
    ).drop("slot")
    return used_feature_means.withColumn("place", row_number().over(rank_window))


def transaction_page(
    transactions: DataFrame, offset: int = 0, limit: int = 200
) -> DataFrame:
    """Return one page of payment summaries ordered by ID, with the total payment count.

    The page's first ID is computed as an order statistic, so the cost does not grow with the offset.
    """
    if offset < 0 or limit < 1:
        raise ValueError("a page needs an offset of 0 or more and a limit of 1 or more")
    summaries = checkpoint(
        deduplicate_by_key(
            transactions.select(KEY_COLUMN, AMOUNT_COLUMN, "ProductCD", LABEL_COLUMN)
        )
    )
    page_start = order_statistic(summaries, KEY_COLUMN, lambda _: offset + 1)
    page = (
        summaries.where(col(KEY_COLUMN) >= (page_start and page_start.value))
        .orderBy(KEY_COLUMN)
        .limit(limit)
    )
    return page.selectExpr(
        f"row_number() OVER (ORDER BY {KEY_COLUMN}) + {offset - 1}L AS row_position",
        KEY_COLUMN,
        f"bround(double({AMOUNT_COLUMN}), 2) AS amount",
        "ProductCD AS product_cd",
        f"{LABEL_COLUMN} = 1 AS is_fraud",
        f"{summaries.count()}L AS total",
    )
