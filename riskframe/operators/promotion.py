"""Model registry rules for selecting the served version and promoting finished runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    when,
    xxhash64,
)

from riskframe.operators.experiments import flatten_runs
from riskframe.operators.joins import first_per_group
from riskframe.operators.thresholds import DEFAULT_THRESHOLD
from riskframe.settings import QualityGateSettings

CHAMPION, CHALLENGER = "champion", "challenger"


def served_versions(versions: DataFrame) -> DataFrame:
    """Return each model's champion, falling back to its latest ready version. ``by_alias`` marks champions."""
    flagged = versions.withColumn(
        "by_alias", array_contains("aliases", CHAMPION).eqNullSafe(True)
    )
    eligible = flagged.where("by_alias OR status = 'READY'")
    return first_per_group(
        eligible, ["model_name"], [desc("by_alias"), desc("model_version")]
    )


def split_counts(trees: DataFrame) -> DataFrame:
    """Compute feature ``importance`` per ``model_id`` as the number of splits on each feature."""
    splits = trees.selectExpr("model_id", "explode(nodes.feature) AS feature").dropna()
    return splits.groupBy("model_id", "feature").agg(count("*").alias("importance"))


def describe_served(
    versions: DataFrame, trees: DataFrame, runs: DataFrame, top: int = 20
) -> DataFrame:
    """Return each served version with its threshold, logged metrics, tree count and top features."""
    top_features = f"slice(sort_array(collect_list(struct(-importance, feature))), 1, {top}).feature AS features"
    return (
        served_versions(versions)
        .join(
            flatten_runs(runs).select("run_id", "roc_auc", "average_precision"),
            "run_id",
            "left",
        )
        .join(trees.groupBy("model_id").count(), "model_id", "left")
        .join(
            split_counts(trees).groupBy("model_id").agg(expr(top_features)),
            "model_id",
            "left",
        )
        .selectExpr(
            *("model_name", "model_version", "by_alias", "run_id"),
            f"coalesce(threshold, {DEFAULT_THRESHOLD}D) AS threshold",
            *("roc_auc", "average_precision"),
            "int(coalesce(count, 0)) AS n_trees",
            "coalesce(features, array()) AS top_features",
        )
    )


def apply_quality_gate(
    runs: DataFrame,
    versions: DataFrame,
    gate: QualityGateSettings = QualityGateSettings(),
) -> DataFrame:
    """Return the finished, unregistered runs tagged with a model name, each with its ``validation_status``."""
    flat_runs = flatten_runs(runs).withColumn("model_name", expr("tags['model_name']"))
    finished_runs = flat_runs.where(
        "model_name IS NOT NULL AND NOT is_aborted AND roc_auc IS NOT NULL"
    )
    passes_gate = (col("roc_auc") >= gate.min_roc_auc) & (
        expr("coalesce(average_precision, 0)") >= gate.min_average_precision
    )
    unregistered_runs = finished_runs.join(versions, "run_id", "left_anti")
    return unregistered_runs.withColumn(
        "validation_status", when(passes_gate, "approved").otherwise("rejected")
    )


def promote_approved_runs(
    versions: DataFrame, gated_runs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the registry with the approved runs added in start-time order and flagged with ``is_new``.

    A new version becomes champion if its model has none or its AUC exceeds the current champion's, which is
    looked up in ``runs`` and defaults to 0. Otherwise it becomes challenger. The champion's AUC is a running
    maximum, so window functions can evaluate the whole sequence of promotions at once.
    """
    version_metrics = versions.join(
        flatten_runs(runs).select("run_id", "roc_auc"), "run_id", "left"
    )
    registry_state = version_metrics.groupBy("model_name").agg(
        F.max("model_version").alias("last_version"),
        expr(
            f"max(IF(array_contains(aliases, '{CHAMPION}'), coalesce(roc_auc, 0), NULL)) AS champion_auc"
        ),
    )
    window = Window.partitionBy("model_name").orderBy("start_time", "run_id")
    baseline_auc = greatest(
        "champion_auc",
        F.max("roc_auc").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    new_versions = (
        gated_runs.where("validation_status = 'approved'")
        .join(registry_state, "model_name", "left")
        .select(
            xxhash64("model_name", "run_id").alias("model_id"),
            "model_name",
            (expr("coalesce(last_version, 0)") + row_number().over(window)).alias(
                "model_version"
            ),
            lit("READY").alias("status"),
            array(
                when(col("roc_auc") <= baseline_auc, CHALLENGER).otherwise(CHAMPION)
            ).alias("aliases"),
            "run_id",
            expr(
                "coalesce(tags['kind'], IF(model_name = 'forest', 'forest', 'boosted')) AS kind"
            ),
            lit(0.0).alias("base_margin"),
            expr("try_cast(tags['threshold'] AS DOUBLE) AS threshold"),
            col("start_time").alias("created_at"),
            lit(True).alias("is_new"),
        )
    )

    merged = versions.withColumn("is_new", lit(False)).unionByName(
        new_versions, allowMissingColumns=True
    )
    aliases = col("aliases")
    for alias in (CHAMPION, CHALLENGER):
        aliased_version = when(array_contains("aliases", alias), col("model_version"))
        is_superseded = col("model_version") < F.max(aliased_version).over(
            Window.partitionBy("model_name")
        )
        aliases = when(is_superseded, array_remove(aliases, alias)).otherwise(aliases)
    return merged.withColumn("aliases", aliases)
