"""Compare tracked training runs by their logged parameters, metrics and metric histories.

Runs are experiment metadata, so their number does not grow with the volume of payment data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    map_concat,
    map_filter,
    map_from_entries,
    row_number,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from riskframe.functions.statistics import (
    sign_test_p_value,
    student_t_two_sided_p_value,
)
from riskframe.operators.joins import first_per_group

BASELINE = "baseline"
VARIANT = ("experiment", "variant")
WATCHED_METRIC = "val/auc"

# Maps each output column to its metric name in the experiment tracker.
LOGGED_METRICS = {
    "roc_auc": "val/roc_auc",
    "average_precision": "val/average_precision",
    "f1_best": "val/f1_best",
    "best_iteration": "val/best_iteration",
    "elapsed_s": "training_elapsed_s",
}

# Params excluded from generated variant names because they can differ between runs of the same variant.
IGNORED_PARAMS = (
    *("seed", "random_state", "experiment", "variant"),
    *("train_dt_min", "train_dt_max", "val_dt_min", "val_dt_max"),
)


def flatten_runs(runs: DataFrame) -> DataFrame:
    """Convert ``params`` and ``tags`` to maps, and extract the experiment and logged metrics into columns."""
    runs_with_maps = runs.withColumns(
        {name: map_from_entries(name) for name in ("params", "tags", "metrics")}
    )
    return runs_with_maps.selectExpr(
        *("run_id", "run_name", "start_time", "params", "tags"),
        "tags['experiment'] AS experiment",
        "tags['status'] <=> 'aborted' AS is_aborted",
        *(f"metrics['{metric}'] AS {name}" for name, metric in LOGGED_METRICS.items()),
    )


def get_experiment_runs(runs: DataFrame, experiment: str | None = None) -> DataFrame:
    """Return the flattened, non-aborted runs of ``experiment``, or of all experiments by default."""
    valid_runs = flatten_runs(runs).where("experiment IS NOT NULL AND NOT is_aborted")
    return (
        valid_runs
        if experiment is None
        else valid_runs.where(col("experiment") == experiment)
    )


def label_variants(runs: DataFrame, experiment: str | None = None) -> DataFrame:
    """Add ``variant``, listing the settings that differ from the experiment's baseline as ``key=value,...``.

    Only settings that vary across the experiment's complete runs are compared. The baseline value is the mode,
    with ties broken by earliest run. A run with no differences is labelled ``baseline``. A logged variant name
    takes precedence.
    """
    variant_params = map_filter(
        "params", lambda key, _: ~key.isin(*IGNORED_PARAMS, "model_name")
    )
    model_param = expr(
        "map('model_name', coalesce(tags['model_name'], params['model'], ''))"
    )
    valid_runs = get_experiment_runs(runs, experiment).withColumns(
        {
            "settings": map_concat(variant_params, model_param),
            "is_complete": col("roc_auc").isNotNull(),
        }
    )

    complete_runs = valid_runs.where("is_complete")
    keys = complete_runs.selectExpr(
        "experiment", "explode(map_keys(settings)) AS key"
    ).distinct()
    value_groups = complete_runs.join(keys, "experiment").groupBy(
        "experiment", "key", expr("coalesce(settings[key], '') AS value")
    )
    ranked = value_groups.agg(
        expr("struct(-count(*), min(struct(start_time, run_id))) AS precedence")
    )
    modes = ranked.groupBy("experiment", "key").agg(
        expr("min_by(value, precedence) AS value"), expr("count(*) > 1 AS varies")
    )
    sorted_settings = expr("sort_array(collect_list(struct(key, value))) AS norms")
    baselines = modes.where("varies").groupBy("experiment").agg(sorted_settings)

    diff_sql = """array_join(transform(
        filter(norms, norm -> coalesce(settings[norm.key], '') != norm.value),
        norm -> concat(norm.key, '=', coalesce(settings[norm.key], ''))), ',')"""
    variant = expr(
        f"coalesce(nullif(params['variant'], ''), nullif({diff_sql}, ''), '{BASELINE}')"
    )
    return (
        valid_runs.join(baselines, "experiment", "left")
        .withColumn("variant", variant)
        .drop("settings", "norms")
    )


def deduplicate_runs(runs: DataFrame, experiment: str | None = None) -> DataFrame:
    """Keep one run and its metrics per experiment, variant and seed, preferring complete runs, then the earliest."""
    labelled = label_variants(runs, experiment).withColumn(
        "seed", expr("coalesce(params['seed'], '')")
    )
    deduplicated = first_per_group(
        labelled, [*VARIANT, "seed"], [desc("is_complete"), "start_time", "run_id"]
    )
    run_name = "coalesce(params['run_name'], run_name) AS run_name"
    return deduplicated.selectExpr(
        *VARIANT, "seed", "run_id", run_name, *LOGGED_METRICS
    )


def variant_summary(run_table: DataFrame) -> DataFrame:
    """Compute each variant's metric means and population standard deviations from ``deduplicate_runs`` output.

    ``is_best`` flags the variant with the highest mean AUC in each experiment, among those with at least two runs.
    """
    metrics = {
        "auc": "roc_auc",
        "ap": "average_precision",
        "f1": "f1_best",
        "iteration": "best_iteration",
    }
    aggs = [
        agg_func(column).alias(f"{name}_{suffix}")
        for name, column in metrics.items()
        for suffix, agg_func in (("mean", avg), ("std", stddev_pop))
    ]
    summary = (
        run_table.dropna(subset="roc_auc")
        .groupBy(*VARIANT)
        .agg(expr("int(count(*)) AS n_runs"), *aggs)
    )
    is_repeated = col("n_runs") >= 2
    window = Window.partitionBy("experiment").orderBy(
        is_repeated.desc(), F.round("auc_mean", 9).desc(), "variant"
    )
    return summary.withColumn("is_best", is_repeated & (row_number().over(window) == 1))


def ablation_summary(runs: DataFrame, experiment: str) -> DataFrame:
    """Compute each logged variant's mean metrics over all its runs, and their deltas from the baseline."""
    results = get_experiment_runs(runs, experiment).where(
        "params['variant'] IS NOT NULL AND roc_auc IS NOT NULL"
    )
    summary = results.groupBy(expr("params['variant'] AS variant")).agg(
        expr("size(collect_set(params['seed'])) AS n_seeds"),
        avg("roc_auc").alias("auc_mean"),
        stddev_samp("roc_auc").alias("auc_std"),
        avg("average_precision").alias("ap_mean"),
        stddev_samp("average_precision").alias("ap_std"),
        avg("best_iteration").alias("best_iteration"),
    )
    deltas = [
        f"{name}_mean - max(IF(variant = '{BASELINE}', {name}_mean, NULL)) OVER () AS delta_{name}"
        for name in ("auc", "ap")
    ]
    return summary.selectExpr("*", *deltas)


def seed_pairs(
    run_table: DataFrame, control: str, variants: Mapping[str, str] | None = None
) -> DataFrame:
    """Pair each candidate experiment's runs with the control's by seed and compute the AUC ``gain``.

    Each experiment uses the variant given in ``variants``, defaulting to the one with the most runs.
    """
    valid_runs = run_table.where("roc_auc IS NOT NULL AND seed != ''")
    for experiment, variant in (variants or {}).items():
        valid_runs = valid_runs.where(
            (col("experiment") != experiment) | (col("variant") == variant)
        )
    window = Window.partitionBy(*VARIANT)
    sort_key = struct(
        -count("*").over(window), -F.round(F.sum("roc_auc").over(window), 12), "variant"
    )
    top_variant = F.min("standing").over(Window.partitionBy("experiment"))["variant"]
    selected = (
        valid_runs.withColumn("standing", sort_key)
        .withColumn("leading", top_variant)
        .where("variant = leading")
    )

    is_control = col("experiment") == control
    control_auc = F.max(when(is_control, col("roc_auc"))).over(
        Window.partitionBy("seed")
    )
    paired = (
        selected.withColumn("control_auc", control_auc)
        .where(~is_control)
        .dropna(subset="control_auc")
    )
    return paired.selectExpr(
        *VARIANT,
        "seed",
        "control_auc",
        "roc_auc AS candidate_auc",
        "roc_auc - control_auc AS gain",
    )


def paired_test(pairs: DataFrame) -> DataFrame:
    """Test each candidate's gains for significance with a paired t-test and a sign test.

    Both tests require at least two pairs. ``gain_in_sigmas`` is the mean gain divided by the standard deviation
    of the control's AUC across seeds.
    """
    gain_stats = pairs.groupBy(*VARIANT).agg(
        expr("int(count(*)) AS n_pairs"),
        expr("avg(gain) AS mean_gain"),
        expr("int(count_if(gain > 0)) AS n_improved"),
        expr("stddev_samp(gain) AS std_gain"),
        expr("stddev_samp(gain) / sqrt(count(*)) AS std_error"),
        expr("try_divide(avg(gain), stddev_samp(gain) / sqrt(count(*))) AS t_stat"),
        expr("try_divide(avg(gain), stddev_samp(control_auc)) AS gain_in_sigmas"),
    )
    n, t = col("n_pairs"), col("t_stat")
    return gain_stats.withColumn(
        "p_two", when(t.isNotNull(), student_t_two_sided_p_value(t, n - 1))
    ).select(
        *gain_stats.columns[:-1],
        expr("IF(t_stat >= 0, p_two / 2, 1 - p_two / 2) AS p_one"),
        "p_two",
        when(n > 1, sign_test_p_value(col("n_improved"), n)).alias("sign_p"),
        "gain_in_sigmas",
    )


def get_latest_metric_values(
    history: DataFrame, metric: str = WATCHED_METRIC
) -> DataFrame:
    """Return a metric's latest logged ``value`` per run and step, breaking ties by highest value."""
    step_groups = history.where(col("metric") == metric).groupBy("run_id", "step")
    return step_groups.agg(
        expr("max(struct(logged_at, metric_value)).metric_value AS value")
    )


def best_iteration(
    curves: DataFrame, patience: int = 100, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Simulate early stopping on curves with one ``value`` per ``step``.

    Only a strictly higher value counts as an improvement. ``stop_step`` is the first step at least ``patience``
    past the best so far, and later steps are ignored. Each group has at most one row per boosting round.
    """
    window = Window.partitionBy(*by).orderBy("step")
    running_best = curves.withColumn(
        "best", expr("max(struct(value, -bigint(step) AS earliness))").over(window)
    )
    should_stop = expr("step + best.earliness") >= patience
    # The running best never decreases, so its minimum over the stopping steps is its value at the first one.
    best = coalesce(F.min(when(should_stop, col("best"))), F.max("best"))
    return running_best.groupBy(*by).agg(
        (-best["earliness"]).cast("int").alias("best_step"),
        best["value"].alias("best_value"),
        F.min(when(should_stop, col("step"))).alias("stop_step"),
        F.max("step").alias("last_step"),
    )


def mean_curve(
    run_table: DataFrame, history: DataFrame, steps: Sequence[int] = range(10, 201, 10)
) -> DataFrame:
    """Average each variant's validation AUC across seeds at the given steps, and flag the peak."""
    auc_values = get_latest_metric_values(history.where(col("step").isin(*steps)))
    complete_runs = run_table.dropna(subset="roc_auc").select(*VARIANT, "run_id")
    curve = (
        auc_values.join(complete_runs, "run_id")
        .groupBy(*VARIANT, "step")
        .agg(
            expr("int(count(*)) AS n_runs"),
            avg("value").alias("auc_mean"),
            stddev_samp("value").alias("auc_std"),
        )
    )
    window = Window.partitionBy(*VARIANT).orderBy(F.round("auc_mean", 9).desc(), "step")
    return curve.withColumn("is_peak", row_number().over(window) == 1)
