"""DuckDB statements for the queries on runs and the registry."""

from riskframe.queries.evaluation_sql import EVALUATION_REPORT
from riskframe.queries.shared_sql import SERVED_MODEL_CTE, rank_metrics_sql

_RUNS = """mapped AS (
    SELECT run_id, run_name, start_time,
        map_from_entries(params) AS p, map_from_entries(tags) AS t, map_from_entries(metrics) AS m,
        t['experiment'] AS experiment, m['val/roc_auc'] AS roc_auc, m['val/average_precision'] AS average_precision,
        row_number() OVER (ORDER BY start_time, run_id) AS arrival
    FROM runs),
    live AS (SELECT * FROM mapped WHERE t['status'] IS DISTINCT FROM 'aborted')"""

_VARIANTS = f"""{_RUNS},
    names AS (SELECT list_distinct(flatten(list(map_keys(p))) || ['model_name']) AS all_keys FROM live),
    settings AS (
        SELECT *, coalesce(if(key = 'model_name', coalesce(t['model_name'], p['model']), p[key]), '') AS value
        FROM (SELECT *, unnest((SELECT all_keys FROM names)) AS key FROM live WHERE experiment IS NOT NULL)
        WHERE key NOT IN ('seed', 'random_state', 'experiment', 'variant',
                          'train_dt_min', 'train_dt_max', 'val_dt_min', 'val_dt_max')),
    usual AS (
        SELECT experiment, key, value AS usual_value FROM settings WHERE roc_auc IS NOT NULL
        GROUP BY experiment, key, value
        QUALIFY count(*) OVER (PARTITION BY experiment, key) > 1
            AND row_number() OVER (PARTITION BY experiment, key ORDER BY count(*) DESC, min(arrival)) = 1),
    departures AS (
        SELECT run_id, string_agg(key || '=' || value, ',' ORDER BY key) AS departure
        FROM settings JOIN usual USING (experiment, key) WHERE value != usual_value GROUP BY run_id),
    variants AS (
        SELECT *, coalesce(nullif(p['variant'], ''), departure, 'baseline') AS variant
        FROM live LEFT JOIN departures USING (run_id) WHERE experiment IS NOT NULL)"""

_RUN_TABLE = f"""{_VARIANTS}, run_table AS (
    SELECT experiment, variant, coalesce(p['seed'], '') AS seed, run_id, coalesce(p['run_name'], run_name) AS run_name,
        roc_auc, average_precision, m['val/f1_best'] AS f1_best, m['val/best_iteration'] AS best_iteration,
        m['training_elapsed_s'] AS elapsed_s
    FROM variants
    QUALIFY row_number() OVER (PARTITION BY experiment, variant, seed ORDER BY roc_auc IS NULL, arrival) = 1)"""

_CURVES = """curves AS (
    SELECT run_id, step, metric_value AS value FROM metric_history WHERE metric = 'val/auc'
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC) = 1)"""

STORE_RUN_SCORES = """
SELECT run_id, count(*) AS n_rows, sum(label)::BIGINT AS positives, sum(score) AS score_sum,
    min(TransactionID) AS min_id, max(TransactionID) AS max_id
FROM run_scores GROUP BY run_id"""

REPUBLISH_SCORES = f"""
WITH {_RUNS}, newest AS (SELECT max_by(run_id, arrival) FROM mapped SEMI JOIN run_scores USING (run_id)),
sizes AS (
    SELECT run_id, count(*) AS n, run_id IS DISTINCT FROM (FROM newest) AS was_in,
        run_id NOT IN (SELECT run_id FROM mapped WHERE t['status'] = 'aborted') AS is_in
    FROM run_scores GROUP BY run_id)
SELECT run_id, if(is_in, n, 0) AS n_rows, if(is_in AND NOT was_in, n, 0) AS rows_written, rows_written AS rows_added,
    if(was_in AND NOT is_in, n, 0) AS rows_removed
FROM sizes WHERE was_in OR is_in"""

LABEL_VARIANTS = f"""
WITH {_VARIANTS} SELECT run_id, experiment, variant, roc_auc IS NOT NULL AS is_complete FROM variants"""

COMPARE_RUNS = f"WITH {_RUN_TABLE} SELECT * FROM run_table"

VARIANT_SUMMARY = f"""
WITH {_RUN_TABLE}
SELECT experiment, variant, count(*)::INT AS n_runs, avg(roc_auc) AS auc_mean, stddev_pop(roc_auc) AS auc_std,
    avg(average_precision) AS ap_mean, stddev_pop(average_precision) AS ap_std,
    avg(f1_best) AS f1_mean, stddev_pop(f1_best) AS f1_std,
    avg(best_iteration) AS iteration_mean, stddev_pop(best_iteration) AS iteration_std,
    n_runs > 1 AND row_number() OVER (
        PARTITION BY experiment, n_runs > 1 ORDER BY round(auc_mean, 9) DESC, variant) = 1 AS is_best
FROM run_table WHERE roc_auc IS NOT NULL GROUP BY experiment, variant"""

ABLATION_SUMMARY = f"""
WITH {_RUNS}, summary AS (
    SELECT p['variant'] AS variant, count(DISTINCT p['seed'])::INT AS n_seeds,
        avg(roc_auc) AS auc_mean, stddev_samp(roc_auc) AS auc_std,
        avg(average_precision) AS ap_mean, stddev_samp(average_precision) AS ap_std,
        avg(m['val/best_iteration']) AS best_iteration
    FROM live WHERE experiment = 'D_ablation' AND variant IS NOT NULL AND roc_auc IS NOT NULL GROUP BY variant)
SELECT s.*, s.auc_mean - b.auc_mean AS delta_auc, s.ap_mean - b.ap_mean AS delta_ap
FROM summary s LEFT JOIN summary b ON b.variant = 'baseline'"""

SEED_BAG = f"""
WITH {_RUN_TABLE}, member_scores AS (
    FROM run_table JOIN run_scores USING (run_id) WHERE roc_auc IS NOT NULL AND seed != ''),
contents AS (
    SELECT experiment, variant, run_id, list((TransactionID, label) ORDER BY TransactionID) AS content
    FROM member_scores GROUP BY ALL),
qualified AS (
    SELECT experiment, variant, count(*)::INT AS n_runs FROM contents
    GROUP BY experiment, variant HAVING n_runs > 1 AND count(DISTINCT content) = 1),
bags AS (
    SELECT experiment, variant, n_runs, TransactionID, label, round(avg(score), 12) AS score
    FROM member_scores JOIN qualified USING (experiment, variant) GROUP BY ALL)
SELECT * EXCLUDE (positives) FROM {rank_metrics_sql("bags", "experiment, variant, n_runs")}"""

MODEL_LEADERBOARD = f"""
WITH {_RUNS}, earliest AS (
    SELECT experiment, t['model_name'] AS model, run_id FROM live SEMI JOIN run_scores USING (run_id)
    WHERE experiment IS NOT NULL AND model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, model ORDER BY arrival) = 1),
members AS (SELECT *, count(*) OVER (PARTITION BY experiment) AS n FROM earliest),
entrants AS (
    SELECT experiment, model, false AS is_ensemble FROM members
    UNION SELECT experiment, 'ensemble', true FROM members WHERE n > 1),
scored AS (
    SELECT experiment, model, false AS is_ensemble, label, score FROM members JOIN run_scores USING (run_id)
    UNION ALL SELECT experiment, 'ensemble', true, label, round(avg(score), 12)
    FROM members JOIN run_scores USING (run_id) WHERE n > 1
    GROUP BY experiment, n, TransactionID, label HAVING count(*) = n),
flagged AS (
    SELECT experiment, model, is_ensemble, 2 * sum(label) FILTER (score >= 0.5) / sum(label + (score >= 0.5)::INT) AS f1
    FROM scored GROUP BY ALL)
SELECT experiment, model, is_ensemble, coalesce(n_rows, 0) AS n_rows, roc_auc,
    coalesce(average_precision, 0) AS average_precision, coalesce(f1, 0) AS f1,
    (row_number() OVER (
        PARTITION BY experiment ORDER BY round(roc_auc, 9) DESC NULLS LAST, model, is_ensemble))::INT AS place
FROM entrants LEFT JOIN flagged USING (experiment, model, is_ensemble)
LEFT JOIN {rank_metrics_sql("scored", "experiment, model, is_ensemble")} USING (experiment, model, is_ensemble)"""

BEST_ITERATION = f"""
WITH RECURSIVE {_CURVES},
steps AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step) AS i FROM curves),
walk AS (
    SELECT run_id, i, step AS best_step, value AS best_value, NULL::INT AS stop_step FROM steps WHERE i = 1
    UNION ALL
    SELECT s.run_id, s.i, if(value > best_value, step, best_step), greatest(value, best_value),
        if(value <= best_value AND step - best_step >= 100, step, NULL)
    FROM walk w JOIN steps s ON s.run_id = w.run_id AND s.i = w.i + 1 WHERE stop_step IS NULL)
SELECT run_id, best_step, best_value, stop_step, last_step
FROM walk JOIN (SELECT run_id, max(step) AS last_step FROM steps GROUP BY run_id) USING (run_id)
QUALIFY i = max(i) OVER (PARTITION BY run_id)"""

MEAN_TRAINING_CURVE = f"""
WITH {_RUN_TABLE}, {_CURVES}
SELECT experiment, variant, step, count(*)::INT AS n_runs, avg(value) AS auc_mean, stddev_samp(value) AS auc_std,
    row_number() OVER (PARTITION BY experiment, variant ORDER BY round(auc_mean, 9) DESC, step) = 1 AS is_peak
FROM run_table JOIN curves USING (run_id) WHERE roc_auc IS NOT NULL AND step IN (FROM range(10, 201, 10))
GROUP BY experiment, variant, step"""

PROMOTE_RUNS = f"""
WITH {_RUNS}, old AS (FROM model_versions LEFT JOIN mapped USING (run_id)),
candidates AS (
    SELECT t['model_name'] AS model_name, run_id, roc_auc, arrival FROM live ANTI JOIN model_versions USING (run_id)
    WHERE t['model_name'] IS NOT NULL AND roc_auc >= 0.83::DOUBLE AND average_precision >= 0.35::DOUBLE),
rivals AS (
    SELECT model_name, coalesce(roc_auc, 0) AS roc_auc, 0 AS arrival FROM old WHERE list_contains(aliases, 'champion')
    UNION ALL SELECT model_name, roc_auc, arrival FROM candidates),
merged AS (
    SELECT model_name, model_version, run_id, false AS is_new, aliases FROM old
    UNION ALL
    SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY arrival)
            + (SELECT coalesce(max(model_version), 0) FROM old WHERE old.model_name = c.model_name))::INT,
        run_id, true,
        [if(EXISTS (FROM rivals r WHERE r.model_name = c.model_name AND r.arrival < c.arrival
                    AND r.roc_auc >= c.roc_auc), 'challenger', 'champion')]
    FROM candidates c)
SELECT model_name, model_version, run_id, is_new,
    (model_version = max(model_version) FILTER ('champion' IN aliases) OVER w) IS true AS is_champion,
    (model_version = max(model_version) FILTER ('challenger' IN aliases) OVER w) IS true AS is_challenger
FROM merged WINDOW w AS (PARTITION BY model_name)"""

SERVED_MODELS = f"""
WITH {_RUNS}, {SERVED_MODEL_CTE}, splits AS (
    SELECT model_id, feature, count(*) AS n FROM (SELECT model_id, unnest(nodes).feature AS feature FROM model_trees)
    WHERE feature IS NOT NULL GROUP BY ALL)
SELECT model_name, model_version, by_alias, run_id, coalesce(threshold, 0.5) AS threshold, roc_auc, average_precision,
    (SELECT count(*) FROM model_trees WHERE model_id = s.model_id)::INT AS n_trees,
    (SELECT coalesce(list(feature ORDER BY n DESC, feature)[:20], []) FROM splits WHERE model_id = s.model_id)
        AS top_features
FROM served s LEFT JOIN mapped USING (run_id)"""

PUBLISH_RUN_RESULTS = f"""
WITH {_RUNS}, totals AS (
    SELECT run_id, count(*) AS n_rows, sum(label)::BIGINT AS positives, sum(score) AS score_sum
    FROM run_scores GROUP BY run_id)
SELECT run_id, nullif(run_name, '') AS run_name, mapped.roc_auc AS logged_auc, n_rows, positives, score_sum,
    report.roc_auc, report.average_precision, best_threshold
FROM totals JOIN ({EVALUATION_REPORT}) AS report USING (run_id) FULL JOIN mapped USING (run_id)
WHERE t['status'] IS DISTINCT FROM 'aborted'"""
