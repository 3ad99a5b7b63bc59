"""DuckDB SQL equivalents of the scoring jobs, run against views named after the input tables."""

_SCORES = "scores AS (SELECT DISTINCT * FROM risk_scores WHERE isfinite(score))"
_LABELLED_SCORES = f"{_SCORES}, cases AS (SELECT * FROM scores JOIN txn_history USING (txn_id) WHERE is_anomaly IN (0, 1))"

_ALIGNED = f"""{_SCORES}, aligned AS (
    SELECT txn_id, max(score) FILTER (scorer = 'device') AS device, max(score) FILTER (scorer = 'network') AS network,
           max(score) FILTER (scorer = 'issuer') AS issuer, count(*)::INT AS n_scores
    FROM scores WHERE scorer IN ('device', 'network', 'issuer') GROUP BY 1
)"""

_AUC_METRICS = """
    sum(hits + alarms)::BIGINT AS n_cases, sum(hits)::BIGINT AS n_anomalies,
    sum(alarms * (tp - hits / 2)) / nullif(sum(hits) * sum(alarms), 0) AS auroc,
    sum(hits * tp / (tp + fp)) / nullif(sum(hits), 0) AS average_precision"""


def _min_max_scale_sql(column: str, window: str = "") -> str:
    min_expr = f"min({column}) OVER ({window})"
    max_expr = f"max({column}) OVER ({window})"
    return f"coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0)"


def _ensemble_ctes(from_clause: str) -> str:
    return f"""{_ALIGNED}, blended AS (
        SELECT *, 0.20 * device_norm + 0.35 * network + 0.45 * issuer AS ensemble
        FROM (SELECT *, {_min_max_scale_sql("device")} AS device_norm FROM {from_clause} WHERE n_scores = 3)
    )"""


def _threshold_sweep_ctes(group_keys: str) -> str:
    return f"""points AS (
        SELECT {group_keys}, score, count(*) FILTER (is_anomaly = 1) AS hits, count(*) FILTER (is_anomaly = 0) AS alarms
        FROM cases GROUP BY ALL
    ), sweep AS (
        SELECT *, row_number() OVER down AS point_no,
               sum(hits) OVER down::BIGINT AS tp, sum(hits) OVER (PARTITION BY {group_keys})::BIGINT - tp AS fn,
               sum(alarms) OVER down::BIGINT AS fp, sum(alarms) OVER (PARTITION BY {group_keys})::BIGINT - fp AS tn,
               lead(hits) OVER down = hits AND lead(alarms) OVER down = alarms AS repeats_step,
               {_min_max_scale_sql("score", f"PARTITION BY {group_keys}")} AS scaled
        FROM points WINDOW down AS (PARTITION BY {group_keys} ORDER BY score DESC)
    )"""


_LABELLED = (
    "aligned JOIN (SELECT * FROM txn_history WHERE is_anomaly IN (0, 1)) USING (txn_id)"
)

ALIGN_SCORES = f"""
WITH {_ALIGNED}
SELECT txn_id, is_anomaly, device, network, issuer, n_scores FROM aligned LEFT JOIN txn_history USING (txn_id)
"""

NORMALIZE_AND_FLAG_SCORES = f"""
WITH {_SCORES}
SELECT *, {_min_max_scale_sql("score", "PARTITION BY scorer")} AS normalized,
       if(scorer = 'device', normalized >= 0.5, score >= 0.30)::INT AS flag
FROM scores
"""

CONTAMINATION_FLAGS = f"""
WITH {_SCORES}, ranked AS (
    SELECT scorer, list(score ORDER BY score) AS ordered, 0.99::DOUBLE * (count(*) - 1) AS place FROM scores GROUP BY 1
), cutoffs AS (
    SELECT scorer, ordered[floor(place)::BIGINT + 1] AS below,
           below + (ordered[ceil(place)::BIGINT + 1] - below) * (place - floor(place)) AS cutoff
    FROM ranked
)
SELECT txn_id, scorer, score, cutoff, (score > cutoff)::INT AS flag FROM scores JOIN cutoffs USING (scorer)
"""

ENSEMBLE_SCORE = f"""
WITH {_ensemble_ctes("aligned")} SELECT txn_id, device_norm, ensemble, (round(ensemble, 9) >= 0.35)::INT AS flag FROM blended
"""

DAILY_REVIEW_QUEUE = f"""
WITH {_ensemble_ctes("aligned JOIN txn_history USING (txn_id)")}
SELECT ts::DATE AS txn_date,
       row_number() OVER (PARTITION BY ts::DATE ORDER BY round(ensemble, 9) DESC, txn_id)::INT AS queue_no,
       txn_id, merchant_id, ensemble
FROM blended QUALIFY queue_no <= 20
"""

ENSEMBLE_WEIGHT_SEARCH = f"""
WITH {_ensemble_ctes(_LABELLED)}, grid AS (
    SELECT d::INT AS w_device, n::INT AS w_network, (100 - d - n)::INT AS w_issuer
    FROM (SELECT d, unnest(range(0, 101 - d, 10)) AS n FROM range(0, 101, 10) AS t(d) UNION ALL SELECT 20, 35)
), cases AS (
    SELECT *, round((w_device * device_norm + w_network * network + w_issuer * issuer) / 100, 9) AS score
    FROM (SELECT *, unnest((SELECT list(grid) FROM grid), recursive := true) FROM blended)
), {_threshold_sweep_ctes("w_device, w_network")}, areas AS (SELECT w_device, w_network, {_AUC_METRICS} FROM sweep GROUP BY 1, 2)
SELECT grid.*, average_precision, if(max(average_precision) OVER () - average_precision <= 1e-9, 1, 0) AS is_best
FROM grid LEFT JOIN areas USING (w_device, w_network)
"""

MODEL_COMPARISON = f"""
WITH {_ensemble_ctes(_LABELLED)}, cases AS (
    SELECT is_anomaly, unnest(['device', 'network', 'issuer', 'ensemble']) AS model,
           unnest([device_norm, network, issuer, round(ensemble, 9)]) AS score
    FROM blended
), {_threshold_sweep_ctes("model")}, models(model, threshold) AS (
    VALUES ('device', 0.5::DOUBLE), ('network', 0.30), ('issuer', 0.30), ('ensemble', 0.35)
), areas AS (
    SELECT model, threshold, {_AUC_METRICS}, sum(hits) FILTER (score >= threshold) AS caught,
           sum(hits + alarms) FILTER (score >= threshold) AS flagged
    FROM models LEFT JOIN sweep USING (model) GROUP BY 1, 2
)
SELECT model, threshold, coalesce(n_cases, 0) AS n_cases, average_precision, auroc,
       coalesce(caught / nullif(n_anomalies, 0), 0) AS recall, coalesce(caught / flagged, 0) AS precision
FROM areas
"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_SCORES}, {_threshold_sweep_ctes("scorer")} SELECT scorer, point_no, score AS threshold, tp, fp, fn, tn FROM sweep
"""

ROC_CURVE = f"""
WITH {_LABELLED_SCORES}, {_threshold_sweep_ctes("scorer")}
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY score DESC) AS point_no, scaled AS threshold,
       fp / nullif(fp + tn, 0) AS fpr, tp / nullif(tp + fn, 0) AS tpr
FROM sweep WHERE sweep.point_no = 1 OR repeats_step IS NOT TRUE
UNION ALL SELECT DISTINCT scorer, 0, NULL, 0, 0 FROM cases
"""

PR_CURVE = f"""
WITH {_LABELLED_SCORES}, {_threshold_sweep_ctes("scorer")}
SELECT scorer, point_no, scaled AS threshold, tp / (tp + fp) AS precision, tp / nullif(tp + fn, 0) AS recall,
       (tp + fn) / (tp + fp + fn + tn) AS baseline
FROM sweep
UNION ALL SELECT scorer, 0, NULL, 1, 0, avg(is_anomaly) FROM cases GROUP BY scorer
"""

BEST_F1_THRESHOLD = f"""
WITH {_LABELLED_SCORES}, {_threshold_sweep_ctes("scorer")}
SELECT scorer, score AS threshold, tp, fp, fn, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
FROM sweep QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, score DESC) = 1
"""

SCORER_RANKING_QUALITY = f"WITH {_LABELLED_SCORES}, {_threshold_sweep_ctes('scorer')} SELECT scorer, {_AUC_METRICS} FROM sweep GROUP BY 1"

MERCHANT_RANKING_QUALITY = f"""
WITH {_LABELLED_SCORES}, {_threshold_sweep_ctes("scorer, merchant_id")} SELECT scorer, merchant_id, {_AUC_METRICS} FROM sweep GROUP BY 1, 2
"""
