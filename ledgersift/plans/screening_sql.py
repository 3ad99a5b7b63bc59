"""DuckDB reference queries for the screening jobs, run against views named after the input tables."""

from ledgersift.plans.ingestion_sql import FEED, LEDGER

DERIVED_FEATURES = """
    CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
    if(day_of_week >= 5, 1, 0) AS is_weekend, if(hour <= 6 OR hour >= 22, 1, 0) AS is_night"""

LEDGER_WITH_FEATURES = (
    f"{LEDGER}, featured AS (SELECT *, {DERIVED_FEATURES} FROM ledger)"
)

_STATISTICS = """
    count(log_amount) AS n_values, avg(log_amount) AS mu, stddev_samp(log_amount) AS sigma,
    quantile_cont(log_amount, 0.25) AS q1, quantile_cont(log_amount, 0.75) AS q3"""

_BASELINE = f"{LEDGER_WITH_FEATURES}, baseline AS (SELECT {_STATISTICS} FROM featured)"
_WITH_BASELINE = ", ".join(
    f"(SELECT {name} FROM baseline) AS {name}" for name in ("mu", "sigma", "q1", "q3")
)

_ZSCORE_FLAGS = """
    (log_amount - mu) / nullif(sigma, 0) AS amount_zscore, if(abs(amount_zscore) > 2.5, 1, 0) AS pred_zscore,
    if(abs(amount_zscore) > 3, 1, 0) AS extreme_amount, if(country_risk = 1 AND is_night = 1, 1, 0) AS risky_night,
    if(sessions_today > 10, 1, 0) AS many_sessions,
    greatest(extreme_amount, risky_night, many_sessions) AS pred_rules"""

_FLAGS = f"{_ZSCORE_FLAGS}, if(log_amount < q1 - 2 * (q3 - q1) OR log_amount > q3 + 2 * (q3 - q1), 1, 0) AS pred_iqr"

SCREENED = f"{_BASELINE}, screened AS (SELECT *, {_FLAGS} FROM (SELECT *, {_WITH_BASELINE} FROM featured))"

SCREENED_FEED = f"""{_BASELINE}, {FEED},
screened AS (SELECT *, {_FLAGS} FROM (SELECT *, {DERIVED_FEATURES}, {_WITH_BASELINE} FROM feed))"""

UNPIVOT_DETECTORS = "unnest(['zscore', 'iqr', 'rules']) AS detector, unnest([pred_zscore, pred_iqr, pred_rules]) AS flag"

STATISTICAL_SCREENING = f"""
WITH {SCREENED}
SELECT txn_id, is_anomaly, log_amount, amount_zscore, is_weekend, is_night, pred_zscore, pred_iqr, pred_rules
FROM screened
"""

LOG_AMOUNT = (
    f"WITH {LEDGER_WITH_FEATURES} SELECT txn_id, amount, log_amount FROM featured"
)
IS_WEEKEND = (
    f"WITH {LEDGER_WITH_FEATURES} SELECT txn_id, day_of_week, is_weekend FROM featured"
)
IS_NIGHT = f"WITH {LEDGER_WITH_FEATURES} SELECT txn_id, hour, is_night FROM featured"
AMOUNT_ZSCORE = f"WITH {SCREENED} SELECT txn_id, mu, sigma, amount_zscore FROM screened"
ZSCORE_DETECTOR = (
    f"WITH {SCREENED} SELECT txn_id, amount_zscore, pred_zscore FROM screened"
)
IQR_DETECTOR = f"WITH {SCREENED} SELECT txn_id, log_amount, pred_iqr FROM screened"

MULTIRULE_DETECTOR = f"""
WITH {SCREENED}
SELECT txn_id, concat_ws(',', if(extreme_amount = 1, 'extreme_amount', NULL), if(risky_night = 1, 'risky_night', NULL),
                         if(many_sessions = 1, 'many_sessions', NULL)) AS rules_met, pred_rules
FROM screened
"""

SCREENING_BASELINE = f"""
WITH {_BASELINE} SELECT *, q3 - q1 AS iqr, q1 - 2 * iqr AS lower_fence, q3 + 2 * iqr AS upper_fence FROM baseline
"""

SCREEN_NEW_TRANSACTIONS = f"""
WITH {SCREENED_FEED} SELECT txn_id, amount_zscore, pred_zscore, pred_iqr, pred_rules FROM screened
"""

MERCHANT_RELATIVE_SCREENING = f"""
WITH {LEDGER_WITH_FEATURES}, baselines AS (SELECT merchant_id AS merchant, {_STATISTICS} FROM featured GROUP BY ALL)
SELECT txn_id, merchant_id, amount_zscore, pred_zscore, pred_iqr
FROM (SELECT *, {_FLAGS} FROM featured JOIN baselines ON merchant_id IS NOT DISTINCT FROM merchant)
"""

POINT_IN_TIME_SCREENING = f"""
WITH {LEDGER_WITH_FEATURES}, replayed AS (
    SELECT *, count(log_amount) OVER earlier AS n_baseline, avg(log_amount) OVER earlier AS mu,
           if(min(log_amount) OVER earlier < max(log_amount) OVER earlier, stddev_samp(log_amount) OVER earlier, 0)
               AS sigma
    FROM featured WINDOW earlier AS (ORDER BY ts::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT txn_id, n_baseline, amount_zscore, pred_zscore, pred_rules FROM (SELECT *, {_ZSCORE_FLAGS} FROM replayed)
"""

WRITE_DAILY_ALERTS = f"""
WITH {SCREENED}
SELECT ts::DATE AS alert_date, count(*) AS n_alerts, sum(pred_zscore)::BIGINT AS n_zscore,
       sum(pred_iqr)::BIGINT AS n_iqr, sum(pred_rules)::BIGINT AS n_rules
FROM screened WHERE pred_zscore + pred_iqr + pred_rules > 0 GROUP BY ALL
"""

DAILY_FLAG_SUMMARY = f"""
WITH {SCREENED}, flags AS (
    SELECT ts, {UNPIVOT_DETECTORS} FROM screened UNION ALL SELECT ts, 'label', is_anomaly FROM screened
)
SELECT ts::DATE AS txn_date, detector AS flag_name, count(*) FILTER (flag IN (0, 1)) AS n_rows,
       count(*) FILTER (flag = 1) AS n_positive, n_positive / nullif(n_rows, 0) AS positive_rate
FROM flags GROUP BY 1, 2
"""

_CONFUSION = f"""{SCREENED}, flags AS (SELECT txn_id, is_anomaly AS actual, {UNPIVOT_DETECTORS} FROM screened),
cells AS (
    SELECT *, unnest([0, 1]) AS flag
    FROM (SELECT *, unnest([0, 1]) AS actual FROM (VALUES ('zscore'), ('iqr'), ('rules')) AS names(detector))
), confusion AS (
    SELECT detector, actual, flag AS predicted, count(txn_id) AS n_rows
    FROM cells LEFT JOIN flags USING (detector, actual, flag) GROUP BY ALL
)"""

CONFUSION_MATRIX = f"WITH {_CONFUSION} SELECT * FROM confusion"

CLASSIFICATION_REPORT = f"""
WITH {_CONFUSION}, tallies AS (
    SELECT *, sum(n_rows) OVER (PARTITION BY detector, actual)::BIGINT AS n_actual,
           sum(n_rows) OVER (PARTITION BY detector, predicted) AS n_predicted
    FROM confusion QUALIFY actual = predicted
), classes AS (
    SELECT *, coalesce(n_rows / nullif(n_predicted, 0), 0) AS p, coalesce(n_rows / nullif(n_actual, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(n_actual / nullif(sum(n_actual) OVER (PARTITION BY detector), 0), 0) AS w
    FROM tallies
)
SELECT detector, if(actual = 1, 'Anomaly', 'Normal') AS entry, p AS precision, r AS recall, f AS f1, n_actual AS support
FROM classes
UNION ALL SELECT detector, 'macro avg', avg(p), avg(r), avg(f), sum(n_actual)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT detector, 'weighted avg', sum(w * p), sum(w * r), sum(w * f), sum(n_actual)::BIGINT
FROM classes GROUP BY 1
UNION ALL SELECT detector, 'accuracy', sum(w * r), sum(w * r), sum(w * r), sum(n_actual)::BIGINT FROM classes GROUP BY 1
"""

RULE_ATTRIBUTION = f"WITH {SCREENED}" + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(*) AS n_hits, count(*) FILTER (is_anomaly = 1) AS n_anomalies,
           count(*) FILTER (is_anomaly = 0) AS n_normals, count(*) FILTER (is_sole) AS n_sole_hits,
           count(*) FILTER (is_sole AND is_anomaly = 1) AS n_sole_anomalies,
           coalesce(n_anomalies / nullif(n_anomalies + n_normals, 0), 0) AS precision
    FROM (SELECT *, extreme_amount + risky_night + many_sessions = 1 AS is_sole FROM screened WHERE {rule} = 1)"""
    for rule in ("extreme_amount", "risky_night", "many_sessions")
)

DETECTOR_OVERLAP = f"""
WITH {SCREENED}, combinations AS (
    SELECT (i // 4)::INT AS pred_zscore, (i // 2 % 2)::INT AS pred_iqr, (i % 2)::INT AS pred_rules FROM range(8) AS t(i)
)
SELECT pred_zscore, pred_iqr, pred_rules, count(txn_id) AS n_rows,
       count(*) FILTER (is_anomaly = 1) AS n_anomalies, count(*) FILTER (is_anomaly = 0) AS n_normals
FROM combinations LEFT JOIN screened USING (pred_zscore, pred_iqr, pred_rules) GROUP BY ALL
"""

DETECTOR_THRESHOLD_GRID = f"WITH {SCREENED}" + " UNION ALL ".join(
    f"""
    SELECT '{detector}' AS detector, {setting}::DOUBLE AS setting, count(*) FILTER (hit) AS n_flagged,
           count(*) FILTER (hit AND is_anomaly = 1) AS tp, count(*) FILTER (hit AND is_anomaly = 0) AS fp,
           count(*) FILTER (hit IS NOT TRUE AND is_anomaly = 1) AS fn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT is_anomaly, {setting} AS s, {predicate} AS hit FROM screened)"""
    for setting in (1, 1.5, 2, 2.5, 3, 3.5, 4)
    for detector, predicate in (
        ("zscore", "abs(amount_zscore) > s"),
        ("iqr", "log_amount < q1 - s * (q3 - q1) OR log_amount > q3 + s * (q3 - q1)"),
    )
)

_BEST_SETTING = """(
    SELECT setting FROM grid WHERE detector = '{}' AND tp + fn > 0 ORDER BY f1 DESC, setting DESC LIMIT 1
)"""

TUNED_SCREENING_RUN = f"""
WITH grid AS ({DETECTOR_THRESHOLD_GRID}), {SCREENED_FEED}, tuned AS (
    SELECT txn_id, ts::DATE AS alert_date, coalesce({_BEST_SETTING.format("zscore")}, 2.5) AS z_threshold,
           coalesce({_BEST_SETTING.format("iqr")}, 2) AS iqr_multiplier, amount_zscore, log_amount, q1, q3, pred_rules
    FROM screened
)
SELECT txn_id, alert_date, z_threshold, iqr_multiplier, amount_zscore,
       if(abs(amount_zscore) > z_threshold, 1, 0) AS pred_zscore,
       if(log_amount NOT BETWEEN q1 - iqr_multiplier * (q3 - q1) AND q3 + iqr_multiplier * (q3 - q1), 1, 0) AS pred_iqr,
       pred_rules
FROM tuned WHERE pred_zscore + pred_iqr + pred_rules > 0
"""
