"""DuckDB reference queries for the volume jobs that need no model, run against views named after the input tables."""

from ledgersift.plans.ingestion_sql import LEDGER
from ledgersift.plans.screening_sql import SCREENED

_HOUR_SPINE = "unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour_bucket"

_MEASURES = """count(amount) AS total_transactions, coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (is_anomaly = 1) AS anomaly_count"""

_MERCHANT_HOURS = f"""calendar AS (SELECT merchant_id, {_HOUR_SPINE} FROM ledger GROUP BY 1), hours AS (
    SELECT calendar.merchant_id, hour_bucket, {_MEASURES}, (count(txn_id) = 0)::INT AS is_filled
    FROM calendar LEFT JOIN ledger
        ON calendar.merchant_id IS NOT DISTINCT FROM ledger.merchant_id AND hour_bucket = date_trunc('hour', ts)
    GROUP BY 1, 2
)"""

GATEWAY_SERIES = f"""readings AS (SELECT DISTINCT gateway_id, hour_bucket AS ts, txn_count FROM gateway_counts),
calendar AS (SELECT gateway_id, {_HOUR_SPINE} FROM readings GROUP BY 1), series AS (
    SELECT calendar.gateway_id, hour_bucket, coalesce(sum(txn_count), 0)::BIGINT AS volume,
           row_number() OVER (PARTITION BY calendar.gateway_id ORDER BY hour_bucket)::INT AS hour_no,
           count(*) OVER (PARTITION BY calendar.gateway_id) AS n
    FROM calendar LEFT JOIN readings
        ON calendar.gateway_id = readings.gateway_id AND hour_bucket = date_trunc('hour', ts)
    GROUP BY 1, 2
)"""

_DIFFERENCES = f"""{GATEWAY_SERIES}, changes AS (
    SELECT *, volume - lag(volume) OVER (PARTITION BY gateway_id ORDER BY hour_no) AS diff FROM series
)"""

HOURLY_ROLLUP = f"""
WITH {LEDGER}, calendar AS (SELECT {_HOUR_SPINE} FROM ledger)
SELECT hour_bucket, {_MEASURES} FROM calendar LEFT JOIN ledger ON hour_bucket = date_trunc('hour', ts) GROUP BY 1
"""

FILL_HOURLY_GAPS = f"WITH {LEDGER}, {_MERCHANT_HOURS} SELECT * FROM hours"

SERIES_SUMMARY = f"""
WITH {LEDGER}, {_MERCHANT_HOURS}
SELECT merchant_id, min(hour_bucket) AS first_hour, max(hour_bucket) AS last_hour, count(*) AS n_hours,
       avg(total_transactions) AS mean_volume
FROM hours GROUP BY 1
"""

VOLUME_HISTOGRAM = f"""
WITH {LEDGER}, {_MERCHANT_HOURS}, ranges AS (
    SELECT merchant_id, list(total_transactions::DOUBLE) AS volumes,
           if(list_min(volumes) = list_max(volumes), 0.5, 0) AS margin,
           list_min(volumes) - margin AS lo, list_max(volumes) + margin AS hi
    FROM hours GROUP BY 1
)
SELECT merchant_id, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
       len([v FOR v IN volumes IF least(floor(30 * (v - lo) / (hi - lo)), 29) = bin_no]) AS n_hours
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges)
"""

SPIKE_HOUR_TRANSACTIONS = f"""
WITH {SCREENED}, {_MERCHANT_HOURS}, marked AS (
    SELECT merchant_id AS merchant, hour_bucket, total_transactions AS actual,
           if(row_number() OVER (PARTITION BY merchant_id ORDER BY hour_bucket DESC) > 48, actual, NULL) AS training
    FROM hours
), spikes AS (
    SELECT *, avg(training) OVER whole + 1.959964 * stddev_pop(training) OVER whole AS upper_bound
    FROM marked WINDOW whole AS (PARTITION BY merchant)
    QUALIFY count(*) OVER whole >= 100 AND training IS NULL AND actual > upper_bound
)
SELECT txn_id, merchant_id, hour_bucket, actual, upper_bound, pred_rules
FROM screened JOIN spikes ON merchant_id IS NOT DISTINCT FROM merchant AND hour_bucket = date_trunc('hour', ts)
"""

HOLDOUT_SPLIT = f"""
WITH {GATEWAY_SERIES}
SELECT gateway_id, hour_bucket, volume, hour_no, if(hour_no > n - 48, 'test', 'train') AS split,
       (hour_no <= 300)::INT AS in_head, (hour_no BETWEEN n - 147 AND n - 48)::INT AS in_context
FROM series
"""

DIFFERENCE_SERIES = f"""
WITH {_DIFFERENCES}
SELECT gateway_id, hour_bucket, volume, diff, lag(diff) OVER hours AS diff_lag1, lag(diff, 2) OVER hours AS diff_lag2
FROM changes WINDOW hours AS (PARTITION BY gateway_id ORDER BY hour_no)
"""

ACF = f"""
WITH {GATEWAY_SERIES}, centred AS (
    SELECT gateway_id, hour_no, n, volume - avg(volume) OVER (PARTITION BY gateway_id) AS y FROM series
), products AS (
    SELECT later.gateway_id, later.n, lag_hours, sum(later.y * earlier.y) AS total
    FROM (SELECT *, unnest(range(49))::INT AS lag_hours FROM centred) AS later
    JOIN centred AS earlier ON later.gateway_id = earlier.gateway_id AND later.hour_no - lag_hours = earlier.hour_no
    GROUP BY ALL
), correlations AS (
    SELECT *, total / nullif(first(total) OVER (PARTITION BY gateway_id ORDER BY lag_hours), 0) AS acf FROM products
)
SELECT gateway_id, lag_hours, acf,
       CASE WHEN acf IS NULL THEN NULL WHEN lag_hours = 0 THEN 0
            ELSE 1.959964 * sqrt((2 * sum(acf * acf) OVER shorter - 1) / n) END AS band
FROM correlations
WINDOW shorter AS (PARTITION BY gateway_id ORDER BY lag_hours ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

BASELINE_VOLUME_ANOMALIES = f"""
WITH {_DIFFERENCES}, trained AS (
    SELECT gateway_id, avg(volume) AS mean, stddev_pop(volume) AS deviation, arg_max(volume, hour_no) AS last_volume,
           avg(diff::DOUBLE * diff) AS stride
    FROM changes WHERE n >= 100 AND hour_no <= n - 48 GROUP BY 1
), forecasts AS (
    SELECT *, unnest(['mean', 'walk']) AS model, unnest([mean, last_volume]) AS forecast,
           unnest([deviation, sqrt(step * stride)]) AS s
    FROM (SELECT *, (hour_no - n + 48)::INT AS step FROM series) JOIN trained USING (gateway_id) WHERE step > 0
)
SELECT gateway_id, model, hour_bucket, step, volume AS actual, forecast,
       forecast - 1.959964 * s AS lower_bound, forecast + 1.959964 * s AS upper_bound,
       CASE WHEN actual > upper_bound THEN 'spike' WHEN actual < lower_bound THEN 'drop' ELSE 'none' END AS direction
FROM forecasts
"""
