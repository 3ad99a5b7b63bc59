"""DuckDB reference queries for the expected output of each streaming job once all input has been processed."""

from ledgersift.plans.ingestion_sql import FEED, VERDICTS
from ledgersift.plans.screening_sql import (
    DERIVED_FEATURES,
    UNPIVOT_DETECTORS,
    LEDGER_WITH_FEATURES,
    SCREENED_FEED,
)

STREAM_SCREENING = f"""
WITH {SCREENED_FEED}
SELECT txn_id, ts, merchant_id, amount_zscore, pred_zscore, pred_iqr, pred_rules
FROM screened WHERE pred_zscore + pred_iqr + pred_rules > 0
"""

STREAM_HOURLY_VOLUME = f"""
WITH {FEED}
SELECT merchant_id, date_trunc('hour', ts) AS hour_bucket, count(amount) AS total_transactions,
       coalesce(sum(amount), 0) AS total_amount
FROM feed GROUP BY ALL
"""

STREAM_RUNNING_BASELINE = f"""
WITH {LEDGER_WITH_FEATURES}, {FEED}, live AS (
    SELECT merchant_id, count(*) AS n_values, avg(log_amount) AS mu, stddev_samp(log_amount) AS sigma
    FROM (SELECT merchant_id, {DERIVED_FEATURES} FROM feed) WHERE log_amount IS NOT NULL GROUP BY 1
), settled AS (SELECT merchant_id, avg(log_amount) AS mu, stddev_samp(log_amount) AS sigma FROM featured GROUP BY 1)
SELECT live.*, (live.mu - settled.mu) / nullif(settled.sigma, 0) AS drift
FROM live LEFT JOIN settled ON live.merchant_id IS NOT DISTINCT FROM settled.merchant_id
"""

STREAM_DETECTOR_QUALITY = f"""
WITH {SCREENED_FEED}, {VERDICTS}, flags AS (SELECT verdict, {UNPIVOT_DETECTORS} FROM screened JOIN verdicts USING (txn_id))
SELECT detector, count(*) FILTER (flag = 1 AND verdict = 1) AS tp, count(*) FILTER (flag = 1 AND verdict = 0) AS fp,
       count(*) FILTER (flag = 0 AND verdict = 1) AS fn, count(*) FILTER (flag = 0 AND verdict = 0) AS tn
FROM (VALUES ('zscore'), ('iqr'), ('rules')) AS names(detector) LEFT JOIN flags USING (detector) GROUP BY 1
"""
