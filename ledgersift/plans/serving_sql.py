"""DuckDB reference query for the drift report, run against views named after the input tables."""

from ledgersift.functions.features import FEATURES
from ledgersift.plans.preparation_sql import TRAINING_AND_NEW

FEATURE_DRIFT_REPORT = f"""
WITH {TRAINING_AND_NEW}, long AS (
    SELECT source = 'new' AS is_new, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS v
    FROM sides
), shares AS (
    SELECT *, count(*) FILTER (is_new) OVER up_to / nullif(count(*) FILTER (is_new) OVER whole, 0)
            - count(*) FILTER (NOT is_new) OVER up_to / nullif(count(*) FILTER (NOT is_new) OVER whole, 0) AS gap,
           v < min(v) FILTER (NOT is_new) OVER whole OR v > max(v) FILTER (NOT is_new) OVER whole AS is_outside
    FROM long WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, count(v) FILTER (NOT is_new) AS n_train, count(v) FILTER (is_new) AS n_new,
       avg(v) FILTER (NOT is_new) AS train_mean, avg(v) FILTER (is_new) AS new_mean, max(abs(gap)) AS ks_distance,
       if(n_train > 0 AND n_new > 0, count(v) FILTER (is_outside), NULL) AS n_outside
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN shares USING (feature) GROUP BY feature
"""
