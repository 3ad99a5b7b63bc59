"""DuckDB SQL equivalents of the profiling jobs, run against views named after the input tables."""

from ledgersift.plans.ingestion_sql import LEDGER
from ledgersift.plans.screening_sql import LEDGER_WITH_FEATURES

_SUMMARY = """
    count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max"""

_TUKEY_FENCES = (
    "q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence"
)

_OUTLIERS = f"""{LEDGER}, fences AS (SELECT {_SUMMARY}, {_TUKEY_FENCES} FROM (SELECT amount AS v FROM ledger)),
outliers AS (SELECT * FROM ledger JOIN fences ON amount < lower_fence OR amount > upper_fence)"""

DESCRIBE = f"WITH {LEDGER}" + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {_SUMMARY} FROM (SELECT {column}::DOUBLE AS v FROM ledger)"
    for column in (
        "amount",
        "hour",
        "num_items",
        "day_of_week",
        "country_risk",
        "sessions_today",
        "is_anomaly",
    )
)

STATS_BY_CLASS = f"WITH {LEDGER}" + " UNION ALL ".join(
    f"""
    SELECT {label} AS is_anomaly, '{column}' AS column_name, avg({column}) AS mean, median({column}::DOUBLE) AS median,
           stddev_samp({column}) AS std
    FROM ledger WHERE ledger.is_anomaly = {label}"""
    for label in (0, 1)
    for column in ("amount", "hour", "sessions_today")
)

FLAG_SUMMARY = """
SELECT 'label' AS flag_name, count(*) AS n_rows, count(*) FILTER (is_anomaly = 1) AS n_positive,
       avg(is_anomaly) AS positive_rate
FROM txn_history WHERE is_anomaly IN (0, 1)
"""

IQR_FENCES = f"""
WITH {_OUTLIERS} SELECT count AS n_values, q1, q3, iqr, lower_fence, upper_fence FROM fences WHERE count > 0
"""

IQR_OUTLIERS = f"WITH {_OUTLIERS} SELECT txn_id, amount, is_anomaly, lower_fence, upper_fence FROM outliers"

IQR_OUTLIER_PRECISION = f"""
WITH {_OUTLIERS}
SELECT count(*) AS n_outliers, count(*) FILTER (is_anomaly = 1) AS n_outlier_anomalies,
       100 * avg(is_anomaly) FILTER (is_anomaly IN (0, 1)) AS precision_pct
FROM outliers
"""

EDA_REPORT = f"""
SELECT 'all' AS section, column_name, unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']) AS stat,
       unnest([count, mean, std, min, q1, median, q3, max]) AS stat_value
FROM ({DESCRIBE})
UNION ALL
SELECT if(is_anomaly = 1, 'anomaly', 'normal'), column_name, unnest(['mean', 'median', 'std']),
       unnest([mean, median, std])
FROM ({STATS_BY_CLASS})
UNION ALL
SELECT 'iqr', 'amount', unnest(['iqr', 'lower_fence', 'upper_fence']), unnest([iqr, lower_fence, upper_fence])
FROM (WITH {_OUTLIERS} SELECT * FROM fences)
UNION ALL
SELECT 'iqr', 'amount', unnest(['outliers', 'outlier_anomalies', 'precision_pct']),
       unnest([n_outliers, n_outlier_anomalies, precision_pct])
FROM ({IQR_OUTLIER_PRECISION})
"""

_CORRELATION_COLUMNS = (
    "amount",
    "hour",
    "num_items",
    "country_risk",
    "sessions_today",
    "is_anomaly",
)

CORRELATION_MATRIX = f"WITH {LEDGER}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n_pairs,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM ledger WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _CORRELATION_COLUMNS
    for b in _CORRELATION_COLUMNS
)

CLASS_HISTOGRAM = f"""
WITH {LEDGER_WITH_FEATURES}, long AS (
    SELECT is_anomaly, unnest(['amount', 'log_amount', 'hour', 'sessions_today']) AS feature,
           unnest([amount, log_amount, hour, sessions_today]) AS v,
           unnest(if(is_anomaly = 0, [100, 60, 24, 20], [50, 40, 24, 20])) AS bins
    FROM featured WHERE is_anomaly IN (0, 1)
), ranges AS (
    SELECT feature, is_anomaly, bins, count(*) AS total, if(min(v) = max(v), 0.5, 0) AS margin,
           min(v) - margin AS lo, max(v) + margin AS hi, (hi - lo) / bins AS width
    FROM long WHERE v IS NOT NULL GROUP BY 1, 2, 3
), binned AS (
    SELECT feature, is_anomaly, v, least(floor(bins * (v - lo) / (hi - lo)), bins - 1)::INT AS bin_no
    FROM long JOIN ranges USING (feature, is_anomaly, bins)
)
SELECT feature, is_anomaly, bin_no, lo + bin_no * width AS bin_start, lo + (bin_no + 1) * width AS bin_end,
       count(v) AS n_rows, count(v) / any_value(width * total) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (feature, is_anomaly, bin_no)
GROUP BY ALL
"""

BOXPLOT_STATS = f"""
WITH {LEDGER_WITH_FEATURES}, points AS (
    SELECT is_anomaly, log_amount AS v FROM featured WHERE is_anomaly IN (0, 1) AND log_amount IS NOT NULL
), boxes AS (SELECT is_anomaly, {_SUMMARY}, {_TUKEY_FENCES} FROM points GROUP BY 1), whiskers AS (
    SELECT is_anomaly, q1, median, q3, least(q1, min(v) FILTER (v >= lower_fence)) AS whisker_low,
           greatest(q3, max(v) FILTER (v <= upper_fence)) AS whisker_high
    FROM points JOIN boxes USING (is_anomaly) GROUP BY 1, 2, 3, 4
)
SELECT is_anomaly, count(*) AS n_rows, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (v < whisker_low) AS n_below, count(*) FILTER (v > whisker_high) AS n_above
FROM points JOIN whiskers USING (is_anomaly) GROUP BY ALL
"""

BOXPLOT_OUTLIERS = f"""
WITH {LEDGER_WITH_FEATURES}, points AS (SELECT *, log_amount AS v FROM featured WHERE is_anomaly IN (0, 1)),
boxes AS (SELECT is_anomaly, {_SUMMARY}, {_TUKEY_FENCES} FROM points GROUP BY 1)
SELECT txn_id, is_anomaly, amount, log_amount, if(v < lower_fence, 'below', 'above') AS side
FROM points JOIN boxes USING (is_anomaly) WHERE v < lower_fence OR v > upper_fence
"""

MERCHANT_AMOUNT_PROFILE = f"""
WITH {LEDGER}, merchants AS (
    SELECT merchant_id, count(*) AS n_rows, {_SUMMARY}, {_TUKEY_FENCES} FROM (SELECT *, amount AS v FROM ledger) GROUP BY 1
)
SELECT merchants.merchant_id, n_rows, count AS n_amounts, mean AS mean_amount, std AS std_amount, min AS min_amount,
       q1, median, q3, max AS max_amount, count(txn_id) AS n_outliers,
       count(*) FILTER (is_anomaly = 1) AS n_outlier_anomalies,
       100 * avg(is_anomaly) FILTER (is_anomaly IN (0, 1)) AS precision_pct
FROM merchants LEFT JOIN ledger
    ON merchants.merchant_id IS NOT DISTINCT FROM ledger.merchant_id AND (amount < lower_fence OR amount > upper_fence)
GROUP BY ALL
"""
