"""DuckDB reference queries for the ingestion jobs, run against views named after the input tables."""

LEDGER = "ledger AS (SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM txn_history)"
FEED = "feed AS (SELECT DISTINCT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM txn_feed)"

VERDICTS = """verdicts AS (
    SELECT txn_id, review_id, is_anomaly AS verdict FROM txn_reviews WHERE is_anomaly IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

_TRANSACTION_COLUMNS = "txn_id, ts, merchant_id, amount, hour, num_items, day_of_week, country_risk, sessions_today"

_VALIDATED_LINES = r"""split AS (
    SELECT *, [nullif(nullif(regexp_replace(part, '^ +| +$', '', 'g'), ''), 'NaN')
               FOR part IN string_split(line, ',')] AS f
    FROM export_lines
), checked AS (
    SELECT *, CASE
        WHEN line IS NULL OR regexp_full_match(line, ' *') THEN 'blank'
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '\d{1,18}') THEN 'txn_id'
        WHEN strftime(try_cast(f[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM coalesce(f[2], '')
            OR NOT regexp_matches(f[2], '^\d{4}-') OR f[2] LIKE '0000%' THEN 'ts'
        WHEN NOT regexp_full_match(f[3], '\d{1,18}') THEN 'merchant_id'
        WHEN NOT regexp_full_match(f[4], '-?\d+(\.\d+)?') THEN 'amount'
        WHEN NOT regexp_full_match(f[5], '\d{1,9}') THEN 'num_items'
        WHEN f[6] NOT IN ('0', '1') THEN 'country_risk'
        WHEN NOT regexp_full_match(f[7], '\d{1,9}') THEN 'sessions_today'
        WHEN f[8] NOT IN ('0', '1') THEN 'is_anomaly'
    END AS reason
    FROM split
)"""

LOAD_TRANSACTIONS = f"""
WITH {_VALIDATED_LINES}, valid AS MATERIALIZED (SELECT line_id, f FROM checked WHERE reason IS NULL)
SELECT f[1]::BIGINT AS txn_id, f[2]::TIMESTAMP AS ts, f[3]::BIGINT AS merchant_id, f[4]::DOUBLE AS amount,
       hour(f[2]::TIMESTAMP)::INT AS hour, f[5]::INT AS num_items, (isodow(f[2]::TIMESTAMP) - 1)::INT AS day_of_week,
       f[6]::INT AS country_risk, f[7]::INT AS sessions_today, f[8]::INT AS is_anomaly
FROM valid QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY line_id DESC) = 1
"""

EXPORT_QUARANTINE = f"""
WITH {_VALIDATED_LINES} SELECT line_id, file_name, line, reason FROM checked WHERE reason IS NOT NULL
"""

MAP_EVENTS_TO_TRANSACTIONS = """
SELECT event_id AS txn_id, ts, event_type AS segment, if(isfinite(value), value, NULL) AS amount,
       hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week,
       if(user_id IS NULL OR ts IS NULL, NULL, count(*) OVER (PARTITION BY user_id, ts::DATE))::INT AS sessions_today
FROM events
"""

INPUT_VALIDATION_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(*) FILTER (NOT ({rule})) AS n_invalid, count(*) FILTER ({rule}) AS n_valid
    FROM {table}"""
    for table in ("txn_history", "txn_feed")
    for column, rule in (
        ("amount", "isfinite(amount) AND amount > 0"),
        ("hour", "hour BETWEEN 0 AND 23"),
        ("num_items", "num_items >= 1"),
        ("day_of_week", "day_of_week BETWEEN 0 AND 6"),
        ("country_risk", "country_risk IN (0, 1)"),
        ("sessions_today", "sessions_today >= 1"),
        ("is_anomaly", "is_anomaly IN (0, 1)"),
    )
    if (table, column) != ("txn_feed", "is_anomaly")
)

_MERGED = f"""{LEDGER}, {FEED}, merged AS (
    SELECT {_TRANSACTION_COLUMNS}, is_anomaly, memo, 'history' AS origin FROM ledger ANTI JOIN feed USING (txn_id)
    UNION ALL BY NAME
    SELECT feed.* EXCLUDE (sent_at), ledger.is_anomaly, if(ledger.txn_id IS NULL, 'feed', 'both') AS origin
    FROM feed LEFT JOIN ledger ON feed.txn_id = ledger.txn_id
)"""

MERGE_FEED_INTO_HISTORY = f"WITH {_MERGED} SELECT * FROM merged"

REFRESH_HOURLY_ROLLUP = f"""
WITH {_MERGED}
SELECT merchant_id, date_trunc('hour', ts) AS hour_bucket, count(amount) AS total_transactions,
       coalesce(sum(amount), 0) AS total_amount, count(*) FILTER (is_anomaly = 1) AS anomaly_count
FROM merged GROUP BY ALL
"""

APPLY_REVIEW_LABELS = f"""
WITH {VERDICTS}, known AS (SELECT txn_id FROM txn_history UNION SELECT txn_id FROM txn_feed)
SELECT txn_id, old.is_anomaly AS old_label, coalesce(verdict, old.is_anomaly) AS is_anomaly, review_id,
       CASE WHEN verdict IS NULL THEN 'unreviewed' WHEN old.is_anomaly IS NULL THEN 'labelled'
            WHEN old.is_anomaly = verdict THEN 'confirmed' ELSE 'flipped' END AS outcome
FROM known LEFT JOIN txn_history AS old USING (txn_id) LEFT JOIN verdicts USING (txn_id)
"""

TIME_ORDERED_LEDGER = "SELECT txn_id, ts, row_number() OVER (ORDER BY ts, txn_id) - 1 AS row_index FROM txn_history"

TIME_ORDERED_HEAD = (
    f"WITH {LEDGER} SELECT * EXCLUDE (memo) FROM ledger ORDER BY ts, txn_id LIMIT 5"
)

FILTER_BY_CLASS = f"WITH {LEDGER} SELECT * FROM ledger WHERE is_anomaly = 1"

UNION_LABELLED = f"""
SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM (
    SELECT {_TRANSACTION_COLUMNS}, 0 AS is_anomaly FROM txn_feed
    UNION ALL SELECT {_TRANSACTION_COLUMNS}, is_anomaly FROM txn_history WHERE is_anomaly = 1
)
"""
