"""DuckDB reference queries for the preparation jobs, run against views named after the input tables."""

from ledgersift.functions.features import FEATURES
from ledgersift.plans.ingestion_sql import FEED
from ledgersift.plans.screening_sql import DERIVED_FEATURES, LEDGER_WITH_FEATURES

_FEATURES = ", ".join(FEATURES)
_IS_COMPLETE = "log_amount + hour + num_items + day_of_week + country_risk + sessions_today IS NOT NULL"
_USABLE = f"{LEDGER_WITH_FEATURES}, usable AS (SELECT * FROM featured WHERE is_anomaly IN (0, 1) AND {_IS_COMPLETE})"

_STANDARDISED = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM usable))
        / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM usable) AS {name}"""
    for name in FEATURES
)

SELECT_FEATURES = f"WITH {_USABLE} SELECT txn_id, {_FEATURES}, is_anomaly FROM usable"

CLASS_WEIGHTS = """
SELECT is_anomaly, n_rows, n_rows / sum(n_rows) OVER () AS share, sum(n_rows) OVER () / (2 * n_rows) AS balanced_weight,
       sum(n_rows * (1 - is_anomaly)) OVER () / n_rows AS boosting_weight
FROM (SELECT is_anomaly, count(*) AS n_rows FROM txn_history WHERE is_anomaly IN (0, 1) GROUP BY 1)
"""

TRAINING_AND_NEW = f"""{_USABLE}, {FEED}, sides AS (
    SELECT 'train' AS source, txn_id, {_FEATURES} FROM usable
    UNION ALL SELECT 'new', txn_id, {_FEATURES} FROM (SELECT *, {DERIVED_FEATURES} FROM feed) WHERE {_IS_COMPLETE}
)"""

STANDARD_SCALE = (
    f"WITH {TRAINING_AND_NEW} SELECT source, txn_id, {_STANDARDISED} FROM sides"
)
