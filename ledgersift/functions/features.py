"""Row-level transaction features and label predicates."""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p, try_divide, when

from ledgersift.functions.numeric import as_column, as_flag

LABEL = "is_anomaly"

# Model input columns, in feature vector order.
FEATURES = (
    "log_amount",
    "hour",
    "num_items",
    "country_risk",
    "sessions_today",
    "is_weekend",
    "is_night",
)

# Days of the week start at Monday = 0; both night-hour bounds are inclusive.
FIRST_WEEKEND_DAY = 5
FIRST_NIGHT_HOUR = 22
LAST_NIGHT_HOUR = 6


def has_log_amount(amount: Column | str = "amount") -> Column:
    """True if ln(1 + amount) is a finite number."""
    return (as_column(amount) > -1) & (as_column(amount) < math.inf)


def log_amount(amount: Column | str = "amount") -> Column:
    """Return ln(1 + amount), or null if it is not finite. This makes right-skewed amounts roughly normal."""
    return when(has_log_amount(amount), log1p(amount))


def is_weekend(day_of_week: Column | str = "day_of_week") -> Column:
    """Return 1 on Saturday and Sunday, else 0."""
    return as_flag(as_column(day_of_week) >= FIRST_WEEKEND_DAY)


def is_night(hour: Column | str = "hour") -> Column:
    """Return 1 from 22:00 to 06:59 local time, else 0."""
    return as_flag(
        (as_column(hour) >= FIRST_NIGHT_HOUR) | (as_column(hour) <= LAST_NIGHT_HOUR)
    )


def derived_features() -> dict[str, Column]:
    """Return the three derived features keyed by column name, for use with ``withColumns``."""
    return {
        "log_amount": log_amount(),
        "is_weekend": is_weekend(),
        "is_night": is_night(),
    }


def zscore(value: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """Return the z-score, or null if the standard deviation is zero or null."""
    return try_divide(as_column(value) - as_column(mean), as_column(stddev))


def is_complete() -> Column:
    """True if every feature can be computed without imputation; never null."""
    input_cols = (
        "amount",
        "hour",
        "num_items",
        "day_of_week",
        "country_risk",
        "sessions_today",
    )
    return (
        functools.reduce(operator.and_, (col(name).isNotNull() for name in input_cols))
        & has_log_amount()
    )


def is_labelled(label_col: str = LABEL) -> Column:
    """True if the label is either normal (0) or anomalous (1); never null."""
    return col(label_col).isNotNull() & col(label_col).isin(0, 1)


def is_anomalous(label_col: str = LABEL) -> Column:
    """True if the transaction is labelled anomalous."""
    return col(label_col) == 1


def is_normal(label_col: str = LABEL) -> Column:
    """True if the transaction is labelled normal."""
    return col(label_col) == 0
