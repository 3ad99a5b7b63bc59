"""Statistical anomaly detectors. Each returns a 0/1 flag; a condition on a null value never sets the flag."""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from ledgersift.functions.features import is_night
from ledgersift.functions.numeric import as_column, as_flag, is_outside


@dataclass(frozen=True)
class DetectorSettings:
    """Thresholds a transaction must exceed for each detector to flag it. All comparisons are strict."""

    zscore_threshold: float = 2.5
    iqr_multiplier: float = 2.0
    extreme_zscore: float = 3.0
    max_sessions: int = 10


DEFAULT_DETECTORS = DetectorSettings()

# Maps each detector to its flag column.
DETECTOR_FLAGS = {"zscore": "pred_zscore", "iqr": "pred_iqr", "rules": "pred_rules"}


def iqr_bounds(
    q1: Column | str, q3: Column | str, multiplier: float
) -> tuple[Column, Column]:
    """Return the bounds ``multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
    q1, q3 = as_column(q1), as_column(q3)
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def zscore_detector(
    zscore: Column | str, threshold: float = DEFAULT_DETECTORS.zscore_threshold
) -> Column:
    """Flag values more than ``threshold`` standard deviations from the mean, in either direction."""
    return as_flag(F.abs(zscore) > threshold)


def iqr_detector(
    value: Column | str,
    q1: Column | str,
    q3: Column | str,
    multiplier: float = DEFAULT_DETECTORS.iqr_multiplier,
) -> Column:
    """Flag values outside the IQR bounds, which are robust to outliers."""
    return as_flag(is_outside(value, *iqr_bounds(q1, q3, multiplier)))


def rule_conditions(
    zscore: Column | str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> dict[str, Column]:
    """Return the multi-rule detector's conditions, keyed by rule name."""
    return {
        "extreme_amount": F.abs(zscore) > settings.extreme_zscore,
        "risky_night": (col("country_risk") == 1) & (is_night() == 1),
        "many_sessions": col("sessions_today") > settings.max_sessions,
    }


def multirule_detector(
    zscore: Column | str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> Column:
    """Flag transactions that match any rule."""
    return as_flag(
        functools.reduce(operator.or_, rule_conditions(zscore, settings).values())
    )


def is_alert() -> Column:
    """True for a screened transaction that at least one detector flagged."""
    return greatest(*DETECTOR_FLAGS.values()) == 1


def apply_threshold(score: Column | str, threshold: Column | float) -> Column:
    """Flag scores at or above the threshold."""
    return as_flag(as_column(score) >= threshold)
