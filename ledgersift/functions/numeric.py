"""Numeric helpers that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def number(value: float | None) -> Column:
    """Return a literal typed as double, even when the value is None."""
    return lit(value).cast("double")


def is_finite(value: Column | str) -> Column:
    """True unless the value is NaN or infinite. Spark sorts NaN above infinity, so the upper bound also excludes it."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_outside(value: Column | str, lower: Column | str, upper: Column | str) -> Column:
    """True if the value is strictly below ``lower`` or strictly above ``upper``."""
    return (as_column(value) < as_column(lower)) | (as_column(value) > as_column(upper))


def min_max_scale(value: Column | str, lower: Column, upper: Column) -> Column:
    """Rescale the value from ``[lower, upper]`` to ``[0, 1]``; return 0 if the bounds are equal."""
    value = as_column(value)
    return when(upper > lower, (value - lower) / (upper - lower)).when(
        value.isNotNull(), 0.0
    )


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimals, so mathematically equal sums compare equal despite floating-point error."""
    return rint(as_column(value) * 1e9) / 1e9


def normal_critical_value(alpha: float) -> float:
    """Return the two-sided standard normal critical value at significance level ``alpha``, rounded to six decimals."""
    return round(NormalDist().inv_cdf(1 - alpha / 2), 6)
