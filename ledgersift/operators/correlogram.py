"""Autocorrelations and partial autocorrelations of hourly series, in built-in expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from ledgersift.functions.numeric import normal_critical_value
from ledgersift.functions.tabular import optimizer_barrier
from ledgersift.operators.series import pack_series

MAX_LAG = 48


def acf(
    series: DataFrame,
    keys: Sequence[str] = (),
    max_lag: int = MAX_LAG,
    alpha: float = 0.05,
) -> DataFrame:
    """Rows ``(keys..., lag_hours, acf, band)`` of the ``correlogram``."""
    return correlogram(series, keys, max_lag, alpha).select(
        *keys, "lag_hours", "acf", col("acf_band").alias("band")
    )


def pacf(
    series: DataFrame,
    keys: Sequence[str] = (),
    max_lag: int = MAX_LAG,
    alpha: float = 0.05,
) -> DataFrame:
    """Rows ``(keys..., lag_hours, pacf, band)`` of the ``correlogram``, up to half the series' length."""
    estimable = correlogram(series, keys, max_lag, alpha).where(
        2 * col("lag_hours") <= col("n_hours")
    )
    return estimable.select(*keys, "lag_hours", "pacf", col("pacf_band").alias("band"))


def correlogram(
    series: DataFrame,
    keys: Sequence[str] = (),
    max_lag: int = MAX_LAG,
    alpha: float = 0.05,
) -> DataFrame:
    """Rows ``(keys..., n_hours, lag_hours, acf, acf_band, pacf, pacf_band)`` for the lags that fit in each series.

    The bands are half-widths around zero, Bartlett's for ``acf``. ``pacf`` solves the Yule-Walker equations and is
    null beyond half the series' length. All four figures are null for a constant series.
    """
    n = col("n_hours")
    lag = col("lag_hours")
    correlations = col("_correlations")
    partials = _durbin_levinson(
        correlations, least(lit(max_lag), floor(n / 2)).cast("int")
    )
    shorter_lags = F.slice(correlations, 2, greatest(lag - 1, lit(0)))
    return (
        _autocorrelations(series, keys, max_lag)
        .withColumn("_partials", partials)
        .select("*", posexplode(correlations).alias("lag_hours", "acf"))
        .withColumn(
            "acf_band",
            _band(col("acf"), (1 + 2 * _dot(shorter_lags, shorter_lags)) / n, alpha),
        )
        .withColumn("pacf", get("_partials", lag))
        .withColumn("pacf_band", _band(col("pacf"), 1 / n, alpha))
        .drop("_correlations", "_partials")
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b),
        lit(0.0),
        lambda total, term: total + term,
    )


def _autocorrelations(
    series: DataFrame, keys: Sequence[str], max_lag: int
) -> DataFrame:
    """One row per series with its ``n_hours`` and the array ``_correlations`` from lag 0.

    Each hour looks its predecessors up in the packed series, which compiles to a tight loop; a window would run one
    interpreted frame per lag.
    """
    n, sums = col("n_hours"), col("_sums")
    lagged_sums = (
        f"sum((_volume - _mean) * (get(volumes, _hour - {lag}) - _mean))"
        for lag in range(max_lag + 1)
    )
    correlations = transform(
        F.slice(sums, 1, n), lambda total: try_divide(total, sums[0])
    )
    return (
        pack_series(series, keys)
        .withColumn("n_hours", size("volumes"))
        .withColumn(
            "_mean",
            aggregate("volumes", lit(0.0), lambda total, volume: total + volume) / n,
        )
        .select("*", posexplode("volumes").alias("_hour", "_volume"))
        .groupBy(*keys, n)
        .agg(expr(f"array({', '.join(lagged_sums)}) AS _sums"))
        .select(*keys, n, optimizer_barrier(correlations).alias("_correlations"))
    )


def _durbin_levinson(correlations: Column, last_lag: Column) -> Column:
    """Partial autocorrelations from lag 0, each order's autoregression being derived from the one before it."""

    def add_order(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        predicted = _dot(reverse(weights), F.slice(correlations, 2, size(weights)))

        def extended(partial: Column) -> Column:
            adjusted = zip_with(
                weights,
                reverse(weights),
                lambda weight, mirror: weight - partial * mirror,
            )
            return struct(
                concat(adjusted, array(partial)).alias("weights"),
                (state["variance"] * (1 - partial * partial)).alias("variance"),
                concat(state["partials"], array(partial)).alias("partials"),
            )

        # Passing the new coefficient through a one-element array evaluates it once instead of at each use.
        return transform(
            array(try_divide(correlation - predicted, state["variance"])), extended
        )[0]

    start = struct(
        F.slice(correlations, 1, 0).alias("weights"),
        correlations[0].alias("variance"),
        F.slice(correlations, 1, 1).alias("partials"),
    )
    return aggregate(F.slice(correlations, 2, last_lag), start, add_order)["partials"]


def _band(value: Column, variance: Column, alpha: float) -> Column:
    half_width = when(col("lag_hours") == 0, 0.0).otherwise(
        normal_critical_value(alpha) * sqrt(variance)
    )
    return when(value.isNotNull(), half_width)
