"""Statistical screening: fit a baseline of transaction amounts, then flag the transactions that deviate from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, when

from ledgersift.functions.clock import calendar_date
from ledgersift.functions.detectors import (
    DEFAULT_DETECTORS,
    DetectorSettings,
    iqr_bounds,
    iqr_detector,
    multirule_detector,
    zscore_detector,
)
from ledgersift.functions.features import derived_features, log_amount, zscore
from ledgersift.functions.numeric import number
from ledgersift.operators.joins import skew_safe_join, with_global_stats
from ledgersift.operators.moments import merge_partial_moments, moments, partial_moments
from ledgersift.operators.quantiles import summarize
from ledgersift.workspace import materialize, create_small_dataframe

_STATISTICS = ("mu", "sigma", "q1", "q3")


@dataclass(frozen=True)
class Baseline:
    """The mean, sample standard deviation and exact quartiles of log amount. All are None if fitted on no data."""

    n_values: int = 0
    mu: float | None = None
    sigma: float | None = None
    q1: float | None = None
    q3: float | None = None

    @classmethod
    def fit(cls, transactions: DataFrame) -> Baseline:
        """Fit a baseline on all valid amounts, labelled or not."""
        return cls.from_frame(_log_amount_summary(transactions))

    @classmethod
    def from_frame(cls, df: DataFrame) -> Baseline:
        """Load a baseline from a single-row DataFrame."""
        rows = df.select(*(field.name for field in fields(cls))).take(1)
        return cls(*rows[0]) if rows else cls()

    def to_frame(
        self, spark: SparkSession, settings: DetectorSettings = DEFAULT_DETECTORS
    ) -> DataFrame:
        """Return the baseline and its IQR fences as a single-row DataFrame."""
        schema = "n_values bigint, mu double, sigma double, q1 double, q3 double"
        return with_fences(
            create_small_dataframe(spark, [astuple(self)], schema),
            settings.iqr_multiplier,
        )

    def screen(
        self, transactions: DataFrame, settings: DetectorSettings = DEFAULT_DETECTORS
    ) -> DataFrame:
        """Add the derived features, ``amount_zscore`` and the three flags. Stateless, so it also supports streaming."""
        constants = {name: number(getattr(self, name)) for name in _STATISTICS}
        return _with_flags(transactions.withColumns(constants), settings)


def with_fences(quartiles: DataFrame, multiplier: float) -> DataFrame:
    """Add ``iqr``, ``lower_fence`` and ``upper_fence`` to a DataFrame with ``q1`` and ``q3``."""
    lower, upper = iqr_bounds("q1", "q3", multiplier)
    return quartiles.withColumns(
        {"iqr": col("q3") - col("q1"), "lower_fence": lower, "upper_fence": upper}
    )


def with_amount_zscore(transactions: DataFrame) -> DataFrame:
    """Add the global ``mu`` and ``sigma`` of log amount and each row's ``amount_zscore``. Costs one extra scan."""
    stats = transactions.agg(*moments(log_amount())).drop("n_values")
    return with_global_stats(transactions, stats).withColumn(
        "amount_zscore", zscore(log_amount(), "mu", "sigma")
    )


def screen_within_groups(
    transactions: DataFrame,
    keys: Sequence[str],
    settings: DetectorSettings = DEFAULT_DETECTORS,
) -> DataFrame:
    """Screen each transaction against its group's baseline. Null keys form their own group."""
    baselines = _log_amount_summary(transactions, keys).select(*keys, *_STATISTICS)
    return _with_flags(skew_safe_join(transactions, baselines, keys), settings)


def screen_point_in_time(
    transactions: DataFrame, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Screen each transaction against a baseline fitted on the ``n_baseline`` amounts from all earlier dates.

    Each day is aggregated once, and the running baseline merges those partial aggregates, one row per calendar day.
    """
    dated_df = transactions.withColumns(
        {"_date": calendar_date("ts"), "log_amount": log_amount()}
    )
    daily_moments = (
        dated_df.unpivot("_date", "log_amount", "_feature", "_value")
        .groupBy("_feature", "_date")
        .agg(*partial_moments())
    )
    window = Window.partitionBy("_feature").orderBy("_date")
    first_mean = first("_mean", ignorenulls=True).over(window)
    running_stats = merge_partial_moments(
        daily_moments, first_mean, window.rowsBetween(Window.unboundedPreceding, -1)
    )
    baselines = running_stats.select(
        "_date", col("n_values").alias("n_baseline"), "mu", "sigma"
    )
    return (
        skew_safe_join(dated_df, baselines, ["_date"])
        .withColumn("amount_zscore", zscore("log_amount", "mu", "sigma"))
        .withColumn(
            "pred_zscore", zscore_detector("amount_zscore", settings.zscore_threshold)
        )
        .withColumn("pred_rules", multirule_detector("amount_zscore", settings))
        .drop("_date", "mu", "sigma")
    )


def sigma_clip(df: DataFrame, value_col: Column, n_sigma: float = 3.0) -> DataFrame:
    """Iteratively drop values over ``n_sigma`` standard deviations from the mean and refit, until no outliers remain.

    Returns one row ``(round_no, n_values, mu, sigma, n_removed)`` per iteration. Clipping only affects the tails, so
    the central range of the distribution is collapsed into one partial aggregate and only tail values are kept
    individually. The input is rescanned only if the clipping bounds move inside that range.
    """
    values = df.select(value_col.alias("_value")).dropna()
    stats = values.agg(
        *moments("_value"),
        F.min("_value").alias("lowest"),
        F.max("_value").alias("highest"),
    ).first()
    history, partials, central_range = [], None, ()

    def all_within_bounds(*points: float) -> bool:
        return all(abs(point - stats.mu) <= n_sigma * stats.sigma for point in points)

    def is_inlier(value: Column) -> Column:
        return value.between(stats.lowest, stats.highest) & (
            F.abs(value - stats.mu) <= n_sigma * stats.sigma
        )

    while stats.sigma and not all_within_bounds(stats.lowest, stats.highest):
        if partials is None or not all_within_bounds(*central_range):
            half_width = 2 / 3 * n_sigma * stats.sigma
            central_range = (stats.mu - half_width, stats.mu + half_width)
            tail_value = when(~col("_value").between(*central_range), col("_value"))
            partials = materialize(
                values.where(is_inlier(col("_value")))
                .groupBy(tail_value)
                .agg(*partial_moments())
            )
        new_stats = merge_partial_moments(
            partials.where(is_inlier(col("_low"))), lit(stats.mu)
        ).first()
        history.append(
            (stats.n_values, stats.mu, stats.sigma, stats.n_values - new_stats.n_values)
        )
        stats = new_stats
    history.append((stats.n_values, stats.mu, stats.sigma, 0))

    schema = "round_no int, n_values bigint, mu double, sigma double, n_removed bigint"
    return create_small_dataframe(
        df.sparkSession,
        [(round_no, *row) for round_no, row in enumerate(history, 1)],
        schema,
    )


def _log_amount_summary(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    amounts = transactions.withColumn("log_amount", log_amount())
    return summarize(amounts, ["log_amount"], keys, {"q1": 0.25, "q3": 0.75})


def _with_flags(transactions: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Add the derived features and detector flags using each row's baseline statistics, then drop those statistics."""
    flags = {
        "pred_zscore": zscore_detector("amount_zscore", settings.zscore_threshold),
        "pred_iqr": iqr_detector("log_amount", "q1", "q3", settings.iqr_multiplier),
        "pred_rules": multirule_detector("amount_zscore", settings),
    }
    return (
        transactions.withColumns(derived_features())
        .withColumn("amount_zscore", zscore("log_amount", "mu", "sigma"))
        .withColumns(flags)
        .drop(*_STATISTICS)
    )
