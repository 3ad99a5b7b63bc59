"""Exploratory statistics of a labelled table: summaries, outlier fences, box plots, histograms and correlations."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    sequence,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from ledgersift.functions.clock import epoch_microsecond, from_epoch_microsecond
from ledgersift.functions.features import LABEL, is_anomalous, is_labelled
from ledgersift.functions.numeric import is_outside
from ledgersift.operators.histograms import histogram
from ledgersift.operators.joins import skew_safe_join, with_global_stats
from ledgersift.operators.quantiles import order_statistics, summarize
from ledgersift.operators.screening import with_fences
from ledgersift.workspace import create_small_dataframe

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
TUKEY_MULTIPLIER = 1.5

DESCRIBED_STATS = ("count", "mean", "std", "min", "q1", "median", "q3", "max")
_STAT_ALIASES = {
    "n_values": "count",
    "mu": "mean",
    "sigma": "std",
    "lowest": "min",
    "highest": "max",
}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    groups_df = create_small_dataframe(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    return _describe_expected_groups(groups_df, summarize(df, columns))


def summarize_classes(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Run ``summarize`` per class (normal and anomalous). Tables, box plots and histograms can reuse the result."""
    return summarize(df.where(is_labelled(label)), columns, [label])


def describe_by_class(
    summary: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return the ``describe`` statistics for both classes, given the output of ``summarize_classes``."""
    groups_df = create_small_dataframe(
        summary.sparkSession,
        itertools.product((0, 1), columns),
        f"{label} int, column_name string",
    )
    return _describe_expected_groups(groups_df, summary)


def describe_timestamps(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Return one row with ``n_rows`` and the exact mean, min, max and quartiles of a timestamp column.

    Results are rounded down. The arithmetic uses integer microseconds because doubles would lose precision.
    """
    micros_df = df.select(epoch_microsecond(ts).alias("time"))
    ranks = {}
    quartiles = {}
    for quartile_no, name in enumerate(("q1", "median", "q3"), 1):
        position = f"(n_values - 1) * {quartile_no}"
        ranks |= {
            f"{name}_below": f"{position} div 4",
            f"{name}_above": f"({position} + 3) div 4",
        }
        quartiles[name] = expr(
            f"{name}_below + ({name}_above - {name}_below) * ({position} % 4) div 4"
        )

    total = "sum(CAST(time AS DECIMAL(28, 0)))"
    mean = expr(f"({total} - pmod({total}, count(time))) div count(time)")
    totals_df = micros_df.agg(count("time").alias("n_rows"), mean.alias("mean"))
    stats_df = with_global_stats(
        totals_df, order_statistics(micros_df, ["time"], [], ranks)
    )
    stat_cols = {"mean": "mean", "min": "lowest", **quartiles, "max": "highest"}
    return stats_df.select(
        "n_rows",
        *(
            from_epoch_microsecond(col).alias(f"{name}_ts")
            for name, col in stat_cols.items()
        ),
    )


def _describe_expected_groups(groups_df: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join the summary onto the expected groups so that empty groups still get a row."""
    return (
        groups_df.join(
            summary.withColumnsRenamed(_STAT_ALIASES), groups_df.columns, "left"
        )
        .fillna({"count": 0})
        .select(*groups_df.columns, *DESCRIBED_STATS)
    )


def iqr_fences(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    multiplier: float = TUKEY_MULTIPLIER,
) -> DataFrame:
    """Return each group's summary of ``value_col`` with its ``iqr``, ``lower_fence`` and ``upper_fence``."""
    return with_fences(summarize(df, [value_col], keys), multiplier).drop("column_name")


def iqr_outliers(
    df: DataFrame, value_col: str, global_fences_df: DataFrame
) -> DataFrame:
    """Return the rows strictly outside the global IQR fences, with both fences added as columns."""
    with_fences_df = with_global_stats(
        df, global_fences_df.select("lower_fence", "upper_fence")
    )
    return with_fences_df.where(is_outside(value_col, "lower_fence", "upper_fence"))


def outlier_precision(value_col: str, label: str = LABEL) -> list[Column]:
    """Build aggregates for the outlier count, the anomalies among them, and precision (%) over labelled outliers.

    The input must have ``lower_fence`` and ``upper_fence`` columns.
    """
    is_outlier = is_outside(value_col, "lower_fence", "upper_fence")
    n_anomalies = count_if(is_outlier & is_anomalous(label))
    return [
        count_if(is_outlier).alias("n_outliers"),
        n_anomalies.alias("n_outlier_anomalies"),
        try_divide(100 * n_anomalies, count_if(is_outlier & is_labelled(label))).alias(
            "precision_pct"
        ),
    ]


def group_profile(
    df: DataFrame, value_col: str, keys: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return ``n_rows``, summary statistics, IQR fences and outlier precision per group, including all-null groups."""
    summary = iqr_fences(df, value_col, keys)
    stat_cols = (
        first(name).alias(name) for name in summary.columns if name not in keys
    )
    return (
        skew_safe_join(df.select(*keys, value_col, label), summary, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"), *stat_cols, *outlier_precision(value_col, label)
        )
        .fillna({"n_values": 0})
    )


def boxplot_stats(
    df: DataFrame, value_col: str, keys: Sequence[str], summary: DataFrame | None = None
) -> DataFrame:
    """Compute each group's quartiles, whiskers (the most extreme values within Tukey's fences) and outlier counts.

    Pass a precomputed ``summary`` of the same groups to avoid rescanning the data for quartiles.
    """
    values_df = df.select(*keys, value_col).where(F.col(value_col).isNotNull())
    summary = (
        summarize(values_df, [value_col], keys)
        if summary is None
        else summary.where(F.col("column_name") == value_col)
    )
    x = F.col(value_col)
    lower = F.col("lower_fence")
    upper = F.col("upper_fence")
    return (
        skew_safe_join(values_df, with_fences(summary, TUKEY_MULTIPLIER), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            *(first(name).alias(name) for name in ("q1", "median", "q3")),
            least(first("q1"), F.min(when(x >= lower, x))).alias("whisker_low"),
            greatest(first("q3"), F.max(when(x <= upper, x))).alias("whisker_high"),
            count_if(x < lower).alias("n_below"),
            count_if(x > upper).alias("n_above"),
        )
    )


def boxplot_outliers(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows that ``boxplot_stats`` counts as outliers, with ``side`` set to "below" or "above"."""
    x = F.col(value_col)
    side = when(x < F.col("lower_fence"), "below").when(
        x > F.col("upper_fence"), "above"
    )
    with_fences_df = skew_safe_join(df, iqr_fences(df, value_col, keys), keys)
    return with_fences_df.select(*df.columns, side.alias("side")).where(
        F.col("side").isNotNull()
    )


def class_histograms(
    df: DataFrame,
    bins: Mapping[str, tuple[int, int]],
    label: str = LABEL,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute a histogram per ``feature`` and class. ``bins`` maps features to (normal, anomaly) numbers of bins."""
    values_df = (
        df.where(is_labelled(label))
        .select(label, *(F.col(name).cast("double") for name in bins))
        .unpivot(label, list(bins), "feature", "value")
    )
    n_bins_exprs = (
        when(F.col("feature") == name, lit(list(n_bins))[F.col(label)])
        for name, n_bins in bins.items()
    )
    if summary is not None:
        summary = summary.withColumnRenamed("column_name", "feature").where(
            F.col("feature").isin(*bins)
        )
    return histogram(
        values_df, "value", ["feature", label], coalesce(*n_bins_exprs), summary
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson correlations as ``(col_a, col_b, n_pairs, correlation)``, using rows where both are non-null.

    The correlation is null if either column is constant, a case in which Spark's built-in ``corr`` raises an error.
    """
    # Aggregate in long format by column pair: a wide aggregation with a buffer per pair is too large for codegen.
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    values = array(*(F.col(name).cast("double") for name in columns)).alias("_values")
    a, b = (
        F.col("_values")[lit(list(indices))[F.col("_pair")]] for indices in zip(*pairs)
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = when(
        both_have_variance,
        try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b")),
    )
    pair_stats_df = (
        df.select(values)
        .withColumn("_pair", explode(sequence(lit(0), lit(len(pairs) - 1))))
        .select("_pair", a.alias("a"), b.alias("b"))
        .dropna()
        .groupBy("_pair")
        .agg(count("*").alias("n_pairs"), coefficient.alias("correlation"))
    )
    column_pairs = itertools.product(enumerate(columns), repeat=2)
    cells = [
        (col_a, col_b, pairs.index((min(i, j), max(i, j))))
        for (i, col_a), (j, col_b) in column_pairs
    ]
    correlation = F.col("correlation")
    is_perfect = (F.col("col_a") == F.col("col_b")) | (F.abs(correlation) > 1)
    return (
        create_small_dataframe(
            df.sparkSession, cells, "col_a string, col_b string, _pair int"
        )
        .join(pair_stats_df, "_pair", "left")
        .withColumn(
            "correlation", when(is_perfect, signum(correlation)).otherwise(correlation)
        )
        .fillna({"n_pairs": 0})
        .drop("_pair")
    )
