"""Ledger profiling jobs: summary statistics, class comparisons and IQR outlier analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgersift.functions.detectors import DEFAULT_DETECTORS
from ledgersift.functions.features import LABEL, is_anomalous, is_labelled, log_amount
from ledgersift.operators import metrics, profile
from ledgersift.operators.joins import with_global_stats
from ledgersift.operators.quantiles import approx_quantiles
from ledgersift.operators.screening import with_fences
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import read_labelled_transactions
from ledgersift.workspace import run_concurrently, materialize

NUMERIC_COLUMNS = (
    "amount",
    "hour",
    "num_items",
    "day_of_week",
    "country_risk",
    "sessions_today",
    LABEL,
)
CONTRASTED_COLUMNS = ("amount", "hour", "sessions_today")
CORRELATED_COLUMNS = (
    "amount",
    "hour",
    "num_items",
    "country_risk",
    "sessions_today",
    LABEL,
)

# Histogram bin counts per feature, as (normal, anomalous).
HISTOGRAM_BINS = {
    "amount": (100, 50),
    "log_amount": (60, 40),
    "hour": (24, 24),
    "sessions_today": (20, 20),
}

_FENCE_COLUMNS = ("iqr", "lower_fence", "upper_fence")


def profile_stage(ledger_df: DataFrame, results: ResultFolder) -> dict[str, DataFrame]:
    """Write and read back ``profile_report``, ``class_histograms``, ``boxplots`` and ``correlations``."""
    ledger_df = _with_log_amount(ledger_df)
    overall_stats_df, class_summary_df, correlations_df = run_concurrently(
        results.spark,
        lambda: materialize(profile.describe(ledger_df, NUMERIC_COLUMNS)),
        lambda: materialize(
            profile.summarize_classes(
                ledger_df, sorted({*CONTRASTED_COLUMNS, *HISTOGRAM_BINS})
            )
        ),
        lambda: results.write(
            "correlations", profile.correlation_matrix(ledger_df, CORRELATED_COLUMNS)
        ),
    )
    builders = {
        "profile_report": lambda: _profile_report(
            ledger_df, overall_stats_df, class_summary_df
        ),
        "class_histograms": lambda: profile.class_histograms(
            ledger_df, HISTOGRAM_BINS, summary=class_summary_df
        ),
        "boxplots": lambda: profile.boxplot_stats(
            ledger_df.where(is_labelled()), "log_amount", [LABEL], class_summary_df
        ),
    }
    outputs = results.write_all(
        **dict(zip(builders, run_concurrently(results.spark, *builders.values())))
    )
    return outputs | {"correlations": correlations_df}


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the ledger: overall and per-class statistics, and the precision of IQR fences on raw amounts.

    Returns one row per ``section``, column and statistic. Histogram, box plot and correlation data are also written.
    """
    return profile_stage(
        read_labelled_transactions(spark, data_dir), ResultFolder(spark, output_dir)
    )["profile_report"]


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column of the ledger in one row, with exact quartiles."""
    return profile.describe(
        read_labelled_transactions(spark, data_dir), NUMERIC_COLUMNS
    )


def stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of amount, hour and sessions for each class."""
    summary_df = profile.summarize_classes(
        read_labelled_transactions(spark, data_dir), CONTRASTED_COLUMNS
    )
    return profile.describe_by_class(summary_df, CONTRASTED_COLUMNS).select(
        LABEL, "column_name", "mean", "median", "std"
    )


def timestamp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ledger's transaction timestamps: count, mean, min, max and quartiles."""
    return profile.describe_timestamps(read_labelled_transactions(spark, data_dir))


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's labelled rows and anomalies, and compute the anomaly rate."""
    return metrics.flag_summary(
        read_labelled_transactions(spark, data_dir), {"label": LABEL}
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across the raw features and the label."""
    return profile.correlation_matrix(
        read_labelled_transactions(spark, data_dir), CORRELATED_COLUMNS
    )


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amount, log amount, hour and sessions for each class."""
    return profile.class_histograms(
        _with_log_amount(read_labelled_transactions(spark, data_dir)), HISTOGRAM_BINS
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log amount for each class."""
    labelled_df = _with_log_amount(read_labelled_transactions(spark, data_dir)).where(
        is_labelled()
    )
    return profile.boxplot_stats(labelled_df, "log_amount", [LABEL])


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose log amount is outside the box plot whiskers for their class."""
    labelled_df = _with_log_amount(read_labelled_transactions(spark, data_dir)).where(
        is_labelled()
    )
    return profile.boxplot_outliers(
        labelled_df.select("txn_id", LABEL, "amount", "log_amount"),
        "log_amount",
        [LABEL],
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and Tukey's fences for the raw amounts."""
    return profile.iqr_fences(
        read_labelled_transactions(spark, data_dir), "amount"
    ).select("n_values", "q1", "q3", *_FENCE_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose raw amount is outside Tukey's fences."""
    amounts_df = read_labelled_transactions(spark, data_dir).select(
        "txn_id", "amount", LABEL
    )
    return profile.iqr_outliers(
        amounts_df, "amount", profile.iqr_fences(amounts_df, "amount")
    )


def iqr_outlier_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw-amount outliers and compute the percentage of labelled outliers that are anomalies."""
    return iqr_outliers(spark, data_dir).agg(*profile.outlier_precision("amount"))


def merchant_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise amounts per merchant, with exact quartiles and the precision of per-merchant IQR fences."""
    return profile.group_profile(
        read_labelled_transactions(spark, data_dir), "amount", ["merchant_id"]
    ).select(
        "merchant_id",
        "n_rows",
        col("n_values").alias("n_amounts"),
        col("mu").alias("mean_amount"),
        col("sigma").alias("std_amount"),
        col("lowest").alias("min_amount"),
        *("q1", "median", "q3"),
        col("highest").alias("max_amount"),
        *("n_outliers", "n_outlier_anomalies", "precision_pct"),
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate log-amount quartiles and IQR detector fences, overall and per merchant."""
    amounts_df = read_labelled_transactions(spark, data_dir).withColumn(
        "log_amount", log_amount()
    )
    by_merchant_df = approx_quantiles(
        amounts_df.withColumn("scope", lit("merchant")),
        "log_amount",
        ["scope", "merchant_id"],
    )
    overall_df = approx_quantiles(
        amounts_df.withColumn("scope", lit("all")), "log_amount", ["scope"]
    )
    quartiles_df = by_merchant_df.unionByName(overall_df, allowMissingColumns=True)
    return with_fences(quartiles_df, DEFAULT_DETECTORS.iqr_multiplier).drop("iqr")


def _with_log_amount(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.withColumn("log_amount", log_amount())


def _profile_report(
    ledger_df: DataFrame, overall_stats_df: DataFrame, class_summary_df: DataFrame
) -> DataFrame:
    class_stats_df = profile.describe_by_class(class_summary_df, CONTRASTED_COLUMNS)
    fences_df = with_fences(
        overall_stats_df.where(col("column_name") == "amount"), profile.TUKEY_MULTIPLIER
    )
    outlier_stats_df = (
        profile.iqr_outliers(ledger_df, "amount", fences_df)
        .agg(*profile.outlier_precision("amount"))
        .toDF("outliers", "outlier_anomalies", "precision_pct")
    )
    iqr_stats_df = with_global_stats(
        outlier_stats_df, fences_df.select("column_name", *_FENCE_COLUMNS)
    )
    class_name = when(is_anomalous(), "anomaly").otherwise("normal")
    return (
        _unpivot_report_section(lit("all"), overall_stats_df, profile.DESCRIBED_STATS)
        .unionByName(
            _unpivot_report_section(
                class_name, class_stats_df, ("mean", "median", "std")
            )
        )
        .unionByName(
            _unpivot_report_section(
                lit("iqr"), iqr_stats_df, (*_FENCE_COLUMNS, *outlier_stats_df.columns)
            )
        )
    )


def _unpivot_report_section(
    name: Column, stats_df: DataFrame, stat_columns: Sequence[str]
) -> DataFrame:
    wide_df = stats_df.select(
        name.alias("section"),
        "column_name",
        *(col(stat).cast("double") for stat in stat_columns),
    )
    return wide_df.unpivot(
        ["section", "column_name"], list(stat_columns), "stat", "stat_value"
    )
