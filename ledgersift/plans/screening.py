"""Statistical screening jobs: flag transactions without training a model, and evaluate the detectors."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when

from ledgersift.functions import detectors, features
from ledgersift.functions.clock import calendar_date
from ledgersift.functions.detectors import (
    DEFAULT_DETECTORS,
    DETECTOR_FLAGS,
    DetectorSettings,
)
from ledgersift.functions.draws import DEFAULT_SEED
from ledgersift.functions.features import LABEL
from ledgersift.functions.numeric import number
from ledgersift.operators import metrics
from ledgersift.operators.planting import inject_synthetic_anomalies
from ledgersift.operators.screening import (
    Baseline,
    screen_point_in_time,
    screen_within_groups,
    sigma_clip,
    with_amount_zscore,
)
from ledgersift.operators.upkeep import deduplicate_feed
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.stored import overwrite_partitions, write_partitioned
from ledgersift.sources.tables import read_live_transactions, read_labelled_transactions
from ledgersift.workspace import materialize

FLAGS = tuple(DETECTOR_FLAGS.values())

# The z-score thresholds and IQR multipliers to compare.
GRID_SETTINGS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def screen_stage(
    ledger_df: DataFrame,
    results: ResultFolder,
    settings: DetectorSettings = DEFAULT_DETECTORS,
) -> dict[str, DataFrame]:
    """Write and read back ``screened``, the fitted ``baseline``, ``confusion`` and ``detector_reports``."""
    baseline = Baseline.fit(ledger_df)
    columns = (
        "txn_id",
        LABEL,
        "log_amount",
        "amount_zscore",
        "is_weekend",
        "is_night",
        *FLAGS,
    )
    outputs = results.write_all(
        screened=baseline.screen(ledger_df, settings).select(*columns),
        baseline=baseline.to_frame(results.spark, settings),
    )
    return outputs | _save_evaluation(outputs["screened"], results)


def statistical_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DetectorSettings = DEFAULT_DETECTORS,
) -> DataFrame:
    """Compute features and the z-score, IQR and multi-rule detector flags for every ledger transaction."""
    return screen_stage(
        read_labelled_transactions(spark, data_dir),
        ResultFolder(spark, output_dir),
        settings,
    )["screened"]


def log_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's log-transformed amount, as used by the detectors."""
    return read_labelled_transactions(spark, data_dir).select(
        "txn_id", "amount", features.log_amount().alias("log_amount")
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made on a Saturday or Sunday in local time."""
    return read_labelled_transactions(spark, data_dir).select(
        "txn_id", "day_of_week", features.is_weekend().alias("is_weekend")
    )


def is_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made at night in local time."""
    return read_labelled_transactions(spark, data_dir).select(
        "txn_id", "hour", features.is_night().alias("is_night")
    )


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log amount's z-score, with the global mean and standard deviation used to compute it."""
    return with_amount_zscore(read_labelled_transactions(spark, data_dir)).select(
        "txn_id", "mu", "sigma", "amount_zscore"
    )


def zscore_detector(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Run only the z-score detector, avoiding the scans needed to compute quartiles."""
    flag = detectors.zscore_detector("amount_zscore", settings.zscore_threshold)
    return with_amount_zscore(read_labelled_transactions(spark, data_dir)).select(
        "txn_id", "amount_zscore", flag.alias("pred_zscore")
    )


def iqr_detector(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Run only the IQR detector."""
    return _fit_and_screen(
        read_labelled_transactions(spark, data_dir), settings
    ).select("txn_id", "log_amount", "pred_iqr")


def multirule_detector(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Run only the multi-rule detector and list the rules each transaction matches."""
    matched_rules = (
        when(condition, rule)
        for rule, condition in detectors.rule_conditions(
            "amount_zscore", settings
        ).items()
    )
    flag = detectors.multirule_detector("amount_zscore", settings)
    standardised_df = with_amount_zscore(read_labelled_transactions(spark, data_dir))
    return standardised_df.select(
        "txn_id",
        concat_ws(",", *matched_rules).alias("rules_met"),
        flag.alias("pred_rules"),
    )


def screening_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DetectorSettings = DEFAULT_DETECTORS,
) -> DataFrame:
    """Fit and write the log-amount ``baseline`` used to screen new transactions."""
    baseline = Baseline.fit(read_labelled_transactions(spark, data_dir))
    return ResultFolder(spark, output_dir).write(
        "baseline", baseline.to_frame(spark, settings)
    )


def sigma_clipped_baseline(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Fit the z-score baseline with iterative sigma clipping so anomalies do not inflate its standard deviation."""
    return sigma_clip(
        read_labelled_transactions(spark, data_dir),
        features.log_amount(),
        settings.extreme_zscore,
    )


def screen_new_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DetectorSettings = DEFAULT_DETECTORS,
) -> DataFrame:
    """Screen the live feed against the ledger's saved baseline and write the result as ``screened_batch``."""
    results = ResultFolder(spark, output_dir)
    baseline = Baseline.from_frame(
        screening_baseline(spark, data_dir, results.root, settings)
    )
    screened_df = baseline.screen(
        read_live_transactions(spark, data_dir), settings
    ).select("txn_id", "amount_zscore", *FLAGS)
    return results.write("screened_batch", deduplicate_feed(screened_df))


def merchant_relative_screening(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Flag amounts that are outliers for their merchant, even if they are not global outliers."""
    screened_df = screen_within_groups(
        read_labelled_transactions(spark, data_dir), ["merchant_id"], settings
    )
    return screened_df.select(
        "txn_id", "merchant_id", "amount_zscore", "pred_zscore", "pred_iqr"
    )


def point_in_time_screening(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Replay screening with a baseline refitted every midnight to avoid look-ahead bias."""
    screened_df = screen_point_in_time(
        read_labelled_transactions(spark, data_dir), settings
    )
    return screened_df.select(
        "txn_id", "n_baseline", "amount_zscore", "pred_zscore", "pred_rules"
    )


def write_daily_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[datetime.date] | None = None,
    settings: DetectorSettings = DEFAULT_DETECTORS,
) -> DataFrame:
    """Write flagged transactions to ``alerts``, partitioned by date, and return daily counts of the stored alerts.

    If ``days`` is given, only those partitions are overwritten.
    """
    path = ResultFolder(spark, output_dir).path("alerts")
    ledger_df = read_labelled_transactions(spark, data_dir)
    flagged_df = _fit_and_screen(ledger_df, settings).where(detectors.is_alert())
    alerts_df = flagged_df.select(
        *ledger_df.columns, *FLAGS, calendar_date("ts").alias("alert_date")
    )
    if days is None:
        write_partitioned(alerts_df, path, "alert_date")
    else:
        overwrite_partitions(alerts_df, path, "alert_date", days)
    detector_counts = (
        F.sum(flag).alias(f"n_{detector}") for detector, flag in DETECTOR_FLAGS.items()
    )
    written_df = spark.read.schema(alerts_df.schema).parquet(path)
    return written_df.groupBy("alert_date").agg(
        count("*").alias("n_alerts"), *detector_counts
    )


def daily_flag_summary(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Compute the labelled anomaly rate and each detector's flag rate per day."""
    screened_df = _fit_and_screen(
        read_labelled_transactions(spark, data_dir), settings
    ).withColumn("txn_date", calendar_date("ts"))
    return metrics.flag_summary(
        screened_df, {**DETECTOR_FLAGS, "label": LABEL}, ["txn_date"]
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Count each detector's true and false positives and negatives on the labelled transactions."""
    return metrics.confusion_matrix(
        _detector_confusion_counts(
            read_labelled_transactions(spark, data_dir), settings
        )
    )


def classification_report(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Report each detector's precision, recall and F1 per class, with accuracy and averages."""
    return metrics.classification_report(
        _detector_confusion_counts(
            read_labelled_transactions(spark, data_dir), settings
        )
    )


def rule_attribution(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Report the multi-rule detector's detections per rule, including those unique to each rule."""
    standardised_df = with_amount_zscore(read_labelled_transactions(spark, data_dir))
    return metrics.rule_attribution(
        standardised_df, detectors.rule_conditions("amount_zscore", settings)
    )


def detector_overlap(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULT_DETECTORS
) -> DataFrame:
    """Count the transactions and anomalies for every combination of the three detectors' flags."""
    return metrics.flag_overlap(
        _fit_and_screen(read_labelled_transactions(spark, data_dir), settings), FLAGS
    )


def detector_threshold_grid(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = GRID_SETTINGS
) -> DataFrame:
    """Compare z-score thresholds and IQR multipliers by alert volume, precision and recall."""
    ledger_df = read_labelled_transactions(spark, data_dir)
    return _evaluate_threshold_grid(ledger_df, Baseline.fit(ledger_df), grid)


def tuned_screening_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    z_threshold: float | None = None,
    iqr_multiplier: float | None = None,
    grid: Sequence[float] = GRID_SETTINGS,
) -> DataFrame:
    """Tune the z-score threshold and IQR multiplier for F1 on the ledger, then use them to screen the live feed.

    Explicitly passed settings are not tuned. Writes the ``baseline`` with both settings, the resulting ``confusion``
    and ``detector_reports`` for the ledger, and ``feed_alerts``. The feed is not used for fitting or tuning.
    """
    results = ResultFolder(spark, output_dir)
    ledger_df = read_labelled_transactions(spark, data_dir)
    fitted_baseline = Baseline.fit(ledger_df)
    best_settings = (
        _best_settings(_evaluate_threshold_grid(ledger_df, fitted_baseline, grid))
        if None in (z_threshold, iqr_multiplier)
        else {}
    )
    selected_settings = DetectorSettings(
        zscore_threshold=(
            best_settings["zscore"] if z_threshold is None else z_threshold
        ),
        iqr_multiplier=(
            best_settings["iqr"] if iqr_multiplier is None else iqr_multiplier
        ),
    )
    setting_columns = {
        "z_threshold": number(selected_settings.zscore_threshold),
        "iqr_multiplier": number(selected_settings.iqr_multiplier),
    }
    baseline_df = results.write(
        "baseline",
        fitted_baseline.to_frame(spark, selected_settings).withColumns(setting_columns),
    )

    baseline = Baseline.from_frame(baseline_df)
    settings = DetectorSettings(*baseline_df.select(*setting_columns).first())
    _save_evaluation(baseline.screen(ledger_df, settings), results)
    flagged_df = (
        baseline.screen(read_live_transactions(spark, data_dir), settings)
        .where(detectors.is_alert())
        .withColumns(setting_columns)
    )
    alerts_df = flagged_df.select(
        "txn_id",
        calendar_date("ts").alias("alert_date"),
        *setting_columns,
        "amount_zscore",
        *FLAGS,
    )
    return results.write("feed_alerts", deduplicate_feed(alerts_df))


def inject_anomalies(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject labelled synthetic anomalies into the ledger's normal transactions to reach a 1% anomaly rate."""
    return inject_synthetic_anomalies(
        read_labelled_transactions(spark, data_dir), seed=seed
    )


def detector_backtest(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: DetectorSettings = DEFAULT_DETECTORS,
) -> DataFrame:
    """Backtest each detector on injected anomalies, reporting true and false positives, precision and recall."""
    counts_df = _detector_confusion_counts(
        inject_anomalies(spark, data_dir, seed), settings
    )
    class_counts = {
        "n_normal": col("fp") + col("tn"),
        "n_planted": col("tp") + col("fn"),
    }
    metrics_df = counts_df.withColumns(class_counts | metrics.precision_recall_f1())
    return metrics_df.select(
        "detector", *class_counts, "tp", "fp", "precision", "recall"
    )


def _fit_and_screen(transactions: DataFrame, settings: DetectorSettings) -> DataFrame:
    return Baseline.fit(transactions).screen(transactions, settings)


def _detector_confusion_counts(
    transactions: DataFrame, settings: DetectorSettings
) -> DataFrame:
    return metrics.confusion_counts(
        _fit_and_screen(transactions, settings), DETECTOR_FLAGS
    )


def _save_evaluation(
    screened: DataFrame, results: ResultFolder
) -> dict[str, DataFrame]:
    counts_df = materialize(metrics.confusion_counts(screened, DETECTOR_FLAGS))
    return results.write_all(
        confusion=metrics.confusion_matrix(counts_df),
        detector_reports=metrics.classification_report(counts_df),
    )


def _evaluate_threshold_grid(
    ledger_df: DataFrame, baseline: Baseline, grid: Sequence[float]
) -> DataFrame:
    q1, q3 = number(baseline.q1), number(baseline.q3)
    flags = {
        ("zscore", setting): detectors.zscore_detector("amount_zscore", setting)
        for setting in grid
    }
    flags |= {
        ("iqr", setting): detectors.iqr_detector("log_amount", q1, q3, setting)
        for setting in grid
    }
    return metrics.compare_detector_settings(baseline.screen(ledger_df), flags)


def _best_settings(grid_metrics_df: DataFrame) -> dict[str, float]:
    """Return the setting with the highest F1 for each detector, breaking ties by the largest (strictest) value.

    Falls back to the default settings if there are no anomalies.
    """
    best_df = (
        grid_metrics_df.where("tp + fn > 0")
        .groupBy("detector")
        .agg(F.max(struct("f1", "setting"))["setting"])
    )
    defaults = {
        "zscore": DEFAULT_DETECTORS.zscore_threshold,
        "iqr": DEFAULT_DETECTORS.iqr_multiplier,
    }
    return defaults | dict(best_df.collect())
