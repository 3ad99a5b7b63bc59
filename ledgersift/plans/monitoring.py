"""Volume monitoring jobs: hourly time series and forecasts for the ledger, its merchants and the gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ledgersift.functions.clock import truncate_to_hour
from ledgersift.functions.detectors import multirule_detector
from ledgersift.operators import correlogram, forecasting, series
from ledgersift.operators.forecasting import (
    DEFAULT_FORECAST,
    INTERVAL,
    ForecastSettings,
)
from ledgersift.operators.histograms import histogram
from ledgersift.operators.joins import skew_safe_join
from ledgersift.operators.screening import with_amount_zscore
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.schemas import GATEWAY_COUNTS
from ledgersift.sources.tables import read_labelled_transactions, read_table
from ledgersift.workspace import materialize

MERCHANT = ["merchant_id"]
GATEWAY = ["gateway_id"]
VOLUME_BINS = 30

# A Gaussian model is unreliable for a merchant with fewer non-zero training hours than this.
MERCHANT_FORECAST = ForecastSettings(min_busy_hours=100)

_MODEL_FIGURES = ("loglik", "aic", "bic", "converged")


def forecast_stage(
    ledger: DataFrame,
    results: ResultFolder,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> dict[str, DataFrame]:
    """Monitor the whole ledger's hourly volume, and return the output tables as read back from storage.

    These are ``hourly_series``, ``series_summary``, ``volume_histogram``, ``volume_model`` with the stationarity test,
    ``autocorrelations``, ``volume_forecast``, and ``forecast_context``, which adds the hours before the holdout.
    """
    hourly = results.write("hourly_series", _ledger_rollup(ledger))
    volumes = hourly.select("hour_bucket", col("total_transactions").alias("volume"))
    model = materialize(forecasting.fit_arima(volumes, settings=settings))
    forecast = _evaluate_forecast_hours(model, [], settings, "is_abnormal")
    report_series = series.with_report_window_flags(
        series.with_holdout(volumes, holdout=settings.horizon)
    )
    context = report_series.where((col("in_context") == 1) | (col("step") > 0)).select(
        "hour_bucket", "volume", "split"
    )
    modelled_volumes = volumes.where(
        lit(not model.where(col("status") == "ok").isEmpty())
    )
    adf_cols = ("adf_status", "used_lag", "adf_stat", "p_value", "is_stationary")
    return {"hourly_series": hourly} | results.write_all(
        series_summary=series.volume_summary(
            volumes, [], "hour_bucket", F.sum("volume")
        ),
        volume_histogram=_volume_histogram(volumes, []),
        volume_model=model.select(
            "status", *adf_cols, "d", *settings.parameters, *_MODEL_FIGURES
        ),
        autocorrelations=correlogram.correlogram(modelled_volumes).drop("n_hours"),
        volume_forecast=forecast,
        forecast_context=context.join(
            forecast.select("hour_bucket", *INTERVAL, "is_abnormal"),
            "hour_bucket",
            "left",
        ),
    )


def volume_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast the ledger's last 48 hours of volume from earlier hours, and flag those outside the prediction interval."""
    return forecast_stage(
        read_labelled_transactions(spark, data_dir),
        ResultFolder(spark, output_dir),
        settings,
    )["volume_forecast"]


def merchant_volume_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = MERCHANT_FORECAST,
) -> DataFrame:
    """Run the volume monitor for every merchant with enough active hours.

    Writes ``merchant_forecast``, ``flagged_hours``, ``merchant_models`` and ``skipped_merchants``.
    """
    volumes = series.hourly_transaction_series(
        read_labelled_transactions(spark, data_dir), MERCHANT
    )
    models = materialize(forecasting.fit_arima(volumes, MERCHANT, settings))
    forecasts = _evaluate_forecast_hours(models, MERCHANT, settings, "is_abnormal")
    is_fitted = col("status") == "ok"
    saved = ResultFolder(spark, output_dir).write_all(
        merchant_forecast=forecasts,
        flagged_hours=forecasts.where(col("is_abnormal") == 1),
        merchant_models=models.where(is_fitted).select(
            *MERCHANT, "d", *settings.parameters, *_MODEL_FIGURES
        ),
        skipped_merchants=models.where(~is_fitted).select(
            *MERCHANT, col("status").alias("reason")
        ),
    )
    return saved["merchant_forecast"]


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's hourly volume, total amount and anomaly count, including hours with no transactions."""
    return _ledger_rollup(read_labelled_transactions(spark, data_dir))


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's hourly rollup over its own time range, filling and flagging the missing hours."""
    return series.fill_gaps(
        series.hourly_rollup(read_labelled_transactions(spark, data_dir), MERCHANT),
        MERCHANT,
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's active time range and mean hourly volume."""
    return series.volume_summary(
        read_labelled_transactions(spark, data_dir), MERCHANT, "ts", count("amount")
    )


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each merchant's hourly volume."""
    return _volume_histogram(
        materialize(
            series.hourly_transaction_series(
                read_labelled_transactions(spark, data_dir), MERCHANT
            )
        ),
        MERCHANT,
    )


def spike_hour_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in merchants' recent volume spikes, each with the rule-based detector's prediction."""
    ledger = read_labelled_transactions(spark, data_dir)
    forecasts = forecasting.flag_interval_breaches(
        forecasting.naive_forecasts(
            series.hourly_transaction_series(ledger, MERCHANT), MERCHANT
        )
    )
    spikes = forecasts.where((col("model") == "mean") & (col("direction") == "spike"))
    join_keys = [*MERCHANT, "hour_bucket"]
    transactions = with_amount_zscore(ledger).withColumn(
        "hour_bucket", truncate_to_hour("ts")
    )
    return skew_safe_join(
        transactions,
        spikes.select(*join_keys, "actual", "upper_bound"),
        join_keys,
        "inner",
    ).select(
        "txn_id",
        *join_keys,
        "actual",
        "upper_bound",
        multirule_detector("amount_zscore").alias("pred_rules"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each gateway's series into training and holdout hours, and flag the report windows."""
    split_series = series.with_report_window_flags(
        series.with_holdout(_gateway_series(spark, data_dir), GATEWAY)
    )
    return split_series.drop("n_hours", "step")


def difference_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first differences of each gateway's hourly volume, with their first two lags."""
    return series.with_differences(_gateway_series(spark, data_dir), GATEWAY)


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's autocorrelations up to lag 48, to detect seasonality and suggest a moving-average order."""
    return correlogram.acf(_gateway_series(spark, data_dir), GATEWAY)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's partial autocorrelations up to lag 48, to suggest an autoregressive order."""
    return correlogram.pacf(_gateway_series(spark, data_dir), GATEWAY)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each gateway's series for stationarity, and decide whether to difference it."""
    return forecasting.stationarity_report(_gateway_series(spark, data_dir), GATEWAY)


def arima_fit(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Fit an ARIMA model to each gateway's training hours, and report its parameters, AIC and BIC.

    These are null unless ``status`` is 'ok'. Otherwise the training series is 'short', 'constant' or 'noiseless'.
    """
    models = forecasting.fit_arima(_gateway_series(spark, data_dir), GATEWAY, settings)
    is_ok = col("status") == "ok"
    status = when(is_ok & forecasting.is_noiseless(), "noiseless").otherwise(
        col("status")
    )
    model_cols = (
        when(is_ok, col(name)).alias(name)
        for name in ("d", "n_obs", *settings.parameters, *_MODEL_FIGURES)
    )
    return models.withColumn("status", status).select(*GATEWAY, "status", *model_cols)


def arima_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Forecast the next 48 hours of each gateway's series, with 95% prediction intervals."""
    models = forecasting.fit_arima(
        _gateway_series(spark, data_dir), GATEWAY, settings, hold_out=False
    )
    forecasts = forecasting.forecast_steps(models, settings)
    return forecasts.select(
        *GATEWAY, "step", "hour_bucket", "d", *settings.parameters, *INTERVAL
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Compare each gateway's last 48 hours with its ARIMA forecast, and flag spikes and drops."""
    models = forecasting.fit_arima(_gateway_series(spark, data_dir), GATEWAY, settings)
    return _evaluate_forecast_hours(models, GATEWAY, settings, "direction")


def baseline_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gateway's last 48 hours with mean and random-walk forecasts, as a cheap monitor and a baseline."""
    forecasts = forecasting.flag_interval_breaches(
        forecasting.naive_forecasts(_gateway_series(spark, data_dir), GATEWAY)
    )
    return forecasts.select(
        *GATEWAY, "model", "hour_bucket", "step", "actual", *INTERVAL, "direction"
    )


def arima_order_search(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Grid-search the autoregressive and moving-average orders for each gateway, and flag the best model by AIC."""
    models = forecasting.search_orders(
        _gateway_series(spark, data_dir), GATEWAY, settings
    )
    return models.select(
        *GATEWAY, "p", "q", "d", "n_obs", "loglik", "aic", "bic", "is_best"
    )


def rolling_forecast_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Backtest the volume monitor on rolling windows of each gateway's history, reporting errors and alert counts."""
    windows = forecasting.rolling_backtest(
        _gateway_series(spark, data_dir), GATEWAY, settings
    )
    metric_cols = ("mae", "n_outside", "naive_mae")
    return windows.select(
        *GATEWAY, "window_start", "n_train", "d", *settings.parameters, *metric_cols
    )


def _ledger_rollup(ledger: DataFrame) -> DataFrame:
    return series.fill_gaps(series.hourly_rollup(ledger)).drop("is_filled")


def _gateway_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_meter_series(
        read_table(spark, data_dir, GATEWAY_COUNTS), GATEWAY
    )


def _volume_histogram(volumes: DataFrame, keys: list[str]) -> DataFrame:
    return (
        histogram(volumes, "volume", keys, VOLUME_BINS)
        .withColumnRenamed("n_rows", "n_hours")
        .drop("density")
    )


def _evaluate_forecast_hours(
    models: DataFrame, keys: list[str], settings: ForecastSettings, flag_col: str
) -> DataFrame:
    forecasts = forecasting.flag_interval_breaches(
        forecasting.forecast_steps(models, settings)
    )
    return forecasts.select(
        *keys,
        "hour_bucket",
        "step",
        "actual",
        "d",
        *settings.parameters,
        *INTERVAL,
        flag_col,
    )
