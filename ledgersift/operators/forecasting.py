"""Forecast hourly volume with ARIMA and flag hours outside the prediction interval.

Spark builds the series, slices them into training windows and distributes those across the cluster, where each task
fits its own windows. Intervals, anomaly flags and error metrics are column expressions on the resulting model table.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    element_at,
    explode,
    get,
    greatest,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sqrt,
    stddev_pop,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgersift.functions.clock import add_hours
from ledgersift.functions.numeric import as_flag, is_outside, normal_critical_value
from ledgersift.functions.tabular import inline_rows, optimizer_barrier
from ledgersift.operators.arma import fit_orders
from ledgersift.operators.joins import null_safe_join
from ledgersift.operators.series import (
    HOLDOUT_HOURS,
    pack_series,
    full_series_window,
    with_differences,
    with_holdout,
)
from ledgersift.operators.stationarity import MIN_HOURS, with_stationarity
from ledgersift.workspace import repartition_across_cores

_MODELS_TYPE = """array<struct<
    ar: array<double>, ma: array<double>, mu: double, sigma2: double, n_obs: bigint, loglik: double,
    converged: boolean, forecasts: array<double>, errors: array<double>>>"""

INTERVAL = ("forecast", "lower_bound", "upper_bound")


@dataclass(frozen=True)
class ForecastSettings:
    """ARIMA orders, forecast horizon in hours and significance level of the prediction interval.

    If ``d`` is None, each series is differenced once unless the Dickey-Fuller test finds it stationary. A series is
    fitted only if at least ``min_busy_hours`` of its training hours have non-zero volume. Rolling forecasts train on
    the last ``history_hours`` before each window, or on the full history if it is None.
    """

    p: int = 2
    d: int | None = None
    q: int = 2
    horizon: int = HOLDOUT_HOURS
    alpha: float = 0.05
    min_busy_hours: int = 0
    history_hours: int | None = None

    @property
    def parameters(self) -> list[str]:
        """Column names of the fitted parameters. Moving-average terms use the positive sign convention."""
        ar = [f"ar{lag}" for lag in range(1, self.p + 1)]
        ma = [f"ma{lag}" for lag in range(1, self.q + 1)]
        return ["mu", *ar, *ma, "sigma2"]


DEFAULT_FORECAST = ForecastSettings()


def stationarity_report(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per series with its length, Dickey-Fuller test results and selected differencing order ``d``."""
    return with_stationarity(_pack_series(df, keys)).select(
        *keys,
        size("volumes").cast("long").alias("n_hours"),
        col("adf_status").alias("status"),
        *("used_lag", "adf_stat", "p_value", "d"),
    )


def fit_arima(
    df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_FORECAST,
    hold_out: bool = True,
) -> DataFrame:
    """Fit one ARIMA model per series, excluding the last ``settings.horizon`` hours if ``hold_out`` is set.

    ``status`` is 'ok' or the reason the model columns are null: the series is 'short', or its training data is
    'constant' or 'sparse'. The stationarity test uses the full series, including the holdout.
    """
    windows_df = _build_training_windows(
        df, keys, settings, settings.horizon if hold_out else 0
    )
    return _fit_final_order(windows_df, settings)


def is_noiseless() -> Column:
    """Return true for ``fit_arima`` rows whose differenced training data is exactly periodic or linear.

    An autoregression with its two roots on the unit circle then fits exactly, so the likelihood has no maximum: the
    forecasts are correct, but the parameters and information criteria are meaningless. For integers, the only such
    recurrences are ``w[t] = w[t - 2]`` and ``w[t] + w[t - 2] = k * w[t - 1] + c`` with an integer ``k`` from -2 to 2.
    """

    def rolling_apply(
        values: Column, width: int, func: Callable[..., Column]
    ) -> Column:
        results = transform(
            values,
            lambda _, i: func(*(get(values, i + offset) for offset in range(width))),
        )
        return array_compact(results)

    def has_constant_residual(diffs: Column, k: int) -> Column:
        residuals = array_distinct(
            rolling_apply(
                diffs, 3, lambda first, middle, last: first + last - k * middle
            )
        )
        return (size(residuals) == 1) & ((col("d") == 0) | array_contains(residuals, 0))

    def is_exact_fit(diffs: Column) -> Column:
        has_period_two = (
            array_max(
                rolling_apply(diffs, 3, lambda first, _, last: F.abs(last - first))
            )
            == 0
        )
        return greatest(
            has_period_two, *(has_constant_residual(diffs, k) for k in range(-2, 3))
        )

    # The finish function receives the differences already evaluated. Inlining them would recompute them for every hour.
    training = F.slice("volumes", 1, col("n_train")).cast("array<double>")
    return aggregate(
        array_repeat("d", "d"),
        training,
        lambda acc, _: rolling_apply(acc, 2, operator.sub),
        is_exact_fit,
    )


def search_orders(
    df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Grid-search ARIMA orders up to ``settings.p`` and ``settings.q``.

    Return one row per trainable series and order, with ``is_best`` marking the series' lowest AIC.
    """
    orders = list(itertools.product(range(settings.p + 1), range(settings.q + 1)))
    models_df = _with_fitted_models(
        _build_training_windows(df, keys, settings, settings.horizon),
        orders,
        settings.horizon,
    )
    aic_values = transform("_models", _aic)
    return (
        models_df.withColumn(
            "_best", array_position(aic_values, array_min(aic_values)) - 1
        )
        .select(*keys, "d", "_best", posexplode("_models").alias("_place", "_model"))
        .select(
            *keys,
            "d",
            *_model_columns(),
            as_flag(col("_place") == col("_best")).alias("is_best"),
        )
    )


def forecast_steps(
    models_df: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Return one row per fitted model and ``step``, with ``hour_bucket``, the forecast and its unclipped interval.

    ``actual`` is the held-out volume, or null for hours past the end of the series.
    """
    array_cols = ("volumes", "forecasts", "errors")
    passthrough_cols = [name for name in models_df.columns if name not in array_cols]
    actuals = F.slice("volumes", col("n_train") + 1, settings.horizon).alias("actual")
    half_width = normal_critical_value(settings.alpha) * col("_hour.errors")
    return (
        models_df.select(*passthrough_cols, "forecasts", "errors", actuals)
        .select(
            *passthrough_cols,
            posexplode(arrays_zip("forecasts", "errors", "actual")).alias(
                "_offset", "_hour"
            ),
        )
        .select(
            *passthrough_cols,
            add_hours("first_hour", col("n_train") + col("_offset")).alias(
                "hour_bucket"
            ),
            (col("_offset") + 1).alias("step"),
            "_hour.actual",
            *_interval_columns(col("_hour.forecasts"), half_width),
        )
    )


def align_forecast(
    forecast_df: DataFrame, series_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join a stored forecast to the ``actual`` volumes observed since, on ``keys`` and ``hour_bucket``."""
    actuals_df = series_df.select(*keys, "hour_bucket", col("volume").alias("actual"))
    return null_safe_join(
        actuals_df, forecast_df.drop("actual"), [*keys, "hour_bucket"]
    )


def flag_interval_breaches(forecast_df: DataFrame) -> DataFrame:
    """Add ``is_abnormal`` for an ``actual`` strictly outside its interval, and ``direction``: spike, drop or none."""
    actual = col("actual")
    direction = when(actual > col("upper_bound"), "spike").when(
        actual < col("lower_bound"), "drop"
    )
    is_abnormal = as_flag(is_outside(actual, "lower_bound", "upper_bound"))
    return forecast_df.withColumns(
        {"is_abnormal": is_abnormal, "direction": direction.otherwise("none")}
    )


def rolling_forecasts(
    df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Compute rolling-origin forecasts and flag interval breaches, training only on the hours before each window.

    Windows are aligned to the end of each series, and each trainable window is fitted independently. With
    ``settings.history_hours`` set, the cost is linear in the series' time span, and long zero-volume gaps after an
    outlier timestamp are filtered out before the shuffle.
    """
    length = size("volumes")
    origin = col("_origin")
    origins = sequence(
        length - settings.horizon, lit(MIN_HOURS), lit(-settings.horizon)
    )
    offset = (
        greatest(origin - settings.history_hours, lit(0))
        if settings.history_hours
        else lit(0)
    )
    windows_df = (
        pack_series(df, keys)
        .where(length >= MIN_HOURS + settings.horizon)
        .withColumn("_origin", explode(origins))
        .select(
            *keys,
            add_hours("first_hour", offset).alias("first_hour"),
            (origin - offset).alias("n_train"),
            optimizer_barrier(
                F.slice("volumes", offset + 1, origin - offset + settings.horizon)
            ).alias("volumes"),
        )
    )
    valid_df = repartition_across_cores(
        _with_training_values(windows_df, settings).where(col("status") == "ok"),
        *keys,
        "first_hour",
        "n_train",
    )
    models_df = _fit_final_order(
        _with_differencing_order(valid_df, "_training", settings), settings
    )
    last_volume = element_at("volumes", col("n_train"))
    return flag_interval_breaches(
        forecast_steps(models_df.withColumn("last_volume", last_volume), settings)
    )


def rolling_backtest(
    df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Return one row per ``rolling_forecasts`` window with its model parameters and error metrics.

    ``mae`` is the forecast's mean absolute error, ``n_outside`` counts the hours that would have triggered an alert,
    and ``naive_mae`` is the error of a baseline that repeats the last training value.
    """
    return (
        rolling_forecasts(df, keys, settings)
        .groupBy(
            *keys,
            col("n_train").cast("long").alias("n_train"),
            "d",
            *settings.parameters,
        )
        .agg(
            F.min("hour_bucket").alias("window_start"),
            avg(F.abs(col("actual") - col("forecast"))).alias("mae"),
            F.sum("is_abnormal").cast("int").alias("n_outside"),
            avg(F.abs(col("actual") - col("last_volume"))).alias("naive_mae"),
        )
    )


def naive_forecasts(
    df: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast the holdout of each series of at least ``MIN_HOURS`` with two baselines, named in ``model``.

    'mean' is ARIMA(0, 0, 0), the training mean. 'walk' is ARIMA(0, 1, 0), a random walk from the last training value.
    """
    series_window = full_series_window(keys)
    step = col("step")
    train_volume = when(step <= 0, col("volume"))
    train_diff = when(step <= 0, col("diff").cast("double"))
    train_stats = {
        "_mean": avg(train_volume).over(series_window),
        "_deviation": stddev_pop(train_volume).over(series_window),
        "_last": F.max(when(step == 0, col("volume").cast("double"))).over(
            series_window
        ),
        "_stride": avg(train_diff * train_diff).over(series_window),
    }
    baselines = [
        {"model": "mean", "_forecast": col("_mean"), "_error": col("_deviation")},
        {
            "model": "walk",
            "_forecast": col("_last"),
            "_error": sqrt(step * col("_stride")),
        },
    ]
    return (
        with_holdout(with_differences(df, keys, lags=0), keys, settings.horizon)
        .withColumns(train_stats)
        .where((step > 0) & (col("n_hours") >= MIN_HOURS))
        .select(
            *keys,
            "hour_bucket",
            step,
            col("volume").alias("actual"),
            inline_rows(baselines),
        )
        .select(
            "*",
            *_interval_columns(
                col("_forecast"), normal_critical_value(settings.alpha) * col("_error")
            ),
        )
        .drop("_forecast", "_error")
    )


def _pack_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    packed_df = pack_series(df, keys)
    return repartition_across_cores(packed_df, *keys) if keys else packed_df


def _build_training_windows(
    df: DataFrame, keys: Sequence[str], settings: ForecastSettings, n_holdout: int
) -> DataFrame:
    packed_df = _pack_series(df, keys).withColumn(
        "n_train", greatest(size("volumes") - n_holdout, lit(0))
    )
    return _with_training_values(
        _with_differencing_order(packed_df, "volumes", settings), settings
    )


def _with_training_values(
    packed_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    status = (
        when((size("volumes") < MIN_HOURS) | (col("n_train") == 0), "short")
        .when(array_min("_training") == array_max("_training"), "constant")
        .when(
            size(array_remove("_training", lit(0))) < settings.min_busy_hours, "sparse"
        )
        .otherwise("ok")
    )
    return packed_df.withColumn(
        "_training", F.slice("volumes", 1, col("n_train"))
    ).withColumn("status", status)


def _with_differencing_order(
    packed_df: DataFrame, values_col: str, settings: ForecastSettings
) -> DataFrame:
    stationarity_df = with_stationarity(packed_df, values_col)
    return (
        stationarity_df
        if settings.d is None
        else stationarity_df.withColumn("d", lit(settings.d))
    )


def _with_fitted_models(
    windows_df: DataFrame, orders: list[tuple[int, int]], horizon: int
) -> DataFrame:
    """Replace ``_training`` with ``_models``: one fitted model per order, or null if the status is not 'ok'."""
    models_type = DataType.fromDDL(_MODELS_TYPE)
    arrow_type = to_arrow_type(models_type)

    @arrow_udf(models_type)
    def fit(batch: pa.Array, diff_orders: pa.Array) -> pa.Array:
        series = [
            values.values.to_numpy() if values.is_valid else None for values in batch
        ]
        return pa.array(
            fit_orders(series, diff_orders.to_pylist(), orders, horizon), arrow_type
        )

    # The UDF is marked nondeterministic only to stop the optimizer from duplicating this costly call in later filters.
    models = fit.asNondeterministic()(
        when(col("status") == "ok", col("_training")), "d"
    )
    return windows_df.withColumn("_models", models).drop("_training")


def _fit_final_order(windows_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Fit the configured order, warm-starting from the pure AR model so that the full model never fits worse."""
    orders = sorted({(settings.p, 0), (settings.p, settings.q)})
    coefficients = (
        element_at(f"_model.{kind}", lag).alias(f"{kind}{lag}")
        for kind, order in (("ar", settings.p), ("ma", settings.q))
        for lag in range(1, order + 1)
    )
    return (
        _with_fitted_models(windows_df, orders, settings.horizon)
        .withColumn("_model", element_at("_models", -1))
        .select("*", *coefficients, *_model_columns())
        .drop("_models", "_model")
    )


def _model_columns() -> list[Column]:
    model = col("_model")
    return [
        array_size(model["ar"]).alias("p"),
        array_size(model["ma"]).alias("q"),
        *(
            model[name].alias(name)
            for name in (
                "mu",
                "sigma2",
                "n_obs",
                "loglik",
                "converged",
                "forecasts",
                "errors",
            )
        ),
        _aic(model).alias("aic"),
        (_parameter_count(model) * log(model["n_obs"]) - 2 * model["loglik"]).alias(
            "bic"
        ),
    ]


def _parameter_count(model: Column) -> Column:
    """Count the AR and MA coefficients, the noise variance and, for an undifferenced series, the mean."""
    return (
        array_size(model["ar"]) + array_size(model["ma"]) + 1 + as_flag(col("d") == 0)
    )


def _aic(model: Column) -> Column:
    return 2 * _parameter_count(model) - 2 * model["loglik"]


def _interval_columns(forecast: Column, half_width: Column) -> list[Column]:
    exprs = (forecast, forecast - half_width, forecast + half_width)
    return [expr.alias(name) for name, expr in zip(INTERVAL, exprs)]
