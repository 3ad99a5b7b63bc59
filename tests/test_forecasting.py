"""Validate the time series models against independent dense-matrix implementations of the textbook formulas."""

import datetime
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from ledgersift.operators import forecasting
from ledgersift.operators.correlogram import correlogram
from ledgersift.operators.forecasting import ForecastSettings
from ledgersift.operators.series import fill_gaps
from ledgersift.operators.stationarity import unit_root_p_value
from ledgersift.plans import monitoring
from ledgersift.plans.monitoring_sql import (
    FILL_HOURLY_GAPS,
    GATEWAY_SERIES,
    HOURLY_ROLLUP,
)
from ledgersift.sources.results import ResultFolder
from ledgersift.workspace import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan, query, to_pandas

HOUR = datetime.timedelta(hours=1)

# Edge-case gateways with exactly linear or alternating series; their likelihood has no maximum to compare against.
NOISELESS = (8, 9)


def load_gateway_series(data_dir):
    sql = f"""WITH {GATEWAY_SERIES}
        SELECT gateway_id, min(hour_bucket) AS start, list(volume ORDER BY hour_no) AS y FROM series GROUP BY 1"""
    return {
        row["gateway_id"]: (row["start"], np.array(row["y"], float))
        for row in query(data_dir, sql).to_pylist()
    }


def make_series_df(spark, series_by_name):
    frames = (
        pd.DataFrame(
            {
                "name": name,
                "hour_bucket": pd.date_range("2024-03-01", periods=len(y), freq="h"),
                "volume": y,
            }
        )
        for name, y in series_by_name.items()
    )
    rows = pd.concat(frames).astype({"volume": float}).itertuples(index=False)
    return create_small_dataframe(
        spark, rows, "name string, hour_bucket timestamp_ntz, volume double"
    )


def covariance_matrix(model, size):
    """Compute the autocovariance matrix of an ARMA(2, 2) process from its Yule-Walker equations."""
    a1 = model.ar1
    a2 = model.ar2
    m1 = model.ma1
    m2 = model.ma2
    psi1, psi2 = a1 + m1, a1 * (a1 + m1) + a2 + m2
    equations = [[1, -a1, -a2], [-a1, 1 - a2, 0], [-a2, -a1, 1]]
    gamma = list(
        np.linalg.solve(equations, [1 + m1 * psi1 + m2 * psi2, m1 + m2 * psi1, m2])
    )
    while len(gamma) < size:
        gamma.append(a1 * gamma[-1] + a2 * gamma[-2])
    return (
        model.sigma2
        * np.array(gamma)[np.abs(np.subtract.outer(np.arange(size), np.arange(size)))]
    )


def dense_loglik(model, y_train):
    w = np.diff(y_train, int(model.d)) - model.mu
    covariance = covariance_matrix(model, len(w))
    return (
        -(
            np.linalg.slogdet(2 * np.pi * covariance)[1]
            + w @ np.linalg.solve(covariance, w)
        )
        / 2
    )


def dense_forecast(model, y_train):
    """Return the 48-hour forecast means and standard errors by conditioning a joint normal distribution."""
    w = np.diff(y_train, int(model.d)) - model.mu
    n = len(w)
    joint_cov = covariance_matrix(model, n + 48)
    weights = np.linalg.solve(joint_cov[:n, :n], joint_cov[:n, n:]).T
    integration_matrix = np.tril(np.ones((48, 48))) if model.d else np.eye(48)
    forecast_cov = (
        integration_matrix
        @ (joint_cov[n:, n:] - weights @ joint_cov[:n, n:])
        @ integration_matrix.T
    )
    return integration_matrix @ (model.mu + weights @ w) + model.d * y_train[
        -1
    ], np.sqrt(np.diag(forecast_cov))


def grid_search_ar2_loglik(y_train, d):
    """Return the maximum exact AR(2) log-likelihood from a coarse-to-fine grid search over partial autocorrelations."""
    w = np.diff(y_train, int(d))
    columns = np.column_stack([w - (0 if d else w.mean()), np.ones(len(w))])

    def profile_loglik(params):
        pacf1, pacf2 = np.tanh(params)
        scales = np.sqrt([(1 - pacf1**2) * (1 - pacf2**2), 1 - pacf2**2])
        filtered = (
            columns[2:] - pacf1 * (1 - pacf2) * columns[1:-1] - pacf2 * columns[:-2]
        )
        errors, ones = np.vstack(
            [
                scales[0] * columns[0],
                scales[1] * (columns[1] - pacf1 * columns[0]),
                filtered,
            ]
        ).T
        errors = errors if d else errors - ones * (errors @ ones) / (ones @ ones)
        return (
            np.log(scales).sum()
            - len(w) * (math.log(math.tau * np.mean(errors**2)) + 1) / 2
        )

    best_params = np.zeros(2)
    grid = np.array(list(itertools.product(range(-5, 6), repeat=2)))
    for level in range(9):
        best_params = max(best_params + grid / 2.5**level, key=profile_loglik)
    return profile_loglik(best_params)


def is_stationary_and_invertible(model):
    return all(
        np.abs(np.roots([1, *lags])).max() < 1
        for lags in ((-model.ar1, -model.ar2), (model.ma1, model.ma2))
    )


def assert_forecast_matches_model(steps, y_train, first_hour):
    mean, stderr = dense_forecast(steps.iloc[0], y_train)
    assert is_stationary_and_invertible(steps.iloc[0]) and list(steps.step) == list(
        range(1, 49)
    )
    assert list(steps.hour_bucket) == [
        first_hour + (len(y_train) + step) * HOUR for step in range(48)
    ]
    np.testing.assert_allclose(steps.forecast, mean, atol=1e-4 * stderr[0])
    np.testing.assert_allclose(
        steps.upper_bound - steps.forecast,
        1.959964 * np.maximum.accumulate(stderr),
        rtol=1e-5,
    )
    np.testing.assert_allclose(
        steps.forecast - steps.lower_bound, steps.upper_bound - steps.forecast
    )


def dickey_fuller_by_least_squares(y):
    diffs = np.diff(y)

    def fit_ols(n_lags, start):
        lagged = [diffs[start - lag : len(diffs) - lag] for lag in range(1, n_lags + 1)]
        design = np.column_stack(
            [
                y[start:-1] / y.std(),
                np.ones(len(diffs) - start),
                *np.divide(lagged, y.std()),
            ]
        )
        target = diffs[start:] / y.std()
        coefs, (rss,), *_ = np.linalg.lstsq(design, target)
        stderr = math.sqrt(
            rss / (len(target) - n_lags - 2) * np.linalg.inv(design.T @ design)[0, 0]
        )
        return len(target) * math.log(rss) + 2 * n_lags, coefs[0] / stderr

    max_lag = math.ceil(12 * (len(y) / 100) ** 0.25)
    best_lag = min(range(max_lag + 1), key=lambda n_lags: fit_ols(n_lags, max_lag)[0])
    return best_lag, fit_ols(best_lag, best_lag)[1]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_p_values_at_textbook_critical_values():
    p_values = [
        unit_root_p_value(statistic) for statistic in (-19, -3.43, -2.86, -2.57, 2.75)
    ]
    assert p_values == pytest.approx([0, 0.01, 0.05, 0.10, 1], abs=1e-3)
    assert unit_root_p_value(-1.61) == pytest.approx(
        unit_root_p_value(-1.6099), abs=1e-3
    )


def test_long_gap_is_zero_filled_hourly(spark):
    start = datetime.datetime(1969, 6, 1)
    hourly_df = create_small_dataframe(
        spark,
        [(start, 2), (start + 12_288 * HOUR, 1)],
        "hour_bucket timestamp_ntz, volume bigint",
    )
    filled = to_pandas(fill_gaps(hourly_df), "hour_bucket")
    assert list(filled.hour_bucket) == [start + hour * HOUR for hour in range(12_289)]
    assert list(filled.volume) == [2, *[0] * 12_287, 1]


def test_correlogram_matches_hand_computed_values(spark):
    result = to_pandas(
        correlogram(make_series_df(spark, {"ramp": [1, 2, 3, 4, 5]}).drop("name")),
        "lag_hours",
    )
    assert list(result.acf) == pytest.approx([1, 0.4, -0.1, -0.4, -0.4])
    assert list(result.pacf.dropna()) == pytest.approx([1, 0.4, -13 / 42])


def test_pacf_solves_yule_walker_equations(spark, data_dir):
    result = to_pandas(monitoring.pacf(spark, data_dir), "gateway_id", "lag_hours")
    for gateway, (_, y) in load_gateway_series(data_dir).items():
        gateway_rows, max_lag = result[result.gateway_id == gateway], min(
            48, len(y) // 2
        )
        assert list(gateway_rows.lag_hours) == list(range(max_lag + 1))
        if np.ptp(y) == 0:
            assert gateway_rows[["pacf", "band"]].isna().all(axis=None)
            continue
        sums = np.correlate(y - y.mean(), y - y.mean(), "full")[len(y) - 1 :]
        toeplitz = sums[np.abs(np.subtract.outer(range(max_lag), range(max_lag)))]
        expected = [
            np.linalg.solve(toeplitz[:k, :k], sums[1 : k + 1])[-1]
            for k in range(1, max_lag + 1)
        ]
        np.testing.assert_allclose(gateway_rows.pacf, [1, *expected], atol=1e-9)
        np.testing.assert_allclose(
            gateway_rows.band, [0] + [1.959964 / math.sqrt(len(y))] * max_lag
        )


def test_adf_matches_separate_ols_regressions(spark, data_dir):
    series = load_gateway_series(data_dir)
    rows = monitoring.adf_test(spark, data_dir).collect()
    assert len(rows) == len(series) and any(row.status == "ok" for row in rows)
    for row in rows:
        _, y = series[row.gateway_id]
        assert row.n_hours == len(y) and (row.status == "short") == (len(y) < 100)
        if row.status == "ok":
            assert (row.used_lag, row.adf_stat) == pytest.approx(
                dickey_fuller_by_least_squares(y), rel=1e-7
            )
            assert (row.p_value, row.d) == (
                unit_root_p_value(row.adf_stat),
                int(row.p_value >= 0.05),
            )
        else:
            assert row[3:] == (None, None, None, 1)


def test_jobs_handle_edge_case_series(spark, awkward_dir):
    adf_statuses = dict(
        monitoring.adf_test(spark, awkward_dir).select("gateway_id", "status").collect()
    )
    assert {
        gateway for gateway, status in adf_statuses.items() if status == "degenerate"
    } == {2, 8, 9, 11}
    models = to_pandas(
        monitoring.arima_fit(spark, awkward_dir), "gateway_id"
    ).set_index("gateway_id")
    skipped = models[models.status != "ok"]
    fitted = models[models.status == "ok"]
    assert skipped.status.to_dict() == {
        **{2: "constant", 3: "short", 5: "short", 6: "short", 7: "constant"},
        **dict.fromkeys(NOISELESS, "noiseless"),
    }
    assert skipped.drop(columns="status").isna().all(axis=None)
    assert (
        np.isfinite(fitted.drop(columns="status").to_numpy(float)).all()
        and (fitted.sigma2 > 0).all()
    )
    forecasts = to_pandas(monitoring.arima_forecast(spark, awkward_dir), "step")
    np.testing.assert_allclose(
        forecasts[forecasts.gateway_id == 8].forecast, range(200, 248), atol=0.01
    )
    np.testing.assert_allclose(
        forecasts[forecasts.gateway_id == 9].forecast, [3, 8] * 24, atol=0.01
    )


def test_arima_fit_reports_exact_likelihood_at_local_maximum(spark, data_dir):
    series = load_gateway_series(data_dir)
    models = to_pandas(monitoring.arima_fit(spark, data_dir), "gateway_id")
    for _, model in models[
        (models.status == "ok") & ~models.gateway_id.isin(NOISELESS)
    ].iterrows():
        y_train = series[model.gateway_id][1][:-48]
        n_parameters = 6 - model.d
        assert (
            model.converged
            and is_stationary_and_invertible(model)
            and model.n_obs == len(y_train) - model.d
        )
        assert model.loglik == pytest.approx(dense_loglik(model, y_train), abs=1e-4)
        assert model.loglik >= grid_search_ar2_loglik(y_train, model.d) - 0.01
        assert model.aic == pytest.approx(2 * n_parameters - 2 * model.loglik)
        assert model.bic == pytest.approx(
            n_parameters * math.log(model.n_obs) - 2 * model.loglik
        )
        deltas = dict.fromkeys(("ar1", "ar2", "ma1", "ma2"), 0.002)
        deltas |= {
            "sigma2": model.sigma2 / 50,
            "mu": (1 - model.d) * math.sqrt(model.sigma2) / 50,
        }
        for name, delta in [
            *deltas.items(),
            *((name, -delta) for name, delta in deltas.items()),
        ]:
            perturbed = pd.Series({**model, name: model[name] + delta})
            assert (
                not is_stationary_and_invertible(perturbed)
                or dense_loglik(perturbed, y_train) <= model.loglik + 1e-3
            )


@pytest.mark.parametrize(
    ("job", "held_out"),
    [(monitoring.arima_forecast, 0), (monitoring.volume_anomalies, 48)],
)
def test_forecasts_match_model_conditional_distribution(spark, data_dir, job, held_out):
    forecasts = to_pandas(job(spark, data_dir), "step")
    for gateway, (start, y) in load_gateway_series(data_dir).items():
        steps = forecasts[forecasts.gateway_id == gateway]
        y_train = y[: len(y) - held_out]
        assert steps.empty == (len(y) < 100 or np.ptp(y_train) == 0)
        if not steps.empty and gateway not in NOISELESS:
            assert_forecast_matches_model(steps, y_train, start)
        if not steps.empty and held_out:
            expected = np.select(
                [y[-48:] > steps.upper_bound, y[-48:] < steps.lower_bound],
                ["spike", "drop"],
                "none",
            )
            assert list(steps.actual) == list(y[-48:]) and list(
                steps.direction
            ) == list(expected)


def test_recovers_known_processes_and_flags_injected_anomalies(spark):
    rng = np.random.default_rng(11)
    shocks = rng.normal(size=2160)
    arma = np.zeros(2160)
    for t in range(2, 2160):
        arma[t] = (
            0.6 * arma[t - 1]
            - 0.3 * arma[t - 2]
            + shocks[t]
            + 0.4 * shocks[t - 1]
            + 0.2 * shocks[t - 2]
        )
    anomalous = rng.poisson(23, 2160)
    anomalous[[-40, -10]] = 100, 0
    df = make_series_df(
        spark,
        {
            "arma": 50 + arma,
            "walk": rng.normal(size=2160).cumsum(),
            "disturbed": anomalous,
        },
    )

    models_df = forecasting.fit_arima(df, ["name"])
    models_by_name = {row["name"]: row for row in models_df.collect()}
    assert {name: row.d for name, row in models_by_name.items()} == {
        "arma": 0,
        "walk": 1,
        "disturbed": 0,
    }
    estimates = [models_by_name["arma"][name] for name in ForecastSettings().parameters]
    assert estimates == pytest.approx([50, 0.6, -0.3, 0.4, 0.2, 1], abs=0.15)
    flags_df = forecasting.flag_interval_breaches(
        forecasting.forecast_steps(models_df)
    ).where("name = 'disturbed'")
    assert {(9, "spike"), (39, "drop")} <= set(
        flags_df.select("step", "direction").collect()
    )


def test_custom_order_horizon_and_confidence_level(spark):
    y = np.random.default_rng(12).normal(size=300).cumsum().cumsum()
    df = make_series_df(spark, {"smooth": y}).drop("name")
    one_sigma_alpha = 0.3173105
    settings = ForecastSettings(0, 2, 0, horizon=3, alpha=one_sigma_alpha)
    steps = to_pandas(
        forecasting.forecast_steps(
            forecasting.fit_arima(df, settings=settings), settings
        ),
        "step",
    )
    np.testing.assert_allclose(
        steps.forecast, y[-4] + (y[-4] - y[-5]) * np.arange(1, 4)
    )
    sigma2 = np.mean(np.diff(y[:-3], 2) ** 2)
    np.testing.assert_allclose(
        (steps.upper_bound - steps.forecast) ** 2 / sigma2, [1, 5, 14]
    )
    higher_order_model = forecasting.fit_arima(
        df, settings=ForecastSettings(3, 2, 1, horizon=3)
    ).first()
    assert (
        higher_order_model.ar3 is not None
        and higher_order_model.loglik >= steps.loglik[0]
    )


def test_order_search_likelihood_does_not_decrease_with_order(spark, data_dir):
    series = load_gateway_series(data_dir)
    fits = to_pandas(monitoring.arima_order_search(spark, data_dir), "p", "q")
    assert set(fits.gateway_id) == {
        gateway
        for gateway, (_, y) in series.items()
        if len(y) >= 100 and np.ptp(y[:-48])
    }
    for gateway, models in fits.groupby("gateway_id"):
        d = models.d.iloc[0]
        grid = models.loglik.to_numpy().reshape(3, 3)
        w = np.diff(series[gateway][1][:-48], d)
        assert grid[0, 0] == pytest.approx(
            -len(w) * (math.log(math.tau * (np.mean(w**2) if d else w.var())) + 1) / 2
        )
        assert (
            np.diff(grid, axis=0).min() > -1e-3 and np.diff(grid, axis=1).min() > -1e-3
        )
        np.testing.assert_allclose(
            models.aic, 2 * (models.p + models.q + 2 - d) - 2 * models.loglik
        )
        assert list(models.is_best) == list(models.index == models.aic.idxmin())


def test_backtest_forecasts_each_window_without_lookahead(spark, data_dir):
    backtest = to_pandas(
        monitoring.rolling_forecast_backtest(spark, data_dir), "n_train"
    )
    for gateway, (start, y) in load_gateway_series(data_dir).items():
        windows = backtest[backtest.gateway_id == gateway]
        assert (
            list(windows.n_train)
            == [n for n in range(len(y) - 48, 99, -48) if np.ptp(y[:n])][::-1]
        )
        for window in windows[~windows.gateway_id.isin((*NOISELESS, 11))].itertuples():
            y_train = y[: window.n_train]
            actual = y[window.n_train : window.n_train + 48]
            mean, stderr = dense_forecast(window, y_train)
            assert window.window_start == start + window.n_train * HOUR
            assert window.d == int(
                unit_root_p_value(dickey_fuller_by_least_squares(y_train)[1]) >= 0.05
            )
            assert window.mae == pytest.approx(np.abs(actual - mean).mean(), rel=1e-5)
            assert window.naive_mae == pytest.approx(
                np.abs(actual - y_train[-1]).mean()
            )
            assert (
                window.n_outside
                == (
                    np.abs(actual - mean) > 1.959964 * np.maximum.accumulate(stderr)
                ).sum()
            )


def test_only_exact_recurrences_on_the_unit_circle_are_noiseless(spark):
    hours = np.arange(60)
    cases = [
        (3 * hours, 1, True),
        (hours**2, 1, True),
        (hours**2, 0, True),
        (np.resize([4, 9, 5], 60), 0, True),
        (np.resize([1, 3], 60).cumsum(), 1, True),
        (np.resize([4, 9, 5], 60).cumsum(), 1, False),
        (np.resize([4, 9, 5, 1, 1], 60), 0, False),
        (hours**3, 1, False),
        (3 * hours + (hours == 30), 1, False),
    ]
    df = create_small_dataframe(
        spark, cases, "volumes array<bigint>, d int, expected boolean"
    ).selectExpr("*", "60 AS n_train")
    assert [row[0] for row in df.select(forecasting.is_noiseless()).collect()] == [
        case[2] for case in cases
    ]


def test_noiseless_check_differences_series_once(spark):
    df = spark.range(1).selectExpr(
        "sequence(id, 20000) AS volumes", "int(id + 1) AS d", "20000 AS n_train"
    )
    result_df = df.select(forecasting.is_noiseless().alias("is_noiseless"))
    assert (
        get_physical_plan(result_df).count("aggregate(") == 1
        and result_df.first().is_noiseless
    )


def test_rolling_forecasts_with_bounded_history_ignore_outlier_timestamp(spark):
    base_df = make_series_df(
        spark, {"shop": np.random.default_rng(13).poisson(20, 300)}
    )
    outlier_df = create_small_dataframe(
        spark,
        [("shop", datetime.datetime(1970, 1, 1), 1)],
        "name string, at timestamp_ntz, y double",
    )
    settings = ForecastSettings(min_busy_hours=120, history_hours=120)
    expected_df, actual_df = (
        forecasting.rolling_forecasts(
            fill_gaps(hourly_df, ["name"]), ["name"], settings
        )
        for hourly_df in (base_df, base_df.union(outlier_df))
    )
    assert_same_rows(actual_df, expected_df)
    assert expected_df.count() == 3 * 48


def test_volume_monitoring_flags_anomalies_and_saves_outputs(
    spark, awkward_dir, tmp_path
):
    hourly = query(awkward_dir, HOURLY_ROLLUP).to_pandas().sort_values("hour_bucket")
    y = hourly.total_transactions.to_numpy(float)
    results = ResultFolder(spark, tmp_path)
    steps = to_pandas(
        monitoring.volume_monitoring_run(spark, awkward_dir, tmp_path), "step"
    )
    assert_forecast_matches_model(steps, y[:-48], hourly.hour_bucket.iloc[0])
    assert (
        list(steps.actual) == list(y[-48:])
        and steps.is_abnormal[steps.actual.idxmax()] == 1
    )
    assert list(steps.is_abnormal) == list(
        ~steps.actual.between(steps.lower_bound, steps.upper_bound)
    )

    expected_counts = {
        "hourly_series": len(y),
        "autocorrelations": 49,
        "volume_histogram": 30,
        "forecast_context": 148,
    }
    assert {
        name: results.read(name).count() for name in expected_counts
    } == expected_counts
    assert results.read("series_summary").first()[2:] == pytest.approx(
        (len(y), y.mean())
    )
    model = results.read("volume_model").first()
    assert model.is_stationary and model.adf_stat == pytest.approx(
        dickey_fuller_by_least_squares(y)[1]
    )


def test_volume_monitoring_returns_no_rows_for_empty_input(spark, empty_dir, tmp_path):
    assert monitoring.volume_monitoring_run(spark, empty_dir, tmp_path).isEmpty()
    assert ResultFolder(spark, tmp_path).read("autocorrelations").isEmpty()


def test_merchant_monitoring_fits_each_merchant_or_records_skip_reason(
    spark, awkward_dir, tmp_path
):
    forecasts = to_pandas(
        monitoring.merchant_volume_monitoring(spark, awkward_dir, tmp_path), "step"
    )
    results = ResultFolder(spark, tmp_path)
    skip_reasons = dict(results.read("skipped_merchants").collect())
    assert (
        set(skip_reasons.values()) == {"short", "sparse"}
        and skip_reasons[None] == "sparse"
    )
    hourly = query(awkward_dir, FILL_HOURLY_GAPS).to_pandas().sort_values("hour_bucket")
    for merchant, merchant_rows in hourly.groupby("merchant_id"):
        y_train = merchant_rows.total_transactions.to_numpy(float)[:-48]
        assert (merchant in skip_reasons) == (np.count_nonzero(y_train) < 100)
        if merchant not in skip_reasons:
            steps = forecasts[forecasts.merchant_id == merchant]
            assert_forecast_matches_model(
                steps, y_train, merchant_rows.hour_bucket.iloc[0]
            )
    assert results.read("merchant_models").count() * 48 == len(forecasts) > 0
    assert results.read("flagged_hours").count() == forecasts.is_abnormal.sum()
