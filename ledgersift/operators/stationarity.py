"""The augmented Dickey-Fuller (ADF) test (Said and Dickey, 1984), applied to each series in a DataFrame."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pandas_udf, when

MIN_HOURS = 100
SIGNIFICANCE = 0.05

# MacKinnon's (1994) p-value approximation for a regression with a constant: the coefficients of two polynomials in the
# test statistic (lowest power first), the cutoff between them, and the range in which they are valid.
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_POLYNOMIAL_CUTOFF = -1.61
_VALID_RANGE = (-18.83, 2.74)

_COLLINEARITY_TOLERANCE = 1e-9
_HOURS_PER_BLOCK = 16_384


def with_stationarity(packed_df: DataFrame, values_col: str = "volumes") -> DataFrame:
    """Run the ADF test on each ``values_col`` array and add ``adf_status``, ``used_lag``, ``adf_stat`` and ``p_value``.

    The status is 'short', 'degenerate' (collinear regressors or a perfect fit) or 'ok'. Results are null unless it is
    'ok'. Also adds ``is_stationary`` and the differencing order ``d``: 0 if the test shows stationarity, otherwise 1.
    """

    @pandas_udf("adf_status string, used_lag int, adf_stat double, p_value double")
    def run_adf_tests(batch: pd.Series) -> pd.DataFrame:
        results = [_dickey_fuller(np.asarray(series, float)) for series in batch]
        return pd.DataFrame(
            results,
            columns=["adf_status", "used_lag", "adf_stat", "p_value"],
            dtype=object,
        )

    # Marked nondeterministic only to stop the optimizer from duplicating this expensive UDF in downstream filters.
    results_df = packed_df.withColumn(
        "_test", run_adf_tests.asNondeterministic()(values_col)
    )
    is_stationary = coalesce(col("p_value") < SIGNIFICANCE, lit(False))
    stationarity_cols = {
        "is_stationary": is_stationary,
        "d": when(is_stationary, 0).otherwise(1),
    }
    return results_df.select(*packed_df.columns, "_test.*").withColumns(
        stationarity_cols
    )


def unit_root_p_value(statistic: float) -> float:
    """Return the p-value of an ADF statistic under the unit-root null hypothesis, rounded to six decimals."""
    if not _VALID_RANGE[0] <= statistic <= _VALID_RANGE[1]:
        return float(statistic > _VALID_RANGE[1])
    coefficients = (
        _SMALL_P_COEFFICIENTS
        if statistic <= _POLYNOMIAL_CUTOFF
        else _LARGE_P_COEFFICIENTS
    )
    return round(
        NormalDist().cdf(
            sum(coef * statistic**power for power, coef in enumerate(coefficients))
        ),
        6,
    )


def _dickey_fuller(series: np.ndarray) -> tuple:
    if len(series) < MIN_HOURS:
        return "short", None, None, None
    max_lag = math.ceil(12 * (len(series) / 100) ** 0.25)
    r_factor = _regression_qr_factor(series, max_lag)
    if np.any(
        np.abs(np.diag(r_factor))
        <= _COLLINEARITY_TOLERANCE * np.linalg.norm(r_factor, axis=0)
    ):
        return "degenerate", None, None, None

    # The regressions are nested, so one QR factorisation gives the residual sum of squares for every lag order.
    rss_by_lag = np.cumsum(r_factor[:1:-1, -1] ** 2)[::-1]
    best_lag = int(
        np.argmin(
            (len(series) - 1 - max_lag) * np.log(rss_by_lag)
            + 2 * np.arange(max_lag + 1)
        )
    )

    r_factor = _regression_qr_factor(series, best_lag)
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(
        len(series) - 1 - best_lag - (best_lag + 2)
    )
    statistic = float(
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    return "ok", best_lag, statistic, unit_root_p_value(statistic)


def _regression_qr_factor(series: np.ndarray, lags: int) -> np.ndarray:
    """Return R from the QR factorisation of the columns: constant, lagged level, lagged differences, difference."""
    windows = np.lib.stride_tricks.sliding_window_view(np.diff(series), lags + 1)[
        :, ::-1
    ]
    levels = series[lags:-1] - series[lags]
    r_factor = np.empty((0, lags + 3))
    for start in range(0, len(levels), _HOURS_PER_BLOCK):
        level = levels[start : start + _HOURS_PER_BLOCK]
        window = windows[start : start + _HOURS_PER_BLOCK]
        block = np.column_stack(
            [np.ones(len(level)), level, window[:, 1:], window[:, 0]]
        )
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
    return r_factor
