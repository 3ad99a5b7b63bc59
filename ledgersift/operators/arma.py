"""Numerical ARMA routines for forecasting tasks: exact Gaussian likelihood, maximum likelihood fits and forecasts.

The likelihood follows Ljung and Box (1979): residuals are computed conditional on a zero initial state, and the effect
of the unknown initial state is then regressed out. Unlike a Kalman filter, this needs no loop over time steps, so a
whole batch of candidate coefficients is scored in a few vectorized operations. Series of equal length are batched
together but fitted independently: a series gets the same model regardless of what else is in its batch.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ledgersift.operators.newton import maximise

_LARGEST_PARTIAL = 1 - 1e-7

# Minimum peak-to-mean spectral power ratio for detecting seasonality. White noise rarely reaches it.
_CYCLE_PROMINENCE = 15

# (AR, MA) root radii for the initial guesses at the detected seasonal frequency.
_CYCLE_RADII = ((0.99, 0.9), (0.999, 0.97), (0.9999, 0.99))

# Batch sizes in hourly observations: the total across series optimized together, and the total across candidates
# whose residuals are processed in the CPU cache at once.
_HOURS_IN_STEP = 2**18
_HOURS_AT_ONCE = 2**15
_BUFFERED_VALUES = 64


class ArmaSolution(NamedTuple):
    """ARMA parameters and fit statistics. For a batch, every field has leading (series, model) axes."""

    ar: np.ndarray
    ma: np.ndarray
    mu: np.ndarray
    sigma2: np.ndarray
    loglik: np.ndarray
    last_residuals: np.ndarray
    prior: np.ndarray
    information: np.ndarray


def fit_orders(
    series: Sequence[np.ndarray | None],
    diff_orders: Sequence[int],
    orders: list[tuple[int, int]],
    horizon: int,
) -> list[list[dict] | None]:
    """Fit ARIMA(p, d, q) to every series for each of the ascending ``orders``, and forecast with each model.

    ``diff_orders`` gives ``d`` for each series; a mean is fitted only when ``d`` is 0. A None series maps to None.
    """
    groups, models = {}, [None] * len(series)
    for idx, (values, d) in enumerate(zip(series, diff_orders, strict=True)):
        if values is not None:
            groups.setdefault((len(values), d), []).append(idx)
    for (length, d), indices in groups.items():
        for chunk in _chunk_slices(len(indices), _HOURS_IN_STEP // length):
            fitted = _fit_batch(
                np.array([series[idx] for idx in indices[chunk]], float),
                d,
                orders,
                horizon,
            )
            for idx, series_models in zip(indices[chunk], fitted):
                models[idx] = series_models
    return models


def _fit_batch(
    series: np.ndarray, d: int, orders: list[tuple[int, int]], horizon: int
) -> list[list[dict]]:
    differenced = np.diff(series, d)
    means = differenced.mean(axis=1) if d == 0 else np.zeros(len(series))
    demeaned = differenced - means[:, None]
    models = [[] for _ in series]
    for solutions, converged in _best_solutions(demeaned, orders, with_mean=d == 0):
        for idx, (values, mean) in enumerate(zip(series, means)):
            best = ArmaSolution(*(field[idx, 0] for field in solutions))
            forecasts, variance = _forecast(demeaned[idx], best, d, horizon)
            forecasts += mean
            for diff_order in reversed(range(d)):
                forecasts = np.diff(values, diff_order)[-1] + np.cumsum(forecasts)
            models[idx].append(
                {
                    "ar": best.ar,
                    "ma": best.ma,
                    "mu": mean + best.mu,
                    "sigma2": best.sigma2,
                    "n_obs": differenced.shape[1],
                    "loglik": best.loglik,
                    "converged": bool(converged[idx]),
                    "forecasts": forecasts,
                    "errors": np.sqrt(variance),
                }
            )
    return models


def _best_solutions(
    series: np.ndarray, orders: list[tuple[int, int]], with_mean: bool
) -> Iterator[tuple[ArmaSolution, np.ndarray]]:
    """Yield the maximum likelihood solutions and convergence flags for each order.

    Each search is warm-started from the fitted nested models, so a larger order never fits worse than they do.
    """
    seasonal_guesses = np.zeros((len(series), len(_CYCLE_RADII), 2, 2))
    for idx, values in enumerate(series):
        seasonal_guesses[idx] = _seasonal_initial_guesses(values) or 0.0
    guesses = [np.zeros((2, len(series), 0)), *seasonal_guesses.transpose(1, 2, 0, 3)]
    for p, q in orders:
        solve = functools.partial(_solve, p, with_mean)
        nested_guesses = [
            (ar, ma) for ar, ma in guesses if ar.shape[1] <= p and ma.shape[1] <= q
        ]
        initial_points = np.stack(
            [
                np.hstack([_pad_coefficients(ar, p), _pad_coefficients(ma, q)])
                for ar, ma in nested_guesses
            ],
            axis=1,
        )
        best, converged = maximise(
            lambda indices, points, solve=solve: solve(series[indices], points).loglik,
            initial_points,
        )
        guesses.append((best[:, :p], best[:, p:]))
        yield solve(series, best[:, None]), converged


def _seasonal_initial_guesses(values: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Return initial guesses whose AR and MA roots nearly cancel at a dominant frequency, such as a daily cycle.

    These speed up convergence on seasonal series.
    """
    power = np.abs(np.fft.rfft(values, 8 * len(values))) ** 2
    if power.max() < _CYCLE_PROMINENCE * power.mean():
        return []
    cosine = np.cos(np.pi * power.argmax() / (len(power) - 1))
    return [
        tuple(np.arctanh([2 * r * cosine / (1 + r * r), -r * r]) for r in radii)
        for radii in _CYCLE_RADII
    ]


def _to_stationary_coefficients(points: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to stationary coefficients via partial autocorrelations (Jones, 1980)."""
    coefficients = _LARGEST_PARTIAL * np.tanh(points)
    for lag in range(1, points.shape[-1]):
        coefficients[..., :lag] -= (
            coefficients[..., lag, None] * coefficients[..., lag - 1 :: -1]
        )
    return coefficients


def _solve(
    p: int, with_mean: bool, series: np.ndarray, points: np.ndarray
) -> ArmaSolution:
    """Compute the maximum likelihood mean and variance for each series at each of its candidate ``points``.

    Each point holds ``p`` unconstrained AR parameters followed by the MA parameters.
    """
    ar = _to_stationary_coefficients(points[..., :p])
    ma = -_to_stationary_coefficients(points[..., p:])
    n = series.shape[1]
    order = max(ar.shape[2], ma.shape[2], 1)
    prior = _stationary_covariance(
        _pad_coefficients(ar, order), _pad_coefficients(ma, order)
    )

    first_idx_by_ma = {}
    first_indices = [
        first_idx_by_ma.setdefault(ma[:, model].tobytes(), model)
        for model in range(ma.shape[1])
    ]
    unique_idx, inverse_idx = np.unique(first_indices, return_inverse=True)
    factors = _inverse_factors(ma[:, unique_idx], n)
    chunk_results = (
        _regress_out_initial_state(
            *_conditional_residuals(
                series[chunk], ar[chunk], factors[:, chunk], inverse_idx, order
            ),
            inverse_idx,
            prior[chunk],
        )
        for chunk in _chunk_slices(
            len(series), _HOURS_AT_ONCE // (n * len(inverse_idx))
        )
    )
    with np.errstate():
        # Shrink the buffer: NumPy copies every row shorter than it, which costs more than the arithmetic.
        np.setbufsize(_BUFFERED_VALUES)
        information, cross_products, last_residuals = map(
            np.concatenate, zip(*chunk_results)
        )

    # Estimate the mean by regressing the series' residuals on the residuals of a constant 1.
    mu = (
        cross_products[..., 0, 1] / cross_products[..., 1, 1]
        if with_mean
        else np.zeros(points.shape[:2])
    )
    sigma2 = (cross_products[..., 0, 0] - mu * cross_products[..., 0, 1]) / n
    loglik = (
        -(n * (np.log(2 * np.pi * sigma2) + 1) + np.log(np.linalg.det(information))) / 2
    )
    return ArmaSolution(
        ar,
        ma,
        mu,
        sigma2,
        loglik,
        last_residuals[..., 0, :] - mu[..., None] * last_residuals[..., 1, :],
        prior,
        information,
    )


def _conditional_residuals(
    series: np.ndarray,
    ar: np.ndarray,
    factors: np.ndarray,
    place: np.ndarray,
    order: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals of each series and of a constant 1, and the effect of each initial state component.

    Residuals assume a zero initial state. The effects and ``factors`` are stored once per distinct MA polynomial, and
    ``place`` maps each model to the index of its polynomial.
    """
    n, shape = series.shape[1], factors.shape[1:3]
    filtered = np.broadcast_to(series[:, None, None], (*shape, 1, n))
    impulse_response = np.ones((*shape, 1, 1))
    for step, factor in enumerate(itertools.takewhile(np.any, factors)):
        filtered = _apply_lag_polynomial(filtered, factor, 2**step)
        impulse_response = _apply_lag_polynomial(
            _pad_coefficients(
                impulse_response,
                min(impulse_response.shape[-1] + factor.shape[-1] * 2**step, n),
            ),
            factor,
            2**step,
        )
    impulse_response = _pad_coefficients(impulse_response, n)
    initial_effects = np.zeros((*shape, order, n))
    for lag in range(order):
        initial_effects[..., lag, lag:] = impulse_response[..., 0, : n - lag]
    signals = np.concatenate([filtered, np.cumsum(impulse_response, axis=-1)], axis=2)
    return _apply_lag_polynomial(signals.take(place, axis=1), -ar), initial_effects


def _regress_out_initial_state(
    residuals: np.ndarray,
    initial_effects: np.ndarray,
    place: np.ndarray,
    prior: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Regress the initial state out of ``residuals`` in place.

    Returns the initial state's information matrix, the residual cross products and the last residuals.
    """
    order = prior.shape[-1]
    information = (
        np.eye(order)
        + (initial_effects @ initial_effects.mT).take(place, axis=1) @ prior
    )
    initial_effects = initial_effects.take(place, axis=1)
    weights = np.linalg.solve(information, initial_effects @ residuals.mT).mT
    initial_state = weights @ prior
    residuals -= initial_state @ initial_effects
    return (
        information,
        residuals @ residuals.mT + initial_state @ weights.mT,
        residuals[..., -order:].copy(),
    )


def _stationary_covariance(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve the discrete Lyapunov equation for the stationary state covariance, assuming unit innovation variance."""
    *batch_shape, order = ar.shape
    transition = _companion_matrix(ar)
    gain = (ar + ma)[..., None]
    kronecker = np.einsum("...ij,...kl->...ikjl", transition, transition).reshape(
        *batch_shape, order**2, order**2
    )
    flat_covariance = np.linalg.solve(
        np.eye(order**2) - kronecker, (gain * gain.mT).reshape(*batch_shape, -1, 1)
    )
    return flat_covariance.reshape(*batch_shape, order, order)


def _forecast(
    values: np.ndarray, model: ArmaSolution, d: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return point forecasts of the differenced series, and the error variances after integrating ``d`` times."""
    order = len(model.last_residuals)
    ar = _pad_coefficients(model.ar, order)
    ma = _pad_coefficients(model.ma, order)
    lagged_values = values[::-1][:order] - model.mu
    innovations = model.last_residuals[::-1]
    state = np.array(
        [
            ar[lag:] @ lagged_values[: order - lag]
            + ma[lag:] @ innovations[: order - lag]
            for lag in range(order)
        ]
    )
    transitions = [_companion_matrix(ar)] * (horizon - 1)
    loadings = np.array(
        list(itertools.accumulate(transitions, np.matmul, initial=np.eye(order)[0]))
    )
    forecasts = model.mu + loadings @ state
    impulse_response = np.r_[1.0, loadings[:-1] @ (ar + ma)]
    for _ in range(d):
        loadings = np.cumsum(loadings, axis=0)
        impulse_response = np.cumsum(impulse_response)

    # Uncertainty in the initial state matters only when an MA root is close to the unit circle.
    initial_loadings = loadings @ np.linalg.matrix_power(
        _companion_matrix(-ma), len(values)
    )
    initial_covariance = model.prior @ np.linalg.inv(model.information)
    variance = np.cumsum(impulse_response**2) + np.maximum(
        np.sum(initial_loadings @ initial_covariance * initial_loadings, axis=1), 0
    )
    return forecasts, model.sigma2 * np.maximum.accumulate(variance)


def _apply_lag_polynomial(
    signals: np.ndarray, coefficients: np.ndarray, stride: int = 1
) -> np.ndarray:
    """Apply the lag polynomial ``1 + c1 B^stride + c2 B^(2 stride) + ...`` along the last axis."""
    if not coefficients.shape[-1]:
        return signals.copy()
    result = np.empty(signals.shape)
    result[..., :stride] = 0.0
    np.multiply(
        coefficients[..., 0, None, None],
        signals[..., :-stride],
        out=result[..., stride:],
    )
    result += signals
    for power in range(2, min(coefficients.shape[-1], signals.shape[-1] // stride) + 1):
        # Zero each row's tail so that a single shifted addition on the flattened array does not leak across rows.
        lag = power * stride
        term = coefficients[..., power - 1, None, None] * signals
        term[..., -lag:] = 0.0
        result.ravel()[lag:] += term.ravel()[:-lag]
    return result


def _inverse_factors(coefficients: np.ndarray, n: int) -> np.ndarray:
    """Return polynomials with strides 1, 2, 4, ... whose product inverts ``_apply_lag_polynomial`` over ``n`` values.

    Uses the identity 1/P(B) = P(-B)/(P(B)P(-B)), whose denominator has only even powers. Once all of a series'
    coefficients have decayed to negligible values, its remaining factors are zero.
    """
    order = coefficients.shape[-1]
    signs = (-1.0) ** np.arange(1, order + 1)
    factors = np.zeros(((n - 1).bit_length(), *coefficients.shape))
    polynomial = _pad_coefficients(
        np.ones((*coefficients.shape[:2], 1, 1)), 2 * order + 1
    )
    for factor in factors:
        is_active = (
            np.abs(coefficients).max(axis=(1, 2), initial=0, keepdims=True) > 1e-16
        )
        if not is_active.any():
            break
        polynomial[..., 0, 1 : order + 1] = coefficients = is_active * coefficients
        factor[:] = signs * coefficients
        coefficients = _apply_lag_polynomial(polynomial, factor)[..., 0, 2::2]
    return factors


def _chunk_slices(total: int, size: int) -> list[slice]:
    """Split ``total`` items into consecutive slices of length ``size``, with a minimum length of 1."""
    return [
        slice(start, start + max(size, 1)) for start in range(0, total, max(size, 1))
    ]


def _companion_matrix(coefficients: np.ndarray) -> np.ndarray:
    order = coefficients.shape[-1]
    return np.eye(order, k=1) + _pad_coefficients(coefficients[..., None], order)


def _pad_coefficients(coefficients: np.ndarray, width: int) -> np.ndarray:
    padded = np.zeros((*coefficients.shape[:-1], width))
    padded[..., : coefficients.shape[-1]] = coefficients
    return padded
