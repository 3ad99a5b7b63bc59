"""Batched Newton's method for maximising many smooth, low-dimensional functions with a vectorised objective."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np

MAX_ITERATIONS = 300
TOLERANCE = 1e-6

_FINITE_DIFFERENCE_STEP = 2e-4
_MAX_STEP_SIZE = 1.0
_DAMPING_FACTORS = (0.0, 1e-5, 1e-3, 1e-1)
_STEP_FACTORS = (1.8, 0.4, 0.1)
_SIDE_STEPS = (0.1, -0.1)
_RETREATS = (0.5, 1.5, 3.0)

# Takes function indices and a matrix of points per function; returns one row of objective values per function.
Objective = Callable[[np.ndarray, np.ndarray], np.ndarray]


def maximise(
    objective: Objective, initial_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find a local maximum of each function using damped Newton steps from its best initial point.

    Returns the final points and a convergence mask. Each function is optimised independently of the rest of the batch.
    """
    active = np.arange(len(initial_points))
    points = initial_points[
        active, _evaluate_objective(objective, active, initial_points).argmax(axis=1)
    ]
    if not points.size:
        return points, np.ones(len(points), bool)
    converged = np.zeros(len(points), bool)
    for _ in range(MAX_ITERATIONS):
        active, values, gradient, hessian = _finite_difference_derivatives(
            objective, active, points[active]
        )
        is_stalled = np.ones(len(active), bool)
        for steps in (
            _newton_steps(gradient, hessian),
            _steps_toward_zero(points[active]),
        ):
            pending = active[is_stalled]
            candidates = points[pending, None] + steps[is_stalled]
            gains = (
                _evaluate_objective(objective, pending, candidates)
                - values[is_stalled, None]
            )
            improved = gains.max(axis=1) >= TOLERANCE
            points[pending[improved]] = candidates[
                improved, gains[improved].argmax(axis=1)
            ]
            is_stalled[np.flatnonzero(is_stalled)[improved]] = False
        converged[active[is_stalled]] = True
        if not len(active := active[~is_stalled]):
            break
    return points, converged


def _evaluate_objective(
    objective: Objective, function_idx: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Evaluate each function at its ``points``, returning ``-inf`` for non-finite values and linear algebra errors."""
    if not len(function_idx):
        return np.empty(points.shape[:2])
    try:
        with np.errstate(all="ignore"):
            values = objective(function_idx, points)
    except np.linalg.LinAlgError:
        if len(function_idx) == 1:
            return np.full(points.shape[:2], -np.inf)
        halves = zip(np.array_split(function_idx, 2), np.array_split(points, 2))
        return np.vstack([_evaluate_objective(objective, *half) for half in halves])
    return np.where(np.isfinite(values), values, -np.inf)


def _finite_difference_derivatives(
    objective: Objective, function_idx: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return function indices, values, gradients and Hessians, using central differences.

    Functions with any non-finite evaluation are omitted.
    """
    n_dims = points.shape[1]
    axes = np.eye(points.shape[1])
    centres = points[:, None]
    pairs = list(itertools.combinations(range(n_dims), 2))
    offsets = _FINITE_DIFFERENCE_STEP * np.vstack(
        [axes, *(axes[i] + axes[j] for i, j in pairs)]
    )
    stencil_values = _evaluate_objective(
        objective,
        function_idx,
        np.hstack([centres, centres + offsets, centres - offsets]),
    )
    is_finite = np.isfinite(stencil_values).all(axis=1)
    values, forward, backward = np.hsplit(
        stencil_values[is_finite], [1, 1 + len(offsets)]
    )
    second_derivs = (forward + backward - 2 * values) / _FINITE_DIFFERENCE_STEP**2
    hessian = second_derivs[:, :n_dims, None] * axes
    for (i, j), second_deriv in zip(pairs, second_derivs.T[n_dims:]):
        hessian[:, i, j] = hessian[:, j, i] = (
            second_deriv - second_derivs[:, i] - second_derivs[:, j]
        ) / 2
    return (
        function_idx[is_finite],
        values[:, 0],
        (forward - backward)[:, :n_dims] / (2 * _FINITE_DIFFERENCE_STEP),
        hessian,
    )


def _newton_steps(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return candidate ascent steps for several damping factors and step sizes.

    Also includes a step in each direction along the eigenvector with the largest eigenvalue, to escape saddle points.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    eigenvalues = np.abs(eigenvalues)[:, None]
    damped = (
        eigenvalues
        + eigenvalues.max(axis=2, keepdims=True) * np.array(_DAMPING_FACTORS)[:, None]
        + 1e-12
    )
    steps = (gradient[:, None] @ eigenvectors / damped) @ eigenvectors.mT
    steps /= np.maximum(1, np.abs(steps).max(axis=2, keepdims=True) / _MAX_STEP_SIZE)
    scaled_steps = np.array(_STEP_FACTORS)[:, None] * steps[:, :1]
    return np.hstack(
        [steps, scaled_steps, np.array(_SIDE_STEPS)[:, None] * eigenvectors.mT[:, -1:]]
    )


def _steps_toward_zero(points: np.ndarray) -> np.ndarray:
    """Return large steps towards zero along each axis, to escape plateaus where local steps find no improvement."""
    signed_axes = np.sign(points)[:, None] * np.eye(points.shape[1])
    return np.hstack([-step_size * signed_axes for step_size in _RETREATS])
