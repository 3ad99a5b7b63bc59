import numpy as np
import pytest

from ledgersift.operators import arma, newton

ORDERS = [(2, 0), (2, 2)]


def generate_seasonal_volume(rng, hours):
    return rng.poisson(20 + 10 * np.sin(np.arange(hours) * np.pi / 12))


def test_batched_fit_matches_individual_fits():
    rng = np.random.default_rng(18)
    series = [
        generate_seasonal_volume(rng, 150),
        None,
        rng.poisson(5, 150),
        np.resize([3, 8], 150),
        generate_seasonal_volume(rng, 120),
    ]
    series, diff_orders = [*series, np.arange(150), rng.poisson(5, 150)], [
        0,
        1,
        0,
        0,
        0,
        1,
        1,
    ]
    individual_fits = [
        arma.fit_orders([values], [d], ORDERS, 48)[0]
        for values, d in zip(series, diff_orders)
    ]
    np.testing.assert_equal(
        arma.fit_orders(series, diff_orders, ORDERS, 48), individual_fits
    )
    assert [models is None for models in individual_fits] == [
        values is None for values in series
    ]


def test_equal_length_series_share_solver_calls(monkeypatch):
    values = generate_seasonal_volume(np.random.default_rng(19), 150)
    calls = []
    original_solve = arma._solve
    monkeypatch.setattr(
        arma, "_solve", lambda *args: calls.append(1) or original_solve(*args)
    )
    arma.fit_orders([values], [0], ORDERS, 48)
    single_series_calls = len(calls)
    arma.fit_orders([values] * 20, [0] * 20, ORDERS, 48)
    assert len(calls) == 2 * single_series_calls


def test_numerical_failure_stops_only_the_affected_optimization():
    def objective(function_ids, points):
        if 1 in function_ids:
            raise np.linalg.LinAlgError
        return -((points - function_ids[:, None, None]) ** 2).sum(axis=2)

    points, converged = newton.maximise(objective, np.full((3, 1, 2), 0.5))
    assert list(converged) == [True, False, True] and list(
        points[:, 0]
    ) == pytest.approx([0, 0.5, 2], abs=1e-3)
    assert not newton.maximise(
        lambda _, points: np.full(points.shape[:2], np.nan), np.zeros((2, 1, 2))
    )[1].any()
