"""Tests for the STL and ARMA kernels against brute-force reference implementations."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from pacewright.kernels import arma, stl
from pacewright.kernels.series import decompose, fit_and_forecast
from pacewright.kernels.unpack import csv_pieces, cut_files, workbook_pieces
from tests import brute_force


def simulate_series(
    num_series: int, length: int, lag: int, phi: float, theta: float
) -> np.ndarray:
    noise = np.random.default_rng(length).normal(
        scale=20, size=(num_series, length + 60 * lag)
    )
    series = np.zeros_like(noise)
    for day in range(lag, noise.shape[1]):
        series[:, day] = (
            phi * series[:, day - lag] + noise[:, day] + theta * noise[:, day - lag]
        )
    return 500 + series[:, -length:]


@pytest.mark.parametrize("length", [62, 63, 92, 217, 260])
@pytest.mark.parametrize("spans", [(7, 61), (31, 49)])
def test_stl_matches_pointwise_reference(length, spans):
    series = simulate_series(1, length, 1, 0.9, 0)
    seasonal, trend = stl.decompose(series, 31, *spans, 33)
    np.testing.assert_allclose(
        [seasonal[0], trend[0]], brute_force.stl(series[0], *spans), atol=1e-8
    )


@pytest.mark.parametrize("lag", [1, 31])
@pytest.mark.parametrize(
    ("length", "phi", "theta"), [(62, 0, 0), (70, 0.98, -0.7), (95, -0.6, -0.95)]
)
def test_arma_matches_full_covariance_reference(lag, length, phi, theta):
    series = simulate_series(1, length, lag, phi, theta)
    fit = arma.fit(series, lag)
    *parameters, log_likelihood = (field[0] for field in fit)

    assert log_likelihood == pytest.approx(
        brute_force.log_likelihood(series[0], lag, *parameters), abs=1e-6
    )
    assert log_likelihood >= brute_force.best_grid_likelihood(series[0], lag) - 1e-6
    expected = brute_force.conditional_forecast(
        series[0], lag, *parameters[:3], days=40
    )
    np.testing.assert_allclose(
        arma.forecast(series, lag, fit, 40)[0], expected, rtol=1e-8
    )


@pytest.mark.parametrize("lag", [1, 31])
def test_arma_recovers_simulated_parameters(lag):
    fit = arma.fit(simulate_series(1, 30_000, lag, 0.63, 0.27), lag)
    np.testing.assert_allclose([fit.phi[0], fit.theta[0]], [0.63, 0.27], atol=0.02)
    np.testing.assert_allclose([fit.mu[0], fit.sigma2[0]], [500, 400], rtol=0.03)


@pytest.mark.parametrize("lag", [1, 31])
def test_arma_fit_is_finite_and_stationary_for_edge_cases(lag):
    days = np.arange(93.0)
    edge_cases = np.array(
        [days, 1e15 * (days == 92), 1e12 + days % 2, 0.002 * (days == 0)]
    )
    fit = arma.fit(edge_cases, lag)
    assert (
        np.isfinite(fit).all()
        and np.isfinite(arma.forecast(edge_cases, lag, fit, 31)).all()
    )
    assert (np.abs([fit.phi, fit.theta]) < 1).all() and (fit.sigma2 > 0).all()


def test_arma_fits_mean_only_model_to_flat_series():
    flat_series = np.array([np.zeros(62), 7 + np.arange(62) % 2 * 0.0008])
    fit = arma.fit(flat_series, 1)
    np.testing.assert_allclose(
        fit, [[0, 7.0004], [0, 0], [0, 0], [0, 0], [np.nan, np.nan]]
    )


@pytest.mark.parametrize("lag", [1, 31])
def test_batched_results_match_single_series_results(lag):
    series = simulate_series(9, 140, lag, 0.2, -0.2)
    for kernel in (
        lambda batch: arma.fit(batch, lag),
        lambda batch: stl.decompose(batch, 31, 31, 49, 33),
    ):
        np.testing.assert_array_equal(
            np.array(kernel(series))[:, 4:5], kernel(series[4:5])
        )


def test_kernels_unpickle_without_package_installed():
    executor_script = "import pickle, sys; sys.modules['pacewright'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        [decompose, fit_and_forecast, cut_files, csv_pieces, workbook_pieces]
    )
    subprocess.run([sys.executable, "-c", executor_script], input=payload, check=True)
