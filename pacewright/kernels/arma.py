"""Exact maximum likelihood estimation for z[t] - mu = phi (z[t-lag] - mu) + e[t] + theta e[t-lag].

Observations a multiple of `lag` apart form a subseries, and the subseries are independent. Let a be
a subseries' residuals under zero initial conditions. The unknown presample values add a normal term s
to the first residual, which decays as h[t] = (-theta)^t. So a = e + h s, with covariance
sigma2 (I + v h h'), where v = (phi + theta)^2 / (1 - phi^2). Its inverse and determinant have closed
forms, as do the optimal mu and sigma2. Only phi and theta are searched, on a fixed grid that is
then refined, so the fit is deterministic.

Series of equal length are processed as a batch, one per matrix row.
"""

from typing import NamedTuple

import numpy as np

# A series whose range is below this tolerance is treated as constant.
CONSTANT_SERIES_TOLERANCE = 0.001

_COEFFICIENT_BOUND = 0.999
_GRID_REFINEMENTS = 5
# To limit memory use, theta candidates are evaluated in chunks when series * thetas * days exceeds this.
_MAX_CELLS = 500_000


class FitResult(NamedTuple):
    """Fitted parameters, with one value per series. `log_likelihood` is NaN for a constant series."""

    mu: np.ndarray
    phi: np.ndarray
    theta: np.ndarray
    sigma2: np.ndarray
    log_likelihood: np.ndarray


def fit(series: np.ndarray, lag: int) -> FitResult:
    """Fit a stationary, invertible model to each row by maximum likelihood."""
    mean = series.mean(axis=1)
    centred = series - mean[:, None]
    origin = np.zeros((len(series), 1))
    best = _grid_search(
        centred, lag, origin + np.arange(-20, 21) / 20, origin + np.arange(-10, 11) / 10
    )
    for step in 0.05 / 2 ** np.arange(_GRID_REFINEMENTS):
        # Phi candidates are cheap to evaluate, and a wider range lets phi track theta along a likelihood ridge.
        phis = best.phi[:, None] + step / 4 * np.arange(-16, 17)
        best = _grid_search(
            centred, lag, phis, best.theta[:, None] + step * np.arange(-1, 2)
        )

    is_constant = np.ptp(series, axis=1) < CONSTANT_SERIES_TOLERANCE
    mu, phi, theta, sigma2 = np.where(is_constant, 0.0, best[:4])
    return FitResult(
        mean + mu,
        phi,
        theta,
        sigma2,
        np.where(is_constant, np.nan, best.log_likelihood),
    )


def forecast(
    series: np.ndarray, lag: int, model: FitResult, horizon: int
) -> np.ndarray:
    """Return each row's point forecasts for the next `horizon` days."""
    mu = model.mu[:, None]
    phi = model.phi[:, None]
    theta = model.theta[:, None]
    next_step = (
        phi * (series[:, -lag:] - mu)
        + theta * _estimate_innovations(series, lag, model)[:, -lag:]
    )
    steps, subseries_idx = np.divmod(np.arange(horizon), lag)
    return mu + phi**steps * next_step[:, subseries_idx]


def _estimate_innovations(series: np.ndarray, lag: int, model: FitResult) -> np.ndarray:
    """Return the conditional expectation of each innovation e[t], given the full series."""
    n_series, length = series.shape
    phi = model.phi[:, None, None]
    theta = model.theta[:, None, None]
    observed_mask = _reshape_by_lag(np.ones(length), lag)
    filtered = _invert_moving_average(
        _reshape_by_lag(series - model.mu[:, None], lag), theta
    )
    residuals = filtered - phi * _shift_one_step(filtered)
    decay = _decay_weights(theta, len(observed_mask)) * observed_mask
    v = _presample_variance(phi, theta)
    projection = (decay * residuals).sum(axis=1, keepdims=True)
    presample_term = (
        v * projection / (1 + v * (decay * decay).sum(axis=1, keepdims=True))
    )
    return (residuals - decay * presample_term).reshape(n_series, -1)[:, :length]


def _grid_search(
    centred: np.ndarray, lag: int, phis: np.ndarray, thetas: np.ndarray
) -> FitResult:
    """Select the candidate (phi, theta) pair with the highest likelihood for each row."""
    n_series, length = centred.shape
    if thetas.shape[1] > 1 and thetas.size * length > _MAX_CELLS:
        lower_fit, upper_fit = (
            _grid_search(centred, lag, phis, chunk)
            for chunk in np.array_split(thetas, 2, axis=1)
        )
        return FitResult(
            *np.where(
                upper_fit.log_likelihood > lower_fit.log_likelihood,
                upper_fit,
                lower_fit,
            )
        )

    phi = phis.clip(-_COEFFICIENT_BOUND, _COEFFICIENT_BOUND)[:, None, :]
    theta = thetas.clip(-_COEFFICIENT_BOUND, _COEFFICIENT_BOUND)[:, :, None]
    observed_mask = _reshape_by_lag(np.ones(length), lag)
    decay = _decay_weights(theta[..., None], len(observed_mask))

    # The residuals are (x - phi x') - mu (c - phi c') for these four vectors, so their inner
    # products give the likelihood of any phi without another pass over the series.
    x = _invert_moving_average(_reshape_by_lag(centred, lag)[:, None], theta[..., None])
    c = np.broadcast_to(decay.cumsum(axis=-2), x.shape)
    basis = (
        np.stack([x, _shift_one_step(x), c, _shift_one_step(c)], axis=2) * observed_mask
    )
    forms = _quadratic_forms(basis.reshape(*basis.shape[:3], -1), phi)

    # Correct for the unknown presample values. The subseries have at most two distinct lengths.
    projection = (decay[:, :, None].swapaxes(-1, -2) @ basis)[..., 0, :]
    v = _presample_variance(phi, theta)
    subseries_sizes = observed_mask.sum(axis=0).astype(int)
    log_determinant = 0.0
    for size, n_subseries in zip(*np.unique(subseries_sizes, return_counts=True)):
        determinant = 1 + v * (decay[:, :, :size] ** 2).sum(axis=2)
        forms -= (
            v
            / determinant
            * _quadratic_forms(projection * (subseries_sizes == size), phi)
        )
        log_determinant += n_subseries * np.log(determinant)

    xx, xc, cc = forms
    with np.errstate(all="ignore"):
        mu = xc / cc
        sigma2 = (xx - mu * xc) / length
        loglik = -0.5 * (length * (np.log(2 * np.pi * sigma2) + 1) + log_determinant)
    best_idx = (
        np.where(np.isfinite(loglik), loglik, -np.inf)
        .reshape(n_series, -1)
        .argmax(axis=1)
    )
    row, (t, p) = np.arange(n_series), np.divmod(best_idx, phi.shape[-1])
    return FitResult(
        mu[row, t, p],
        phi[row, 0, p],
        theta[row, t, 0],
        sigma2[row, t, p],
        loglik[row, t, p],
    )


def _quadratic_forms(basis: np.ndarray, phi: np.ndarray) -> np.ndarray:
    """Compute the inner products xx, xc and cc of x = b0 - phi b1 and c = b2 - phi b3 for each phi."""
    gram = np.moveaxis(basis @ basis.swapaxes(-1, -2), (-2, -1), (0, 1))[..., None]
    i, j = np.array([0, 0, 2]), np.array([0, 2, 2])
    return gram[i, j] - phi * (
        gram[i + 1, j] + gram[i, j + 1] - phi * gram[i + 1, j + 1]
    )


def _presample_variance(phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    return (phi + theta) ** 2 / (1 - phi**2)


def _reshape_by_lag(values: np.ndarray, lag: int) -> np.ndarray:
    """Reshape the last axis into one column per subseries, zero-padding the final step."""
    *batch_shape, length = values.shape
    return np.append(values, np.zeros((*batch_shape, -length % lag)), axis=-1).reshape(
        *batch_shape, -1, lag
    )


def _shift_one_step(subseries: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.zeros_like(subseries[..., :1, :]), subseries[..., :-1, :]], axis=-2
    )


def _decay_weights(theta: np.ndarray, steps: int) -> np.ndarray:
    return np.where(np.arange(steps)[:, None] == 0, 1.0, -theta).cumprod(axis=-2)


def _invert_moving_average(subseries: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Solve u[t] = subseries[t] - theta u[t-1] by recursive doubling."""
    filtered = subseries + np.zeros_like(theta)
    offset, factor = 1, -theta
    while offset < filtered.shape[-2]:
        filtered[..., offset:, :] += factor * filtered[..., :-offset, :]
        offset, factor = 2 * offset, factor * factor
    return filtered
