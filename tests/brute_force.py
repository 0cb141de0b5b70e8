"""Brute-force reference implementations of the statistical methods, written from their definitions."""

import numpy as np

PERIOD = 31
SPANS = {"spend": (7, 61), "ad_price": (31, 49), "or_price": (31, 49)}


def loess(values: np.ndarray, span: int, positions) -> np.ndarray:
    """Fit a locally weighted linear regression at each position."""
    x = np.arange(len(values))
    fitted = []
    for position in positions:
        distance = np.abs(x - position)
        if span <= len(x):
            bandwidth = np.sort(distance)[span - 1]
        else:
            bandwidth = distance.max() + (span - len(x)) // 2
        sqrt_weight = np.sqrt(np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3)
        design = np.column_stack([sqrt_weight, sqrt_weight * (x - position)])
        fitted.append(np.linalg.lstsq(design, sqrt_weight * values, rcond=None)[0][0])
    return np.array(fitted)


def stl(
    values: np.ndarray, seasonal_span: int, trend_span: int
) -> tuple[np.ndarray, np.ndarray]:
    days = range(len(values))
    trend = np.zeros(len(values))
    for _ in range(5):
        cycles = np.empty(len(values) + 2 * PERIOD)
        for phase in range(PERIOD):
            subseries = (values - trend)[phase::PERIOD]
            cycles[phase::PERIOD] = loess(
                subseries, seasonal_span, range(-1, len(subseries) + 1)
            )
        low_pass = cycles
        for width in (PERIOD, PERIOD, 3):
            low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
        seasonal = cycles[PERIOD:-PERIOD] - loess(low_pass, 33, days)
        trend = loess(values - seasonal, trend_span, days)
    return seasonal, trend


def covariance(length: int, lag: int, phi: float, theta: float) -> np.ndarray:
    """Return the full covariance matrix of a stationary ARMA(1,1) series with unit-variance innovations."""
    steps, remainder = np.divmod(
        np.abs(np.subtract.outer(range(length), range(length))), lag
    )
    variance = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    first_autocovariance = (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    autocovariances = np.concatenate(
        [[variance], first_autocovariance * phi ** np.arange(length)]
    )
    return np.where(remainder, 0, autocovariances[steps])


def log_likelihood(
    z: np.ndarray, lag: int, mu: float, phi: float, theta: float, sigma2: float
) -> float:
    cov = sigma2 * covariance(len(z), lag, phi, theta)
    mahalanobis_sq = (z - mu) @ np.linalg.solve(cov, z - mu)
    return (
        -(len(z) * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + mahalanobis_sq) / 2
    )


def best_grid_likelihood(z: np.ndarray, lag: int) -> float:
    """Return the maximum log-likelihood from a grid search of phi and theta over -0.9, -0.8, ..., 0.9."""
    best = -np.inf
    for phi in np.arange(-9, 10) / 10:
        for theta in np.arange(-9, 10) / 10:
            inv_cov = np.linalg.inv(covariance(len(z), lag, phi, theta))
            mu = (inv_cov @ z).sum() / inv_cov.sum()
            sigma2 = (z - mu) @ inv_cov @ (z - mu) / len(z)
            best = max(best, log_likelihood(z, lag, mu, phi, theta, sigma2))
    return best


def conditional_forecast(
    z: np.ndarray, lag: int, mu: float, phi: float, theta: float, days: int
) -> np.ndarray:
    n_obs = len(z)
    cov = covariance(n_obs + days, lag, phi, theta)
    return mu + cov[n_obs:, :n_obs] @ np.linalg.solve(cov[:n_obs, :n_obs], z - mu)
