"""Additive seasonal-trend decomposition by LOESS (Cleveland, Cleveland, McRae, Terpenning, 1990).

Series of equal length are processed together, one per matrix row. Time and memory are linear in
the series length.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

INNER_PASSES = 5


def decompose(
    series: np.ndarray,
    period: int,
    seasonal_span: int,
    trend_span: int,
    low_pass_span: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seasonal and trend components of each row, without robustness weights."""
    n_series, length = series.shape
    smooth_trend = _loess(length, trend_span)
    smooth_low_pass = _loess(length, low_pass_span)
    period_kernel = np.full(period, 1 / period)
    low_pass_kernel = np.convolve(
        np.convolve(period_kernel, period_kernel), np.full(3, 1 / 3)
    )

    # Each cycle-subseries is smoothed and extrapolated by one period at both ends.
    # The first `remainder` subseries have one more observation than the others.
    n_cycles, remainder = divmod(length, period)
    subseries_smoothers = [
        (
            positions[:, None] + period * np.arange(size + 2),
            _loess(size, seasonal_span, overhang=1),
        )
        for positions, size in [
            (np.arange(remainder), n_cycles + 1),
            (np.arange(remainder, period), n_cycles),
        ]
    ]

    trend = np.zeros_like(series)
    extended = np.empty((n_series, length + 2 * period))
    for _ in range(INNER_PASSES):
        detrended = series - trend
        for indices, smooth_subseries in subseries_smoothers:
            extended[:, indices] = smooth_subseries(
                detrended.take(indices[:, :-2], axis=1)
            )
        low_pass = smooth_low_pass(_moving_sum(extended, low_pass_kernel))
        seasonal = extended[:, period:-period] - low_pass
        trend = smooth_trend(series - seasonal)
    return seasonal, trend


def _loess(length: int, span: int, overhang: int = 0):
    """Build a local linear smoother with tricube weights for `length` evenly spaced points.

    Each fitted value is a fixed linear combination of its neighbours. Interior points all share
    the same kernel, so weights are only computed for a single window.
    """
    width = min(length, span)
    offset = np.arange(width) - np.arange(-overhang, width + overhang)[:, None]
    radius = np.abs(offset).max(axis=1, keepdims=True) + (span - width) // 2
    weights = (1 - (np.abs(offset) / radius) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    mean = (weights * offset).sum(axis=1, keepdims=True)
    variance = (weights * (offset - mean) ** 2).sum(axis=1, keepdims=True)
    weights *= 1 - mean * (offset - mean) / variance
    middle = overhang + width // 2

    def smooth(values: np.ndarray) -> np.ndarray:
        head = np.einsum("...w,pw->...p", values[..., :width], weights[:middle])
        tail = np.einsum("...w,pw->...p", values[..., -width:], weights[middle + 1 :])
        return np.concatenate(
            [head, _moving_sum(values, weights[middle]), tail], axis=-1
        )

    return smooth


def _moving_sum(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum(
        "...w,w->...", sliding_window_view(values, len(weights), axis=-1), weights
    )
