"""Apply the seasonal models to an Arrow batch with one complete daily series per row."""

from collections import defaultdict
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from pacewright.kernels import arma, stl

# The fields of `config.SeriesModel`, keyed by series name.
Models = dict[str, SimpleNamespace]

# Limit the daily values per stacked matrix so that intermediate arrays fit in the CPU cache.
_MAX_DAYS_PER_MATRIX = 16_000

_DOUBLES = pa.list_(pa.float64())
COMPONENTS_TYPE = pa.struct(
    {"seasonal": _DOUBLES, "trend": _DOUBLES, "remainder": _DOUBLES}
)
FIT_RESULT_TYPE = pa.struct(
    {**dict.fromkeys(arma.FitResult._fields, pa.float64()), "forecast": _DOUBLES}
)


def decompose(names: pa.Array, amounts: pa.Array, models: Models) -> pa.Array:
    """Return each series' STL components rounded to four decimal places, or null if it is too short."""
    results = [None] * len(names)
    for row_indices, series, model in _batch_series(names, amounts, models):
        seasonal, trend = _stl(series, model)
        components = np.stack([seasonal, trend, series - seasonal - trend], axis=1)
        # Adding zero normalizes a rounded -0.0 to 0.0.
        for row_idx, result in zip(row_indices, components.round(4) + 0.0):
            results[row_idx] = tuple(result)
    return pa.array(results, COMPONENTS_TYPE)


def fit_and_forecast(
    names: pa.Array, amounts: pa.Array, days: pa.Array, models: Models
) -> pa.Array:
    """Return each series' fitted parameters and forecast for the next `days`, or null if it is too short."""
    results = [None] * len(names)
    horizons = days.fill_null(0).to_numpy()
    for row_indices, series, model in _batch_series(names, amounts, models):
        forecast_steps = np.arange(horizons[row_indices].max())
        seasonal, _ = _stl(series, model)
        deseasonalized = series - seasonal
        if model.arma_lag is None:
            params, level = {}, deseasonalized[:, -1:]
        else:
            fit = arma.fit(deseasonalized, model.arma_lag)
            params = fit._asdict()
            level = arma.forecast(
                deseasonalized, model.arma_lag, fit, len(forecast_steps)
            )
        forecasts = level + seasonal[:, forecast_steps % model.period - model.period]
        for position, row_idx in enumerate(row_indices):
            results[row_idx] = {
                name: values[position] for name, values in params.items()
            }
            results[row_idx]["forecast"] = forecasts[position, : horizons[row_idx]]
    return pa.array(results, FIT_RESULT_TYPE)


def _stl(series: np.ndarray, model: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
    return stl.decompose(
        series, model.period, model.seasonal_span, model.trend_span, model.low_pass_span
    )


def _batch_series(
    names: pa.Array, amounts: pa.Array, models: Models
) -> Iterator[tuple[list[int], np.ndarray, SimpleNamespace]]:
    """Batch series with the same model and length into matrices for vectorized NumPy processing."""
    values = amounts.values.to_numpy()
    offsets = amounts.offsets.to_numpy()
    groups = defaultdict(list)
    for row_idx, (name, length) in enumerate(
        zip(names.to_pylist(), np.diff(offsets).tolist())
    ):
        if length >= models[name].min_history_days:
            groups[name, length].append(row_idx)
    for (name, length), row_indices in groups.items():
        batch_size = max(1, _MAX_DAYS_PER_MATRIX // length)
        for start in range(0, len(row_indices), batch_size):
            batch_indices = row_indices[start : start + batch_size]
            yield batch_indices, values[
                offsets[batch_indices, None] + np.arange(length)
            ], models[name]
