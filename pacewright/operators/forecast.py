"""Fit seasonal models to each account's time series in parallel.

`series_df` always has one row per series, as returned by `series.pack_series`. The Python UDFs only
process the arrays of amounts; dates, fallbacks and error metrics are native Spark expressions.
"""

from collections.abc import Mapping
from dataclasses import asdict
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pacewright.config import MODELS, SeriesModel
from pacewright.functions.dates import day_range, days_left, previous_month_start
from pacewright.functions.numbers import (
    array_money_sum,
    array_sum,
    finite_or_null,
    safe_divide,
    zero_below,
)
from pacewright.kernels import series as kernel
from pacewright.operators.series import SERIES_KEY

Models = Mapping[str, SeriesModel]


def decompose(series_df: DataFrame, models: Models = MODELS) -> DataFrame:
    """Decompose each series with enough history into daily seasonal, trend and remainder components.

    `spread` is the root mean square of all the series' remainders.
    """
    first_day = F.date_sub("as_of", F.size("amounts") - 1)
    components = _run_kernel(
        kernel.decompose, kernel.COMPONENTS_TYPE, models, F.col("amounts")
    )
    arrays_df = series_df.where(_has_min_history(models)).select(
        *SERIES_KEY,
        day_range(first_day, "as_of").alias("dates"),
        F.col("amounts").alias("amount"),
        components.alias("components"),
    )
    squares = F.transform(
        "components.remainder", lambda remainder: remainder * remainder
    )
    spread = F.sqrt(array_sum(squares) / F.size("amount")).alias("spread")
    days = F.arrays_zip("dates", "amount", *kernel.COMPONENTS_TYPE.names)
    return arrays_df.select("*", "components.*", spread).select(
        *SERIES_KEY, F.inline(days), "spread"
    )


def find_outliers(
    decomposed_df: DataFrame, score_threshold: float = 3.0, tolerance: float = 0.01
) -> DataFrame:
    """Return the days whose absolute remainder exceeds both `tolerance` and `score_threshold * spread`."""
    remainder = F.col("remainder")
    is_outlier = (F.abs(remainder) > score_threshold * F.col("spread")) & (
        F.abs(remainder) > tolerance
    )
    return decomposed_df.where(is_outlier).select(
        *SERIES_KEY,
        "dates",
        "amount",
        "remainder",
        safe_divide(remainder, "spread").alias("score"),
        F.when(remainder > 0, "high").otherwise("low").alias("direction"),
    )


def fit_models(series_df: DataFrame, models: Models = MODELS) -> DataFrame:
    """Fit an ARMA model to each eligible series and return its parameters and log-likelihood.

    A series that is constant after seasonal adjustment cannot be fitted and is marked "flat".
    """
    lag = _model_field(models, "arma_lag")
    log_likelihood = finite_or_null("fit.log_likelihood")
    return (
        series_df.where(lag.isNotNull() & _has_min_history(models))
        .withColumn("fit", _fit(F.col("amounts"), F.lit(0), models))
        .select(
            *SERIES_KEY,
            F.size("amounts").alias("history_days"),
            lag.alias("model_lag"),
            F.when(log_likelihood.isNull(), "flat").otherwise("fitted").alias("status"),
            "fit.mu",
            "fit.phi",
            "fit.theta",
            "fit.sigma2",
            log_likelihood.alias("log_likelihood"),
        )
    )


def with_forecast(
    series_df: DataFrame, models: Models = MODELS, days: Column | None = None
) -> DataFrame:
    """Add `forecast` and `method` columns for a horizon of `days`, by default through month end.

    A series with too little history or an unusable fit falls back to repeating its last value,
    so it does not block other series. Forecasts are never negative.
    """
    days = days_left("as_of") if days is None else days
    model_forecast = F.col("fit.forecast")
    is_usable = F.forall(
        model_forecast, lambda value: finite_or_null(value).isNotNull()
    )
    naive_forecast = F.array_repeat(F.element_at("amounts", -1).cast("double"), days)
    values = F.when(is_usable, model_forecast).otherwise(naive_forecast)
    zero_threshold = _model_field(models, "smallest_forecast")
    return series_df.withColumn(
        "fit", _fit(F.when(days > 0, F.col("amounts")), days, models)
    ).select(
        *series_df.columns,
        F.when(is_usable, "model").otherwise("last_value").alias("method"),
        F.transform(values, lambda value: zero_below(value, zero_threshold)).alias(
            "forecast"
        ),
    )


def explode_forecasts(
    forecasts_df: DataFrame, value_name: str = "forecast"
) -> DataFrame:
    """Explode the output of `with_forecast` into one row per series and forecast day."""
    return forecasts_df.select(
        "*", F.posexplode("forecast").alias("position", "value")
    ).select(
        *SERIES_KEY,
        F.date_add("as_of", F.col("position") + 1).alias("dates"),
        F.size("amounts").alias("history_days"),
        "method",
        F.col("value").alias(value_name),
    )


def split_holdout(series_df: DataFrame, cutoff: Column, days: Column) -> DataFrame:
    """Truncate each series at `cutoff` and hold out the next `days` values as `actual`.

    Series that start after the cutoff are dropped.
    """
    train_size = F.size("amounts") - F.datediff("as_of", cutoff)
    return series_df.where(train_size > 0).withColumns(
        {
            "as_of": cutoff,
            "amounts": F.slice("amounts", 1, F.greatest(train_size, F.lit(0))),
            "actual": F.slice("amounts", train_size + 1, days),
        }
    )


def backtest(
    series_df: DataFrame, models: Models = MODELS, cutoff_day: int = 20
) -> DataFrame:
    """Backtest the models on the days of last month after `cutoff_day`.

    `mae` is the mean absolute daily error; `naive_mae` is the same metric for a last-value baseline.
    """
    cutoff = F.date_add(previous_month_start("as_of"), cutoff_day - 1)
    split_df = split_holdout(series_df, cutoff, days_left(cutoff)).where(
        _has_min_history(models)
    )
    test_days = F.size("actual")
    last_value = zero_below(F.element_at("amounts", -1).cast("double"))

    def mean_absolute_error(predicted: Column) -> Column:
        errors = F.zip_with(
            predicted, "actual", lambda value, actual: F.abs(value - actual)
        )
        return array_sum(errors) / test_days

    return with_forecast(split_df, models).select(
        *SERIES_KEY,
        F.col("as_of").alias("cutoff"),
        test_days.alias("test_days"),
        array_money_sum("actual").alias("actual_total"),
        mean_absolute_error(F.array_repeat(last_value, test_days)).alias("naive_mae"),
        array_sum("forecast").alias("forecast_total"),
        mean_absolute_error(F.col("forecast")).alias("mae"),
    )


def _model_field(models: Models, field: str) -> Column:
    entries = [
        F.lit(value)
        for name in models
        for value in (name, getattr(models[name], field))
    ]
    return F.create_map(*entries)[F.col("series")]


def _has_min_history(models: Models) -> Column:
    return F.size("amounts") >= _model_field(models, "min_history_days")


def _fit(amounts: Column, days: Column, models: Models) -> Column:
    return _run_kernel(
        kernel.fit_and_forecast, kernel.FIT_RESULT_TYPE, models, amounts, days
    )


def _run_kernel(
    kernel_fn, result_type: pa.DataType, models: Models, amounts: Column, *args: Column
) -> Column:
    plain_models = {
        name: SimpleNamespace(**asdict(model)) for name, model in models.items()
    }

    def seasonal_model(*columns: pa.Array) -> pa.Array:
        return kernel_fn(*columns, plain_models)

    # The UDF is deterministic. Marking it nondeterministic stops the optimizer from duplicating the
    # call in a filter, which would fit every series twice.
    model_udf = F.arrow_udf(
        seasonal_model, from_arrow_type(result_type)
    ).asNondeterministic()
    return model_udf("series", amounts.cast("array<double>"), *args)
