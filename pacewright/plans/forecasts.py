"""Jobs that prepare and validate daily time series and forecast them to month end."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import DEFAULTS, PERIOD_KINDS, PeriodKind, Settings
from pacewright.operators import curves, forecast, outlook, series
from pacewright.plans.inputs import Inputs, union_period_kinds
from pacewright.sinks.outputs import Outputs


def training_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each account's gap-filled daily series of spend, ad revenue and organic revenue."""
    return series.fill_gaps(Inputs(spark, data_dir, settings).history()).drop("as_of")


def series_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the missing date ranges that are zero-filled before forecasting."""
    return series.find_gaps(Inputs(spark, data_dir, settings).history())


def extract_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days where the detail rows used for KPIs do not match the history used for the curve."""
    inputs = Inputs(spark, data_dir, settings)
    return series.find_history_mismatches(
        inputs.history(), inputs.day_totals(), inputs.calendar()
    )


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each series of at least 62 days into 31-day seasonality, trend and residual."""
    return forecast.decompose(Inputs(spark, data_dir, settings).packed_series()).drop(
        "spread"
    )


def series_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag days that deviate sharply from trend and seasonality and may distort the forecast."""
    return forecast.find_outliers(
        forecast.decompose(Inputs(spark, data_dir, settings).packed_series())
    )


def forecast_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast daily spend to month end by extending its seasonal component at the latest level."""
    return _forecast_series(Inputs(spark, data_dir, settings), "spend")


def forecast_ad_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast daily ad revenue to month end from its seasonal component plus an ARMA model at lag 31."""
    return _forecast_series(Inputs(spark, data_dir, settings), "ad_price")


def forecast_organic_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast daily organic revenue to month end from its seasonal component plus an ARMA model."""
    return _forecast_series(Inputs(spark, data_dir, settings), "or_price")


def forecast_model_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each account's ad and organic revenue models and store their parameters for inspection.

    Writes `forecast_models`.
    """
    packed_series = Inputs(spark, data_dir, settings).packed_series(
        "ad_price", "or_price"
    )
    models_table = Outputs(spark, settings).table("forecast_models")
    models_table.replace_all(forecast.fit_models(packed_series))
    return models_table.read()


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the models on the end of last month, using the 20th as the cutoff."""
    return forecast.backtest(Inputs(spark, data_dir, settings).packed_series())


def month_curve_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each open month's daily and cumulative curve from actuals followed by forecasts."""
    inputs = Inputs(spark, data_dir, settings)
    curve = curves.build_forecast_curve(inputs.packed_series(), inputs.calendar())
    return curve.select(
        "account_id", "dates", "is_forecast", "actual_price", *curves.CURVE_COLUMNS
    )


def month_curve_actual(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily and cumulative curve from actuals for each extract that has no history."""
    inputs = Inputs(spark, data_dir, settings)

    def build_curve(kind: PeriodKind) -> DataFrame:
        curve = curves.build_actual_curve(
            inputs.extract(kind), inputs.calendar(kind), kind, settings.labels
        )
        return curve.select("account_id", "dates", *curves.CURVE_COLUMNS)

    return union_period_kinds(PERIOD_KINDS, build_curve)


def expected_pace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of month-end spend and revenue that each account should have reached."""
    return Inputs(spark, data_dir, settings).pace()


def month_end_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each account's month-end totals and compare them with its plan."""
    inputs = Inputs(spark, data_dir, settings)
    curve = curves.build_forecast_curve(inputs.packed_series(), inputs.calendar())
    return curves.project_month_end(curve, inputs.plan(), settings.labels)


def target_reach_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the dates on which each account exhausts its budget and reaches its revenue target."""
    inputs = Inputs(spark, data_dir, settings)
    curve = curves.build_forecast_curve(inputs.packed_series(), inputs.calendar())
    return curves.find_target_reach_dates(curve, inputs.plan(), settings.labels)


def target_hit_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each account's 80% interval for month-end revenue and its probability of meeting plan."""
    inputs = Inputs(spark, data_dir, settings)
    intervals = outlook.estimate_revenue_interval(
        inputs.packed_series(), inputs.calendar()
    )
    return outlook.with_hit_probability(intervals, inputs.plan(), settings.labels)


def _forecast_series(inputs: Inputs, name: str) -> DataFrame:
    forecasts = forecast.with_forecast(inputs.packed_series(name))
    return forecast.explode_forecasts(forecasts, curves.DAILY_COLUMNS[name]).drop(
        "series"
    )
