"""Business labels, publication periods, forecast models and run settings."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Labels:
    """Dimension values with a business meaning. They are matched exactly, without trimming."""

    paid_type: str = "广告"
    organic_type: str = "自然"
    organic_channel: str = "自然渠道"
    business_channel: str = "商务"
    core_region: str = "中东T1"
    # Label of the plan row that holds the monthly gross revenue target rather than a channel target.
    gross_line: str = "月流水"


LABELS = Labels()

# The three months compared in weekly and monthly extracts.
COMPARED_MONTHS = ("this_month", "last_month", "last_year_month")


@dataclass(frozen=True)
class PeriodKind:
    """A publication period (daily, weekly or monthly) and its extract categories for shared calculations.

    Attributes:
        name: Identifier used in tables and file names.
        title: Display name used in messages and publication directories.
        interval_days: Number of days between publications.
        dated_categories: Row categories whose latest date is the publication's as-of date.
        actuals_category: Row category that supplies the actuals curve for a month that is not forecast.
    """

    name: str
    title: str
    interval_days: int
    dated_categories: tuple[str, ...]
    actuals_category: str

    @property
    def table(self) -> str:
        return f"{self.name}_extract"


DAILY = PeriodKind("daily", "日报", 1, ("daily",), "spending")
WEEKLY = PeriodKind("weekly", "周报", 7, COMPARED_MONTHS, "this_month")
MONTHLY = PeriodKind("monthly", "月报", 31, COMPARED_MONTHS, "this_month")
PERIOD_KINDS = (DAILY, WEEKLY, MONTHLY)


@dataclass(frozen=True)
class SeriesModel:
    """Forecast parameters for a daily series, which is seasonally adjusted with STL and then modelled.

    Attributes:
        seasonal_span: Seasonal smoothing window, in seasonal cycles.
        trend_span: Trend smoothing window, in days.
        arma_lag: Lag of the ARMA(1,1) terms, or None for a random walk without drift.
        smallest_forecast: Forecasts below this threshold are set to 0.
        period: Seasonal period, in days.
        low_pass_span: Window, in days, of the low-pass filter that detrends the seasonal component.
        min_history_days: Minimum series length required to fit a model. Two full cycles are needed
            to separate seasonality from trend.
    """

    seasonal_span: int
    trend_span: int
    arma_lag: int | None
    smallest_forecast: float = 0.0
    period: int = 31
    low_pass_span: int = 33
    min_history_days: int = 62


MODELS = {
    "spend": SeriesModel(
        seasonal_span=7, trend_span=61, arma_lag=None, smallest_forecast=1e-6
    ),
    "ad_price": SeriesModel(seasonal_span=31, trend_span=49, arma_lag=31),
    "or_price": SeriesModel(seasonal_span=31, trend_span=49, arma_lag=1),
}


@dataclass(frozen=True)
class Settings:
    """Job configuration, excluding the input directory.

    Attributes:
        run_date: Date the publications are sent. Determines the message date, the daily publication's
            name and the year of uploaded plan sheets. Jobs never read the system clock, so runs are
            reproducible; the CLI defaults to today's date.
        output_dir: Shared directory for the tables that jobs persist. If unset, each call starts
            with empty state in a new directory under `spark.checkpoint.dir`.
        landing_dir: Directory with one subdirectory of uploads per account id, read instead of
            the `landing_files` table.
        labels: Dimension values with a business meaning.
        account_buckets: Number of account buckets in a new table. A merge rewrites only the
            affected buckets. Defaults to one per cluster core.
        stream_interval: Trigger interval for long-running streams, such as "5 minutes".
            If unset, streams stop after processing all available input.
        files_per_batch: Maximum number of input files per micro-batch.
    """

    run_date: date = date(2024, 3, 22)
    output_dir: str | None = None
    landing_dir: str | None = None
    labels: Labels = LABELS
    account_buckets: int | None = None
    stream_interval: str | None = None
    files_per_batch: int | None = None


DEFAULTS = Settings()
