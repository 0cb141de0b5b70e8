"""Jobs that report on the extracts' dates, tables and data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import (
    DEFAULTS,
    MONTHLY,
    PERIOD_KINDS,
    WEEKLY,
    PeriodKind,
    Settings,
)
from pacewright.operators import calendars, extract, quality
from pacewright.plans.inputs import Inputs, union_period_kinds


def publication_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each publication's as-of date, mode, month and week bounds, and period label."""
    inputs = Inputs(spark, data_dir, settings)

    def build_calendar(kind: PeriodKind) -> DataFrame:
        bounds = calendars.with_month_bounds(inputs.calendar(kind))
        return calendars.with_period(bounds, kind, settings.run_date)

    return union_period_kinds(PERIOD_KINDS, build_calendar)


def trailing_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the five weeks of each weekly publication and the plan month that applies to each."""
    return calendars.get_trailing_weeks(
        Inputs(spark, data_dir, settings).calendar(WEEKLY)
    )


def split_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each extract's rows by category, including how many are unused or undated."""
    inputs = Inputs(spark, data_dir, settings)
    return union_period_kinds(
        PERIOD_KINDS,
        lambda kind: extract.profile_categories(inputs.extract(kind), kind),
    )


def extract_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which extract columns are populated, including undeclared ones, and each one's output table."""
    inputs = Inputs(spark, data_dir, settings)
    return union_period_kinds(
        PERIOD_KINDS,
        lambda kind: extract.profile_columns(
            inputs.extract(kind, keep_extras=True), kind
        ),
    )


def daily_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily extract's campaign rows with parsed dates."""
    return extract.get_daily_rows(
        Inputs(spark, data_dir, settings).extract(keep_extras=True)
    )


def weekly_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily extract's activation-week cohorts with their payers and revenue over five weeks."""
    return extract.get_cohort_rows(
        Inputs(spark, data_dir, settings).extract(keep_extras=True)
    )


def period_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily rows by channel type for this month, last month and the same month last year."""
    inputs = Inputs(spark, data_dir, settings)
    return union_period_kinds(
        [WEEKLY, MONTHLY], lambda kind: extract.get_period_rows(inputs.extract(kind))
    )


def same_period_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return totals over the same month-to-date range for the three compared months."""
    inputs = Inputs(spark, data_dir, settings)
    return union_period_kinds(
        [WEEKLY, MONTHLY],
        lambda kind: extract.get_same_period_rows(
            inputs.extract(kind, keep_extras=True)
        ),
    )


def gross_revenue_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the gross payers and revenue that each extract reports for this month and last month."""
    inputs = Inputs(spark, data_dir, settings)
    return union_period_kinds(
        PERIOD_KINDS, lambda kind: extract.gross_rows(inputs.extract(kind), kind)
    )


def publication_readiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether the inputs are ready for each account and publication, and if not, what is missing."""
    inputs = Inputs(spark, data_dir, settings)

    def check_inputs(kind: PeriodKind) -> DataFrame:
        accounts = inputs.table("ad_accounts")
        return quality.check_readiness(
            inputs.extract(kind), inputs.plan(), accounts, kind, settings.run_date
        )

    return union_period_kinds(PERIOD_KINDS, check_inputs)


def repeated_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate detail rows and the amounts by which they inflate the KPIs."""
    return quality.find_duplicate_rows(Inputs(spark, data_dir, settings).extract())


def misspelt_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find channel type, channel and region labels that fail to match because of case or whitespace."""
    inputs = Inputs(spark, data_dir, settings)
    return quality.find_misspelt_labels(
        inputs.extract(), inputs.plan(), settings.labels
    )


def conflicting_extracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days for which the daily, weekly and monthly publications would report different totals."""
    inputs = Inputs(spark, data_dir, settings)

    def get_daily_totals(kind: PeriodKind) -> DataFrame:
        return quality.get_as_of_month_daily_totals(
            inputs.extract(kind), kind, settings.labels
        )

    return quality.find_extract_conflicts(
        union_period_kinds(PERIOD_KINDS, get_daily_totals)
    )
