"""Jobs that validate the media plan and derive targets from it."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import DEFAULTS, PERIOD_KINDS, WEEKLY, Settings
from pacewright.operators import calendars, targets
from pacewright.plans.inputs import Inputs, union_period_kinds


def validate_plan_sheets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check every plan sheet for issues that would distort a publication or leave it without targets."""
    return targets.count_sheet_issues(
        Inputs(spark, data_dir, settings).plan_rows(), settings.labels
    )


def normalize_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every month's plan lines, with NaN values cleaned and a weekly revenue target per line."""
    return targets.get_plan_lines(
        Inputs(spark, data_dir, settings).plan(), settings.labels
    )


def scan_plan_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the plan sheets each publication reads: this month's, plus last month's for the weekly one."""
    inputs = Inputs(spark, data_dir, settings)
    months = union_period_kinds(
        PERIOD_KINDS,
        lambda kind: calendars.get_plan_months(inputs.calendar(kind), kind),
    )
    plan = inputs.plan()
    return plan.join(months, targets.SHEET_KEY).select("period_kind", *plan.columns)


def plan_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each month's plan into targets for spend, devices, revenue, ROI and gross revenue."""
    month_targets = targets.compute_month_targets(
        Inputs(spark, data_dir, settings).plan(), settings.labels
    )
    target_columns = [
        name for name in month_targets.columns if name.endswith("_target")
    ]
    return month_targets.select(
        "account_id", *targets.year_and_month(), *target_columns
    )


def plan_week_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scale each month's planned daily averages to weekly targets."""
    return targets.compute_week_totals(
        Inputs(spark, data_dir, settings).plan(), settings.labels
    )


def weekly_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive spend, device and revenue targets for each of the weekly publication's five weeks."""
    inputs = Inputs(spark, data_dir, settings)
    week_targets = targets.compute_weekly_targets(
        inputs.calendar(WEEKLY), inputs.plan(), settings.labels
    )
    return week_targets.drop("act_weeks")


def plan_month_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute month-over-month changes in budgets and targets, by channel and region."""
    return targets.compute_month_changes(
        Inputs(spark, data_dir, settings).plan(), settings.labels
    )
