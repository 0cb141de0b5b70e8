"""Jobs that measure each account's performance, in absolute terms and against its plan."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.config import DEFAULTS, MONTHLY, WEEKLY, Settings
from pacewright.functions.dates import day_range, month_start
from pacewright.operators import breakdowns, cohorts, kpis, periods, targets, tracking
from pacewright.plans.inputs import Inputs
from pacewright.session import cached
from pacewright.sinks.outputs import Outputs


def month_to_date_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each account's month-to-date spend, revenue and ROI with its plan."""
    inputs = Inputs(spark, data_dir, settings)
    return kpis.compute_month_to_date(
        inputs.day_totals(), inputs.plan(), settings.labels
    )


def latest_day_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each account's latest day: totals, change, and the organic, business and core mix."""
    return kpis.compute_latest_day_metrics(
        Inputs(spark, data_dir, settings).day_totals()
    )


def day_over_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily spend, devices and revenue with the change from the previous day that has data."""
    return kpis.compute_day_over_day(Inputs(spark, data_dir, settings).day_totals())


def kpi_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the month-to-date KPIs for each past day's publication from current data.

    Writes `kpi_history`, partitioned by as-of date. A rerun fully replaces each month covered by an account's
    extract, so days removed from the extract are deleted. Other months are retained but not returned.
    """
    inputs = Inputs(spark, data_dir, settings)
    daily_kpis = kpis.compute_month_to_date_by_day(
        inputs.day_totals(), inputs.plan(), settings.labels
    )
    months = daily_kpis.select(
        "account_id", month_start("as_of").alias("month")
    ).distinct()
    upsert_keys = months.select(
        "account_id", F.explode(day_range("month", F.last_day("month"))).alias("as_of")
    )
    history_table = Outputs(spark, settings).table(
        "kpi_history", partition_by=["as_of"]
    )
    # The run ID identifies this run's rows without a second scan of the extract.
    run_id = uuid.uuid4().hex
    with cached(daily_kpis):
        history_table.upsert(
            daily_kpis.withColumn("run_id", F.lit(run_id)), keys=upsert_keys
        )
    return history_table.read().filter(F.col("run_id") == run_id).drop("run_id")


def segment_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the daily detail rows by each combination of type, channel, region and day in use."""
    return breakdowns.segment_totals(Inputs(spark, data_dir, settings).extract())


def spend_movers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's five campaigns with the largest change in spend on the latest day."""
    return breakdowns.spend_movers(Inputs(spark, data_dir, settings).extract())


def plan_vs_actual(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join month-to-date actuals to each plan line by channel and region."""
    inputs = Inputs(spark, data_dir, settings)
    return tracking.compare_plan_to_actuals(
        inputs.extract(), inputs.calendar(), inputs.plan(), settings.labels
    )


def unplanned_actuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find spend and revenue that count toward the month's totals but match no plan line."""
    inputs = Inputs(spark, data_dir, settings)
    return tracking.find_unplanned_actuals(
        inputs.extract(), inputs.calendar(), inputs.plan(), settings.labels
    )


def budget_run_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how much each channel and region can still spend per day to finish on budget."""
    inputs = Inputs(spark, data_dir, settings)
    return tracking.compute_budget_run_rate(
        inputs.extract(), inputs.calendar(), inputs.plan(), settings.labels
    )


def channel_mix_vs_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each channel's cost per install, ROI and shares with the planned values."""
    inputs = Inputs(spark, data_dir, settings)
    return tracking.compare_channel_mix(
        inputs.extract(), inputs.calendar(), inputs.plan(), settings.labels
    )


def weekly_target_attainment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the last five weeks' spend, devices and ad revenue with their targets."""
    inputs = Inputs(spark, data_dir, settings)
    week_targets = targets.compute_weekly_targets(
        inputs.calendar(WEEKLY), inputs.plan(), settings.labels
    )
    return tracking.compute_weekly_attainment(
        inputs.extract(WEEKLY), week_targets, settings.labels
    )


def same_period_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the month to date with the same period last month and last year."""
    return periods.compute_same_period_change(
        Inputs(spark, data_dir, settings).extract(MONTHLY)
    )


def month_curve_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare cumulative revenue and ROI by day for this month, last month and the same month last year."""
    return periods.compare_month_curves(
        Inputs(spark, data_dir, settings).extract(WEEKLY), settings.labels
    )


def cohort_roi_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the payback curve of each channel's weekly cohorts over their first five weeks."""
    return cohorts.build_payback_curve(Inputs(spark, data_dir, settings).extract())


def cohort_roi_vs_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each paid cohort's first-week ROI with the plan's weekly ROI target."""
    inputs = Inputs(spark, data_dir, settings)
    return cohorts.compare_first_week_to_plan(
        inputs.extract(), inputs.calendar(), inputs.plan(), settings.labels
    )


def cohort_revenue_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each cohort's five-week revenue from its first week, using mature cohorts as training data."""
    return cohorts.project_week5_revenue(Inputs(spark, data_dir, settings).extract())
