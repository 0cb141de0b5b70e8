"""Per-account reporting calendars, derived from each account's data rather than the system clock."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import DAILY, WEEKLY, PeriodKind
from pacewright.functions import dates
from pacewright.operators.extract import in_category

# Display names used in publications for the current week and the previous four.
WEEK_NAMES = ["本周", "前一周", "前两周", "前三周", "前四周"]


def publication_calendar(extract: DataFrame, kind: PeriodKind = DAILY) -> DataFrame:
    """Build a calendar with one row per account that has an as-of date.

    `as_of` is the latest date in the account's dated rows, excluding the longer histories. `train_mode`
    is true if the account supplied a revenue history, in which case the rest of its month is forecast.
    """
    row_date = F.when(in_category(*kind.dated_categories), dates.parse_day("dates"))
    # The two null checks keep this subplan identical regardless of the caller's projections and
    # joins, so Spark computes the calendar only once per query.
    return (
        extract.filter(
            in_category(*kind.dated_categories, "price")
            & F.col("account_id").isNotNull()
        )
        .groupBy("account_id")
        .agg(
            F.max(row_date).alias("as_of"),
            F.bool_or(in_category("price")).alias("train_mode"),
        )
        .dropna()
    )


def get_as_of_months(calendar: DataFrame) -> DataFrame:
    """Return each account's as-of date, keyed by the plan month it falls in."""
    return calendar.select(
        "account_id", dates.month_start("as_of").alias("plan_month"), "as_of"
    )


def get_plan_months(calendar: DataFrame, kind: PeriodKind) -> DataFrame:
    """Return the plan months each account's publication needs. Weekly ones also need the previous month."""
    months = [dates.month_start("as_of")]
    if kind == WEEKLY:
        months.append(dates.previous_month_start("as_of"))
    return calendar.select(
        "account_id", F.explode(F.array(*months)).alias("plan_month")
    )


def get_trailing_weeks(calendar: DataFrame) -> DataFrame:
    """Return each account's five trailing weeks, newest first, with the plan month for each."""
    weeks = calendar.select(
        "account_id",
        "as_of",
        F.posexplode(F.lit(WEEK_NAMES)).alias("week_no", "week_category"),
    ).withColumn("week_start", dates.trailing_week_start("as_of", F.col("week_no")))
    return weeks.withColumns(
        {
            "act_weeks": dates.week_label("week_start"),
            "plan_month": dates.week_plan_month("week_start", "as_of"),
        }
    ).drop("as_of")


def period_columns(kind: PeriodKind, run_date: date) -> dict[str, Column]:
    """Return the start date and label columns for each account's publication period.

    A daily publication uses the day before `run_date`, even if its data is older. A monthly publication
    is labelled as partial while part of the month is forecast.
    """
    if kind == DAILY:
        start = F.lit(run_date - timedelta(days=1))
        label = dates.day_label(start)
    elif kind == WEEKLY:
        start = dates.trailing_week_start("as_of")
        label = dates.week_label(start)
    else:
        start = dates.month_start("as_of")
        label = dates.month_label(start, is_partial=F.col("train_mode"))
    return {"period_start": start, "period_label": label}


def with_period(calendar: DataFrame, kind: PeriodKind, run_date: date) -> DataFrame:
    return calendar.withColumns(period_columns(kind, run_date))


def get_due_periods(calendar: DataFrame, kind: PeriodKind, run_date: date) -> DataFrame:
    """Return the key (account and period) of each account's due publication."""
    return with_period(calendar, kind, run_date).select(
        "account_id", "period_start", "period_label"
    )


def with_month_bounds(calendar: DataFrame) -> DataFrame:
    """Add the forecast horizon and the bounds of the current month, previous month and reporting week."""
    last_month = dates.previous_month_start("as_of")
    return calendar.withColumns(
        {
            "month_start": dates.month_start("as_of"),
            "month_end": F.last_day("as_of"),
            "total_days": dates.days_in_month("as_of"),
            "time_progress": dates.month_elapsed_ratio("as_of"),
            "first_future_day": F.date_add("as_of", 1),
            "future_days": dates.days_left("as_of"),
            "last_month_start": last_month,
            "last_month_end": F.last_day(last_month),
            "last_month_days": dates.days_in_month(last_month),
            "week_start": dates.trailing_week_start("as_of"),
            "week_end": F.date_add(dates.trailing_week_start("as_of"), 6),
        }
    )
