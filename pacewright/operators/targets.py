"""Operators for the media plan: one sheet per account and month, with one line per channel and region.

`plan` is always a DataFrame of sheet rows keyed by `account_id`, `plan_month` and `row_no`, as
returned by `filter_month_sheets` and the workbook ingestion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels
from pacewright.functions.dates import (
    MONTH_SHEETS,
    is_month_sheet,
    month_start,
    sheet_month,
)
from pacewright.functions.numbers import (
    as_money,
    finite_or_null,
    first_by_row,
    money_total,
    safe_divide,
    total,
)
from pacewright.operators.calendars import get_as_of_months, get_trailing_weeks
from pacewright.operators.extract import is_distinct_from
from pacewright.operators.joins import join_lookup
from pacewright.sources.schemas import PLAN_SHEET

SHEET_KEY = ["account_id", "plan_month"]
LINE_LABELS = ["channel_name", "region"]


def is_plan_line(labels: Labels = LABELS) -> Column:
    """Match every sheet row except the gross target, including rows with a null channel."""
    return is_distinct_from("channel_name", labels.gross_line)


def has_line_labels() -> Column:
    return F.col("channel_name").isNotNull() & F.col("region").isNotNull()


def week_ad_price() -> Column:
    """Return the same-week revenue expected from one week of a line's budget."""
    return finite_or_null(F.col("spend_daily") * 7 * F.col("week_roi"))


def year_and_month() -> list[Column]:
    """Split `plan_month` into the year and month number that planners use."""
    return [
        F.year("plan_month").alias("plan_year"),
        F.month("plan_month").alias("month_no"),
    ]


def filter_month_sheets(plan_rows: DataFrame) -> DataFrame:
    """Return the rows of sheets named after a month, excluding notes and drafts."""
    plan_month = sheet_month("plan_year", "sheet_name").alias("plan_month")
    sheets = plan_rows.filter(is_month_sheet("plan_year", "sheet_name"))
    return sheets.select("account_id", plan_month, "row_no", *PLAN_SHEET)


def with_drafts(plan: DataFrame, plan_rows: DataFrame) -> DataFrame:
    """Convert `plan` to the `plan_rows` schema and union it with the non-month sheets in `plan_rows`."""
    sheet_name = F.element_at(F.lit(MONTH_SHEETS), F.month("plan_month"))
    month_sheets = plan.withColumns(
        {"plan_year": F.year("plan_month"), "sheet_name": sheet_name}
    )
    drafts = plan_rows.filter(
        ~is_month_sheet("plan_year", "sheet_name").eqNullSafe(True)
    )
    return drafts.unionByName(month_sheets.select(drafts.columns))


def get_plan_lines(plan: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Return each sheet's channel lines with their weekly revenue target, replacing NaN with null."""
    rates = {
        name: finite_or_null(name)
        for name, data_type in PLAN_SHEET.items()
        if data_type == "double"
    }
    return plan.filter(is_plan_line(labels)).withColumns(
        rates | {"week_ad_price": week_ad_price()}
    )


def filter_as_of_month(plan: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filter the plan to each account's as-of month and add its `as_of` date."""
    return plan.join(get_as_of_months(calendar), SHEET_KEY)


def compute_month_targets(plan: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Return one row per sheet with its spend, device, revenue, ROI and gross revenue targets.

    All revenue not planned for the organic channel counts as ad revenue. ROI targets are
    derived from the totals, not from the sheet's own ROI column. If a sheet has several gross
    targets, the first is used.
    """
    is_line = is_plan_line(labels)
    is_paid = is_distinct_from("channel_name", labels.organic_channel)
    spend = money_total("month_spend", is_line)
    revenue = money_total("month_price", is_line)
    ad_revenue = money_total("month_price", is_line & is_paid)
    return plan.groupBy(SHEET_KEY).agg(
        F.count_if(is_line).alias("line_count"),
        spend.alias("month_spend_target"),
        total("month_ndev", is_line).alias("month_ndev_target"),
        revenue.alias("month_price_target"),
        ad_revenue.alias("ad_price_target"),
        money_total("month_price", is_line & ~is_paid).alias("or_price_target"),
        safe_divide(revenue, spend).alias("month_roi_target"),
        safe_divide(ad_revenue, spend).alias("ad_roi_target"),
        first_by_row("month_price", ~is_line).alias("amount_target"),
    )


def with_month_targets(
    df: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Add the `compute_month_targets` columns for each row's `as_of` month; null if it has no sheet."""
    keyed_df = df.withColumn("plan_month", month_start("as_of"))
    return keyed_df.join(compute_month_targets(plan, labels), SHEET_KEY, "left")


def compute_budgets(
    plan: DataFrame, group_cols: Sequence[str], labels: Labels = LABELS
) -> DataFrame:
    """Sum each sheet's `budget` by `group_cols` (channel, or channel and region), keeping positive totals."""
    return (
        plan.filter(is_plan_line(labels))
        .dropna(subset=group_cols)
        .groupBy(*SHEET_KEY, *group_cols)
        .agg(money_total("month_spend").alias("budget"))
        .filter(F.col("budget") > 0)
    )


def compute_week_totals(plan: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Return one row per sheet with its daily averages scaled to one week."""
    is_line = is_plan_line(labels)
    is_organic = F.col("channel_name") == labels.organic_channel
    return plan.groupBy(SHEET_KEY).agg(
        (7 * total(finite_or_null("spend_daily"), is_line)).alias("week_spend"),
        (7 * total(finite_or_null("ndev_daily"), is_line)).alias("week_ndev"),
        (7 * total(finite_or_null("ndev_daily"), is_organic)).alias("week_or_ndev"),
        total(week_ad_price(), is_line).alias("week_ad_price"),
    )


def compute_weekly_targets(
    calendar: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Join `compute_week_totals` to each of the five published weeks; null if its month has no sheet."""
    weeks = get_trailing_weeks(calendar)
    targets = compute_week_totals(plan, labels)
    return weeks.join(targets, SHEET_KEY, "left").select(
        *weeks.columns, *targets.drop(*SHEET_KEY).columns
    )


def count_sheet_issues(plan_rows: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Count the issues that would distort a publication for each sheet in `plan_rows`, including drafts."""
    sheet_cols = ["account_id", "plan_year", "sheet_name"]
    is_negative = F.least("month_spend", "month_ndev", "month_price") < 0
    line_stats = plan_rows.groupBy(*sheet_cols, *LINE_LABELS).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_negative).alias("negative_rows"),
        F.sum("month_spend").alias("budget"),
        first_by_row("month_price").alias("first_price"),
        F.min("row_no").alias("row_no"),
    )
    is_line = is_plan_line(labels)
    sheet_stats = line_stats.groupBy(sheet_cols).agg(
        F.col("sheet_name").isin(MONTH_SHEETS).alias("is_month"),
        total("row_count", ~is_line).alias("gross_rows"),
        total("row_count", is_line).alias("line_count"),
        total("row_count", is_line & ~has_line_labels()).alias("unlabelled_lines"),
        total(F.col("row_count") - 1, is_line & has_line_labels()).alias(
            "repeated_lines"
        ),
        total("negative_rows", is_line).alias("negative_lines"),
        (total("budget", is_line) > 0).alias("has_budget"),
        first_by_row("first_price", ~is_line).isNotNull().alias("has_gross_target"),
    )
    issue_count = (
        F.col("unlabelled_lines") + F.col("repeated_lines") + F.col("negative_lines")
    )
    is_complete = F.col("is_month") & F.col("has_budget") & F.col("has_gross_target")
    return sheet_stats.withColumn(
        "is_valid", is_complete & (F.col("gross_rows") == 1) & (issue_count == 0)
    )


def compute_month_changes(plan: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Compute the month-over-month change in targets per channel and region.

    Each line is added to its own month and subtracted from the next, so one aggregation gives the delta.
    """
    is_later = F.col("is_later")
    comparison_month = F.when(is_later, F.col("plan_month")).otherwise(
        F.add_months("plan_month", 1)
    )
    exploded = plan.withColumn("is_later", F.explode(F.lit([True, False]))).withColumn(
        "plan_month", comparison_month
    )
    presence_flags = [
        F.bool_or(is_later).alias("in_later"),
        F.bool_or(~is_later).alias("in_earlier"),
    ]

    def compute_delta(column: str) -> Column:
        return total(F.when(is_later, F.col(column)).otherwise(-F.col(column)))

    deltas = (
        exploded.filter(is_plan_line(labels) & has_line_labels())
        .groupBy(*SHEET_KEY, *LINE_LABELS)
        .agg(
            *presence_flags,
            as_money(compute_delta("month_spend")).alias("spend_change"),
            compute_delta("month_ndev").alias("ndev_change"),
            as_money(compute_delta("month_price")).alias("price_change"),
        )
    )
    comparable_months = (
        exploded.groupBy(SHEET_KEY)
        .agg(*presence_flags)
        .filter("in_later AND in_earlier")
    )
    change_type = (
        F.when(~F.col("in_earlier"), "added")
        .when(~F.col("in_later"), "removed")
        .when(
            F.expr("spend_change = 0 AND ndev_change = 0 AND price_change = 0"), "same"
        )
        .otherwise("changed")
    )
    return join_lookup(deltas, comparable_months.select(SHEET_KEY), SHEET_KEY).select(
        "account_id",
        *year_and_month(),
        *LINE_LABELS,
        change_type.alias("change_type"),
        "spend_change",
        "ndev_change",
        "price_change",
    )
