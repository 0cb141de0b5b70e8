"""Compare actuals to the plan, by plan line and by week.

Labels are joined on exact equality, so null labels never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.config import LABELS, WEEKLY, Labels
from pacewright.functions.dates import days_left, month_start
from pacewright.functions.numbers import (
    as_money,
    sum_measures,
    money_total,
    zero_if_null,
    safe_divide,
    total,
    zero_below,
)
from pacewright.operators import targets
from pacewright.operators.breakdowns import aggregate_by
from pacewright.operators.calendars import get_as_of_months
from pacewright.operators.extract import get_cohort_rows, get_daily_rows
from pacewright.operators.joins import join_lookup
from pacewright.operators.targets import LINE_LABELS, SHEET_KEY
from pacewright.sources.schemas import MEASURES


def compare_plan_to_actuals(
    extract: DataFrame, calendar: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Join each current plan line to the actuals for its channel and region; null if there are none."""
    lines = targets.filter_as_of_month(targets.get_plan_lines(plan, labels), calendar)
    actuals = aggregate_by(extract, *LINE_LABELS)
    return join_lookup(lines, actuals, ["account_id", *LINE_LABELS], "left").select(
        "account_id",
        "row_no",
        "plan_month",
        *LINE_LABELS,
        "month_spend",
        "month_ndev",
        "month_roi",
        "week_roi",
        "month_price",
        "retent_rate",
        *MEASURES,
    )


def find_unplanned_actuals(
    extract: DataFrame, calendar: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Find actuals with no plan line, which `compare_plan_to_actuals` omits but monthly totals include."""
    measures = ["spending", "num_dev", "price"]
    actuals = (
        get_daily_rows(extract)
        .groupBy("account_id", *LINE_LABELS)
        .agg(F.count("*").alias("row_count"), *sum_measures(*measures))
    )
    lines = plan.filter(targets.is_plan_line(labels))
    sheets = plan.groupBy(SHEET_KEY).agg(F.lit(True).alias("has_sheet"))
    channels = lines.groupBy(*SHEET_KEY, "channel_name").agg(
        F.lit(True).alias("has_channel")
    )
    channel_regions = lines.groupBy(*SHEET_KEY, *LINE_LABELS).agg(
        F.lit(True).alias("has_line")
    )

    months = get_as_of_months(calendar).join(sheets, SHEET_KEY, "left")
    unplanned = (
        join_lookup(actuals, months, ["account_id"])
        .join(channel_regions, [*SHEET_KEY, *LINE_LABELS], "left")
        .filter(F.col("has_line").isNull())
    )
    reason = (
        F.when(F.col("has_sheet").isNull(), "no_plan")
        .when(~targets.has_line_labels(), "missing_label")
        .when(F.col("has_channel").isNull(), "unplanned_channel")
        .otherwise("unplanned_region")
    )
    return join_lookup(
        unplanned, channels, [*SHEET_KEY, "channel_name"], "left"
    ).select("account_id", *LINE_LABELS, reason.alias("reason"), "row_count", *measures)


def compute_budget_run_rate(
    extract: DataFrame, calendar: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Compute each budgeted channel and region's daily spend rate and the rate needed to end on budget."""
    join_keys = [*SHEET_KEY, *LINE_LABELS]
    budgets = targets.filter_as_of_month(
        targets.compute_budgets(plan, LINE_LABELS, labels), calendar
    )
    actual_spend = (
        get_daily_rows(extract)
        .filter(F.col("channel_type") == labels.paid_type)
        .withColumn("plan_month", month_start("dates"))
        .groupBy(join_keys)
        .agg(F.sum("spending").alias("spending"))
    )
    spent = as_money(zero_if_null("spending"))
    remaining = as_money(F.col("budget") - spent)
    return budgets.join(actual_spend, join_keys, "left").select(
        "account_id",
        *LINE_LABELS,
        "budget",
        spent.alias("spent"),
        remaining.alias("remaining"),
        days_left("as_of").alias("days_left"),
        safe_divide(spent, F.dayofmonth("as_of")).alias("current_daily"),
        zero_below(safe_divide(remaining, days_left("as_of"))).alias("allowed_daily"),
    )


def compare_channel_mix(
    extract: DataFrame, calendar: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Compare each channel's actual and planned cost per install, ROI and shares of the account totals."""
    actuals = _compute_channel_mix(
        get_daily_rows(extract), calendar.select("account_id"), prefix=""
    )
    lines = plan.filter(targets.is_plan_line(labels)).withColumnsRenamed(
        {"month_spend": "spending", "month_ndev": "num_dev", "month_price": "price"}
    )
    planned = _compute_channel_mix(
        lines, get_as_of_months(calendar).select(SHEET_KEY), prefix="plan_"
    )
    return actuals.join(planned, ["account_id", "channel_name"], "full")


def _compute_channel_mix(df: DataFrame, scope: DataFrame, prefix: str) -> DataFrame:
    """Compute the channel mix for each account or sheet in `scope`."""
    shares = {
        "spend_share": "spending",
        "ndev_share": "num_dev",
        "price_share": "price",
    }
    channel_totals = (
        df.filter(F.col("channel_name").isNotNull())
        .groupBy(*scope.columns, "channel_name")
        .agg(*sum_measures(*shares.values()))
    )
    # The number of channels per account is unbounded, so join the totals instead of using a window.
    scope_totals = (
        channel_totals.groupBy(scope.columns)
        .agg(*(F.sum(measure).alias(f"all_{measure}") for measure in shares.values()))
        .join(scope, scope.columns)
    )
    return join_lookup(channel_totals, scope_totals, scope.columns).select(
        "account_id",
        "channel_name",
        safe_divide("spending", "num_dev").alias(f"{prefix}cpi"),
        safe_divide("price", "spending").alias(f"{prefix}roi"),
        *(
            safe_divide(measure, f"all_{measure}").alias(prefix + name)
            for name, measure in shares.items()
        ),
    )


def compute_weekly_attainment(
    weekly_extract: DataFrame, weekly_targets: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Compute each published week's actuals as a share of its full-week targets; null if it has no rows."""
    is_paid = F.col("channel_type") == labels.paid_type
    is_organic = F.col("channel_type") == labels.organic_type
    actuals = (
        get_cohort_rows(weekly_extract, WEEKLY)
        .groupBy("account_id", "act_weeks")
        .agg(
            money_total("spending", is_paid).alias("spending"),
            total("num_dev").alias("num_dev"),
            total("num_dev", is_organic).alias("or_num_dev"),
            money_total("price", is_paid).alias("ad_price"),
        )
    )
    return weekly_targets.join(actuals, ["account_id", "act_weeks"], "left").select(
        "account_id",
        "week_no",
        *actuals.drop("account_id").columns,
        safe_divide("spending", "week_spend").alias("spend_complete"),
        safe_divide("num_dev", "week_ndev").alias("ndev_complete"),
        safe_divide("or_num_dev", "week_or_ndev").alias("or_ndev_complete"),
        safe_divide("ad_price", "week_ad_price").alias("ad_price_complete"),
    )
