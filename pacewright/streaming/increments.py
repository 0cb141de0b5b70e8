"""Aggregations maintained by the streaming jobs. All of them also work on static DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels
from pacewright.functions.dates import month_start, parse_day, utc_day, week_start
from pacewright.functions.numbers import (
    as_money,
    sum_measures,
    safe_divide,
    relative_change,
)
from pacewright.operators.extract import get_dated_daily_rows
from pacewright.operators.targets import compute_budgets

WEEK_KEY = ["account_id", "week_start", "channel_type"]
CHANNEL_MONTH_KEY = ["account_id", "month_start", "channel_name"]
ALERT_KEY = [*CHANNEL_MONTH_KEY, "threshold_pct"]
HOUR_KEY = ["updated_on", "hour_start"]
ALERT_THRESHOLDS = (80, 100)

_TOTALS = {"spending": "spend_all", "num_dev": "num_dev_all", "price": "price_all"}


def compute_weekly_totals(extract: DataFrame) -> DataFrame:
    """Aggregate spend, devices, revenue and ROI per account, week and channel type."""
    return (
        get_dated_daily_rows(extract)
        .filter(F.col("channel_type").isNotNull())
        .withColumn("week_start", week_start("dates"))
        .groupBy(WEEK_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.max("dates").alias("last_day"),
            *sum_measures(*_TOTALS),
        )
        .withColumn("roi", safe_divide("price", "spending"))
    )


def compute_hourly_lateness(updates: DataFrame) -> DataFrame:
    """Count distinct updates per UTC hour. An update is late if it missed the next morning's publication."""
    lag_days = F.datediff(utc_day("updated_at"), parse_day("dates"))
    hour_start = F.window("updated_at", "1 hour")["start"].alias("hour_start")
    return (
        updates.select("update_id", "updated_at", "dates", "is_deleted")
        .dropDuplicates(["update_id"])
        .select(
            utc_day("updated_at").alias("updated_on"),
            hour_start,
            "is_deleted",
            lag_days.alias("lag"),
        )
        .groupBy(HOUR_KEY)
        .agg(
            F.count("*").alias("updates"),
            F.count_if("is_deleted").alias("deletions"),
            F.count_if(F.col("lag").isNull()).alias("bad_days"),
            F.count_if(F.col("lag") > 1).alias("late_updates"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def select_daily_rows(extract: DataFrame) -> DataFrame:
    """Select the rows and columns that `get_latest_days` needs."""
    return get_dated_daily_rows(extract).select("account_id", "dates", *_TOTALS)


def get_latest_days(lines: DataFrame) -> DataFrame:
    """Return each account's latest daily totals, the preceding date's `prev_` totals and the relative change."""
    recency_window = Window.partitionBy("account_id").orderBy(F.desc("dates"))
    daily_totals = (
        lines.groupBy("account_id", "dates")
        .agg(*sum_measures(*_TOTALS))
        .withColumnsRenamed(_TOTALS)
    )
    ranked_df = daily_totals.select(
        "account_id",
        F.col("dates").alias("as_of"),
        F.lead("dates").over(recency_window).alias("prev_date"),
        *_TOTALS.values(),
        *(
            F.lead(name).over(recency_window).alias(f"prev_{name}")
            for name in _TOTALS.values()
        ),
        F.row_number().over(recency_window).alias("recency"),
    )
    changes = {
        f"{name}_pct": relative_change(name, f"prev_{name}")
        for name in ("spend_all", "num_dev_all")
    }
    return ranked_df.filter(F.col("recency") == 1).drop("recency").withColumns(changes)


def add_latest_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two results of `get_latest_days`.

    The input is append-only, so a date that is no longer among the latest two is never needed again.
    """

    def build_day_struct(date_column: str, prefix: str) -> Column:
        totals = [
            F.col(prefix + name).alias(measure) for measure, name in _TOTALS.items()
        ]
        return F.struct(F.col(date_column).alias("dates"), *totals)

    last_two_days = F.array(
        build_day_struct("as_of", ""), build_day_struct("prev_date", "prev_")
    )
    daily_totals = stored.unionByName(new).select("account_id", F.inline(last_two_days))
    return get_latest_days(daily_totals.filter(F.col("dates").isNotNull()))


def select_spend_rows(extract: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Select the rows that count against a channel's budget."""
    is_budgeted = (F.col("channel_type") == labels.paid_type) & F.col(
        "channel_name"
    ).isNotNull()
    spend_df = (
        get_dated_daily_rows(extract)
        .filter(is_budgeted)
        .withColumn("month_start", month_start("dates"))
    )
    return spend_df.select(*CHANNEL_MONTH_KEY, "dates", "spending")


def channel_spend(lines: DataFrame) -> DataFrame:
    """Sum the output of `select_spend_rows`, or partial aggregates of it, per account, channel and day."""
    return lines.groupBy(*CHANNEL_MONTH_KEY, "dates").agg(*sum_measures("spending"))


def get_candidate_alert_keys(
    spend_df: DataFrame, thresholds: Sequence[int] = ALERT_THRESHOLDS
) -> DataFrame:
    """Return every possible alert key for the channels in a `channel_spend` result."""
    return (
        spend_df.select(CHANNEL_MONTH_KEY)
        .distinct()
        .withColumn("threshold_pct", F.explode(F.lit([*thresholds])))
    )


def compute_budget_alerts(
    spend_df: DataFrame,
    plan_df: DataFrame,
    labels: Labels = LABELS,
    thresholds: Sequence[int] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Find the first day on which cumulative `channel_spend` reaches each percentage of its monthly budget."""
    channel_budgets = compute_budgets(
        plan_df, ["channel_name"], labels
    ).withColumnRenamed("plan_month", "month_start")
    cumulative_window = Window.partitionBy(CHANNEL_MONTH_KEY).orderBy("dates")
    return (
        spend_df.withColumn(
            "running_spend", as_money(F.sum("spending").over(cumulative_window))
        )
        .join(channel_budgets, CHANNEL_MONTH_KEY)
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds))))
        .filter(
            F.col("running_spend") * 100 >= F.col("budget") * F.col("threshold_pct")
        )
        .groupBy(*CHANNEL_MONTH_KEY, "threshold_pct", "budget")
        .agg(
            F.min("dates").alias("reached_on"),
            F.min_by("running_spend", "dates").alias("cum_spend"),
        )
    )
