"""Month-to-date and latest-day metrics for the daily publication.

A single pass aggregates the detail rows by account and day. All other metrics derive from that
aggregate, and the optimizer prunes unused sums. ROI is revenue divided by spend.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels
from pacewright.functions.dates import month_start, month_elapsed_ratio
from pacewright.functions.numbers import (
    as_money,
    money_total,
    safe_divide,
    relative_change,
    total,
)
from pacewright.operators.extract import get_daily_rows
from pacewright.operators.targets import with_month_targets

# Maps each month-to-date column to the daily total it sums. Unlike in the latest-day totals, spend
# only includes paid rows and revenue only includes rows with a channel type.
_CUMULATIVE_COLUMNS = {
    "cumulate_spend": "spend_ad",
    "cumulate_all_price": "price_typed",
    "cumulate_ad_price": "price_ad",
    "cumulate_or_price": "price_or",
}

# Maps each completion ratio to its (actual, target) columns.
_COMPLETION_RATIOS = {
    "spend_complete": ("cumulate_spend", "month_spend_target"),
    "price_complete": ("cumulate_all_price", "month_price_target"),
    "roi_complete": ("cumulate_all_roi", "month_roi_target"),
    "ad_price_complete": ("cumulate_ad_price", "ad_price_target"),
    "or_price_complete": ("cumulate_or_price", "or_price_target"),
    "ad_roi_complete": ("cumulate_ad_roi", "ad_roi_target"),
}

_LATEST_TOTALS = [
    "spend_all",
    "num_dev_all",
    "price_all",
    "price_ad",
    "price_or",
    "num_dev_or",
    "num_dev_bu",
    "num_dev_core",
    "num_dev_or_core",
    "num_dev_ad_core",
]
LATEST_SHARES = {
    "or_share": "num_dev_or",
    "bu_share": "num_dev_bu",
    "core_share": "num_dev_core",
}
_LATEST_CHANGES = ["spend_all_pct", "num_dev_all_pct"]


def day_totals(extract_df: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Aggregate by account and day, grouping rows with a missing or unparseable date under a null date.

    The suffixes stand for all rows, paid (`ad`), organic (`or`), the business channel (`bu`) and
    the core region.
    """
    channel_type = F.col("channel_type")
    # Decimal sums are expensive, so group the detail rows by channel type and compute only two.
    by_type_df = (
        get_daily_rows(extract_df)
        .groupBy(
            "account_id",
            "dates",
            (channel_type == labels.paid_type).alias("is_paid"),
            (channel_type == labels.organic_type).alias("is_organic"),
        )
        .agg(
            F.sum("spending").alias("spending"),
            F.sum("price").alias("price"),
            F.sum("num_dev").alias("num_dev"),
            total("num_dev", F.col("channel_name") == labels.business_channel).alias(
                "business"
            ),
            total("num_dev", F.col("region") == labels.core_region).alias("core"),
        )
    )
    is_paid = F.col("is_paid")
    is_organic = F.col("is_organic")
    # At most four rows per account and day remain. All later per-account steps reuse this partitioning.
    return (
        by_type_df.repartition("account_id")
        .groupBy("account_id", "dates")
        .agg(
            money_total("spending").alias("spend_all"),
            money_total("spending", is_paid).alias("spend_ad"),
            money_total("price").alias("price_all"),
            money_total("price", is_paid.isNotNull()).alias("price_typed"),
            money_total("price", is_paid).alias("price_ad"),
            money_total("price", is_organic).alias("price_or"),
            total("num_dev").alias("num_dev_all"),
            total("num_dev", is_organic).alias("num_dev_or"),
            total("business").alias("num_dev_bu"),
            total("core").alias("num_dev_core"),
            total("core", is_organic).alias("num_dev_or_core"),
            (total("core") - total("core", is_organic)).alias("num_dev_ad_core"),
        )
    )


def with_day_changes(daily_df: DataFrame, *measures: str) -> DataFrame:
    """Add the account's previous available date (`prev_date`) and each measure's `prev_` value and `_pct` change."""
    window = Window.partitionBy("account_id").orderBy(F.asc_nulls_last("dates"))
    lag_cols = {f"prev_{name}": F.lag(name).over(window) for name in measures}
    change_cols = {
        f"{name}_pct": relative_change(name, f"prev_{name}") for name in measures
    }
    return daily_df.withColumns(
        {"prev_date": F.lag("dates").over(window), **lag_cols}
    ).withColumns(change_cols)


def compute_account_metrics(daily_df: DataFrame) -> DataFrame:
    """Aggregate the output of `day_totals` into month-to-date sums and latest-day metrics per account.

    An extract is assumed to hold a single month, so the sums include all rows regardless of date.
    """
    latest_aggs = [
        F.max_by(name, "dates").alias(name)
        for name in [*_LATEST_TOTALS, *_LATEST_CHANGES, "prev_spend_all"]
    ]
    cumulative_aggs = [
        money_total(source).alias(name) for name, source in _CUMULATIVE_COLUMNS.items()
    ]
    return (
        with_day_changes(daily_df, "spend_all", "num_dev_all")
        .groupBy("account_id")
        .agg(F.max("dates").alias("as_of"), *cumulative_aggs, *latest_aggs)
        .filter(F.col("as_of").isNotNull())
        .withColumns(
            {
                name: safe_divide(numerator, "num_dev_all")
                for name, numerator in LATEST_SHARES.items()
            }
        )
    )


def with_completion(
    metrics_df: DataFrame, plan_df: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Add ROI and target completion ratios to month-to-date sums."""
    roi_cols = {
        "cumulate_all_roi": safe_divide("cumulate_all_price", "cumulate_spend"),
        "cumulate_ad_roi": safe_divide("cumulate_ad_price", "cumulate_spend"),
    }
    completion_cols = {
        name: safe_divide(*operands) for name, operands in _COMPLETION_RATIOS.items()
    }
    return with_month_targets(
        metrics_df.withColumns(roi_cols), plan_df, labels
    ).withColumns(completion_cols)


def compute_month_to_date(
    daily_df: DataFrame, plan_df: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Compare each account's month-to-date spend, revenue and ROI with the plan for its as-of month."""
    return with_completion(compute_account_metrics(daily_df), plan_df, labels).select(
        "account_id",
        "as_of",
        *_CUMULATIVE_COLUMNS,
        "cumulate_all_roi",
        "cumulate_ad_roi",
        *_COMPLETION_RATIOS,
    )


def compute_latest_day_metrics(daily_df: DataFrame) -> DataFrame:
    """Return the totals, device mix and day-over-day changes for each account's as-of date."""
    return compute_account_metrics(daily_df).select(
        "account_id", "as_of", *_LATEST_TOTALS, *LATEST_SHARES, *_LATEST_CHANGES
    )


def compute_day_over_day(daily_df: DataFrame) -> DataFrame:
    """Return daily spend, devices and revenue, with the change from the previous available date."""
    dated_df = daily_df.filter(F.col("dates").isNotNull()).select(
        "account_id",
        "dates",
        F.col("spend_all").alias("spending"),
        F.col("num_dev_all").alias("num_dev"),
        F.col("price_all").alias("price"),
    )
    measures = ["spending", "num_dev", "price"]
    return with_day_changes(dated_df, *measures).select(
        "account_id",
        "dates",
        "prev_date",
        *measures,
        *(f"{name}_pct" for name in measures),
    )


def compute_month_to_date_by_day(
    daily_df: DataFrame, plan_df: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Compute running month-to-date metrics as of each day, resetting every month."""
    mtd_window = Window.partitionBy("account_id", month_start("dates")).orderBy("dates")
    running_totals_df = daily_df.filter(F.col("dates").isNotNull()).select(
        "account_id",
        F.col("dates").alias("as_of"),
        *(
            as_money(F.sum(source).over(mtd_window)).alias(name)
            for name, source in _CUMULATIVE_COLUMNS.items()
        ),
    )
    return with_completion(running_totals_df, plan_df, labels).select(
        "account_id",
        "as_of",
        month_elapsed_ratio("as_of").alias("time_progress"),
        "cumulate_spend",
        "cumulate_all_price",
        "cumulate_all_roi",
        "spend_complete",
        "price_complete",
        "roi_complete",
    )
