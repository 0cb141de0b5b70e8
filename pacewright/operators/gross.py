"""Summary rows for each publication: gross revenue versus its target, and the expected pace.

Gross revenue covers all devices, not only those acquired this month, so it is reported and
planned separately from the channels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.config import DAILY, LABELS, WEEKLY, Labels, PeriodKind
from pacewright.functions.dates import days_in_month, month_start, previous_month_start
from pacewright.functions.numbers import first_by_row, safe_divide
from pacewright.operators.extract import gross_rows
from pacewright.operators.targets import (
    SHEET_KEY,
    compute_month_targets,
    with_month_targets,
)

_PACE_COLUMNS = ["plan_spend_complete", "plan_price_complete", "plan_roi_complete"]


def get_monthly_gross(extract_df: DataFrame, kind: PeriodKind = DAILY) -> DataFrame:
    """Deduplicate the output of `gross_rows` by account and month, keeping the first row."""
    agg_exprs = [
        first_by_row(name).alias(name) for name in ("now_days", "num_rech_dev", "price")
    ]
    return (
        gross_rows(extract_df, kind)
        .groupBy("account_id", "month_category")
        .agg(*agg_exprs)
    )


def with_gross(metrics_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Add a daily extract's gross metrics and their completion ratio to rows with an `amount_target`."""
    joined_df = metrics_df.join(
        get_monthly_gross(extract_df).drop("month_category"), "account_id", "left"
    )
    return joined_df.withColumn(
        "month_amount_complete", safe_divide("price", "amount_target")
    )


def build_daily_summary(
    extract_df: DataFrame,
    pace_df: DataFrame,
    plan_df: DataFrame,
    labels: Labels = LABELS,
) -> DataFrame:
    """Build one summary row per account in `pace_df`."""
    return with_gross(with_month_targets(pace_df, plan_df, labels), extract_df).select(
        "account_id",
        "as_of",
        "now_days",
        "num_rech_dev",
        "price",
        "amount_target",
        "month_amount_complete",
        days_in_month("as_of").alias("total_days"),
        *_PACE_COLUMNS,
    )


def build_two_month_summary(
    extract_df: DataFrame,
    pace_df: DataFrame,
    plan_df: DataFrame,
    kind: PeriodKind,
    labels: Labels = LABELS,
) -> DataFrame:
    """Build summary rows for last month and this month for each account in `pace_df`.

    Last month's pace columns are null, and only the weekly publication shows its target.
    """
    is_current = F.col("month_category") == "this_month"
    month = F.when(is_current, month_start("as_of")).otherwise(
        previous_month_start("as_of")
    )
    show_target = is_current | F.lit(kind == WEEKLY)
    return (
        pace_df.withColumn(
            "month_category", F.explode(F.lit(["last_month", "this_month"]))
        )
        .withColumn("plan_month", month)
        .join(
            get_monthly_gross(extract_df, kind),
            ["account_id", "month_category"],
            "left",
        )
        .join(compute_month_targets(plan_df, labels), SHEET_KEY, "left")
        .select(
            "account_id",
            "month_category",
            days_in_month("plan_month").alias("total_days"),
            "now_days",
            F.col("price").alias("month_price"),
            F.when(show_target, F.col("amount_target")).alias("amount_target"),
            *(F.when(is_current, F.col(name)).alias(name) for name in _PACE_COLUMNS),
        )
    )
