"""Month-over-month and year-over-year comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewright.config import COMPARED_MONTHS, LABELS, Labels
from pacewright.functions.numbers import (
    as_money,
    zero_if_null,
    safe_divide,
    relative_change,
    sum_where,
)
from pacewright.operators.extract import get_period_rows, get_same_period_rows
from pacewright.sources.schemas import MEASURES


def compute_same_period_change(extract_df: DataFrame) -> DataFrame:
    """Compare month-to-date measures per channel type with the same days last month and last year."""
    month = F.col("month_category")
    value_cols = dict(
        zip(
            COMPARED_MONTHS, ["this_month_value", "last_month_value", "last_year_value"]
        )
    )
    measures = [as_money(name).alias(name) for name in MEASURES]
    return (
        get_same_period_rows(extract_df)
        .filter(F.col("channel_type").isNotNull() & month.isin(*COMPARED_MONTHS))
        .unpivot(
            ["account_id", "channel_type", "month_category"],
            measures,
            "measure",
            "value",
        )
        .groupBy("account_id", "channel_type", "measure")
        .agg(
            *(
                as_money(sum_where("value", month == name)).alias(value_cols[name])
                for name in value_cols
            )
        )
        .withColumn(
            "month_change", relative_change("this_month_value", "last_month_value")
        )
        .withColumn(
            "year_change", relative_change("this_month_value", "last_year_value")
        )
    )


def compare_month_curves(extract_df: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Compute cumulative revenue and ROI for the three compared months, aligned by day of month.

    Each month's totals are forward-filled over missing days and are null after its last exported day.
    """
    is_paid = F.col("channel_type") == labels.paid_type
    daily_df = (
        get_period_rows(extract_df)
        .filter(F.col("dates").isNotNull() & F.col("channel_type").isNotNull())
        .groupBy(
            "account_id", "month_category", F.dayofmonth("dates").alias("day_of_month")
        )
        .agg(
            F.sum("price").alias("price"), sum_where("spending", is_paid).alias("spend")
        )
        # At most 93 rows per account remain; the pivot and the windows share this shuffle.
        .repartition("account_id")
        .groupBy("account_id", "day_of_month")
        .pivot("month_category", list(COMPARED_MONTHS))
        .agg(
            F.sum("price").alias("price"),
            F.sum("spend").alias("spend"),
            F.max("day_of_month").alias("day"),
        )
    )
    account_window = Window.partitionBy("account_id")
    mtd_window = account_window.orderBy("day_of_month")
    columns = []
    for month in COMPARED_MONTHS:
        prefix = month.removesuffix("_month")
        is_covered = F.col("day_of_month") <= F.max(f"{month}_day").over(account_window)
        revenue = F.when(
            is_covered, as_money(zero_if_null(F.sum(f"{month}_price").over(mtd_window)))
        )
        columns += [
            revenue.alias(f"{prefix}_cum_price"),
            safe_divide(revenue, F.sum(f"{month}_spend").over(mtd_window)).alias(
                f"{prefix}_cum_roi"
            ),
        ]
    return daily_df.select("account_id", "day_of_month", *columns)
