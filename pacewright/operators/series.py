"""Daily time series of spend, ad revenue and organic revenue, used to train the forecast models.

Rows are aggregated by day first, so a series has at most one row per calendar day regardless of
the account's input size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels
from pacewright.functions.dates import day_range, month_start
from pacewright.functions.numbers import as_money, money_total
from pacewright.operators.extract import in_category, filter_valid_dates
from pacewright.session import get_cpu_task_count

SERIES_KEY = ["account_id", "series"]


def history(
    extract: DataFrame, calendar: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Return daily totals per series for train-mode accounts through the as-of date, without filling gaps."""
    is_spend = in_category("spending")
    series_name = (
        F.when(is_spend, "spend")
        .when(F.col("channel_type") == labels.paid_type, "ad_price")
        .when(F.col("channel_type") == labels.organic_type, "or_price")
    )
    amount = F.when(is_spend, F.col("spending")).otherwise(F.col("price"))
    daily_totals = (
        filter_valid_dates(
            extract.filter(in_category("spending", "price") & series_name.isNotNull())
        )
        .groupBy("account_id", series_name.alias("series"), "dates")
        .agg(money_total(amount).alias("amount"), F.count("*").alias("source_rows"))
    )
    # The join, gap filling and model fitting all reuse this partitioning.
    return (
        daily_totals.repartition(get_cpu_task_count(extract.sparkSession), "account_id")
        .join(calendar.filter("train_mode").select("account_id", "as_of"), "account_id")
        .filter(F.col("dates") <= F.col("as_of"))
    )


def fill_gaps(history: DataFrame) -> DataFrame:
    """Return one row per day from each series' start through the as-of date, zero-filling missing days."""
    is_source_day = F.col("day") == F.col("dates")
    return (
        history.withColumn("until", _day_before_next())
        .withColumn("day", F.explode(day_range("dates", "until")))
        .select(
            *SERIES_KEY,
            F.col("day").alias("dates"),
            F.when(is_source_day, F.col("amount")).otherwise(0).alias("amount"),
            F.when(is_source_day, F.col("source_rows"))
            .otherwise(0)
            .alias("source_rows"),
            "as_of",
        )
    )


def pack_series(history: DataFrame) -> DataFrame:
    """Collect each series into one row with a zero-filled, date-ordered `amounts` array ending at `as_of`.

    The array has one element per calendar day, so its size is independent of the account's data volume.
    """

    def pad_with_zeros(day: Column, index: Column) -> Column:
        next_day = F.coalesce(F.get("days", index + 1)["dates"], F.date_add("as_of", 1))
        zeros = F.array_repeat(
            as_money(F.lit(0)), F.datediff(next_day, day["dates"]) - 1
        )
        return F.concat(F.array(day["amount"]), zeros)

    sorted_days = F.sort_array(F.collect_list(F.struct("dates", "amount")))
    # Filling gaps within the array avoids a window sort over all daily rows, and most series have no gaps.
    has_gaps = F.size("days") <= F.datediff("as_of", F.get("days", 0)["dates"])
    amounts = F.when(
        has_gaps, F.flatten(F.transform("days", pad_with_zeros))
    ).otherwise(F.col("days.amount"))
    collected = history.groupBy(*SERIES_KEY, "as_of").agg(sorted_days.alias("days"))
    return collected.select(*SERIES_KEY, "as_of", amounts.alias("amounts"))


def find_gaps(history: DataFrame) -> DataFrame:
    """Find the date ranges that `fill_gaps` fills. A gap that reaches `as_of` means the series ended early."""
    return (
        history.withColumn("gap_end", _day_before_next())
        .filter(F.col("gap_end") > F.col("dates"))
        .select(
            *SERIES_KEY,
            F.date_add("dates", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "dates").alias("gap_days"),
            (F.col("gap_end") == F.col("as_of")).alias("reaches_as_of"),
        )
    )


def find_history_mismatches(
    history: DataFrame, daily_totals: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find days in the as-of month where the history differs from the sum of the daily detail."""
    detail = (
        daily_totals.join(calendar.filter("train_mode"), "account_id")
        .withColumnsRenamed(
            {"spend_ad": "spend", "price_ad": "ad_price", "price_or": "or_price"}
        )
        .unpivot(
            ["account_id", "as_of", "dates"],
            ["spend", "ad_price", "or_price"],
            "series",
            "detail",
        )
    )
    return (
        history.unionByName(detail, allowMissingColumns=True)
        .filter(F.col("dates") >= month_start("as_of"))
        .groupBy(*SERIES_KEY, "dates")
        .agg(
            money_total("detail").alias("detail_amount"),
            money_total("amount").alias("history_amount"),
        )
        .withColumn(
            "difference", as_money(F.col("detail_amount") - F.col("history_amount"))
        )
        .filter(F.col("difference") != 0)
    )


def _day_before_next() -> Column:
    next_day = F.lead("dates").over(Window.partitionBy(SERIES_KEY).orderBy("dates"))
    return F.coalesce(F.date_sub(next_day, 1), "as_of")
