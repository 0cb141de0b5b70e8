"""Split an extract into its logical tables, each with its own schema.

Depending on the row's `category`, `dates` holds a date, a week, a month name or a day count, so it
is only parsed after the split. Invalid dates become null. The detail, cohort and same-period tables
pass through any extra columns in the extract, adding a suffix to those that collide with the
table's own column names.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import COMPARED_MONTHS, DAILY, LABELS, WEEKLY, Labels, PeriodKind
from pacewright.functions.dates import (
    is_valid_day,
    is_week_label,
    parse_day,
    parse_elapsed_days,
)
from pacewright.functions.numbers import MONEY, money_total
from pacewright.operators.columns import column, get_extra_columns, rename
from pacewright.operators.joins import repartition_by_account
from pacewright.sources.schemas import COHORT_COLUMNS, MEASURES, TABLES

_PERIOD_VALUE_COLUMNS = ["channel_type", "spending", "num_dev", "price"]


def in_category(*categories: str) -> Column:
    return F.col("category").isin(*categories)


def is_distinct_from(column: str, label: str) -> Column:
    """Null-safe inequality: true if the column is null or differs from `label`."""
    return ~F.col(column).eqNullSafe(label)


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows where `dates` is a valid date, and cast the column to date."""
    return df.filter(is_valid_day("dates")).withColumn(
        "dates", F.col("dates").try_cast("date")
    )


def get_daily_rows(extract: DataFrame) -> DataFrame:
    """Return each campaign's daily measures from a daily extract."""
    return _get_detail_rows(extract).withColumn("dates", parse_day("dates"))


def get_dated_daily_rows(extract: DataFrame) -> DataFrame:
    """Return the rows of `get_daily_rows` that have a valid date."""
    return filter_valid_dates(_get_detail_rows(extract))


def get_cohort_rows(extract: DataFrame, kind: PeriodKind = DAILY) -> DataFrame:
    """Return device cohorts by activation week, covering five weeks in a daily extract or one in a weekly extract."""
    cohorts = extract.filter(in_category("weekly")).drop(
        "category", *_unused_cohort_columns(kind)
    )
    return rename(cohorts, "dates", "act_weeks").withColumn(
        "spending", F.col("spending").cast(MONEY)
    )


def get_period_rows(extract: DataFrame) -> DataFrame:
    """Return daily rows per channel type for the three comparison months of a weekly or monthly extract."""
    return extract.filter(in_category(*COMPARED_MONTHS)).select(
        "account_id",
        "row_no",
        F.col("category").alias("month_category"),
        parse_day("dates").alias("dates"),
        *_PERIOD_VALUE_COLUMNS,
    )


def get_same_period_rows(extract: DataFrame) -> DataFrame:
    """Return totals over the same elapsed days of each comparison month, from a weekly or monthly extract."""
    period_totals = extract.filter(in_category("now_month")).drop("category")
    return rename(period_totals, "dates", "month_category")


def gross_rows(extract: DataFrame, kind: PeriodKind = DAILY) -> DataFrame:
    """Return monthly payers and revenue across all devices, including previously acquired ones.

    A daily extract only covers the current month. Other extracts identify the month in `channel_type`.
    Last year's month is excluded, as it is not published.
    """
    month_category = F.lit("this_month") if kind == DAILY else F.col("channel_type")
    gross_rows = extract.filter(in_category("month_amount")).select(
        "account_id",
        "row_no",
        month_category.alias("month_category"),
        parse_elapsed_days("dates").alias("now_days"),
        "num_rech_dev",
        F.col("price").cast(MONEY),
    )
    return gross_rows.filter(is_distinct_from("month_category", "last_year_month"))


def condensed(
    extract: DataFrame,
    kind: PeriodKind = DAILY,
    labels: Labels = LABELS,
    for_curve: bool = True,
) -> DataFrame:
    """Pre-aggregate an extract to a few rows per account and day, preserving its calendar, curve and digest.

    Measures are summed, and labels that those outputs do not distinguish are merged. Gross rows are not
    rolled up, and every account keeps at least one row. A query scans the extract once, however often it
    references the result.

    Most dates are only needed for the curve. If `for_curve` is false, only the daily detail keeps its daily
    grain: history rows get a null date, and each comparison month is rolled up to its latest date.
    """
    group_keys = [
        expr.alias(name)
        for name, expr in _preaggregation_keys(kind, labels, for_curve).items()
    ]
    if for_curve or kind == DAILY:
        return repartition_by_account(extract.groupBy(group_keys).agg(*_sum_measures()))
    latest_date = F.max(
        F.when(in_category(*kind.dated_categories), parse_day("dates"))
    ).cast("string")
    aggregated = extract.groupBy(group_keys).agg(
        *_sum_measures(), latest_date.alias("latest")
    )
    return repartition_by_account(
        aggregated.withColumn("dates", F.coalesce("dates", "latest")).drop("latest")
    )


class DailyAggregates(NamedTuple):
    """A daily extract's `condensed` rows, its totals by channel and region, and their shared source, `both`."""

    condensed: DataFrame
    by_line: DataFrame
    both: DataFrame


def compute_daily_aggregates(
    extract: DataFrame, labels: Labels = LABELS
) -> DailyAggregates:
    """Compute a daily publication's aggregates other than its curve. Cache `both` to get them in a single pass."""
    keys = _preaggregation_keys(DAILY, labels, for_curve=False)
    line_keys = {
        name: F.col(name)
        for name in ("account_id", "category", "channel_name", "region")
    }
    # Emit each detail row twice: once for the per-day aggregate and once for the per-line aggregate.
    is_line = F.explode(
        F.when(in_category("daily"), F.lit([False, True])).otherwise(F.lit([False]))
    )
    group_keys = [
        F.when(F.col("is_line"), line_keys.get(name)).otherwise(keys[name]).alias(name)
        for name in keys
    ]
    exploded = extract.select(*keys, *MEASURES, is_line.alias("is_line"))
    aggregated = exploded.groupBy("is_line", *group_keys).agg(*_sum_measures())
    by_day, by_line = (
        aggregated.filter(F.col("is_line") == flag).drop("is_line")
        for flag in (False, True)
    )
    return DailyAggregates(repartition_by_account(by_day), by_line, aggregated)


def summarize_accounts(extract: DataFrame, kind: PeriodKind = DAILY) -> DataFrame:
    """Return each account's total row count, plus the latest date, spend and revenue of its dated rows."""
    is_dated = in_category(*kind.dated_categories)
    return extract.groupBy("account_id").agg(
        F.count("*").alias("row_count"),
        F.max(F.when(is_dated, parse_day("dates"))).alias("as_of"),
        money_total("spending", is_dated).alias("spending"),
        money_total("price", is_dated).alias("price"),
    )


def profile_categories(extract: DataFrame, kind: PeriodKind = DAILY) -> DataFrame:
    """Profile each account and category: its row count, whether the publication uses it, and the
    number of rows whose `dates` value is invalid for that category."""
    day_categories = [*kind.dated_categories, "price", "spending"]
    is_valid = F.when(in_category(*day_categories), parse_day("dates").isNotNull())
    is_valid = is_valid.when(
        in_category("month_amount"), parse_elapsed_days("dates").isNotNull()
    )
    if kind in (DAILY, WEEKLY):
        is_valid = is_valid.when(
            in_category("weekly"), is_week_label("dates").eqNullSafe(True)
        )
    if kind != DAILY:
        is_month_name = F.col("dates").isin(*COMPARED_MONTHS)
        is_valid = is_valid.when(
            in_category("now_month"), is_month_name.eqNullSafe(True)
        )
    return (
        extract.select("account_id", "category", is_valid.alias("fits"))
        .groupBy("account_id", "category")
        .agg(
            (F.count("fits") > 0).alias("is_used"),
            F.count("*").alias("row_count"),
            F.count_if(~F.col("fits")).alias("bad_dates"),
        )
    )


def profile_columns(extract: DataFrame, kind: PeriodKind = DAILY) -> DataFrame:
    """Profile each populated column per category: its account count, non-null row count and output table.

    `published_in` is null if the values are only used in aggregates or are not published at all.
    """
    names = get_extra_columns(extract, ["account_id", "row_no", "category"])
    count_map = F.create_map(
        *(expr for name in names for expr in (F.lit(name), F.count(column(name))))
    )
    non_null_counts = (
        extract.groupBy("account_id", "category")
        .agg(count_map.alias("counts"))
        .select("category", F.explode("counts").alias("column_name", "filled_rows"))
        .filter(F.col("filled_rows") > 0)
    )
    name = F.col("column_name")
    if kind == DAILY:
        table = F.when(
            in_category("daily") & ~name.isin(*COHORT_COLUMNS), "daily_detail"
        )
    else:
        is_period_column = in_category(*COMPARED_MONTHS) & name.isin(
            "dates", *_PERIOD_VALUE_COLUMNS
        )
        table = F.when(is_period_column, "period_daily").when(
            in_category("now_month"), "same_period_totals"
        )
    if kind in (DAILY, WEEKLY):
        table = table.when(
            in_category("weekly") & ~name.isin(_unused_cohort_columns(kind)),
            "weekly_cohorts",
        )
    return non_null_counts.groupBy(
        "category",
        name,
        name.isin(*TABLES[kind.table]).alias("is_declared"),
        table.alias("published_in"),
    ).agg(F.count("*").alias("accounts"), F.sum("filled_rows").alias("filled_rows"))


def _preaggregation_keys(
    kind: PeriodKind, labels: Labels, for_curve: bool
) -> dict[str, Column]:
    def null_unless_in(name: str, *values: str) -> Column:
        return F.when(F.col(name).isin(*values), F.col(name))

    used_categories = [*kind.dated_categories, "price", "spending", "month_amount"]
    day_categories = used_categories if for_curve else DAILY.dated_categories
    is_gross = in_category("month_amount")
    channel_type = F.col("channel_type")
    is_other_type = ~is_gross & ~channel_type.isin(
        labels.paid_type, labels.organic_type
    )
    keys = {
        "account_id": F.col("account_id"),
        "category": null_unless_in("category", *used_categories),
        "dates": F.when(
            is_gross | (in_category(*day_categories) & is_valid_day("dates")),
            F.col("dates"),
        ),
        "row_no": F.when(is_gross, F.col("row_no")),
        "channel_type": F.when(is_other_type, "").otherwise(channel_type),
    }
    if kind == DAILY:
        keys["channel_name"] = null_unless_in("channel_name", labels.business_channel)
        keys["region"] = null_unless_in("region", labels.core_region)
    return keys


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]


def _unused_cohort_columns(kind: PeriodKind) -> list[str]:
    return ["num_rech_dev", "price"] if kind == DAILY else []


def _get_detail_rows(extract: DataFrame) -> DataFrame:
    return extract.filter(in_category("daily")).drop("category", *COHORT_COLUMNS)
