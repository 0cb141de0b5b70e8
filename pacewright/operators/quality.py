"""Data quality checks for extract issues that publications tolerate silently but that need review."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import DAILY, LABELS, PERIOD_KINDS, Labels, PeriodKind
from pacewright.functions.dates import days_left
from pacewright.functions.numbers import as_money, sum_measures, zero_if_null, sum_where
from pacewright.operators.calendars import publication_calendar
from pacewright.operators.extract import get_daily_rows, in_category, filter_valid_dates
from pacewright.operators.spreading import spread
from pacewright.operators.targets import LINE_LABELS, is_plan_line, with_month_targets
from pacewright.sources.schemas import CAMPAIGN_LABELS, MEASURES

_COMPARED_MEASURES = ["spending", "num_dev", "price"]


def check_readiness(
    extract: DataFrame,
    plan: DataFrame,
    accounts: DataFrame,
    kind: PeriodKind,
    run_date: date,
) -> DataFrame:
    """Return each account's publication readiness: the first check that fails, or `ready`.

    Nothing is published if the extract is missing or has no valid date. A stale extract repeats an old
    publication. A missing plan leaves the completion rates null, and missing history for an open month
    leaves the pace null.
    """
    extract_accounts = extract.groupBy("account_id").agg(
        F.lit(True).alias("has_extract")
    )
    all_accounts = (
        accounts.select("account_id")
        .join(extract_accounts, "account_id", "full")
        .join(
            with_month_targets(publication_calendar(extract, kind), plan),
            "account_id",
            "left",
        )
    )
    age_days = F.datediff(F.lit(run_date), "as_of")
    status = (
        F.when(F.col("has_extract").isNull(), "no_extract")
        .when(F.col("as_of").isNull(), "no_valid_day")
        .when(age_days > kind.interval_days, "stale")
        .when(F.col("line_count").isNull(), "no_plan")
        .when(~F.col("train_mode") & (days_left("as_of") > 0), "no_history")
        .otherwise("ready")
    )
    return all_accounts.select(
        "account_id", "as_of", age_days.alias("age_days"), status.alias("status")
    )


def find_duplicate_rows(extract: DataFrame) -> DataFrame:
    """Find duplicate detail rows and the amounts by which they inflate the totals."""
    dimensions = ["dates", *CAMPAIGN_LABELS]
    key = ["account_id", *dimensions, *MEASURES]
    duplicate_count = F.count("*") - 1
    return (
        spread(extract.filter(in_category("daily")), *key)
        .groupBy(key)
        .agg(F.min("row_no").alias("row_no"), duplicate_count.alias("copies"))
        .filter(F.col("copies") > 0)
        .select(
            "account_id",
            "row_no",
            *dimensions,
            "copies",
            as_money(F.col("copies") * zero_if_null("spending")).alias(
                "surplus_spending"
            ),
            (F.col("copies") * zero_if_null("num_dev")).alias("surplus_num_dev"),
            as_money(F.col("copies") * zero_if_null("price")).alias("surplus_price"),
        )
    )


def find_misspelt_labels(
    extract: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Find detail labels that differ from a canonical label only in case or whitespace.

    The canonical labels are the two channel types and the most common spelling of each channel and
    region in the account's plans. Labels are matched exactly elsewhere, so these rows are missing from
    the metrics of the canonical label, which is returned as `meant`.
    """
    join_keys = ["account_id", "dimension", "folded"]
    plan_labels = (
        plan.filter(is_plan_line(labels))
        .unpivot("account_id", LINE_LABELS, "dimension", "label")
        .groupBy(
            "account_id", "dimension", _normalize_label(F.col("label")).alias("folded")
        )
        .agg(F.mode("label", deterministic=True).alias("planned_label"))
    )
    detail_labels = (
        get_daily_rows(extract)
        .groupBy("account_id", "channel_type", *LINE_LABELS)
        .agg(F.count("*").alias("row_count"), *sum_measures("spending", "price"))
        .unpivot(
            ["account_id", "row_count", "spending", "price"], None, "dimension", "label"
        )
        .groupBy("account_id", "dimension", "label")
        .agg(*sum_measures("row_count", "spending", "price"))
        .withColumn("folded", _normalize_label(F.col("label")))
    )
    canonical_types = [
        F.when(
            (F.col("dimension") == "channel_type")
            & (F.col("folded") == _normalize_label(F.lit(name))),
            name,
        )
        for name in (labels.paid_type, labels.organic_type)
    ]
    return (
        detail_labels.join(plan_labels, join_keys, "left")
        .withColumn("meant", F.coalesce("planned_label", *canonical_types))
        .filter(F.col("label") != F.col("meant"))
        .select(
            "account_id",
            "dimension",
            "label",
            "meant",
            "row_count",
            "spending",
            "price",
        )
    )


def get_as_of_month_daily_totals(
    extract: DataFrame, kind: PeriodKind, labels: Labels = LABELS
) -> DataFrame:
    """Sum the paid and organic rows per account and day for the extract's as-of month."""
    category = "daily" if kind == DAILY else "this_month"
    is_compared = in_category(category) & F.col("channel_type").isin(
        labels.paid_type, labels.organic_type
    )
    valid_df = filter_valid_dates(extract.filter(is_compared))
    return valid_df.groupBy("account_id", "dates").agg(
        *sum_measures(*_COMPARED_MEASURES)
    )


def find_extract_conflicts(daily_totals: DataFrame) -> DataFrame:
    """Find daily measures that differ between an account's extracts; null where an extract lacks the day.

    `daily_totals` is the union of `get_as_of_month_daily_totals` for all extracts, tagged with `period_kind`.
    """
    kinds = [kind.name for kind in PERIOD_KINDS]
    pivot_exprs = [
        as_money(sum_where("value", F.col("period_kind") == kind)).alias(kind)
        for kind in kinds
    ]
    return (
        daily_totals.unpivot(
            ["account_id", "dates", "period_kind"],
            _COMPARED_MEASURES,
            "measure",
            "value",
        )
        .groupBy("account_id", "dates", "measure")
        .agg(*pivot_exprs)
        .filter(F.greatest(*kinds) != F.least(*kinds))
    )


def _normalize_label(label: Column) -> Column:
    return F.lower(F.regexp_replace(label, r"[\s\p{Z}]", ""))
