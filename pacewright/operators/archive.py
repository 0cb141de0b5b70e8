"""Publication archive queries: previous publications, skipped periods and unannounced publications."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewright.config import DAILY, MONTHLY, WEEKLY, PeriodKind
from pacewright.functions.dates import (
    day_label,
    month_label,
    month_start,
    trailing_week_start,
    week_label,
)

PUBLICATION_KEY = ["account_id", "period_kind", "period_label"]

# Lookback windows for finding the previous publication.
LOOKBACK_DAYS = 16
LOOKBACK_WEEKS = 5


def with_previous_publication(
    due: DataFrame, kind: PeriodKind, archive: DataFrame
) -> DataFrame:
    """Add each due publication's latest saved predecessor and an `already_saved` flag.

    `due` is a calendar with period columns. A publication with no predecessor (an account's first, or
    the first after a gap) is flagged as `held_back`.
    """
    labels = F.array_prepend(_previous_period_labels(kind), F.col("period_label"))
    candidates = due.select(
        "account_id",
        F.struct("*").alias("due"),
        F.posexplode(labels).alias("periods_back", "period_label"),
    )
    saved = (
        archive.filter(F.col("period_kind") == kind.name)
        .groupBy("account_id", "period_label")
        .count()
    )
    saved_offset = F.when(F.col("count") > 0, F.col("periods_back"))
    previous_offset = F.when(saved_offset > 0, saved_offset)
    with_previous = (
        candidates.join(saved, ["account_id", "period_label"], "left")
        .groupBy([F.col(f"due.{name}").alias(name) for name in due.columns])
        .agg(
            F.min_by("period_label", previous_offset).alias("previous_label"),
            F.min(previous_offset).alias("periods_back"),
            (F.count_if(saved_offset == 0) > 0).alias("already_saved"),
        )
    )
    return with_previous.withColumn("held_back", F.col("periods_back").isNull())


def skipped_periods(archive: DataFrame, run_date: date) -> DataFrame:
    """Return the gaps in each account's saved publications, with the periods before and after each gap.

    A series that has stopped ends in a gap with a null `next_saved`, counted up to but excluding the
    period due on `run_date`. A month only counts as saved once its final publication is saved. Invalid
    period labels are ignored.
    """
    kind = F.col("period_kind")
    label = F.col("period_label")

    def parse_start(period_kind: PeriodKind, pattern: str, date_format: str) -> Column:
        return F.when(
            kind == period_kind.name,
            F.try_to_date(F.regexp_extract(label, pattern, 1), date_format),
        )

    start = F.coalesce(
        parse_start(DAILY, r"\A([0-9]{8})\z", "yyyyMMdd"),
        parse_start(WEEKLY, r"\A([0-9]{8})-[0-9]{8}\z", "yyyyMMdd"),
        parse_start(MONTHLY, r"\A([0-9]{4}年[0-9]{2})月整月\z", "yyyy'年'MM"),
    )
    saved = archive.select(
        "account_id", "period_kind", start.alias("last_saved")
    ).distinct()
    period_window = Window.partitionBy("account_id", "period_kind").orderBy(
        "last_saved"
    )
    yesterday = F.lit(run_date - timedelta(days=1))
    due_period_start = (
        F.when(kind == DAILY.name, yesterday)
        .when(kind == WEEKLY.name, trailing_week_start(yesterday))
        .otherwise(month_start(yesterday))
    )
    gap_end = F.coalesce("next_saved", due_period_start)
    days_apart = F.datediff(gap_end, "last_saved")
    periods_apart = (
        F.when(kind == DAILY.name, days_apart)
        .when(kind == WEEKLY.name, days_apart / 7)
        .otherwise(F.months_between(gap_end, "last_saved"))
    )
    return (
        saved.withColumn("next_saved", F.lead("last_saved").over(period_window))
        .withColumn("periods_skipped", periods_apart.cast("int") - 1)
        .filter(F.col("periods_skipped") > 0)
    )


def unannounced_publications(archive: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return saved publications with no delivered message, with a summary of their delivery attempts."""
    saved = (
        archive.filter(F.col("period_label").isNotNull())
        .groupBy(PUBLICATION_KEY)
        .agg(F.max("saved_at").alias("last_saved_at"))
    )
    attempts = outcomes.groupBy(PUBLICATION_KEY).agg(
        F.count("*").alias("attempts"),
        F.max("sent_at").alias("last_sent_at"),
        F.max_by("outcome", F.struct("sent_at", "receipt_id")).alias("last_outcome"),
        F.bool_or(F.col("outcome") == "delivered").alias("is_delivered"),
    )
    return (
        saved.join(attempts, PUBLICATION_KEY, "left")
        .filter(~F.col("is_delivered").eqNullSafe(True))
        .drop("is_delivered")
        .fillna({"attempts": 0})
    )


def _previous_period_labels(kind: PeriodKind) -> Column:
    """Return the candidate labels for a period's previous publication, newest first.

    A partial month is preceded by last month's final publication, and a final publication by the same
    month's partial one.
    """
    start = F.col("period_start")

    def build_offsets(count: int) -> Column:
        return F.sequence(F.lit(1), F.lit(count))

    if kind == DAILY:
        return F.transform(
            build_offsets(LOOKBACK_DAYS), lambda n: day_label(F.date_sub(start, n))
        )
    if kind == WEEKLY:
        return F.transform(
            build_offsets(LOOKBACK_WEEKS),
            lambda n: week_label(F.date_sub(start, 7 * n)),
        )
    month = F.when(F.col("train_mode"), F.add_months(start, -1)).otherwise(start)
    return F.array(month_label(month, is_partial=~F.col("train_mode")))
