"""Payback of weekly device acquisition cohorts over their first five weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels
from pacewright.functions.dates import is_week_label
from pacewright.functions.numbers import (
    finite_or_null,
    first_by_row,
    sum_measures,
    money_total,
    zero_if_null,
    safe_divide,
    total,
)
from pacewright.operators.calendars import get_trailing_weeks
from pacewright.operators.extract import get_cohort_rows
from pacewright.operators.joins import join_lookup
from pacewright.operators.targets import (
    LINE_LABELS,
    SHEET_KEY,
    has_line_labels,
    is_plan_line,
)
from pacewright.sources.schemas import COHORT_WEEKS


def build_payback_curve(extract: DataFrame) -> DataFrame:
    """Compute payback metrics per channel and cohort at each observed age, aggregated across regions."""
    age_structs = [
        F.struct(
            F.lit(week).alias("age_week"),
            F.col(f"cum_rech_ndev_week{week}").alias("cum_payers"),
            F.col(f"cum_price_week{week}").alias("cum_price"),
        )
        for week in COHORT_WEEKS
    ]
    cohorts_by_age = (
        get_cohort_rows(extract)
        .filter(F.col("act_weeks").isNotNull() & F.col("channel_name").isNotNull())
        .select("*", F.inline(F.array(*age_structs)))
        .filter(F.col("cum_price").isNotNull())
    )
    cohort_totals = cohorts_by_age.groupBy(
        "account_id", "act_weeks", "channel_name", "age_week"
    ).agg(
        *sum_measures("spending", "num_dev"),
        total("cum_payers").alias("cum_payers"),
        money_total("cum_price").alias("cum_price"),
    )
    return cohort_totals.withColumns(
        {
            "roi": safe_divide("cum_price", "spending"),
            "pay_rate": safe_divide("cum_payers", "num_dev"),
            "price_per_device": safe_divide("cum_price", "num_dev"),
            "paid_back": (F.col("spending") > 0)
            & (F.col("cum_price") >= F.col("spending")),
        }
    )


def compare_first_week_to_plan(
    extract: DataFrame, calendar: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Compare first-week ROI with its target for the paid cohorts in the five published weeks."""
    cohorts = (
        get_cohort_rows(extract)
        .filter((F.col("channel_type") == labels.paid_type) & has_line_labels())
        .groupBy("account_id", "act_weeks", *LINE_LABELS)
        .agg(
            *sum_measures("spending"),
            money_total("cum_price_week1").alias("week1_price"),
        )
        .withColumn("week1_roi", safe_divide("week1_price", "spending"))
    )
    line_targets = (
        plan.filter(is_plan_line(labels))
        .groupBy(*SHEET_KEY, *LINE_LABELS)
        .agg(finite_or_null(first_by_row("week_roi")).alias("target_roi"))
    )
    return (
        cohorts.join(get_trailing_weeks(calendar), ["account_id", "act_weeks"])
        .join(line_targets, [*SHEET_KEY, *LINE_LABELS], "left")
        .select(
            "account_id",
            "week_no",
            *LINE_LABELS,
            "plan_month",
            "spending",
            "week1_price",
            "week1_roi",
            "target_roi",
            safe_divide("week1_roi", "target_roi").alias("roi_complete"),
        )
    )


def project_week5_revenue(extract: DataFrame, prior_cohorts: float = 2.0) -> DataFrame:
    """Predict each cohort's five-week revenue as a multiple of its first-week revenue.

    Each account's multiplier is shrunk towards the global multiplier, using a prior equivalent to
    `prior_cohorts` average cohorts. It is fitted on mature cohorts, holding out each account's latest
    mature week, which `split` marks as the test set. Predictions are floored at first-week revenue
    and fall back to it when there is no training data.
    """
    week1 = F.col("cum_price_week1")
    week5 = F.col("cum_price_week5")
    cohorts = get_cohort_rows(extract).filter(
        week1.isNotNull() & is_week_label("act_weeks")
    )
    has_revenue = week1 > 0
    mature_weeks = (
        cohorts.filter(week5.isNotNull() & F.col("account_id").isNotNull())
        .groupBy("account_id", "act_weeks")
        .agg(
            F.count_if(has_revenue).alias("cohorts"),
            money_total(week1, has_revenue).alias("early"),
            money_total(week5, has_revenue).alias("late"),
        )
    )
    training_sums = [
        (F.sum(name) - F.max_by(name, "act_weeks")).alias(name)
        for name in ("cohorts", "early", "late")
    ]
    account_stats = mature_weeks.groupBy("account_id").agg(
        F.max("act_weeks").alias("test_week"), *training_sums
    )

    prior_aggs = [
        (prior_cohorts * safe_divide(F.sum(name), F.sum("cohorts"))).alias(name)
        for name in ("early", "late")
    ]
    prior = account_stats.agg(F.struct(*prior_aggs)).scalar()
    multiplier = safe_divide(
        zero_if_null("late") + prior["late"], zero_if_null("early") + prior["early"]
    )
    split = (
        F.when(week5.isNull(), "open")
        .when(F.col("act_weeks") == F.col("test_week"), "test")
        .otherwise("train")
    )
    return join_lookup(cohorts, account_stats, ["account_id"], "left").select(
        "account_id",
        "row_no",
        "act_weeks",
        split.alias("split"),
        week1,
        week5,
        F.greatest(week1 * multiplier, week1.cast("double")).alias("predicted_week5"),
    )
