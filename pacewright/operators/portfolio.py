"""Metrics across all accounts: subtotals, rankings and benchmarks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels
from pacewright.functions.dates import days_in_month, month_start, week_start
from pacewright.functions.numbers import (
    as_money,
    sum_measures,
    money_total,
    safe_divide,
)
from pacewright.operators.breakdowns import grain_name
from pacewright.operators.extract import get_daily_rows, get_dated_daily_rows
from pacewright.operators.targets import (
    LINE_LABELS,
    has_line_labels,
    with_month_targets,
)

_ROLLUP_GRAINS = {
    "month": ["month_start"],
    "studio": ["month_start", "studio"],
    "region": ["month_start", "studio", "region"],
}

# Limits the relative rank error of approximate quantiles to 1/1000.
_QUANTILE_ACCURACY = 1_000
# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_rollup(
    extract_df: DataFrame, accounts_df: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Roll up paid spend, devices, revenue and ROI by month, then studio, then region.

    A null studio or region forms its own group, so every grain adds up to the same totals.
    """
    per_account_df = (
        get_dated_daily_rows(extract_df)
        .filter(F.col("channel_type").isNotNull())
        .groupBy("account_id", month_start("dates").alias("month_start"), "region")
        .agg(
            money_total("spending", F.col("channel_type") == labels.paid_type).alias(
                "spending"
            ),
            *sum_measures("num_dev", "price"),
        )
    )
    dimensions = _ROLLUP_GRAINS["region"]
    measures = ["spending", "num_dev", "price"]
    return (
        _with_studio(per_account_df, accounts_df)
        .groupingSets(list(_ROLLUP_GRAINS.values()), *dimensions)
        .agg(
            grain_name(_ROLLUP_GRAINS, dimensions).alias("grain"),
            F.count_distinct("account_id").alias("accounts"),
            *sum_measures(*measures),
        )
        .select(
            "grain",
            *dimensions,
            "accounts",
            *measures,
            safe_divide("price", "spending").alias("roi"),
        )
    )


def rank_accounts_behind_plan(
    metrics_df: DataFrame,
    plan_df: DataFrame,
    accounts_df: DataFrame,
    labels: Labels = LABELS,
    top_n: int = 5,
) -> DataFrame:
    """Return the `top_n` accounts per studio and month by revenue shortfall against the target to date.

    `metrics_df` comes from `kpis.compute_account_metrics`. The target is prorated evenly over the month.
    """
    prorated_target = (
        F.col("month_price_target") * F.dayofmonth("as_of") / days_in_month("as_of")
    )
    behind_plan_df = (
        with_month_targets(metrics_df, plan_df, labels)
        .withColumn("due_price", as_money(prorated_target))
        .withColumn(
            "shortfall", as_money(F.col("due_price") - F.col("cumulate_all_price"))
        )
        .filter((F.col("month_price_target") > 0) & (F.col("shortfall") > 0))
    )
    # Spark applies the rank limit inside every task before it shuffles by studio.
    rank_window = Window.partitionBy("studio", "plan_month").orderBy(
        F.desc("shortfall"), "account_id"
    )
    return (
        _with_studio(behind_plan_df, accounts_df)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "account_id",
            "studio",
            F.col("plan_month").alias("month_start"),
            "rank_no",
            "as_of",
            F.col("month_price_target").alias("price_target"),
            "cumulate_all_price",
            "due_price",
            "shortfall",
        )
    )


def estimate_roi_quantiles(extract_df: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Compute approximate quantiles of daily ROI and cost per install for paid campaigns."""
    is_comparable = (
        (F.col("channel_type") == labels.paid_type)
        & has_line_labels()
        & F.col("price").isNotNull()
        & (F.col("spending") > 0)
        & (F.col("num_dev") > 0)
    )
    roi = F.percentile_approx(
        safe_divide("price", "spending"), [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
    )
    cpi = F.percentile_approx(
        safe_divide("spending", "num_dev"), [0.5, 0.9], _QUANTILE_ACCURACY
    )
    return (
        get_daily_rows(extract_df)
        .filter(is_comparable)
        .groupBy(LINE_LABELS)
        .agg(
            F.count("*").alias("row_count"),
            roi[0].alias("roi_p10"),
            roi[1].alias("roi_p50"),
            roi[2].alias("roi_p90"),
            cpi[0].alias("cpi_p50"),
            cpi[1].alias("cpi_p90"),
        )
    )


def estimate_active_campaigns(extract_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct campaigns with spend per region by day, week and month.

    Only daily HLL sketches are built from the detail rows. Weekly and monthly counts merge those sketches.
    """
    campaign_hash = F.xxhash64("account_id", "channel_name", "campaign")
    daily_df = (
        get_dated_daily_rows(extract_df)
        .filter(
            F.col("region").isNotNull()
            & F.col("campaign").isNotNull()
            & (F.col("spending") > 0)
        )
        .groupBy("dates", "region")
        .agg(
            *sum_measures("spending"),
            F.hll_sketch_agg(campaign_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    period_starts = {
        "day": F.col("dates"),
        "week": week_start("dates"),
        "month": month_start("dates"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_df.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "region")
        .agg(
            *sum_measures("spending"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("campaigns"),
        )
    )


def _with_studio(df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    return df.join(accounts_df.select("account_id", "studio"), "account_id", "left")
