"""Jobs that compute portfolio-level metrics across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import DEFAULTS, Settings
from pacewright.operators import kpis, portfolio
from pacewright.plans.inputs import Inputs


def portfolio_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate spend, devices, revenue and ROI by month, studio and region, with subtotals."""
    inputs = Inputs(spark, data_dir, settings)
    return portfolio.build_rollup(
        inputs.extract(), inputs.table("ad_accounts"), settings.labels
    )


def accounts_behind_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each studio's five accounts whose revenue is pacing furthest behind plan."""
    inputs = Inputs(spark, data_dir, settings)
    metrics = kpis.compute_account_metrics(inputs.day_totals())
    accounts = inputs.table("ad_accounts")
    return portfolio.rank_accounts_behind_plan(
        metrics, inputs.plan(), accounts, settings.labels
    )


def approx_roi_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of daily campaign ROI and cost per install, by channel and region."""
    return portfolio.estimate_roi_quantiles(
        Inputs(spark, data_dir, settings).extract(), settings.labels
    )


def approx_active_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct campaigns with spend in each region per day, week and month."""
    return portfolio.estimate_active_campaigns(
        Inputs(spark, data_dir, settings).extract()
    )
