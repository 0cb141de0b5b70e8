"""Prediction intervals for month-end revenue and the probability of reaching the plan target.

In-sample residuals understate the error, because a 31-day seasonal pattern fitted to a few months
overfits the noise. The error is therefore measured by backtesting: each account's forecast is replayed from
earlier cutoffs, with a horizon equal to the days left in its month, and compared with the actuals. A new
error, divided by the root mean square of n earlier ones, follows Student's t with n degrees of freedom.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels
from pacewright.functions import student
from pacewright.functions.dates import days_left
from pacewright.functions.numbers import (
    array_money_sum,
    array_sum,
    as_money,
    money_total,
    zero_if_null,
)
from pacewright.operators.forecast import split_holdout, with_forecast
from pacewright.operators.targets import with_month_targets


def estimate_revenue_interval(
    series_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Estimate month-end revenue and its 80% prediction interval for each train-mode account.

    `error_count` is the sample size for `typical_error`, and `error_method` is how it was estimated:

    - `replays`: from every backtest replay that the history allows.
    - `daily_changes`: the history is too short to replay, so it is modelled as a random walk with
      variance estimated from its daily changes, the first of which is measured from 0.
    - `no_revenue`: there is no paid or organic history, so projected revenue is zero.
    - `month_ended`: no days remain in the month.
    """
    horizon = days_left("as_of")
    replay_count = zero_if_null("replays")
    method = (
        F.when(horizon == 0, "month_ended")
        .when(F.col("history_days").isNull(), "no_revenue")
        .when(replay_count > 0, "replays")
        .otherwise("daily_changes")
    )
    # Each random walk step contributes to the total on its own day and on every later day.
    walk_error = F.sqrt(
        F.col("step_variance") * horizon * (horizon + 1) * (2 * horizon + 1) / 6
    )
    error = F.when(method == "replays", F.col("replay_error")).when(
        method == "daily_changes", walk_error
    )
    error_count = F.when(method == "replays", replay_count).when(
        method == "daily_changes", F.col("history_days")
    )
    estimates_df = (
        calendar_df.filter("train_mode")
        .join(_compute_forecast_errors(series_df), "account_id", "left")
        .select(
            "account_id",
            "as_of",
            horizon.alias("days_left"),
            as_money(zero_if_null("earned")).alias("actual_price"),
            zero_if_null(F.col("earned") + F.col("expected")).alias("projected_price"),
            zero_if_null(error).alias("typical_error"),
            method.alias("error_method"),
            zero_if_null(error_count).cast("int").alias("error_count"),
        )
    )
    margin = student.critical_value(0.8, F.greatest("error_count", F.lit(1))) * F.col(
        "typical_error"
    )
    bounds = {
        "price_low": F.greatest(
            F.col("projected_price") - F.col("margin"), "actual_price"
        ),
        "price_high": F.col("projected_price") + F.col("margin"),
    }
    return estimates_df.withColumn("margin", margin).withColumns(bounds).drop("margin")


def with_hit_probability(
    intervals_df: DataFrame, plan_df: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Add each account's revenue target and the probability of reaching it; null without a plan."""
    target = F.col("month_price_target")
    error = F.col("typical_error")
    surplus = F.col("projected_price") - target
    probability = (
        F.when(F.col("actual_price") >= target, 1.0)
        .when(error == 0, (surplus >= 0).cast("double"))
        .otherwise(
            student.cdf(
                F.try_divide(surplus, error), F.greatest("error_count", F.lit(1))
            )
        )
    )
    return with_month_targets(intervals_df, plan_df, labels).select(
        *intervals_df.columns,
        target.alias("price_target"),
        probability.alias("hit_probability")
    )


def _compute_forecast_errors(series_df: DataFrame) -> DataFrame:
    """Compute actual and forecast revenue, replay RMSE and step variance per account with a revenue series."""
    replay = F.col("replay")
    horizon = F.col("days_left")
    length = F.size("amounts")
    # Replay 0 is the current forecast. The others are a week apart, or more if they would mostly overlap.
    stride = F.greatest(F.lit(7), (horizon / 2).cast("int"))
    max_replays = F.when(
        (horizon > 0) & (length > horizon), F.ceil((length - horizon) / stride)
    ).otherwise(0)

    def cutoff_offset(replay_id: Column) -> Column:
        return F.when(replay_id == 0, 0).otherwise(horizon + (replay_id - 1) * stride)

    def has_revenue(replay_id: Column) -> Column:
        window_amounts = F.slice(
            "amounts", length - cutoff_offset(replay_id), horizon + 1
        )
        return F.exists(window_amounts, lambda amount: amount != 0)

    # Skip earlier windows with no revenue (e.g. gaps from a mistyped year); their errors are uninformative.
    replay_ids = F.filter(
        F.sequence(F.lit(0), max_replays.cast("int")),
        lambda n: (n <= 1) | has_revenue(n),
    )
    replays_df = (
        series_df.filter(F.col("series").isin("ad_price", "or_price"))
        .withColumn("days_left", days_left("as_of"))
        .withColumn("replay", F.explode(replay_ids))
    )
    mtd_amounts = F.slice(F.reverse("amounts"), 1, F.dayofmonth("as_of"))
    amounts = F.col("amounts").cast("array<double>")
    squared_diffs = F.zip_with(
        amounts,
        F.array_prepend(amounts, 0.0),
        lambda current, previous: zero_if_null((current - previous) ** 2),
    )
    # Sum ad and organic errors before squaring them, as they tend to be positively correlated.
    errors_df = (
        with_forecast(
            split_holdout(
                replays_df, F.date_sub("as_of", cutoff_offset(replay)), horizon
            ),
            days=horizon,
        )
        .groupBy("account_id", "replay")
        .agg(
            money_total(array_money_sum(mtd_amounts), replay == 0).alias("earned"),
            F.sum(F.when(replay == 0, array_sum(squared_diffs) / length)).alias(
                "step_variance"
            ),
            F.max(length).alias("history_days"),
            F.sum(array_sum("forecast")).alias("expected"),
            F.sum(array_sum("actual") - array_sum("forecast")).alias("error"),
        )
    )
    return errors_df.groupBy("account_id").agg(
        money_total("earned").alias("earned"),
        F.min_by("expected", "replay").alias("expected"),
        F.max("step_variance").alias("step_variance"),
        F.max("history_days").alias("history_days"),
        F.count_if(replay > 0).alias("replays"),
        F.sqrt(F.avg(F.when(replay > 0, F.col("error") ** 2))).alias("replay_error"),
    )
