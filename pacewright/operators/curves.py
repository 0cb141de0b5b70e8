"""Daily spend and revenue curves for a month, with the derived pacing and month-end projections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewright.config import DAILY, LABELS, Labels, PeriodKind
from pacewright.functions.dates import day_range, month_start
from pacewright.functions.numbers import (
    as_money,
    money_total,
    zero_if_null,
    safe_divide,
    running_total,
    sum_where,
)
from pacewright.operators import series
from pacewright.operators.extract import in_category, filter_valid_dates
from pacewright.operators.forecast import with_forecast
from pacewright.operators.targets import with_month_targets

# Maps each series, plus total revenue, to the curve column that holds its daily value.
DAILY_COLUMNS = {
    "spend": "pred_spend",
    "ad_price": "ad_pred_price",
    "or_price": "or_pred_price",
}
_DAILY_COLUMNS_WITH_TOTAL = DAILY_COLUMNS | {"price": "pred_price"}

CURVE_COLUMNS = [
    *_DAILY_COLUMNS_WITH_TOTAL.values(),
    *(f"cum_{name}" for name in _DAILY_COLUMNS_WITH_TOTAL),
]


def build_forecast_curve(packed_series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a daily curve of actuals followed by forecasts for each train-mode account's full as-of month.

    Missing series, and days before a series starts, are filled with 0.
    """
    return _add_running_totals(_combine_actuals_and_forecasts(packed_series, calendar))


def build_actual_curve(
    extract: DataFrame,
    calendar: DataFrame,
    kind: PeriodKind = DAILY,
    labels: Labels = LABELS,
) -> DataFrame:
    """Build an actuals-only curve for accounts without history, which is how completed months are exported.

    Only days with paid rows are included. Missing measures stay null, and a day's total revenue is
    null unless both paid and organic revenue are known. Like the month-to-date totals, this assumes the
    extract covers one month: a row from another month appears on its own date and counts in the totals.
    """
    return _add_running_totals(_get_daily_actuals(extract, calendar, kind, labels))


def month_curve(
    extract: DataFrame,
    calendar: DataFrame,
    kind: PeriodKind = DAILY,
    labels: Labels = LABELS,
) -> DataFrame:
    """Build each account's curve as in `build_forecast_curve` or `build_actual_curve`, whichever applies."""
    combined = _combine_actuals_and_forecasts(
        series.pack_series(series.history(extract, calendar, labels)), calendar
    )
    return _add_running_totals(
        combined.unionByName(_get_daily_actuals(extract, calendar, kind, labels))
    )


def expected_pace(curve: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the fraction of month-end spend and revenue that each account has reached by its as-of date.

    Completion is measured against this rather than elapsed time because daily volumes vary within a month.
    The fractions are null if the curve is missing the as-of date or the last day of the month.
    """

    def completion_ratio(column: str) -> Column:
        return safe_divide(
            _value_on(column, F.col("as_of")), _value_on(column, F.last_day("as_of"))
        )

    pace = curve.groupBy("account_id").agg(
        completion_ratio("cum_spend").alias("plan_spend_complete"),
        completion_ratio("cum_price").alias("plan_price_complete"),
        safe_divide(completion_ratio("cum_price"), completion_ratio("cum_spend")).alias(
            "plan_roi_complete"
        ),
    )
    return calendar.join(pace, "account_id", "left")


def project_month_end(
    curve: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Project each account's month-end totals from `build_forecast_curve` output and compare them with targets."""
    month_end_totals = curve.groupBy("account_id", "as_of").agg(
        money_total("actual_spend").alias("actual_spend"),
        money_total("actual_price").alias("actual_price"),
        _value_on("cum_spend", F.last_day("as_of")).alias("projected_spend"),
        _value_on("cum_price", F.last_day("as_of")).alias("projected_price"),
    )
    return with_month_targets(month_end_totals, plan, labels).select(
        "account_id",
        "as_of",
        "actual_spend",
        "actual_price",
        F.col("month_spend_target").alias("spend_target"),
        F.col("month_price_target").alias("price_target"),
        "projected_spend",
        "projected_price",
        safe_divide("projected_price", "projected_spend").alias("projected_roi"),
        safe_divide("projected_spend", "month_spend_target").alias(
            "projected_spend_complete"
        ),
        safe_divide("projected_price", "month_price_target").alias(
            "projected_price_complete"
        ),
    )


def find_target_reach_dates(
    curve: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Find the first dates on which each account exhausts its budget and reaches its revenue target.

    A date is null if there is no target or it is not reached this month. Dates after `as_of` are
    forecasts.
    """

    def first_date_reached(cum_col: str, target_col: str) -> Column:
        return F.min(
            F.when(
                (F.col(cum_col) >= F.col(target_col)) & (F.col(target_col) > 0),
                F.col("dates"),
            )
        )

    curve_with_targets = with_month_targets(curve, plan, labels).withColumnsRenamed(
        {"month_spend_target": "spend_target", "month_price_target": "price_target"}
    )
    return curve_with_targets.groupBy(
        "account_id", "as_of", "spend_target", "price_target"
    ).agg(
        first_date_reached("cum_spend", "spend_target").alias("budget_spent_on"),
        first_date_reached("cum_price", "price_target").alias("target_reached_on"),
    )


def _combine_actuals_and_forecasts(
    packed_series: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Expand each series into daily actuals through the as-of date and forecasts after it, zero-filled elsewhere."""
    newest_first = F.slice(F.reverse("amounts"), 1, F.dayofmonth("as_of"))
    month_values = F.struct(newest_first.alias("past"), "forecast")
    pivot_aggs = [
        F.first(F.when(F.col("series") == name, month_values), ignorenulls=True).alias(
            name
        )
        for name in DAILY_COLUMNS
    ]
    pivoted = with_forecast(packed_series).groupBy("account_id").agg(*pivot_aggs)

    days_ahead = F.datediff("dates", "as_of")
    value_columns = []
    for name in DAILY_COLUMNS:
        value_columns.append(
            zero_if_null(F.get(f"{name}.past", -days_ahead)).alias(f"actual_{name}")
        )
        value_columns.append(
            zero_if_null(F.get(f"{name}.forecast", days_ahead - 1)).alias(
                f"forecast_{name}"
            )
        )
    return (
        calendar.filter("train_mode")
        .join(pivoted, "account_id", "left")
        .withColumn(
            "dates", F.explode(day_range(month_start("as_of"), F.last_day("as_of")))
        )
        .select(
            "account_id",
            "as_of",
            "dates",
            (days_ahead > 0).alias("is_forecast"),
            *value_columns,
        )
    )


def _get_daily_actuals(
    extract: DataFrame, calendar: DataFrame, kind: PeriodKind, labels: Labels
) -> DataFrame:
    """Like `_combine_actuals_and_forecasts`, but for accounts without history. All forecast values are 0."""
    is_paid = F.col("channel_type") == labels.paid_type
    is_organic = F.col("channel_type") == labels.organic_type
    zero_forecasts = {f"forecast_{name}": F.lit(0.0) for name in DAILY_COLUMNS}
    return (
        filter_valid_dates(
            extract.filter(in_category(kind.actuals_category) & (is_paid | is_organic))
        )
        .groupBy("account_id", "dates")
        .agg(
            F.bool_or(is_paid).alias("has_paid_rows"),
            sum_where("spending", is_paid).alias("actual_spend"),
            sum_where("price", is_paid).alias("actual_ad_price"),
            sum_where("price", is_organic).alias("actual_or_price"),
        )
        .join(calendar, "account_id")
        .filter("has_paid_rows AND NOT train_mode")
        .drop("has_paid_rows", "train_mode")
        .withColumns({"is_forecast": F.lit(False), **zero_forecasts})
    )


def _add_running_totals(days: DataFrame) -> DataFrame:
    """Combine each series' actuals and forecasts into a daily value and a running total.

    Actuals and forecasts are summed separately so that totals stay exact until the first forecast value.
    """
    running_window = (
        Window.partitionBy("account_id")
        .orderBy("dates")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_revenue = days.withColumns(
        {
            "actual_price": as_money(
                F.col("actual_ad_price") + F.col("actual_or_price")
            ),
            "forecast_price": F.col("forecast_ad_price") + F.col("forecast_or_price"),
        }
    )
    columns = {}
    for name, daily_column in _DAILY_COLUMNS_WITH_TOTAL.items():
        actual = F.col(f"actual_{name}")
        forecast = F.col(f"forecast_{name}")
        columns[daily_column] = actual + forecast
        columns[f"cum_{name}"] = running_total(actual, running_window) + F.sum(
            forecast
        ).over(running_window)
    is_actual = ~F.col("is_forecast")
    return with_revenue.select(
        "account_id",
        "as_of",
        "dates",
        "is_forecast",
        *(
            F.when(is_actual, F.col(name)).alias(name)
            for name in ("actual_spend", "actual_price")
        ),
        *(columns[name].alias(name) for name in CURVE_COLUMNS),
    )


def _value_on(column: str, day: Column) -> Column:
    return F.max(F.when(F.col("dates") == day, F.col(column)))
