"""Tests for date and numeric column expressions against plain Python equivalents."""

import calendar
import re
from datetime import date, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pacewright.functions import dates, numbers
from tests.messy import INVALID_DATES


def evaluate_expressions(spark, inputs: list, data_type: str, *expressions) -> list:
    """Evaluate the expressions for each input value, exposed as column `x`."""
    df = spark.range(1).select(
        F.explode(F.lit(inputs).cast(f"array<{data_type}>")).alias("x")
    )
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in df.select(*expressions).collect()
    ]


@settings(max_examples=10)
@given(
    st.lists(
        st.from_regex(r"[ +-]?\d{3,5}[-/][0-3]?[0-9]-[0-3][0-9T ]?\n?", fullmatch=True),
        min_size=30,
    )
)
@example([*INVALID_DATES, "2024-03-1 ", "2024-03-01 00:00"])
@example(["2024-02-29", "2023-02-29", "0001-01-01", "9999-12-31"])
def test_parse_day_accepts_only_valid_iso_dates(spark, texts):
    def parse_iso_date(text: str | None) -> date | None:
        try:
            return date.fromisoformat(
                re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)[0]
            )
        except (TypeError, ValueError):
            return None

    actual = evaluate_expressions(
        spark,
        texts,
        "string",
        dates.parse_day("x"),
        dates.is_valid_day("x").eqNullSafe(True),
    )
    assert actual == [
        (parse_iso_date(text), parse_iso_date(text) is not None) for text in texts
    ]


def test_parses_elapsed_days(spark):
    texts = ["7", "21.0", "00", "21.00", "121", "21天", " 21", "２１", "21\n", "", None]
    assert (
        evaluate_expressions(spark, texts, "string", dates.parse_elapsed_days("x"))
        == [7, 21, 0] + [None] * 8
    )


def test_parses_month_from_sheet_name(spark):
    names = ["1月", "12月", "13月", "0月", "03月", "3月 ", "3月(旧)", "草稿"]
    expected = [date(2023, 1, 1), date(2023, 12, 1)] + [None] * 6
    assert (
        evaluate_expressions(
            spark, names, "string", dates.sheet_month(F.lit(2023), "x")
        )
        == expected
    )


def test_month_and_week_bounds_match_calendar_over_two_years(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    expressions = [
        dates.days_in_month("x"),
        dates.days_left("x"),
        dates.month_elapsed_ratio("x"),
        dates.previous_month_start("x"),
        dates.week_start("x"),
        dates.trailing_week_start("x", 2),
    ]
    for day, actual in zip(
        days, evaluate_expressions(spark, list(map(str, days)), "date", *expressions)
    ):
        month_length = calendar.monthrange(day.year, day.month)[1]
        recent_days = [day - timedelta(offset) for offset in range(8)]
        sundays = [
            candidate
            for candidate in recent_days
            if candidate.weekday() == calendar.SUNDAY
        ]
        previous_month_start = (day.replace(day=1) - timedelta(1)).replace(day=1)
        month_values = (
            month_length,
            month_length - day.day,
            day.day / month_length,
            previous_month_start,
        )
        assert actual == (*month_values, sundays[0], sundays[-1] - timedelta(14))


def test_week_plan_month_is_current_or_previous_month(spark):
    sundays_and_as_of_days = [
        ["2000-02-27", "2000-03-18"],
        ["2000-05-28", "2000-06-17"],
        ["2000-01-30", "2000-01-31"],
        ["2000-08-27", "2000-10-01"],
    ]
    month = F.month(dates.week_plan_month(F.col("x")[0], F.col("x")[1]))
    assert evaluate_expressions(
        spark, sundays_and_as_of_days, "array<date>", month
    ) == [3, 5, 1, 9]


def test_day_range_is_null_when_start_is_after_end(spark):
    num_days = F.array_size(dates.day_range(F.date_add("x", 1), F.last_day("x")))
    assert evaluate_expressions(
        spark, ["2024-02-27", "2024-02-29"], "date", num_days
    ) == [2, None]


def test_numeric_helpers_return_null_for_missing_or_undefined_values(spark):
    inputs = [-2.0, 0.0, None]
    actual = evaluate_expressions(
        spark,
        inputs,
        "double",
        numbers.safe_divide(F.lit(1), "x"),
        numbers.zero_below("x"),
    )
    assert actual == [(-0.5, 0), (None, 0), (None, None)]
    extremes = ["NaN", "-Infinity", "1e308"]
    assert evaluate_expressions(
        spark, extremes, "double", numbers.finite_or_null("x")
    ) == [None, None, 1e308]
