"""Calendar arithmetic. Weeks run from Sunday to Saturday."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewright.functions import ColumnOrName, as_column

# Sheet names in plan workbooks, January through December.
MONTH_SHEETS = [f"{month}月" for month in range(1, 13)]

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ELAPSED_DAYS_PATTERN = r"\A([0-9]{1,2})(\.0)?\z"
_WEEK_PATTERN = r"\A[0-9]{8}-[0-9]{8}\z"
_SECONDS_PER_DAY = 86_400
_MAX_YEAR = 5_000_000


def parse_day(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, or return null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def is_valid_day(text: ColumnOrName) -> Column:
    """Check whether `parse_day` would return a date. A plain cast is safe after filtering on this."""
    text = as_column(text)
    return text.rlike(_DAY_PATTERN) & text.try_cast("date").isNotNull()


def parse_elapsed_days(text: ColumnOrName) -> Column:
    """Parse a day count such as "21" or the spreadsheet-style "21.0", or return null if it is invalid."""
    return F.regexp_extract(text, _ELAPSED_DAYS_PATTERN, 1).try_cast("int")


def is_month_sheet(year: ColumnOrName, sheet_name: ColumnOrName) -> Column:
    """Check that a plan sheet's name exactly matches a month and the year is in the supported date range."""
    return as_column(sheet_name).isin(MONTH_SHEETS) & as_column(year).between(
        -_MAX_YEAR, _MAX_YEAR
    )


def sheet_month(year: ColumnOrName, sheet_name: ColumnOrName) -> Column:
    """Return the first day of a plan sheet's month, or null if it is not a month sheet."""
    month = F.substring_index(sheet_name, "月", 1).cast("int")
    return F.when(is_month_sheet(year, sheet_name), F.make_date(year, month, F.lit(1)))


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def previous_month_start(day: ColumnOrName) -> Column:
    return F.add_months(month_start(day), -1)


def days_in_month(day: ColumnOrName) -> Column:
    return F.dayofmonth(F.last_day(day))


def days_left(day: ColumnOrName) -> Column:
    """Return the number of days remaining in the month after `day`, which is the forecast horizon."""
    return F.datediff(F.last_day(day), day)


def month_elapsed_ratio(day: ColumnOrName) -> Column:
    """Return the fraction of the month elapsed at the end of `day`."""
    return F.dayofmonth(day) / days_in_month(day)


def day_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from `start` to `end` inclusive, or null (explodes to no rows) if `end` is earlier."""
    return F.when(as_column(start) <= as_column(end), F.sequence(start, end))


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before `day`."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def trailing_week_start(as_of: ColumnOrName, weeks_back: Column | int = 0) -> Column:
    """Return the Sunday that starts a reporting week. On a Sunday, week 0 is the week that just ended."""
    return F.date_sub(week_start(F.date_sub(as_of, 1)), weeks_back * 7)


def week_plan_month(week_start_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return a week's plan month: the `as_of` month, or the previous one if most of the week precedes it."""
    current_month = month_start(as_of)
    use_previous_month = F.datediff(current_month, week_start_date) > 3
    return F.when(use_previous_month, previous_month_start(as_of)).otherwise(
        current_month
    )


def day_label(day: ColumnOrName) -> Column:
    return F.date_format(day, "yyyyMMdd")


def week_label(week_start_date: ColumnOrName) -> Column:
    """Format the week label used in extracts and publications, e.g. 20240317-20240323."""
    return F.concat(
        day_label(week_start_date),
        F.lit("-"),
        day_label(F.date_add(week_start_date, 6)),
    )


def is_week_label(text: ColumnOrName) -> Column:
    return as_column(text).rlike(_WEEK_PATTERN)


def month_label(day: ColumnOrName, is_partial: Column) -> Column:
    """Format a monthly publication's name with a partial (不完整) or full-month (整月) suffix."""
    suffix = F.when(is_partial, "不完整").otherwise("整月")
    return F.concat(F.date_format(day, "yyyy'年'MM'月'"), suffix)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
