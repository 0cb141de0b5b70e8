"""Sums and ratios with consistent null handling across all publications.

Money is summed as decimals, so totals do not depend on row order. An empty sum is 0, so a
missing segment cannot fail a publication. An undefined ratio is null.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from pacewright.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a cell's text as `data_type`, or return null if it is invalid.

    Money is rounded to cents, with ties away from zero. Integer counts accept 12.0 but not 12.5.
    """
    text = as_column(text)
    if data_type == "bigint":
        number = text.try_cast("decimal(38,18)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    if data_type == "double":
        return finite_or_null(text.try_cast("double"))
    return text.try_cast(data_type)


def sum_where(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum over the rows matching `condition`, returning null if there are no non-null values."""
    return F.sum(value if condition is None else F.when(condition, as_column(value)))


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum over the rows matching `condition`, returning 0 if there are no non-null values."""
    return zero_if_null(sum_where(value, condition))


def money_total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Return `total` cast to `MONEY_TOTAL`, so repeated aggregation does not widen the decimal type."""
    return as_money(total(value, condition))


def sum_measures(*measures: str) -> list[Column]:
    """Build a sum expression for each extract measure, aliased to the measure's name."""
    money_measures = ("spending", "price")
    return [
        (money_total if name in money_measures else total)(name).alias(name)
        for name in measures
    ]


def checksum() -> Column:
    """Compute an aggregate checksum over all columns, independent of row order."""
    return zero_if_null(
        F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)"))
    ).cast("string")


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array's elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_money_sum(amounts: ColumnOrName) -> Column:
    """Sum an array of monetary amounts using exact decimal arithmetic."""
    return F.aggregate(
        amounts, as_money(F.lit(0)), lambda acc, amount: as_money(acc + amount)
    )


def as_money(value: ColumnOrName) -> Column:
    return as_column(value).cast(MONEY_TOTAL)


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the growth rate as a fraction, e.g. 0.5 for a change from 100 to 150."""
    return safe_divide(current, previous) - 1


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values, which spreadsheet formulas can produce, with null."""
    number = as_column(value)
    return F.when(F.abs(number) < float("inf"), number)


def zero_below(value: ColumnOrName, threshold: Column | float = 0.0) -> Column:
    """Replace values below `threshold` with 0, preserving nulls."""
    number = as_column(value)
    return F.when(number < threshold, 0.0).otherwise(number)


def running_total(value: ColumnOrName, window: WindowSpec) -> Column:
    """Compute a cumulative sum that is null where `value` is null and resumes at the next non-null row."""
    return F.when(as_column(value).isNotNull(), F.sum(value).over(window))


def first_by_row(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Return the value from the matching row with the lowest `row_no`, even if that value is null."""
    row_no = F.col("row_no")
    return F.min_by(value, row_no if condition is None else F.when(condition, row_no))
