"""Number formatting and template rendering for chat messages.

Ties round away from zero. Numbers are prefixed with a minus sign or a space, and null renders as "n/a".
Each style takes a SQL expression and returns a SQL expression that formats it as a string.
"""

from collections.abc import Sequence
from functools import partial
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.functions import ColumnOrName, as_column
from pacewright.functions.numbers import MONEY_TOTAL


def fill_in(template: str) -> Column:
    """Render a `str.format` template, replacing each `{column:style}` with the formatted column value."""
    pattern, format_args = "", []
    for literal, column, style, _ in Formatter().parse(template):
        pattern += literal.replace("%", "%%")
        if column:
            pattern += "%s"
            format_args.append(F.expr(f"coalesce({STYLES[style](column)}, 'n/a')"))
    return F.format_string(pattern, *format_args)


def with_exact_ratios(rows: DataFrame, **operands: Sequence[str]) -> DataFrame:
    """Prepare ratio columns for the `exact` styles from their underlying amounts or counts.

    Operands (a, b) represent a / b, and (a, b, c, d) represent (a / b) / (c / d). The percentage is computed
    with integer arithmetic and truncated to three decimal places, so it rounds the same way as the exact
    value. Falls back to the double only if a product exceeds 33 digits and would overflow when scaled.
    """
    ratio_structs = []
    for name, ratio_operands in operands.items():
        cents = [
            f"cast(cast({operand} AS {MONEY_TOTAL}) * 100 AS decimal(38, 0))"
            for operand in ratio_operands
        ]
        a, b, c, d = [*cents, "1", "1"][:4]
        ratio_structs.append(
            f"struct({name} AS value, {a} AS a, {b} AS b, {c} AS c, {d} AS d)"
        )
    numerator = "try_multiply(f.a * 100000, f.d)"
    denominator = "try_multiply(f.b, f.c)"
    exact_percent = f"try_divide({numerator} - try_mod({numerator}, {denominator}), {denominator}) / 1000"
    abs_percent = (
        f"abs(coalesce({exact_percent}, try_cast(f.value * 100 AS decimal(38, 6))))"
    )
    # Use a single lambda for all ratios to keep the generated code small.
    ratio_array = F.expr(
        f"transform(array({', '.join(ratio_structs)}), f -> struct(f.value, {abs_percent} AS size))"
    )
    ratios = {name: F.col("exact_ratios")[index] for index, name in enumerate(operands)}
    return (
        rows.withColumn("exact_ratios", ratio_array)
        .withColumns(ratios)
        .drop("exact_ratios")
    )


def build_webhook_payload(content: ColumnOrName) -> Column:
    """Build the chat webhook's JSON request body for a text message that mentions everyone."""
    return F.to_json(
        F.struct(
            F.lit("text").alias("msgtype"),
            F.struct(as_column(content).alias("content")).alias("text"),
            F.lit(True).alias("isAtAll"),
        )
    )


def _format_fixed(number: str, places: int) -> str:
    """Format an exact numeric value to `places` decimal places."""
    return f"if({number} < 0, '-', ' ') || string(cast(abs({number}) AS decimal(38, {places})))"


def _format_percent(fraction: str, places: int) -> str:
    """Format a ratio as a percentage to `places` decimal places."""
    # A double may represent an exact tie such as 0.125% slightly too low. Keeping 14 significant digits
    # removes that floating-point error before the final rounding.
    decimal_percent = (
        f"try_cast(format_string('%.13e', double({fraction}) * 100) AS decimal(38, 12))"
    )
    return f"{_format_fixed(decimal_percent, places)} || '%'"


def _format_exact_abs_percent(ratio: str, places: int) -> str:
    return f"string(cast({ratio}.size AS decimal(38, {places}))) || '%'"


def _format_exact_percent(ratio: str, places: int) -> str:
    sign = f"CASE WHEN {ratio}.value < 0 THEN '-' WHEN {ratio}.value >= 0 THEN ' ' END"
    return f"{sign} || {_format_exact_abs_percent(ratio, places)}"


def _format_in_units(
    number: str, places: int, unit: int = 1_000, suffix: str = "k"
) -> str:
    """Format an amount or count in multiples of `unit`, even below one unit: 250 becomes " 0.25k"."""
    scaled = f"cast({number} AS {MONEY_TOTAL}) / {unit}"
    return f"{_format_fixed(scaled, places)} || '{suffix}'"


def _format_abbreviated(money: str, unit: int, suffix: str) -> str:
    """Format an amount in multiples of `unit` if it exceeds `unit`, otherwise in full."""
    return f"if({money} > {unit}, {_format_in_units(money, 2, unit, suffix)}, {_format_fixed(money, 2)})"


def _format_change(change: str) -> str:
    """Format an exact relative change as "up" (上升) or "down" (下降) plus its magnitude. Zero is "down"."""
    direction = f"CASE WHEN {change}.value > 0 THEN '上升 ' WHEN {change}.value <= 0 THEN '下降 ' END"
    return f"{direction} || {_format_exact_abs_percent(change, 2)}"


STYLES = {
    "": "string({})".format,
    "month_day": "date_format({}, 'MM-dd')".format,
    "fixed1": partial(_format_fixed, places=1),
    "percent1": partial(_format_percent, places=1),
    "percent2": partial(_format_percent, places=2),
    "thousands1": partial(_format_in_units, places=1),
    "thousands2": partial(_format_in_units, places=2),
    "money_k": partial(_format_abbreviated, unit=1_000, suffix="k"),
    "money_w": partial(_format_abbreviated, unit=10_000, suffix="W"),
    "exact1": partial(_format_exact_percent, places=1),
    "exact2": partial(_format_exact_percent, places=2),
    "exact_change": _format_change,
}
