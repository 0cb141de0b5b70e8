"""The daily, weekly and monthly publications, each a set of tables and one message per account."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import DAILY, LABELS, WEEKLY, Labels, PeriodKind
from pacewright.functions.numbers import as_money, money_total, total
from pacewright.operators import (
    archive,
    calendars,
    curves,
    gross,
    messages,
    targets,
    tracking,
)
from pacewright.operators.columns import any_not_null, get_extra_columns
from pacewright.operators.extract import (
    get_cohort_rows,
    condensed,
    get_daily_rows,
    compute_daily_aggregates,
    get_period_rows,
    get_same_period_rows,
)
from pacewright.sources.schemas import TABLES

# The key of an account's publication.
PERIOD_KEY = ["account_id", "period_start", "period_label"]

# Per table: what a summary calls its number of rows, and the sums that it gives of its columns.
_SUMMARY_SPECS = {
    "gross_summary": ("gross_rows", {}),
    "daily_detail": (
        "detail_rows",
        {"detail_spend": "spending", "detail_price": "price"},
    ),
    "weekly_cohorts": ("cohort_rows", {}),
    "month_curve": ("curve_rows", {}),
    "plan_vs_actual": ("plan_lines", {}),
    "same_period_totals": ("same_period_rows", {}),
    "period_daily": ("period_rows", {"period_price": "price"}),
    "weekly_targets": ("target_rows", {}),
    "plan_lines": ("plan_lines", {"week_ad_price": "week_ad_price"}),
}
# The tables that keep an extract's unknown columns, and what each calls its `dates`.
_PASSTHROUGH_TABLES = {
    "daily_detail": "dates",
    "weekly_cohorts": "act_weeks",
    "same_period_totals": "month_category",
}


@dataclass(frozen=True)
class Publication:
    """One kind of publication for all accounts. Nothing in it has been computed yet.

    Attributes:
        totals: The `condensed` extract, without the days that only the curve reads.
        due: Each account that has an as-of day, with its calendar, its period and `held_back`.
        periods: The `PERIOD` of each account that gets tables.
        left_out: The extract's other accounts.
        common_period: The period's columns, if they are the same for all accounts.
        tables: The publication's tables by name, each with an `account_id`.
        saves: The archive row of each account that gets tables.
        announced: The `PERIOD` of each account that gets a message.
        outbox: Lays out those messages, which can be done while the tables are being written.
        shared: Results that several tables build on, worth caching while those are written.
    """

    kind: PeriodKind
    totals: DataFrame
    due: DataFrame
    periods: DataFrame
    left_out: DataFrame
    common_period: dict[str, Column] | None
    tables: dict[str, DataFrame]
    saves: DataFrame
    announced: DataFrame
    outbox: Callable[[], DataFrame]
    shared: list[DataFrame]


def build_publication(
    kind: PeriodKind,
    extract: DataFrame,
    plan: DataFrame,
    accounts: DataFrame,
    run_date: date,
    labels: Labels = LABELS,
    saved: DataFrame | None = None,
) -> Publication:
    """Lay out a publication from its extract. One run may mix open and finished months.

    Given the archive of `saved` publications, an account whose publication follows on none of them is held
    back: it gets no tables and no notice. The daily digest stands by itself and still goes out.
    """
    sums = compute_daily_aggregates(extract, labels) if kind == DAILY else None
    totals = (
        sums.condensed if sums else condensed(extract, kind, labels, for_curve=False)
    )
    due = calendars.with_period(
        calendars.publication_calendar(totals, kind), kind, run_date
    )
    if saved is None:
        due = due.withColumn("held_back", F.lit(False))
    else:
        due = archive.with_previous_publication(due, kind, saved)
    calendar = due.select("account_id", "as_of", "train_mode")
    periods = due.filter(~F.col("held_back")).select(PERIOD_KEY)
    # Histories already have about a row per day, so condensing and caching them would only copy them.
    curve = curves.month_curve(extract, calendar, kind, labels)
    pace = curves.expected_pace(curve, calendar)
    month_curve = curve.select("account_id", "dates", *curves.CURVE_COLUMNS)

    if kind == DAILY:
        tables = {
            "gross_summary": gross.build_daily_summary(totals, pace, plan, labels),
            # A corrected publication has sums here, and all periods of a table need the same types.
            "daily_detail": get_daily_rows(extract).withColumns(
                {name: as_money(name) for name in ("spending", "price")}
            ),
            "weekly_cohorts": get_cohort_rows(extract, kind),
            "month_curve": month_curve,
            "plan_vs_actual": tracking.compare_plan_to_actuals(
                sums.by_line, calendar, plan, labels
            ),
        }
        announced = due.select(PERIOD_KEY)
    else:
        lines = targets.filter_as_of_month(
            targets.get_plan_lines(plan, labels), calendar
        )
        tables = {
            "gross_summary": gross.build_two_month_summary(
                totals, pace, plan, kind, labels
            ),
            "same_period_totals": get_same_period_rows(extract),
            "period_daily": get_period_rows(extract),
            "month_curve": month_curve,
            "plan_lines": lines.drop("week_roi", "as_of"),
        }
        announced = periods
    if kind == WEEKLY:
        tables["weekly_targets"] = targets.compute_weekly_targets(
            calendar, plan, labels
        )
        tables["weekly_cohorts"] = get_cohort_rows(extract, kind)

    def outbox() -> DataFrame:
        if kind == DAILY:
            digest = messages.daily_digest(
                totals, pace, plan, accounts, run_date, labels
            )
            rows = messages.build_outbox_rows(digest, "digest")
        else:
            rows = messages.build_outbox_rows(
                messages.render_notices(periods, accounts, kind, run_date), "notice"
            )
        return rows.join(announced, "account_id")

    left_out = (
        totals.select("account_id").distinct().join(periods, "account_id", "left_anti")
    )
    saved_at = F.lit(datetime.combine(run_date, time(), UTC))
    return Publication(
        kind=kind,
        totals=totals,
        due=due,
        periods=periods,
        left_out=left_out,
        common_period=(
            calendars.period_columns(kind, run_date) if kind == DAILY else None
        ),
        tables=tables,
        saves=periods.withColumns(
            {"period_kind": F.lit(kind.name), "saved_at": saved_at}
        ),
        announced=announced,
        outbox=outbox,
        shared=(
            [sums.both, totals, due, curve, left_out] if sums else [totals, due, curve]
        ),
    )


def count_rows_by_table(stored: Mapping[str, DataFrame]) -> DataFrame:
    """The number of rows per account, period and table."""
    named = [
        rows.select("account_id", "period_label", F.lit(name).alias("table_name"))
        for name, rows in stored.items()
    ]
    rows = reduce(DataFrame.unionByName, named)
    return rows.groupBy(rows.columns).agg(F.count("*").alias("row_count"))


def summarise(publication: Publication, stored: Mapping[str, DataFrame]) -> DataFrame:
    """One row per due account, with counts and sums of its `stored` tables and its queued message.

    Besides the figures of each table, it has `stored_rows` (all of them), `extra_rows` (those with a
    value in a column that the extract does not declare) and the curve's values at month end. An
    account that is held back counts nothing, whatever an earlier run stored for it.
    """
    key = ["account_id", "period_label"]
    declared = [*TABLES[publication.kind.table], *PERIOD_KEY]
    parts, figures = [], {
        "stored_rows": F.count("table_name"),
        "extra_rows": F.count_if("has_extras"),
    }
    for name in (name for name in publication.tables if name in stored):
        rows, (count_name, sums) = stored[name], _SUMMARY_SPECS[name]
        unknown = (
            get_extra_columns(rows, [*declared, _PASSTHROUGH_TABLES[name]])
            if name in _PASSTHROUGH_TABLES
            else []
        )
        has_extras = any_not_null(unknown).alias("has_extras")
        summed = [F.col(column).alias(figure) for figure, column in sums.items()]
        parts.append(
            rows.select(*key, F.lit(name).alias("table_name"), has_extras, *summed)
        )
        figures[count_name] = F.count_if(F.col("table_name") == name)
        figures |= {
            figure: (total if figure == "week_ad_price" else money_total)(figure)
            for figure in sums
        }

    stacked = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    counted = stacked.groupBy(key).agg(
        *(value.alias(name) for name, value in figures.items())
    )
    curve = stored["month_curve"].select(*key, "dates", "cum_spend", "cum_price")
    is_stored = ~F.col("held_back")
    return (
        publication.due.withColumn("dates", F.last_day("as_of"))
        .join(curve, [*key, "dates"], "left")
        .join(counted, key, "left")
        .join(stored["outbox"].select(*key, "content"), key, "left")
        .select(
            *publication.due.columns,
            *(
                F.coalesce(F.when(is_stored, F.col(name)), F.lit(0)).alias(name)
                for name in figures
            ),
            F.when(is_stored, F.col("cum_spend")).alias("month_end_spend"),
            F.when(is_stored, F.col("cum_price")).alias("month_end_price"),
            F.when(
                is_stored | F.lit(publication.kind == DAILY), F.col("content")
            ).alias("message"),
        )
    )
