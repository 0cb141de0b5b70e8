"""Jobs that write the three publications, render their messages and track the status of both.

A publication job does not withhold any account. It writes save records and returns the resulting row count
per account and table, for the periods it wrote.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import (
    DAILY,
    DEFAULTS,
    MONTHLY,
    PERIOD_KINDS,
    WEEKLY,
    PeriodKind,
    Settings,
)
from pacewright.operators import archive, calendars, gross, messages
from pacewright.operators.publications import (
    Publication,
    build_publication,
    count_rows_by_table,
)
from pacewright.plans.inputs import Inputs, union_period_kinds
from pacewright.sinks import publishing
from pacewright.sinks.outputs import Outputs


def daily_publication(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the daily publication's five tables and its digest under `publications/daily`."""
    return _publish(spark, data_dir, settings, DAILY)


def weekly_publication(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the weekly publication's seven tables and its notice under `publications/weekly`."""
    return _publish(spark, data_dir, settings, WEEKLY)


def monthly_publication(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the monthly publication's five tables and its notice under `publications/monthly`."""
    return _publish(spark, data_dir, settings, MONTHLY)


def write_publication_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    kind: PeriodKind = DAILY,
) -> DataFrame:
    """Export a publication's tables as CSV for spreadsheets, to a new directory under `exports`.

    Returns the number of rows per account and table, counted in the exported files.
    """
    publication = _build_from_inputs(spark, data_dir, settings, kind)
    outputs = Outputs(spark, settings)
    export_dir = (
        f"exports/{kind.name}-{settings.run_date:%Y%m%d}-{uuid.uuid4().hex[:8]}"
    )
    with publishing.sharing(publication):
        return count_rows_by_table(
            publishing.export_csv(publication, outputs, export_dir)
        )


def gross_summary_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily publication's summary: gross revenue, its target and attainment, and the pace."""
    inputs = Inputs(spark, data_dir, settings)
    return gross.build_daily_summary(
        inputs.totals(), inputs.pace(), inputs.plan(), settings.labels
    )


def gross_summary_two_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the weekly and monthly publications' summaries for last month and this month."""
    inputs = Inputs(spark, data_dir, settings)

    def build_summary(kind: PeriodKind) -> DataFrame:
        totals = inputs.totals(kind)
        pace = inputs.pace(kind)
        return gross.build_two_month_summary(
            totals, pace, inputs.plan(), kind, settings.labels
        )

    return union_period_kinds([WEEKLY, MONTHLY], build_summary)


def daily_digest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render each account's eleven-line daily chat message."""
    inputs = Inputs(spark, data_dir, settings)
    accounts = inputs.table("ad_accounts")
    return messages.daily_digest(
        inputs.totals(),
        inputs.pace(),
        inputs.plan(),
        accounts,
        settings.run_date,
        settings.labels,
    )


def digest_month_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render the digest's month-to-date lines: gross revenue, ROI, revenue and spend."""
    inputs = Inputs(spark, data_dir, settings)
    return messages.render_month_lines(inputs.extract(), inputs.plan(), settings.labels)


def digest_day_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render the digest's latest-day lines: revenue, spend, device mix and the core region."""
    return messages.render_day_lines(
        Inputs(spark, data_dir, settings).extract(), settings.labels
    )


def message_outbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the messages that the three publication jobs write to their outboxes."""
    inputs = Inputs(spark, data_dir, settings)

    def build_outbox(kind: PeriodKind) -> DataFrame:
        calendar = (
            calendars.publication_calendar(inputs.totals())
            if kind == DAILY
            else inputs.calendar(kind)
        )
        periods = calendars.get_due_periods(calendar, kind, settings.run_date)
        if kind == DAILY:
            rows = messages.build_outbox_rows(
                daily_digest(spark, data_dir, settings), "digest"
            )
        else:
            notices = messages.render_notices(
                periods, inputs.table("ad_accounts"), kind, settings.run_date
            )
            rows = messages.build_outbox_rows(notices, "notice")
        return periods.join(rows, "account_id")

    return union_period_kinds(PERIOD_KINDS, build_outbox)


def previous_publications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each due publication, whether it is already saved, and its previous saved publication."""
    due = union_period_kinds(PERIOD_KINDS, Inputs(spark, data_dir, settings).due)
    return due.select(
        *archive.PUBLICATION_KEY, "previous_label", "periods_back", "already_saved"
    )


def skipped_publications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the days, weeks and months for which an account's publication was never saved."""
    save_records = Inputs(spark, data_dir, settings).archive(*PERIOD_KINDS)
    return archive.skipped_periods(save_records, settings.run_date)


def message_delivery_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive the message delivery status from each chat service response."""
    return messages.classify_deliveries(
        Inputs(spark, data_dir, settings).table("message_receipts")
    )


def unannounced_publications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the saved publications whose message was never delivered, so that it can be resent."""
    save_records = Inputs(spark, data_dir, settings).archive(*PERIOD_KINDS)
    return archive.unannounced_publications(
        save_records, message_delivery_status(spark, data_dir, settings)
    )


def _publish(
    spark: SparkSession, data_dir: str, settings: Settings, kind: PeriodKind
) -> DataFrame:
    publication = _build_from_inputs(spark, data_dir, settings, kind)
    outputs = Outputs(spark, settings)
    with publishing.sharing(publication):
        published = publishing.publish(publication, outputs)
    return outputs.keep(
        f"publication_counts/{kind.name}", count_rows_by_table(published)
    )


def _build_from_inputs(
    spark: SparkSession, data_dir: str, settings: Settings, kind: PeriodKind
) -> Publication:
    inputs = Inputs(spark, data_dir, settings)
    extract = inputs.extract(kind, keep_extras=True)
    accounts = inputs.table("ad_accounts")
    return build_publication(
        kind, extract, inputs.plan(), accounts, settings.run_date, settings.labels
    )
