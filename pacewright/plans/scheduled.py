"""Scheduled publication jobs, in which each publication requires a previously saved period.

Accounts without a previous period are held back; `plans.publications` skips this check, so it can
bootstrap a series. Every job here writes under `publications/<kind>`, records its saves, queues its
messages last, and returns a per-account summary read back from the written tables.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.config import (
    DAILY,
    DEFAULTS,
    MONTHLY,
    PERIOD_KINDS,
    WEEKLY,
    PeriodKind,
    Settings,
)
from pacewright.functions.numbers import as_money, zero_if_null
from pacewright.operators import calendars, facts, kpis
from pacewright.operators.columns import rename_conflicting_columns
from pacewright.operators.extract import condensed
from pacewright.operators.joins import broadcast_if_small
from pacewright.operators.publications import Publication, build_publication, summarise
from pacewright.plans import merges
from pacewright.plans.inputs import Inputs, union_period_kinds
from pacewright.session import cached, run_concurrently
from pacewright.sinks import publishing
from pacewright.sinks.outputs import Outputs
from pacewright.sinks.table import RESERVED_COLUMNS

_DUE_COLUMNS = ["account_id", "as_of", "period_label", "held_back"]
_OUTLOOK_COLUMNS = ["month_end_spend", "month_end_price", "message"]
_PERIOD_COUNTS = ["gross_rows", "curve_rows", "same_period_rows", "period_rows"]
_PERIOD_SUMS = ["plan_lines", "period_price", "week_ad_price"]


def previous_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the previous saved period of each due publication, flagging it as held back if there is none."""
    due_df = union_period_kinds(PERIOD_KINDS, Inputs(spark, data_dir, settings).due)
    kind = F.col("period_kind").alias("period_kind")
    return due_df.select(
        "account_id",
        kind,
        "period_label",
        "previous_label",
        "held_back",
        "already_saved",
    )


def publish_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the five daily tables of every account that is not held back, and queue all digests."""
    count_columns = [
        "gross_rows",
        "detail_rows",
        "cohort_rows",
        "curve_rows",
        "plan_lines",
    ]
    summary_df = _publish(spark, data_dir, settings, DAILY)
    return summary_df.select(
        *_DUE_COLUMNS, *count_columns, "detail_spend", "detail_price", *_OUTLOOK_COLUMNS
    )


def publish_weekly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the seven weekly tables of every account that is not held back, and queue its notification."""
    summary_df = _publish(spark, data_dir, settings, WEEKLY)
    return summary_df.select(
        *_DUE_COLUMNS,
        *_PERIOD_COUNTS,
        "cohort_rows",
        "target_rows",
        *_PERIOD_SUMS,
        *_OUTLOOK_COLUMNS,
    )


def publish_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the five monthly tables, provisional or final, of every account that is not held back."""
    is_final = (~F.col("train_mode")).alias("is_final")
    summary_df = _publish(spark, data_dir, settings, MONTHLY)
    return summary_df.select(
        *_DUE_COLUMNS, is_final, *_PERIOD_COUNTS, *_PERIOD_SUMS, *_OUTLOOK_COLUMNS
    )


def publish_from_uploads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full morning pipeline: merge uploaded exports and plans, then publish all three period kinds.

    A file that fails to load is recorded in `quarantine` without failing the job. `file_id` identifies
    the source export of an account's publication, and is null if its existing rows were retained.
    """
    outputs = Outputs(spark, settings)
    settings = replace(settings, output_dir=outputs.path)
    merges.merge_plans(
        Inputs(spark, data_dir, settings), outputs, settings.run_date.year
    )

    def merge_and_publish(kind: PeriodKind) -> DataFrame:
        uploaded_df = merges.merge_exports(
            Inputs(spark, data_dir, settings), outputs, kind
        ).uploaded
        price = F.col("detail_price" if kind == DAILY else "period_price").alias(
            "detail_price"
        )
        summary_df = _publish(spark, data_dir, settings, kind).join(
            uploaded_df, "account_id", "left"
        )
        return summary_df.select(
            *_DUE_COLUMNS,
            "file_id",
            "stored_rows",
            "extra_rows",
            "plan_lines",
            price,
            "message",
        )

    results = run_concurrently(spark, merge_and_publish, PERIOD_KINDS)
    combined_df = union_period_kinds(PERIOD_KINDS, results.get)
    return combined_df.select(
        "account_id",
        F.col("period_kind").alias("period_kind"),
        *combined_df.columns[2:],
    )


def publish_corrected_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Republish the daily tables with late-arriving corrections applied, and report the change in totals.

    Corrections dated after an account's as-of date are deferred until its next extract and counted as
    `pending_cells`. Also writes `corrected_extract`; the source extract and update feed are not modified.
    """
    outputs = Outputs(spark, settings)
    settings = replace(settings, output_dir=outputs.path)
    inputs = Inputs(spark, data_dir, settings)
    extract = rename_conflicting_columns(
        inputs.extract(keep_extras=True), *RESERVED_COLUMNS
    )
    table = outputs.table("corrected_extract", [facts.IS_PENDING], rebalance=False)

    def get_cumulative_totals(totals_df: DataFrame) -> DataFrame:
        metrics_df = kpis.compute_account_metrics(
            kpis.day_totals(totals_df, settings.labels)
        )
        return metrics_df.select("account_id", "cumulate_spend", "cumulate_all_price")

    def summarise_corrections(
        publication: Publication, published_tables: dict[str, DataFrame]
    ) -> DataFrame:
        pending_counts_df = (
            table.read().filter(facts.IS_PENDING).groupBy("account_id").count()
        )
        return (
            summarise(
                publication,
                {
                    name: published_tables[name]
                    for name in ("daily_detail", "month_curve", "outbox")
                },
            )
            .join(get_cumulative_totals(publication.totals), "account_id")
            .join(
                get_cumulative_totals(baseline_df).toDF(
                    "account_id", "spend_before", "price_before"
                ),
                "account_id",
            )
            .join(pending_counts_df, "account_id", "left")
            .select(
                *_DUE_COLUMNS,
                "detail_rows",
                "detail_price",
                zero_if_null("count").alias("pending_cells"),
                "cumulate_spend",
                "cumulate_all_price",
                as_money(F.col("cumulate_spend") - F.col("spend_before")).alias(
                    "spend_change"
                ),
                as_money(F.col("cumulate_all_price") - F.col("price_before")).alias(
                    "price_change"
                ),
                F.split("message", "\n", 3)[2].alias("body"),
                "message",
            )
        )

    with cached(
        condensed(extract, DAILY, settings.labels, for_curve=False)
    ) as baseline_df:
        calendar_df = broadcast_if_small(calendars.publication_calendar(baseline_df))
        table.replace_all(
            facts.apply_updates_to_extract(
                extract, inputs.table("daily_updates"), calendar_df
            )
        )
        corrected_df = (
            table.read().filter(~F.col(facts.IS_PENDING)).drop(facts.IS_PENDING)
        )
        return _publish(
            spark, data_dir, settings, DAILY, corrected_df, summarise_corrections
        )


def _publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    kind: PeriodKind,
    extract: DataFrame | None = None,
    describe: Callable[[Publication, dict[str, DataFrame]], DataFrame] = summarise,
) -> DataFrame:
    inputs = Inputs(spark, data_dir, settings)
    outputs = Outputs(spark, settings)
    extract = inputs.extract(kind, keep_extras=True) if extract is None else extract
    accounts_df = inputs.table("ad_accounts")
    archive = inputs.archive(kind)
    publication = build_publication(
        kind,
        extract,
        inputs.plan(),
        accounts_df,
        settings.run_date,
        settings.labels,
        archive,
    )
    with publishing.sharing(publication):
        published_tables = publishing.publish(publication, outputs)
        return outputs.keep(
            f"publication_summaries/{kind.name}",
            describe(publication, published_tables),
        )
