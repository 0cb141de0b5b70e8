"""Streaming jobs. Each takes `(spark, data_dir, settings)` and returns the table it maintains.

Rerunning a job with the same `output_dir` processes only the files added since the last run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.config import DEFAULTS, Settings
from pacewright.functions.dates import month_start
from pacewright.operators import facts
from pacewright.operators.extract import get_dated_daily_rows
from pacewright.operators.joins import broadcast_if_small
from pacewright.plans.inputs import Inputs
from pacewright.session import cached, create_empty_df
from pacewright.sinks.table import ACCOUNT_BUCKET, Table
from pacewright.sources.schemas import MEASURES
from pacewright.streaming import increments
from pacewright.streaming.appends import Transform, keep_latest_by
from pacewright.streaming.runner import StreamJob

_ACCOUNT_MONTH_KEY = ["account_id", "month_start"]
# Partition columns for tables read in each batch, so that only the affected partitions are scanned.
_MONTH_AND_BUCKET = ["month_start", ACCOUNT_BUCKET]


def stream_daily_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest values per campaign and day from the correction stream.

    Updates without a valid date go to the stream's `quarantine` table.
    """
    job = StreamJob(spark, data_dir, settings, "daily_facts")
    cells = job.appends("cells", ["month_start"], facts.newest)
    quarantine = job.appends("quarantine")

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        quarantine.append(facts.get_invalid_date_rows(updates), batch_id)
        cells.append(facts.updates_to_versions(updates), batch_id)

    job.run(job.read("daily_updates"), process_batch)
    measures = [F.col(name).cast(data_type) for name, data_type in MEASURES.items()]
    return facts.get_active_cells(cells.read()).select(
        *facts.CELL_KEY, "update_id", "updated_at", *measures
    )


def stream_month_to_date_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain monthly spend, revenue, ROI and completion from the correction stream.

    Each batch updates the daily totals by adding the new values of corrected cells and subtracting the
    old ones. If the extract or the plan changes, the KPIs are rebuilt with all corrections to date.
    """
    job = StreamJob(spark, data_dir, settings, "month_to_date_kpis")
    labels = settings.labels
    stream = facts.updates_to_versions(job.read("daily_updates"))
    extract, plan = (
        job.table(name, _MONTH_AND_BUCKET) for name in ("extracted", "plan")
    )
    corrections = job.appends("corrections", _MONTH_AND_BUCKET, facts.newest)
    daily_totals = job.appends("days", _MONTH_AND_BUCKET, facts.day_sums)
    kpis = job.appends("kpis", ["month_start"], keep_latest_by(*_ACCOUNT_MONTH_KEY))

    def refresh() -> None:
        inputs = Inputs(spark, data_dir, settings)
        _copy_plan(inputs, plan)
        corrections.append(create_empty_df(spark, stream.schema), batch_id=-1)
        version = inputs.version("daily_extract")
        last_batch_id = corrections.table.last_batch_id
        if extract.built_from != version:
            detail_df = get_dated_daily_rows(inputs.extract()).select(
                *facts.CELL_KEY, "spending", "price"
            )
            extract.replace_all(
                detail_df.withColumn("month_start", month_start("dates")), version
            )
        if daily_totals.table.built_from != version:
            contributions = facts.compute_daily_contributions(
                facts.apply_corrections(extract.read(), corrections.read()), labels
            )
            daily_totals.reset(facts.day_sums(contributions), last_batch_id, version)
        if kpis.table.built_from != (
            combined_version := f"{version} {plan.built_from}"
        ):
            kpis.reset(
                facts.compute_monthly_kpis(
                    daily_totals.read(), _read_plan_copy(plan), labels
                ),
                last_batch_id,
                combined_version,
            )

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        with cached(versions):
            cell_filter = _make_batch_key_filter(versions, facts.cell_key_hash())
            extract_df = cell_filter(extract.read(extract.partitions_of(versions)))
            prior_corrections = corrections.read(versions, cell_filter)
            old_df = facts.apply_corrections(extract_df, prior_corrections)
            new_df = facts.apply_corrections(
                extract_df, facts.newest(prior_corrections.unionByName(versions))
            )
            # Write the totals first: after a crash, the delta can only be recomputed from the prior corrections.
            daily_totals.append(
                facts.compute_daily_contributions(new_df, labels).union(
                    facts.compute_daily_contributions(old_df, labels, sign=-1)
                ),
                batch_id,
            )
            corrections.append(versions, batch_id)

            account_filter = _make_batch_key_filter(versions, F.col("account_id"))
            plan_df = account_filter(_read_plan_copy(plan, versions))
            kpis_df = facts.compute_monthly_kpis(
                daily_totals.read(versions, account_filter), plan_df, labels
            )
            affected_months = versions.select(_ACCOUNT_MONTH_KEY).distinct()
            kpis.append(
                affected_months.join(kpis_df, _ACCOUNT_MONTH_KEY, "left"), batch_id
            )

    job.run(stream, process_batch, refresh)
    # `as_of` is null for months whose cells have all been deleted.
    return kpis.read().filter(F.col("as_of").isNotNull())


def stream_budget_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Raise one alert when a channel's spend reaches 80% of its budget, and one at 100%.

    Alerts are recomputed from stored daily spend, so late data or a new plan can change or retract them.
    """
    job = StreamJob(spark, data_dir, settings, "budget_alerts")
    labels = settings.labels
    stream = increments.select_spend_rows(job.read("daily_extract"), labels)
    plan = job.table("plan", _MONTH_AND_BUCKET)
    spend = job.appends("channel_spend", _MONTH_AND_BUCKET, increments.channel_spend)
    alerts = job.appends(
        "alerts", ["month_start"], keep_latest_by(*increments.ALERT_KEY)
    )

    def refresh() -> None:
        _copy_plan(Inputs(spark, data_dir, settings), plan)
        spend.append(create_empty_df(spark, stream.schema), batch_id=-1)
        if alerts.table.built_from != plan.built_from:
            alerts_df = increments.compute_budget_alerts(
                spend.read(), _read_plan_copy(plan), labels
            )
            alerts.reset(alerts_df, spend.table.last_batch_id, plan.built_from)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(increments.channel_spend(batch_df)) as new_spend:
            spend.append(new_spend, batch_id)
            account_filter = _make_batch_key_filter(new_spend, F.col("account_id"))
            plan_df = account_filter(_read_plan_copy(plan, new_spend))
            alerts_df = increments.compute_budget_alerts(
                spend.read(new_spend, account_filter), plan_df, labels
            )
            alerts.append(
                increments.get_candidate_alert_keys(new_spend).join(
                    alerts_df, increments.ALERT_KEY, "left"
                ),
                batch_id,
            )

    job.run(stream, process_batch, refresh)
    return alerts.read().filter(F.col("reached_on").isNotNull())


def stream_latest_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each account's latest daily totals and their relative change from the extract stream."""
    job = StreamJob(spark, data_dir, settings, "latest_day")
    snapshot = job.table("snapshot", [ACCOUNT_BUCKET])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(increments.get_latest_days(batch_df)) as new_days:
            snapshot.merge(new_days, increments.add_latest_days, batch_id)

    job.run(increments.select_daily_rows(job.read("daily_extract")), process_batch)
    return snapshot.read().drop("prev_spend_all", "prev_num_dev_all", "prev_price_all")


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate spend, devices and revenue per Sunday-to-Saturday week from the extract stream."""
    job = StreamJob(spark, data_dir, settings, "weekly_totals")
    weekly_totals = job.table("weeks", ["week_start"])

    # Spark holds the aggregation state and emits full totals for changed keys, so replays are idempotent.
    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        with cached(changed_df):
            weekly_totals.upsert(
                changed_df, keys=changed_df.select(increments.WEEK_KEY)
            )

    job.run(increments.compute_weekly_totals(job.read("daily_extract")), process_batch)
    return weekly_totals.read()


def stream_update_lateness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track hourly update counts and lateness for the correction stream.

    Spark keeps the ids seen in its on-disk state store, so duplicates are dropped however late they arrive.
    """
    job = StreamJob(spark, data_dir, settings, "update_lateness")
    hourly_stats = job.table("hours", ["updated_on"])

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        with cached(changed_df):
            hourly_stats.upsert(changed_df, keys=changed_df.select(increments.HOUR_KEY))

    job.run(
        increments.compute_hourly_lateness(job.read("daily_updates")), process_batch
    )
    return hourly_stats.read().drop("updated_on")


def _copy_plan(inputs: Inputs, plan_copy: Table) -> None:
    """Refresh the plan copy if it is stale. It is partitioned like the stream's own tables."""
    if plan_copy.built_from != (version := inputs.version("plan_rows")):
        plan_copy.replace_all(
            inputs.plan().withColumnRenamed("plan_month", "month_start"), version
        )


def _read_plan_copy(plan_copy: Table, batch_df: DataFrame | None = None) -> DataFrame:
    """Read the plan copy, pruned to the partitions affected by `batch_df`, if given."""
    partitions = None if batch_df is None else plan_copy.partitions_of(batch_df)
    return plan_copy.read(partitions).withColumnRenamed("month_start", "plan_month")


def _make_batch_key_filter(batch_df: DataFrame, key: Column) -> Transform:
    """Build a semi-join filter on a batch's numeric `key`. Small key sets are broadcast to avoid a shuffle."""
    batch_keys = broadcast_if_small(batch_df.select(key.alias("batch_key")).distinct())
    return lambda df: df.join(batch_keys, key == F.col("batch_key"), "left_semi")
