"""Tests for the physical plan properties that let jobs scale to large and skewed input."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.catalog import JOBS
from pacewright.config import DEFAULTS
from pacewright.operators import curves, forecast
from pacewright.operators.joins import join_lookup
from pacewright.plans.inputs import Inputs
from tests.tables import make_daily_row, parse_utc_timestamp, write_data


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans queries as if every table were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def many_campaigns(tmp_path_factory) -> str:
    """Write 42,000 detail rows and one correction for a single account, and return the data directory."""
    days = [f"2024-03-{day:02}" for day in range(1, 22)]
    extract = [
        make_daily_row(day, campaign=str(n), spending=n * int(day[-2:]))
        for n in range(2000)
        for day in days
    ]
    update = make_daily_row(days[0], updated_at=parse_utc_timestamp("2024-03-21 10:00"))
    return write_data(
        tmp_path_factory.mktemp("campaigns"),
        daily_extract=extract,
        daily_updates=[update],
    )


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def empty_runs(large, tmp_path_factory, side_by_side):
    data_dir = write_data(tmp_path_factory.mktemp("empty"))

    def collect_plan_and_rows(job) -> tuple[str, list]:
        result = job(large, data_dir)
        return get_physical_plan(result), result.collect()

    return side_by_side(collect_plan_and_rows)


@pytest.mark.parametrize("job_name", JOBS)
def test_job_is_distributed_and_handles_empty_tables(empty_runs, job_name):
    plan, rows = empty_runs[job_name].result()
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)
    # Only partial aggregates may be shuffled to a single partition.
    assert not re.search(r"Exchange SinglePartition.*\n(?!.*partial_)", plan)
    assert rows == []


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_key_across_tasks(large, how):
    large.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id") % 1000)
        .alias("account_id")
    )
    df = large.range(0, 300_000, numPartitions=16).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    lookup_df = (
        df.where("account_id > 0" if how == "left_anti" else "true")
        .groupBy("account_id")
        .count()
    )
    joined_df = join_lookup(df, lookup_df, ["account_id"], how).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = joined_df.toPandas()["task"].value_counts()
    large.conf.set("spark.sql.shuffle.partitions", "4")
    assert rows_per_task.sum() >= 100_000 and rows_per_task.max() < 20_000


@pytest.mark.parametrize(
    ("name", "passes", "shuffles"),
    [
        ("daily_publication", 4, 0),
        ("write_publication_tables", 3, 0),
        ("publish_corrected_daily", 5, 2),
        ("daily_fact_upsert", 3, 2),
        ("kpi_backfill", 1, 0),
    ],
)
def test_write_jobs_stay_within_scan_and_shuffle_limits(
    large, many_campaigns, work_done, name, passes, shuffles
):
    metrics = work_done(lambda: JOBS[name](large, many_campaigns))
    assert (
        metrics.rows_read < (passes + 0.1) * 42_000
        and metrics.rows_shuffled < (shuffles + 0.1) * 42_000
    )


def test_spend_movers_shuffles_only_recent_days(large, many_campaigns, work_done):
    assert (
        work_done(
            lambda: JOBS["spend_movers"](large, many_campaigns).collect()
        ).rows_shuffled
        < 42_000 / 3
    )


def test_segment_totals_aggregate_locally_and_split_large_accounts(
    large, tmp_path, work_done
):
    rows = [
        make_daily_row(
            f"2024-03-{day:02}",
            channel_name=str(channel),
            region=str(region),
            spending=1,
        )
        for day in range(1, 11)
        for channel in range(6)
        for region in range(6)
    ]
    small_account_rows = [
        row | {"account_id": account_id} for account_id in range(2, 22) for row in rows
    ]
    large_account_rows = [
        rows[0] | {"row_no": row_no} for row_no in (None, -5, 1, 10**6, 10**12)
    ]
    result = JOBS["segment_totals"](
        large,
        write_data(tmp_path, daily_extract=[*small_account_rows, *large_account_rows]),
    )
    assert (
        work_done(result.collect).rows_shuffled
        < len(small_account_rows) + 1.1 * result.count()
    )
    assert [row.spending for row in result.where("account_id = 1").collect()] == [5] * 8


def test_kpi_scan_uses_predicate_pushdown_and_column_pruning(large, sample_dir):
    plan = get_physical_plan(JOBS["month_to_date_kpis"](large, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "daily_extract" in line]
    assert "EqualTo(category,daily)" in scan
    columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert columns == [
        "account_id",
        "category",
        "dates",
        "channel_type",
        "spending",
        "price",
    ]


@pytest.mark.parametrize(
    "name", ["daily_digest", "gross_summary_daily", "expected_pace", "message_outbox"]
)
def test_kpis_and_pace_share_one_extract_scan(large, many_campaigns, work_done, name):
    metrics = work_done(lambda: JOBS[name](large, many_campaigns).collect())
    assert metrics.rows_read == 42_000 and metrics.rows_shuffled < 1000


def test_digest_scans_and_fits_once_when_joins_are_broadcast(spark, messy_dir):
    result = JOBS["daily_digest"](spark, messy_dir)
    result.collect()
    plan = get_physical_plan(result)
    assert (
        plan.count("seasonal_model(")
        == len(re.findall(r"FileScan parquet \[[^]]*category#", plan))
        == 1
    )


@pytest.mark.parametrize(
    "name", ["forecast_ad_revenue", "series_outliers", "forecast_backtest"]
)
def test_fits_series_once_and_scans_calendar_once(spark, messy_dir, name):
    result = JOBS[name](spark, messy_dir)
    result.collect()
    plan = get_physical_plan(result)
    assert plan.count("seasonal_model(") == 1
    assert (
        len(
            re.findall(
                r"FileScan parquet \[account_id#\d+L,category#\d+,dates#\d+\]", plan
            )
        )
        == 1
    )


def test_concurrent_table_writes_share_one_fit_per_series(
    spark, messy_dir, monkeypatch
):
    fit_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            fit_count.add(batch.num_rows)
            yield batch

    def with_counted_forecast(packed_df: DataFrame) -> DataFrame:
        return forecast.with_forecast(
            packed_df.mapInArrow(count_rows, packed_df.schema)
        )

    monkeypatch.setattr(curves, "with_forecast", with_counted_forecast)
    JOBS["daily_publication"](spark, messy_dir)
    assert (
        fit_count.value
        == Inputs(spark, messy_dir, DEFAULTS).packed_series().count()
        > 0
    )


def test_file_selection_does_not_read_content_column(large, sample_dir):
    scans = re.findall(
        "FileScan parquet (\\S+)",
        get_physical_plan(JOBS["scan_preferred_source"](large, sample_dir)),
    )
    assert sorted("content" in scan for scan in scans) == [False, True]
