"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from pacewright import Settings
from pacewright.catalog import JOBS
from pacewright.crosscheck import load_job_statements
from pacewright.filesystem import Folder
from pacewright.sinks.table import Table
from pacewright.streaming import jobs
from pacewright.streaming.appends import AppendTable
from tests.tables import (
    make_arrow_table,
    assert_same_table,
    make_daily_row,
    parse_utc_timestamp,
    make_plan_row,
    run_sql,
    values,
    write_data,
)

STREAMED_TABLES = {
    "stream_daily_facts": "daily_updates",
    "stream_month_to_date_kpis": "daily_updates",
    "stream_update_lateness": "daily_updates",
    "stream_budget_alerts": "daily_extract",
    "stream_latest_day": "daily_extract",
    "stream_weekly_totals": "daily_extract",
}


class FileStreamFeeder:
    """Copy a data directory with one table left empty, then feed that table one file at a time."""

    def __init__(self, source_dir: str, table_name: str, tmp_path: Path):
        self.data_dir = str(tmp_path / "feed")
        self.settings = Settings(
            output_dir=str(tmp_path / "out"), files_per_batch=1, account_buckets=2
        )
        self._table = table_name
        self._folder = Path(self.data_dir, f"{table_name}.parquet")
        self._numbers = count()
        shutil.copytree(
            source_dir,
            self.data_dir,
            ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
        )
        self._folder.mkdir()

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        table = make_arrow_table(self._table, rows) if isinstance(rows, list) else rows
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(table, self._folder / "_incoming")
        (self._folder / "_incoming").rename(
            self._folder / f"part-{next(self._numbers)}.parquet"
        )


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_crash_after_commit_preserves_exactly_once_output(
    spark, messy_dir, tmp_path, monkeypatch, name, table
):
    feeder = FileStreamFeeder(messy_dir, table, tmp_path)
    rows = pq.read_table(f"{messy_dir}/{table}.parquet")
    chunk_size = len(rows) // 3
    JOBS[name](spark, feeder.data_dir, feeder.settings).collect()
    feeder.deliver(rows[:chunk_size])
    JOBS[name](spark, feeder.data_dir, feeder.settings)

    original_create_text = Folder.create_text

    def commit_and_crash(*args):
        original_create_text(*args)
        raise RuntimeError("power cut")

    feeder.deliver(rows[-chunk_size:])
    feeder.deliver(rows[chunk_size:-chunk_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "create_text", commit_and_crash)
        JOBS[name](spark, feeder.data_dir, feeder.settings)

    result = JOBS[name](spark, feeder.data_dir, feeder.settings)
    assert_same_table(result.toArrow(), run_sql(load_job_statements()[name], messy_dir))


def update(
    update_id: int, timestamp: str, dates: str = "2024-03-20", **columns
) -> dict:
    return make_daily_row(
        dates, update_id=update_id, updated_at=parse_utc_timestamp(timestamp), **columns
    )


def test_stale_update_does_not_restore_deleted_fact(spark, tmp_path):
    feeder = FileStreamFeeder(write_data(tmp_path / "data"), "daily_updates", tmp_path)
    feeder.deliver(
        [
            update(1, "2024-03-21 10:00", is_deleted=True),
            update(2, "2024-03-21 10:00", "soon"),
        ]
    )
    jobs.stream_daily_facts(spark, feeder.data_dir, feeder.settings)
    feeder.deliver([update(3, "2024-03-21 09:00", spending=5)])

    assert jobs.stream_daily_facts(spark, feeder.data_dir, feeder.settings).isEmpty()
    quarantine_df = Table(
        spark, f"{tmp_path}/out/streams/daily_facts/quarantine"
    ).read()
    assert values(quarantine_df, "update_id", "reason") == [(2, "unreadable day")]


def test_month_is_dropped_from_kpis_when_all_facts_are_deleted(spark, tmp_path):
    extract = [
        make_daily_row("2024-02-29", spending=1),
        make_daily_row("2024-03-20", spending=2),
    ]
    feeder = FileStreamFeeder(
        write_data(tmp_path / "data", daily_extract=extract), "daily_updates", tmp_path
    )
    kpis_df = jobs.stream_month_to_date_kpis(spark, feeder.data_dir, feeder.settings)
    assert values(kpis_df, "cumulate_spend") == [1, 2]
    feeder.deliver([update(1, "2024-03-21 10:00", is_deleted=True)])
    kpis_df = jobs.stream_month_to_date_kpis(spark, feeder.data_dir, feeder.settings)
    assert values(kpis_df, "cumulate_spend") == [1]


def test_late_rows_update_and_retract_alerts(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data", plan_rows=[make_plan_row("Alpha", month_spend=100)]
    )
    feeder = FileStreamFeeder(data_dir, "daily_extract", tmp_path)

    def ingest_and_get_alerts(day: int, spending: float) -> list:
        feeder.deliver(
            [
                make_daily_row(
                    f"2024-03-{day:02}", channel_name="Alpha", spending=spending
                )
            ]
        )
        alerts_df = jobs.stream_budget_alerts(spark, feeder.data_dir, feeder.settings)
        return values(alerts_df, "threshold_pct", "reached_on", "cum_spend")

    assert ingest_and_get_alerts(10, 80) == [(80, date(2024, 3, 10), 80)]
    assert ingest_and_get_alerts(5, 90) == [
        (80, date(2024, 3, 5), 90),
        (100, date(2024, 3, 10), 170),
    ]
    assert ingest_and_get_alerts(5, -90.01) == []


@pytest.mark.parametrize("lost", ["checkpoint", "offsets"])
def test_missing_checkpoint_after_first_batch_raises(spark, tmp_path, lost):
    feeder = FileStreamFeeder(write_data(tmp_path / "data"), "daily_extract", tmp_path)
    feeder.deliver([make_daily_row("2024-03-20")])
    jobs.stream_latest_day(spark, feeder.data_dir, feeder.settings)
    restored_dir = shutil.copytree(
        tmp_path / "out", tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    feeder.deliver([make_daily_row("2024-03-21")])
    with pytest.raises(ValueError, match="checkpoint"):
        jobs.stream_latest_day(
            spark,
            feeder.data_dir,
            replace(feeder.settings, output_dir=str(restored_dir)),
        )


@pytest.mark.parametrize("commits_before_the_crash", [1, 2])
def test_recovers_partially_committed_batch_after_extract_changes(
    spark, tmp_path, monkeypatch, commits_before_the_crash
):
    feeder = FileStreamFeeder(
        write_data(
            tmp_path / "data", daily_extract=[make_daily_row("2024-03-20", spending=10)]
        ),
        "daily_updates",
        tmp_path,
    )
    feeder.deliver([update(1, "2024-03-21 10:00", spending=77)])
    original_append = AppendTable.append
    commit_counter = count()

    def append_or_crash(table, changes, batch_id):
        if batch_id == 0 and next(commit_counter) == commits_before_the_crash:
            raise RuntimeError("power cut")
        original_append(table, changes, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendTable, "append", append_or_crash)
        jobs.stream_month_to_date_kpis(spark, feeder.data_dir, feeder.settings)
    extract = [
        make_daily_row("2024-03-20", spending=20),
        make_daily_row("2024-03-21", spending=100),
    ]
    pq.write_table(
        make_arrow_table("daily_extract", extract),
        f"{feeder.data_dir}/daily_extract.parquet",
    )
    kpis_df = jobs.stream_month_to_date_kpis(spark, feeder.data_dir, feeder.settings)
    assert values(kpis_df, "cumulate_spend") == [177]


@pytest.mark.parametrize("name", list(STREAMED_TABLES)[:4])
def test_small_batch_io_is_bounded_regardless_of_state_size(
    spark, tmp_path, work_done, name
):
    def make_rows(update_ids: range) -> list[dict]:
        common_fields = {"channel_name": "Alpha", "spending": 1}
        return [
            update(
                n,
                "2024-03-21 10:00",
                account_id=n % 2000,
                campaign=str(n % 6000),
                **common_fields,
            )
            for n in update_ids
        ]

    plan_rows = [
        make_plan_row("Alpha", account_id=account_id, month_spend=1)
        for account_id in range(2000)
    ]
    data_dir = write_data(
        tmp_path / "data", daily_extract=make_rows(range(6000)), plan_rows=plan_rows
    )
    feeder = FileStreamFeeder(data_dir, STREAMED_TABLES[name], tmp_path)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    feeder.deliver(make_rows(range(6000)))
    JOBS[name](no_broadcast_session, feeder.data_dir, feeder.settings)
    feeder.deliver(make_rows(range(5990, 6010)))
    metrics = work_done(
        lambda: JOBS[name](no_broadcast_session, feeder.data_dir, feeder.settings)
    )
    assert 0 < metrics.rows_written <= 60 and metrics.rows_shuffled < 1000

    # All stored data, including the extract and plan, is for March, so an April batch should skip it.
    feeder.deliver(
        [row | {"dates": "2024-04-01"} for row in make_rows(range(6010, 6030))]
    )
    assert (
        work_done(
            lambda: JOBS[name](no_broadcast_session, feeder.data_dir, feeder.settings)
        ).rows_read
        < 200
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    feeder = FileStreamFeeder(write_data(tmp_path / "data"), "daily_extract", tmp_path)
    settings = replace(feeder.settings, stream_interval="200 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(jobs.stream_latest_day, spark, feeder.data_dir, settings)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            feeder.deliver([make_daily_row("2024-03-20", spending=7)])
            while query.isActive and not any(
                progress.numInputRows for progress in query.recentProgress
            ):
                time.sleep(0.1)
            assert not future.done()
        finally:
            query.stop()
    assert values(future.result(), "spend_all") == [7]


def test_hours_use_utc_regardless_of_session_time_zone(spark, messy_dir):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    result = jobs.stream_update_lateness(non_utc_session, messy_dir)
    assert_same_table(
        result.toArrow(),
        run_sql(load_job_statements()["stream_update_lateness"], messy_dir),
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="daily_updates"):
        jobs.stream_daily_facts(spark, str(tmp_path))
