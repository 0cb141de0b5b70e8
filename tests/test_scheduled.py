"""Tests for scheduled publications, using datasets small enough to verify by hand."""

import json
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pacewright import Settings
from pacewright.plans import publications, scheduled
from pacewright.sinks.table import Table
from tests.files import PLAN_FILE, csv_file, make_upload, make_workbook
from tests.tables import (
    PAID,
    make_daily_row,
    history,
    parse_utc_timestamp,
    get_single_row,
    make_plan_row,
    make_saved_period_row,
    values,
    write_data,
)

MARCH_21 = date(2024, 3, 21)


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(output_dir=str(tmp_path / "out"))


@pytest.fixture
def published(spark, settings):
    return lambda name: spark.read.parquet(f"{settings.output_dir}/publications/{name}")


def replicate_for_accounts(rows: list[dict], *account_ids: int) -> list[dict]:
    return [
        row | {"account_id": account_id} for account_id in account_ids for row in rows
    ]


def add_remarks(data_dir: str, table_name: str) -> None:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    remarks = pa.array([f"row {row_no}" for row_no in table["row_no"]])
    pq.write_table(
        table.append_column("remark", remarks), f"{data_dir}/{table_name}.parquet"
    )


def test_daily_publish_requires_previous_publication_and_records_new_one(
    spark, tmp_path, settings, published
):
    rows = [
        *[make_daily_row("2024-03-21", spending=5, price=2)] * 2,
        make_daily_row("soon", None, spending=1),
        {"category": "weekly"},
        *history("spend", [2] * 21, "2024-03-21"),
        *history("ad_price", [3], "2024-03-21"),
    ]
    data_dir = write_data(
        tmp_path / "data",
        daily_extract=[
            *replicate_for_accounts(rows, 1, 2),
            make_daily_row("soon", account_id=3),
        ],
        plan_rows=[make_plan_row("Alpha"), make_plan_row("月流水")],
        archive=[
            make_saved_period_row("daily", "20240305"),
            make_saved_period_row("daily", "20240304", 2),
            make_saved_period_row("daily", "20240320", 3),
        ],
    )
    first_run_df, rerun_df = (
        scheduled.publish_daily(spark, data_dir, settings) for _ in range(2)
    )
    digests = dict(
        values(publications.daily_digest(spark, data_dir), "account_id", "digest")
    )
    expected = [
        (1, MARCH_21, "20240321", False, 1, 3, 1, 31, 1, 11, 4, 62, 33, digests[1]),
        (2, MARCH_21, "20240321", True, 0, 0, 0, 0, 0, 0, 0, None, None, digests[2]),
    ]
    assert (
        values(first_run_df, *first_run_df.columns)
        == values(rerun_df, *rerun_df.columns)
        == expected
    )
    assert values(published("daily/daily_detail"), "account_id") == [1, 1, 1]
    assert values(published("daily/outbox"), "account_id") == [1, 2]

    def get_previous_periods(run_date: date) -> list:
        result = scheduled.previous_periods(
            spark, data_dir, replace(settings, run_date=run_date)
        )
        return values(result, *result.columns)

    assert get_previous_periods(date(2024, 3, 22))[0] == (
        1,
        "daily",
        "20240321",
        "20240305",
        False,
        True,
    )
    assert get_previous_periods(date(2024, 3, 23)) == [
        (1, "daily", "20240322", "20240321", False, False),
        (2, "daily", "20240322", None, True, False),
    ]


def test_unconditional_publication_seeds_history_for_downstream_jobs(
    spark, tmp_path, settings
):
    data_dir = write_data(
        tmp_path / "data", daily_extract=[make_daily_row("2024-03-21")]
    )
    later_settings = replace(settings, run_date=date(2024, 3, 24))
    publications.daily_publication(spark, data_dir, settings)
    assert not get_single_row(scheduled.publish_daily(spark, data_dir, later_settings))[
        "held_back"
    ]

    previous_df = publications.previous_publications(spark, data_dir, later_settings)
    assert values(previous_df, "previous_label", "already_saved") == [
        ("20240321", True)
    ]
    unannounced_df = publications.unannounced_publications(
        spark, data_dir, later_settings
    )
    assert values(unannounced_df, "period_label") == ["20240321", "20240323"]
    skipped_df = publications.skipped_publications(spark, data_dir, later_settings)
    assert values(skipped_df, "last_saved", "periods_skipped") == [(MARCH_21, 1)]


PERIOD_ROWS = [
    make_daily_row("2024-02-29", category="this_month", spending=4, price=7),
    make_daily_row("never", category="last_year_month", price=1),
    {"category": "now_month"},
    *[{"category": "weekly"}] * 3,
]
FEBRUARY_PLAN = [
    make_plan_row("Alpha", "2月", spend_daily=10.0, week_roi=0.5),
    make_plan_row(None, "2月", spend_daily=float("nan"), week_roi=0.5),
]


def test_weekly_notification_is_queued_only_when_tables_are_published(
    spark, tmp_path, settings, published
):
    archive = [
        make_saved_period_row("weekly", "20240121-20240127"),
        make_saved_period_row("weekly", "20240114-20240120", 2),
    ]
    extract = replicate_for_accounts(PERIOD_ROWS, 1, 2)
    data_dir = write_data(
        tmp_path / "data",
        weekly_extract=extract,
        plan_rows=FEBRUARY_PLAN,
        archive=archive,
    )
    result = scheduled.publish_weekly(spark, data_dir, settings)
    notification = "[2024-03-22] 【n/a】市场周报已更新至：n/a/周报/20240225-20240302"
    assert values(result, *result.columns) == [
        (
            1,
            date(2024, 2, 29),
            "20240225-20240302",
            False,
            2,
            1,
            1,
            2,
            3,
            5,
            2,
            8,
            35,
            4,
            None,
            notification,
        ),
        (2, date(2024, 2, 29), "20240225-20240302", True, *[0] * 9, None, None, None),
    ]
    assert values(published("weekly/outbox"), "content") == [notification]


def test_publishing_final_month_preserves_partial_month_publication(
    spark, tmp_path, settings, published
):
    archive = [make_saved_period_row("monthly", "2024年01月整月")]

    def publish(dir_name: str, extract: list[dict]) -> tuple:
        data_dir = write_data(
            tmp_path / dir_name,
            monthly_extract=extract,
            plan_rows=FEBRUARY_PLAN,
            archive=archive,
        )
        return tuple(
            get_single_row(
                scheduled.publish_monthly(spark, data_dir, settings)
            ).values()
        )[2:-3]

    partial_month_rows = [*PERIOD_ROWS, {"category": "price"}]
    assert publish("open", partial_month_rows) == (
        "2024年02月不完整",
        False,
        False,
        2,
        29,
        1,
        2,
        2,
        8,
        35,
    )
    assert publish("final", PERIOD_ROWS[:1]) == (
        "2024年02月整月",
        False,
        True,
        2,
        1,
        0,
        1,
        2,
        7,
        35,
    )
    assert values(published("monthly/same_period_totals"), "period_label") == [
        "2024年02月不完整"
    ]


def test_extra_upload_columns_propagate_to_published_rows(
    spark, tmp_path, settings, published
):
    def make_export_rows(*categories: str) -> list[list]:
        rows = [[category, "2024-03-21", PAID, 2, None] for category in categories]
        return [
            ["category", "dates", "channel_type", "price", "备注"],
            *rows,
            [*rows[-1][:4], 'say "hi"'],
        ]

    files = [
        make_upload("data_daily.csv", csv_file(make_export_rows("weekly", "daily"))),
        make_upload("data_daily.xlsx", b"", account_id=2),
        make_upload(
            "data_weekly.xlsx",
            make_workbook({"export": make_export_rows("this_month", "now_month")}),
        ),
        make_upload(
            "data_monthly.csv", csv_file(make_export_rows("this_month", "now_month"))
        ),
        make_upload(PLAN_FILE, make_workbook({"3月": [["渠道"], ["Alpha"], ["Beta"]]})),
    ]
    archive = [
        make_saved_period_row("daily", "20240320"),
        make_saved_period_row("daily", "20240320", 2),
        make_saved_period_row("weekly", "20240310-20240316"),
    ]
    existing_rows = replicate_for_accounts(
        [make_daily_row("2024-03-21", price=9)], 1, 2
    )
    data_dir = write_data(
        tmp_path / "data",
        landing_files=files,
        daily_extract=existing_rows,
        archive=archive,
    )
    add_remarks(data_dir, "daily_extract")

    result = scheduled.publish_from_uploads(spark, data_dir, settings).drop(
        "as_of", "period_label", "message"
    )
    assert values(result, *result.columns) == [
        (1, "daily", False, 1, 6, 1, 2, 4),
        (1, "monthly", True, 4, 0, 0, 0, 0),
        (1, "weekly", False, 3, 13, 1, 2, 2),
        (2, "daily", False, None, 2, 1, 0, 9),
    ]
    detail_rows = values(
        published("daily/daily_detail"), "account_id", "remark", "extras"
    )
    assert [
        (remark, extras and json.loads(extras)) for _, remark, extras in detail_rows
    ] == [
        (None, None),
        (None, {"备注": 'say "hi"'}),
        ("row 2", None),
    ]
    assert values(
        Table(spark, f"{settings.output_dir}/quarantine/daily_exports").read(),
        "file_id",
    ) == [2]


def test_corrections_are_applied_to_detail_and_digest(
    spark, tmp_path, settings, published
):
    def make_update_row(dates: str, **columns) -> dict:
        return make_daily_row(
            dates, updated_at=parse_utc_timestamp("2024-03-22 06:00"), **columns
        )

    extract = [
        *[make_daily_row("2024-03-20", spending=5, price=1)] * 2,
        make_daily_row("2024-03-21", spending=3),
        make_daily_row("soon", spending=100),
        *replicate_for_accounts([make_daily_row("2024-03-21", spending=8)], 2, 3),
    ]
    updates = [
        make_update_row("2024-03-20", spending=77, price=6),
        make_update_row("2024-03-21", is_deleted=True),
        make_update_row("2024-03-22", spending=1000),
        make_update_row("2024-03-23", is_deleted=True),
        make_update_row("2024-03-21", account_id=3, is_deleted=True),
        make_update_row("2024-03-21", account_id=4, spending=1),
    ]
    archive = [make_saved_period_row("daily", "20240320")]
    data_dir = write_data(
        tmp_path / "data", daily_extract=extract, daily_updates=updates, archive=archive
    )
    add_remarks(data_dir, "daily_extract")
    original_messages = dict(
        values(
            scheduled.publish_daily(spark, data_dir, settings), "account_id", "message"
        )
    )

    result = scheduled.publish_corrected_daily(spark, data_dir, settings)
    corrected_row, unchanged_row = values(result, *result.columns)
    assert corrected_row[:-2] == (
        1,
        date(2024, 3, 20),
        "20240321",
        False,
        2,
        6,
        1,
        177,
        6,
        64,
        4,
    )
    assert unchanged_row[:-2] == (2, MARCH_21, "20240321", True, 0, 0, 0, 8, 0, 0, 0)
    assert "累计花费$ 177.00" in corrected_row[-2] and corrected_row[-1].split("\n")[
        2:
    ] == corrected_row[-2].split("\n")
    assert unchanged_row[-1] == original_messages[2]
    assert values(published("daily/daily_detail"), "spending", "remark") == [
        (77, None),
        (100, "row 4"),
    ]
    queued_messages = values(published("daily/outbox"), "account_id", "content")
    assert queued_messages == [
        (1, corrected_row[-1]),
        (2, original_messages[2]),
        (3, original_messages[3]),
    ]
