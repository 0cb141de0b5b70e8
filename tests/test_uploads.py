"""Tests for parsing, validating and merging uploaded files. The corrupt files are synthetic."""

import csv
import io
import json
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pacewright import Settings
from pacewright.kernels import sheets
from pacewright.plans import ingest, media_plan, performance
from pacewright.sinks.table import Table
from pacewright.sources import uploads
from pacewright.sources.csv_extracts import read_csv_extract
from pacewright.sources.schemas import CSV_DIALECT, DAILY_EXPORT, PLAN_HEADERS, TABLES
from pacewright.sources.tables import read_table
from tests.files import PLAN_FILE, RawCell, csv_file, make_upload, make_workbook
from tests.tables import (
    PAID,
    assert_same_table,
    make_daily_row,
    get_single_row,
    make_plan_row,
    values,
    write_data,
)

HEADER = ["category", "dates", "channel_type", "spending"]
PLAN_HEADER = ["渠道", "月预算", "月充值金额"]


def make_export_rows(spending, day="2024-03-20", category="daily"):
    return [HEADER, [category, day, PAID, spending]]


cell_texts = st.text(st.sampled_from('ab ,"\n\r\\<&_x0D广😀'), min_size=1)


@given(
    st.lists(st.lists(cell_texts, min_size=30, max_size=30), max_size=3), st.booleans()
)
def test_arbitrary_text_round_trips_through_workbook(rows, inline_text):
    parsed_sheets = sheets.read_workbook_sheets(
        make_workbook({"data": rows}, inline_text), None
    )
    assert [(name, list(cells)) for name, cells in parsed_sheets] == [
        ("data", list(enumerate(rows)))
    ]


@pytest.mark.parametrize(
    ("job", "file_name", "write"),
    [
        (ingest.scan_csv, "data_daily.csv", csv_file),
        (
            ingest.scan_workbooks,
            "data_daily.xlsx",
            lambda rows: make_workbook({"export": rows, "notes": [["x"]]}),
        ),
    ],
)
def test_extract_round_trips_through_export_and_upload(
    spark, sample_dir, tmp_path, job, file_name, write
):
    header = sorted(DAILY_EXPORT)
    rows_by_account = {}
    for row in (
        pq.read_table(f"{sample_dir}/daily_extract.parquet")
        .sort_by("row_no")
        .to_pylist()
    ):
        rows_by_account.setdefault(row["account_id"], [header]).append(
            [row[name] for name in header]
        )
    files = [
        make_upload(file_name, write(rows), account_id)
        for account_id, rows in rows_by_account.items()
    ]

    scanned_df = job(spark, write_data(tmp_path, landing_files=files)).select(
        "account_id", *DAILY_EXPORT
    )
    original_df = (
        read_table(spark, sample_dir, "daily_extract").drop("row_no").replace("", None)
    )
    assert_same_table(scanned_df.toArrow(), original_df.toArrow())


def test_csv_parsing_edge_cases(spark, tmp_path):
    long_name = "x" * 200_000
    text = (
        "\ufeff\r\nnum_dev,remark,dates,category,spending,campaign,spending\r\n"
        f"12.0,a,2024-03-01,daily,1.005,{long_name},9\r\n"
        "\r\n"
        '12.5,b, 2024-03-02,daily,"1,200.50","say ""hi"" now"\r\n'
        '待定,c,,daily,-2.675,5" screen\r\n'
        "1e3,d"
    )
    data_dir = write_data(
        tmp_path, landing_files=[make_upload("data_daily.csv", text.encode())]
    )
    result = ingest.scan_csv(spark, data_dir)
    assert values(
        result, "row_no", "num_dev", "dates", "spending", "campaign", "region"
    ) == [
        (1, 12, "2024-03-01", Decimal("1.01"), long_name, None),
        (2, None, " 2024-03-02", None, 'say "hi" now', None),
        (3, None, None, Decimal("-2.68"), '5" screen', None),
        (4, 1000, None, None, None, None),
    ]


def test_multi_batch_file_read_is_all_or_nothing(spark, tmp_path):
    rows = [HEADER] + [["daily", "2024-03-01", PAID, 1]] * 25_000
    files = [
        make_upload("data_daily.csv", csv_file(rows)),
        make_upload("data_daily.csv", csv_file(rows) + b'"', 2),
    ]
    result = ingest.scan_csv(spark, write_data(tmp_path, landing_files=files))
    totals_df = result.groupBy("account_id").agg(
        F.sum("spending").alias("sum"), F.max("row_no").alias("last")
    )
    assert get_single_row(totals_df) == {"account_id": 1, "sum": 25_000, "last": 25_000}


def test_large_csv_is_parsed_in_parallel_and_preserves_row_numbers(spark, tmp_path):
    names = [f'line {n}\r\n"quoted", and\n\nbroken' for n in range(1, 40_001)]
    content = csv_file([["campaign", "category"], *([name] for name in names)])
    result = ingest.scan_csv(
        spark,
        write_data(tmp_path, landing_files=[make_upload("data_daily.csv", content)]),
    )
    rows = values(
        result.withColumn("task", F.spark_partition_id()), "row_no", "campaign", "task"
    )
    assert [row[:2] for row in rows] == list(enumerate(names, start=1))
    assert len({partition_id for *_, partition_id in rows}) > 2


def test_csv_scan_matches_stdlib_reader_on_random_text(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices('aa ,,""\n\r\\广😀\x00\x85\u2028', k=rng.randint(1, 25)))
        for _ in range(600)
    ]
    files = [
        make_upload("data_daily.csv", f"campaign,region,note\n{text}".encode())
        for text in texts
    ]
    expected = []
    for file_id, text in enumerate(texts, start=1):
        *records, last_record = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""))
        )
        if last_record == ["end"] and all(len(record) <= 3 for record in records):
            padded = [
                [cell or None for cell in [*record, "", ""][:3]] for record in records
            ]
            expected += [
                (file_id, row_no, *cells)
                for row_no, cells in enumerate(padded, start=1)
            ]
    result = ingest.scan_csv(spark, write_data(tmp_path, landing_files=files))
    actual = values(result, "file_id", "row_no", "campaign", "region", "extras")
    assert [
        (*row[:4], row[4] and json.loads(row[4])["note"]) for row in actual
    ] == expected
    assert len(expected) > 600


def test_empty_workbook_in_landing_dir_is_quarantined_without_csv_fallback(
    spark, tmp_path
):
    account_dir = tmp_path / "landing 广%20" / "7"
    account_dir.mkdir(parents=True)
    (account_dir / "data_daily.xlsx").touch()
    (account_dir / "data_daily.csv").write_bytes(csv_file(make_export_rows(25)))
    (account_dir / "read me 广%41.txt").write_text("note")
    settings = Settings(
        landing_dir=str(account_dir.parent), output_dir=f"{tmp_path}/out"
    )

    assert values(
        ingest.landing_file_audit(spark, None, settings),
        "file_name",
        "status",
        "size_bytes",
    ) == [
        ("data_daily.csv", "ok", len(csv_file(make_export_rows(25)))),
        ("data_daily.xlsx", "unreadable", 0),
        ("read me 广%41.txt", "ignored", 4),
    ]
    assert ingest.extract_snapshot_merge(spark, None, settings).isEmpty()
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine/daily_exports").read()
    assert values(quarantine_df, "file_name") == ["data_daily.xlsx"]


def test_scan_prefers_workbook_over_csv_then_latest_upload(spark, tmp_path):
    files = [
        make_upload(
            "data_daily.xlsx", make_workbook({"a": make_export_rows(1)}), hour=1
        ),
        make_upload("data_daily.csv", csv_file(make_export_rows(2)), hour=5),
        make_upload("data_weekly.csv", csv_file(make_export_rows(3)), hour=5),
        make_upload("data_weekly.csv", csv_file(make_export_rows(4)), hour=5),
        make_upload("data_weekly.csv", csv_file(make_export_rows(5)), hour=4),
        make_upload("data_monthly.csv.tmp", csv_file(make_export_rows(6))),
        make_upload("data_daily.xlsx", b"cut off", account_id=2),
        make_upload("data_daily.csv", csv_file(make_export_rows(7)), account_id=2),
    ]
    result = ingest.scan_preferred_source(
        spark, write_data(tmp_path, landing_files=files)
    )
    assert values(result, "account_id", "period_kind", "spending") == [
        (1, "daily", 1),
        (1, "weekly", 4),
    ]


def test_strict_scan_error_identifies_unreadable_file(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        landing_files=[make_upload("data_daily.xlsx", b"cut off", account_id=8)],
    )
    with pytest.raises(
        PySparkException, match=r"cannot read data_daily.xlsx \(file 1, account 8\)"
    ):
        uploads.read_export_rows(
            read_table(spark, data_dir, "landing_files"), strict=True
        ).collect()


def test_audit_assigns_status_to_every_file(spark, tmp_path):
    two_row_sheet = [PLAN_HEADER, ["Alpha"], [], [None, None, None, "note"], [""]]
    cases = [
        ("notes.txt", None, "other", "ignored", None),
        ("DATA_DAILY.CSV", b"x", "other", "ignored", None),
        ("data_daily.csv", None, "daily", "unreadable", None),
        ("data_daily.csv", b"", "daily", "unreadable", None),
        (
            "data_daily.csv",
            "category,dates\n广告,1".encode("gbk"),
            "daily",
            "unreadable",
            None,
        ),
        ("data_daily.csv", b'category,dates\n1,"2\n', "daily", "unreadable", None),
        ("data_daily.csv", b"category\n1,", "daily", "unreadable", None),
        (
            "data_weekly.xlsx",
            make_workbook({"a": make_export_rows(1)})[:-40],
            "weekly",
            "unreadable",
            None,
        ),
        (
            "data_weekly.xlsx",
            make_workbook({"a": [[RawCell("><v>")]]}),
            "weekly",
            "unreadable",
            None,
        ),
        (
            "data_weekly.csv",
            b"category,Dates\ndaily,1",
            "weekly",
            "missing_columns",
            None,
        ),
        ("data_weekly.csv", b"\n\n", "weekly", "missing_columns", None),
        (
            "data_weekly.xlsx",
            make_workbook({"notes": [], "b": make_export_rows(1)}),
            "weekly",
            "missing_columns",
            None,
        ),
        ("data_monthly.csv", b"dates,category\r\n\r\n", "monthly", "empty", 0),
        ("data_monthly.csv", b'dates,category\n"a\n\nb",c\n\n,\nd', "monthly", "ok", 3),
        (
            "data_monthly.xlsx",
            make_workbook({"a": make_export_rows(1), "b": make_export_rows(2)}),
            "monthly",
            "ok",
            1,
        ),
        (PLAN_FILE, make_workbook({"3月(旧)": two_row_sheet}), "plan", "empty", 0),
        (
            PLAN_FILE,
            make_workbook(
                {"说明": two_row_sheet, "2月": two_row_sheet, "3月": two_row_sheet}
            ),
            "plan",
            "ok",
            4,
        ),
    ]
    data_dir = write_data(
        tmp_path,
        landing_files=[make_upload(name, content) for name, content, *_ in cases],
    )
    result = ingest.landing_file_audit(
        spark, data_dir, Settings(output_dir=f"{tmp_path}/out")
    )

    assert values(
        result, "file_id", "size_bytes", "file_role", "status", "data_rows"
    ) == [
        (file_id, None if content is None else len(content), *expected)
        for file_id, (_, content, *expected) in enumerate(cases, start=1)
    ]
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine/landing_files").read()
    assert values(quarantine_df.filter("reason IS NOT NULL"), "file_id", "content") == [
        (file_id, content)
        for file_id, (_, content, _, status, _) in enumerate(cases, start=1)
        if status in ("unreadable", "missing_columns")
    ]


def test_audit_row_counts_match_scans(spark, sample_dir):
    scans = [
        ingest.scan_csv(spark, sample_dir),
        ingest.scan_workbooks(spark, sample_dir),
    ]
    scan_counts = Counter(
        file_id for scan in scans for file_id in values(scan, "file_id")
    )
    exports_df = ingest.landing_file_audit(spark, sample_dir).filter(
        "status = 'ok' AND file_role <> 'plan'"
    )
    audit_counts = values(exports_df, "file_id", "data_rows")
    assert audit_counts and all(
        scan_counts[file_id] == row_count for file_id, row_count in audit_counts
    )


def test_plan_workbook_cell_parsing(spark, tmp_path):
    text_runs = "<r><t>月</t></r><r><rPr><b/></rPr><t>流水</t></r><rPh><t>x</t></rPh>"
    rich_text = RawCell(f' t="inlineStr"><is>{text_runs}</is>')
    formula = RawCell("><f>1/4</f><v>0.25</v>")
    sheet = [
        ["周ROI", "备注", "月导量", "渠道", "月预算", " 月ROI"],
        [formula, "note", 30.0, " Alpha ", RawCell("><v>2.6749999999999998</v>"), 1],
        [],
        [RawCell(' t="e"><v>#DIV/0!</v>'), None, 30.5, rich_text, "100"],
        [None, "only a note", "待定", "", None],
        [None, None, None, 360.0, -0.125],
    ]
    files = [
        make_upload(
            PLAN_FILE, make_workbook({"1月": [PLAN_HEADER, ["outdated"]]}), hour=1
        ),
        make_upload(PLAN_FILE, make_workbook({"3月 ": sheet, "12月": sheet}), hour=2),
        make_upload(PLAN_FILE, make_workbook({"3月": sheet}), account_id=2, hour=1),
        make_upload(PLAN_FILE, b"cut off", account_id=2, hour=2),
    ]
    settings = Settings(run_date=date(2025, 6, 1), output_dir=f"{tmp_path}/out")
    result = ingest.ingest_plan_workbooks(
        spark, write_data(tmp_path, landing_files=files), settings
    )

    assert result.columns == [
        "account_id",
        "plan_month",
        "row_no",
        "file_id",
        *PLAN_HEADERS,
    ]
    assert set(values(result, "account_id", "plan_month", "file_id")) == {
        (1, date(2025, 12, 1), 2)
    }
    assert values(
        result,
        "row_no",
        "channel_name",
        "month_spend",
        "month_ndev",
        "week_roi",
        "month_roi",
    ) == [
        (1, " Alpha ", Decimal("2.68"), 30, 0.25, None),
        (3, "月流水", None, None, None, None),
        (4, None, None, None, None, None),
        (5, "360", Decimal("-0.13"), None, None, None),
    ]
    assert list(tmp_path.glob("out/uploaded_plans/**/plan_month=2025-12-01"))
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine/plan_workbooks").read()
    assert values(quarantine_df, "account_id", "file_name") == [(2, PLAN_FILE)]


def test_plan_upsert_replaces_entire_sheets(spark, tmp_path):
    existing_rows = [
        make_plan_row("Alpha", "2月", month_spend=1),
        make_plan_row("Alpha", month_spend=2),
        make_plan_row("Beta", month_spend=4),
        make_plan_row("Alpha", month_spend=8, plan_year=2023),
        make_plan_row("Alpha", "3月(旧)", month_spend=16),
        make_plan_row("Alpha", month_spend=32, account_id=2),
    ]
    uploaded_sheets = {
        "2月": [PLAN_HEADER],
        "3月": [PLAN_HEADER, [None, 100, 5], ["月流水", 7, 900], ["月流水", 7, 800]],
        "4月": [PLAN_HEADER, ["月流水"]],
    }
    data_dir = write_data(
        tmp_path,
        plan_rows=existing_rows,
        landing_files=[make_upload(PLAN_FILE, make_workbook(uploaded_sheets))],
    )
    settings = Settings(output_dir=f"{tmp_path}/out")

    first_result = ingest.plan_sheet_upsert(spark, data_dir, settings)
    assert values(first_result, *first_result.columns) == [
        (1, 2023, 3, "kept", 1, 8, 0, None),
        (1, 2024, 2, "kept", 1, 1, 0, None),
        (1, 2024, 3, "replaced", 1, 100, 5, 900),
        (1, 2024, 4, "inserted", 0, 0, 0, None),
        (2, 2024, 3, "kept", 1, 32, 0, None),
    ]
    validation_df = media_plan.validate_plan_sheets(spark, data_dir, settings).filter(
        "account_id = 1 AND plan_year = 2024"
    )
    assert values(validation_df, "sheet_name", "line_count", "gross_rows") == [
        ("2月", 1, 0),
        ("3月", 1, 2),
        ("3月(旧)", 1, 0),
        ("4月", 0, 1),
    ]
    merged = Table(spark, f"{tmp_path}/out/media_plan").read().toArrow()
    ingest.plan_sheet_upsert(spark, data_dir, settings)
    assert_same_table(
        Table(spark, f"{tmp_path}/out/media_plan").read().toArrow(), merged
    )


def test_snapshot_merge_replaces_all_rows_for_an_account(spark, tmp_path):
    existing_rows = [
        make_daily_row("2024-03-21", spending=1, account_id=account_id)
        for account_id in (1, 1, 2, 3, 4)
    ]
    older_export = make_export_rows(10, "2024-03-01") + [
        ["daily", "soon", None, 5],
        ["spending", "2024-03-09", None, 99],
    ]
    files = [
        make_upload("data_daily.csv", csv_file(older_export)),
        make_upload(
            "data_daily.csv", csv_file(make_export_rows(20, "2024/03/22")), account_id=2
        ),
        make_upload("data_daily.xlsx", b"cut off", account_id=3),
        make_upload("data_daily.csv", csv_file(make_export_rows(30)), account_id=3),
        make_upload(
            "data_daily.xlsx", make_workbook({"a": make_export_rows(50)}), account_id=5
        ),
        make_upload("data_daily.csv", csv_file([HEADER]), account_id=6),
    ]
    data_dir = write_data(tmp_path, daily_extract=existing_rows, landing_files=files)
    settings = Settings(output_dir=f"{tmp_path}/out")

    first_result = ingest.extract_snapshot_merge(spark, data_dir, settings)
    assert values(first_result, *first_result.columns) == [
        (1, "replaced", 1, 3, date(2024, 3, 1), 15, 0),
        (2, "kept", None, 1, date(2024, 3, 21), 1, 0),
        (3, "kept", None, 1, date(2024, 3, 21), 1, 0),
        (4, "kept", None, 1, date(2024, 3, 21), 1, 0),
        (5, "inserted", 5, 1, date(2024, 3, 20), 50, 0),
    ]
    assert values(
        Table(spark, f"{tmp_path}/out/quarantine/daily_exports").read(), "file_id"
    ) == [2, 3, 6]
    merged = Table(spark, f"{tmp_path}/out/daily_extract").read().toArrow()
    assert merged.column_names == [*TABLES["daily_extract"], "extras"]
    ingest.extract_snapshot_merge(spark, data_dir, settings)
    assert_same_table(
        Table(spark, f"{tmp_path}/out/daily_extract").read().toArrow(), merged
    )


def test_weekly_and_monthly_exports_require_a_dated_period_row(spark, tmp_path):
    files = [
        make_upload(
            "data_weekly.csv", csv_file(make_export_rows(5, category="this_month"))
        ),
        make_upload(
            "data_monthly.csv", csv_file(make_export_rows(6, category="daily"))
        ),
    ]
    existing_rows = [{"category": "last_month", "dates": "2024-02-02", "spending": 7}]
    data_dir = write_data(tmp_path, monthly_extract=existing_rows, landing_files=files)
    result = values(
        ingest.period_extract_merge(spark, data_dir),
        "period_kind",
        "action",
        "spending",
    )
    assert result == [("monthly", "kept", 7), ("weekly", "inserted", 5)]


def test_kpis_can_be_computed_from_landing_dir_alone(spark, tmp_path):
    contents = {
        "77/data_daily.csv": csv_file(make_export_rows(25)),
        f"77/{PLAN_FILE}": make_workbook({"3月": [PLAN_HEADER, ["Alpha", 100]]}),
        "77/2023/data_daily.csv": csv_file(make_export_rows(1)),
        "drafts/data_daily.csv": csv_file(make_export_rows(1)),
    }
    for name, content in contents.items():
        path = Path(tmp_path, "landing", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    settings = Settings(landing_dir=f"{tmp_path}/landing", output_dir=f"{tmp_path}/out")

    ingest.extract_snapshot_merge(spark, None, settings)
    ingest.plan_sheet_upsert(spark, None, settings)
    kpis_df = performance.month_to_date_kpis(spark, None, settings)
    assert values(kpis_df, "account_id", "spend_complete") == [(77, 0.25)]


def test_extract_round_trips_through_bulk_csv(spark, messy_dir, tmp_path):
    extract_df = read_table(spark, messy_dir, "daily_extract").withColumn(
        "remark", F.lit("kept")
    )
    reordered_df = extract_df.select(sorted(extract_df.drop("num_dev").columns))
    reordered_df.write.options(**CSV_DIALECT).csv(f"{tmp_path}/csv")
    expected_df = extract_df.withColumn("num_dev", F.lit(None).cast("bigint")).replace(
        "", None
    )
    actual_df = read_csv_extract(spark, f"{tmp_path}/csv").select(extract_df.columns)
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_uploaded_rows_are_preserved_when_input_extract_changes(spark, tmp_path):
    settings = Settings(output_dir=f"{tmp_path}/out")

    def run_merge(input_date: str, uploaded_rows: list) -> list:
        input_rows = [
            make_daily_row(input_date, account_id=account_id) for account_id in (1, 2)
        ]
        files = [make_upload("data_daily.csv", csv_file(uploaded_rows))]
        data_dir = write_data(
            tmp_path / input_date, daily_extract=input_rows, landing_files=files
        )
        return values(
            ingest.extract_snapshot_merge(spark, data_dir, settings),
            "account_id",
            "action",
            "as_of",
        )

    run_merge("2024-03-08", make_export_rows(1, "2024-03-10"))
    for day in (9, 11):
        expected = [(1, "kept", date(2024, 3, 10)), (2, "kept", date(2024, 3, day))]
        assert run_merge(f"2024-03-{day:02}", [HEADER]) == expected
