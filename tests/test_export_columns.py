"""Tests that every uploaded value is either loaded or reported as lost. The malformed files are synthetic."""

import csv
import io
import json
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pacewright import Settings
from pacewright.kernels import unpack
from pacewright.plans import ingest
from pacewright.sinks.table import Table
from pacewright.sources.schemas import DAILY_EXPORT
from tests.files import PLAN_FILE, RawCell, csv_file, make_upload, make_workbook
from tests.tables import values, write_data

ERROR_CELL = RawCell(' t="e"><v>#DIV/0!</v>')


@given(
    st.lists(
        st.sampled_from(
            ["", "a", "A", "a.1", "a.2", "a.1.1", "Unnamed: 1", "Unnamed: 1.1"]
        )
    )
)
def test_column_names_are_unique_and_first_occurrence_is_unchanged(headers):
    names = unpack.column_names(headers)["header"]
    assert len(set(names)) == len(headers) and all(names)
    assert all(names[headers.index(header)] == header for header in headers if header)
    assert unpack.column_names([*headers, ""])["header"][:-1] == names


def test_column_names_match_pandas():
    header = "note,,note,price,note,"
    assert unpack.column_names(header.split(","))["header"] == list(
        pd.read_csv(io.StringIO(header))
    )


@pytest.mark.parametrize(
    ("job", "file_name", "write"),
    [
        (ingest.scan_csv, "data_weekly.csv", csv_file),
        (
            ingest.scan_workbooks,
            "data_weekly.xlsx",
            lambda rows: make_workbook({"export": rows}),
        ),
    ],
)
def test_stores_duplicate_unnamed_and_unknown_columns_in_extras(
    spark, tmp_path, job, file_name, write
):
    rows = [
        ["note", "note", None, "price", "price", "region"],
        ["a", "b", "c", 1, "two", "north"],
    ]
    result = job(
        spark, write_data(tmp_path, landing_files=[make_upload(file_name, write(rows))])
    )
    ((price, region, extras),) = values(result, "price", "region", "extras")
    expected = {
        "note": "a",
        "note.1": "b",
        "Unnamed: 2": "c",
        "price.1": "two",
        "region": "north",
    }
    assert (price, region, json.loads(extras)) == (1, None, expected)


def test_audit_reports_column_status_and_quarantines_invalid_values(spark, tmp_path):
    known_cols = ["category", "dates", "channel_type", "spending", "num_rech_dev"]
    csv_rows = [
        ["Price", "num_dev", "num_dev", "", "", *known_cols],
        [1, "12.0", "x", "", "stray"],
        [2, "12.5", "", "", "", "", "", "", "$12"],
        [2, "12.5", "", "", "", "", "", "", " "],
    ]
    sheet_rows = [
        ["price", "note", "num_dev", *known_cols],
        ["7", ERROR_CELL, 3],
        [ERROR_CELL],
        [*[None] * 9, "beyond"],
    ]
    files = [
        make_upload("data_weekly.csv", csv_file(csv_rows)),
        make_upload("data_weekly.xlsx", make_workbook({"export": sheet_rows})),
        make_upload("data_monthly.xlsx", make_workbook({"blank": []})),
        make_upload("data_daily.csv", b'category\n"unclosed'),
        make_upload(PLAN_FILE, make_workbook({"3月": sheet_rows})),
    ]
    data_dir = write_data(tmp_path, landing_files=files)
    settings = Settings(output_dir=f"{tmp_path}/out")
    for _ in range(2):
        audit_df = ingest.export_column_audit(spark, data_dir, settings)

    filtered_df = audit_df.where(
        "file_id < 3 AND (filled_values > 0 OR status <> 'known')"
    )
    assert values(
        filtered_df, "file_id", "column_name", "status", "filled_values", "lost_values"
    ) == [
        (1, "Price", "unknown", 3, 0),
        (1, "Unnamed: 4", "unknown", 1, 0),
        (1, "num_dev", "known", 3, 2),
        (1, "num_dev.1", "unknown", 1, 0),
        (1, "price", "missing", 0, 0),
        (1, "spending", "known", 2, 2),
        (2, "Unnamed: 9", "unknown", 1, 0),
        (2, "note", "unknown", 1, 1),
        (2, "num_dev", "known", 1, 0),
        (2, "price", "known", 2, 2),
    ]
    assert values(audit_df.where("file_id >= 3"), "status") == ["missing"] * 7
    expected_metadata = {
        (1, "weekly", False),
        (2, "weekly", True),
        (3, "monthly", True),
    }
    assert (
        set(values(audit_df, "file_id", "period_kind", "is_chosen"))
        == expected_metadata
    )
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine/export_values").read()
    assert values(quarantine_df, "file_id", "row_no", "column_name", "text") == [
        (1, 2, "num_dev", "12.5"),
        (1, 2, "spending", "$12"),
        (1, 3, "num_dev", "12.5"),
        (1, 3, "spending", " "),
        (2, 1, "note", "#DIV/0!"),
        (2, 1, "price", "7"),
        (2, 2, "price", "#DIV/0!"),
    ]


def test_audit_counts_match_scans_and_stdlib_csv_reader(spark, sample_dir):
    audit_rows = ingest.export_column_audit(spark, sample_dir).collect()
    loaded_counts = Counter()
    for job in (ingest.scan_csv, ingest.scan_workbooks):
        for row in job(spark, sample_dir).toArrow().to_pylist():
            names = [name for name in DAILY_EXPORT if row[name] is not None]
            loaded_counts.update(
                (row["file_id"], name)
                for name in [*names, *json.loads(row["extras"] or "{}")]
            )
    assert loaded_counts == Counter(
        {row[:2]: row.filled_values - row.lost_values for row in audit_rows}
    )

    filled_counts = Counter()
    audited_ids = {row.file_id for row in audit_rows}
    files = pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist()
    csv_contents = {
        file["file_id"]: file["content"]
        for file in files
        if file["file_name"].endswith(".csv")
    }
    for file_id in audited_ids & csv_contents.keys():
        header, *records = filter(
            None, csv.reader(io.StringIO(csv_contents[file_id].decode("utf-8-sig"), ""))
        )
        filled_counts.update(
            (file_id, name)
            for record in records
            for name, cell in zip(header, record)
            if cell
        )
    assert filled_counts and filled_counts == Counter(
        {
            row[:2]: row.filled_values
            for row in audit_rows
            if row.file_id in csv_contents
        }
    )
