"""An export's unknown columns reach the published tables, whatever their names and types."""

import json
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

import pacewright
from pacewright import Settings
from pacewright.config import DAILY, MONTHLY, PERIOD_KINDS, WEEKLY
from pacewright.operators import facts
from pacewright.operators.columns import COLLISION_SUFFIX
from pacewright.plans import publications
from pacewright.plans.inputs import Inputs
from pacewright.sinks.published import PublishedTables
from pacewright.sources.schemas import CSV_DIALECT, TABLES
from tests.tables import (
    make_arrow_table,
    make_daily_row,
    parse_utc_timestamp,
    get_single_row,
    make_saved_period_row,
    values,
    with_columns,
    write_part_files,
)

# The modules that handle rows with unknown columns.
PASSTHROUGH_MODULES = """operators/extract operators/facts operators/publications plans/merges plans/scheduled
    sinks/published sinks/publishing sinks/table""".split()
DAILY_TABLES = [(DAILY, "daily_detail"), (DAILY, "weekly_cohorts")]
WEEKLY_TABLES = [(WEEKLY, "weekly_cohorts"), (WEEKLY, "same_period_totals")]
PASSTHROUGH_TABLES = {
    "publish_daily": DAILY_TABLES,
    "publish_corrected_daily": DAILY_TABLES,
    "publish_weekly": WEEKLY_TABLES,
    "publish_from_uploads": [
        *DAILY_TABLES,
        *WEEKLY_TABLES,
        (MONTHLY, "same_period_totals"),
    ],
}


def find_names_in_source() -> list[str]:
    code = "".join(
        Path(pacewright.__file__).parent.joinpath(f"{name}.py").read_text()
        for name in PASSTHROUGH_MODULES
    )
    names = {
        *re.findall(r'"([a-z][a-z_]*)"', code),
        "extras",
        "a.b",
        "back`tick",
        "点击 (次)",
    }
    return sorted(names - set(TABLES["daily_extract"]))


@pytest.fixture(scope="module")
def crowded_runs(spark, tmp_path_factory, side_by_side):
    """Each job's result and output folder, on extracts that have a column for every name in the code."""
    root = tmp_path_factory.mktemp("crowded")
    rows = [
        make_daily_row("2024-03-21", category=name)
        for name in ("daily", "weekly", "now_month", "this_month")
    ]
    further = {name: [f"<{name}>"] * len(rows) for name in find_names_in_source()}
    tables = [kind.table for kind in PERIOD_KINDS]
    extracts = {
        table: {"a": with_columns(make_arrow_table(table, rows), further)}
        for table in tables
    }
    labels = {
        "daily": "20240320",
        "weekly": "20240310-20240316",
        "monthly": "2024年03月不完整",
    }
    update = make_daily_row(
        "2024-03-21", spending=5, updated_at=parse_utc_timestamp("2024-03-22 06:00")
    )
    archive = [make_saved_period_row(*period) for period in labels.items()]
    data = write_part_files(
        root / "data", archive=archive, daily_updates=[update], **extracts
    )

    def run(job) -> tuple:
        output_dir = str(root / job.__name__)
        return job(spark, data, Settings(output_dir=output_dir)), output_dir

    return side_by_side(run)


@pytest.mark.parametrize("job_name", PASSTHROUGH_TABLES)
def test_no_name_crashes_a_publication_or_loses_its_values(
    spark, crowded_runs, job_name
):
    result, output_dir = crowded_runs[job_name].result()
    for kind, table in PASSTHROUGH_TABLES[job_name]:
        row = get_single_row(PublishedTables(spark, output_dir, kind).read(table))
        kept = {
            name.removesuffix(COLLISION_SUFFIX): text
            for name, text in row.items()
            if str(text)[0] == "<"
        }
        assert kept == {name: f"<{name}>" for name in find_names_in_source()}
        assert row["period_label"] in values(result, "period_label")
    if "extra_rows" in result.columns:
        assert values(result, "period_kind", "extra_rows") == [
            ("daily", 2),
            ("monthly", 1),
            ("weekly", 2),
        ]


def test_column_may_change_its_type_between_runs_and_periods(spark, tmp_path):
    settings = Settings(output_dir=f"{tmp_path}/out")
    for number, (account_id, day, clicks) in enumerate(
        [(1, 22, 3), (2, 22, "n/a"), (1, 23, 4.5)]
    ):
        rows = make_arrow_table(
            "daily_extract", [make_daily_row("2024-03-21", account_id=account_id)]
        )
        files = {"a": with_columns(rows, {"clicks": [clicks]})}
        data = write_part_files(tmp_path / str(number), daily_extract=files)
        publications.daily_publication(
            spark, data, replace(settings, run_date=date(2024, 3, day))
        )

    detail = PublishedTables(spark, settings.output_dir, DAILY).read("daily_detail")
    expected = [(1, "20240321", "3"), (1, "20240322", "4.5"), (2, "20240321", "n/a")]
    assert values(detail, "account_id", "period_label", "clicks") == expected


def test_nested_columns_are_exported_as_json(spark, tmp_path):
    rows = with_columns(
        make_arrow_table("daily_extract", [make_daily_row("2024-03-21")]),
        {"tags": [["a", "b"]]},
    )
    data = write_part_files(tmp_path, daily_extract={"a": rows})
    publications.write_publication_tables(
        spark, data, Settings(output_dir=f"{tmp_path}/out")
    )
    exported = spark.read.options(**CSV_DIALECT).csv(
        f"{tmp_path}/out/exports/*/daily_detail"
    )
    assert values(exported, "tags") == ['["a","b"]']


def test_corrected_cell_keeps_what_its_rows_agree_on(spark, tmp_path):
    rows = make_arrow_table(
        "daily_extract",
        [make_daily_row("2024-03-20", price=1)] * 3
        + [make_daily_row("2024-03-21", price=1)],
    )
    further = {
        "clicks": [3, 4, 4, 9],
        "owner": ["Kim", None, "Kim", None],
        "bids": pa.array([[("a", 1)]] * 4, pa.map_(pa.string(), pa.int64())),
        "extras": [
            '{"ad":"x","views":"1"}',
            '{"ad":"x","views":"2"}',
            '{"note":"n"}',
            "no JSON",
        ],
    }
    data = write_part_files(tmp_path, daily_extract={"a": with_columns(rows, further)})
    inputs = Inputs(spark, data, Settings())
    extract = inputs.extract(keep_extras=True)
    updates = inputs.table("daily_updates")
    merged, single = (
        facts.apply_updates_to_extract(extract, updates, inputs.calendar())
        .orderBy("row_no")
        .collect()
    )
    assert (merged.row_no, merged.price, merged.clicks, merged.owner) == (
        1,
        3,
        None,
        "Kim",
    )
    assert (merged.bids, json.loads(merged.extras)) == (
        {"a": 1},
        {"ad": "x", "note": "n"},
    )
    assert (single.row_no, single.clicks, single.owner, single.extras) == (
        4,
        9,
        None,
        "no JSON",
    )
