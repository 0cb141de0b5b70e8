"""Tests for applying updates to a full extract."""

import pyarrow as pa

from pacewright.config import DEFAULTS
from pacewright.operators import facts
from pacewright.operators.extract import get_dated_daily_rows
from pacewright.plans.inputs import Inputs
from pacewright.sources.schemas import MEASURES
from tests.tables import (
    make_arrow_table,
    assert_same_table,
    make_daily_row,
    parse_utc_timestamp,
    values,
    write_data,
    write_part_files,
)

UPDATE = make_daily_row(
    "2024-03-20",
    campaign="0",
    spending=9,
    updated_at=parse_utc_timestamp("2024-03-21 10:00"),
)


def build_corrected_extract(inputs: Inputs):
    extract_df = inputs.extract(keep_extras=True)
    updates_df = inputs.table("daily_updates")
    return facts.apply_updates_to_extract(extract_df, updates_df, inputs.calendar())


def test_detail_rows_are_shuffled_once(spark, tmp_path, work_done):
    extract_rows = [
        make_daily_row("2024-03-20", campaign=str(n), spending=1) for n in range(5_000)
    ]
    data_dir = write_data(tmp_path, daily_extract=extract_rows, daily_updates=[UPDATE])
    corrected_df = build_corrected_extract(Inputs(spark, data_dir, DEFAULTS))
    assert work_done(corrected_df.collect).rows_shuffled < 5_100
    assert values(corrected_df, "spending") == [1] * 4_999 + [9]


def test_keeps_latest_version_of_each_cell(spark, messy_dir):
    inputs = Inputs(spark, messy_dir, DEFAULTS)
    columns = [*facts.CELL_KEY, *MEASURES]
    updates_df = facts.updates_to_versions(inputs.table("daily_updates"))
    cells_df = facts.get_active_cells(
        facts.newest(
            facts.extract_to_versions(inputs.extract()).unionByName(updates_df)
        )
    )
    expected_df = cells_df.join(inputs.calendar(), "account_id").select(columns)
    assert_same_table(
        get_dated_daily_rows(build_corrected_extract(inputs)).select(columns).toArrow(),
        expected_df.toArrow(),
    )


def test_extra_columns_do_not_collide_with_internal_update_columns(spark, tmp_path):
    extra_columns = ["new_spending", "in_extract", "is_deleted", "unknown_0", "winner"]
    extract = make_arrow_table(
        "daily_extract", [make_daily_row("2024-03-20", campaign="0", spending=1)]
    )
    for name in extra_columns:
        extract = extract.append_column(name, pa.array([name]))
    data_dir = write_part_files(
        tmp_path, daily_extract={"a": extract}, daily_updates=[UPDATE]
    )
    assert values(
        build_corrected_extract(Inputs(spark, data_dir, DEFAULTS)),
        "spending",
        *extra_columns,
    ) == [(9, *extra_columns)]
