"""Input files with different schemas are merged into one table without data loss."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    StringType,
)

from pacewright.kernels import footers
from pacewright.operators import columns
from pacewright.plans import extracts
from pacewright.sources.schemas import TABLES
from pacewright.sources.tables import read_table
from tests.tables import (
    make_arrow_table,
    make_daily_row,
    get_single_row,
    values,
    with_columns,
    write_part_files,
)

ROWS = [
    make_daily_row("2024-03-21", price=1),
    {"category": "weekly"},
    {"category": "now_month"},
]


def make_export_table(
    account_id: int, table_name: str = "daily_extract", **extra_columns
) -> pa.Table:
    """Build an Arrow table of `ROWS` for one account, with a constant value in each extra column."""
    table = make_arrow_table(
        table_name, [row | {"account_id": account_id} for row in ROWS]
    )
    return with_columns(
        table,
        {name: pa.repeat(value, len(table)) for name, value in extra_columns.items()},
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (extracts.daily_detail, "daily_extract"),
        (extracts.weekly_cohorts, "daily_extract"),
        (extracts.same_period_totals, "monthly_extract"),
    ],
)
def test_output_includes_columns_from_all_files(spark, tmp_path, job, table):
    files = {
        "a": make_export_table(1, table),
        "b": make_export_table(2, table, remark="late"),
        "c": make_export_table(3, table, clicks=7),
    }
    result = job(spark, write_part_files(tmp_path, **{table: files}))
    expected = [(1, None, None), (2, "late", None), (3, None, 7)]
    assert values(result, "account_id", "remark", "clicks") == expected


@pytest.mark.parametrize("arrow_reaches_the_files", [True, False])
def test_merges_schemas_with_different_types_and_column_case(
    spark, tmp_path, monkeypatch, arrow_reaches_the_files
):
    if not arrow_reaches_the_files:
        monkeypatch.setattr(footers, "layout_keys", lambda paths: paths)
    files = {
        "a [1]": make_export_table(
            1, clicks=pa.scalar(3, pa.int32()), ad_id=2**60 + 1, tags=["x"]
        ),
        "b 广": make_export_table(2, Clicks=4.5, ad_id=0.5, tags="none"),
        "c": make_export_table(3, ad_id="n/a"),
        "d": make_export_table(4, ad_id="x7"),
    }
    result = extracts.daily_detail(
        spark, write_part_files(tmp_path, daily_extract=files)
    )
    assert result.dtypes[-3:] == [
        ("clicks", "double"),
        ("ad_id", "string"),
        ("tags", "string"),
    ]
    assert values(result, "account_id", "clicks", "ad_id", "tags") == [
        (1, 3.0, str(2**60 + 1), '["x"]'),
        (2, 4.5, "0.5", "none"),
        (3, None, "n/a", None),
        (4, None, "x7", None),
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(category,daily)") == 3 and "Exchange" not in plan


@pytest.mark.parametrize("keys_of", [footers.layout_keys, footers.header_keys])
def test_key_falls_back_to_path_when_arrow_cannot_access_file(keys_of):
    paths = pa.array(["elsewhere://host/a", "elsewhere://host/b"])
    assert keys_of(paths) == paths


def test_schema_merge_preserves_nested_types(spark, tmp_path):
    def make_map_scalar(key, value) -> pa.Scalar:
        return pa.scalar(
            [(key, value)], pa.map_(pa.scalar(key).type, pa.scalar(value).type)
        )

    files = {
        "a": make_export_table(
            1,
            ad={"id": 7, "size": {"w": 3}},
            tags=[{"x": 1}, None],
            bids=make_map_scalar(1, [2]),
        ),
        "b": make_export_table(
            2,
            ad={"size": {"h": 4}, "ID": "n/a"},
            tags=[{"y": "z"}],
            bids=make_map_scalar("k", ["v"]),
        ),
        "c": make_export_table(3),
    }
    result = extracts.daily_detail(
        spark, write_part_files(tmp_path, daily_extract=files)
    )
    rows = result.orderBy("account_id").select("ad", "tags", "bids").collect()
    assert [tuple(row.asDict(recursive=True).values()) for row in rows] == [
        (
            {"id": "7", "size": {"w": 3, "h": None}},
            [{"x": 1, "y": None}, None],
            {"1": ["2"]},
        ),
        (
            {"id": "n/a", "size": {"w": None, "h": 4}},
            [{"x": None, "y": "z"}],
            {"k": ["v"]},
        ),
        (None, None, None),
    ]


@pytest.mark.parametrize("second_note", ["b", 2])
def test_declared_schema_handles_missing_narrower_and_partition_columns(
    spark, tmp_path, second_note
):
    def make_part_table(note, **declared_columns) -> pa.Table:
        return pa.table(
            {"note": [note], "Category": ["daily"], "row_no": [1], **declared_columns}
        )

    files = {
        "account_id=1/part": make_part_table("a", num_dev=pa.array([5], pa.int16())),
        "account_id=2/part": make_part_table(second_note, price=[Decimal("1.5")]),
    }
    df = read_table(
        spark,
        write_part_files(tmp_path, daily_extract=files),
        "daily_extract",
        keep_extras=True,
    )
    assert df.dtypes == [*TABLES["daily_extract"].items(), ("note", "string")]
    assert values(
        df, "account_id", "category", "num_dev", "price", "region", "note"
    ) == [
        (1, "daily", 5, None, None, "a"),
        (2, "daily", None, 1.5, None, str(second_note)),
    ]


@pytest.mark.parametrize(
    ("types", "expected"),
    [
        ([DateType(), NullType()], DateType()),
        ([NullType()], StringType()),
        ([ByteType(), LongType(), IntegerType()], LongType()),
        ([IntegerType(), FloatType()], DoubleType()),
        ([LongType(), DoubleType()], StringType()),
        ([LongType(), DecimalType(5, 3)], DecimalType(22, 3)),
        ([DecimalType(38, 0), DecimalType(2, 1)], StringType()),
        ([BooleanType(), IntegerType()], StringType()),
    ],
)
def test_common_type_is_lossless(types, expected):
    assert (
        columns.find_common_type(types)
        == columns.find_common_type(types[::-1])
        == expected
    )


def test_extra_columns_are_renamed_on_name_collision(spark, tmp_path):
    colliding_columns = {
        "ACT_WEEKS": "a",
        "act_weeks_export": "b",
        "month_category": "c",
        "period_kind": "d",
    }
    data_dir = write_part_files(
        tmp_path,
        daily_extract={"a": make_export_table(1, **colliding_columns)},
        weekly_extract={
            "a": make_export_table(1, "weekly_extract", **colliding_columns)
        },
        monthly_extract={
            "a": make_export_table(
                1, "monthly_extract", month_category=date(2024, 3, 1)
            )
        },
    )
    cohort = get_single_row(extracts.weekly_cohorts(spark, data_dir))
    assert list(cohort.items())[-4:-2] == [
        ("ACT_WEEKS_export_export", "a"),
        ("act_weeks_export", "b"),
    ]
    totals_df = extracts.same_period_totals(spark, data_dir)
    assert values(
        totals_df,
        "period_kind",
        "month_category",
        "month_category_export",
        "period_kind_export",
    ) == [
        ("monthly", None, "2024-03-01", None),
        ("weekly", None, "c", "d"),
    ]


def test_column_profile_reports_output_table_for_extra_columns(spark, tmp_path):
    files = {
        "a": make_export_table(1),
        "b": make_export_table(2, **{"a.b": "x"}),
        "c": make_export_table(3, **{"a.b": 1}),
    }
    profile_df = extracts.extract_column_profile(
        spark, write_part_files(tmp_path, daily_extract=files)
    )
    assert values(
        profile_df.filter("NOT is_declared OR column_name = 'price'"),
        *profile_df.columns[1:]
    ) == [
        ("daily", "a.b", False, "daily_detail", 2, 2),
        ("daily", "price", True, "daily_detail", 3, 3),
        ("now_month", "a.b", False, None, 2, 2),
        ("weekly", "a.b", False, "weekly_cohorts", 2, 2),
    ]
