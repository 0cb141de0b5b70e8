"""Tests for reading CSV extracts with varying headers. The malformed files are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pacewright.config import DEFAULTS
from pacewright.kernels import footers
from pacewright.plans import extracts, performance
from pacewright.plans.inputs import Inputs
from pacewright.sources.schemas import CSV_DIALECT, TABLES
from pacewright.sources.tables import read_table, stream_table
from tests.tables import assert_same_table, make_daily_row, values, write_data

KEY_HEADER = "account_id,row_no,category,dates"


def write_csv_extract(data_dir: Path, files: dict[str, str]) -> str:
    """Write the files as a daily CSV extract and return the data directory path."""
    for name, text in files.items():
        path = data_dir / "daily_extract.csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(data_dir)


@pytest.mark.parametrize("arrow_reaches_the_files", [True, False])
def test_unions_files_with_different_headers(
    spark, tmp_path, monkeypatch, arrow_reaches_the_files
):
    if not arrow_reaches_the_files:
        monkeypatch.setattr(footers, "header_keys", lambda paths: paths)
    files = {
        "a [1].csv": f"{KEY_HEADER},price\n1,1,daily,2024-03-21,1.5\n1,2,weekly,,9",
        "b.csv.gz": f"{KEY_HEADER},price\n2,1,daily,2024-03-21,n/a\n",
        "c 广.csv": f'\ufeff"a.b",Price,{KEY_HEADER}\r\n"x,""y""",3,3,1,daily,2024-03-21\r\n',
        "d.csv": f'{KEY_HEADER},"two\nlines",a.b\n\n4,1,daily,2024-03-21,"p\nq"\n',
        "header only.csv": KEY_HEADER,
        "blank.csv": "\n",
        "empty.csv": "",
    }
    result = extracts.daily_detail(spark, write_csv_extract(tmp_path, files))
    assert result.columns[-2:] == ["a.b", "two\nlines"]
    assert values(result, "account_id", "price", "`a.b`", "two\nlines") == [
        (1, 1.5, None, None),
        (2, None, None, None),
        (3, 3, 'x,"y"', None),
        (4, None, None, "p\nq"),
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan csv") == 4
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_preserves_columns_with_duplicate_or_blank_headers(spark, tmp_path):
    data_dir = write_csv_extract(
        tmp_path,
        {
            "a.csv": f"{KEY_HEADER},price,,price,note,NOTE\n1,1,daily,2024-03-21,1,a,2,b,c\n"
        },
    )
    (row,) = read_table(spark, data_dir, "daily_extract", keep_extras=True).collect()
    extras = dict(list(row.asDict().items())[len(TABLES["daily_extract"]) :])
    assert (row.price, extras) == (
        1,
        {"Unnamed: 5": "a", "price.1": "2", "note": "b", "note.1": "c"},
    )


def test_raw_exports_use_partition_account_id_and_preserve_row_order(spark, tmp_path):
    files = {
        "account_id=7/data_daily.csv": "category,dates,price\ndaily,,3\ndaily,,1\ndaily,,2\n",
        "account_id=8/data_daily.csv": f"price,{KEY_HEADER}\n4,8,50,daily,\n5,8,40,daily,\n",
    }
    df = read_table(spark, write_csv_extract(tmp_path, files), "daily_extract")
    assert df.dtypes == list(TABLES["daily_extract"].items())
    sorted_rows = [
        (row.account_id, row.price)
        for row in df.orderBy("account_id", "row_no").collect()
    ]
    assert sorted_rows == [(7, 3), (7, 1), (7, 2), (8, 5), (8, 4)]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"{KEY_HEADER}\n1,1,daily,,,lost\n", "FAILED_READ_FILE"),
        ("category,dates\ndaily,\n", "lacks the columns"),
    ],
)
def test_malformed_file_raises_despite_column_pruning(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_table(
            spark, write_csv_extract(tmp_path, {"a.csv": text}), "daily_extract"
        ).select("row_no").collect()


def test_empty_files_return_empty_extract(spark, tmp_path):
    df = read_table(
        spark,
        write_csv_extract(tmp_path, {"a.csv": ""}),
        "daily_extract",
        keep_extras=True,
    )
    assert (df.dtypes, df.count()) == (list(TABLES["daily_extract"].items()), 0)


def test_single_csv_is_batch_only_and_parquet_takes_precedence(spark, tmp_path):
    (tmp_path / "daily_extract.csv").write_text(f"{KEY_HEADER}\n5,1,daily,2024-03-21\n")
    data_dir = str(tmp_path)
    inputs = Inputs(spark, str(tmp_path), DEFAULTS)
    version = inputs.version("daily_extract")
    assert read_table(spark, data_dir, "daily_extract").first().account_id == 5
    with pytest.raises(ValueError, match="only Parquet"):
        stream_table(spark, data_dir, "daily_extract")
    write_data(tmp_path, daily_extract=[make_daily_row("2024-03-21")])
    assert read_table(spark, data_dir, "daily_extract").first().account_id == 1
    assert inputs.version("daily_extract") != version


def test_job_results_match_for_parquet_and_mixed_layout_csv(spark, messy_dir, tmp_path):
    extract_df = read_table(spark, messy_dir, "daily_extract").replace("", None)
    extract_df.write.parquet(f"{tmp_path}/parquet/daily_extract.parquet")
    for parity in (0, 1):
        df = extract_df.filter(F.pmod("row_no", F.lit(2)) == parity).select(
            sorted(extract_df.columns, reverse=parity)
        )
        df.write.options(**CSV_DIALECT).csv(
            f"{tmp_path}/csv/daily_extract.csv", mode="append"
        )
    for job in (extracts.daily_detail, performance.latest_day_snapshot):
        assert_same_table(
            *(job(spark, f"{tmp_path}/{fmt}").toArrow() for fmt in ("csv", "parquet"))
        )
