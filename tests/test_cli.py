"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pacewright.catalog import JOBS
from pacewright.cli import main
from tests.tables import make_daily_row, write_data


@pytest.fixture
def data(spark, tmp_path) -> str:
    return write_data(
        tmp_path, daily_extract=[make_daily_row("2024-03-20", "paid", spending=12.5)]
    )


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in JOBS)
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert all(f"| `{name}` |" in readme for name in JOBS)


def test_rejects_job_without_input_directory(capsys):
    with pytest.raises(SystemExit):
        main(["daily_publication"])
    assert "nothing to read" in capsys.readouterr().err


def test_prints_result_using_custom_labels(data, capsys):
    main(["month_to_date_kpis", "--data-dir", data, "--paid-type", "paid"])
    assert "|12.50 " in capsys.readouterr().out


def test_writes_parquet_without_overwriting_existing_directory(data, tmp_path):
    args = [
        "publication_calendar",
        "--data-dir",
        data,
        "--run-date",
        "2024-04-01",
        "--to-parquet",
    ]
    main([*args, f"{tmp_path}/result"])
    assert pq.read_table(tmp_path / "result")["period_start"].to_pylist() == [
        date(2024, 3, 31)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        main([*args, data])
