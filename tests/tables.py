"""Helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pacewright.sources.schemas import TABLES, stored_name

PAID, ORGANIC = "广告", "自然"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SEQUENCE_COLUMNS = ("row_no", "file_id", "update_id", "receipt_id")


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table, defaulting to account 1, sequential IDs and null for other missing columns."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    records = [
        {"account_id": 1, **dict.fromkeys(_SEQUENCE_COLUMNS, row_no), **row}
        | {
            column: Decimal(str(row[column]))
            for column in decimal_columns
            if row.get(column) is not None
        }
        for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema).rename_columns(
        list(map(stored_name, schema.names))
    )


def write_data(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            data_dir / f"{stored_name(name)}.parquet",
        )
    return str(data_dir)


def write_part_files(data_dir: Path, **tables: dict[str, pa.Table] | list[dict]) -> str:
    """Like `write_data`, but write a `{file name: Arrow table}` mapping as a directory of part files."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        table_data = tables.get(name, [])
        for file_name, table in (
            table_data
            if isinstance(table_data, dict)
            else {"all": make_arrow_table(name, table_data)}
        ).items():
            path = data_dir / f"{stored_name(name)}.parquet" / f"{file_name}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, path)
    return str(data_dir)


def with_columns(table: pa.Table, columns: dict[str, list | pa.Array]) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def make_daily_row(
    dates: str | None, channel_type: str | None = PAID, **columns
) -> dict:
    return {
        "category": "daily",
        "dates": dates,
        "channel_type": channel_type,
        **columns,
    }


def make_plan_row(channel_name: str | None, sheet_name: str = "3月", **columns) -> dict:
    return {
        "plan_year": 2024,
        "sheet_name": sheet_name,
        "channel_name": channel_name,
        **columns,
    }


def make_saved_period_row(kind: str, label: str | None, account_id: int = 1) -> dict:
    return {"account_id": account_id, "period_kind": kind, "period_label": label}


def history(
    series: str, amounts: Sequence, end_date: str, account_id: int = 1
) -> list[dict]:
    """Build extract rows for a daily time series ending on `end_date`."""
    category, column, channel_type = {
        "spend": ("spending", "spending", None),
        "ad_price": ("price", "price", PAID),
        "or_price": ("price", "price", ORGANIC),
    }[series]
    start_date = date.fromisoformat(end_date) - timedelta(len(amounts) - 1)
    base_row = {
        "account_id": account_id,
        "category": category,
        "channel_type": channel_type,
    }
    return [
        base_row
        | {"dates": str(start_date + timedelta(offset)), column: f"{amount:.2f}"}
        for offset, amount in enumerate(amounts)
    ]


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_single_row(df: DataFrame) -> dict:
    (row,) = df.collect()
    return row.asDict()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in map(stored_name, TABLES):
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
