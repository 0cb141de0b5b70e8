"""Read CSV extracts of any size in place with Spark's built-in CSV reader.

The reader maps columns by position, so all files in a scan must share a header. Headers are read on
executors, files are grouped by header, and the groups are unioned by column name. No rows are shuffled.
"""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.config import DAILY, PeriodKind
from pacewright.filesystem import Folder
from pacewright.functions.numbers import parse_as
from pacewright.kernels import footers, unpack
from pacewright.operators.columns import column, get_extra_columns, union_by_name
from pacewright.sources import layouts
from pacewright.sources.schemas import CSV_DIALECT, TABLES

_REQUIRED_COLUMNS = {"account_id", "category", "dates"}
# Quoted column names may contain line breaks. A header must end within this many lines.
_HEADER_LINES = 1000


def read_csv_extract(
    spark: SparkSession, path: str, kind: PeriodKind = DAILY
) -> DataFrame:
    """Read an extract from a CSV file or directory, merging the columns of all files.

    Columns are named and typed as in uploads: missing columns, empty fields and unparseable numbers become
    null, and unknown columns are kept as strings, including those with duplicate or blank headers. A file
    without `account_id` must be in a partition directory such as `account_id=7`. A file without `row_no`
    gets increasing row numbers from an arbitrary offset. An empty file yields no rows; a record with more
    fields than its header fails the job.
    """
    files_by_header = layouts.group_files_by_schema(
        spark, [path], footers.header_keys, lambda file: _read_header(spark, file)
    )
    dfs = [
        _scan(spark, path, files, header)
        for header, files in files_by_header.items()
        if header
    ]
    column_types = TABLES[kind.table]
    combined_df = union_by_name(*dfs) if dfs else spark.range(0).drop("id")
    raw_df = layouts.conform_to_schema(
        combined_df, dict.fromkeys(column_types, "string")
    )
    typed_columns = {
        name: parse_as(name, data_type) for name, data_type in column_types.items()
    }
    if any("row_no" not in map(str.lower, df.columns) for df in dfs):
        typed_columns["row_no"] = F.coalesce(
            typed_columns["row_no"], F.monotonically_increasing_id() + 1
        )
    return raw_df.withColumns(typed_columns)


def _read_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Read a file's column names and make them unique. Duplicates are detected case-insensitively."""
    lines = (
        spark.read.text(layouts.literal(file))
        .filter(F.col("value") != "")
        .head(_HEADER_LINES)
    )
    raw_names = next(csv.reader(f"{line}\n" for (line,) in lines), [])
    canonical_names = {}
    return tuple(
        unpack.column_names(
            [canonical_names.setdefault(name.lower(), name) for name in raw_names]
        )["header"]
    )


def _scan(
    spark: SparkSession, base_path: str, files: list[str], header: tuple[str, ...]
) -> DataFrame:
    """Read files that share a header as strings, adding any partition columns not already in the header."""
    positional_names = [f"_c{index}" for index in range(len(header))]
    reader = spark.read.options(**CSV_DIALECT, maxColumns=len(header))
    if files != [Folder(spark, base_path).full_path]:
        reader = reader.option("basePath", base_path)
    df = reader.csv(
        list(map(layouts.literal, files)),
        ", ".join(f"{name} string" for name in positional_names),
    )
    partition_columns = get_extra_columns(df, [*positional_names, *header])
    if missing := _REQUIRED_COLUMNS - {
        name.lower() for name in [*header, *partition_columns]
    }:
        raise ValueError(f"{files[0]} lacks the columns {sorted(missing)}")
    return df.select(*positional_names, *map(column, partition_columns)).toDF(
        *header, *partition_columns
    )
