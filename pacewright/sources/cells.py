"""Parse uploaded files into cells, and then into typed rows or individual values.

Python validates each file and splits it into chunks of CSV text. The chunks are distributed across the
cluster and parsed with built-in Spark functions, so a large CSV file is parsed in parallel.

Column names are made unique within a file. The second `note` becomes `note.1`, the third `note.2`, and a
fifth column without a header becomes `Unnamed: 4`. So if a file has two `price` columns, the first is
read as revenue and the second is preserved like any other unknown column.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pacewright.functions.numbers import MONEY, parse_as
from pacewright.kernels import unpack
from pacewright.session import get_cpu_task_count
from pacewright.sources.schemas import EXTRAS

FILE_KEY = ["account_id", "file_id", "file_name"]
_NUMBER_TYPES = ("bigint", MONEY, "double")


class ColumnSpec(NamedTuple):
    """The source header and target data type of a column."""

    header: str
    data_type: str


def is_workbook() -> Column:
    return F.col("file_name").endswith(".xlsx")


def split_into_chunks(
    files_df: DataFrame, column_types: Column, sheet_names: Column
) -> DataFrame:
    """Split each file into `unpack.CHUNK_SCHEMA` rows that also carry its other columns and a `types` column.

    A single shuffle distributes both the chunks of CSV files, which are cheap to split, and whole
    workbooks, which are not splittable and are slow to read.

    Args:
        files_df: The files, with the `FILE_KEY` columns and `content`.
        column_types: A map from each of a file's expected headers to its data type.
        sheet_names: The sheets to read from a workbook, or null for the first sheet.
    """
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in from_arrow_schema(unpack.CHUNK_SCHEMA)
    }
    input_df = files_df.withColumns(
        {
            "is_workbook": is_workbook(),
            "types": column_types,
            "sheet_names": sheet_names,
            **null_columns,
        }
    )
    return (
        input_df.mapInArrow(partial(unpack.cut_files, workbooks=False), input_df.schema)
        .repartition(
            get_cpu_task_count(files_df.sparkSession),
            "file_id",
            F.get("row_numbers", 0),
        )
        .mapInArrow(partial(unpack.cut_files, workbooks=True), input_df.schema)
    )


def parse_typed_rows(
    chunks_df: DataFrame, column_specs: Mapping[str, ColumnSpec]
) -> DataFrame:
    """Parse chunks into typed rows, plus at least one sentinel row per file with a null `row_no`.

    A column is null if it is missing from a file or not expected in it. Values under unexpected
    headers are collected in `EXTRAS`.
    """
    expected_headers = F.map_keys("types")
    unknown_headers = F.array_except("header", expected_headers)

    def get_index(header: Column) -> Column:
        return (F.array_position("header", header) - 1).cast("int")

    def get_cell(index: Column) -> Column:
        text = F.get("cells", index)
        return F.when(text != "", text)

    headers = F.lit([spec.header for spec in column_specs.values()])
    index_columns = {
        "known": F.transform(
            headers,
            lambda name: F.when(
                F.array_contains(expected_headers, name), get_index(name)
            ),
        ),
        "unknown": F.map_from_arrays(
            unknown_headers, F.transform(unknown_headers, get_index)
        ),
    }
    extra_values = F.map_filter(
        F.transform_values("unknown", lambda _, index: get_cell(index)),
        lambda _, text: text.isNotNull(),
    )
    typed_columns = [
        parse_as(get_cell(F.col("known")[index]), spec.data_type).alias(name)
        for index, (name, spec) in enumerate(column_specs.items())
    ]
    extras = F.when(
        F.size("unknown") > 0, F.nullif(F.to_json(extra_values), F.lit("{}"))
    ).alias(EXTRAS)
    metadata = [*FILE_KEY, "problem", "sheet_name"]
    return _explode_records(
        chunks_df.withColumns(index_columns), *metadata, *index_columns
    ).select(*metadata, "row_no", *typed_columns, extras)


def filled_values(chunks_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with its `row_no`, `column_name` and raw `text`.

    `is_lost` flags values that `parse_typed_rows` coerces to null: error cells and unparseable numbers.
    """
    column_types = F.transform("header", lambda name: F.col("types")[name])
    records_df = _explode_records(
        chunks_df.withColumn("data_type", column_types),
        *FILE_KEY,
        "header",
        "data_type",
    )
    text, is_lost = F.col("cells"), F.lit(False)
    for data_type in _NUMBER_TYPES:
        is_lost |= (
            F.col("data_type").eqNullSafe(data_type)
            & parse_as(text, data_type).isNull()
        )
    parsed_df = (
        records_df.select(
            *FILE_KEY, "row_no", F.inline(F.arrays_zip("header", "data_type", "cells"))
        )
        .where(text != "")
        .select(
            *FILE_KEY, "row_no", "header", text.alias("text"), is_lost.alias("is_lost")
        )
    )
    rejected_df = chunks_df.select(
        *FILE_KEY, F.inline("refused"), F.lit(True).alias("is_lost")
    )
    return parsed_df.unionByName(rejected_df).withColumnRenamed("header", "column_name")


def _explode_records(chunks_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode chunks into records with `row_no` and `cells`. An empty chunk yields one row where both are null."""
    quoted_records = F.regexp_extract_all(
        "records", F.lit(rf"(?=[^\r\n]){unpack.FIELD}(?:,{unpack.FIELD})*+"), 0
    )
    plain_records = F.array_remove(
        F.split(F.replace("records", F.lit("\r"), F.lit("\n")), "\n"), ""
    )
    records = F.when(F.col("records").contains('"'), quoted_records).otherwise(
        plain_records
    )
    return (
        chunks_df.select(
            *passthrough_columns,
            F.col("row_numbers").alias("row_no"),
            records.alias("record"),
        ).select(*passthrough_columns, F.inline_outer(F.arrays_zip("row_no", "record")))
        # Wrap the split in a generator so it is evaluated once, however many columns reference the cells.
        .withColumn("cells", F.explode(F.array(_split(F.col("record")))))
    )


def _split(record: Column) -> Column:
    """Split a CSV record into an array of unquoted field values."""

    def unquote_field(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, f'(?s)^"({unpack.QUOTED_TEXT})"(.*)', n)
            for n in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({unpack.FIELD}),")
    )
    return F.when(record.contains('"'), F.transform(fields, unquote_field)).otherwise(
        F.split(record, ",")
    )
