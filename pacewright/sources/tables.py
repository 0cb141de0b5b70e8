"""Readers for the input tables, each a `<name>.parquet` file or directory in the data directory.

Extracts fall back to `<name>.csv` when there is no Parquet version; see `sources.csv_extracts`.
"""

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import PERIOD_KINDS
from pacewright.filesystem import Folder
from pacewright.sources import layouts
from pacewright.sources.csv_extracts import read_csv_extract
from pacewright.sources.schemas import TABLES, to_ddl, stored_name

_KIND_BY_TABLE = {kind.table: kind for kind in PERIOD_KINDS}


def read_table(
    spark: SparkSession, data_dir: str, name: str, keep_extras: bool = False
) -> DataFrame:
    """Read a table's declared columns. With `keep_extras`, include undeclared columns from any of its files."""
    schema = {
        stored_name(column): data_type for column, data_type in TABLES[name].items()
    }
    path = table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        df = read_csv_extract(spark, path, _KIND_BY_TABLE[name])
        return df if keep_extras else df.select(*schema)
    if keep_extras:
        df = layouts.conform_to_schema(
            layouts.read_with_merged_schema(spark, path), schema
        )
    else:
        df = spark.read.schema(to_ddl(schema)).parquet(path)
    renames = {
        stored: column
        for stored, column in zip(schema, TABLES[name])
        if stored != column
    }
    return df.withColumnsRenamed(renames) if renames else df


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if name in _KIND_BY_TABLE:
        folder = Folder(spark, data_dir)
        if folder.exists(f"{name}.csv") and not folder.exists(f"{name}.parquet"):
            return f"{data_dir}/{name}.csv"
    return f"{data_dir}/{stored_name(name)}.parquet"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    if table_path(spark, data_dir, name).endswith(".csv"):
        raise ValueError(
            f"{name} is in CSV files, and only Parquet tables can be streamed"
        )
    # Get the schema from the batch reader so a missing table raises instead of yielding an empty stream.
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # By default Spark skips files more than a week older than the newest one seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory; the braces make it a glob, which can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
