"""Read Parquet files with differing schemas, such as exports from many accounts, as one table.

By default Spark infers the schema from a single file. `mergeSchema` combines the footers, but fails
when two files have conflicting types. In that case files are grouped by schema, each group is
scanned with its own types, and the scans are unioned. Either way footers are read on executors, no
data rows are shuffled, and predicate pushdown and column pruning still apply.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.kernels import footers
from pacewright.operators.columns import column, get_extra_columns, union_by_name
from pacewright.sources.schemas import Columns


def read_with_merged_schema(
    spark: SparkSession, base_path: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory, or selected partitions of it, merging the schemas of all files.

    Columns missing from a file are filled with nulls, and conflicting types are widened losslessly.
    Partition directories such as `account_id=7` become columns as usual.
    """
    paths = [f"{base_path}/{partition}" for partition in partitions] or [base_path]

    def scan(files: Sequence[str]) -> DataFrame:
        return spark.read.option("basePath", base_path).parquet(*map(literal, files))

    try:
        reader = spark.read.option("basePath", base_path) if partitions else spark.read
        return reader.option("mergeSchema", True).parquet(*paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise

    by_schema = group_files_by_schema(
        spark, paths, footers.layout_keys, lambda file: scan([file]).schema.json()
    )
    return union_by_name(*map(scan, by_schema.values()))


def group_files_by_schema(
    spark: SparkSession,
    paths: Sequence[str],
    keys_of: Callable,
    infer_schema: Callable[[str], Hashable],
) -> dict[Hashable, list[str]]:
    """Group the data files under `paths` by schema, ordering the groups by their first file name.

    `keys_of` runs on executors over an Arrow array of paths. `infer_schema` is called on one file per key.
    """
    files_by_key = list_files(spark, *paths).groupBy(
        F.arrow_udf(keys_of, "string")("path")
    )
    groups = defaultdict(list)
    for files in sorted(
        sorted(files) for _, files in files_by_key.agg(F.collect_list("path")).collect()
    ):
        groups[infer_schema(files[0])] += files
    return groups


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the `path`, `modificationTime` and `length` of data files under `paths` without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.drop("content")


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Match the column order, casing and types of `schema`. Missing columns are null; extra ones go last."""
    if df.dtypes[: len(schema)] == list(schema.items()):
        return df
    existing_columns = {name.lower() for name in df.columns}
    typed_columns = [
        (column(name) if name in existing_columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in schema.items()
    ]
    return df.select(*typed_columns, *map(column, get_extra_columns(df, schema)))


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
