"""Read uploads directly from a file system instead of from the `landing_files` table."""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.filesystem import Folder

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files in `<landing_dir>/<account id>/` into the `landing_files` schema.

    Anything else in the directory is ignored. Zero-byte files have empty content and a null `modified_at`.
    """
    root = Folder(spark, landing_dir).full_path
    binary_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    non_empty_files_df = binary_df.withColumn(
        "path", F.substr("path", F.lit(len(root) + 2))
    )
    # Spark's scan skips empty files, but its file listing (run on executors when large) includes them.
    root_length = len(re.sub(_SCHEME_AND_HOST, "", root))
    paths = [
        unquote(re.sub(_SCHEME_AND_HOST, "", uri))[root_length + 1 :]
        for uri in binary_df.inputFiles()
    ]
    listing_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    empty_files_df = listing_df.join(
        non_empty_files_df, "path", "left_anti"
    ).withColumn("content", F.lit(b""))

    path_segments = F.split("path", "/")
    account_id = F.get(path_segments, 0).try_cast("bigint")
    files_df = non_empty_files_df.unionByName(empty_files_df, allowMissingColumns=True)
    return files_df.filter(
        (F.size(path_segments) == 2) & account_id.isNotNull()
    ).select(
        F.xxhash64("path").alias("file_id"),
        account_id.alias("account_id"),
        F.get(path_segments, 1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
