"""Repartitioning for high-cardinality aggregations, which have about as many groups as input rows."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from pacewright.functions import ColumnOrName
from pacewright.functions.numbers import total
from pacewright.session import get_cpu_task_count
from pacewright.sources.layouts import list_files, literal

# 4 MiB of a Parquet extract holds a few hundred thousand rows.
FILE_BYTES_PER_TASK = 4 << 20


def spread(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition `rows` by `keys`, scaling the partition count with input size to keep partitions small.

    By default Spark runs a partial aggregation in the scan task, which for compressed files builds a
    hash table with millions of groups. An aggregation whose grouping includes `keys` runs after this
    shuffle instead and needs no further shuffle. DataFrames with no input files use the session's task count.
    """
    spark = rows.sparkSession
    files = [literal(unquote(uri)) for uri in rows.inputFiles()]
    if not files:
        return rows.repartition(get_cpu_task_count(spark), *keys)
    (total_bytes,) = list_files(spark, *files).agg(total("length")).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // FILE_BYTES_PER_TASK + 1
    )
    return rows.repartition(n_partitions, *keys)
