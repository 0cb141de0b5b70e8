"""Spark session setup and execution helpers."""

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which supplies it.

    Jobs run on any session. They rely on adaptive query execution (AQE), which is on by default, to
    broadcast join sides that turn out to be small at runtime and to split skewed partitions.
    """
    builder = SparkSession.builder.appName("pacewright")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # One publication generates more classes than the default limit of 100, and its tables reuse them.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # AQE regenerates the full plan description after every stage.
        "spark.sql.ui.explainMode": "simple",
        # Recording the Python call site of every expression slows down building a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map=defaults | (options or {})).getOrCreate()


def get_cpu_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage, where size-based partitioning would give too few tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shared_dir(spark: SparkSession) -> str:
    """A folder that all executors can reach: `spark.checkpoint.dir`, else one in the warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    ).rstrip("/")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).filter(F.lit(False)).select(*null_columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run an action on each item concurrently, so that small jobs do not leave the cluster idle.

    Blocks until all actions have finished, and raises if any of them failed.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
