"""The published tables of one period kind, updated together atomically.

Each table is plain Parquet partitioned by period, with exactly one copy of each current row:

    daily/month_curve/period_start=2024-03-21/part-....parquet
    daily/_drafts/5f0c.../month_curve/...     a revision being staged
    daily/_ready/month_curve/...              a committed revision being swapped in
    daily/_history/9be1.../_replaced/...      partitions replaced by an earlier revision

A revision is committed by a single rename of its staging directory to `_ready`. If a job fails before
that, no table changes. If it fails afterwards, `PublishedTables.read` already returns the full new
revision, and the next writer completes the swap for consumers that read the directories directly.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.config import PeriodKind
from pacewright.filesystem import Folder
from pacewright.operators.columns import union_by_name
from pacewright.operators.joins import anti_join_keys
from pacewright.session import create_empty_df
from pacewright.sources.layouts import read_with_merged_schema

# These two signal that the other tables are complete, so they are swapped in last, in this order.
SAVES, OUTBOX = "saves", "outbox"

_PARTITION_COLUMN = "period_start"
_READY_MARKER = "_ready"

# Stages an upsert given a table name, the new rows and the keys they replace. Returns the staged schema.
StageWriter = Callable[[str, DataFrame, DataFrame], StructType]


class PublishedTables:
    """The tables in `<output_dir>/publications/<kind>`. They take one writer at a time."""

    def __init__(self, spark: SparkSession, output_dir: str, kind: PeriodKind):
        self._spark = spark
        self._folder = Folder(spark, f"{output_dir}/publications/{kind.name}")

    def read(
        self,
        name: str,
        period_starts: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame | None:
        """Read a table's current rows, optionally limited to the given periods.

        If `schema` is omitted, the schemas of the selected partitions are merged, and the result is None
        if they contain no data.
        """
        requested = (
            None if period_starts is None else _partition_dir_names(period_starts)
        )
        dfs, overridden = [], set()
        for table_dir in (f"{_READY_MARKER}/{name}", name):
            partitions = self._periods(table_dir) - overridden
            overridden |= partitions
            partitions = sorted(
                partitions if requested is None else partitions & requested
            )
            if table_dir != name:
                partitions = [
                    partition
                    for partition in partitions
                    if self._folder.children(f"{table_dir}/{partition}")
                ]
            if partitions:
                dfs.append(
                    self._scan(f"{self._folder.path}/{table_dir}", partitions, schema)
                )
        if dfs:
            return union_by_name(*dfs)
        return None if schema is None else create_empty_df(self._spark, schema)

    @contextmanager
    def revision(self, period_starts: Collection[str]) -> Iterator[StageWriter]:
        """Stage changes to the given periods across tables and threads, then commit them atomically."""
        self._swap_in()

        def stage_upsert(name: str, df: DataFrame, keys_df: DataFrame) -> StructType:
            existing_df = self.read(name, period_starts)
            if existing_df is not None:
                df = union_by_name(df, anti_join_keys(existing_df, keys_df))
            df.write.parquet(
                f"{self._folder.path}/{staging_dir}/{name}",
                partitionBy=_PARTITION_COLUMN,
            )
            # An empty directory acts as a tombstone for a partition that no longer has rows.
            for empty_partition in _partition_dir_names(period_starts) - self._periods(
                f"{staging_dir}/{name}"
            ):
                self._folder.make(f"{staging_dir}/{name}/{empty_partition}")
            return df.schema

        with self._folder.drafting(_READY_MARKER) as staging_dir:
            yield stage_upsert
        self._swap_in()

    def _scan(
        self, table_path: str, partitions: list[str], schema: StructType | None
    ) -> DataFrame:
        if schema is None:
            df = read_with_merged_schema(self._spark, table_path, partitions)
            return df.withColumn(
                _PARTITION_COLUMN, F.col(_PARTITION_COLUMN).cast("date")
            )
        reader = self._spark.read.schema(schema).option("basePath", table_path)
        return reader.parquet(
            *(f"{table_path}/{partition}" for partition in partitions)
        )

    def _periods(self, table_dir: str) -> set[str]:
        return {
            child
            for child in self._folder.children(table_dir)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _swap_in(self) -> None:
        """Move the committed revision into place. Idempotent, so it can be retried after a failure at any step."""
        folder = self._folder
        if not folder.exists(_READY_MARKER):
            return
        table_names = [
            name for name in folder.children(_READY_MARKER) if not name.startswith("_")
        ]
        for name in sorted(
            table_names, key=lambda name: (name == OUTBOX, name == SAVES, name)
        ):
            for partition_path in sorted(
                f"{name}/{partition}"
                for partition in self._periods(f"{_READY_MARKER}/{name}")
            ):
                if folder.exists(partition_path):
                    folder.move(
                        partition_path, f"{_READY_MARKER}/_replaced/{partition_path}"
                    )
                if folder.children(f"{_READY_MARKER}/{partition_path}"):
                    folder.move(f"{_READY_MARKER}/{partition_path}", partition_path)
        folder.move(_READY_MARKER, f"_history/{uuid.uuid4().hex}")


def _partition_dir_names(period_starts: Collection[str]) -> set[str]:
    return {f"{_PARTITION_COLUMN}={start}" for start in period_starts}
