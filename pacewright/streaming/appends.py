"""A merge-on-read table that appends each micro-batch to limit write amplification."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.sinks.table import Table

BATCH_ID_COLUMN = "batch_id"
REWRITE_EVERY = 32

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def keep_latest_by(*key: str) -> Transform:
    """Return a transform that deduplicates by `key`, keeping the row from the latest batch."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        values = F.struct(*rows.drop(*key).columns)
        return (
            rows.groupBy(*key)
            .agg(F.max_by(values, BATCH_ID_COLUMN).alias("row"))
            .select(*key, "row.*")
        )

    return deduplicate


class AppendTable:
    """A table partitioned last by `BATCH_ID_COLUMN`, with a `merge_fn` that resolves its current rows.

    Partitions that contain multiple batches are periodically compacted with `merge_fn`, so it must
    return the same result whether or not part of its input has already been merged.
    """

    def __init__(self, table: Table, merge_fn: Transform = unchanged):
        self.table = table
        self._current = merge_fn

    def read(
        self, beside: DataFrame | None = None, key_filter: Transform = unchanged
    ) -> DataFrame:
        """Read the merged rows, pruned to the partitions that the rows of `beside` belong to, if given.

        `key_filter` can restrict the read to a subset of keys before any shuffle.
        """
        folders = None
        if beside is not None:
            affected = set(
                map(
                    _strip_batch_partition,
                    self.table.partitions_of(
                        beside.withColumn(BATCH_ID_COLUMN, F.lit(0))
                    ),
                )
            )
            folders = {
                folder
                for folder in self.table.partitions
                if _strip_batch_partition(folder) in affected
            }
        return self._current(key_filter(self.table.read(folders))).drop(BATCH_ID_COLUMN)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it is a replay after a restart."""
        if self.table.exists and batch_id <= self.table.last_batch_id:
            return
        rows = rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id))
        to_compact = set()
        if batch_id % REWRITE_EVERY == 0:
            batch_counts = Counter(map(_strip_batch_partition, self.table.partitions))
            to_compact = {
                folder
                for folder in self.table.partitions
                if batch_counts[_strip_batch_partition(folder)] > 1
            }
        if to_compact:
            rows = rows.unionByName(self.table.read(to_compact))
        self.table.replace_partitions(
            self._current(rows).withColumn(BATCH_ID_COLUMN, F.lit(batch_id)),
            to_compact,
            batch_id,
        )

    def reset(self, rows: DataFrame, last_batch_id: int, built_from: str) -> None:
        """Overwrite the table with a snapshot that covers all batches up to `last_batch_id`."""
        snapshot_df = rows.withColumn(BATCH_ID_COLUMN, F.lit(last_batch_id))
        self.table.replace_partitions(
            snapshot_df, self.table.partitions, last_batch_id, built_from
        )


def _strip_batch_partition(folder: str) -> str:
    return folder.partition(f"{BATCH_ID_COLUMN}=")[0]
