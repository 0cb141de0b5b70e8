"""A partitioned Parquet table with atomic commits.

Overwriting partitions in place loses data if the job fails midway. Instead, each write puts the
affected partitions in a new directory, then creates a small commit file that maps each partition
to its current directory:

    plans/_versions/write_id=5f0c.../plan_month=2024-02-01/part-....parquet
    plans/_versions/write_id=9be1.../plan_month=2024-03-01/part-....parquet
    plans/_commits/2.json

A failed job leaves only orphan files that no commit references. Versions are hidden from plain
Parquet readers, which would otherwise mix them. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.filesystem import Folder
from pacewright.operators.columns import get_extra_columns, union_by_name
from pacewright.operators.joins import anti_join_keys
from pacewright.session import create_empty_df

# Include this in a table's partition columns to partition it by a hash of `account_id`.
ACCOUNT_BUCKET = "account_bucket"
# These names are used in the table's directory layout, so data columns cannot use them.
RESERVED_COLUMNS = (ACCOUNT_BUCKET, "write_id")

_COMMITS_DIR = "_commits"
_VERSIONS_DIR = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Commit:
    partition_by: list[str]
    buckets: int
    number: int = 0
    last_batch_id: int = -1
    built_from: str | None = None
    schema: dict | None = None
    # Maps each partition path, such as "as_of=2024-03-21", to its write directory.
    folders: dict[str, str] = field(default_factory=dict)


class Table:
    """A stored table as of its latest commit.

    Args:
        spark: The session used for reads and writes.
        path: The table's root directory, on storage shared by all executors.
        partition_by: The date or integer partition columns. Only applies to a new table.
        buckets: The number of account buckets. Only applies to a new table.
        rebalance: Shuffle rows by partition before writing, which gives a small partition one file
            and spreads a large one over many tasks. Not worth it if a write has few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        buckets: int = 1,
        rebalance: bool = True,
    ):
        self.path = path
        self._spark = spark
        self._rebalance = rebalance
        self._folder = Folder(spark, path)
        self._commit = self._latest_commit() or _Commit(list(partition_by), buckets)

    @property
    def exists(self) -> bool:
        return self._commit.number > 0

    @property
    def version(self) -> int:
        """The number of commits made to the table."""
        return self._commit.number

    @property
    def partitions(self) -> list[str]:
        return list(self._commit.folders)

    @property
    def last_batch_id(self) -> int:
        return self._commit.last_batch_id

    @property
    def built_from(self) -> str | None:
        """The input version that the table was last built from, if the writer recorded one."""
        return self._commit.built_from

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later commits do not affect it."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(self._commit.schema)
        paths = [
            f"{self.path}/{write_dir}/{partition}"
            for partition, write_dir in self._commit.folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self.path}/{_VERSIONS_DIR}"
        )
        return reader.parquet(*paths).to(schema)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to. Only partition names are collected."""
        partition_columns = self._commit.partition_by
        path_segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in partition_columns
        ]
        values_df = self._with_bucket(df).select(*partition_columns).distinct()
        return {
            partition
            for (partition,) in values_df.select(
                F.concat_ws("/", *path_segments)
            ).collect()
        }

    def replace_all(self, df: DataFrame, built_from: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self.replace_partitions(df, emptied=self.partitions, built_from=built_from)

    def replace_partitions(
        self,
        df: DataFrame,
        emptied: Collection[str] = (),
        batch_id: int | None = None,
        built_from: str | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any other partitions listed in `emptied`."""
        if get_extra_columns(df, RESERVED_COLUMNS) != df.columns:
            raise ValueError(
                f"the rows for {self.path} must have no column named like {RESERVED_COLUMNS}"
            )
        previous_commit = self._commit
        write_dir = f"{_VERSIONS_DIR}/write_id={uuid.uuid4()}"
        output_df = self._with_bucket(df)
        if self._rebalance and previous_commit.partition_by:
            output_df = output_df.hint("rebalance", *previous_commit.partition_by)
        output_df.write.parquet(
            f"{self.path}/{write_dir}", partitionBy=previous_commit.partition_by
        )

        retained_dirs = {
            name: directory
            for name, directory in previous_commit.folders.items()
            if name not in emptied
        }
        new_commit = replace(
            previous_commit,
            number=previous_commit.number + 1,
            last_batch_id=(
                previous_commit.last_batch_id if batch_id is None else batch_id
            ),
            built_from=built_from or previous_commit.built_from,
            schema=df.schema.toNullable().jsonValue(),
            folders=retained_dirs
            | dict.fromkeys(self._partitions_in(write_dir), write_dir),
        )
        self._folder.create_text(
            f"{_COMMITS_DIR}/{new_commit.number}.json", json.dumps(asdict(new_commit))
        )
        self._commit = new_commit

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> set[str]:
        """Overwrite the partitions affected by `changes_df` with `merge_fn(existing_df, changes_df)`.

        Pass the micro-batch's `batch_id` if `merge_fn` is not idempotent: the id is committed
        along with the rows, so a batch replayed after a restart is skipped.

        Returns:
            The affected partitions, even if the batch was skipped.
        """
        if not self.exists:
            self.replace_partitions(
                merge_fn(create_empty_df(self._spark, changes_df.schema), changes_df),
                (),
                batch_id,
            )
            return set(self._commit.folders)
        if batch_id is not None and batch_id < self._commit.last_batch_id:
            raise ValueError(
                f"{self.path} is past batch {batch_id}; was its stream's checkpoint lost?"
            )
        affected_partitions = self.partitions_of(changes_df)
        if affected_partitions and batch_id != self._commit.last_batch_id:
            self.replace_partitions(
                merge_fn(self.read(affected_partitions), changes_df),
                affected_partitions,
                batch_id,
            )
        return affected_partitions

    def upsert(
        self, df: DataFrame, keys: DataFrame, seed: DataFrame | None = None
    ) -> None:
        """Replace the existing rows matching `keys` with `df`. Keys with no rows in `df` are deleted.

        Args:
            df: The new rows.
            keys: The key columns only. They must be non-null and determine the partition.
            seed: The initial rows to use if the table does not exist yet.
        """
        affected_partitions = self.partitions_of(keys) if self.exists else set()
        existing_df = self.read(affected_partitions) if self.exists else seed
        if existing_df is not None:
            df = union_by_name(anti_join_keys(existing_df, keys.distinct()), df)
        self.replace_partitions(df, affected_partitions)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and failed writes, for a retention job to remove between runs."""
        active_dirs, unused_dirs = self._commit.folders, []
        for write_dir in (
            f"{_VERSIONS_DIR}/{name}" for name in self._folder.children(_VERSIONS_DIR)
        ):
            if write_dir in active_dirs.values():
                partitions = self._partitions_in(write_dir)
                unused_dirs += [
                    f"{write_dir}/{name}"
                    for name in partitions
                    if active_dirs.get(name) != write_dir
                ]
            else:
                unused_dirs.append(write_dir)
        return [f"{self.path}/{name}" for name in unused_dirs]

    def _latest_commit(self) -> _Commit | None:
        """Load the latest commit. Numbers are contiguous from 1, so exponential search avoids a full listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(f"{_COMMITS_DIR}/{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            _Commit(
                **json.loads(self._folder.read_text(f"{_COMMITS_DIR}/{latest}.json"))
            )
            if latest
            else None
        )

    def _partitions_in(self, write_dir: str) -> list[str]:
        paths = [[]]
        for column in self._commit.partition_by:
            paths = [
                [*path, child]
                for path in paths
                for child in self._folder.children("/".join([write_dir, *path]))
                if child.startswith(f"{column}=")
            ]
        return ["/".join(path) for path in paths]

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if ACCOUNT_BUCKET not in self._commit.partition_by:
            return df
        return df.withColumn(
            ACCOUNT_BUCKET, F.pmod(F.xxhash64("account_id"), self._commit.buckets)
        )
