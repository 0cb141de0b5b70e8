"""Reshard a Parquet corpus, minimizing the bytes moved and rewriting only the affected files."""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.filesystem import Folder
from pacewright.llm import frames, transfers
from pacewright.session import create_empty_df

# Row limit for the file and block tables, which are broadcast.
MAX_PLAN_ENTRIES = 1 << 21
# Target bytes of text for one task to sort and write.
_TASK_BYTES = 1 << 25
# A duplicate group is large if fewer than this many groups of its size would fill an average shard.
_LARGE_GROUPS_PER_SHARD = 64
# Maximum number of preferred shards for a large group, ranked by how much of it they already hold.
_MAX_HOME_SHARDS = 8
_LAYOUT_FILE = "layout.json"


class ShardFile(NamedTuple):
    shard: int
    uri: str
    rows: int


@dataclass(frozen=True)
class Layout:
    """The schema and file manifest of a sharded table. Rows in a shard follow the listed file order."""

    schema: StructType
    files: tuple[ShardFile, ...]


def row_size(text: Column) -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def infer_layout(docs: DataFrame, shard: str | None = None) -> Layout:
    """Infer the layout of a direct Parquet read from partition column `shard`, or use one shard per file."""
    uri = docs.metadataColumn("_metadata").file_path.alias("uri")
    row_locations = docs.select(
        (F.col(shard) if shard else F.lit(0)).alias("shard"), uri
    )
    file_row_counts = (
        row_locations.groupBy("shard", "uri").count().limit(MAX_PLAN_ENTRIES + 1)
    )
    files = sorted(ShardFile(*row) for row in file_row_counts.collect())
    _check_plan_size(len(files))
    if not shard:
        files = [file._replace(shard=file_no) for file_no, file in enumerate(files)]
    return Layout(docs.drop(shard).schema if shard else docs.schema, tuple(files))


def load_layout(spark: SparkSession, folder: str) -> Layout:
    """Load the layout that `reshard` wrote to a folder. It also lists the original files still in use."""
    manifest = json.loads(Folder(spark, folder).read_text(_LAYOUT_FILE))
    return Layout(
        StructType.fromJson(manifest["schema"]),
        tuple(ShardFile(*file) for file in manifest["files"]),
    )


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all rows with their `shard` and `slot` (0-based position in the shard), without a shuffle."""
    first_slots, shard_offsets = [], Counter()
    for file in layout.files:
        first_slots.append(shard_offsets[file.shard])
        shard_offsets[file.shard] += file.rows
    rows = _scan(spark, layout, range(len(layout.files)), first_slot=first_slots)
    data_columns = [
        F.col("row")[name].alias(name)
        for name in layout.schema.names
        if name.lower() not in ("shard", "slot")
    ]
    return rows.select(
        *data_columns,
        F.col("shard").cast("int"),
        (F.col("first_slot") + F.col("row_no")).alias("slot"),
    )


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: int | Sequence[int],
    output_folder: str,
    keep_copies_together: bool = False,
    n_blocks: int = 1 << 16,
) -> Layout:
    """Redistribute a table into new shards, numbered from 0, then save and return the new layout.

    Files are divided into blocks of consecutive rows. A minimum-cost flow from the old shard sizes
    to the new capacities decides which blocks move. A file that loses no rows is not read again and
    stays in the layout; the others are rewritten. Existing files are never modified or deleted. All rows
    are preserved, including nulls and duplicates, as are all columns, including partition columns
    derived from the path. An empty table stays empty.

    Args:
        spark: The Spark session.
        layout: The current layout.
        capacities: The capacity of each new shard in bytes, as measured by `row_size`, or a number of
            equal shards. A shard may exceed its capacity by less than one block.
        output_folder: Destination for rewritten files and the layout, which is written last. Must not exist.
        keep_copies_together: Co-locate duplicate texts in one shard, preferably the one holding most of
            them. A group that fits in no single shard is split across as few as possible. Rewritten
            rows then keep their original order only within each new file.
        n_blocks: Approximate number of blocks to plan with. Each file has at least one.
    """
    if layout.files:
        layout = _rebalance_shards(
            spark,
            layout,
            capacities,
            f"{output_folder}/files",
            keep_copies_together,
            n_blocks,
        )
    manifest = {"schema": layout.schema.jsonValue(), "files": layout.files}
    Folder(spark, output_folder).create_text(_LAYOUT_FILE, json.dumps(manifest))
    return layout


def _rebalance_shards(
    spark: SparkSession,
    layout: Layout,
    capacities: int | Sequence[int],
    folder: str,
    keep_copies_together: bool,
    n_blocks: int,
) -> Layout:
    rows_per_block = math.ceil(sum(file.rows for file in layout.files) / n_blocks)
    block_counts = [math.ceil(file.rows / rows_per_block) for file in layout.files]
    first_blocks = np.cumsum([0, *block_counts])[:-1]

    def scan_blocks(file_numbers: Iterable[int]) -> DataFrame:
        rows = _scan(spark, layout, file_numbers, first_block=first_blocks)
        block = F.col("first_block") + F.floor(F.col("row_no") / rows_per_block)
        return rows.withColumn("block", block)

    size = row_size(F.col("row.text")).alias("size")
    text_hash = F.xxhash64("row.text").alias("copies")
    all_rows = scan_blocks(range(len(layout.files)))
    row_sizes = frames.checkpoint(
        all_rows.select("file_no", "shard", "block", "row_no", text_hash, size)
    )
    total_size = row_sizes.agg(F.sum("size")).first()[0]
    if isinstance(capacities, int):
        capacities = [-(-total_size // capacities)] * capacities
    if total_size > sum(capacities):
        raise ValueError(
            f"{total_size} bytes do not fit into a capacity of {sum(capacities)}"
        )
    free_bytes = np.array(capacities, np.int64)
    if keep_copies_together:
        assigned_rows = _assign_host_blocks(
            row_sizes,
            free_bytes,
            min_large_size=total_size / (_LARGE_GROUPS_PER_SHARD * len(free_bytes)),
        )
    else:
        assigned_rows = row_sizes.withColumns(
            {"host": F.col("block"), "group_shard": F.lit(None).cast("long")}
        )

    block_sizes = dict(
        assigned_rows.filter(F.col("group_shard").isNull())
        .groupBy("host")
        .sum("size")
        .collect()
    )
    blocks = range(sum(block_counts))
    sizes = [block_sizes.get(block, 0) for block in blocks]
    old_shards = np.repeat([file.shard for file in layout.files], block_counts).tolist()
    new_shards = transfers.place_blocks(
        old_shards, sizes, np.maximum(free_bytes, 0).tolist()
    )
    plan = _broadcast_table(spark, block=blocks, new_shard=new_shards)

    routed_rows = assigned_rows.join(plan.toDF("host", "host_shard"), "host")
    routed_rows = routed_rows.withColumn(
        "host_shard", F.coalesce("group_shard", "host_shard")
    )
    rows_to_move = routed_rows.filter(F.col("host_shard") != F.col("shard"))
    affected_files = {
        row.file_no for row in rows_to_move.select("file_no").distinct().collect()
    }
    if not affected_files:
        return layout
    rows = (
        scan_blocks(affected_files)
        .join(plan, "block")
        .select("new_shard", "block", "row_no", "row")
    )
    if keep_copies_together:
        overrides = routed_rows.join(plan, "block").filter(
            F.col("host_shard") != F.col("new_shard")
        )
        rows = rows.unionByName(
            overrides.select("new_shard", "block", "row_no", "host_shard"), True
        )

    # Give each task a range of blocks that are contiguous in the new shards, so it writes few files.
    n_tasks = max(
        math.ceil(total_size / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    block_ranks = np.argsort(np.argsort(new_shards, stable=True))
    block_tasks = _broadcast_table(
        spark,
        block=blocks,
        task=(block_ranks * n_tasks // len(blocks)).astype(np.int32),
    )
    rows = rows.join(block_tasks, "block").repartitionById(n_tasks, "task")
    if keep_copies_together:
        rows = _apply_shard_overrides(
            rows, len(free_bytes), tasks_per_shard=math.ceil(n_tasks / len(free_bytes))
        )
    rewritten_files = _write_shard_files(rows, layout.schema, folder)
    unchanged_files = [
        file
        for file_no, file in enumerate(layout.files)
        if file_no not in affected_files
    ]
    return Layout(
        layout.schema,
        tuple(
            sorted([*unchanged_files, *rewritten_files], key=lambda file: file.shard)
        ),
    )


def _assign_host_blocks(
    row_sizes: DataFrame, free_bytes: np.ndarray, min_large_size: float
) -> DataFrame:
    """Add `host`, the block whose placement a row follows, taken from the shard with most of its duplicates.

    Large duplicate groups are instead placed before any blocks, largest first. Their rows get a
    `group_shard`, and their size is subtracted from `free_bytes` in place.
    """
    salted = row_sizes.withColumn("salt", frames.salt("block"))
    affinity = F.struct(
        (F.col("shard") < len(free_bytes)).alias("remains"),
        F.sum("size").alias("held"),
        F.xxhash64("copies", "shard").alias("lot"),
        "shard",
        F.min_by("block", F.xxhash64("copies", "block")).alias("block"),
    )
    per_shard = salted.groupBy("copies", "size", "shard").agg(
        affinity.alias("home"), frames.salt_bitmask()
    )
    groups = frames.checkpoint(
        per_shard.groupBy("copies", "size").agg(
            F.sum("home.held").alias("total"),
            F.max("home")["block"].alias("host"),
            F.bit_or("salts").alias("salts"),
        )
    )
    is_large = (F.col("total") > min_large_size) & (F.col("total") > F.col("size"))
    large_groups = F.broadcast(
        groups.filter(is_large).select("copies", "size", "total")
    )
    shard_affinities = (
        row_sizes.join(large_groups, ["copies", "size"])
        .groupBy(*large_groups.columns, "shard")
        .agg(affinity.alias("home"))
    )
    ranked_shards = shard_affinities.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("copies").orderBy(F.desc("home"))),
    )
    preferred_shards = (
        ranked_shards.filter(F.col("place") <= _MAX_HOME_SHARDS)
        .groupBy(large_groups.columns)
        .agg(F.collect_list("home"))
    )

    block_ranges = []
    for text_hash, size, group_size, candidates in sorted(
        preferred_shards.collect(), key=lambda group: (-group.total, group.copies)
    ):
        shards = transfers.select_fewest_shards(
            group_size,
            size,
            {c.shard: c.held for c in candidates if c.remains},
            free_bytes,
        )
        if len(shards) == 1:
            free_bytes[shards] -= group_size
            block_ranges.append((text_hash, 0, MAX_PLAN_ENTRIES, *shards))
        else:
            block_ranges += [
                (text_hash, *block_range)
                for block_range in _split(
                    row_sizes.filter(F.col("copies") == text_hash), shards, free_bytes
                )
            ]
    columns = zip(
        ("group", "first", "last", "group_shard"),
        np.array(block_ranges, np.int64).reshape(-1, 4).T,
    )
    is_in_range = (F.col("copies") == F.col("group")) & F.col("block").between(
        F.col("first"), F.col("last")
    )
    assigned_rows = salted.join(
        frames.explode_salts(groups), ["copies", "size", "salt"]
    ).join(
        _broadcast_table(row_sizes.sparkSession, **dict(columns)), is_in_range, "left"
    )
    return frames.checkpoint(
        assigned_rows.select(*row_sizes.drop("copies").columns, "host", "group_shard")
    )


def _split(
    group: DataFrame, shards: list[int], free_bytes: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Split a duplicate group across shards by block, yielding (first block, last block, shard) ranges."""
    blocks, old_shards, sizes = zip(
        *sorted(group.groupBy("block", "shard").sum("size").collect())
    )
    shard_by_block = dict(
        zip(
            blocks,
            transfers.assign_chunks_to_shards(old_shards, sizes, shards, free_bytes),
        )
    )
    for shard, block_range in groupby(blocks, key=shard_by_block.get):
        block_range = list(block_range)
        yield block_range[0], block_range[-1], shard


def _apply_shard_overrides(
    rows: DataFrame, n_shards: int, tasks_per_shard: int
) -> DataFrame:
    """Repartition rows that have a `host_shard` override, leaving the others in their block's partition.

    The overrides are too large to broadcast, and a join would break the partitioning by block, forcing a
    second shuffle of all texts. They are instead matched within each task, so only overridden rows move.
    """
    # With `new_shard` in the window, both branches need the same columns and can reuse the first shuffle.
    host_shard = F.max("host_shard").over(
        Window.partitionBy("task", "new_shard", "block", "row_no")
    )
    with_overrides = rows.withColumn("host_shard", host_shard).filter(
        F.col("row").isNotNull()
    )
    rows_to_move = with_overrides.filter(F.col("host_shard").isNotNull()).withColumn(
        "new_shard", F.col("host_shard")
    )
    partition_id = (
        F.col("new_shard") * tasks_per_shard + F.col("block") % tasks_per_shard
    )
    repartitioned = rows_to_move.repartitionById(
        n_shards * tasks_per_shard, partition_id.cast("int")
    )
    return with_overrides.filter(F.col("host_shard").isNull()).unionByName(
        repartitioned
    )


def _write_shard_files(
    rows: DataFrame, schema: StructType, folder: str
) -> tuple[ShardFile, ...]:
    """Write one file per task and shard, preserving the original row order within each file."""
    shard_col = frames.unique_column_name(rows.select("row.*"), "shard")
    sorted_rows = rows.sortWithinPartitions("new_shard", "block", "row_no")
    sorted_rows.select("row.*", F.col("new_shard").alias(shard_col)).write.partitionBy(
        shard_col
    ).parquet(folder)
    written_rows = rows.sparkSession.read.schema(
        StructType(list(schema)).add(shard_col, "integer")
    ).parquet(folder)
    return infer_layout(written_rows, shard_col).files


def _scan(
    spark: SparkSession,
    layout: Layout,
    file_numbers: Iterable[int],
    **per_file: Sequence[int],
) -> DataFrame:
    """Read the given files into a `row` struct, with `file_no`, `shard`, `row_no` and `per_file` columns."""
    columns = {
        "file_no": range(len(layout.files)),
        "shard": [file.shard for file in layout.files],
        **per_file,
    }
    if not layout.files:
        zeros = [F.lit(0).cast("long").alias(name) for name in ("row_no", *columns)]
        return create_empty_df(spark, layout.schema).select(
            F.struct("*").alias("row"), *zeros
        )
    paths_by_base = defaultdict(list)
    for file_no in file_numbers:
        # Spark reports files as URIs but reads them as glob paths, so decode and escape them.
        path = unquote(layout.files[file_no].uri)
        base_path = re.sub(r"(/[^/=]+=[^/]*)*/[^/]+$", "", path)
        paths_by_base[base_path].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))

    def read_files(root: str) -> DataFrame:
        df = (
            spark.read.schema(layout.schema)
            .option("basePath", root)
            .parquet(*paths_by_base[root])
        )
        metadata = df.metadataColumn("_metadata")
        row = F.struct(
            *(
                F.col("`" + name.replace("`", "``") + "`")
                for name in layout.schema.names
            )
        )
        return df.select(row, metadata.file_path, metadata.row_index).toDF(
            "row", "uri", "row_no"
        )

    rows = reduce(DataFrame.union, map(read_files, paths_by_base))
    return rows.join(
        _broadcast_table(spark, uri=[file.uri for file in layout.files], **columns),
        "uri",
    )


def _broadcast_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    table = pa.table(columns)
    _check_plan_size(len(table))
    return F.broadcast(spark.createDataFrame(table))


def _check_plan_size(n_entries: int) -> None:
    if n_entries > MAX_PLAN_ENTRIES:
        raise ValueError(
            f"at most {MAX_PLAN_ENTRIES} files and blocks can be planned at once"
        )
