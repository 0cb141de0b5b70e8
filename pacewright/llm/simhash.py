"""Near-duplicate detection using SimHash fingerprints and BK-tree search."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.components import connected_components
from pacewright.llm.kernels import hamming
from pacewright.session import get_cpu_task_count

_BYTES_PER_NODE = 16


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A-Z is lowercased and words are split on ASCII whitespace. Each shingle, including repeats, is joined
    with spaces and hashed with XXH64 (seed 42). A bit is set if more than half of the hashes set it. Text
    with fewer than `shingle_words` words forms one shingle. Null text or text with no words hashes to 0.
    """
    kernel = partial(hamming.fingerprints, shingle_words=shingle_words)
    return frames.text_udf(lambda: kernel, "long", chunk_bytes=1 << 18)(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most `max_distance` bits apart.

    Returns one row per input row with only `doc_id`, `row_key` (derived from id and text), `fingerprint`,
    `component_id` (the group's smallest id, or null if it has none), `group_size` and `is_first`, which
    flags one (id, text) pair per group, ordered by id (nulls last) and then by `row_key`.
    Texts with no words are grouped like any others. Fingerprints are deduplicated before the search,
    so exact duplicates add no search cost.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = frames.checkpoint(
        docs.select("doc_id", frames.row_key("doc_id", "text"), fingerprint_col)
    )
    fingerprints = fingerprints.withColumn("salt", frames.salt("row_key"))
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    aggregates = [
        F.min(sort_key).alias("own"),
        F.count("*").alias("n"),
        frames.salt_bitmask(),
    ]
    distinct = frames.checkpoint(fingerprints.groupBy("fingerprint").agg(*aggregates))
    components = connected_components(find_fingerprint_edges(distinct, max_distance))
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = frames.with_group_aggregates(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        "component",
        [F.min("own").alias("first"), F.sum("n").alias("group_size")],
        spread_by="fingerprint",
    )
    return fingerprints.join(
        frames.explode_salts(grouped), ["fingerprint", "salt"]
    ).select(
        "doc_id",
        "row_key",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (F.col("first.row_key") == F.col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving the input columns.

    Ties between rows with the same id and text are broken by a hash of their non-text columns.
    """
    key = frames.unique_column_name(docs, "_row_key")
    rank = frames.unique_column_name(docs, "_rank")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    keys_to_keep = (
        groups.filter("is_first").select(F.col("row_key").alias(key)).distinct()
    )
    non_text_fields = F.struct("*").dropFields("text")
    # Spark limits each key to its first row before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.xxhash64(F.to_json(non_text_fields)))
    )
    ranked = docs.withColumn(key, frames.row_key("doc_id", "text")).withColumn(
        rank, row_number
    )
    return (
        ranked.filter(F.col(rank) == 1)
        .join(keys_to_keep, key, "left_semi")
        .drop(key, rank)
    )


def build_shard_masks(
    n_fingerprints: int, max_distance: int, shard_size: int
) -> list[int]:
    """Build bit masks (as longs) so that near-duplicates match under at least one (Manku et al., 2007).

    The bits are split into blocks, and each mask omits a different combination of `max_distance` blocks.
    More blocks give more but wider masks, which keep the shards of a large corpus close to `shard_size`.
    The block count is chosen to minimise the number of candidates per fingerprint.
    """

    def estimate_candidates(n_blocks: int) -> float:
        n_keys = 2 ** (64 * (n_blocks - max_distance) / n_blocks)
        return math.comb(n_blocks, max_distance) * max(
            n_fingerprints / n_keys, shard_size
        )

    n_blocks = min(range(max_distance + 1, max_distance + 65), key=estimate_candidates)
    blocks = [
        (1 << 64 * (n + 1) // n_blocks) - (1 << 64 * n // n_blocks)
        for n in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - max_distance))
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 1024,
    tree_size: int = 8192,
    max_broadcast_bytes: int = 1 << 24,
) -> DataFrame:
    """Return edges (`source`, `target`) connecting all `fingerprint` values within `max_distance` bits.

    Any such pair matches under at least one mask from `build_shard_masks`. Each fingerprint is assigned
    to one shard per mask, so only those shards' trees need to be searched for it.

    Args:
        fingerprints: Distinct fingerprints. This DataFrame is read several times.
        max_distance: The maximum Hamming distance.
        shard_size: The mean number of fingerprints per shard.
        tree_size: Shards larger than this are split into several trees, which are queried with each
            other's fingerprints in separate tasks.
        max_broadcast_bytes: Trees are built on executors. They are broadcast if their total size is
            within this limit, and are otherwise shuffle-joined to their queries.
    """
    spark = fingerprints.sparkSession
    n_fingerprints = fingerprints.count()
    masks = build_shard_masks(n_fingerprints, max_distance, shard_size)
    n_entries = len(masks) * n_fingerprints
    n_shards = max(math.ceil(n_entries / shard_size), 1)

    def get_shard_id(mask: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)),
            F.lit(n_shards),
        )

    shard_ids = F.array_distinct(F.array(*map(get_shard_id, masks)))
    sharded = fingerprints.select("fingerprint", F.explode(shard_ids).alias("shard"))
    n_trees = F.ceil(F.count("*") / tree_size).alias("trees")
    members = (
        frames.with_group_aggregates(
            sharded, "shard", [n_trees], spread_by="fingerprint"
        )
        .groupBy(
            "shard", F.pmod(F.xxhash64("fingerprint"), F.col("trees")).alias("tree")
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, edges = zip(
                *(
                    hamming.build_tree(values.values.to_numpy())
                    for values in batch["members"]
                )
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"],
                    "tree": batch["tree"],
                    "nodes": nodes,
                    "edges": edges,
                }
            )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in zip(*batch.columns):
                yield hamming.find_spanning_edges(
                    *(array.values.to_numpy() for array in arrays), max_distance
                )

    trees = frames.checkpoint(
        members.mapInArrow(
            build_trees, "shard long, tree long, nodes array<long>, edges array<long>"
        )
    )
    # Distance is symmetric, so each tree only queries itself and the earlier trees in its shard.
    target_tree = F.explode(F.sequence(F.lit(0), "tree")).alias("tree")
    queries = trees.select("shard", F.col("nodes").alias("queries"), target_tree)
    if n_entries * _BYTES_PER_NODE <= max_broadcast_bytes:
        trees = F.broadcast(trees)
    return (
        queries.repartition(get_cpu_task_count(spark), "shard", "tree")
        .join(trees, ["shard", "tree"])
        .select("nodes", "edges", "queries")
        .mapInArrow(search_trees, "source long, target long")
    )
