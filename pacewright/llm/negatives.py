"""Hard negative mining for contrastive training: rows with other labels that score close to a positive.

Every vector is indexed once using rotated one-bit codes; see `kernels.sign_codes`. Rows and anchors are
then hash-partitioned into blocks of bounded size, and each pair of blocks is searched in its own task.
The codes only prune rows that provably cannot be returned, so the result equals that of a full scan.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.llm import frames
from pacewright.llm.kernels import sign_codes

# Inner products cannot overflow a long if both squared norms are below this limit.
_SCORE_LIMIT = 1 << 62
_MIN_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class CodeIndex:
    """Checkpointed `rows` of `vec_id`, `label`, integer `vector`, `codes`, `alignments` and `residual`."""

    rows: DataFrame
    n_rows: int
    codec: sign_codes.SignCodec


def build_index(embeddings: DataFrame, scale: int = 256, levels: int = 4) -> CodeIndex:
    """Quantize each `embedding` component x to floor(`scale` * x) and build `levels` levels of sign codes.

    Only `vec_id`, `label` and `embedding` are read. A row is dropped if any of them is null, if a
    component is null or not finite, or if its scores could overflow a long. Rows are deduplicated by id,
    keeping the smallest label and then the smallest vector. Shorter vectors are treated as zero-padded.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_rows = embeddings.filter(squared_norm_bound < _SCORE_LIMIT).select(
        F.col("vec_id").cast("long"),
        "label",
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    valid_rows = valid_rows.dropna(subset=["vec_id", "label"])
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    n_rows, dimensions, max_abs = valid_rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max(max_abs)
    ).first()

    codec = sign_codes.SignCodec(dimensions or 1, levels)
    vector = F.col("vector").cast(
        "array<short>" if (max_abs or 0) < 1 << 15 else "array<int>"
    )
    deduplicated = valid_rows.groupBy("vec_id").agg(
        F.min(F.struct("label", vector.alias("vector"))).alias("row")
    )
    encode_udf = F.arrow_udf(
        lambda vectors: sign_codes.encode_lists(vectors, codec),
        "codes array<long>, alignments array<double>, residual double",
    )
    encoded = frames.with_struct_fields(
        deduplicated.select("vec_id", "row.*"), encode_udf("vector")
    )
    return CodeIndex(frames.checkpoint(encoded), n_rows, codec)


def mine_hard_negatives(
    index: CodeIndex,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    block_bytes: int = 1 << 25,
) -> DataFrame:
    """Find each anchor's top positives and, for each positive, the top negatives in a score band below it.

    A row's score is its integer inner product with the anchor. Rows are ranked by descending score, with
    ties broken by the smaller id. If fewer rows qualify than requested, all are returned. Positives with
    no negative in their band are omitted, and an empty index gives an empty result.

    Args:
        index: The index to search.
        is_anchor: A predicate on `vec_id` and `label`. Any number of rows may match.
        n_positives: Number of other rows with the same label to pair with each anchor.
        n_negatives: Number of rows with a different label to return per anchor-positive pair.
        min_percent: Minimum negative score, as a percentage of the positive's score.
        max_percent: Maximum negative score, on the same scale. Rows above it are often mislabeled positives.
        block_bytes: Approximate bytes of index rows per task. Anchors get the same amount on top.

    Returns `anchor_id`, `positive_id`, `rank` (of the negative, 1-based), `negative_id`, `positive_score`,
    `negative_score` and `positive_rank`.
    """
    anchors = index.rows.filter(is_anchor)
    search = partial(
        _search_top_k, index, n_anchors=anchors.count(), block_bytes=block_bytes
    )
    full_range = F.struct(
        F.lit(-_SCORE_LIMIT).alias("lowest"), F.lit(_SCORE_LIMIT).alias("highest")
    )
    positives = search(
        anchors.withColumn("bands", F.array(full_range)),
        same_label=True,
        top=n_positives,
    )

    def score_threshold(percent: int) -> Column:
        threshold = F.col("score").cast("decimal(19,0)") * percent / 100
        return F.least(F.greatest(threshold, F.lit(-_SCORE_LIMIT)), F.lit(_SCORE_LIMIT))

    band = F.struct(
        F.ceil(score_threshold(min_percent)).cast("long").alias("lowest"),
        F.floor(score_threshold(max_percent)).cast("long").alias("highest"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.col("rank").alias("positive_rank"),
    )
    bands = (
        positives.groupBy("anchor_id")
        .agg(F.collect_list(band).alias("bands"))
        .toDF("vec_id", "bands")
    )
    return search(
        anchors.join(bands, "vec_id"), same_label=False, top=n_negatives
    ).select(
        "anchor_id",
        "band.positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "band.positive_score",
        F.col("score").alias("negative_score"),
        "band.positive_rank",
    )


def _search_top_k(
    index: CodeIndex,
    anchors: DataFrame,
    n_anchors: int,
    block_bytes: int,
    same_label: bool,
    top: int,
) -> DataFrame:
    """Return the `top` rows per anchor and band. Blocks are hashed by id to avoid label or vector skew."""
    codec = index.codec
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    rows_per_block = max(
        block_bytes // (4 * codec.dimensions + codec.levels * (codec.width // 8 + 8)), 1
    )
    n_row_blocks = max(
        math.ceil(index.n_rows / rows_per_block),
        min(parallelism, index.n_rows // _MIN_BLOCK_ROWS),
        1,
    )
    n_anchor_blocks = max(math.ceil(n_anchors / rows_per_block), 1)

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    tiles = assign_tiles(
        index.rows, "row_block", n_row_blocks, "anchor_block", n_anchor_blocks
    ).unionByName(
        assign_tiles(
            anchors, "anchor_block", n_anchor_blocks, "row_block", n_row_blocks
        ),
        allowMissingColumns=True,
    )
    with_tile_id = tiles.withColumn(
        "tile", F.col("row_block") * n_anchor_blocks + F.col("anchor_block")
    )
    band_type = anchors.schema["bands"].dataType.elementType
    result_schema = StructType.fromDDL("anchor_id long, vec_id long, score long").add(
        "band", band_type
    )
    top_per_tile = (
        with_tile_id.repartitionById(n_row_blocks * n_anchor_blocks, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: sign_codes.search_tile(tile, codec, same_label, top),
            result_schema,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    )
    return top_per_tile.withColumn("rank", rank).filter(F.col("rank") <= top)
