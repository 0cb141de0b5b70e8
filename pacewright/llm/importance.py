"""Importance resampling towards a target distribution, using hashed n-gram features (Xie et al., 2023).

One pass over the corpus counts features and a second computes document weights; see `kernels.bit_planes`.
Weights are integers in thousandths of a nat, so results do not depend on summation order.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.kernels import bit_planes
from pacewright.llm.kernels.bit_planes import HashedNgramFeatures

UNITS_PER_NAT = 1000
# Limits the size of the counts collected to the driver and of the bit planes sent with each task.
MAX_BUCKETS = 1 << 16
# `monotonically_increasing_id` stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class BucketLogRatios:
    """The log ratio of target probability to corpus probability for each hash bucket."""

    features: HashedNgramFeatures
    gains: np.ndarray


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, max_words: int = 1, n_buckets: int = 10_000
) -> BucketLogRatios:
    """Estimate per-bucket log ratios from feature counts over the full `text` column of both DataFrames.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Duplicate
    features and rows are counted. Both sides use add-one smoothing, so an empty DataFrame yields the
    uniform distribution. Log ratios are rounded down.
    """
    if n_buckets > MAX_BUCKETS:
        raise ValueError(
            f"at most {MAX_BUCKETS} buckets fit into a text's planes, not {n_buckets}"
        )
    features = HashedNgramFeatures(max_words, n_buckets)

    def compute_smoothed_counts(rows: DataFrame) -> np.ndarray:
        partial_counts = rows.select("text").mapInArrow(
            partial(bit_planes.count_buckets, features=features),
            "bucket long, count long",
        )
        totals = partial_counts.groupBy("bucket").sum("count").toArrow()
        counts = np.ones(n_buckets)
        counts[totals[0].to_numpy()] += totals[1].to_numpy()
        return counts

    corpus_counts = compute_smoothed_counts(docs)
    target_counts = compute_smoothed_counts(target)
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return BucketLogRatios(
        features,
        np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
    )


def compute_importance_weights(docs: DataFrame, model: BucketLogRatios) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` (the mean feature log ratio, rounded down) in one pass.

    Texts that are null or contain no words get a weight of 0.
    """
    kernel = partial(
        bit_planes.weigh,
        features=model.features,
        planes=bit_planes.LogRatioPlanes(model.gains),
    )
    weight_udf = frames.text_udf(
        lambda: kernel, "n_words long, n_features long, weight long"
    )
    return frames.with_struct_fields(docs, weight_udf("text"))


def weighted_sample(
    weighted: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Sample documents without replacement using Gumbel top-k, treating `weight` as a log weight.

    Adds `score`, the weight plus Gumbel noise derived from `seed` and `doc_id`, and `rank`. Among rows with
    at least `min_words` words, the top `percent` percent (rounded down) are ranked from 1; all others get
    a null rank. Ties are broken by ascending id, then input order. A null id sorts last and gets the same
    noise as an empty id. This runs a distributed sort, so drop the text column first; see `resample`.
    """
    row_id_col = frames.unique_column_name(weighted, "_place")
    id_columns = {row_id_col: F.monotonically_increasing_id()}
    scored = frames.checkpoint(
        weighted.withColumns(
            {"score": F.col("weight") + _gumbel_noise(seed), **id_columns}
        )
    )
    is_eligible = F.col("n_words") >= min_words
    # The row id makes the sort key unique, so even identical rows are spread across range partitions.
    sort_keys = [
        is_eligible.desc(),
        F.desc("score"),
        F.asc_nulls_last("doc_id"),
        row_id_col,
    ]
    ordered = scored.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = frames.checkpoint(ordered.withColumns(id_columns))

    partition_id = F.shiftright(row_id_col, _ROW_BITS).cast("int")
    eligible_counts = dict(
        indexed.filter(is_eligible).groupBy(partition_id).count().collect()
    )
    rank_offsets = accumulate(
        (eligible_counts.get(i, 0) for i in range(max(eligible_counts, default=0))),
        initial=1,
    )
    first_ranks = F.from_json(F.lit(str(list(rank_offsets))), "array<long>")
    rank = F.get(first_ranks, partition_id) + F.col(row_id_col) % (1 << _ROW_BITS)
    sample_size = percent * sum(eligible_counts.values()) // 100
    return indexed.withColumn(
        "rank", F.when(is_eligible & (rank <= sample_size), rank)
    ).drop(row_id_col)


def resample(
    docs: DataFrame,
    model: BucketLogRatios,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return the documents selected by `weighted_sample`, with `weight`, `score` and `rank` added.

    Rows with the same id and text are kept or dropped together and share their best rank.
    """
    join_key = frames.row_key("doc_id", "text")
    weighted = compute_importance_weights(docs, model).select(
        "doc_id", join_key, "n_words", "weight"
    )
    ranked = weighted_sample(weighted, percent, min_words, seed).filter(
        F.col("rank").isNotNull()
    )
    sampled = ranked.groupBy("row_key", "weight", "score").agg(
        F.min("rank").alias("rank")
    )
    return frames.join_results(docs, sampled, row_key=join_key).filter(
        F.col("rank").isNotNull()
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-UNITS_PER_NAT * F.ln(-F.ln(uniform)))
