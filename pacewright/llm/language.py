"""Language identification with bit-sliced Bloom filters of byte n-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.kernels import bloom, counting, text

UNDETERMINED = "und"
# Size limit for the broadcast model: 256 languages at the default filter size.
MAX_MODEL_BYTES = 1 << 26


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language, in descending order of training text size."""

    languages: list[str]
    planes: list[np.ndarray]
    false_positives: np.ndarray
    gram_bytes: int


def train_filters(
    docs: DataFrame,
    gram_bytes: int = 4,
    min_frequency: float = 2e-6,
    min_relative_frequency: float = 0.1,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Train an n-gram Bloom filter per language from `text` and `lang`. Null labels are skipped.

    Args:
        docs: Labelled documents. All are counted, without sampling.
        gram_bytes: N-gram length in bytes, from 2 to 7.
        min_frequency: Minimum frequency of an n-gram within a language to be added to its filter.
            Its inverse caps the n-grams per language, which are inserted by a single task.
        min_relative_frequency: Minimum frequency relative to the n-gram's highest frequency in any
            language. This filters out noise from quotations and mislabelled documents.
        slot_bits: Each filter has 2 ** `slot_bits` slots.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").alias("label"), "text"
    )
    counts = frames.checkpoint(
        frames.count_keys_by_label(
            labelled, partial(counting.letter_keys, length=gram_bytes)
        )
    )
    totals = counts.groupBy("label").agg(F.sum("count").alias("total"))
    if (n_languages := totals.count()) << slot_bits > 8 * MAX_MODEL_BYTES:
        raise ValueError(
            f"filters for {n_languages} languages are too large to broadcast; lower slot_bits"
        )

    frequency = F.col("count") / F.col("total")
    frequent_ngrams = (
        counts.join(F.broadcast(totals), "label")
        .filter(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("key")))
        .filter(frequency >= min_relative_frequency * F.col("highest"))
    )

    def build_language_filter(ngrams: pa.Table) -> pa.Table:
        bits = bloom.build_filter(ngrams["key"].to_numpy(), slot_bits)
        return (
            ngrams.select(["label", "total"])
            .slice(0, 1)
            .append_column("bits", pa.array([bits]))
        )

    by_language = frequent_ngrams.select("label", "total", "key").groupBy("label")
    filter_rows = by_language.applyInArrow(
        build_language_filter, "label string, total long, bits binary"
    ).collect()
    filter_rows.sort(key=lambda row: (-row.total, row.label))
    filters = [row.bits for row in filter_rows]
    rates = np.array([bloom.false_positive_rate(bits) for bits in filters])
    return LanguageFilters(
        [row.label for row in filter_rows],
        bloom.build_bit_planes(filters),
        rates,
        gram_bytes,
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, the language whose filter matches the most n-grams of the text, without a shuffle.

    `score` is the fraction of n-grams matched, corrected for the filter's false positive rate, and
    `margin` is the lead over the second-best language. Ties, even at 0, go to the language with more
    training text, and then to the first by name. Null texts and texts without letters get `und`
    and zeros, as do all texts if the model has no languages.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(0.0).alias("score"),
        F.lit(0.0).alias("margin"),
    )
    if not filters.languages:
        return frames.with_struct_fields(docs, undetermined)
    languages = filters.languages
    gram_bytes = filters.gram_bytes
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (filters.planes, filters.false_positives)
    )

    def predict(texts: pa.Array) -> pa.Array:
        scores = bloom.estimate_containment(
            *counting.letter_keys(texts, gram_bytes), *broadcast_model.value
        )
        second_best, best = np.sort(np.pad(scores, ((0, 0), (1, 0))), axis=1)[:, -2:].T
        predicted = pa.array(languages).take(scores.argmax(axis=1))
        return text.to_struct_array(
            lang_pred=predicted, score=best.copy(), margin=best - second_best
        )

    predict_udf = frames.text_udf(
        lambda: predict, "lang_pred string, score double, margin double", 1 << 17
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    return frames.with_struct_fields(
        docs, F.when(has_letter, predict_udf("text")).otherwise(undetermined)
    )
