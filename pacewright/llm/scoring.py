"""Language-model scoring: byte-level prediction by partial matching (PPM) and a word-unigram baseline.

A model's counts stay in distributed tables, regardless of size. Only a bounded number of frequent
tokens are broadcast. All others are looked up with a join, so nothing is pruned. That join avoids
skew even when the scored texts are dominated by a token that was not seen in training.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.kernels import adaptive, counting


class LanguageModel(Protocol):
    """A model that computes a text's log probability as a sum over integer keys, one per token."""

    keys_of: counting.KeyFunction
    # The `key` and `count` of every training token, and the sum of the counts.
    counts: DataFrame
    train_tokens: int

    def log_probabilities(self, key_counts: DataFrame) -> DataFrame:
        """Add `log10p` to rows with a distinct `key` and its training `count`, which may be 0."""


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over words and an end-of-text token, with additive smoothing and one unknown token."""

    keys_of: counting.KeyFunction
    counts: DataFrame
    train_tokens: int
    vocabulary_size: int
    smoothing: float

    def log_probabilities(self, key_counts: DataFrame) -> DataFrame:
        smoothed_total = self.train_tokens + self.smoothing * (self.vocabulary_size + 1)
        return key_counts.withColumn(
            "log10p", F.log10((F.col("count") + self.smoothing) / smoothed_total)
        )


@dataclass(frozen=True)
class PpmModel:
    """PPM with escape method C and full exclusion (Cleary and Witten, 1984; Moffat, 1990).

    A context observed n times, followed by d distinct symbols, assigns probability c / (n + d) to a
    symbol seen c times, and escapes to the next shorter context with probability d / (n + d). After an
    escape, symbols seen in the longer context are excluded from the shorter context's n. Escaping from
    the empty context falls back to a uniform distribution over the remaining symbols.

    Attributes:
        nodes: The trie's contexts, keyed by `depth` and `context` (its bytes packed into an integer).
            `escape` is log10(escape probability * renormalization factor for the exclusion).
        edges: The symbols seen after each context, keyed by `depth` and `gram` (the context plus one
            byte). `predict` is the log10 of their probability.
    """

    keys_of: counting.KeyFunction
    counts: DataFrame
    train_tokens: int
    order: int
    nodes: DataFrame
    edges: DataFrame

    def log_probabilities(self, key_counts: DataFrame) -> DataFrame:
        ngrams = _explode_context_orders(key_counts, self.order).withColumn(
            "salt", frames.salt("key")
        )
        distinct_ngrams = (
            ngrams.groupBy("depth", "gram")
            .agg(frames.salt_bitmask())
            .withColumn("context", _context())
        )
        ngram_scores = distinct_ngrams.join(self.edges, ["depth", "gram"], "left").join(
            self.nodes, ["depth", "context"], "left"
        )
        # A symbol seen in a context is also seen in all its suffixes, so all escapes precede the match.
        escape_log10p = F.sum(F.when(F.col("predict").isNull(), F.col("escape")))
        match_log10p = F.max_by(
            "predict", F.when(F.col("predict").isNotNull(), F.col("depth"))
        )
        uniform_log10p = F.lit(-math.log10(counting.ALPHABET_SIZE))
        log10p = F.coalesce(escape_log10p, F.lit(0.0)) + F.coalesce(
            match_log10p, uniform_log10p
        )
        return (
            ngrams.join(frames.explode_salts(ngram_scores), ["depth", "gram", "salt"])
            .groupBy(*key_counts.columns)
            .agg(log10p.alias("log10p"))
        )


def train_unigrams(docs: DataFrame, smoothing: float = 0.1) -> UnigramModel:
    """Train a unigram model on 64-bit word hashes, splitting on ASCII whitespace and lowercasing A-Z."""
    counts, n_tokens, vocabulary_size = _count_keys(docs, counting.word_keys)
    return UnigramModel(
        counting.word_keys, counts, n_tokens, vocabulary_size, smoothing
    )


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Build the trie of all contexts of up to `order` bytes (at most 6), with A-Z lowercased."""
    keys_of = partial(counting.context_keys, order=_validate_order(order))
    counts, n_tokens, _ = _count_keys(docs, keys_of)

    # A context has at most 256 edges and 256 child contexts, so none of these joins has a hot key.
    ngram_counts = (
        _explode_context_orders(counts, order)
        .groupBy("depth", "gram")
        .agg(F.sum("count").alias("count"))
    )
    edges = frames.checkpoint(
        ngram_counts.withColumn("context", _context()).withColumn(
            "mass", F.expr("sum(count + 1) over (partition by depth, context)")
        )
    )
    backoff_edges = edges.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("gram").alias("suffix"),
        F.col("count").alias("shorter_count"),
        F.col("mass").alias("shorter_mass"),
    )
    # At order -1 (below the empty context), every symbol in the alphabet has a count of 1.
    backoff_mass = F.max(F.coalesce("shorter_mass", F.lit(counting.ALPHABET_SIZE)))
    excluded_mass = F.sum(F.coalesce("shorter_count", F.lit(1)))
    escape_weight = (
        F.count("*")
        / F.max("mass")
        * F.try_divide(backoff_mass, backoff_mass - excluded_mass)
    )
    nodes = (
        edges.withColumn("suffix", _last_bytes(F.col("gram"), F.col("depth")))
        .join(backoff_edges, ["depth", "suffix"], "left")
        .groupBy("depth", "context")
        .agg(F.log10(escape_weight).alias("escape"))
    )
    predictions = edges.select(
        "depth", "gram", F.log10(F.col("count") / F.col("mass")).alias("predict")
    )
    return PpmModel(
        keys_of, counts, n_tokens, order, frames.checkpoint(nodes), predictions
    )


def score_documents(
    docs: DataFrame, models: dict[str, LanguageModel], max_broadcast_keys: int = 1 << 22
) -> DataFrame:
    """Add a struct column per model, with the text's `n_tokens`, `n_known`, `log10p` and `bits`.

    The end-of-text token is counted, so a null or empty text has one token. Known tokens are those seen
    in training (for PPM, with their full context). `bits` is the code length. A model trained on no data
    has no known tokens; PPM then uses 8 bits per token. `max_broadcast_keys` (16 bytes per key) only
    shifts work between the broadcast and the join and does not affect results.
    """
    row_key = frames.row_key("doc_id", "text")
    texts = docs.select(row_key, "text")
    scores = [
        _score_texts(texts, model, max_broadcast_keys).toDF("row_key", name)
        for name, model in models.items()
    ]
    return frames.join_results(
        docs,
        reduce(lambda left, right: left.join(right, "row_key"), scores),
        row_key=row_key,
    )


def adaptive_score(text: Column | str, order: int = 4) -> Column:
    """Compute a text's `n_tokens`, `log10p` and `bits` using an adaptive (online) variant of `PpmModel`.

    The trie starts empty for every text, so no training or shuffle is needed. Few bits per token
    indicate repetitive text. A null or empty text has only the end-of-text token, which costs 8 bits.
    """
    kernel = partial(adaptive.code_lengths, order=_validate_order(order))
    return frames.text_udf(
        lambda: kernel, "n_tokens long, log10p double, bits double", 1 << 15
    )(text)


def _validate_order(order: int) -> int:
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    return order


def _score_texts(
    texts: DataFrame, model: LanguageModel, max_broadcast_keys: int
) -> DataFrame:
    frequent_counts = model.counts.where(
        F.col("count") > model.train_tokens / max_broadcast_keys
    )
    lookup_table = (
        model.log_probabilities(frequent_counts).select("key", "log10p").toArrow()
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in lookup_table.columns]
    )
    keys_of = model.keys_of

    def make_kernel():
        keys = pd.Index(broadcast_lookup.value[0])
        weights = np.append(broadcast_lookup.value[1], 0.0)
        return partial(
            counting.weigh_keys, keys_of=keys_of, frequent_keys=keys, weights=weights
        )

    score_udf = frames.text_udf(
        make_kernel,
        "n_tokens long, frequent_sum double, rare_keys array<long>",
        1 << 18,
    )
    # The generated ids are only read from the checkpoint, so task retries cannot make them inconsistent.
    nested_scores = texts.select("row_key", score_udf("text").alias("sums"))
    partial_scores = frames.checkpoint(
        nested_scores.select(
            "row_key", "sums.*", F.monotonically_increasing_id().alias("id")
        )
    )

    rare_tokens = partial_scores.select("id", F.explode("rare_keys").alias("key"))
    rare_keys = rare_tokens.groupBy("key").agg(F.count("*").alias("n_rows"))
    key_counts = rare_keys.join(model.counts, "key", "left").fillna({"count": 0})
    rare_sums = (
        frames.skew_join(rare_tokens, model.log_probabilities(key_counts), "key")
        .groupBy("id")
        .agg(
            F.sum("log10p").alias("rare_sum"),
            F.count_if(F.col("count") == 0).alias("n_unknown"),
        )
    )
    log10p = F.max(F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)))
    return (
        partial_scores.join(rare_sums, "id", "left")
        .groupBy("row_key")
        .agg(
            F.struct(
                F.max("n_tokens").alias("n_tokens"),
                F.max(F.col("n_tokens") - F.coalesce("n_unknown", F.lit(0))).alias(
                    "n_known"
                ),
                log10p.alias("log10p"),
                (-log10p * math.log2(10)).alias("bits"),
            )
        )
    )


def _count_keys(
    docs: DataFrame, keys_of: counting.KeyFunction
) -> tuple[DataFrame, int, int]:
    labeled_counts = frames.count_keys_by_label(
        docs.select(F.lit("").alias("label"), "text"), keys_of
    )
    counts = frames.checkpoint(labeled_counts.drop("label"))
    n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    return counts, n_tokens or 0, n_distinct


def _explode_context_orders(keys: DataFrame, order: int) -> DataFrame:
    """Explode each `key` into one row per `depth` from 0 to `order`, with its matching suffix as `gram`."""
    with_depth = keys.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    return with_depth.withColumn("gram", _last_bytes(F.col("key"), F.col("depth") + 1))


def _context() -> Column:
    return F.shiftright("gram", 8)


def _last_bytes(gram: Column, n_bytes: Column) -> Column:
    return gram.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), 8 * n_bytes) - 1
    )
