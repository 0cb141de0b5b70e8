"""Jobs that run the corpus operators on a data directory with their production parameters.

A data directory contains the `documents`, `pages` and `benchmark` tables as `<name>.parquet`. Each job
returns one row per input row.
"""

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.llm import (
    decontamination,
    identifiers,
    importance,
    language,
    licenses,
    line_templates,
    personal_data,
    quality,
    resharding,
    scoring,
    simhash,
    tokens,
    urls,
)
from pacewright.session import get_shared_dir

URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 8
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, merging the schemas of all its files."""
    return spark.read.option("mergeSchema", True).parquet(f"{data_dir}/{name}.parquet")


def load_production_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return tokens.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or mostly boilerplate from their source."""
    return quality.apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _array_size("removed_lines").alias("n_removed_lines"),
        "n_removed_words",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of all of them."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = language.identify_language(
        docs_df, language.train_filters(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to rules matching its aliases."""
    verdicts_df = urls.filter_urls(
        read_table(spark, data_dir, "pages"), urls.create_rule_table(spark, URL_RULES)
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "decided_by"
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline, both trained on 90% of the documents."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=10)
    train_df = docs_df.filter(~is_held_out)
    models = {
        "words": scoring.train_unigrams(train_df),
        "ppm": scoring.train_ppm(train_df),
    }
    return scoring.score_documents(docs_df, models).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "words.n_tokens",
        "words.n_known",
        F.lit(models["words"].train_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10p").alias("base_score"),
        F.col("ppm.log10p").alias("score"),
        (F.col("ppm.bits") / F.col("ppm.n_tokens")).alias("bits_per_byte"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching items."""
    docs_df = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _array_size("spans").alias("n_spans"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the documents into eight shards of equal byte size and return each row's shard and slot.

    Downstream jobs can read the shards using the layout from `resharding.load_layout(spark, output_dir)`.
    """
    source_layout = resharding.infer_layout(read_table(spark, data_dir, "documents"))
    output_dir = output_dir or f"{get_shared_dir(spark)}/shards-{uuid.uuid4().hex}"
    resharding.reshard(
        spark, source_layout, NUM_SHARDS, output_dir, keep_copies_together=True
    )
    return resharding.read_shards(
        spark, resharding.load_layout(spark, output_dir)
    ).select(
        "doc_id",
        resharding.row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 2."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "group_size"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document and return digests for comparison with other tokenizers."""
    docs_df = read_table(spark, data_dir, "documents")
    return tokens.encode(
        docs_df, load_production_ranks(tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses whose notices or phrases it contains."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size("base_matches").alias("n_base"),
        F.array_min("base_matches.start_word").alias("first_word"),
        F.array_max("base_matches.start_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base_matches.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each recurring line template from all but its first document. Exact duplicates also count."""
    docs_df = read_table(spark, data_dir, "documents")
    return line_templates.drop_recurring_lines(
        docs_df, keep_first=True, count_copies=True
    ).select(
        "doc_id",
        F.col("clean_text").alias("text"),
        _array_size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its lexical similarity to the benchmark and draw a 10% weighted sample."""
    docs_df = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    weighted_df = importance.compute_importance_weights(
        docs_df, importance.fit_log_ratios(docs_df, benchmark_df)
    )
    sampled_df = importance.weighted_sample(
        weighted_df.select("doc_id", "n_words", "n_features", "weight")
    )
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII matches by kind and list all spans, including those found by bootstrapping."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(col_name: str) -> Column:
        span_strings = F.transform(
            col_name, lambda span: F.concat_ws(":", span.kind, span.start, span["end"])
        )
        return F.array_join(span_strings, ",")

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_spans, identifiers.RULES),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (_array_size("spans") - _array_size("base_spans")).alias("n_discovered"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("long")
