"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, regardless of their names, and empty input produces
empty output. Stages that shorten the text also update `n_chars`.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.filesystem import Folder
from pacewright.llm import (
    decontamination,
    frames,
    jobs,
    language,
    line_templates,
    simhash,
    tokens,
)
from pacewright.session import get_shared_dir

# Minimum fraction of a document's n-grams that must match a single language.
MIN_LANGUAGE_SCORE = 0.3
# Minimum fraction of a document's bytes that must remain after line deduplication.
MIN_RETAINED_RATIO = 0.5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    filters: language.LanguageFilters | None = None,
) -> DataFrame:
    """Keep documents that match a language in `filters`, trained on the labelled documents by default.

    Null texts and texts with no letters are dropped. Unlabelled documents are scored like any other. If
    no languages are known (e.g. a raw crawl without pretrained filters), all remaining documents are kept.
    """
    filters = filters or language.train_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_language(_pack_columns(docs), filters)
    return _unpack_columns(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template only in its first document, and drop documents that lose too much text.

    Near-duplicates lose most of their text here, so the next stage could not detect them from what remains.
    Exact duplicates stay identical and are left for that stage. Null and blank texts pass through unchanged.
    """
    cleaned_df = line_templates.drop_recurring_lines(
        _pack_columns(docs), keep_first=True
    )
    retains_enough_text = F.octet_length(
        "clean_text"
    ) >= MIN_RETAINED_RATIO * F.octet_length("text")
    has_word = F.col("clean_text").rlike(r"[^\x20\x09-\x0D]")
    return _unpack_columns(
        cleaned_df.filter(
            (F.size("removed_lines") == 0) | (retains_enough_text & has_word)
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest.

    No output text contains a passage. Null texts are unchanged, and an empty benchmark makes this a no-op.
    """
    benchmark_df = jobs.read_table(spark, sf_dir, "benchmark")
    return _unpack_columns(
        decontamination.remove_contamination(_pack_columns(docs), benchmark_df), docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip`, overwriting same-named columns (case-insensitive).

    `round_trip` is true if the ids decode back to the text. Null text is treated as an empty string.
    """
    encoded_df = tokens.encode(
        _pack_columns(docs), jobs.load_production_ranks(), with_decoded=True
    )
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long")
    return _unpack_columns(
        encoded_df,
        docs,
        token_ids=F.col("token_ids"),
        n_tokens=n_tokens,
        round_trip=round_trip,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_recurring_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to a new directory on shared storage.

    A stage's checkpoints are deleted once its output is written. Only the final output is kept after the run.
    """
    run_dir = Folder(spark, f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}")
    docs = jobs.read_table(spark, sf_dir, "documents")
    with run_dir.scratch() as temp_dir:
        for name, stage in STAGES:
            path = (
                f"{run_dir.path}/{name}"
                if name == STAGES[-1][0]
                else f"{run_dir.path}/{temp_dir}/{name}"
            )
            with frames.temporary_checkpoints():
                result_df = stage(spark, docs, sf_dir)
                result_df.write.parquet(path)
            docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack the passthrough columns into a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_columns(
    result_df: DataFrame, docs: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Restore the columns of `docs`, using `clean_text` as the text if the operator produced it."""
    text = F.col("clean_text" if "clean_text" in result_df.columns else "text")
    retained_names = [
        name for name in docs.columns if name.lower() not in extra_columns
    ]
    columns = {name: F.col("others")[name] for name in retained_names} | {"text": text}
    if "n_chars" in columns:
        updated_n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(text != F.col("text"), updated_n_chars).otherwise(
            columns["n_chars"]
        )
    return result_df.select(
        *[column.alias(name) for name, column in (columns | extra_columns).items()]
    )
