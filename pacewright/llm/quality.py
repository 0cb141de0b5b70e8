"""Quality rules: remove boilerplate lines repeated within a host and flag low-quality documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.kernels import measures

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    lines array<struct<line_no: int, line_words: long, line_hash: long>>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document rejection.

    Attributes:
        max_host_share: Maximum fraction of a host's documents that a line may appear in.
        free_docs: Lines in at most this many of a host's documents are always kept.
        max_docs: Absolute cap on the document count that `max_host_share` allows.
        max_removed_share: Documents that lose a larger fraction of their words are marked `depleted`.
        min_words: Minimum word count before boilerplate removal.
        max_repeat_share: Maximum fraction of a document's words that may be in repeated word trigrams.
    """

    max_host_share: float = 0.01
    free_docs: int = 4
    max_docs: int = 100
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeat_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove each host's boilerplate lines and evaluate every document against the quality rules.

    Words are split on ASCII whitespace and lines on `\\n`. Lines are compared by a 64-bit hash after
    lowercasing A-Z, replacing digits with 0 and collapsing whitespace. Blank lines are kept. Adds:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (occurrences of `#*$%&|<>`);
    - `n_dup_lines`, non-blank lines that duplicate an earlier line of the text;
    - `n_repeat_words`, words in trigrams that occur more than once in the text;
    - `removed_lines` (0-based line numbers), `n_removed_words` and `clean_text`, the remaining text;
    - `base_failed` (too short or repetitive), `depleted` (too many words removed) and `kept` (neither).

    Rows with the same id, host and text count as one document. Null hosts count as one host. Limits are
    inclusive. A null text has no words, so it fails, and its `clean_text` is null.
    """
    row_key = frames.row_key("doc_id", host_col, "text")
    metrics_udf = frames.text_udf(lambda: measures.measure, _METRICS_SCHEMA)
    nested_metrics = docs.select(
        row_key,
        F.xxhash64(host_col).alias("host"),
        metrics_udf("text").alias("measures"),
    )
    metrics = frames.checkpoint(nested_metrics.select("row_key", "host", "measures.*"))
    doc_metrics = metrics.drop("lines").distinct()
    removals = _find_frequent_lines(metrics, doc_metrics.groupBy("host").count(), rules)

    n_words = F.col("n_words")
    n_removed_words = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        F.col("n_repeat_words") > rules.max_repeat_share * n_words
    )
    is_depleted = n_removed_words > rules.max_removed_share * n_words
    quality_results = (
        doc_metrics.drop("host")
        .join(removals, "row_key", "left")
        .withColumns(
            {
                "removed_lines": F.coalesce("removed_lines", F.array()),
                "n_removed_words": n_removed_words,
                "base_failed": base_failed,
                "depleted": is_depleted,
                "kept": ~(base_failed | is_depleted),
            }
        )
    )
    annotated_docs = frames.join_results(docs, quality_results, row_key=row_key)
    return annotated_docs.withColumn(
        "clean_text", frames.remove_lines(F.col("text"), F.col("removed_lines"))
    )


def _find_frequent_lines(
    metrics: DataFrame, host_doc_counts: DataFrame, rules: QualityRules
) -> DataFrame:
    """Find each document's lines that exceed the host's document frequency limit. Only hashes are shuffled."""
    lines = metrics.select("row_key", "host", frames.salt("row_key"), F.inline("lines"))
    distinct_doc_lines = lines.select("host", "line_hash", "row_key", "salt").distinct()
    candidate_lines = (
        distinct_doc_lines.groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_docs"), frames.salt_bitmask())
        .filter(F.col("n_docs") > rules.free_docs)
    )
    # Add each host's document count as an extra row. Its `n_docs` is null, so the filter below drops it.
    with_host_counts = frames.checkpoint(
        candidate_lines.unionByName(host_doc_counts, allowMissingColumns=True)
    )
    limit = F.least(rules.max_host_share * F.max("count"), F.lit(rules.max_docs)).alias(
        "limit"
    )
    with_limit = frames.with_group_aggregates(
        with_host_counts, "host", [limit], spread_by="line_hash"
    )
    frequent_lines = with_limit.filter(F.col("n_docs") > F.col("limit"))
    return (
        lines.join(
            frames.explode_salts(frequent_lines),
            ["host", "line_hash", "salt"],
            "left_semi",
        )
        .select("row_key", "line_no", "line_words")
        .distinct()
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
            F.sum("line_words").alias("n_removed_words"),
        )
    )
