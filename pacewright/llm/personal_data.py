"""PII detection by bootstrapping from seeds (after Agichtein and Gravano, 2000), without Python UDFs.

Every string that looks like an identifier is an instance, and those matching a rule in `identifiers` are
seeds. An instance is linked to its lexical patterns: the words before it, the word after it, and its own
shape. Iterative joins then score this graph. A pattern whose instances are mostly known is trusted, and
the other instances of a trusted pattern become known in turn:

    call me at +1 555 010 0199     seeds make `call me at <*>` a phone number pattern,
    call me at 555-0142            which finds a number that no rule matches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm import frames, identifiers, spans

PLACEHOLDER = "<*>"
SHAPE_PREFIX = "shape: "

# A candidate is a token of six or more characters that mixes letters with digits or an at sign, or a
# number of seven or more digits in any grouping.
_CODE_PATTERN = (
    r"(?<![\w.%+@-])(?=[\w.%+-]*?[0-9@])(?=[\w.%+@-]*?[A-Za-z])\w[\w.%+@-]{4,}\w"
)
_NUMBER_PATTERN = r"(?<![0-9])\+?\(?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+"
CANDIDATE_PATTERN = f"{_CODE_PATTERN}|{_NUMBER_PATTERN}"
# Chinese is written without spaces, so each Han character is treated as a word.
_WORD_PATTERN = r"(?:\p{IsHan}|[\p{L}&&\P{IsHan}]++)"
_SEPARATOR_PATTERN = r"\P{L}{0,4}+"
# Context window on each side of an instance, and the maximum instance length for a shape pattern.
_CONTEXT_CHARS = 64
# Scores are fixed-point integers (millionths), so their sums do not depend on row order.
_MAX_CONFIDENCE = 1_000_000


@dataclass(frozen=True)
class BootstrapResult:
    """Patterns and mentions discovered by bootstrapping a corpus.

    Attributes:
        patterns: Each trusted `pattern` with its dominant `kind`, `confidence` and `n_instances`.
        mentions: Each occurrence of a known instance that no rule matches: `doc_id`, `row_key` (from id and
            text), `start`, `end`, `kind`, `confidence`, and the `round` that found it (0 for supplied seeds).
    """

    patterns: DataFrame
    mentions: DataFrame


def find_personal_data(
    docs: DataFrame, bootstrap_result: BootstrapResult | None = None
) -> DataFrame:
    """Add PII spans and redacted text, running `bootstrap` on `docs` unless a result is supplied.

    - `base_spans`: the `kind`, `start` and exclusive `end`, in code points, of all rule matches;
    - `spans`: rule matches plus discovered spans, also sorted by start and then by kind;
    - `redacted_text`: the text with each span replaced by `<kind>`; overlapping spans share one tag.

    A null or empty text has no spans and is left unchanged.
    """
    temp_col = frames.unique_column_name(docs, "_discovered")
    discovered_spans = F.collect_set(
        identifiers.span(F.col("kind"), F.col("start"), F.col("end"))
    ).alias(temp_col)
    spans_per_doc = (
        (bootstrap_result or bootstrap(docs))
        .mentions.groupBy("row_key")
        .agg(discovered_spans)
    )
    with_rule_spans = docs.withColumn(
        "base_spans", identifiers.find_rule_spans(F.col("text"))
    )
    all_spans = identifiers.sort_spans(
        F.concat("base_spans", F.coalesce(temp_col, F.array()))
    )
    return (
        frames.join_results(
            with_rule_spans, spans_per_doc, row_key=frames.row_key("doc_id", "text")
        )
        .withColumn("spans", all_spans)
        .withColumn("redacted_text", spans.mask_spans(F.col("text"), F.col("spans")))
        .drop(temp_col)
    )


def bootstrap(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    max_rounds: int = 4,
) -> BootstrapResult:
    """Learn patterns from the seeds in all documents and use them to discover more identifiers.

    A pattern's confidence is the sum of its instances' scores divided by (instance count + 1). Seeds
    score 1. Any other instance scores 0 until it matches a trusted pattern, then keeps the confidence its
    best pattern had in that round, so confidence decays with distance from the seeds. It takes the most
    common kind for its shape, falling back to that pattern's kind; ties go to the last kind by name.

    Instances are distinct strings, so duplicate texts or numbers add no evidence. Nothing is found when
    there are no seeds, as in an empty table. Only instance hashes are shuffled and stored.

    Args:
        docs: The corpus.
        seeds: Additional known identifiers, as `value` and `kind`. Rows with a null are ignored.
        min_confidence: Minimum confidence for a pattern to be trusted.
        max_rounds: Maximum number of pattern hops from a seed to an instance, which limits semantic drift.
    """
    mentions = frames.checkpoint(_extract_mentions(docs))
    edges = frames.checkpoint(
        mentions.select(
            F.explode("patterns").alias("pattern"),
            "instance",
            "kind",
            frames.salt("row_key"),
        )
        .groupBy("pattern", "instance", "kind")
        .agg(frames.salt_bitmask().alias("mention_salts"))
    )
    # Both patterns and instances can be hot keys, so a join on one is salted by the other.
    pattern_edges = edges.select("pattern", "instance", frames.salt("instance"))
    instance_edges = edges.withColumn("salt", frames.salt("pattern"))
    n_instances = F.count("*").alias("n_instances")
    pattern_sizes = frames.checkpoint(
        pattern_edges.groupBy("pattern").agg(n_instances, frames.salt_bitmask())
    )
    instances = frames.checkpoint(_seed_instances(instance_edges, seeds))

    is_trusted = F.col("confidence") >= round(min_confidence * _MAX_CONFIDENCE)
    patterns = _score_patterns(instance_edges, instances, pattern_sizes)
    for round_no in range(1, max_rounds + 1):
        instances = frames.checkpoint(
            _promote_instances(instances, pattern_edges, patterns, is_trusted, round_no)
        )
        if instances.filter(F.col("round") == round_no).count() == 0:
            break
        patterns = _score_patterns(instance_edges, instances, pattern_sizes)

    confidence = (F.col("confidence") / _MAX_CONFIDENCE).alias("confidence")
    discovered = instances.filter(F.col("round").isNotNull()).select(
        "instance", "kind", confidence, "round", F.col("mention_salts").alias("salts")
    )
    mention_spans = mentions.select(
        "doc_id", "row_key", "start", "end", "instance", frames.salt("row_key")
    )
    return BootstrapResult(
        patterns.filter(is_trusted).select(
            "pattern", "kind", confidence, "n_instances"
        ),
        frames.join_groups(mention_spans, discovered, "instance").drop("instance"),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each candidate's span, `instance` hash and `patterns`, plus its `kind` if a rule matches."""
    text, value = F.col("text"), F.col("value")

    def extract_words(context: Column, pattern: str) -> Column:
        return F.regexp_substr(
            F.regexp_replace(frames.lower_ascii(context), r"\s+", " "), F.lit(pattern)
        )

    before = F.right("before", F.lit(_CONTEXT_CHARS))
    after = F.left("after", F.lit(_CONTEXT_CHARS))
    shape = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]", "9")
    patterns = F.array(
        *(
            F.concat(
                extract_words(
                    before, rf"(?:{_WORD_PATTERN}{_SEPARATOR_PATTERN}){{{count}}}\z"
                ),
                F.lit(PLACEHOLDER),
            )
            for count in (1, 2, 3)
        ),
        F.concat(
            F.lit(PLACEHOLDER),
            extract_words(after, rf"\A{_SEPARATOR_PATTERN}{_WORD_PATTERN}"),
        ),
        F.when(F.length(value) <= _CONTEXT_CHARS, F.concat(F.lit(SHAPE_PREFIX), shape)),
    )
    candidate_docs = docs.filter(identifiers.may_contain_identifier(text)).select(
        "doc_id", frames.row_key("doc_id", text), text
    )
    return candidate_docs.select(
        "doc_id", "row_key", F.inline(spans.find_all(text, CANDIDATE_PATTERN))
    ).select(
        "doc_id",
        "row_key",
        "start",
        "end",
        F.xxhash64(value).alias("instance"),
        identifiers.detect_kind(value).alias("kind"),
        F.array_compact(patterns).alias("patterns"),
    )


def _seed_instances(instance_edges: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Return one row per instance. Only seeds get `kind` and `confidence`; supplied seeds also get `round`."""
    instances = instance_edges.groupBy("instance", "kind").agg(
        frames.salt_bitmask(), F.bit_or("mention_salts").alias("mention_salts")
    )
    supplied_kind = F.lit(None)
    if seeds is not None:
        grouped_seeds = seeds.filter(F.col("value").isNotNull()).groupBy(
            F.xxhash64("value").alias("instance")
        )
        instances = instances.join(
            grouped_seeds.agg(F.max("kind").alias("given")), "instance", "left"
        )
        supplied_kind = F.col("given")
    kind = F.coalesce("kind", supplied_kind)
    return instances.select(
        "instance",
        "salts",
        "mention_salts",
        F.when(kind.isNotNull(), _MAX_CONFIDENCE).cast("long").alias("confidence"),
        F.when(F.col("kind").isNull() & supplied_kind.isNotNull(), 0).alias("round"),
        kind.alias("kind"),
    )


def _score_patterns(
    instance_edges: DataFrame, instances: DataFrame, pattern_sizes: DataFrame
) -> DataFrame:
    """Compute the `confidence` and `kind` of every pattern that has a known instance."""
    known_instances = frames.explode_salts(
        instances.filter(F.col("confidence").isNotNull())
    )
    return (
        instance_edges.select("pattern", "instance", "salt")
        .join(known_instances, ["instance", "salt"])
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("votes"))
        .groupBy("pattern")
        .agg(
            F.sum("votes").alias("support"),
            F.max(F.struct("votes", "kind"))["kind"].alias("kind"),
        )
        .join(pattern_sizes, "pattern")
        .withColumn("confidence", F.expr("support div (n_instances + 1)"))
    )


def _promote_instances(
    instances: DataFrame,
    pattern_edges: DataFrame,
    patterns: DataFrame,
    is_trusted: Column,
    round_no: int,
) -> DataFrame:
    """Assign a kind, confidence and round number to the unknown instances of trusted patterns."""
    is_shape = ~F.col("pattern").contains(PLACEHOLDER)
    candidates = (
        pattern_edges.join(
            frames.explode_salts(patterns.filter(is_trusted | is_shape)),
            ["pattern", "salt"],
        )
        .groupBy("instance")
        .agg(
            F.max(F.when(is_trusted, F.col("confidence"))).alias("new_confidence"),
            F.max(F.struct(is_shape, "confidence", "kind"))["kind"].alias("new_kind"),
        )
        .filter(F.col("new_confidence").isNotNull())
    )
    is_new = F.col("kind").isNull() & F.col("new_kind").isNotNull()
    return instances.join(candidates, "instance", "left").select(
        "instance",
        "salts",
        "mention_salts",
        F.coalesce("confidence", "new_confidence").alias("confidence"),
        F.when(is_new, round_no).otherwise(F.col("round")).alias("round"),
        F.coalesce("kind", "new_kind").alias("kind"),
    )
