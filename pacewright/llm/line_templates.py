"""Template-based line deduplication using a fixed-depth parse tree (after He et al., 2017).

The tree routes a line by its token count and then by its leading tokens. Within a leaf, the
tokens that most lines share at a position are constants, and the others are variable fields. They
are distinguished by aggregate counts rather than incremental insertion, so the result is independent
of line order and no leaf has to fit in a single task.

A line may also begin with a variable field, as in `ada wrote this post`, so each token count also has a
wildcard branch, which skips the leading tokens and routes by those that follow.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewright.llm import frames

WILDCARD = "<*>"
# An ASCII token with a digit, an at sign or a URL scheme: numbers, dates, ids and addresses.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])(?=[!-~]*?(?:[0-9@]|://))[!-~]++(?![^ ])"
# Other tokens may be whole sentences (Chinese has no spaces), so only their numbers are masked.
_NUMBER_PATTERN = r"\p{Nd}++"
_VARIABLE_PREFILTER_PATTERN = r"[\p{Nd}@/]"
# ASCII whitespace other than space and line feed.
_OTHER_WHITESPACE = "\t\v\f\r"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings for line template extraction.

    Attributes:
        leading_tokens: Number of tree levels below the token count.
        similarity: Minimum fraction of a line's tokens that its template must keep.
        min_constants: Minimum number of tokens a template must keep. Lines up to this length are
            only generalised by masking. The wildcard branch routes by this many tokens.
        min_docs: Minimum document count for a short line's template to count as recurring.
        max_local_tokens: Leaves with more tokens are aggregated across tasks. Does not affect results.
        max_short_tokens: Lines with more tokens are considered long.
        min_docs_long: Document count sufficient for a long line's template to count as recurring.
            It can be lower because documents do not share long lines by chance.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_constants: int = 4
    min_docs: int = 5
    max_local_tokens: int = 100_000
    max_short_tokens: int = 50
    min_docs_long: int = 2


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    count_copies: bool = False,
) -> DataFrame:
    """Add `clean_text`, without the lines from `find_recurring_lines`, and their line numbers, `removed_lines`.

    With `keep_first`, each template is kept in its first document, so one member of a near-duplicate
    cluster stays intact. A long line in fewer than `min_docs` documents is treated as content rather than
    boilerplate, and is always kept in the first of them. Identical texts get identical results, unless
    `count_copies` counts them separately. A null text stays null, and one with every line removed becomes empty.
    """
    lines = find_recurring_lines(docs, tree, count_copies)
    should_keep_first = F.lit(keep_first) | (F.col("n_docs") < tree.min_docs)
    dropped = lines.filter(~(should_keep_first & F.col("in_first_text")))
    removals = dropped.groupBy("row_key").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )
    joined = frames.join_results(
        docs, frames.checkpoint(removals), row_key=frames.row_key("doc_id", "text")
    )
    return joined.withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "clean_text": frames.remove_lines(F.col("text"), F.col("removed_lines")),
        }
    )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), count_copies: bool = False
) -> DataFrame:
    """Find every line whose template recurs across documents.

    Lines are split on `\\n` and tokens on ASCII whitespace; matching is case-sensitive. Blank lines have no
    template. Numbers and tokens that look like ids or addresses are masked first, unless the line has
    nothing else. Exact duplicates of a text count as one document, so they alone never make a line recur.
    With `count_copies`, each duplicate with a distinct id counts separately. Rows with the same id and text
    are deduplicated. If a line has a template in both branches, the one with more documents is used, with
    ties going to the leading-token branch.

    Returns `doc_id`, `row_key` (from id and text), `line_no` (zero-based), `template`, its `n_docs`, and
    `in_first_text`: whether this is the template's first document, ordered by id with nulls last.
    """
    doc_key = "row_key" if count_copies else "text_hash"
    n_docs = F.count_distinct(doc_key).alias("n_docs")
    lines = frames.checkpoint(_find_candidate_lines(docs, tree)).withColumn(
        "salt", frames.salt("row_key")
    )
    counts = lines.groupBy("shape_id").agg(
        n_docs, F.count("*").alias("n_lines"), frames.salt_bitmask()
    )
    shapes = lines.select(
        "shape_id", "leaf", "leaf_lines", "min_docs", "shape"
    ).dropDuplicates(["shape_id"])
    templates = _extract_templates(
        frames.checkpoint(shapes.join(counts.hint("merge"), "shape_id")), tree
    )
    # From here on, lines and templates are joined by id, so text is shuffled only if the caller selects it.
    templates = frames.checkpoint(
        templates.withColumn("template_id", F.xxhash64("template"))
    )
    matched = lines.join(frames.explode_salts(templates), ["shape_id", "salt"])
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", doc_key)).alias(
        "first"
    )
    recurring = frames.with_group_aggregates(
        matched,
        "template_id",
        [n_docs, F.min("min_docs").alias("needed"), first_doc],
        spread_by="row_key",
        having=F.col("n_docs") >= F.col("needed"),
    )
    rank_window = Window.partitionBy("row_key", "line_no").orderBy(
        F.desc("n_docs"), "in_wildcard_branch"
    )
    ranked = recurring.withColumn("choice", F.row_number().over(rank_window))
    return ranked.filter(F.col("choice") == 1).select(
        "doc_id",
        "row_key",
        "line_no",
        "template",
        "n_docs",
        (F.col("first")[doc_key] == F.col(doc_key)).alias("in_first_text"),
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per line and leaf, for leaves with enough lines to contain a recurring template.

    A wildcard-branch leaf is kept only if its lines differ in their leading tokens. Leaf sizes are counted
    by hash in a separate pass, which avoids shuffling and masking most prose.
    """
    keyed = docs.select(
        "doc_id",
        frames.row_key("doc_id", "text"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    lines = keyed.select(
        "*",
        F.posexplode(F.split(_normalise_whitespace("text"), "\n")).alias(
            "line_no", "line"
        ),
    )
    non_blank = (
        lines.drop("text")
        .withColumn("line", F.trim("line"))
        .filter(F.col("line") != "")
    )
    salted = _route_to_leaves(non_blank, tree).withColumn(
        "salt", frames.salt("doc_id", "text_hash")
    )
    is_valid_leaf = F.coalesce(F.min("skipped") < F.max("skipped"), F.lit(True)).alias(
        "exists"
    )
    n_lines = F.count("*").alias("leaf_lines")
    leaf_stats = salted.groupBy("leaf", "min_docs").agg(
        n_lines, frames.salt_bitmask(), is_valid_leaf
    )
    candidate_leaves = leaf_stats.filter(
        F.col("exists") & (F.col("leaf_lines") >= F.col("min_docs"))
    )
    masked = F.col("masked")
    shape = F.when(masked.rlike(r"[^<*> ]"), masked).otherwise(F.col("line"))
    return (
        frames.join_sieved(
            salted, candidate_leaves.select("leaf", "leaf_lines", "salts"), "leaf"
        )
        .withColumns(
            {
                "masked": _mask_variables(F.col("line")),
                "in_wildcard_branch": F.col("skipped").isNotNull(),
            }
        )
        .withColumn("shape", shape)
        .withColumn("shape_id", F.xxhash64("leaf", "shape"))
        .drop("line", "masked", "skipped")
    )


def _route_to_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Emit one row per `line` and branch, with its `leaf`, its `min_docs` and a hash of any `skipped` tokens.

    Token counts come from counting spaces and only the first few tokens are read, so no line is split.
    """
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    head = _mask_variables(
        F.substring_index("line", " ", tree.leading_tokens + tree.min_constants)
    )
    n_tokens = F.col("n_tokens")
    prefix = F.substring_index("head", " ", tree.leading_tokens)

    def build_branch(path: Column, skipped_hash: Column) -> Column:
        return F.struct(
            F.xxhash64(n_tokens, path).alias("leaf"), skipped_hash.alias("skipped")
        )

    primary = build_branch(prefix, F.lit(None).cast("long"))
    wildcard = build_branch(
        F.substr("head", F.length(prefix) + 1), F.xxhash64(n_tokens, prefix)
    )
    can_skip_prefix = n_tokens > max(tree.min_constants, tree.leading_tokens)
    return (
        lines.withColumns({"n_tokens": n_spaces + 1, "head": head})
        .select(
            "*",
            F.inline(
                F.when(can_skip_prefix, F.array(primary, wildcard)).otherwise(
                    F.array(primary)
                )
            ),
        )
        .withColumn("min_docs", _min_docs(n_tokens, tree))
        .drop("n_tokens", "head")
    )


def _extract_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Build a template for each distinct masked line from its highest-support tokens, including ties.

    A token's support is the number of lines in its leaf that have it in the same position. A line with
    too few frequent tokens cannot share a recurring template and is dropped. If a leaf contains only
    duplicates of one line, all tokens tie, so the line is its own template and need not be split.
    """
    is_only_shape = F.col("n_lines") == F.col("leaf_lines")
    singletons = shapes.filter(is_only_shape & (F.col("n_docs") >= F.col("min_docs")))
    frequent_tokens = _find_frequent_tokens(shapes.filter(~is_only_shape), tree)
    n_tokens = F.col("n_tokens")
    n_required = F.least(
        n_tokens,
        F.greatest(
            F.ceil(tree.similarity * n_tokens).cast("int"), F.lit(tree.min_constants)
        ),
    )
    min_support = F.get(F.sort_array("fields.support", asc=False), n_required - 1)
    constants = frames.let(
        min_support,
        lambda threshold: F.filter("fields", lambda field: field.support >= threshold),
    )

    def render_template(constants: Column) -> Column:
        def wildcards_before(position: Column, i: Column) -> Column:
            gap_start = F.coalesce(F.get(constants, i - 1).position + 1, F.lit(0))
            return F.repeat(F.lit(f"{WILDCARD} "), position - gap_start)

        parts = F.transform(
            constants,
            lambda field, i: F.concat(
                wildcards_before(field.position, i), field.token, F.lit(" ")
            ),
        )
        return F.rtrim(
            F.concat(
                F.array_join(parts, ""), wildcards_before(n_tokens, F.size(constants))
            )
        )

    template = frames.let(constants, render_template).alias("template")
    generalised = frequent_tokens.filter(F.size("fields") >= n_required).select(
        "shape_id", "salts", template
    )
    return generalised.unionByName(
        singletons.select("shape_id", "salts", F.col("shape").alias("template"))
    )


def _find_frequent_tokens(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Collect each line's `fields`: the tokens that meet the minimum support for a line of its length.

    Small leaves are repartitioned by leaf, then exploded and re-aggregated within a single task, so
    their individual tokens are never shuffled.
    """
    sized_shapes = shapes.withColumn("n_tokens", F.size(F.split("shape", " ")))
    is_small_leaf = F.col("leaf_lines") * F.col("n_tokens") <= tree.max_local_tokens
    support = F.sum("n_docs")
    min_support = _min_docs(F.col("n_tokens"), tree)
    is_frequent = F.col("support") >= F.col("needed")

    def explode_tokens(lines: DataFrame) -> DataFrame:
        tokens = lines.select(
            "*", F.posexplode(F.split("shape", " ")).alias("position", "token")
        )
        return tokens.withColumn("field", F.xxhash64("leaf", "position", "token"))

    def collect_fields(tokens: DataFrame, *partition_cols: str) -> DataFrame:
        fields = F.sort_array(
            F.collect_list(F.struct("position", "token", "support"))
        ).alias("fields")
        return (
            tokens.groupBy(*partition_cols, "shape_id", "salts", "n_tokens")
            .agg(fields)
            .drop(*partition_cols)
        )

    colocated_tokens = explode_tokens(
        sized_shapes.filter(is_small_leaf).repartition("leaf")
    )
    small_leaf_tokens = colocated_tokens.withColumn(
        "support", support.over(Window.partitionBy("field", "leaf"))
    )
    aggregates = [support.alias("support"), F.min(min_support).alias("needed")]
    large_leaf_tokens = frames.with_group_aggregates(
        explode_tokens(sized_shapes.filter(~is_small_leaf)),
        "field",
        aggregates,
        "shape_id",
        is_frequent,
    )
    small_leaf_tokens = small_leaf_tokens.withColumn("needed", min_support).filter(
        is_frequent
    )
    return collect_fields(small_leaf_tokens, "leaf").unionByName(
        collect_fields(large_leaf_tokens)
    )


def _min_docs(n_tokens: Column, tree: TemplateTree) -> Column:
    """Return the minimum document count for a template of this length to count as recurring."""
    min_docs_long = min(tree.min_docs_long, tree.min_docs)
    return F.when(n_tokens > tree.max_short_tokens, min_docs_long).otherwise(
        tree.min_docs
    )


def _normalise_whitespace(col_name: str) -> Column:
    """Collapse whitespace within each line to single spaces. Most texts need no change and skip the regex."""
    text = F.col(col_name)
    needs_normalising = reduce(
        or_, [text.contains(whitespace) for whitespace in ("  ", *_OTHER_WHITESPACE)]
    )
    normalised = F.regexp_replace(
        text, f"[ {_OTHER_WHITESPACE}]{{2,}}|[{_OTHER_WHITESPACE}]", " "
    )
    return F.when(needs_normalising, normalised).otherwise(text)


def _mask_variables(tokens: Column) -> Column:
    masked = F.regexp_replace(
        tokens, f"{_VARIABLE_TOKEN_PATTERN}|{_NUMBER_PATTERN}", WILDCARD
    )
    return F.when(tokens.rlike(_VARIABLE_PREFILTER_PATTERN), masked).otherwise(tokens)
