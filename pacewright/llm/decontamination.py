"""Benchmark decontamination with an FM-index per shard of the training text."""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.kernels import fm_index

_SPANS_SCHEMA = "array<struct<start_word: long, stop_word: long, start_byte: long, stop_byte: long>>"
_MATCHES_SCHEMA = (
    f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 1 << 21,
    block_bytes: int = 1 << 23,
    drop_rejoined: bool = False,
) -> DataFrame:
    """Find every n-gram of `window` words that a document shares with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than `window` is a single n-gram; an item with no words matches nothing. Each task splits its
    documents into shards, then indexes and searches one shard at a time, so no text is shuffled.

    Args:
        docs: The training documents.
        benchmark: Items with `item_id` and `text`. Rows sharing an id form one item. Items with a
            null id are matched but omitted from `item_ids`.
        window: N-gram size in words.
        min_hit_percent: Minimum percentage of matched words that marks a document as contaminated.
        shard_bytes: Bytes of text per index. A longer document is indexed without splitting.
        block_bytes: Maximum bytes per broadcast block, excluding its largest item. For a larger
            benchmark the shard indexes are checkpointed and searched once per block, with the same result.
        drop_rejoined: Drop rows whose `clean_text` contains a new match, formed by the text on both
            sides of a removed span. Only modified texts are searched again.

    Adds `n_words`; `spans`, the merged matches as half-open word and UTF-8 byte ranges; `n_hit`, the
    number of words in those spans; `item_ids`, sorted as strings; `contaminated`; and `clean_text`, the
    text with the spans removed, or null if the text is null.
    """
    n_blocks, blocks = _broadcast_blocks(benchmark, block_bytes)
    if n_blocks == 1:
        (block,) = blocks

        # Run both searches in one UDF, as a second UDF would need another Python worker per task.
        def build_kernel():
            search = fm_index.WindowSearch(*block.value, window)
            return search.unless_rejoined if drop_rejoined else search

        with_matches = frames.with_struct_fields(
            docs, frames.text_udf(build_kernel, _MATCHES_SCHEMA, shard_bytes)("text")
        )
    else:
        with_matches = _with_block_matches(docs, blocks, window, shard_bytes)

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop_word - span.start_word,
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    annotated = with_matches.withColumn("n_hit", n_hit).withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": is_contaminated,
            "clean_text": _remove_spans(F.col("text"), F.col("spans")),
        }
    )
    if not drop_rejoined:
        return annotated
    if n_blocks == 1:
        return annotated.filter(F.col("n_words").isNotNull())
    modified_text = F.when(F.size("spans") > 0, F.col("clean_text"))
    cleaned_docs = annotated.select(
        "doc_id", modified_text.alias("text"), F.struct("*").alias("row")
    )
    rechecked = find_contamination(
        cleaned_docs, benchmark, window, min_hit_percent, shard_bytes, block_bytes
    )
    return rechecked.filter(F.col("n_hit") == 0).select("row.*")


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run `find_contamination` with `options` and return uncontaminated rows with no match in `clean_text`.

    Drops contaminated documents, along with the few where removing a span creates a new matching n-gram,
    as happens when one benchmark item is quoted inside another.
    """
    return find_contamination(docs, benchmark, drop_rejoined=True, **options).filter(
        ~F.col("contaminated")
    )


def _broadcast_blocks(
    benchmark: DataFrame, block_bytes: int
) -> tuple[int, Iterator[Broadcast]]:
    """Hash-partition the items into size-checked blocks, and return the block count and lazy broadcasts."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))

    def get_block_id(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def has_oversized_block(n_blocks: int) -> bool:
        sizes = items.groupBy(get_block_id(n_blocks)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        return not sizes.filter(F.col("size") > block_bytes).isEmpty()

    def broadcast_block(block_id: int) -> Broadcast:
        rows = items.filter(get_block_id(n_blocks) == block_id).collect()
        columns = [row.item_id for row in rows], [row.text for row in rows]
        return benchmark.sparkSession.sparkContext.broadcast(columns)

    n_blocks = 1
    while has_oversized_block(n_blocks):
        n_blocks *= 2
    return n_blocks, map(broadcast_block, range(n_blocks))


def _with_block_matches(
    docs: DataFrame, blocks: Iterator[Broadcast], window: int, shard_bytes: int
) -> DataFrame:
    """Index each shard once, search it per block, and merge each document's results (at most one per block)."""
    join_key = frames.row_key("doc_id", "text")
    matches_col = frames.unique_column_name(docs, "_matches")
    build_indexes = partial(fm_index.stored_shards, shard_bytes=shard_bytes)
    texts = docs.select(join_key, "text")
    shards = frames.checkpoint(
        texts.mapInArrow(build_indexes, "row_keys array<binary>, shard binary")
    )

    def search_block(block: Broadcast) -> DataFrame:
        matches = shards.mapInArrow(
            lambda batches: fm_index.search_stored_shards(
                batches, fm_index.WindowSearch(*block.value, window)
            ),
            f"row_key binary, matches {_MATCHES_SCHEMA}",
        )
        checkpointed = frames.checkpoint(matches.distinct())
        block.unpersist()
        return checkpointed

    def flatten_field(field: str) -> Column:
        return F.coalesce(F.flatten(F.col(matches_col)[field]), F.array())

    all_matches = reduce(DataFrame.union, map(search_block, blocks))
    doc_matches = all_matches.groupBy("row_key").agg(
        F.collect_list("matches").alias(matches_col)
    )
    with_word_counts = docs.withColumn(
        "n_words", frames.text_udf(lambda: fm_index.word_counts, "long")("text")
    )
    merged = {
        "spans": frames.let(F.sort_array(flatten_field("spans")), _merge_spans),
        "item_ids": flatten_field("item_ids"),
    }
    return (
        frames.join_results(with_word_counts, doc_matches, row_key=join_key)
        .withColumns(merged)
        .drop(matches_col)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlaps in sorted spans. With stops also sorted, a start at or after the previous stop marks a gap."""
    stops = F.sort_array(
        F.transform(spans, lambda span: span.dropFields("start_word", "start_byte"))
    )

    def merge_overlaps(stops: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i).start_word >= F.get(stops, i - 1).stop_word, F.lit(True)
            )

        return F.zip_with(
            F.filter(spans, lambda _, i: has_gap_before(i)),
            F.filter(stops, lambda _, i: has_gap_before(i + 1)),
            lambda span, stop: span.withField("stop_word", stop.stop_word).withField(
                "stop_byte", stop.stop_byte
            ),
        )

    return frames.let(stops, merge_overlaps)


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.stop_byte, F.lit(0).cast("long"))
        stops = F.array_append(spans.start_byte, F.length(text_bytes).cast("long"))
        segments = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substr(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(segments, "")

    return F.when(
        F.size(spans) > 0, frames.let(text.cast("binary"), concat_unmatched)
    ).otherwise(text)
