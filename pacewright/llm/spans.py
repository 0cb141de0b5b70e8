"""Find and replace text spans using only column functions. Offsets are zero-based, in code points.

Spark returns regex matches without their positions, and each character-based substring is linear in the
text length. These functions work around both, so runtime stays roughly linear even with many spans.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewright.llm.frames import let


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has a `start`, an exclusive `end`, a `value`, and the text `before` and `after` it up to
    the adjacent matches. Null text yields an empty array.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, Column.__add__), build_match)

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans, which must be sorted by start, with `<kind>`. Overlapping spans share the first tag."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def get_unmasked_text(i: Column, stop: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            # The decoder strips one byte-order mark, so prepend one to preserve any in the text itself.
            chunk = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substr(utf32, 4 * start + 1, 4 * (stop - start)),
            )
            return F.when(stop >= start, F.decode(chunk, "UTF-32"))

        parts = F.transform(
            spans,
            lambda span, i: F.concat(
                get_unmasked_text(i, span.start), F.lit("<"), span.kind, F.lit(">")
            ),
        )
        return F.concat(
            F.array_join(parts, ""), get_unmasked_text(F.size(spans), F.length(text))
        )

    # UTF-32 uses four bytes per code point, so slices can be located without scanning the text.
    masked = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: build_masked_text(utf32, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers with a Hillis-Steele scan (1986)."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(values, scan)
