"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewright.llm import frames, spans


class Rule(NamedTuple):
    """An identifier's regex pattern and a validator applied to each full match."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(digits), ""),
            lambda x, i: F.when(i % 2 == 0, x).otherwise(
                F.translate(x, "0123456789", "0246813579")
            ),
        )
        checksum = F.aggregate(
            terms, F.lit(0), lambda acc, term: acc + term.cast("int")
        )
        return F.length(digits).between(14, 19) & (checksum % 10 == 0)

    return frames.let(_extract_digits(value), passes_luhn)


# The lookbehinds and possessive quantifiers do not affect what matches. They stop the regex engine from
# retrying at every position of a long alphanumeric run, and from overflowing the stack.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": Rule(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": Rule(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": Rule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}


def may_contain_identifier(text: Column) -> Column:
    """Check whether the text could contain an identifier. A cheap prefilter with no false negatives."""
    return text.rlike("[0-9@]")


def find_rule_spans(text: Column) -> Column:
    """Return the `kind`, `start` and `end` of each valid match. Substrings of invalid matches are not retried."""

    def find_valid_spans(kind: str, rule: Rule) -> Column:
        valid_matches = F.filter(
            spans.find_all(text, rule.pattern), lambda match: rule.is_valid(match.value)
        )
        return F.transform(
            valid_matches, lambda match: span(F.lit(kind), match.start, match["end"])
        )

    detected_spans = F.concat(
        *(find_valid_spans(kind, rule) for kind, rule in RULES.items())
    )
    return F.when(may_contain_identifier(text), sort_spans(detected_spans)).otherwise(
        F.array()
    )


def detect_kind(value: Column) -> Column:
    """Return the first identifier kind with a valid match in a short string, or null if there is none."""

    def has_valid_match(rule: Rule) -> Column:
        return F.exists(
            F.regexp_extract_all(value, F.lit(rule.pattern), 0), rule.is_valid
        )

    return F.coalesce(
        *(F.when(has_valid_match(rule), kind) for kind, rule in RULES.items())
    )


def span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def sort_spans(detected_spans: Column) -> Column:
    """Sort spans by start, then by kind: `RULES` order first, followed by any other kinds by name."""

    def with_sort_key(item: Column) -> Column:
        kind_order = F.array_position(F.array(*map(F.lit, RULES), item.kind), item.kind)
        return F.struct(
            item.start.alias("start"), kind_order.alias("place"), item.alias("span")
        )

    return F.sort_array(F.transform(detected_spans, with_sort_key))["span"]
