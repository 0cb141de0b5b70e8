"""Tests for PII detection and redaction. All addresses, numbers and IDs are synthetic."""

import random

import pytest

from pacewright.llm.personal_data import (
    CANDIDATE_PATTERN,
    bootstrap,
    find_personal_data,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, get_executed_plan, table

RULE_CASES = [
    "😀é a@b.test+c@d.test, e@f@g.example.test. nobody@home",
    "1.2.3.4.5 256.1.1.1.1 0000000000010.0.0.255 1.2.3 99999999999.1.1.1",
    "4111 1111-1111 1111; 4111 1111 1111 1112; 4111 1111 1111 1111 1; 4111  1111 1111 1111",
    "+1 (555) 010-0199. or +1 555 0100 or +1234567890123456 or ++49 30 1234567-",
    "+30569309025904 and 10.0.0.1@example.test\ufeff ends",
]
LOCAL_NUMBERS = [f"555-01{n:02}" for n in range(12)]
CHAINED_DISCOVERY_TEXTS = [
    *[f"Call me at +1 555 010 {n:04}" for n in range(200)],
    *[f"CALL  me\nat {number}" for number in LOCAL_NUMBERS],
    *[f"电话：{number}" for number in [*LOCAL_NUMBERS, "0100 2000 30"]],
    "It was 555-0100, I think",
]
EMPLOYEE_ID_TEXTS = [f"badge EMP-{n:04}" for n in range(7)]
UNCHANGED_TEXTS = [
    # A single seed value cannot establish a pattern, no matter how often it is duplicated.
    *["invoice +1 555 999 0000"] * 50,
    "invoice 2024-000123",
    *[f"as of 2024-03-{day:02}" for day in range(1, 9)],
    "as of 192.168.100.200",
]
LONG_TEXTS = [
    "a" * 300_000 + " @",
    "7" * 300_000,
    "1 " * 150_000 + "x",
    "é 10.0.0.1, " * 20_000,
]


@pytest.fixture(scope="module")
def discoveries_and_rows(spark):
    rng = random.Random(6)
    fragments = [
        *"0123456789" * 3,
        *"....  --++()@@ab😀\n",
        "4111111111111111",
        "1.2.",
        "x@y.",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts = [
        *RULE_CASES,
        *CHAINED_DISCOVERY_TEXTS,
        *EMPLOYEE_ID_TEXTS,
        *UNCHANGED_TEXTS,
        *LONG_TEXTS,
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
    ]
    docs = make_documents(spark, texts, doc_id=[None] * len(texts))
    seeds = [
        *((text.split()[1], "staff") for text in EMPLOYEE_ID_TEXTS[:6]),
        (None, "staff"),
        ("2024-000123", None),
    ]
    discoveries = bootstrap(docs, table(spark, seeds, value="string", kind="string"))
    result_df = find_personal_data(docs, discoveries)
    rows = result_df.collect()
    assert len(rows) == len(texts)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    return discoveries, {row.text: row for row in rows}


@pytest.fixture(scope="module")
def found(discoveries_and_rows):
    return discoveries_and_rows[1]


def test_rule_based_spans_match_reference_implementation(found):
    for text in found.keys() - set(LONG_TEXTS[:3]):
        assert found[text].base_spans == plain.find_identifier_spans(text)
        assert set(found[text].base_spans) <= set(found[text].spans)
    assert [found[text].spans for text in LONG_TEXTS[:3]] == [[]] * 3


def test_bootstrap_discovers_identifiers_transitively_from_seeds(discoveries_and_rows):
    discoveries, rows_by_text = discoveries_and_rows
    assert rows_by_text["CALL  me\nat 555-0100"].spans == [("phone", 12, 20)]
    assert (
        rows_by_text["It was 555-0100, I think"].redacted_text
        == "It was <phone>, I think"
    )
    assert rows_by_text["电话：0100 2000 30"].redacted_text == "电话：<phone>"
    assert {rows_by_text[text].redacted_text for text in EMPLOYEE_ID_TEXTS} == {
        "badge <staff>"
    }

    patterns = {row.pattern: row for row in discoveries.patterns.collect()}
    assert (
        patterns["call me at <*>"].kind,
        patterns["call me at <*>"].n_instances,
    ) == ("phone", 212)
    (mention,) = discoveries.mentions.where(
        "round = 2 AND start = 3 AND `end` = 15"
    ).collect()
    assert mention.confidence == pytest.approx(12 * (200 / 213) / 14, abs=1e-5)


def test_contexts_with_few_seeds_add_no_spans(found):
    assert all(
        found[text].spans == found[text].base_spans
        for text in [*UNCHANGED_TEXTS, *EDGE_CASE_TEXTS]
    )


def test_redaction_replaces_exactly_the_detected_spans(found):
    assert found[RULE_CASES[-1]].redacted_text == "<phone> and <email>\ufeff ends"
    for text, row in found.items():
        parts, offset = [], 0
        for kind, start, end in row.spans:
            parts += [text[offset:start], f"<{kind}>"] * (start >= offset)
            offset = max(offset, end)
        assert row.redacted_text == (text and "".join(parts) + text[offset:])


def test_score_propagation_on_random_graph_matches_reference_implementation(spark):
    rng = random.Random(8)
    seeds = [f"user{n}@example.test" for n in range(60)] + [
        f"+1 555 010 {n:04}" for n in range(60)
    ]
    candidates = ["".join(rng.choices("12-x", k=12)).join("a1") for _ in range(25)]
    words = ["".join(rng.choices("abcdefgh", k=2)) for _ in range(60)]
    texts = [
        f"{rng.choice(words)} {rng.choice(seeds + candidates)} {rng.choice(words)}"
        for _ in range(300)
    ]
    rows = sorted(find_personal_data(make_documents(spark, texts)).collect())
    expected = plain.discover_spans(texts, CANDIDATE_PATTERN)
    assert [
        [span for span in row.spans if span not in row.base_spans] for row in rows
    ] == expected
    assert 10 < sum(map(bool, expected)) < sum(not row.base_spans for row in rows)
