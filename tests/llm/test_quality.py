import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pacewright.llm.kernels import measures
from pacewright.llm.quality import QualityRules, apply_quality_rules
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

FOOTER = generate_text("footer", 60)
RULES = QualityRules(max_host_share=0.1, free_docs=2, max_docs=5)


def make_docs_with_shared_line(n_docs: int, of: int, host: str | None) -> list[tuple]:
    return [
        (
            host,
            (
                f"{generate_text((host, n), 70)}\nshared line"
                if n < n_docs
                else generate_text(n, 70)
            ),
        )
        for n in range(of)
    ]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        (
            "news",
            f"{generate_text(1, 80)}\nCopyright 2019  ACME\n\n{generate_text(2, 5)}",
        ),
        ("news", f"copyright 2020 acme\r\n{generate_text(3, 80)}"),
        ("news", f"\tCopyright 2021 Acme\n{generate_text(4, 80)}\nCopyright 2021 Acme"),
        ("elsewhere", f"{generate_text(5, 80)}\nCopyright 2019 ACME"),
        *[
            ("thin", f"{generate_text(n_words, n_words)}\n{FOOTER}")
            for n_words in (59, 60, 61)
        ],
        *[("echo", f"{generate_text(n, 80)}\nagain\nagain\nagain") for n in range(2)],
        *make_docs_with_shared_line(4, of=40, host="at share"),
        *make_docs_with_shared_line(5, of=40, host="over share"),
        *make_docs_with_shared_line(6, of=100, host="over count"),
        *make_docs_with_shared_line(3, of=3, host=None),
        *[
            (f"odd {n}", text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text("long", 300_000)])
        ],
    ]
    hosts, texts = map(list, zip(*rows))
    duplicates_df = make_documents(
        spark,
        [generate_text("twice", 60)] * 4,
        doc_id=[None] * 4,
        source=["repeated"] * 4,
    )
    result = apply_quality_rules(
        make_documents(spark, texts, source=hosts).union(duplicates_df), rules=RULES
    ).collect()
    return lambda host: sorted(
        (row for row in result if str(row.source).startswith(host)),
        key=lambda row: row[0] or 0,
    )


def test_lines_are_normalised_and_compared_per_host(judged):
    first, second, third = judged("news")
    assert [row.removed_lines for row in (first, second, third)] == [[1], [0], [0, 2]]
    assert first.clean_text == f"{generate_text(1, 80)}\n\n{generate_text(2, 5)}"
    assert (third.clean_text, third.n_removed_words, third.kept) == (
        generate_text(4, 80),
        6,
        True,
    )
    assert [row.clean_text == row.text for row in judged("elsewhere")] == [True]


def test_document_is_rejected_when_over_half_its_words_are_removed(judged):
    assert [(row.depleted, row.kept) for row in judged("thin")] == [
        (True, False),
        (False, True),
        (False, True),
    ]


@pytest.mark.parametrize(
    ("host", "losers"),
    [("at share", 0), ("over share", 5), ("over count", 6), ("None", 3)],
)
def test_boilerplate_threshold_scales_with_host_size(judged, host, losers):
    assert sum(bool(row.removed_lines) for row in judged(host)) == losers


def test_duplicate_lines_and_rows_count_once(judged):
    assert [(row.removed_lines, row.n_dup_lines) for row in judged("echo")] == [
        ([], 2)
    ] * 2
    assert [(row.removed_lines, row.kept) for row in judged("repeated")] == [
        ([], True)
    ] * 4


def test_edge_case_and_long_texts_are_fully_measured_and_unchanged(judged):
    assert len(judged("odd")) == len(EDGE_CASE_TEXTS) + 1
    for row in judged("odd"):
        assert plain.compute_text_metrics(row.text).items() <= row.asDict().items()
        assert (row.clean_text, row.kept) == (row.text, not row.base_failed)


@given(
    st.lists(st.none() | st.text("aAé😀#| \n\r", max_size=40), min_size=1, max_size=5)
)
def test_text_metrics_match_reference(texts):
    for text, row in zip(
        texts, measures.measure(pa.array(texts, pa.string())).to_pylist()
    ):
        word_counts = [
            len(plain.split_on_whitespace(line)) for line in (text or "").split("\n")
        ]
        actual = {line["line_no"]: line["line_words"] for line in row.pop("lines")}
        assert actual == {
            line_no: n_words for line_no, n_words in enumerate(word_counts) if n_words
        }
        assert row.items() <= plain.compute_text_metrics(text).items()
