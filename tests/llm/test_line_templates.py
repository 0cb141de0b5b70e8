import random

import pytest

import corpus_pipeline
from pacewright.llm import frames, jobs
from pacewright.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

TREE = TemplateTree(min_docs=3)
# Synthetic authors, email addresses and page boilerplate.
NAMES = ["ada", "bo", "cy"]
POSTS = [
    f"Written by {name} for the {generate_text(name, 1)} section\n{generate_text(name, 30)}\n\n"
    f"2024-03-0{n}  mail {name}@example.test\r\n{n} {n}0 {n}00"
    for n, name in enumerate(NAMES)
]
BOILERPLATE_ONLY = "Written by di for the last section"
UNCHANGED_TEXTS = [
    *[f"only two documents have this\n{generate_text(n, 9)}" for n in range(2)],
    *[generate_text("copied", 20)] * 4,
    "said again and again\n" * 5,
    *[f"Written by {generate_text(n, 5)}" for n in range(4)],
    *EDGE_CASE_TEXTS,
]
LONG_LINE = generate_text("long", 20_000)
LONG_TEXTS = [f"{name}\n{LONG_LINE} {name}" for name in NAMES]


def test_drops_only_lines_matching_recurring_templates(spark):
    texts = [*POSTS, POSTS[0], BOILERPLATE_ONLY, *UNCHANGED_TEXTS, *LONG_TEXTS]
    rows = drop_recurring_lines(
        make_documents(spark, texts, doc_id=[None] * len(texts)), TREE
    ).collect()
    actual = {row.text: (row.removed_lines, row.clean_text) for row in rows}
    assert len(rows) == len(texts)
    for n, name in enumerate(NAMES):
        assert actual[POSTS[n]] == (
            [0, 3],
            f"{generate_text(name, 30)}\n\n{n} {n}0 {n}00",
        )
        assert actual[LONG_TEXTS[n]] == ([1], name)
    assert actual[BOILERPLATE_ONLY] == ([0], "")
    assert [actual[text] for text in UNCHANGED_TEXTS] == [
        ([], text) for text in UNCHANGED_TEXTS
    ]


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_keep_first_preserves_lines_in_first_document_and_its_duplicates(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = make_documents(spark, [*POSTS, POSTS[1]], doc_id=[None, 4, 5, 6])
    result_df = drop_recurring_lines(docs, TREE, keep_first=True).select(
        "doc_id", "removed_lines"
    )
    assert dict(result_df.collect()) == {None: [0, 3], 4: [], 5: [0, 3], 6: []}


@pytest.mark.parametrize(
    ("tree", "keep_first"),
    [(TemplateTree(), False), (TemplateTree(max_local_tokens=0), True)],
)
def test_long_line_in_two_or_more_documents_is_kept_only_in_first(
    spark, tree, keep_first
):
    long = generate_text("long", 51)
    short = generate_text("short", 50)
    prefix = generate_text("varied", 80)
    unshared = generate_text("own", 60)
    lines = [
        *[long] * 2,
        *[short] * 4,
        *[f"{prefix} {name}" for name in NAMES],
        f"{unshared}\n{unshared}",
    ]
    texts = [f"{generate_text(n, 9)}\n{line}" for n, line in enumerate(lines)]
    result_df = drop_recurring_lines(
        make_documents(spark, texts), tree, keep_first
    ).select("doc_id", "clean_text")
    assert dict(result_df.collect()) == dict(enumerate(texts)) | {
        n: generate_text(n, 9) for n in (1, 7, 8)
    }


@pytest.mark.parametrize("tree", [TemplateTree(), TemplateTree(max_local_tokens=0)])
def test_masks_variable_fields_at_line_start_and_within_tokens(spark, tree):
    names = [*NAMES, "di", "ed", "flo"]
    templates = {
        "发布于2024年3月{n}日，阅读量{n}85次": "发布于<*>年<*>月<*>日，阅读量<*>次",
        "第{wide}页": "第<*>页",
        "{name} wrote this post in the general section": "<*> wrote this post in the general section",
        "{name} {name}son left a comment on this page": "<*> <*> left a comment on this page",
        "Editor {name} approved this story": "Editor <*> approved this story",
    }
    unmatched_lines = "{name} {name}son said so too\n{name}说{n}次"
    page = "\n".join([*templates, unmatched_lines, "{own}"])
    texts = [
        page.format(n=n, wide="０１２３４５"[n], name=name, own=generate_text(n, 8))
        for n, name in enumerate(names)
    ]
    result_df = find_recurring_lines(make_documents(spark, texts), tree).select(
        "doc_id", "line_no", "template", "n_docs"
    )
    assert sorted(result_df.collect()) == [
        (n, *line, 6) for n in range(6) for line in enumerate(templates.values())
    ]


def test_frequent_and_rare_leading_tokens_share_one_template(spark):
    names = ["bo", *["ada"] * 5, "cy"]
    texts = [
        f"{generate_text(n, 9)}\n{name} wrote this post in the general section"
        for n, name in enumerate(names)
    ]
    result_df = drop_recurring_lines(
        make_documents(spark, texts), keep_first=True
    ).select("doc_id", "removed_lines")
    assert dict(result_df.collect()) == {n: [1] if n else [] for n in range(7)}


def test_tokenization_splits_only_on_runs_of_ascii_whitespace(spark):
    separators = [" ", "   ", "\t", " \v\f", "\r", "\u00a0"]
    texts = [
        sep.join([f"{generate_text(n, 9)}\n", "back", "to", "top", "\n", ""])
        for n, sep in enumerate(separators)
    ]
    result_df = find_recurring_lines(make_documents(spark, texts)).select(
        "doc_id", "line_no", "template"
    )
    assert sorted(result_df.collect()) == [(n, 1, "back to top") for n in range(5)]


def test_lines_in_unshared_leaves_are_not_shuffled(spark, work_done):
    texts = [
        f"{generate_text(n, 2000 + n)}\nall rights are kept by the authors"
        for n in range(100)
    ]
    docs = make_documents(spark, texts)
    metrics = work_done(
        lambda: find_recurring_lines(docs).select("doc_id", "line_no").collect()
    )
    assert metrics.bytes_shuffled < sum(map(len, texts)) / 10


def test_job_counts_exact_duplicates_and_pipeline_stage_keeps_them_identical(
    spark, tmp_path
):
    footer = generate_text("footer", 8)
    with_footer = [f"{generate_text(n, 9)}\n{footer}" for n in (0, 0, 0, 1, 1)]
    texts = [
        *[generate_text("five", 20)] * 5,
        *[generate_text("long", 51)] * 2,
        *with_footer,
        *[generate_text("four", 20)] * 5,
    ]
    # The last row duplicates the previous one, including its ID, so it does not count as a fifth document.
    rows = list(zip([*range(16), 15], texts))
    docs = make_documents(spark, texts, doc_id=[n for n, _ in rows])
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    cleaned_texts = dict.fromkeys([1, 2, 3, 4, 6], "") | {
        n: generate_text(n // 10, 9) for n in (8, 9, 10, 11)
    }
    job_df = jobs.deduplicated_lines(spark, str(tmp_path)).select("doc_id", "text")
    assert sorted(job_df.collect()) == [
        (n, cleaned_texts.get(n, text)) for n, text in rows
    ]
    stage_df = corpus_pipeline.drop_recurring_lines(spark, docs, str(tmp_path)).select(
        "doc_id", "text"
    )
    assert sorted(stage_df.collect()) == rows


@pytest.mark.parametrize(
    "tree", [TemplateTree(1, 0.5, 2, 4, max_local_tokens=100), TREE]
)
def test_templates_match_reference_implementation(spark, tree):
    rng = random.Random(4)

    def generate_line() -> str:
        return " ".join(
            rng.choices(
                ["a", "b", "c", "d", "7", "x9", "é1", "<*>"],
                [30, 9, 3, 2, 2, 1, 1, 1],
                k=rng.randint(0, 7),
            )
        )

    texts = ["\n".join(generate_line() for _ in range(4)) for _ in range(150)]
    expected = plain.find_line_templates(texts, tree)
    actual = (
        find_recurring_lines(make_documents(spark, texts), tree)
        .select("doc_id", "line_no", "template")
        .collect()
    )
    assert sorted(actual) == [
        (n, *line) for n, text in enumerate(texts) for line in expected[text].items()
    ]
    assert 100 < len(actual) < 500
