import pytest

from pacewright.llm.scoring import (
    adaptive_score,
    score_documents,
    train_ppm,
    train_unigrams,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table

TRAINING_TEXTS = [
    *(generate_text(n, 200) for n in range(10)),
    "Abracadabra",
    "abracadabra",
    None,
    "",
]
UNSEEN_TEXTS = [
    generate_text("new", 200),
    generate_text("foreign", 200, "de"),
    generate_text("long", 100_000),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def models(spark):
    training_df = make_documents(spark, TRAINING_TEXTS)
    return {
        "words": train_unigrams(training_df),
        "ppm": train_ppm(training_df, order=3),
    }


@pytest.mark.parametrize("max_broadcast_keys", [1, 2000])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, models, max_broadcast_keys
):
    texts = [*TRAINING_TEXTS, *UNSEEN_TEXTS, TRAINING_TEXTS[0]]
    docs_df = make_documents(spark, texts, doc_id=[None] * len(texts))
    rows = score_documents(docs_df, models, max_broadcast_keys).collect()
    reference_unigram = plain.UnigramModel(TRAINING_TEXTS)
    reference_ppm = plain.PPMModel(TRAINING_TEXTS, order=3)
    assert (len(rows), models["words"].train_tokens) == (
        len(texts),
        reference_unigram.total,
    )
    for row in rows:
        assert row.words[:3] == pytest.approx(
            reference_unigram.score(row.text), rel=1e-9
        )
        assert row.ppm.log10p == pytest.approx(reference_ppm.score(row.text), rel=1e-9)
    bits_per_token = {row.text: row.ppm.bits / row.ppm.n_tokens for row in rows}
    assert (
        bits_per_token[TRAINING_TEXTS[0]]
        < bits_per_token[UNSEEN_TEXTS[0]]
        < 3
        < 6
        < bits_per_token[UNSEEN_TEXTS[1]]
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_adaptive_scores_match_bytewise_reference(spark, order):
    varied = generate_text("varied", 400)
    repetitive = generate_text("spam", 4) * 100
    texts = [
        varied,
        varied,
        repetitive,
        generate_text("long", 6000, "ru"),
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        make_documents(spark, texts)
        .select("text", adaptive_score("text", order).alias("ppm"))
        .collect()
    )
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.ppm.log10p == pytest.approx(
            plain.adaptive_log10p(row.text, order), rel=1e-9
        )
    bits_per_token = {row.text: row.ppm.bits / row.ppm.n_tokens for row in rows}
    assert (
        bits_per_token[repetitive]
        < bits_per_token[varied]
        < bits_per_token[None]
        == bits_per_token[""]
        == 8
    )
    assert (
        make_documents(spark, []).select(adaptive_score("text", order)).collect() == []
    )


def test_ppm_escape_probabilities_match_hand_computed_values(spark):
    # In "abac" + EOS, "a" is followed by b and c. Escaping has probability 2 / (2 + 2) and excludes both
    # from the order-0 context (a twice; b, c and EOS once each), leaving 3 symbol counts and 4 escape counts.
    model = train_ppm(make_documents(spark, ["abac"]), order=1)
    expected = {
        int.from_bytes(bigram): probability
        for bigram, probability in [
            (b"ab", 1 / 4),
            (b"aa", 1 / 2 * 2 / 7),
            (b"az", 1 / 2 * 4 / 7 / 252),
            (b"za", 2 / 9),
        ]
    }
    actual = model.log_probabilities(
        table(spark, [(key,) for key in expected], key="int64")
    ).collect()
    assert {key: 10**log10p for key, log10p in actual} == pytest.approx(expected)


def test_models_trained_on_empty_corpus_have_no_known_tokens(spark):
    empty_df = make_documents(spark, [])
    models = {"words": train_unigrams(empty_df), "ppm": train_ppm(empty_df)}
    row = score_documents(make_documents(spark, ["é b"]), models).first()
    assert row.words[:3] == (3, 0, 0)
    assert (row.ppm.n_tokens, row.ppm.n_known, row.ppm.bits) == pytest.approx(
        (5, 0, 40)
    )


def test_rejects_ppm_order_that_overflows_key(spark):
    with pytest.raises(ValueError, match="order"):
        train_ppm(make_documents(spark, []), order=7)
