import numpy as np
import pytest

from pacewright.llm.kernels import bloom
from pacewright.llm.language import identify_language, train_filters
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def filters(spark):
    labelled = [
        (lang, generate_text(n, 100, lang)) for lang in SYLLABLES for n in range(30)
    ]
    # Add synthetic bad records: a wrong label, a missing label and missing texts.
    labelled += [
        ("de", generate_text("wrong", 50)),
        (None, "xyzzy qwrtp"),
        ("en", None),
        ("mute", ""),
    ]
    langs, texts = map(list, zip(*labelled))
    return train_filters(make_documents(spark, texts, lang=langs))


def test_training_skips_labels_without_text_and_orders_largest_language_first(filters):
    assert (filters.languages[0], sorted(filters.languages)) == (
        "ru",
        ["de", "en", "fr", "ru"],
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, filters):
    cases = [
        (lang, generate_text(("new", n_words), n_words, lang))
        for lang in SYLLABLES
        for n_words in (3, 30, 50_000)
    ]
    result_df = identify_language(
        make_documents(spark, [text for _, text in cases]), filters
    )
    assert "Exchange" not in get_executed_plan(result_df)
    for doc_id, row in collect_by_id(result_df).items():
        assert row.lang_pred == cases[doc_id][0]
        assert 0.5 < row.margin <= row.score <= 1


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(spark, filters):
    mixed_text = f"{generate_text(1, 2000)} {generate_text(2, 5000, 'fr')}"
    text = generate_text("case", 20)
    rows = collect_by_id(
        identify_language(
            make_documents(
                spark, [mixed_text, text, text.upper().replace(" ", "!\n7 ")]
            ),
            filters,
        )
    )
    assert rows[0].lang_pred == "fr"
    assert rows[1].score == rows[2].score


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_largest_language(
    spark, filters
):
    texts = [None, "", " \n", "12 + 3", "😀 — ½", "x", "日本語の文章"]
    rows = collect_by_id(identify_language(make_documents(spark, texts), filters))
    assert [(rows[n].lang_pred, rows[n].score) for n in range(7)] == [
        ("und", 0)
    ] * 5 + [("ru", 0)] * 2


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents(
        spark, ["some words"] * 2, doc_id=[None, None], lang=[None, None]
    )
    assert [
        row.lang_pred for row in identify_language(docs, train_filters(docs)).collect()
    ] == ["und"] * 2


def test_rejects_model_exceeding_broadcast_limit(spark):
    with pytest.raises(ValueError, match="too large"):
        train_filters(make_documents(spark, ["some words"]), slot_bits=30)


def test_containment_corrects_for_false_positives_in_saturated_bloom_filters():
    rng = np.random.default_rng(0)
    grams_per_filter = [rng.integers(0, 2**32, size) for size in [*[1000] * 9, 30_000]]
    filters = [bloom.build_filter(grams, slot_bits=16) for grams in grams_per_filter]
    rates = np.array([bloom.false_positive_rate(bits) for bits in filters])
    query_grams = np.append(
        np.repeat(grams_per_filter[8], 6), rng.integers(0, 2**32, 14_000)
    )

    def compute_containment(false_positive_rates: np.ndarray) -> np.ndarray:
        offsets = np.array([0, len(query_grams)])
        return bloom.estimate_containment(
            query_grams, offsets, bloom.build_bit_planes(filters), false_positive_rates
        )[0]

    assert compute_containment(np.zeros(10)).argmax() == 9
    assert compute_containment(rates) == pytest.approx([*[0] * 8, 0.3, 0], abs=0.03)
