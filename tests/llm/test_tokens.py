import random

import pytest
import tiktoken
from pyspark.errors import PythonException

from pacewright.llm.jobs import load_production_ranks
from pacewright.llm.kernels.bpe import SPLIT_PATTERN
from pacewright.llm.tokens import decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    get_executed_plan,
    generate_text,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_matches_tiktoken(spark, texts: list[str | None], ranks: dict[bytes, int]):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    result_df = decode(
        encode(make_documents(spark, texts, doc_id=[None] * len(texts)), ranks), ranks
    )
    assert "Exchange" not in get_executed_plan(result_df)
    rows = result_df.collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.token_ids == reference_encoding.encode_ordinary(
            row.text or ""
        ), row.text[:100]
        assert row.decoded == (row.text or "").encode()


def test_matches_tiktoken_on_prose_edge_cases_and_long_words(spark):
    rng = random.Random(0)
    # Random strings that mix every kind of whitespace with letters, digits and contractions.
    alphabet = [*"ab1.'é日😀\x1c    \n\t\r\x85\xa0   　«’", "'s", "'ll"]
    random_texts = ["".join(rng.choices(alphabet, k=30)) for _ in range(500)]
    long_words = [
        " " + "a" * 200_000,
        "x" + "ab" * 999,
        "=" * 1001,
        " " * 5000 + "x",
        generate_text(0, 900).replace(" ", ""),
    ]
    multilingual_texts = [generate_text(lang, 500, lang) for lang in SYLLABLES]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_words,
        *multilingual_texts,
        *multilingual_texts,
        "<|endoftext|>",
        generate_text("long", 400_000),
    ]
    assert_matches_tiktoken(spark, texts, load_production_ranks())


def test_matches_tiktoken_with_ties_and_out_of_order_ranks(spark):
    rng = random.Random(1)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)
    )
    ranks = BYTE_RANKS | {
        token: 256 + i for i, token in enumerate([*merged_tokens, b"xyz"])
    }
    words = [
        "".join(rng.choices("ab", k=length)) for length in [*range(1, 100), 500, 2000]
    ]
    assert_matches_tiktoken(spark, [*words, "aaaaa", "xyz", "xyzx"], ranks)


def test_matches_tiktoken_when_suffix_determines_prefix_merges(spark):
    # Every bigram is unique and has a lower rank than the one before it.
    word = "".join(
        first + second
        for first in "ABCDEFGH"
        for second in "abcdefghijklmnopqrstuvwxyz"
    )
    pairs = [word[i : i + 2].encode() for i in reversed(range(len(word) - 1))]
    ranks = BYTE_RANKS | {pair: 256 + i for i, pair in enumerate(pairs)}
    assert_matches_tiktoken(spark, [word, word[:-1]], ranks)


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    assert (
        decode(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"), BYTE_RANKS)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode(spark.sql("SELECT array(97, 256) AS token_ids"), BYTE_RANKS).collect()


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="every byte"):
        encode(make_documents(spark, []), {b"a": 0})
