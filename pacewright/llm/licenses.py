"""Licence detection with a positional index of rare words, using only built-in DataFrame functions.

The index is built from the notices alone and embedded in the query plan, so a scan is a single pass
over the texts without a shuffle.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.license_notices import BASE_PHRASES, NOTICES, Notice

# Limits the size of the index, which is sent to every task as part of the query plan.
MAX_NOTICE_WORDS = 100_000
# Every ASCII character except digits and lower-case letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: long>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, words: array<string>, weights: array<double>,
    phrases: array<struct<offset: int, words: array<string>>>
>>"""


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    min_score: float = 0.75,
    max_shift: int = 3,
) -> DataFrame:
    """Find the licence notices in each text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every rare
    licence word in a text is looked up in the index. When a template's postings agree on a start position,
    the template is verified: all of its key phrases and an IDF-weighted fraction `min_score` of its
    words must match, each within `max_shift` words of its expected position. Adds:

    - `n_words`: the word count;
    - `base_matches`: the zero-based `start_word` and `label` of each base phrase occurrence;
    - `notices`: the `start_word`, `label` and `score` of each verified notice;
    - `labels`: the sorted, distinct labels from both;
    - `score`: 1 if a base phrase matches, otherwise the best notice score, or 0 if there is none.

    A null or empty text has no words, matches or labels. Overlapping notices are all listed.
    """
    templates, postings = build_index(notices)

    def scan(words: Column) -> Column:
        starts = _find_candidate_starts(words, postings, len(templates))
        verified = F.transform(
            starts,
            lambda start: _verify_candidate(
                words, start, _typed_literal(templates, _TEMPLATES_SCHEMA), max_shift
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_phrase_matches(words, base_phrases).alias("base_matches"),
            F.filter(verified, lambda notice: notice.score >= min_score).alias(
                "notices"
            ),
        )

    words = F.array_remove(
        F.split(frames.lower_ascii(F.coalesce("text", F.lit(""))), _SEPARATOR_PATTERN),
        "",
    )
    labels = F.sort_array(F.array_union("base_matches.label", "notices.label"))
    score = F.coalesce(
        F.when(F.size("base_matches") > 0, 1.0),
        F.array_max("notices.score"),
        F.lit(0.0),
    )
    return frames.with_struct_fields(docs, frames.let(words, scan)).withColumns(
        {"labels": labels, "score": score}
    )


def build_index(notices: Sequence[Notice]) -> tuple[list[dict], dict[str, list[dict]]]:
    """Build the notice templates and the postings (template and offset) for their rare words.

    IDF is computed over licences, so a licence with many notice variants does not make its words common.
    Each template is indexed by the two highest-IDF words of its rarest key phrase. Since that phrase is
    required for a match, the index has no false negatives.
    """
    notice_words = [_tokenize(notice.text) for notice in notices]
    if sum(map(len, notice_words)) > MAX_NOTICE_WORDS:
        raise ValueError(
            f"the notices may have {MAX_NOTICE_WORDS} words in all; scan for the others apart"
        )
    label_words = {
        (notice.label, word)
        for notice, words in zip(notices, notice_words)
        for word in words
    }
    frequencies = Counter(word for _, word in label_words)
    n_licenses = len({notice.label for notice in notices})
    idf = {
        word: math.log(1 + n_licenses / frequency)
        for word, frequency in frequencies.items()
    }

    def find_rarest_pair(offset: int, words: list[str]) -> list[tuple[float, int, int]]:
        return sorted(
            (idf[word], len(word), position)
            for position, word in enumerate(words, offset)
        )[-2:]

    templates, postings = [], defaultdict(list)
    for template_id, (notice, words) in enumerate(zip(notices, notice_words)):
        phrases = [
            {"offset": _find_phrase_offset(phrase, words), "words": phrase}
            for phrase in map(_tokenize, notice.key_phrases)
        ]
        rarest_pairs = [
            find_rarest_pair(**phrase) for phrase in phrases if len(phrase["words"]) > 1
        ]
        if not rarest_pairs:
            raise ValueError(
                f"a {notice.label} notice needs a key phrase of at least two words"
            )
        for *_, offset in max(rarest_pairs):
            postings[words[offset]].append({"template": template_id, "offset": offset})
        total_idf = sum(idf[word] for word in words)
        weights = [idf[word] / total_idf for word in words]
        templates.append(
            {
                "label": notice.label,
                "words": words,
                "weights": weights,
                "phrases": phrases,
            }
        )
    return templates, postings


def _find_candidate_starts(
    words: Column, postings: dict[str, list[dict]], n_templates: int
) -> Column:
    """Return the (`template`, `start`) candidates on which two postings agree, ordered by position."""
    index = _typed_literal(postings, _POSTINGS_SCHEMA)

    def encode_votes(word: Column, position: Column) -> Column:
        votes = F.transform(
            index[word],
            lambda posting: (position - posting.offset) * n_templates
            + posting.template,
        )
        return F.when(word.isin(*postings), votes)

    def decode_vote(vote: Column) -> Column:
        template = F.pmod(vote, F.lit(n_templates))
        start = F.floor(vote / n_templates)
        return F.struct(
            template.cast("int").alias("template"), start.cast("int").alias("start")
        )

    words_to_scan = F.when(F.arrays_overlap(words, F.map_keys(index)), words).otherwise(
        F.array()
    )
    votes = F.sort_array(
        F.flatten(F.array_compact(F.transform(words_to_scan, encode_votes)))
    )
    matching_votes = frames.let(
        votes,
        lambda votes: F.filter(votes, lambda vote, i: vote == F.get(votes, i + 1)),
    )
    return F.transform(matching_votes, decode_vote)


def _verify_candidate(
    words: Column, candidate: Column, templates: Column, max_shift: int
) -> Column:
    """Score a candidate against its template. The notice's `score` is null if a key phrase is missing."""
    template = templates[candidate.template]

    def matches_near(phrase: Column, offset: Column) -> Column:
        positions = F.sequence(
            candidate.start + offset - max_shift, candidate.start + offset + max_shift
        )
        return F.exists(
            positions,
            lambda i: F.when(
                i >= 0, F.slice(words, i + 1, F.size(phrase)) == phrase
            ).otherwise(False),
        )

    matched_weights = F.transform(
        template.words,
        lambda word, i: matches_near(F.array(word), i).cast("int")
        * template.weights[i],
    )
    score = F.round(
        F.aggregate(matched_weights, F.lit(0.0), lambda total, weight: total + weight),
        6,
    )
    has_key_phrases = F.forall(
        template.phrases, lambda phrase: matches_near(phrase.words, phrase.offset)
    )
    return F.struct(
        F.greatest(candidate.start, F.lit(0)).cast("long").alias("start_word"),
        template.label.alias("label"),
        F.when(has_key_phrases, score).alias("score"),
    )


def _find_phrase_matches(words: Column, phrase_labels: Mapping[str, str]) -> Column:
    phrase_records = [
        {"words": _tokenize(phrase), "label": label}
        for phrase, label in phrase_labels.items()
    ]

    def find_matches(phrase: Column) -> Column:
        def match_at(word: Column, position: Column) -> Column:
            window = F.slice(words, position + 1, F.size(phrase.words))
            match = F.struct(
                position.cast("long").alias("start_word"), phrase.label.alias("label")
            )
            return F.when((word == phrase.words[0]) & (window == phrase.words), match)

        words_to_scan = F.when(
            F.forall(phrase.words, lambda word: F.array_contains(words, word)), words
        )
        return F.array_compact(
            F.transform(words_to_scan.otherwise(F.array()), match_at)
        )

    phrases = _typed_literal(
        phrase_records, "array<struct<words: array<string>, label: string>>"
    )
    return F.sort_array(F.flatten(F.transform(phrases, find_matches)))


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in re.split(_SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]


def _find_phrase_offset(phrase: list[str], words: list[str]) -> int:
    for offset in range(len(words)):
        if words[offset : offset + len(phrase)] == phrase:
            return offset
    raise ValueError(f"the key phrase {' '.join(phrase)!r} is not part of its notice")


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
