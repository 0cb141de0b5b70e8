from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pacewright.llm import importance
from pacewright.llm.kernels.bit_planes import LogRatioPlanes
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    table,
)


@given(
    st.lists(st.integers(-40_000, 40_000), min_size=130, max_size=130),
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 129), st.integers(1, 700))),
)
def test_bit_sliced_sums_are_exact(log_ratios, feature_counts):
    text_ids, buckets, counts = np.array(feature_counts, np.int64).reshape(-1, 3).T
    sums = LogRatioPlanes(np.array(log_ratios)).sums(
        np.repeat(text_ids, counts), np.repeat(buckets, counts), n_texts=5
    )
    expected = [
        sum(
            log_ratios[bucket] * n
            for text_id, bucket, n in feature_counts
            if text_id == i
        )
        for i in range(5)
    ]
    assert sums.tolist() == expected


@pytest.mark.parametrize(
    ("max_words", "target"),
    [(1, []), (3, [generate_text("wanted", 300), "a a one", None])],
)
def test_weights_match_reference_implementation(spark, max_words, target):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        "a " * 70_000,
        *[generate_text("wanted", 30)] * 2,
    ]
    docs = make_documents(spark, texts)
    model = importance.fit_log_ratios(docs, make_documents(spark, target), max_words)
    weighted_df = importance.compute_importance_weights(docs, model)
    assert "Exchange" not in get_executed_plan(weighted_df)
    actual = [(row.n_features, row.weight) for row in sorted(weighted_df.collect())]
    assert actual == plain.importance_weights(texts, target, max_words)


def test_ties_and_duplicates_get_consecutive_ranks_without_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # The weights cancel the Gumbel noise so the scores are known: 5 for the first two IDs, 0 for the rest.
    ids = [70, 71, *range(20), *[30] * 100, None, 50]
    rows = [
        (n, 19 if n == 70 else 20, 5 * (n in (70, 71)) - plain.gumbel_noise(n))
        for n in ids
    ]
    weighted_df = table(
        session, rows[::-1], doc_id="int64", n_words="int64", weight="int64"
    )

    actual = (
        importance.weighted_sample(weighted_df, percent=99)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    ranked = sorted((row.rank, row.doc_id) for row in actual if row.rank)
    assert ranked == list(enumerate(ids[1:-2], start=1)) and len(actual) == len(ids)
    assert max(Counter(row.task for row in actual).values()) < 50


def test_resample_is_biased_towards_target_distribution(spark):
    langs = ["de"] * 40 + ["en"] * 160
    docs = make_documents(
        spark, [generate_text(n, 60, lang) for n, lang in enumerate(langs)], lang=langs
    )
    model = importance.fit_log_ratios(
        docs, make_documents(spark, [generate_text("target", 100_000, "de")])
    )
    sample = importance.resample(docs, model).collect()
    assert sorted(row.rank for row in sample) == list(range(1, 21))
    assert all(row.text == generate_text(row.doc_id, 60, row.lang) for row in sample)
    assert sum(row.lang == "de" for row in sample) >= 10
