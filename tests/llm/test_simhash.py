import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pacewright.llm.kernels import hamming
from pacewright.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
    build_shard_masks,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    table,
)


def test_groups_match_brute_force_comparison(spark):
    words = generate_text("original", 800).split()
    sliding_windows = [
        " ".join(words[start : start + 700]) for start in range(0, 100, 2)
    ]
    texts = [
        *sliding_windows,
        sliding_windows[0].upper().replace(" ", "\n\t"),
        *EDGE_CASE_TEXTS,
        generate_text("long", 100_000),
    ]
    ids = random.Random(1).sample(range(-50, 50), len(texts))
    rows = find_near_duplicate_groups(
        make_documents(spark, texts, doc_id=ids)
    ).collect()

    fingerprints = dict(zip(ids, map(plain.fingerprint, texts)))
    roots = plain.components(
        ids,
        [
            (a, b)
            for a in ids
            for b in ids
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )
    assert sorted(row.doc_id for row in rows) == sorted(ids)
    for row in rows:
        assert (row.fingerprint % 2**64, row.component_id) == (
            fingerprints[row.doc_id],
            roots[row.doc_id],
        )
        assert row.group_size == list(roots.values()).count(row.component_id)
        assert row.is_first == (row.doc_id == row.component_id)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in "abcd")
    rows = [
        (None, a),
        (7, a),
        (5, a.upper()),
        (None, b),
        (None, b),
        (1, c),
        (1, c),
        (1, d),
        (3, None),
        (4, " "),
    ]
    ids, texts = map(list, zip(*rows))
    docs_df = make_documents(
        spark, texts, doc_id=ids, source=list(map(str, range(len(rows))))
    )
    deduplicated = [
        (row.doc_id, row.text) for row in drop_near_duplicates(docs_df).collect()
    ]
    assert sorted(deduplicated, key=str) == sorted(
        [(5, a.upper()), (None, b), (1, c), (1, d), (3, None)], key=str
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_splitting_skewed_shards_into_trees_preserves_components(
    spark, max_broadcast_bytes
):
    rng = random.Random(2)
    skewed = {rng.getrandbits(15) - 2**63 for _ in range(300)}
    uniform = [rng.getrandbits(63) for _ in range(100)]
    values = skewed | {value ^ 1 << rng.randrange(63) for value in uniform * 3}
    fingerprints_df = table(spark, [(value,) for value in values], fingerprint="int64")
    edges_df = find_fingerprint_edges(
        fingerprints_df,
        2,
        shard_size=16,
        tree_size=32,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert plain.components(values, edges_df.collect()) == plain.components(
        values, plain.find_hamming_pairs(values, 2)
    )
    assert "BroadcastHashJoin" in get_executed_plan(edges_df) or not max_broadcast_bytes


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.integers(0, 2),
    st.sampled_from([0, 10**6, 10**12]),
)
def test_at_least_one_mask_excludes_all_differing_bits(bits, slack, n_fingerprints):
    diff_mask = sum(1 << bit for bit in bits)
    assert any(
        mask & diff_mask == 0
        for mask in build_shard_masks(n_fingerprints, len(bits) + slack, 1024)
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "widths"), [(10**9, [21, 21, 22]), (10**11, [32] * 6)]
)
def test_masks_widen_to_keep_shards_within_target_size(n_fingerprints, widths):
    assert [
        (mask % 2**64).bit_count()
        for mask in build_shard_masks(n_fingerprints, 2, 1024)
    ] == widths


def test_multi_block_masks_preserve_components(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(200)]
    values = {
        (centre ^ sum(1 << bit for bit in rng.sample(range(64), 6))) - 2**63
        for centre in centres * 3
    }
    assert len(build_shard_masks(len(values), 10, shard_size=1)) > 11
    edges_df = find_fingerprint_edges(
        table(spark, [(value,) for value in values], fingerprint="int64"), 10, 1
    )
    assert plain.components(values, edges_df.collect()) == plain.components(
        values, plain.find_hamming_pairs(values, 10)
    )


@given(
    st.sets(st.integers(-200, 200) | st.integers(-(2**63), 2**63 - 1), min_size=1),
    st.integers(0, 4),
)
def test_tree_search_finds_exactly_the_pairs_within_radius(values, radius):
    nodes, edges = hamming.build_tree(np.array(list(values), np.int64))
    pairs = nodes[hamming.search_tree(nodes, edges, nodes, radius)].T.tolist()
    assert sorted(nodes) == sorted(values)
    assert sorted((a, b) for a, b in pairs if a < b) == sorted(
        plain.find_hamming_pairs(values, radius)
    )


@given(
    st.lists(st.none() | st.text("aBÉ \n ", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_fingerprints_match_reference(texts, width):
    actual = hamming.fingerprints(pa.array(texts, pa.string()), width).to_pylist()
    assert [value % 2**64 for value in actual] == [
        plain.fingerprint(text, width) for text in texts
    ]
