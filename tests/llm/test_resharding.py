import itertools
import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pacewright.llm.resharding import infer_layout, read_shards, reshard, load_layout
from pacewright.llm.transfers import Arc, min_cost_flow, place_blocks, plan_transfers
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def write_and_read_parquet(spark, base_dir, files: dict[str, list]):
    for name, texts in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        columns = {
            "doc_id": pa.nulls(len(texts), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        pq.write_table(pa.table(columns), base_dir / name)
    return spark.read.parquet(str(base_dir))


def make_ten_byte_texts(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{n:08}" for n in range(count)]


def collect_texts_by_shard(spark, layout) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(read_shards(spark, layout).collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.text)
    return shards


def size(texts: list) -> int:
    return sum(len((text or "").encode()) + 1 for text in texts)


def test_moves_only_overflow_and_rewrites_only_affected_file(spark, tmp_path):
    a = make_ten_byte_texts("a", 50)
    b = make_ten_byte_texts("b", 50)
    c = make_ten_byte_texts("c", 20)
    files = {"part=0/a [1]%20.parquet": a, "part=0/b.parquet": b, "part=1/c.parquet": c}
    old_layout = infer_layout(
        write_and_read_parquet(spark, tmp_path / "old", files), shard="part"
    )
    new_layout = reshard(spark, old_layout, [700, 300, 200], str(tmp_path / "new"))
    assert collect_texts_by_shard(spark, new_layout) == {
        0: a + b[:20],
        1: c + b[20:30],
        2: b[30:],
    }
    assert [file in new_layout.files for file in old_layout.files] == [
        True,
        False,
        True,
    ]
    assert collect_texts_by_shard(spark, old_layout) == {0: a + b, 1: c}

    assert (
        reshard(spark, new_layout, [700, 300, 999], str(tmp_path / "unneeded"))
        == new_layout
    )
    assert not list(tmp_path.glob("unneeded/**/*.parquet"))


def test_duplicates_are_colocated_unless_they_would_skew_shards(spark, tmp_path):
    hot_text = generate_text("hot", 20)
    rare_text = generate_text("pair", 20)
    files = {
        f"{file}.parquet": [
            *(generate_text((file, n), n % 40) for n in range(200)),
            *[hot_text] * 100,
            rare_text,
            *EDGE_CASE_TEXTS,
        ]
        for file in range(6)
    }
    files["0.parquet"].append(generate_text("long", 3000))
    old_layout = infer_layout(write_and_read_parquet(spark, tmp_path / "old", files))
    shards = collect_texts_by_shard(
        spark,
        reshard(spark, old_layout, 4, str(tmp_path / "new"), keep_copies_together=True),
    )
    assert Counter(itertools.chain(*shards.values())) == Counter(
        itertools.chain(*files.values())
    )
    sizes = [size(shards[shard]) for shard in range(4)]
    assert max(sizes) - min(sizes) < 200
    assert sum(rare_text in texts for texts in shards.values()) == 1
    assert (
        sum(hot_text in texts for texts in shards.values())
        == math.ceil(size([hot_text] * 600) / max(sizes))
        > 1
    )


def test_colocating_duplicates_moves_whole_rows_and_reuses_unaffected_files(
    spark, tmp_path
):
    # Both duplicates fit in either shard, so only one of them has to move.
    files = {
        "part=0/a.parquet": make_ten_byte_texts("a", 20),
        "part=0/b.parquet": ["copy", *make_ten_byte_texts("b", 20)],
        "part=1/c.parquet": [*make_ten_byte_texts("c", 20), "copy", None],
    }
    old_layout = infer_layout(
        write_and_read_parquet(spark, tmp_path / "old", files), shard="part"
    )
    new_layout = reshard(
        spark,
        old_layout,
        [500, 500],
        str(tmp_path / "new"),
        keep_copies_together=True,
        n_blocks=1,
    )
    shards = collect_texts_by_shard(spark, new_layout)
    assert Counter(itertools.chain(*shards.values())) == Counter(
        itertools.chain(*files.values())
    )
    assert sorted(texts.count("copy") for texts in shards.values()) == [0, 2]
    assert [file in new_layout.files for file in old_layout.files] in (
        [True, True, False],
        [True, False, True],
    )


def test_group_within_capacity_is_not_split_and_partition_columns_are_preserved(
    spark, tmp_path
):
    def make_texts(prefix: str) -> list[str]:
        return [*make_ten_byte_texts(prefix, 230), *["same text"] * 20]

    files = {
        "lang=de/a.parquet": ["a"],
        **{f"lang=en/{name}.parquet": make_texts(name) for name in "bcde"},
    }
    old_layout = infer_layout(write_and_read_parquet(spark, tmp_path / "old", files))
    reshard(spark, old_layout, 8, str(tmp_path / "new"), keep_copies_together=True)

    new_session = spark.newSession()
    new_layout = load_layout(new_session, str(tmp_path / "new"))
    rows = read_shards(new_session, new_layout).collect()
    expected = Counter((name[5:7], text) for name in files for text in files[name])
    assert (
        Counter((row.lang, row.text) for row in rows) == expected
        and old_layout.files[0] in new_layout.files
    )
    assert len({row.shard for row in rows if row.text == "same text"}) == 1
    assert set(Counter(row.shard for row in rows).values()) == {125, 126}


@pytest.mark.parametrize("filler", [0, 3000], ids=["large groups", "small groups"])
def test_colocating_duplicates_minimises_bytes_moved(spark, tmp_path, filler):
    duplicate_counts = {
        "x" * 9: (1, 4, 2),
        "y" * 19: (3, 0, 2),
        "z" * 4: (1, 1, 5),
        "w": (0, 2, 1),
    }
    old_shards = [
        [
            text
            for text in duplicate_counts
            for _ in range(duplicate_counts[text][shard])
        ]
        for shard in range(3)
    ]
    files = {
        f"part={n}/a.parquet": [*texts, *make_ten_byte_texts(str(n), filler)]
        for n, texts in enumerate(old_shards)
    }
    old_layout = infer_layout(
        write_and_read_parquet(spark, tmp_path / "old", files), shard="part"
    )
    capacity = 10 * filler + 110
    shards = collect_texts_by_shard(
        spark, reshard(spark, old_layout, [capacity] * 3, str(tmp_path / "new"), True)
    )

    def count_bytes_moved(assignment: dict[str, int]) -> float:
        sizes = [
            size(
                [
                    text
                    for texts in old_shards
                    for text in texts
                    if assignment[text] == n
                ]
            )
            for n in range(3)
        ]
        moved_texts = [
            text
            for shard, texts in enumerate(old_shards)
            for text in texts
            if assignment[text] != shard
        ]
        return size(moved_texts) if max(sizes) <= 110 else math.inf

    placements = {
        (text, shard)
        for shard, texts in shards.items()
        for text in texts
        if text in duplicate_counts
    }
    min_bytes = min(
        count_bytes_moved(dict(zip(duplicate_counts, targets)))
        for targets in itertools.product(range(3), repeat=4)
    )
    assert (len(placements), count_bytes_moved(dict(placements))) == (4, min_bytes)


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 10}, [4, 5])


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=4, max_size=4), min_size=4, max_size=4
    )
)
def test_min_cost_flow_finds_optimal_assignment(costs):
    assignment_arcs = [
        Arc(f"from {i}", f"to {j}", 1, costs[i][j]) for i in range(4) for j in range(4)
    ]
    terminal_arcs = [
        arc
        for i in range(4)
        for arc in (Arc("source", f"from {i}", 1), Arc(f"to {i}", "sink", 1))
    ]
    flows = min_cost_flow(assignment_arcs + terminal_arcs, "source", "sink")
    min_cost = min(
        sum(costs[i][j] for i, j in enumerate(permutation))
        for permutation in itertools.permutations(range(4))
    )
    assert (
        flows[16:],
        sum(arc.cost * flow for arc, flow in zip(assignment_arcs, flows)),
    ) == ([1] * 8, min_cost)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50)), min_size=1),
    st.integers(1, 8),
    st.integers(1, 9),
)
def test_transfers_are_minimal_and_shards_overflow_by_less_than_one_block(
    blocks, n_shards, headroom
):
    old_shards, sizes = zip(*blocks)
    totals = {
        src: sum(size for shard, size in blocks if shard == src) for src in old_shards
    }
    capacity = sum(sizes) // n_shards + headroom
    plan = plan_transfers(totals, [capacity] * n_shards)
    overflow = sum(
        max(total - capacity * (src < n_shards), 0) for src, total in totals.items()
    )
    assert sum(plan.values()) == sum(sizes)
    assert (
        sum(n_bytes for (src, dst), n_bytes in plan.items() if src != dst) == overflow
    )

    new_shards = place_blocks(old_shards, sizes, [capacity] * n_shards)
    for shard in range(n_shards):
        assert (
            sum(n_bytes for (_, dst), n_bytes in plan.items() if dst == shard)
            <= capacity
        )
        assert sum(
            size for dst, size in zip(new_shards, sizes) if dst == shard
        ) < capacity + max(*sizes, 1)
