import random

from pacewright.llm.components import connected_components
from tests.llm import plain
from tests.llm.corpus import table


def test_handles_chains_hubs_cycles_self_loops_and_nulls(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(1500, spoke) for spoke in range(1000, 2000) if spoke != 1500],
        *[tuple(rng.sample(range(-300, -100), 2)) for _ in range(100)],
        *[
            (2**63 - 1, -(2**63)),
            (5000, 5001),
            (5001, 5002),
            (5002, 5000),
            (5000, 5001),
        ],
    ]
    ignored_edges = [(7000, 7000), (7001, None), (None, None)]
    actual = connected_components(
        table(spark, edges + ignored_edges, source="int64", target="int64")
    ).collect()
    assert sorted(actual) == sorted(
        plain.components({node for edge in edges for node in edge}, edges).items()
    )
