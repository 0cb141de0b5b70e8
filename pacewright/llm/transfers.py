"""Plan data transfers for resizing shards, using only sizes and never row data."""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow, using successive shortest paths."""
    # Residual arc 2i is the forward direction of arc i, and 2i + 1 is its reverse.
    heads = [end for arc in arcs for end in (arc.head, arc.tail)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    residual = [amount for arc in arcs for amount in (arc.capacity, 0)]
    outgoing = defaultdict(list)
    for arc in range(len(heads)):
        outgoing[heads[arc ^ 1]].append(arc)

    def get_distance_via(arc: int) -> tuple[int, int]:
        cost, hops = distances[heads[arc ^ 1]]
        return cost + costs[arc], hops + 1

    def push_flow(node: Hashable, amount: float) -> float:
        if node == sink:
            return amount
        while admissible_arcs[node]:
            arc = admissible_arcs[node][0]
            if residual[arc] and (
                pushed := push_flow(heads[arc], min(amount, residual[arc]))
            ):
                residual[arc] -= pushed
                residual[arc ^ 1] += pushed
                return pushed
            admissible_arcs[node].popleft()
        return 0

    while True:
        distances, queue = {source: (0, 0)}, deque([source])
        while queue:
            for arc in outgoing[queue.popleft()]:
                if residual[arc] and get_distance_via(arc) < distances.get(
                    heads[arc], (math.inf,)
                ):
                    distances[heads[arc]] = get_distance_via(arc)
                    queue.append(heads[arc])
        if sink not in distances:
            return residual[1::2]
        admissible_arcs = {
            node: deque(
                arc
                for arc in outgoing[node]
                if distances.get(heads[arc]) == get_distance_via(arc)
            )
            for node in distances
        }
        while push_flow(source, math.inf):
            pass


def plan_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return the bytes assigned to each (old, new) shard pair, minimising the bytes that change shard.

    Keeping data in place is free and all moves cost the same, so every route shares one transit node
    and the network grows linearly rather than quadratically with the number of shards.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError(
            f"{sum(sizes.values())} bytes do not fit into a capacity of {sum(capacities)}"
        )
    old_shards = sorted(sizes)
    new_shards = range(len(capacities))
    in_place_arcs = {
        old: Arc(("old", old), ("new", old), sizes[old])
        for old in old_shards
        if old in new_shards
    }
    send_arcs = {
        old: Arc(("old", old), "transit", sizes[old], cost=1) for old in old_shards
    }
    receive_arcs = {
        new: Arc("transit", ("new", new), capacities[new]) for new in new_shards
    }
    arcs = [*in_place_arcs.values(), *send_arcs.values(), *receive_arcs.values()]
    arcs += [Arc("source", ("old", old), sizes[old]) for old in old_shards]
    arcs += [Arc(("new", new), "sink", capacities[new]) for new in new_shards]
    flows = dict(zip(arcs, min_cost_flow(arcs, "source", "sink")))

    plan = {(old, old): flows[arc] for old, arc in in_place_arcs.items() if flows[arc]}
    demands = deque(
        [new, flows[arc]] for new, arc in receive_arcs.items() if flows[arc]
    )
    for old, arc in send_arcs.items():
        remaining = flows[arc]
        while remaining:
            plan[old, demands[0][0]] = amount = min(remaining, demands[0][1])
            remaining -= amount
            demands[0][1] -= amount
            if not demands[0][1]:
                demands.popleft()
    return plan


def place_blocks(
    old_shards: Sequence[int], sizes: Sequence[int], capacities: Sequence[int]
) -> list[int]:
    """Return each block's new shard, following `plan_transfers` as closely as whole blocks allow.

    Large blocks are placed first. The rest keep their order, so a shard's last files are moved rather
    than part of every file. A shard may exceed its capacity by less than the size of its last block.
    """
    shard_sizes = Counter()
    for old, size in zip(old_shards, sizes):
        shard_sizes[old] += size
    quotas = defaultdict(dict)
    free_space = np.array(capacities, np.int64)
    reserved = np.zeros(len(capacities), np.int64)
    for (old, new), amount in plan_transfers(shard_sizes, capacities).items():
        quotas[old][new] = amount
        reserved[new] += amount * (old == new)

    def select_fallback_shard(size: int) -> int:
        eligible = np.flatnonzero(free_space >= size)
        return int(
            eligible[np.argmax((free_space - reserved)[eligible])]
            if len(eligible)
            else free_space.argmax()
        )

    large_block_threshold = max(capacities) // 1024
    assignments = [0] * len(sizes)
    for block in sorted(
        range(len(sizes)), key=lambda block: -max(sizes[block], large_block_threshold)
    ):
        old, size = old_shards[block], sizes[block]
        candidates = [
            new
            for new, quota in quotas[old].items()
            if size <= min(quota, free_space[new])
        ]
        assignments[block] = new = (
            candidates[0] if candidates else select_fallback_shard(size)
        )
        free_space[new] -= size
        if candidates:
            quotas[old][new] -= size
            reserved[new] -= size * (old == new)
    return assignments


def select_fewest_shards(
    size: int, row_size: int, size_by_shard: Mapping[int, int], free_space: np.ndarray
) -> list[int]:
    """Return the fewest shards that fit a group of equal-sized rows, or all shards if it cannot fit.

    Ties go to the shard that already holds the most of the group, then to the one with the most free space.
    """
    usable_space = np.maximum(free_space, 0) // row_size * row_size
    existing_sizes = np.zeros(len(free_space), np.int64)
    existing_sizes[list(size_by_shard)] = list(size_by_shard.values())
    ranked_shards = np.lexsort(
        (-free_space, -existing_sizes, -np.minimum(usable_space, size))
    )
    return ranked_shards[
        : np.searchsorted(np.cumsum(usable_space[ranked_shards]), size) + 1
    ].tolist()


def assign_chunks_to_shards(
    old_shards: Sequence[int],
    sizes: Sequence[int],
    shards: Sequence[int],
    free_space: np.ndarray,
) -> list[int]:
    """Assign each chunk to one of `shards`, preferring its old shard. Updates `free_space` in place."""
    assignments = [0] * len(sizes)
    allowed = set(shards)
    for chunk in sorted(
        range(len(sizes)), key=lambda chunk: old_shards[chunk] not in allowed
    ):
        old, size = old_shards[chunk], sizes[chunk]
        # Fill shards sequentially to keep adjacent chunks together.
        candidates = (
            shard
            for shard in ([old] if old in allowed else []) + [*shards]
            if free_space[shard] >= size
        )
        assignments[chunk] = new = next(candidates, shards[free_space[shards].argmax()])
        free_space[new] -= size
    return assignments
