"""SimHash fingerprints (Charikar, 2002) and BK-tree search by Hamming distance (Burkhard and Keller, 1973)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacewright.llm.kernels import text

# Edges are encoded as parent * _FAN_OUT + distance. Hamming distances range from 0 to 64.
_FAN_OUT = 65
_QUERY_BATCH_SIZE = 512


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as the bitwise majority of its word shingle hashes. Tied bits are 0."""
    words = text.Words(pc.ascii_lower(texts))
    joined, word_offsets = words.joined()
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    start_words = text.concat_ranges(words.offsets[:-1], n_shingles)
    stop_bytes = word_offsets[start_words + np.repeat(widths, n_shingles)] - 1
    hashes = text.xxhash64_slices(joined, word_offsets[start_words], stop_bytes)

    nonempty_texts = np.flatnonzero(n_shingles)
    hash_offsets = text.lengths_to_offsets(n_shingles)[nonempty_texts]
    simhashes = np.zeros(len(texts), np.int64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, hash_offsets)
        simhashes[nonempty_texts] |= (
            2 * bit_counts > n_shingles[nonempty_texts]
        ).astype(np.int64) << bit
    return pa.array(simhashes)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree from distinct fingerprints, one level at a time.

    Returns the nodes in breadth-first order and the sorted edges, where edge i points to node i + 1.
    """
    nodes, edges = values[:1], np.empty(0, np.int64)
    pending = values[1:]
    parents = np.zeros(len(values) - 1, np.int64)
    while len(pending):
        edge_keys = parents * _FAN_OUT + _hamming_distances(pending, nodes[parents])
        new_edges, inserted, branches = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + branches, inserted)
        nodes = np.append(nodes, pending[inserted])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, inserted)
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> np.ndarray:
    """Return the query and node indices of all pairs within Hamming distance `radius`.

    By the triangle inequality, a query at distance d from a node only needs to follow the edges labeled
    d - radius through d + radius.
    """
    query_ids = np.arange(len(queries))
    node_ids = np.zeros(len(queries), np.int64)
    matches = []
    while len(query_ids):
        distances = _hamming_distances(queries[query_ids], nodes[node_ids])
        hits = np.flatnonzero(distances <= radius)
        matches.append(np.stack([query_ids[hits], node_ids[hits]]))
        starts = np.searchsorted(
            edges, node_ids * _FAN_OUT + np.maximum(distances - radius, 0)
        )
        stops = np.searchsorted(
            edges, node_ids * _FAN_OUT + np.minimum(distances + radius, 64), "right"
        )
        query_ids = np.repeat(query_ids, stops - starts)
        node_ids = text.concat_ranges(starts + 1, stops - starts)
    return np.hstack(matches)


def find_spanning_edges(
    nodes: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Reduce the matches to at most one outgoing edge per fingerprint, preserving connected components."""
    values, value_ids = np.unique(np.append(queries, nodes), return_inverse=True)
    roots = np.arange(len(values))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_ids, node_ids = search_tree(
            nodes, edges, queries[start : start + _QUERY_BATCH_SIZE], radius
        )
        left = value_ids[start + query_ids]
        right = value_ids[len(queries) + node_ids]
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(values))
    return pa.record_batch(
        {"source": values[has_parent], "target": values[roots[has_parent]]}
    )
