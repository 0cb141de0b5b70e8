"""Adaptive prediction by partial matching (PPM), where each symbol is predicted from its own text's prefix.

The trie is never built incrementally. Its state at any position can be derived from counts over earlier
positions, so the computation is vectorized across all positions, one trie level at a time.
"""

import numpy as np
import pyarrow as pa

from pacewright.llm.kernels import counting, text


class _Depth:
    """Per-position statistics for one trie level, i.e. one context length.

    Attributes:
        count: Number of earlier occurrences of the position's symbol in its context.
        total: Number of earlier occurrences of any symbol in that context.
        distinct: Number of distinct symbols previously seen in that context.
        novel: Positions whose symbol is new to its context, sorted by context and then by position.
    """

    def __init__(self, keys: np.ndarray, text_ids: np.ndarray, depth: int):
        positions = np.arange(len(keys))
        contexts = (
            text.factorize((keys >> 8) % 256**depth) * (text_ids[-1] + 1) + text_ids
        )
        self._edges = text.factorize(contexts * 256 + keys % 256) * len(keys)
        self._visits = np.sort(self._edges + positions)
        self.count = self.count_before(positions, positions)

        sort_order = np.argsort(contexts, kind="stable")
        context_starts = np.searchsorted(contexts[sort_order], contexts[sort_order])
        is_novel = self.count[sort_order] == 0
        novel_before = np.cumsum(is_novel) - is_novel
        self.total = np.empty_like(keys)
        self.distinct = np.empty_like(keys)
        self.total[sort_order] = positions - context_starts
        self.distinct[sort_order] = novel_before - novel_before[context_starts]
        self.novel = sort_order[is_novel]

    def count_before(
        self, edge_positions: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Count how often the (context, symbol) pairs at `edge_positions` occur before `positions`."""
        edges = self._edges[edge_positions]
        return np.searchsorted(self._visits, edges + positions) - np.searchsorted(
            self._visits, edges
        )

    def excluded(self, higher_order: "_Depth") -> np.ndarray:
        """Return the PPM exclusion count for each position in `higher_order.novel`.

        This is the sum of this level's counts for the symbols already seen in the higher-order context.
        """
        counts = np.zeros_like(higher_order.novel)
        n_seen = higher_order.distinct[higher_order.novel]
        pending = np.arange(len(n_seen))
        for lag in range(1, n_seen.max() + 1):
            pending = pending[n_seen[pending] >= lag]
            counts[pending] += self.count_before(
                higher_order.novel[pending - lag], higher_order.novel[pending]
            )
        return counts


def code_lengths(texts: pa.Array, order: int) -> pa.Array:
    """Return each text's `n_tokens` (its bytes plus an end-of-text marker), `log10p` and `bits`."""
    keys, offsets = counting.context_keys(texts, order)
    text_ids = text.offsets_to_segment_ids(offsets)
    bits = np.zeros(len(keys))
    pending, higher_order = np.arange(len(keys)), None
    for depth in range(order, -1, -1):
        level = _Depth(keys, text_ids, depth)
        count = level.count[pending]
        distinct = level.distinct[pending]
        mass = (
            level.total[pending]
            + distinct
            - (level.excluded(higher_order) if higher_order else 0)
        )
        # Escaping from a previously unseen context costs zero bits.
        bits[pending] += np.log2(
            np.maximum(mass, 1) / np.where(count > 0, count, np.maximum(distinct, 1))
        )
        pending, higher_order = level.novel, level
    bits[pending] += np.log2(counting.ALPHABET_SIZE - higher_order.distinct[pending])
    total_bits = np.add.reduceat(bits, offsets[:-1])
    return text.to_struct_array(
        n_tokens=np.diff(offsets), log10p=-total_bits * np.log10(2), bits=total_bits
    )
