"""Hashed n-gram features and exact log-ratio sums using bit-sliced arithmetic (O'Neil and Quass, 1997).

A bit plane stores one bit of every bucket's value. When a text's counts and the buckets' log ratios are
both split into bit planes, their dot product is a sum of popcounts, each weighted by a power of two.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacewright.llm.kernels import text


class HashedNgramFeatures(NamedTuple):
    """Space-joined n-grams of 1 to `max_words` words, hashed into buckets with CRC-32."""

    max_words: int
    n_buckets: int

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index of each feature, the bucket of each feature, and each text's word count."""
        words = text.Words(pc.ascii_lower(texts), text.ALPHANUMERIC)
        vocabulary, codes = words.vocabulary()
        text_ids = [text.offsets_to_segment_ids(words.offsets)]
        buckets = [self._buckets(vocabulary.to_pylist())[codes]]
        for length in range(2, self.max_words + 1):
            joined, offsets = words.joined()
            starts = text.concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - length + 1, 0)
            )
            data, bounds = joined.tobytes(), zip(
                offsets[starts].tolist(), offsets[starts + length].tolist()
            )
            text_ids.append(text_ids[0][starts])
            buckets.append(
                self._buckets(data[start : stop - 1] for start, stop in bounds)
            )
        return np.concatenate(text_ids), np.concatenate(buckets), words.counts

    def _buckets(self, features) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, features), np.int64) % self.n_buckets


def count_buckets(
    batches: Iterator[pa.RecordBatch], features: HashedNgramFeatures
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's texts into one feature count per non-empty bucket."""
    counts = np.zeros(features.n_buckets, np.int64)
    for batch in batches:
        for chunk in text.iter_chunks(batch["text"]):
            counts += np.bincount(features.of(chunk)[1], minlength=features.n_buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )


class LogRatioPlanes:
    """Per-bucket log ratios stored as two's complement bit planes. The highest plane has negative weight."""

    def __init__(self, log_ratios: np.ndarray):
        shifts = np.arange(int(np.abs(log_ratios).max()).bit_length() + 1)
        bits = (np.pad(log_ratios, (0, -len(log_ratios) % 64)) >> shifts[:, None]) & 1
        self._planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
        self._values = np.where(shifts < shifts[-1], 1 << shifts, -1 << shifts)

    def sums(
        self, text_ids: np.ndarray, buckets: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Sum the log ratios of each text's features."""
        n_blocks = self._planes.shape[1]
        sums = np.zeros(n_texts, np.int64)
        cells, counts = np.unique(
            text_ids * (64 * n_blocks) + buckets, return_counts=True
        )
        for bit in range(int(counts.max(initial=0)).bit_length()):
            set_cells = cells[(counts >> bit) & 1 == 1]
            # Few texts have large counts, so build the higher planes only for those texts.
            active_texts, sizes = np.unique(
                set_cells // (64 * n_blocks), return_counts=True
            )
            block_indices = (
                np.repeat(np.arange(len(active_texts)) * n_blocks, sizes)
                + (set_cells >> 6) % n_blocks
            )
            count_planes = np.zeros((len(active_texts), n_blocks), np.uint64)
            np.add.at(
                count_planes.ravel(),
                block_indices,
                (1 << (set_cells & 63)).view(np.uint64),
            )
            for ratio_plane, plane_weight in zip(self._planes, self._values):
                popcounts = np.bitwise_count(count_planes & ratio_plane).sum(
                    axis=1, dtype=np.int64
                )
                sums[active_texts] += (popcounts * plane_weight) << bit
        return sums


def weigh(
    texts: pa.Array, features: HashedNgramFeatures, planes: LogRatioPlanes
) -> pa.Array:
    """Return each text's word count, feature count and weight (its mean log ratio, rounded down)."""
    text_ids, buckets, n_words = features.of(texts)
    n_features = np.bincount(text_ids, minlength=len(texts))
    weights = planes.sums(text_ids, buckets, len(texts)) // np.maximum(n_features, 1)
    return text.to_struct_array(n_words=n_words, n_features=n_features, weight=weights)
