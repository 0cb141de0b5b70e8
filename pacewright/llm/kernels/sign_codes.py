"""Rotated one-bit quantisation with lower and upper inner product bounds (after Gao and Long, 2024).

A rotated vector y is encoded by its signs, read as a unit vector u. Its alignment a = <y, u> is stored, so
y = a u + r with a residual r of known norm. For a query q,

    <q, y> = a <q, u> + <q, r>,    and    |<q, r>| <= |q| |r|  by Cauchy-Schwarz.

<q, u> comes from popcounts against the bit planes of q, whose quantisation error is bounded the same way.
A single code leaves a residual of 0.6 |y|, too large for pruning unless neighbours are very close. The
residual is therefore rotated and encoded again, and each extra level narrows the interval by that factor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pacewright.llm.kernels import text

# Rounds per rotation. Each applies random sign flips followed by a Walsh-Hadamard transform.
_MIXING_ROUNDS = 2
# Relative to the product of two norms, and well above float64 rounding error.
_TOLERANCE = 1e-9


class SignCodec:
    """Encodes integer vectors of up to `dimensions` components. The same arguments give the same rotations."""

    def __init__(
        self, dimensions: int, levels: int, query_bits: int = 6, seed: int = 0
    ):
        self.dimensions = dimensions
        self.levels = levels
        self._query_bits = query_bits
        self.width = max(1 << (dimensions - 1).bit_length(), 64)
        self._flips = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (levels, _MIXING_ROUNDS, self.width)
        )

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert an Arrow list array to a matrix, zero-padding shorter vectors."""
        values = vectors.flatten().to_numpy()
        rows = np.zeros((len(vectors), self.dimensions), values.dtype)
        rows[
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        ] = values
        return rows

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's per-level codes (as 64-bit words), per-level alignments and final residual norm."""
        residuals = self._padded(vectors)
        codes = []
        alignments = []
        for level in range(self.levels):
            residuals = self._rotated(residuals, level)
            is_positive = residuals > 0
            scale = np.abs(residuals).mean(axis=1, keepdims=True)
            codes.append(_pack_bits(is_positive))
            alignments.append(scale * np.sqrt(self.width))
            residuals -= np.where(is_positive, scale, -scale)
        return (
            np.stack(codes, axis=1),
            np.hstack(alignments),
            np.linalg.norm(residuals, axis=1),
        )

    def intervals(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        alignments: np.ndarray,
        residuals: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield guaranteed lower and upper bounds on each query's inner product with every encoded vector."""
        codes, alignments = np.ascontiguousarray(
            codes.transpose(1, 2, 0)
        ), np.ascontiguousarray(alignments.T)
        scales = alignments / np.sqrt(self.width)
        scaled_popcounts = scales * [_popcount(code) for code in codes]
        for norm, planes, minima, steps, sums, errors in self._rounded(queries):
            estimates = (2 * minima) @ scaled_popcounts - sums @ scales
            for code, scale, level_planes, step in zip(codes, scales, planes, steps):
                masked_sum = sum(
                    _popcount(code & plane[:, None]) << bit
                    for bit, plane in enumerate(level_planes)
                )
                estimates += 2 * step * scale * masked_sum
            radii = (1 + _TOLERANCE) * norm * residuals + (
                errors + _TOLERANCE * norm
            ) @ alignments
            yield estimates - radii, estimates + radii

    def _rounded(self, queries: np.ndarray) -> Iterator[tuple]:
        """Rotate queries in chunks and quantise each to uniform steps above its minimum component.

        Yields each query's norm and, per level, the bit planes of its quantised values, its minimum
        component, the step size, the sum of the dequantised components and the quantisation error norm.
        """
        chunk_size = max(text.CHUNK_BYTES // (8 * self._query_bits * self.width), 1)
        for start in range(0, len(queries), chunk_size):
            rotated, levels = self._padded(queries[start : start + chunk_size]), []
            norms = np.linalg.norm(rotated, axis=1)
            for level in range(self.levels):
                rotated = self._rotated(rotated, level)
                minimum = rotated.min(axis=1)
                value_range = np.ptp(rotated, axis=1)
                step = np.where(
                    value_range > 0, value_range / ((1 << self._query_bits) - 1), 1.0
                )
                quantised = np.rint(
                    (rotated - minimum[:, None]) / step[:, None]
                ).astype(np.int64)
                dequantised = minimum[:, None] + step[:, None] * quantised
                planes = _pack_bits(
                    (quantised[:, None] >> np.arange(self._query_bits)[:, None]) & 1
                )
                error = np.linalg.norm(rotated - dequantised, axis=1)
                levels.append((planes, minimum, step, dequantised.sum(axis=1), error))
            yield from zip(norms, *(np.stack(part, axis=1) for part in zip(*levels)))

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(
            vectors.astype(np.float64), ((0, 0), (0, self.width - self.dimensions))
        )

    def _rotated(self, vectors: np.ndarray, level: int) -> np.ndarray:
        for flips in self._flips[level]:
            vectors = vectors * (flips / np.sqrt(self.width))
            for _ in range(self.width.bit_length() - 1):
                even, odd = vectors[:, 0::2], vectors[:, 1::2]
                vectors = np.concatenate([even + odd, even - odd], axis=1)
        return vectors


def encode_lists(vectors: pa.Array, codec: SignCodec) -> pa.Array:
    """Encode vectors in chunks, returning a struct of `codes`, `alignments` and `residual` for each."""
    chunk_size = max(text.CHUNK_BYTES // (8 * codec.width), 1)
    chunks = [
        codec.encode(codec.matrix(vectors.slice(i, chunk_size)))
        for i in range(0, len(vectors), chunk_size)
    ]
    codes, alignments, residuals = map(np.concatenate, zip(*chunks))
    row_offsets = np.arange(len(vectors) + 1)
    return text.to_struct_array(
        codes=text.to_list_array(
            codes.view(np.int64).ravel(), row_offsets * codes[0].size
        ),
        alignments=text.to_list_array(alignments.ravel(), row_offsets * codec.levels),
        residual=residuals,
    )


def top_k_candidate_mask(
    lower: np.ndarray, upper: np.ndarray, min_score: int, max_score: int, k: int
) -> np.ndarray:
    """Return a mask of intervals that may hold a top-`k` score in [`min_score`, `max_score`], including ties."""
    in_range_lower = lower[(lower >= min_score) & (upper <= max_score)]
    threshold = (
        np.partition(in_range_lower, -k)[-k] if len(in_range_lower) >= k else min_score
    )
    return (upper >= threshold) & (lower <= max_score)


def search_tile(tile: pa.Table, codec: SignCodec, same_label: bool, k: int) -> pa.Table:
    """Return the top `k` non-anchor rows of a tile for each anchor and each of its score bands.

    Anchors are the rows that have `bands`. Candidates are pruned by their bounds before exact scoring.
    """
    columns = {name: tile[name].combine_chunks() for name in tile.column_names}
    ids = columns["vec_id"].to_numpy()
    labels = text.factorize(columns["label"])
    vectors = codec.matrix(columns["vector"])
    residuals = columns["residual"].to_numpy()
    codes = (
        columns["codes"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(ids), codec.levels, -1)
    )
    alignments = columns["alignments"].flatten().to_numpy().reshape(len(ids), -1)
    bands = columns["bands"].flatten()
    n_bands = columns["bands"].value_lengths().fill_null(0).to_numpy()
    limits = list(
        zip(bands.field("lowest").to_pylist(), bands.field("highest").to_pylist())
    )
    band_offsets = text.lengths_to_offsets(n_bands)
    results = []
    anchors = np.flatnonzero(n_bands)
    is_candidate = n_bands == 0

    def iter_candidate_bounds() -> Iterator[tuple]:
        """Yield each anchor, its candidates and their score bounds. Anchors with the same label share candidates."""
        for label in np.unique(labels[anchors]):
            label_anchors = anchors[labels[anchors] == label]
            rows = np.flatnonzero(is_candidate & ((labels == label) == same_label))
            encoded = (
                part.take(rows, axis=0) for part in (codes, alignments, residuals)
            )
            for anchor, (lower, upper) in zip(
                label_anchors, codec.intervals(vectors[label_anchors], *encoded)
            ):
                yield anchor, rows, lower, upper

    for anchor, rows, lower, upper in iter_candidate_bounds():
        anchor_bands = range(band_offsets[anchor], band_offsets[anchor + 1])
        min_scores, max_scores = zip(*(limits[band] for band in anchor_bands))
        eligible = np.flatnonzero(
            (upper >= min(min_scores))
            & (lower <= max(max_scores))
            & (ids[rows] != ids[anchor])
        )
        rows, lower, upper = rows[eligible], lower[eligible], upper[eligible]
        rows = rows[
            np.any(
                [
                    top_k_candidate_mask(lower, upper, *limits[band], k)
                    for band in anchor_bands
                ],
                0,
            )
        ]
        scores = vectors.take(rows, axis=0).astype(np.int64) @ vectors[anchor].astype(
            np.int64
        )
        for band in anchor_bands:
            in_band = np.flatnonzero(
                (scores >= limits[band][0]) & (scores <= limits[band][1])
            )
            top_k = in_band[np.lexsort((ids[rows[in_band]], -scores[in_band]))[:k]]
            results += [(ids[anchor], band, ids[rows[i]], scores[i]) for i in top_k]

    anchor_ids, band_indices, vec_ids, scores = (
        np.array(results, np.int64).reshape(-1, 4).T
    )
    return pa.table(
        {
            "anchor_id": anchor_ids,
            "vec_id": vec_ids,
            "score": scores,
            "band": bands.take(band_indices),
        }
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=0, dtype=np.int32)
