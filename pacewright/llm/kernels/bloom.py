"""Bit-sliced Bloom filters that test an n-gram against all languages in a single lookup.

The filters of eight languages are packed into one plane: an array with one byte per slot and one bit per
language. An n-gram hashes to the same slots in every plane.
"""

import numpy as np

from pacewright.llm.kernels import text

# Odd constants for multiplicative hashing, one per Bloom filter hash function.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int):
    for multiplier in _HASH_MULTIPLIERS:
        hashes = ngrams.view(np.uint64) * np.uint64(multiplier)
        hashes >>= np.uint64(64 - slot_bits)
        yield hashes.view(np.int64)


def build_filter(ngrams: np.ndarray, slot_bits: int) -> bytes:
    """Build the Bloom filter for one language, packed as one bit per slot."""
    is_set = np.zeros(1 << slot_bits, bool)
    for slots in _hash_to_slots(ngrams, slot_bits):
        is_set[slots] = True
    return np.packbits(is_set).tobytes()


def build_bit_planes(filters: list[bytes]) -> list[np.ndarray]:
    """Interleave the per-language filters into planes of up to eight languages each."""
    groups = (filters[start : start + 8] for start in range(0, len(filters), 8))
    unpacked = (
        [np.unpackbits(np.frombuffer(bits, np.uint8)) for bits in group]
        for group in groups
    )
    return [np.packbits(rows, axis=0, bitorder="little")[0] for rows in unpacked]


def false_positive_rate(bits: bytes) -> float:
    """Estimate the probability that the filter matches an n-gram that was never inserted."""
    return float(np.unpackbits(np.frombuffer(bits, np.uint8)).mean()) ** len(
        _HASH_MULTIPLIERS
    )


def estimate_containment(
    ngrams: np.ndarray,
    offsets: np.ndarray,
    planes: list[np.ndarray],
    fp_rates: np.ndarray,
) -> np.ndarray:
    """Estimate the fraction of each text's n-grams that each language contains.

    Corrects for false positives: with false-positive rate f, a true fraction s is observed as s + (1 - s) * f.
    """
    bin_offsets = text.offsets_to_segment_ids(offsets) << 8
    popcounts = []
    for plane in planes:
        masks = np.full(len(ngrams), 0xFF, np.uint8)
        for slots in _hash_to_slots(ngrams, len(plane).bit_length() - 1):
            masks &= plane.take(slots)
        histogram = np.bincount(bin_offsets + masks, minlength=256 * (len(offsets) - 1))
        popcounts.append(histogram.reshape(-1, 256) @ _BYTE_TO_BITS)
    observed = (
        np.hstack(popcounts)[:, : len(fp_rates)]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
    return np.clip((observed - fp_rates) / np.maximum(1 - fp_rates, 1e-12), 0, 1)
