"""Extract integer keys from texts and pre-aggregate their counts or weights before a shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pacewright.llm.kernels import text

# Maps a batch of texts to their keys and the offset of each text's first key.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Sentinel for the start and end of a text. This byte never occurs in UTF-8.
BOUNDARY = b"\xff"
# The 255 byte values allowed in a text, plus the end-of-text marker.
ALPHABET_SIZE = 256


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ASCII-lowercased word and append the end-of-text key 0 to each text."""
    words = text.Words(pc.ascii_lower(texts))
    vocabulary, codes = words.vocabulary()
    data, offsets = text.flatten(vocabulary)
    hashes = text.xxhash64_slices(data, offsets[:-1], offsets[1:])
    return np.insert(hashes[codes], words.offsets[1:], 0), text.lengths_to_offsets(
        words.counts + 1
    )


def context_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each ASCII-lowercased byte and end-of-text marker into a key with the preceding `order` bytes."""
    data, offsets = text.flatten(pc.ascii_lower(texts), BOUNDARY * order, BOUNDARY)
    return _extract_ngrams(data, offsets[:-1], np.diff(offsets) - order, order + 1)


def letter_keys(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract byte n-grams from each text's ASCII-lowercased words, joined and padded with single spaces."""
    words = text.Words(pc.ascii_lower(texts), text.ALPHABETIC)
    data, word_offsets = words.joined()
    offsets = word_offsets[words.offsets]
    counts = np.maximum(np.diff(offsets) + 2 - length, 0)
    return _extract_ngrams(np.insert(data, 0, ord(" ")), offsets[:-1], counts, length)


def _extract_ngrams(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int
):
    ngrams = text.byte_ngrams(data, length)
    ngrams_per_text = [
        ngrams[start : start + count]
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    return np.concatenate(ngrams_per_text), text.lengths_to_offsets(counts)


def count_keys(
    batches: Iterator[pa.RecordBatch], keys_of: KeyFunction
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of (`label`, `text`) rows into one count per label and key."""
    for batch in batches:
        for label in pc.unique(batch["label"]):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            partial_counts = [
                np.unique(keys_of(chunk)[0], return_counts=True)
                for chunk in text.iter_chunks(texts)
            ]
            keys, counts = map(np.concatenate, zip(*partial_counts))
            codes, unique_keys = pd.factorize(keys)
            totals = np.bincount(codes, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(totals)),
                    "key": unique_keys,
                    "count": totals,
                }
            )


def weigh_keys(
    texts: pa.Array, keys_of: KeyFunction, frequent_keys: pd.Index, weights: np.ndarray
) -> pa.Array:
    """Sum the weights of each text's frequent keys and collect its rare keys for a later lookup.

    Every text must have at least one key. `weights` must end with an extra 0, which is used for rare keys.
    """
    keys, offsets = keys_of(texts)
    weight_indices = frequent_keys.get_indexer(keys)
    rare_positions = np.flatnonzero(weight_indices < 0)
    return text.to_struct_array(
        n_tokens=np.diff(offsets),
        frequent_sum=np.add.reduceat(weights[weight_indices], offsets[:-1]),
        rare_keys=text.to_list_array(
            keys[rare_positions], np.searchsorted(rare_positions, offsets)
        ),
    )
