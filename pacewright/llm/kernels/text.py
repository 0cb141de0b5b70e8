"""Helpers for representing text batches as flat arrays of bytes, words and n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough for a chunk's arrays to fit in the CPU caches.
CHUNK_BYTES = 1 << 20
HASH_SEED = 42

# Lookup tables of the bytes that belong to a word. Non-ASCII bytes are never word separators.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into chunks of at most `max_bytes` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    _, starts, counts = np.unique(
        lengths_to_offsets(sizes)[:-1] // max_bytes,
        return_index=True,
        return_counts=True,
    )
    return (texts.slice(start, count) for start, count in zip(starts, counts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each wrapped in `before` and `after`, and their offsets."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    offsets = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the byte strings between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def xxhash64_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each slice with XXH64, matching Spark's `xxhash64` for the same bytes."""
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(buffer[start:stop], HASH_SEED)
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Return the n-gram of `length` bytes (at most 7) starting at each position, as a big-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    windows >>= np.uint64(64 - 8 * length)
    return windows.view(np.int64)


class Words:
    """A batch of texts split into words.

    Attributes:
        data: Concatenated bytes of the texts, each followed by a newline.
        text_offsets: Byte offset of each text in `data`.
        inside: Mask of the bytes that belong to a word.
        starts, stops: Start and end offsets of each word in `data`.
        offsets: Index of each text's first word, followed by the total word count.
        counts: Word count of each text.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        self.data, self.text_offsets = flatten(texts, after=b"\n")
        self.inside = translate(self.data, word_bytes).view(bool)
        self._edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.stops = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and the vocabulary index of every word occurrence."""
        words_and_separators = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all words, each followed by one space, and their offsets."""
        spaced = self.data.copy()
        keep_mask = self.inside.copy()
        spaced[self.stops], keep_mask[self.stops] = ord(" "), True
        return spaced[keep_mask], lengths_to_offsets(self.stops - self.starts + 1)
