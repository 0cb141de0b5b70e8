"""Per-partition byte-pair encoding (BPE) and decoding, implemented as in-process DuckDB queries."""

from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pacewright.llm.kernels import text

# Pre-tokenization pattern for byte-level BPE. It splits a text into words that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A word boundary is guaranteed before a space followed by non-whitespace, and after an ASCII letter
# followed by an ASCII non-letter. These lookup tables classify the bytes on either side.
_NON_SPACE_LEAD_BYTE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)
_ASCII_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))

_WINDOW_BYTES = 64
_QUERY_BYTES = 1 << 18
_MAX_CACHE_BYTES = 1 << 25

# Each row is one token of one word, with its byte range (`start` to `stop`) and the next token.
# Each iteration merges the lowest-ranked pair in every word, taking the leftmost on ties. The pair's
# first row is dropped, its second gets the merged token, and the preceding row's `next_token` is updated.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, stop, (rank::BIGINT << 32) + start AS priority
            FROM tokens JOIN merges ON first_token = token AND second_token = next_token
            WHERE NOT done
        ),
        best AS (
            SELECT word, (min(priority) >> 32)::INTEGER AS token,
                   (min(priority) & 4294967295)::INTEGER AS start, arg_min(stop, priority) AS seam
            FROM pairs GROUP BY word
        )
        SELECT word,
               if(own.start = best.seam, best.start, own.start),
               own.stop,
               if(own.start = best.seam, best.token, own.token),
               if(own.stop = best.start, best.token, own.next_token),
               best.token IS NULL
        FROM tokens own LEFT JOIN best USING (word)
        WHERE NOT own.done AND own.start IS DISTINCT FROM best.start
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY start
"""

JOIN_TOKEN_BYTES_SQL = """
SELECT list(bytes ORDER BY position) AS parts
FROM encoded JOIN vocabulary USING (token)
GROUP BY text_no ORDER BY text_no
"""


class Codec:
    """BPE encoder and decoder for one vocabulary, with a bounded cache of encoded text segments.

    Token ID sequences are stored internally as byte strings of 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self._tokens = pa.array(list(ranks), pa.large_binary())
        ids = np.array(list(ranks.values()), np.int32)
        self._token_ids = text.to_binary_array(ids, 4 * np.arange(len(ids) + 1))
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_lengths = np.zeros(ids.max() + 1, np.int64)
        self._token_lengths[ids] = list(map(len, ranks))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._seen = self._seen_ids = _to_binary_array([])
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(pa.table({"token": ids, "bytes": self._tokens})).create(
            "vocabulary"
        )
        self._db.from_arrow(merges).create("merges")

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token IDs for a batch of texts, one chunk of texts at a time.

        Texts are first split at guaranteed word boundaries and the segments are deduplicated, so each
        distinct segment (usually a single word) is pre-tokenized and encoded only once.
        """
        for chunk in text.iter_chunks(texts, _MAX_CACHE_BYTES // 2):
            if self._seen.nbytes + self._seen_ids.nbytes > _MAX_CACHE_BYTES:
                self._seen = self._seen_ids = _to_binary_array([])
            segments, segment_offsets = zip(
                *map(_split_into_segments, text.iter_chunks(chunk))
            )
            # Cached segments keep their indices, so new segments end up at the end of the dictionary.
            dict_array = pa.concat_arrays([self._seen, *segments]).dictionary_encode()
            del segments
            self._seen, start = dict_array.dictionary, len(self._seen)
            new_ids = map(
                self._encode_stretches,
                text.iter_chunks(self._seen[start:], _QUERY_BYTES),
            )
            self._seen_ids = pa.concat_arrays([self._seen_ids, *new_ids])
            for offsets in segment_offsets:
                ids = _concat_by_offsets(
                    self._seen_ids.take(dict_array.indices.slice(start, offsets[-1])),
                    offsets,
                )
                data, byte_offsets = text.flatten(ids)
                yield text.to_list_array(data.view(np.int32), byte_offsets // 4)
                start += offsets[-1]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        tokens = ids.flatten()
        offsets = text.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        columns = {
            "text_no": text.offsets_to_segment_ids(offsets),
            "position": np.arange(len(tokens), dtype=np.int32),
        }
        self._db.register("encoded", pa.table(columns | {"token": tokens}))
        parts = (
            self._db.sql(JOIN_TOKEN_BYTES_SQL)
            .to_arrow_table()["parts"]
            .combine_chunks()
            .flatten()
        )
        if len(parts) != len(tokens):
            raise ValueError(
                f"{len(tokens) - len(parts)} token ids are not in the vocabulary"
            )
        return _concat_by_offsets(parts, offsets).cast(pa.binary())

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        word_lists = [
            self._split(segment.decode(errors="replace"))
            for segment in segments.to_pylist()
        ]
        words = pa.array(word_lists, pa.list_(pa.large_binary()))
        dict_array = words.flatten().dictionary_encode()
        return _concat_by_offsets(
            self._encode_words(dict_array.dictionary).take(dict_array.indices),
            words.offsets.to_numpy(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._token_ids.take(pc.index_in(words, self._tokens))
        is_short = pc.and_(
            ids.is_null(), pc.less_equal(pc.binary_length(words), _WINDOW_BYTES)
        )
        ids = pc.replace_with_mask(
            ids, is_short, self._contract(words.filter(is_short))
        )
        long_words = words.filter(ids.is_null()).to_pylist()
        long_ids = self._contract_long(set(long_words), _WINDOW_BYTES)
        return pc.replace_with_mask(
            ids, ids.is_null(), _to_binary_array(map(long_ids.get, long_words))
        )

    def _contract(self, words: pa.Array) -> pa.Array:
        ids = [_to_binary_array([])]
        for chunk in text.iter_chunks(words, _QUERY_BYTES):
            data, offsets = text.flatten(chunk)
            tokens = self._byte_tokens[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            columns = {
                "word": text.offsets_to_segment_ids(offsets).astype(np.int32),
                "start": np.arange(len(data), dtype=np.int32),
            }
            self._db.register(
                "letters",
                pa.table(columns | {"token": tokens, "next_token": next_tokens}),
            )
            result = self._db.sql(MERGE_PAIRS_SQL).fetchnumpy()
            ids.append(
                text.to_binary_array(
                    result["token"],
                    4 * np.searchsorted(result["word"], np.arange(len(chunk) + 1)),
                )
            )
        return pa.concat_arrays(ids)

    def _contract_long(self, words: set[bytes], width: int) -> dict[bytes, bytes]:
        """Encode long words in overlapping windows to avoid the quadratic cost of one merge per iteration.

        A token sequence is the BPE encoding of its bytes if and only if the same is true of every
        adjacent pair in it, so two windows' encodings can be spliced at any shared token. Words whose
        windows share no token are retried with wider windows, up to the length of the whole word.
        """
        window_cache: dict[bytes, bytes] = {}
        while True:
            cache_misses: set[bytes] = set()
            ids = {
                word: self._splice(word, width, window_cache, cache_misses)
                for word in words
            }
            if not cache_misses:
                failed_words = {word for word in words if ids[word] is None}
                return ids | (
                    self._contract_long(failed_words, 2 * width) if failed_words else {}
                )
            window_cache.update(
                zip(
                    cache_misses,
                    self._contract(_to_binary_array(cache_misses)).to_pylist(),
                )
            )

    def _splice(
        self,
        word: bytes,
        width: int,
        window_cache: dict[bytes, bytes],
        cache_misses: set[bytes],
    ):
        """Splice a word's window encodings together, or return None if adjacent windows disagree.

        Each window begins at the previous window's last token that starts at or before their boundary.
        Windows that are not yet encoded are added to `cache_misses`, in which case the result is invalid.
        """
        parts = []
        start = 0
        shared_token = b""
        is_consistent = True
        for boundary in range(width, len(word) + width, width):
            window = word[start : boundary + width // 2]
            if window not in window_cache:
                cache_misses.add(window)
                start = boundary
                continue
            ids = window_cache[window]
            token_starts = start + text.lengths_to_offsets(
                self._token_lengths[np.frombuffer(ids, np.int32)]
            )
            splice_index = np.searchsorted(token_starts, boundary, "right") - 1
            is_consistent &= ids.startswith(shared_token)
            parts.append(ids[: 4 * splice_index])
            start = token_starts[splice_index]
            shared_token = ids[4 * splice_index : 4 * splice_index + 4]
        return b"".join(parts) if is_consistent else None


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries and return the segments and each text's offset into them."""
    data, text_offsets = text.flatten(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & text.translate(
        data[1:], _NON_SPACE_LEAD_BYTE
    ).view(bool)
    is_boundary[1:-1] |= text.translate(data[:-1], _ASCII_LETTER) > text.translate(
        data[1:], text.ALPHABETIC
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return text.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between consecutive offsets."""
    data, part_offsets = text.flatten(parts)
    return text.to_binary_array(data, part_offsets[offsets])


def _to_binary_array(values: Iterable[bytes]) -> pa.Array:
    return pa.array(list(values), pa.large_binary())
