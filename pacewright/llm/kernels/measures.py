"""Per-text statistics and line hashes used by the quality rules."""

import numpy as np
import pyarrow as pa

from pacewright.llm.kernels import text

_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_STARTS_WORD_CHARACTER = bytes(
    text.NON_SPACE[byte] and not 0x80 <= byte < 0xC0 for byte in range(256)
)
_NORMALISATION_TABLE = bytes.maketrans(b"123456789", b"000000000").lower()


def measure(texts: pa.Array) -> pa.Array:
    """Compute word, symbol and repetition counts per text, plus statistics for each non-blank line."""
    words = text.Words(texts)
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    text_line_offsets = np.searchsorted(line_offsets, words.text_offsets)
    line_word_offsets = np.searchsorted(words.starts, line_offsets)
    non_blank = np.flatnonzero(np.diff(line_word_offsets))
    text_ids = text.offsets_to_segment_ids(text_line_offsets)[non_blank]

    line_codes = text.factorize(text.to_binary_array(words.data, line_offsets))[
        non_blank
    ]
    distinct_line_text_ids = np.unique(line_codes * len(texts) + text_ids) % len(texts)
    joined, word_offsets = words.joined()
    spans = word_offsets[line_word_offsets]

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    def count_matching_bytes(table: bytes) -> np.ndarray:
        return np.add.reduceat(
            text.translate(words.data, table), words.text_offsets[:-1], dtype=np.int64
        )

    lines = text.to_struct_array(
        line_no=(non_blank - text_line_offsets[text_ids]).astype(np.int32),
        line_words=np.diff(line_word_offsets)[non_blank],
        line_hash=text.xxhash64_slices(
            text.translate(joined, _NORMALISATION_TABLE),
            spans[non_blank],
            spans[non_blank + 1],
        ),
    )
    return text.to_struct_array(
        n_words=words.counts,
        word_chars=count_matching_bytes(_STARTS_WORD_CHARACTER),
        n_symbols=count_matching_bytes(_SYMBOLS),
        n_dup_lines=count_per_text(text_ids) - count_per_text(distinct_line_text_ids),
        n_repeat_words=count_per_text(
            text.offsets_to_segment_ids(words.offsets)[_in_repeated_window(words)]
        ),
        lines=text.to_list_array(
            lines, text.lengths_to_offsets(count_per_text(text_ids))
        ),
    )


def _in_repeated_window(words: text.Words, window_size: int = 3) -> np.ndarray:
    """Return a mask of the words covered by a word n-gram that repeats within the same text."""
    vocabulary, codes = words.vocabulary()
    starts = text.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    prefixes = (
        text.offsets_to_segment_ids(words.offsets)[starts] * len(vocabulary)
        + codes[starts]
    )
    for step in range(1, window_size):
        prefixes = text.factorize(prefixes * len(vocabulary) + codes[starts + step])
        is_repeated = np.bincount(prefixes)[prefixes] > 1
        starts = starts[is_repeated]
        prefixes = prefixes[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(window_size)] = True
    return is_covered
