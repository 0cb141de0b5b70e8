"""A word-level FM-index (Ferragina and Manzini, 2000) over one shard, with batched phrase search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from pacewright.llm.kernels import text

_END, _SEPARATOR, _FIRST_WORD = 0, 1, 2


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<i8")
        self._ones_before = text.lengths_to_offsets(
            np.bitwise_count(self._blocks.view(np.uint64))
        )
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._blocks[positions >> 6] >> (positions & 63)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & ~(-1 << (positions & 63))
        )


class WaveletTree:
    """A pointerless wavelet tree with one bit vector per level, least significant bit first.

    Each level stably partitions zeros before ones, so the symbols are sorted after the last level.
    Descending from position i along the bits of symbol c therefore gives the number of symbols smaller
    than c plus the rank of c at i, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << depth)) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_position(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping at each position, using `symbols` if given and the stored symbol otherwise."""
        for depth, level in enumerate(self._levels):
            bits = level.at(positions) if symbols is None else (symbols >> depth) & 1
            ranks = level.rank(positions)
            positions = np.where(bits, level.zeros + ranks, positions - ranks)
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    radix = max(len(symbols), int(symbols.max()) + 1)
    rank = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * radix + rank.take(suffixes + step, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied.compress(~(is_group_start[:-1] & is_group_start[1:]))
        step *= 2
    return order


class FmIndex:
    """An FM-index over positive symbols.

    Stores the Burrows-Wheeler transform and the suffix array sampled every `sample_step` text positions.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 8):
        symbols = np.append(symbols, _END).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_step == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, stops: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the [start, stop) range of suffix array rows prefixed by each phrase, using backward search.

        Each phrase is `symbols[stop - length:stop]`. Negative symbols never match.
        """
        rows = np.repeat([[0], [self._size]], len(stops), axis=1)
        active, n_matched = np.arange(len(stops)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[stops[active] - n_matched]
            rows[:, active] = self._transform.sorted_position(
                rows[:, active], symbol
            ) * (symbol >= 0)
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > n_matched)
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows) == 1
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_position(rows[~is_sampled])
            steps += 1
        return positions


class Shard:
    """The FM-index, vocabulary and word offsets (as in `text.Words`) for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = text.Words(pc.ascii_lower(texts), text.ALPHANUMERIC)
        self.vocabulary, codes = words.vocabulary()
        self.index = FmIndex(
            np.insert(codes + _FIRST_WORD, words.offsets[1:], _SEPARATOR)
        )
        self.starts = words.starts.astype(np.uint32)
        self.stops = words.stops.astype(np.uint32)
        self.offsets = words.offsets
        self.counts = words.counts
        self.text_offsets = words.text_offsets


class WindowSearch:
    """Searches texts, one shard at a time, for sliding word windows taken from benchmark items."""

    def __init__(
        self, item_ids: list[str | None], item_texts: list[str], window_size: int
    ):
        item_words = text.Words(
            pc.ascii_lower(pa.array(item_texts, pa.string())), text.ALPHANUMERIC
        )
        lengths = np.minimum(item_words.counts, window_size)
        n_windows = np.where(lengths > 0, item_words.counts - lengths + 1, 0)
        self._item_ids = pa.array(item_ids, pa.string())
        self._vocabulary, self._codes = item_words.vocabulary()
        self._items = text.offsets_to_segment_ids(text.lengths_to_offsets(n_windows))
        self._stops = text.concat_ranges(item_words.offsets[:-1] + lengths, n_windows)
        self._lengths = lengths[self._items]

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self.matches(Shard(texts))

    def unless_rejoined(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches, or null if it still matches after the matched spans are removed."""
        matches = self(texts)
        spans = matches.field("spans")
        still_matches = np.zeros(len(texts), bool)
        if len(text_ids := np.flatnonzero(spans.value_lengths().to_numpy())):
            cleaned = map(
                _remove_spans,
                texts.take(text_ids).to_pylist(),
                spans.take(text_ids).to_pylist(),
            )
            still_matches[text_ids] = (
                self(pa.array(list(cleaned))).field("spans").value_lengths().to_numpy()
                > 0
            )
        return matches.take(pa.array(np.arange(len(texts)), mask=still_matches))

    def matches(self, shard: Shard) -> pa.Array:
        """Return each text's word count, merged match spans and matching benchmark item IDs."""
        code_to_symbol = pc.add(
            pc.index_in(self._vocabulary, shard.vocabulary), _FIRST_WORD
        ).fill_null(-1)
        symbols = code_to_symbol.to_numpy()[self._codes]
        # Most windows contain a word that is out of vocabulary (OOV) for the shard, so prune them first.
        oov_cumsum = text.lengths_to_offsets(symbols < 0)
        candidates = np.flatnonzero(
            oov_cumsum[self._stops] == oov_cumsum[self._stops - self._lengths]
        )
        start_rows, stop_rows = shard.index.search(
            symbols, self._stops[candidates], self._lengths[candidates]
        )

        # Items can share a phrase, so deduplicate the phrases to locate each one only once.
        hits = np.flatnonzero(start_rows < stop_rows)
        phrases = np.stack(
            [start_rows, stop_rows - start_rows, self._lengths[candidates]]
        )[:, hits]
        (start_rows, counts, lengths), window_to_phrase = np.unique(
            phrases, axis=1, return_inverse=True
        )
        phrase_ids = text.offsets_to_segment_ids(text.lengths_to_offsets(counts))
        positions = shard.index.locate(text.concat_ranges(start_rows, counts))
        text_ids = (
            np.searchsorted(
                text.lengths_to_offsets(shard.counts + 1), positions, "right"
            )
            - 1
        )

        text_phrases = (
            pa.table({"phrase": phrase_ids, "text": text_ids})
            .group_by(["phrase", "text"])
            .aggregate([])
        )
        item_phrases = pa.table(
            {"phrase": window_to_phrase.ravel(), "item": self._items[candidates[hits]]}
        )
        pairs = (
            text_phrases.join(item_phrases, "phrase")
            .group_by(["text", "item"])
            .aggregate([])
            .sort_by("text")
        )
        item_offsets = np.searchsorted(
            pairs["text"].to_numpy(), np.arange(len(shard.offsets))
        )
        return text.to_struct_array(
            n_words=shard.counts,
            spans=_merge_spans(shard, positions - text_ids, lengths[phrase_ids]),
            item_ids=text.to_list_array(
                self._item_ids.take(pairs["item"].to_numpy()), item_offsets
            ),
        )


def word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(text.Words(texts, text.ALPHANUMERIC).counts)


def stored_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index (`row_key`, `text`) rows, yielding one row per shard with `row_keys` and the pickled `shard`."""
    for batch in batches:
        offset = 0
        for texts in text.iter_chunks(batch["text"], shard_bytes):
            keys = batch["row_key"].slice(offset, len(texts)).to_pylist()
            yield pa.record_batch(
                {"row_keys": [keys], "shard": [cloudpickle.dumps(Shard(texts))]}
            )
            offset += len(texts)


def search_stored_shards(
    batches: Iterator[pa.RecordBatch], search: WindowSearch
) -> Iterator[pa.RecordBatch]:
    """Search the output of `stored_shards` and yield `row_key` and `matches` for each matching text."""
    for batch in batches:
        for keys, shard in zip(batch["row_keys"], batch["shard"]):
            matches = search.matches(cloudpickle.loads(shard.as_py()))
            rows = pa.record_batch({"row_key": keys.values, "matches": matches})
            yield rows.filter(pc.greater(matches.field("spans").value_lengths(), 0))


def _remove_spans(value: str, spans: list[dict]) -> str:
    data = value.encode()
    starts = [0, *(span["stop_byte"] for span in spans)]
    stops = [*(span["start_byte"] for span in spans), len(data)]
    return b"".join(data[start:stop] for start, stop in zip(starts, stops)).decode()


def _merge_spans(words: Shard, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Merge overlapping word spans and return their word and byte offsets relative to each text."""
    starts, stops = np.sort(starts), np.sort(starts + lengths)
    is_gap = np.append(starts, len(words.starts)) >= np.append(0, stops)
    starts = starts[is_gap[:-1]]
    stops = stops[is_gap[1:]]
    offsets = np.searchsorted(starts, words.offsets)
    text_ids = text.offsets_to_segment_ids(offsets)
    spans = text.to_struct_array(
        start_word=starts - words.offsets[text_ids],
        stop_word=stops - words.offsets[text_ids],
        start_byte=words.starts[starts] - words.text_offsets[text_ids],
        stop_byte=words.stops[stops - 1] - words.text_offsets[text_ids],
    )
    return text.to_list_array(spans, offsets)
