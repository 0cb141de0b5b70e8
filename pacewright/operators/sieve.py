"""A semi-join for rows that are too large to shuffle, such as whole files."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.operators.joins import MAX_BROADCAST_KEYS

# These settings give the Bloom filter a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def semi_join_keys(
    df: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows of `df` whose key is in `keys`, filtering map-side where possible.

    A small key set is broadcast directly. A large one is used to build a Bloom filter, whose false
    positives are identified from the key column alone and removed with a broadcast anti-join. If there
    are too many of those to broadcast, which by default takes millions of keys, the candidate rows fall
    back to a shuffle join.

    Args:
        df: Rows to filter, including the key column. Scanned once in full, plus up to three scans of
            the key column alone.
        keys: A single column of distinct numeric keys, a subset of those in `df`.
        max_broadcast: Maximum number of rows in a broadcast table.
    """
    (key,) = keys.columns
    # The row count is an upper bound on the key count and is cheaper, as computing the keys needs a shuffle.
    n_rows = df.count()
    if n_rows == 0:
        return df
    if n_rows <= max_broadcast:
        return df.join(F.broadcast(keys), key, "left_semi")

    candidates = apply_bloom_filter(df, keys, n_rows, max_broadcast)
    false_positives = candidates.select(key).join(keys, key, "left_anti")
    if false_positives.count() <= max_broadcast:
        return candidates.join(F.broadcast(false_positives), key, "left_anti")
    return candidates.join(keys, key, "left_semi")


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, n_keys: int, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return all rows whose key is in `keys`, plus some false positives, without shuffling `df`.

    Each key sets bits in a single 64-bit word, so the filter can be stored as a table and probed with a
    join. It is sized for about `n_keys` keys and capped at `max_broadcast` words; beyond that capacity,
    the false positive rate rises.
    """
    key = F.col(keys.columns[0])
    n_words = min(n_keys // _KEYS_PER_WORD + 1, max_broadcast)
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    one = F.lit(1).cast("bigint")
    # shiftleft uses only the lowest six bits of the shift amount, so the hash needs no modulo.
    bit_masks = [
        F.call_function("shiftleft", one, F.hash(key, F.lit(seed)))
        for seed in range(_BITS_PER_KEY)
    ]
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(key_mask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        F.col("bloom_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
