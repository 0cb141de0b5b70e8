"""Byte-level BPE encoding and decoding using DuckDB queries within each partition."""

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.kernels import bpe, text

# Caps the size of the broadcast vocabulary. Public vocabularies reach a quarter of this limit.
MAX_VOCABULARY_SIZE = 1 << 20
_DECODE_BATCH_SIZE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local vocabulary file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], with_decoded: bool = False
) -> DataFrame:
    """Encode each text into a `token_ids` column, without a shuffle.

    Text is split into words by `kernels.bpe.SPLIT_PATTERN`. A word in the vocabulary becomes one token.
    Other words start as bytes, and the lowest-ranked pair (leftmost on ties) is merged repeatedly until
    no merge applies. There are no special tokens. Null or empty text yields no ids.

    If `with_decoded` is set, the `decoded` column that `decode` would produce is added in the same pass.
    """
    tables = _broadcast_tables(docs, ranks)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = bpe.Codec(*tables.value)
        for batch in batches:
            for ids in codec.encode(batch):
                yield text.to_struct_array(
                    token_ids=ids,
                    **({"decoded": codec.decode(ids)} if with_decoded else {}),
                )

    schema = (
        "token_ids array<int>, decoded binary"
        if with_decoded
        else "token_ids array<int>"
    )
    return frames.with_struct_fields(
        docs, F.arrow_udf(encode_batches, schema).asNondeterministic()("text")
    )


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null yields no bytes; unknown ids raise an error."""
    tables = _broadcast_tables(df, ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = bpe.Codec(*tables.value)
        for batch in batches:
            for offset in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield codec.decode(batch.slice(offset, _DECODE_BATCH_SIZE))

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")("token_ids"))


def _broadcast_tables(df: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    """Broadcast the vocabulary and a merge table of all token pairs that concatenate to another token."""
    if len(ranks) > MAX_VOCABULARY_SIZE:
        raise ValueError(f"a vocabulary may have at most {MAX_VOCABULARY_SIZE} tokens")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    column_names = ["first_token", "second_token", "rank"]
    merge_table = pa.table(
        {
            name: pa.array([merge[i] for merge in merges], pa.int32())
            for i, name in enumerate(column_names)
        }
    )
    return df.sparkSession.sparkContext.broadcast((ranks, merge_table))
