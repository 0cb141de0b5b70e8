"""Small test corpora. All text is synthetic, including the deliberately malformed samples."""

import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er in an re on at en nd ing tion ly".split(),
    "de": "sch ein ung ver keit ch ge be ü ö tz pf".split(),
    "fr": "eau oi ai é è que eux ment ier ç ou aux".split(),
    "ru": "ст но то на ен ов ни ра во ко ж щи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "\n\n",
    "one",
    "two words",
    "12 345 !!!",
    "ÉCOLE école İstanbul K  no break space",
    "nul\x00inside \x1c\x1f controls\x7f",
    "日本語の文章です。😀 emoji 👩‍👩‍👧",
    "same line\r\nsame line\r\nsame line",
    "a a a a a a a a",
    "<*> # $ % & | < > *",
]


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate synthetic words deterministically from a seed. Different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, texts: list[str | None], **overrides: list
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, defaulting to IDs from 0, English and a single source."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    return spark.createDataFrame(
        pa.table(defaults | overrides, pa.schema(zip(defaults, types)))
    )


def table(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    schema = pa.schema(column_types.items())
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_checkpoint_dirs(spark: SparkSession) -> set[Path]:
    """Return the directories of all of the session's on-disk checkpoints."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))
