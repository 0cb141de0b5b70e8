"""DataFrame helpers shared by the operators: checkpoints, salted joins and adding result columns."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm.kernels import counting, text
from pacewright.operators.sieve import apply_bloom_filter
from pacewright.session import get_shared_dir

# Salt buckets per hot key, one per bit of a positive long. Adaptive query execution splits further.
NUM_SALTS = 63
# Assumes a few fixed-width columns, which keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# A key is hot if it holds more than 1 / HOT_KEYS of all rows, so there are fewer than HOT_KEYS of them.
HOT_KEYS = 1 << 16

_temp_checkpoints: ContextVar[list[DataFrame]] = ContextVar("temporary checkpoints")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    checkpointed = rows.checkpoint()
    _temp_checkpoints.get([]).append(checkpointed)
    return checkpointed


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints this thread created inside the block, even if it raises.

    Operator results read from their checkpoints, so write them inside the block. Earlier checkpoints are kept.
    """
    checkpoints = []
    token = _temp_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _temp_checkpoints.reset(token)
        for checkpointed in checkpoints:
            _delete_checkpoint_files(checkpointed)


def salt(*spread_by: Column | str) -> Column:
    """Return the `salt` column, which assigns each row a bucket by hashing `spread_by`."""
    return F.pmod(F.hash(*spread_by), F.lit(NUM_SALTS)).alias("salt")


def salt_bitmask() -> Column:
    """Return the `salts` aggregate, a bitmask of the `salt` values present in a group."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Explode each group into one row per salt in its bitmask, for joining on the key and `salt`."""
    bitmask = F.col("salts")
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda bit: F.bit_get(bitmask, bit) == 1,
    )
    salt_values = F.when(
        F.bit_count(bitmask) == 1, F.array(F.bit_count(bitmask - 1))
    ).otherwise(set_bits)
    return groups.withColumn("salt", F.explode(salt_values)).drop("salts")


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows with a `salt` to fixed-width groups with `salts`, broadcasting if the group count is small."""
    checkpointed = checkpoint(groups)
    if checkpointed.count() <= MAX_BROADCAST_ROWS:
        return rows.drop("salt").join(F.broadcast(checkpointed.drop("salts")), key)
    return rows.join(explode_salts(checkpointed), [key, "salt"]).drop("salt")


def join_sieved(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Sort-merge join large rows with a `salt` to groups with `salts`, using the same plan at any scale.

    A size-bounded Bloom filter drops most unmatched rows before the shuffle.
    """
    checkpointed = checkpoint(groups)
    candidates = apply_bloom_filter(
        rows, checkpointed.select(key), checkpointed.count(), max(MAX_BROADCAST_ROWS, 1)
    )
    return candidates.join(
        explode_salts(checkpointed).hint("merge"), [key, "salt"]
    ).drop("salt")


def skew_join(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows to fixed-width groups with an `n_rows` column, broadcasting hot keys and shuffling the rest.

    Unlike salting, this does not replicate groups, which helps when most are small. `rows` is read twice.
    """
    checkpointed = checkpoint(groups)
    is_hot = (
        F.col("n_rows") > (checkpointed.agg(F.sum("n_rows")).first()[0] or 0) / HOT_KEYS
    )
    hot = F.broadcast(checkpointed.filter(is_hot))
    return rows.join(hot, key).unionByName(
        rows.join(hot, key, "left_anti").join(checkpointed.filter(~is_hot), key)
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    agg_exprs: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but salted to spread groups across tasks.

    `rows` is read twice. Rows with a null key, or whose group fails `having`, are dropped.
    """
    salted = rows.withColumn("salt", salt(spread_by))
    groups = salted.groupBy(key).agg(*agg_exprs, salt_bitmask())
    groups = groups if having is None else groups.filter(having)
    return salted.join(explode_salts(groups), [key, "salt"]).drop("salt")


def unique_column_name(rows: DataFrame, name: str = "_result") -> str:
    """Return a column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names."""
    name = unique_column_name(rows)
    return _flatten_struct(rows.withColumn(name, struct_expr), name)


def row_key(*columns: Column | str) -> Column:
    """Return the `row_key` column, a null-safe 128-bit hash of `columns`."""
    digests = [
        F.coalesce(F.md5(_as_column(column).cast("string")), F.lit(""))
        for column in columns
    ]
    return F.unhex(F.md5(F.concat_ws(",", *digests))).alias("row_key")


def join_results(rows: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left-join `results` on join keys computed from `rows`, replacing columns with the same names."""
    key_aliases = {key: unique_column_name(rows, f"_{key}") for key in keys}
    struct_col = unique_column_name(rows)
    payload = F.struct(
        *[column for column in results.columns if column not in keys]
    ).alias(struct_col)
    keyed = rows.withColumns({key_aliases[key]: expr for key, expr in keys.items()})
    # The rebalance hint ensures both sides are shuffled, which Spark requires to split a skewed key.
    lookup = results.select(
        *[F.col(key).alias(key_aliases[key]) for key in keys], payload
    ).hint("rebalance")
    return _flatten_struct(
        keyed.join(lookup, list(key_aliases.values()), "left").drop(
            *key_aliases.values()
        ),
        struct_col,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, so Spark does not recompute it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(value: Column | str) -> Column:
    return F.translate(
        value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def remove_lines(value: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers` from a text column."""

    def concat_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, let(F.split(value, "\n"), concat_remaining)
    ).otherwise(value)


def text_udf(
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_bytes: int = text.CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF for text. Each task calls `kernel_factory` once and runs the kernel on each chunk."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, text.iter_chunks(batch, chunk_bytes))

    # Mark as nondeterministic to block filter pushdown, which would evaluate the UDF twice per text.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def count_keys_by_label(
    labelled_docs: DataFrame, keys_of: counting.KeyFunction
) -> DataFrame:
    """Count the keys in `text` per `label`, pre-aggregating each batch. Returns `label`, `key` and `count`."""
    partial_counts = labelled_docs.select("label", "text").mapInArrow(
        lambda batches: counting.count_keys(batches, keys_of),
        "label string, key long, count long",
    )
    return partial_counts.groupBy("label", "key").agg(F.sum("count").alias("count"))


def _delete_checkpoint_files(checkpointed: DataFrame) -> None:
    """Delete a checkpoint's files. Spark only does so if configured to, and only after garbage collection."""
    spark = checkpointed.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)
