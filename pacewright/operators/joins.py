"""Many-to-one join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.session import get_cpu_task_count

# At this limit, keys with a few numeric and date columns take tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `keys_df` is small. Triggers a count and assumes fixed-width rows."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, without sending a hot key to a single task.

    `lookup_df` grows with the data, so it gets no broadcast hint: Spark broadcasts it only if it is
    small, and otherwise splits the skewed partitions of `df`. This skew join optimization requires
    both sides to come directly from a shuffle, which an aggregate on the same keys does not.
    Rebalancing the lookup side adds that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(on), how)


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`, which must contain only the join key columns."""
    return join_lookup(df, keys_df, keys_df.columns, "left_anti").to(df.schema)


def repartition_by_account(df: DataFrame) -> DataFrame:
    """Repartition a table with few rows per account for reuse across multiple aggregations and joins.

    Spark reuses a shuffle only if its subplans are identical, but predicate pushdown and column pruning
    make them differ. The generator acts as an optimization barrier, so all downstream consumers
    share one scan and one partitioning by account. Rows with a null `account_id` are dropped.
    """
    account_id = F.col("account_id")
    partitioned_df = df.filter(account_id.isNotNull()).repartition(
        get_cpu_task_count(df.sparkSession), account_id
    )
    return partitioned_df.select(
        account_id, F.inline(F.array(F.struct(*df.drop("account_id").columns)))
    )
