"""Tests for the helpers that make the operators resilient to data skew and executor loss."""

import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.kernels import (
    adaptive,
    bloom,
    bpe,
    counting,
    fm_index,
    hamming,
    measures,
)
from tests.llm.corpus import list_checkpoint_dirs


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame with a third of its rows on one key, in a session with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def assert_sized_and_distributed(df):
    pandas_df = df.withColumn("task", F.spark_partition_id()).toPandas()
    assert dict(pandas_df["size"].value_counts()) == {1: 20_000, 10_000: 10_000}
    assert pandas_df["task"].value_counts().max() < 2_000


def test_group_aggregates_avoid_partition_skew_without_aqe(skewed_rows):
    size = F.count("*").alias("size")
    assert_sized_and_distributed(
        frames.with_group_aggregates(skewed_rows, "key", [size], spread_by="id")
    )


def test_join_groups_avoids_partition_skew_above_broadcast_limit(
    skewed_rows, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 100)
    salted_df = skewed_rows.withColumn("salt", frames.salt("id"))
    groups_df = salted_df.groupBy("key").agg(
        F.count("*").alias("size"), frames.salt_bitmask()
    )
    assert_sized_and_distributed(frames.join_groups(salted_df, groups_df, "key"))


def test_skew_join_does_not_shuffle_hot_keys(skewed_rows, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 100)
    df = skewed_rows.repartition(32, "id")
    groups_df = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    assert_sized_and_distributed(
        frames.skew_join(df, groups_df, "key").withColumnRenamed("n_rows", "size")
    )


def test_checkpoint_survives_task_retries_and_uses_shared_directory(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    checkpointed_df = frames.checkpoint(
        spark.range(100).mapInArrow(fail_first_attempt, "id long")
    )
    assert sorted(row.id for row in checkpointed_df.collect()) == list(range(100))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_row_key_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    df = spark.sql(
        "VALUES (NULL, ''), ('', NULL), ('', ''), (NULL, NULL), ('a,', 'b'), ('a', ',b')"
    )
    assert df.union(df).select(frames.row_key(*df.columns)).distinct().count() == 6


def test_kernels_unpickle_without_library_installed():
    executor_script = "import pickle, sys; sys.modules['pacewright'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        [adaptive, bloom, bpe, counting, fm_index, hamming, measures]
    )
    subprocess.run([sys.executable, "-c", executor_script], input=payload, check=True)


@pytest.mark.parametrize("join", [frames.join_groups, frames.join_sieved])
@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 1])
def test_group_joins_are_exact_regardless_of_broadcast_limit(
    spark, monkeypatch, join, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(900).select(
        "id", F.greatest("id", F.lit(300)).alias("key"), frames.salt("id")
    )
    groups_df = (
        df.groupBy("key")
        .agg(F.count("*").alias("n"), frames.salt_bitmask())
        .where("key % 2 = 0")
    )
    expected = [(n, 301) for n in range(301)] + [(n, 1) for n in range(302, 900, 2)]
    assert sorted(join(df, groups_df, "key").select("id", "n").collect()) == expected


def test_temporary_checkpoints_cleans_up_only_its_own_scope(spark):
    existing_df = frames.checkpoint(spark.range(3))
    initial_dirs = list_checkpoint_dirs(spark)
    with frames.temporary_checkpoints():
        outer_df = frames.checkpoint(existing_df)
        with pytest.raises(ZeroDivisionError), frames.temporary_checkpoints():
            frames.checkpoint(outer_df)
            frames.checkpoint(outer_df.where(F.lit(False)))
            assert len(list_checkpoint_dirs(spark) - initial_dirs) == 3
            raise ZeroDivisionError
        assert (len(list_checkpoint_dirs(spark) - initial_dirs), outer_df.count()) == (
            1,
            3,
        )
    assert (list_checkpoint_dirs(spark), existing_df.count()) == (initial_dirs, 3)
