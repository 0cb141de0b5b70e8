"""Table writes are atomic and rewrite only the affected partitions."""

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pacewright import Settings
from pacewright.config import DAILY
from pacewright.filesystem import Folder
from pacewright.session import run_concurrently
from pacewright.sinks.outputs import Outputs
from pacewright.sinks.published import PublishedTables
from pacewright.sinks.table import ACCOUNT_BUCKET, Table
from pacewright.streaming import appends
from tests.tables import values

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def rows(spark):
    schema = pa.schema(
        {"account_id": pa.int64(), "month": pa.date32(), "amount": pa.int64()}
    )
    return lambda *tuples: spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in tuples], schema)
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), ["month"])
    table.replace_all(
        rows((1, FEBRUARY, 10), (1, MARCH, 20), (2, MARCH, 30), (3, None, 40))
    )
    return table


def add_up(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("account_id", "month")
        .agg(F.sum("amount").alias("amount"))
    )


def amounts(spark, table) -> list[int]:
    return values(Table(spark, table.path).read(), "amount")


def test_read_preserves_column_order_and_null_partitions(spark, table):
    stored = Table(spark, table.path).read()
    expected = [(1, FEBRUARY, 10), (1, MARCH, 20), (2, MARCH, 30), (3, None, 40)]
    assert values(stored, *stored.columns) == expected


def test_merge_rewrites_only_affected_partitions(spark, rows, table):
    before_df = table.read()
    table.merge(rows((1, MARCH, 1), (3, None, 2)), add_up)
    assert amounts(spark, table) == [10, 21, 30, 42]
    (unchanged_file,) = set(before_df.inputFiles()) & set(table.read().inputFiles())
    assert "month=2024-02-01" in unchanged_file
    assert values(before_df, "amount") == [10, 20, 30, 40]
    superseded = sorted(folder.split("month=")[1] for folder in table.unused_folders())
    assert superseded == ["2024-03-01", "__HIVE_DEFAULT_PARTITION__"]


def test_upsert_can_empty_a_partition(spark, rows, table):
    keys_df = rows((2, MARCH, 0), (1, FEBRUARY, 0)).drop("amount")
    table.upsert(rows((2, MARCH, 5), (2, MARCH, 6)), keys_df)
    assert amounts(spark, table) == [5, 6, 20, 40]


def test_batch_replay_is_idempotent(spark, rows, table):
    for batch_id in (0, 0, 1, 1):
        reopened_table = Table(spark, table.path, ["month"])
        assert reopened_table.merge(rows((1, MARCH, 1)), add_up, batch_id) == {
            "month=2024-03-01"
        }
    assert amounts(spark, table) == [10, 22, 30, 40]


def test_merge_rejects_reset_batch_id(rows, table):
    table.merge(rows((1, MARCH, 1)), add_up, batch_id=5)
    with pytest.raises(ValueError, match="checkpoint"):
        table.merge(rows((1, MARCH, 1)), add_up, batch_id=0)


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, rows, table):
    table.merge(rows((1, MARCH, 1)), add_up)
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_append_is_idempotent_and_compacts_only_fragmented_months(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(appends, "REWRITE_EVERY", 4)
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5):
        table = Table(spark, str(tmp_path), ["month", appends.BATCH_ID_COLUMN])
        append_table = appends.AppendTable(
            table, lambda changes: add_up(changes, changes.limit(0))
        )
        append_table.append(
            rows((1, MARCH if batch_id else FEBRUARY, 10**batch_id)), batch_id
        )
    assert values(table.read(), appends.BATCH_ID_COLUMN, "amount") == [
        (0, 1),
        (4, 11_110),
        (5, 100_000),
    ]
    assert values(append_table.read(), "amount") == [1, 111_110]
    assert values(append_table.read(beside=rows((2, FEBRUARY, 0))), "amount") == [1]


@pytest.mark.parametrize("moves_before_the_crash", range(8))
def test_interrupted_revision_is_atomic_across_tables(
    spark, rows, tmp_path, monkeypatch, moves_before_the_crash
):
    published = PublishedTables(spark, str(tmp_path), DAILY)
    table_names = ("outbox", "sums")

    def publish_revision(updates_df, *keys):
        renamed_dfs = [
            df.withColumnRenamed("month", "period_start")
            for df in (updates_df, rows(*keys).drop("amount"))
        ]
        with published.revision({str(month) for _, month, _ in keys}) as stage:
            run_concurrently(spark, lambda name: stage(name, *renamed_dfs), table_names)

    initial_rows = [(1, FEBRUARY, 10), (1, MARCH, 20), (2, MARCH, 30)]
    publish_revision(rows(*initial_rows), *initial_rows)
    original_move, destinations = Folder.move, []

    def move_or_crash(folder, name, new_name):
        if len(destinations) == moves_before_the_crash:
            raise RuntimeError("power cut")
        destinations.append(new_name)
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Folder, "move", move_or_crash)
        publish_revision(rows((1, MARCH, 21)), *initial_rows[:2])
    expected = [21, 30] if moves_before_the_crash else [10, 20, 30]
    assert [values(published.read(name), "amount") for name in table_names] == [
        expected
    ] * 2
    assert destinations == sorted(destinations, key=lambda name: "outbox" in name)

    publish_revision(rows((3, MARCH, 40)), (3, MARCH, 0))
    for name in table_names:
        on_disk_df = spark.read.parquet(f"{tmp_path}/publications/daily/{name}")
        assert values(on_disk_df, "amount") == [*expected, 40]


def test_failed_write_leaves_table_unchanged(spark, rows, table):
    failing_df = rows((1, FEBRUARY, 1), (1, MARCH, 2)).withColumn(
        "amount",
        F.when(F.col("amount") == 2, F.raise_error("disk full")).otherwise(
            F.col("amount")
        ),
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace_all(failing_df)
    assert amounts(spark, table) == [10, 20, 30, 40]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    stored = table.read()
    unshuffled_table = Table(spark, table.path, ["month"], rebalance=False)
    unshuffled_table.replace_all(stored.mapInArrow(fail_first_attempt, stored.schema))
    assert amounts(spark, table) == [10, 20, 30, 40]


def test_stale_writer_fails_on_commit_conflict(spark, rows, table):
    Table(spark, table.path, ["month"]).merge(rows((1, MARCH, 1)), add_up)
    with pytest.raises(FileExistsError):
        table.merge(rows((1, MARCH, 5)), add_up)
    assert amounts(spark, table) == [10, 21, 30, 40]


def test_empty_overwrite_preserves_schema_and_lists_unused_folders(
    spark, rows, table, tmp_path
):
    (first_write_dir,) = tmp_path.glob("_versions/write_id=*")
    assert table.unused_folders() == []
    table.replace_all(rows())
    assert table.read().dtypes == rows().dtypes
    assert table.read().isEmpty()
    assert str(first_write_dir) in table.unused_folders()
    assert first_write_dir.exists()


def test_bucket_count_is_fixed_by_the_first_write(spark, rows, tmp_path):
    accounts_df = rows(*[(account_id, MARCH, 1) for account_id in range(20)])
    Table(spark, str(tmp_path), [ACCOUNT_BUCKET], buckets=3).replace_all(accounts_df)
    table = Table(spark, str(tmp_path), [ACCOUNT_BUCKET], buckets=7)
    assert len(table.merge(accounts_df, add_up)) == 3
    assert amounts(spark, table) == [2] * 20


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        Table(spark, f"{tmp_path}/nothing_here").read()


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", defaultParallelism=64, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_outputs_default_to_the_shared_checkpoint_folder():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (Outputs(session, Settings()).path for _ in range(2))
    assert (
        first_path.startswith("hdfs:///shared/pacewright-")
        and first_path != second_path
    )


def test_outputs_fall_back_to_the_warehouse():
    session = make_fake_cluster_session(
        {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert Outputs(session, Settings()).path.startswith("hdfs:///warehouse/")
