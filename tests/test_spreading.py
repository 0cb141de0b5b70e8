"""High-cardinality aggregations must use more partitions, not larger ones, as input files grow."""

from pyspark.sql import functions as F

from pacewright.operators import spreading
from pacewright.plans import extracts
from pacewright.sources.tables import read_table
from tests.tables import make_daily_row, values, write_data


def test_partition_count_scales_with_file_size_for_special_character_paths(
    spark, tmp_path, monkeypatch
):
    input_path = tmp_path / "日报 50% + more"
    data_dir = write_data(
        input_path,
        daily_extract=[
            make_daily_row("2024-03-20", campaign=str(n)) for n in range(100)
        ],
    )
    df = read_table(spark, data_dir, "daily_extract")
    assert (
        spreading.spread(df, "campaign").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )

    file_size = (input_path / "daily_extract.parquet").stat().st_size
    monkeypatch.setattr(spreading, "FILE_BYTES_PER_TASK", file_size // 20 + 1)
    assert spreading.spread(df, "campaign").rdd.getNumPartitions() == 20


def test_repartitions_by_key_without_input_files(spark):
    df = spreading.spread(spark.range(100).withColumn("key", F.col("id") % 10), "key")
    assert (
        values(df.groupBy("key", F.spark_partition_id()).count(), "count") == [10] * 10
    )


def test_duplicate_detection_uses_small_partitions(
    spark, tmp_path, monkeypatch, work_done
):
    rows = [
        make_daily_row("2024-03-20", campaign=str(n), spending=n) for n in range(20_000)
    ]
    data_dir = write_data(
        tmp_path,
        daily_extract=[
            make_daily_row(None),
            *rows,
            rows[7],
            rows[7],
            make_daily_row(None),
        ],
    )
    monkeypatch.setattr(spreading, "FILE_BYTES_PER_TASK", 10_000)
    result = extracts.repeated_lines(spark, data_dir)
    assert work_done(result.collect).most_rows_received < 2_000
    assert values(result, "row_no", "copies", "surplus_spending") == [
        (1, 1, 0),
        (9, 2, 14),
    ]
