"""Dry-run data quality audits of uploads, at file and column level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.functions.numbers import total
from pacewright.operators.columns import union_by_name
from pacewright.sources import cells, uploads
from pacewright.sources.cells import FILE_KEY
from pacewright.sources.uploads import OTHER_ROLE, PLAN_ROLE, file_role


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return the load status of each upload, with its row count or the `reason` it cannot be loaded."""
    role = F.col("file_role")
    classified_df = files_df.select(
        *FILE_KEY,
        file_role().alias("file_role"),
        F.length("content").cast("bigint").alias("size_bytes"),
        F.when(role != OTHER_ROLE, F.col("content")).alias("content"),
    )
    has_required_columns = F.array_contains("header", "category") & F.array_contains(
        "header", "dates"
    )
    file_stats_df = (
        uploads.split_uploads(classified_df)
        .groupBy(*FILE_KEY, "file_role", "size_bytes")
        .agg(
            total(F.array_size("row_numbers")).alias("row_count"),
            F.count_if(has_required_columns).alias("full_headers"),
            F.max("problem").alias("problem"),
        )
    )
    status = (
        F.when(role == OTHER_ROLE, "ignored")
        .when(F.col("problem").isNotNull(), "unreadable")
        .when((role != PLAN_ROLE) & (F.col("full_headers") == 0), "missing_columns")
        .when(F.col("row_count") == 0, "empty")
        .otherwise("ok")
    )
    reason = F.when(status == "unreadable", F.col("problem")).when(
        status == "missing_columns", "the header lacks category or dates"
    )
    return file_stats_df.select(
        "file_id",
        "account_id",
        "file_name",
        "file_role",
        status.alias("status"),
        F.when(status.isin("empty", "ok"), F.col("row_count")).alias("data_rows"),
        "size_bytes",
        reason.alias("reason"),
    )


def audit_columns(exports_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Classify each readable export's columns as known, unknown or missing, and count non-empty and lost values.

    `chunks_df` holds the chunks of `exports_df` and is scanned several times. A column without a header is
    only listed if it has a value. Counts are aggregated map-side, so even a large file shuffles few rows.
    """
    group_key = [*FILE_KEY, "column_name"]
    sentinel_df = chunks_df.filter(F.col("header").isNull() & F.col("problem").isNull())
    expected_df = sentinel_df.select(
        *FILE_KEY, F.explode("types").alias("column_name", "data_type")
    )
    headers_df = chunks_df.select(
        *FILE_KEY, F.explode(F.array_except("header", "untitled")).alias("column_name")
    )
    values_df = cells.filled_values(chunks_df).select(*group_key, "is_lost")
    is_expected = F.count("data_type") > 0
    is_present = F.count("*") > F.count("data_type")
    status = (
        F.when(~is_expected, "unknown").when(is_present, "known").otherwise("missing")
    )
    counts = [
        F.count("is_lost").alias("filled_values"),
        F.count_if("is_lost").alias("lost_values"),
    ]
    stats_df = (
        union_by_name(expected_df, headers_df, values_df)
        .groupBy(group_key)
        .agg(status.alias("status"), *counts)
    )
    chosen_df = uploads.choices(exports_df).select("chosen.file_id", "chosen")
    return stats_df.join(chosen_df, "file_id", "left").select(
        "file_id",
        "column_name",
        "account_id",
        file_role().alias("period_kind"),
        F.col("chosen").isNotNull().alias("is_chosen"),
        "status",
        "filled_values",
        "lost_values",
    )


def lost_values(chunks_df: DataFrame) -> DataFrame:
    """Return every value that is coerced to null on load, with its location and raw text."""
    return cells.filled_values(chunks_df).filter("is_lost").drop("is_lost")
