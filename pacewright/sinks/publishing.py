"""Write a publication's tables atomically, as Parquet or CSV, and return them as read back from storage."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.filesystem import Folder
from pacewright.operators.columns import (
    stringify_complex_columns,
    rename_conflicting_columns,
)
from pacewright.operators.joins import broadcast_if_small, join_lookup, anti_join_keys
from pacewright.operators.publications import PERIOD_KEY, Publication
from pacewright.session import cached, run_concurrently
from pacewright.sinks.outputs import Outputs
from pacewright.sinks.published import OUTBOX, SAVES, PublishedTables
from pacewright.sources.schemas import CSV_DIALECT

# Within an account, a table is sorted by the first of these columns that it has.
_SORT_COLUMNS = ["row_no", "dates", "week_no", "month_category"]

# A multiline CSV file is not splittable, so one task reads all of it, and spreadsheets are limited to
# about a million rows. Larger tables are split across multiple files.
ROWS_PER_CSV_FILE = 200_000


@contextmanager
def sharing(publication: Publication) -> Iterator[None]:
    """Cache the DataFrames shared by a publication's tables, so that each series is fitted only once.

    Caching is lazy, so tables that need no forecast do not wait for one.
    """
    with ExitStack() as stack:
        for df in publication.shared:
            stack.enter_context(cached(df))
        yield


def publish(publication: Publication, outputs: Outputs) -> dict[str, DataFrame]:
    """Commit a publication's tables by period, with each account's save record and message, as one revision.

    Rows are upserted by account and period label, leaving all other rows unchanged. If any write
    fails, readers keep seeing the previous version of every table, and no save or message is recorded.
    """
    spark = publication.due.sparkSession
    published = PublishedTables(spark, outputs.path, publication.kind)
    period_starts_df = publication.due.select(
        F.col("period_start").cast("string")
    ).distinct()
    period_starts = [start for (start,) in period_starts_df.collect()]
    assign_period = _make_period_assigner(publication)

    def write_table(name: str) -> StructType:
        if name == OUTBOX:
            return stage_upsert(name, publication.outbox(), publication.announced)
        df = (
            publication.saves
            if name == SAVES
            else assign_period(publication.tables[name])
        )
        return stage_upsert(name, df, publication.periods)

    with published.revision(period_starts) as stage_upsert:
        schemas = run_concurrently(
            spark, write_table, [*publication.tables, SAVES, OUTBOX]
        )
    return {
        name: published.read(name, period_starts, schemas[name])
        for name in [*publication.tables, OUTBOX]
    }


def export_csv(
    publication: Publication, outputs: Outputs, export_dir: str
) -> dict[str, DataFrame]:
    """Export a publication's tables as CSV for spreadsheets, to a new directory that appears once complete.

    Nested columns are serialized as JSON. Every file has a header and at most
    `ROWS_PER_CSV_FILE` rows.
    """
    spark = publication.due.sparkSession
    assign_period = _make_period_assigner(publication)

    def write_table(name: str) -> StructType:
        df = stringify_complex_columns(assign_period(publication.tables[name]))
        writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_CSV_FILE)
        writer.csv(f"{outputs.path}/{staging_dir}/{name}")
        return df.schema

    with Folder(spark, outputs.path).drafting(export_dir) as staging_dir:
        schemas = run_concurrently(spark, write_table, publication.tables)
    return {
        name: spark.read.options(**CSV_DIALECT).csv(
            f"{outputs.path}/{export_dir}/{name}", schema=schema
        )
        for name, schema in schemas.items()
    }


def _make_period_assigner(publication: Publication) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters rows to the published accounts, adds their period columns and sorts them.

    If all accounts share one period, an anti join against the excluded accounts replaces the period lookup.
    """
    common_period = publication.common_period
    accounts_df = broadcast_if_small(
        publication.left_out if common_period else publication.periods
    )

    def assign_period(df: DataFrame) -> DataFrame:
        df = rename_conflicting_columns(df, *PERIOD_KEY[1:])
        if common_period:
            with_period_df = anti_join_keys(df, accounts_df).withColumns(common_period)
        else:
            with_period_df = join_lookup(df, accounts_df, ["account_id"])
        sort_columns = [name for name in _SORT_COLUMNS if name in df.columns]
        return with_period_df.sortWithinPartitions(
            "period_start", "account_id", *sort_columns[:1]
        )

    return assign_period
