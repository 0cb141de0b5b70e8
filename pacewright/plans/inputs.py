"""Input tables and derived DataFrames shared across jobs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacewright.config import DAILY, PeriodKind, Settings
from pacewright.functions.numbers import checksum
from pacewright.operators import archive, calendars, curves, kpis, series, targets
from pacewright.operators.columns import rename_conflicting_columns, union_by_name
from pacewright.operators.extract import condensed
from pacewright.session import create_empty_df
from pacewright.sinks.published import SAVES, PublishedTables
from pacewright.sinks.table import Table
from pacewright.sources.folders import read_landing_folder
from pacewright.sources.layouts import list_files
from pacewright.sources.schemas import TABLES, to_ddl
from pacewright.sources.tables import read_table, table_path

MERGED_PLAN = "media_plan"


class Inputs:
    """Reader for the source tables in `data_dir`, which are all empty if it is None.

    Once uploads have been merged into an extract or the plan in `settings.output_dir`, the merged
    table takes precedence over the one in `data_dir`.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, settings: Settings):
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings
        self._opened: dict[tuple[str, bool], DataFrame] = {}
        self._totals: dict[PeriodKind, DataFrame] = {}

    def table(self, name: str, keep_extras: bool = False) -> DataFrame:
        """Read a table, memoizing the DataFrame so that all parts of a job see the same files."""
        if (name, keep_extras) not in self._opened:
            if merged_table := self._stored(name):
                df = (
                    merged_table.read()
                    if keep_extras
                    else merged_table.read().select(*TABLES[name])
                )
            else:
                df = self.given(name, keep_extras)
            self._opened[name, keep_extras] = df
        return self._opened[name, keep_extras]

    def given(self, name: str, keep_extras: bool = False) -> DataFrame:
        """Read a source table from `data_dir`, ignoring any merged uploads."""
        if self._data_dir is None:
            return create_empty_df(
                self._spark, StructType.fromDDL(to_ddl(TABLES[name]))
            )
        return read_table(self._spark, self._data_dir, name, keep_extras)

    def version(self, name: str) -> str:
        """Return a table's version string, derived from file names, sizes and timestamps without reading rows."""
        if merged_table := self._stored(MERGED_PLAN if name == "plan_rows" else name):
            return f"merge-{merged_table.version}"
        if self._data_dir is None:
            return "empty"
        files = list_files(self._spark, table_path(self._spark, self._data_dir, name))
        return files.agg(checksum()).first()[0]

    def landing_files(self) -> DataFrame:
        if self._settings.landing_dir:
            return read_landing_folder(self._spark, self._settings.landing_dir)
        return self.table("landing_files")

    def extract(self, kind: PeriodKind = DAILY, keep_extras: bool = False) -> DataFrame:
        return self.table(kind.table, keep_extras)

    def plan(self) -> DataFrame:
        merged_table = self._stored(MERGED_PLAN)
        return (
            merged_table.read()
            if merged_table
            else targets.filter_month_sheets(self.table("plan_rows"))
        )

    def plan_rows(self) -> DataFrame:
        """Return all plan sheets, including drafts, with merged month sheets replacing the source ones."""
        merged_table = self._stored(MERGED_PLAN)
        source_df = self.table("plan_rows")
        return (
            targets.with_drafts(merged_table.read(), source_df)
            if merged_table
            else source_df
        )

    def archive(self, *kinds: PeriodKind) -> DataFrame:
        """Union the source archive with the save records published to `output_dir` for `kinds`."""
        source_df = self.table("archive")
        output_dir = self._settings.output_dir
        published = [
            PublishedTables(self._spark, output_dir, kind)
            for kind in kinds
            if output_dir
        ]
        save_records = [
            tables.read(SAVES, schema=source_df.schema).select(source_df.columns)
            for tables in published
        ]
        return union_by_name(source_df, *save_records)

    def due(self, kind: PeriodKind) -> DataFrame:
        """Return each account's publication due in this run, with its previous saved publication."""
        periods = calendars.with_period(
            self.calendar(kind), kind, self._settings.run_date
        )
        return archive.with_previous_publication(periods, kind, self.archive(kind))

    def calendar(self, kind: PeriodKind = DAILY) -> DataFrame:
        return calendars.publication_calendar(self.extract(kind), kind)

    def day_totals(self) -> DataFrame:
        return kpis.day_totals(self.extract(), self._settings.labels)

    def history(self) -> DataFrame:
        return series.history(self.extract(), self.calendar(), self._settings.labels)

    def packed_series(self, *names: str) -> DataFrame:
        """Return one row per account for each named series, defaulting to all three."""
        history = self.history()
        return series.pack_series(
            history.filter(F.col("series").isin(*names)) if names else history
        )

    def totals(self, kind: PeriodKind = DAILY) -> DataFrame:
        """Return the `condensed` extract, memoized so that all parts of a job share one scan."""
        if kind not in self._totals:
            self._totals[kind] = condensed(
                self.extract(kind), kind, self._settings.labels
            )
        return self._totals[kind]

    def pace(self, kind: PeriodKind = DAILY) -> DataFrame:
        calendar = calendars.publication_calendar(self.totals(kind), kind)
        curve = curves.month_curve(
            self.totals(kind), calendar, kind, self._settings.labels
        )
        return curves.expected_pace(curve, calendar)

    def _stored(self, name: str) -> Table | None:
        if not self._settings.output_dir:
            return None
        table = Table(self._spark, f"{self._settings.output_dir}/{name}")
        return table if table.exists else None


def union_period_kinds(
    kinds: Iterable[PeriodKind], build: Callable[[PeriodKind], DataFrame]
) -> DataFrame:
    """Union the results of `build` for each kind, adding a `period_kind` column."""

    def build_tagged(kind: PeriodKind) -> DataFrame:
        return rename_conflicting_columns(build(kind), "period_kind").select(
            F.lit(kind.name).alias("period_kind"), "*"
        )

    return union_by_name(*map(build_tagged, kinds))
