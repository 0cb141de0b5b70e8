"""Select and parse uploaded exports and plan workbooks.

`files` always has the `landing_files` schema, with one whole file per row. Selection uses only
file metadata, and only the selected files leave the task that reads them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import DAILY, PERIOD_KINDS, PeriodKind
from pacewright.functions.dates import MONTH_SHEETS, parse_day, sheet_month
from pacewright.operators.joins import MAX_BROADCAST_KEYS, join_lookup
from pacewright.operators.sieve import semi_join_keys
from pacewright.sources import cells
from pacewright.sources.cells import FILE_KEY, ColumnSpec, is_workbook
from pacewright.sources.schemas import (
    DAILY_EXPORT,
    EXTRAS,
    PERIOD_EXPORT,
    PLAN_HEADERS,
    PLAN_SHEET,
)

PLAN_ROLE = "plan"
OTHER_ROLE = "other"

# Maps each accepted file name (exact match) to its role.
FILE_ROLES = {
    "投放计划与目标.xlsx": PLAN_ROLE,
    **{
        f"data_{kind.name}.{ext}": kind.name
        for kind in PERIOD_KINDS
        for ext in ("xlsx", "csv")
    },
}
EXPORT_ROLES = tuple(kind.name for kind in PERIOD_KINDS)

_PLAN_COLUMNS = {
    name: ColumnSpec(PLAN_HEADERS[name], data_type)
    for name, data_type in PLAN_SHEET.items()
}


def file_role() -> Column:
    return F.coalesce(
        _string_map_literal(FILE_ROLES)[F.col("file_name")], F.lit(OTHER_ROLE)
    )


def filter_files_by_role(files: DataFrame, *roles: str) -> DataFrame:
    """Return all uploads with one of the given roles, including superseded ones."""
    names = [name for name, role in FILE_ROLES.items() if role in roles]
    return files.filter(F.col("file_name").isin(names))


def choices(files: DataFrame) -> DataFrame:
    """Return the `chosen` upload's format, timestamp and id per account and `file_role`.

    Workbooks take precedence over CSV files regardless of age; ties go to the latest upload, then
    the highest id. Readability is ignored, so a corrupt upload is never silently replaced
    by a stale one.
    """
    precedence = F.struct(is_workbook().alias("is_workbook"), "modified_at", "file_id")
    return files.groupBy("account_id", file_role().alias("file_role")).agg(
        F.max(precedence).alias("chosen")
    )


def select_preferred_files(
    files: DataFrame, *roles: str, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the upload that `choices` selects per account and role, without shuffling file content."""
    candidates = filter_files_by_role(files, *roles)
    return semi_join_keys(
        candidates, choices(candidates).select("chosen.file_id"), max_broadcast
    )


def find_superseded_files(files: DataFrame) -> DataFrame:
    """Return the superseded uploads with the reason for each.

    Rows flagged `is_newer` need attention: a stale workbook is taking precedence over a newer CSV file.
    """
    candidates = filter_files_by_role(files, *FILE_ROLES.values())
    files_with_role = candidates.withColumn("file_role", file_role())
    chosen_modified_at = F.col("chosen.modified_at")
    reason = (
        F.when(F.col("chosen.is_workbook") != is_workbook(), "workbook")
        .when(chosen_modified_at > F.col("modified_at"), "later_upload")
        .otherwise("higher_id")
    )
    return (
        join_lookup(files_with_role, choices(candidates), ["account_id", "file_role"])
        .filter(F.col("file_id") != F.col("chosen.file_id"))
        .select(
            *FILE_KEY,
            "modified_at",
            F.col("chosen.file_id").alias("chosen_file_id"),
            reason.alias("beaten_by"),
            (F.col("modified_at") > chosen_modified_at).alias("is_newer"),
        )
    )


def split_uploads(files: DataFrame) -> DataFrame:
    """Split files with `cells.split_into_chunks`, using the sheets and column types for each file's role."""
    role = file_role()
    column_types = (
        F.when(role == PLAN_ROLE, _string_map_literal(dict(_PLAN_COLUMNS.values())))
        .when(role == DAILY.name, _string_map_literal(DAILY_EXPORT))
        .otherwise(_string_map_literal(PERIOD_EXPORT))
    )
    return cells.split_into_chunks(
        files, column_types, sheet_names=F.when(role == PLAN_ROLE, F.lit(MONTH_SHEETS))
    )


def unpack_exports(files: DataFrame, kind: PeriodKind = DAILY) -> DataFrame:
    """Parse CSV files and the first sheet of workbooks; see `data_rows` and `get_unreadable_files`."""
    schema = DAILY_EXPORT if kind == DAILY else PERIOD_EXPORT
    column_specs = {
        name: ColumnSpec(name, data_type) for name, data_type in schema.items()
    }
    return cells.parse_typed_rows(
        split_uploads(files.select(*FILE_KEY, "content")), column_specs
    )


def unpack_plans(files: DataFrame) -> DataFrame:
    """Parse the monthly sheets of plan workbooks; see `get_plan_sheet_rows` and `get_unreadable_files`."""
    return cells.parse_typed_rows(
        split_uploads(files.select(*FILE_KEY, "content")), _PLAN_COLUMNS
    )


def data_rows(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the typed rows below the header. Unreadable files are skipped, or fail the job if `strict`."""
    is_data = F.col("row_no") > 0
    if strict:
        error_message = F.format_string(
            "cannot read %3$s (file %2$d, account %1$d): %4$s", *FILE_KEY, "problem"
        )
        is_data = F.when(F.col("problem").isNull(), is_data).otherwise(
            F.raise_error(error_message)
        )
    return parsed_df.filter(is_data).drop("problem")


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse with the reason for each."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        *FILE_KEY, F.col("problem").alias("reason")
    )


def read_export_rows(files: DataFrame, strict: bool = False) -> DataFrame:
    """Read the rows of uploaded exports. Missing columns are null; unrecognized ones go to `EXTRAS`.

    Recognized columns depend on the period kind: a weekly extract has no `region`, so it counts as an extra.
    """
    return data_rows(unpack_exports(files), strict).select(
        "account_id",
        file_role().alias("period_kind"),
        "file_id",
        "row_no",
        *DAILY_EXPORT,
        EXTRAS,
    )


def validate_exports(parsed_df: DataFrame, kind: PeriodKind) -> DataFrame:
    """Return one row per parsed export with its rejection `reason`, which is null for a valid export.

    An export without an as-of date is rejected because it would leave its account with no publication.
    """
    has_valid_date = (
        F.col("category").isin(*kind.dated_categories) & parse_day("dates").isNotNull()
    )
    date_error = F.when(F.count_if(has_valid_date) == 0, "no row with a valid day")
    return parsed_df.groupBy(FILE_KEY).agg(
        F.coalesce(F.max("problem"), date_error).alias("reason")
    )


def get_plan_sheet_rows(parsed_df: DataFrame, year: int) -> DataFrame:
    """Return the rows of parsed plan workbooks. `year` is required because sheet names do not include it."""
    plan_month = sheet_month(F.lit(year), "sheet_name").alias("plan_month")
    return data_rows(parsed_df).select(
        "account_id", plan_month, "row_no", "file_id", *PLAN_SHEET
    )


def _string_map_literal(entries: dict[str, str]) -> Column:
    """Build a constant map column from a single literal to avoid a JVM call per key and value."""
    return F.str_to_map(
        F.lit(";".join(map("=".join, entries.items()))), F.lit(";"), F.lit("=")
    )
