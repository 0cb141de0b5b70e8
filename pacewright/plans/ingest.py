"""Jobs that validate and read uploaded files and merge them into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.config import DAILY, DEFAULTS, MONTHLY, WEEKLY, PeriodKind, Settings
from pacewright.operators import targets
from pacewright.operators.extract import summarize_accounts
from pacewright.operators.targets import SHEET_KEY
from pacewright.plans import merges
from pacewright.plans.inputs import Inputs, union_period_kinds
from pacewright.session import cached
from pacewright.sinks.outputs import Outputs
from pacewright.sources import audits, uploads
from pacewright.sources.cells import FILE_KEY, is_workbook


def scan_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the rows of every uploaded CSV export. See `landing_file_audit` for unreadable files."""
    files = uploads.filter_files_by_role(
        Inputs(spark, data_dir, settings).landing_files(), *uploads.EXPORT_ROLES
    )
    return uploads.read_export_rows(files.filter(~is_workbook()))


def scan_workbooks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the first sheet of every uploaded workbook export."""
    files = uploads.filter_files_by_role(
        Inputs(spark, data_dir, settings).landing_files(), *uploads.EXPORT_ROLES
    )
    return uploads.read_export_rows(files.filter(is_workbook()))


def scan_preferred_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the preferred export per account and kind: the latest workbook, or else the latest CSV."""
    files = Inputs(spark, data_dir, settings).landing_files()
    return uploads.read_export_rows(
        uploads.select_preferred_files(files, *uploads.EXPORT_ROLES)
    )


def superseded_uploads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List superseded uploads, such as a new CSV file ignored because a stale workbook takes precedence."""
    return uploads.find_superseded_files(
        Inputs(spark, data_dir, settings).landing_files()
    )


def landing_file_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate every uploaded file and copy the invalid ones to quarantine.

    Writes `landing_audit` and `quarantine/landing_files`.
    """
    files = Inputs(spark, data_dir, settings).landing_files()
    outputs = Outputs(spark, settings)
    audit = outputs.keep("landing_audit", audits.audit_files(files))
    failures = audit.filter(F.col("reason").isNotNull()).select(
        "file_id", "status", "reason"
    )
    merges.quarantine(outputs, "landing_files", files.join(failures, "file_id"))
    return audit.drop("reason")


def export_column_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each readable export's columns as known, unknown or missing, and report lost values.

    A value is lost if it is parsed as null on load, such as "$12" in `price`. Writes
    `export_columns`, and the lost values to `quarantine/export_values`; a rerun overwrites both.
    """
    exports = uploads.filter_files_by_role(
        Inputs(spark, data_dir, settings).landing_files(), *uploads.EXPORT_ROLES
    )
    outputs = Outputs(spark, settings)
    with cached(uploads.split_uploads(exports.select(*FILE_KEY, "content"))) as chunks:
        outputs.table("quarantine/export_values").replace_all(
            audits.lost_values(chunks)
        )
        return outputs.keep("export_columns", audits.audit_columns(exports, chunks))


def ingest_plan_workbooks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the month sheets of each account's latest plan workbook, for the run date's year.

    Writes `uploaded_plans`, partitioned by month, and `quarantine/plan_workbooks`.
    """
    files = Inputs(spark, data_dir, settings).landing_files()
    return merges.load_plan_workbooks(
        files, Outputs(spark, settings), settings.run_date.year
    )


def plan_sheet_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert uploaded plan workbooks into the stored plan and summarize every sheet in the result.

    An uploaded sheet fully replaces the stored one, so lines missing from the upload are deleted.
    Writes `media_plan`, partitioned by month, in addition to the outputs of `ingest_plan_workbooks`.
    """
    inputs = Inputs(spark, data_dir, settings)
    outputs = Outputs(spark, settings)
    existing_df = inputs.plan()
    merged = merges.merge_plans(inputs, outputs, settings.run_date.year)
    month_targets = targets.compute_month_targets(merged.rows, settings.labels)
    return _with_merge_action(
        month_targets, existing_df.select(SHEET_KEY), merged.uploaded
    ).select(
        "account_id",
        *targets.year_and_month(),
        "action",
        "line_count",
        F.col("month_spend_target").alias("month_spend"),
        F.col("month_price_target").alias("month_price"),
        "amount_target",
    )


def extract_snapshot_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace each account's stored rows with its uploaded daily export and summarize every account.

    An account whose export is unreadable or has no as-of date keeps its existing rows. Writes
    `daily_extract`, `loaded_exports/daily` and `quarantine/daily_exports`.
    """
    return _merge_exports(
        Inputs(spark, data_dir, settings), Outputs(spark, settings), DAILY
    )


def period_extract_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the weekly and monthly exports using the same logic as `extract_snapshot_merge`."""
    inputs = Inputs(spark, data_dir, settings)
    outputs = Outputs(spark, settings)
    return union_period_kinds(
        [WEEKLY, MONTHLY], lambda kind: _merge_exports(inputs, outputs, kind)
    )


def _merge_exports(inputs: Inputs, outputs: Outputs, kind: PeriodKind) -> DataFrame:
    existing_df = inputs.extract(kind)
    merged = merges.merge_exports(inputs, outputs, kind)
    summary = summarize_accounts(merged.rows, kind)
    return _with_merge_action(
        summary, existing_df.select("account_id"), merged.uploaded
    ).select("account_id", "action", "file_id", *summary.drop("account_id").columns)


def _with_merge_action(
    df: DataFrame, existing_keys: DataFrame, uploaded_keys: DataFrame
) -> DataFrame:
    """Add each key's merge action (kept, replaced or inserted) and the columns of `uploaded_keys`."""
    key_columns = existing_keys.columns
    action = F.when(F.col("is_uploaded").isNull(), "kept").when(
        F.col("was_stored"), "replaced"
    )
    return (
        df.join(
            existing_keys.distinct().withColumn("was_stored", F.lit(True)),
            key_columns,
            "left",
        )
        .join(
            uploaded_keys.distinct().withColumn("is_uploaded", F.lit(True)),
            key_columns,
            "left",
        )
        .withColumn("action", action.otherwise("inserted"))
    )
