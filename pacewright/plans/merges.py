"""Shared job steps for merging uploads into the stored extracts and plan."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.config import PeriodKind
from pacewright.operators import targets
from pacewright.operators.columns import (
    rename_conflicting_columns,
    rows_checksum,
    union_by_name,
)
from pacewright.operators.joins import join_lookup
from pacewright.plans.inputs import MERGED_PLAN, Inputs
from pacewright.session import cached, create_empty_df
from pacewright.sinks.outputs import Outputs
from pacewright.sinks.table import ACCOUNT_BUCKET, RESERVED_COLUMNS
from pacewright.sources import uploads
from pacewright.sources.schemas import EXTRAS, TABLES

logger = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """A table's rows after a merge, and the keys whose rows came from this run's uploads."""

    rows: DataFrame
    uploaded: DataFrame


def merge_exports(inputs: Inputs, outputs: Outputs, kind: PeriodKind) -> MergeResult:
    """Upsert each valid export, replacing its account's rows. The result's `uploaded` includes `file_id`."""
    loaded_exports = outputs.table(f"loaded_exports/{kind.name}")
    preferred_files = uploads.select_preferred_files(inputs.landing_files(), kind.name)
    with cached(uploads.unpack_exports(preferred_files, kind)) as unpacked:
        validation_results = uploads.validate_exports(unpacked, kind)
        quarantine(
            outputs,
            f"{kind.name}_exports",
            validation_results.filter(F.col("reason").isNotNull()),
        )
        loaded_exports.replace_all(
            validation_results.filter(F.col("reason").isNull()).select(
                "account_id", "file_id"
            )
        )
        rows = uploads.data_rows(unpacked).join(
            loaded_exports.read(), "file_id", "left_semi"
        )
        merged_df = _upsert(
            outputs,
            kind.table,
            ACCOUNT_BUCKET,
            given=rename_conflicting_columns(
                inputs.given(kind.table, keep_extras=True), EXTRAS, *RESERVED_COLUMNS
            ),
            rows=rows.select(*TABLES[kind.table], EXTRAS),
            keys=loaded_exports.read().select("account_id"),
        )
    return MergeResult(merged_df, loaded_exports.read())


def merge_plans(inputs: Inputs, outputs: Outputs, year: int) -> MergeResult:
    """Upsert each uploaded month sheet, replacing the stored one."""
    rows = load_plan_workbooks(inputs.landing_files(), outputs, year).drop("file_id")
    source_df = targets.filter_month_sheets(inputs.given("plan_rows"))
    sheet_keys = rows.select(targets.SHEET_KEY)
    return MergeResult(
        _upsert(outputs, MERGED_PLAN, "plan_month", source_df, rows, sheet_keys),
        sheet_keys,
    )


def load_plan_workbooks(files: DataFrame, outputs: Outputs, year: int) -> DataFrame:
    plans_table = outputs.table("uploaded_plans", partition_by=["plan_month"])
    with cached(
        uploads.unpack_plans(uploads.select_preferred_files(files, uploads.PLAN_ROLE))
    ) as unpacked:
        plans_table.replace_all(uploads.get_plan_sheet_rows(unpacked, year))
        quarantine(outputs, "plan_workbooks", uploads.get_unreadable_files(unpacked))
    return plans_table.read()


def quarantine(outputs: Outputs, name: str, files: DataFrame) -> None:
    """Record rejected files for manual review, with their account, file name and rejection reason."""
    table = outputs.table(f"quarantine/{name}")
    table.replace_all(files)
    if count := table.read().count():
        logger.warning("%d uploaded files cannot be used; see %s", count, table.path)


def _upsert(
    outputs: Outputs,
    name: str,
    partition_column: str,
    given: DataFrame,
    rows: DataFrame,
    keys: DataFrame,
) -> DataFrame:
    """Replace the stored rows for `keys` with the uploaded `rows`, in a table seeded from `given`.

    Other keys retain the rows of their last upload, even if that file has been deleted. Only keys that
    never had an upload stay in sync with `given`, and are reloaded from it when new or changed.
    """
    key_columns = keys.columns
    table = outputs.table(name, partition_by=[partition_column])
    lineage_table = outputs.table(f"merged_from/{name}")
    # Lineage holds, per key, the checksum of its rows in `given` at load time, or null if they were uploaded.
    checksums = given.groupBy(key_columns).agg(rows_checksum(given).alias("checksum"))
    lineage_df = (
        lineage_table.read()
        if lineage_table.exists
        else create_empty_df(given.sparkSession, checksums.schema)
    )
    uploaded_keys = (
        lineage_df.filter(F.col("checksum").isNull())
        .select(key_columns)
        .unionByName(keys)
        .distinct()
    )
    synced_checksums = checksums.join(uploaded_keys, key_columns, "left_anti")
    if table.exists:
        changed_keys = synced_checksums.join(
            lineage_df, synced_checksums.columns, "left_anti"
        ).select(key_columns)
        rows = union_by_name(
            join_lookup(given, changed_keys, key_columns, "left_semi"), rows
        )
        keys = keys.unionByName(changed_keys)
    table.upsert(rows, keys, seed=given)
    lineage_table.replace_all(union_by_name(synced_checksums, uploaded_keys))
    return table.read()
