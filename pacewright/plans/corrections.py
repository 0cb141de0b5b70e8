"""Jobs that apply the feed of late-arriving corrections to the daily campaign metrics."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import DEFAULTS, Settings
from pacewright.operators import facts
from pacewright.operators.extract import in_category
from pacewright.plans.inputs import Inputs
from pacewright.sinks.outputs import Outputs
from pacewright.sources.schemas import COHORT_COLUMNS, MEASURES


def daily_fact_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply updates, inserts and deletes to the daily campaign fact table and return its active rows.

    Each run writes the current extract's cells to `starting_facts` and merges the full update feed into
    them. The result is written to `daily_facts`, so its readers never see uncorrected values. Rows without
    a valid date go to `quarantine/daily_rows` and `quarantine/daily_updates`.
    """
    inputs = Inputs(spark, data_dir, settings)
    outputs = Outputs(spark, settings)
    detail = inputs.extract().filter(in_category("daily")).drop(*COHORT_COLUMNS)
    updates = inputs.table("daily_updates")
    outputs.table("quarantine/daily_rows").replace_all(
        facts.get_invalid_date_rows(detail)
    )
    outputs.table("quarantine/daily_updates").replace_all(
        facts.get_invalid_date_rows(updates).distinct()
    )

    # Skip rebalancing: grouping by cell already distributes rows evenly, and there are few month partitions.
    base_table, merged_table = (
        outputs.table(name, ["month_start"], rebalance=False)
        for name in ("starting_facts", "daily_facts")
    )
    base_table.replace_all(facts.extract_to_versions(detail))
    merged_table.replace_all(
        facts.newest(base_table.read().unionByName(facts.updates_to_versions(updates)))
    )
    return facts.get_active_cells(merged_table.read()).select(
        *facts.CELL_KEY, *MEASURES, "action", "update_id"
    )


def restatement_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the days whose publications need a rerun because corrections changed their totals."""
    inputs = Inputs(spark, data_dir, settings)
    return facts.find_restated_days(inputs.extract(), inputs.table("daily_updates"))
