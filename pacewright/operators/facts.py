"""Daily campaign facts with late-arriving corrections.

A cell is one campaign-day, keyed by account, date, channel type, channel, region and campaign with
null-safe equality. The extract provides a cell's initial version, and each update fully replaces it.
The latest version wins regardless of arrival order, so applying updates is idempotent. A deleted
cell is kept as a tombstone so that an older update cannot restore it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels
from pacewright.functions.dates import is_valid_day, month_start, parse_day
from pacewright.functions.numbers import (
    as_money,
    sum_measures,
    money_total,
    zero_if_null,
    safe_divide,
    total,
)
from pacewright.operators.columns import (
    unique_value_or_null,
    column,
    rename_conflicting_columns,
    get_extra_columns,
)
from pacewright.operators.extract import (
    get_dated_daily_rows,
    in_category,
    filter_valid_dates,
)
from pacewright.operators.joins import join_lookup, anti_join_keys
from pacewright.operators.spreading import spread
from pacewright.operators.targets import with_month_targets
from pacewright.sources.schemas import CAMPAIGN_LABELS, EXTRAS, MEASURES, TABLES

CELL_KEY = ["account_id", "dates", *CAMPAIGN_LABELS]
IS_PENDING = "awaits_next_extract"

# A cell's versions are ranked by these columns, in this order.
_VERSION_COLUMNS = ["updated_at", "update_id", "is_deleted", *MEASURES]


def extract_to_versions(extract: DataFrame) -> DataFrame:
    """Aggregate a daily extract into initial cell versions. Their null `updated_at` ranks below any update."""
    cells = (
        get_dated_daily_rows(extract)
        .groupBy(CELL_KEY)
        .agg(*sum_measures(*MEASURES), *_default_version_columns())
    )
    return cells.withColumns(
        {"in_extract": F.lit(True), "month_start": month_start("dates")}
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert each update with a valid date into a cell version, replacing null measures with 0."""
    return filter_valid_dates(updates).select(
        *CELL_KEY,
        as_money(zero_if_null("spending")).alias("spending"),
        zero_if_null("num_dev").alias("num_dev"),
        zero_if_null("num_rech_dev").alias("num_rech_dev"),
        as_money(zero_if_null("price")).alias("price"),
        "updated_at",
        "update_id",
        F.col("is_deleted").eqNullSafe(True).alias("is_deleted"),
        F.lit(False).alias("in_extract"),
        month_start("dates").alias("month_start"),
    )


def get_invalid_date_rows(df: DataFrame) -> DataFrame:
    """Return update or extract rows with a missing or invalid date, unchanged except for a `reason` column."""
    reason = F.when(F.col("dates").isNull(), "missing day").otherwise("unreadable day")
    return df.filter(parse_day("dates").isNull()).withColumn("reason", reason)


def newest(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each cell, ordered by `updated_at` and then `update_id`."""
    latest_version = F.max(F.struct(*_VERSION_COLUMNS))
    return (
        versions.groupBy(cell_key_hash(), *CELL_KEY)
        .agg(
            latest_version.alias("winner"), F.bool_or("in_extract").alias("in_extract")
        )
        .select("*", "winner.*", month_start("dates").alias("month_start"))
        .drop("cell_hash", "winner")
    )


def get_active_cells(facts: DataFrame) -> DataFrame:
    """Return non-deleted cells, with an `action` column marking each as kept, updated or inserted."""
    action = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("in_extract"), "updated")
        .otherwise("inserted")
    )
    return facts.filter(~F.col("is_deleted")).withColumn("action", action)


def apply_corrections(detail: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert each corrected cell's `newest` version into the detail rows, dropping deleted cells."""
    join_keys = [cell_key_hash(), F.struct(*CELL_KEY).alias("cell")]
    uncorrected = anti_join_keys(
        detail.select("*", *join_keys), corrections.select(join_keys)
    )
    return uncorrected.select(detail.columns).unionByName(
        get_active_cells(corrections).select(detail.columns)
    )


def apply_updates_to_extract(
    extract: DataFrame, updates: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Apply updates to a daily extract, replacing its dated detail rows with one row per cell.

    Each cell takes the `row_no` of its first row. Extra columns have no known aggregation rule, so a cell
    keeps the value if its rows agree and gets null if they conflict. The same applies to each key in
    `EXTRAS`. Cells after their account's as-of date are flagged `IS_PENDING`, and cells of accounts
    without an as-of date are dropped. All other rows pass through.
    """
    extract = rename_conflicting_columns(extract, IS_PENDING)
    cells = get_active_cells(
        _merge_cell_versions(extract, newest(updates_to_versions(updates)))
    )
    detail = join_lookup(
        cells, calendar.select("account_id", "as_of"), ["account_id"]
    ).select(
        "account_id",
        F.lit("daily").alias("category"),
        F.col("dates").cast("string"),
        *CAMPAIGN_LABELS,
        *MEASURES,
        "further.*",
        (F.col("dates") > F.col("as_of")).alias(IS_PENDING),
    )
    passthrough = extract.filter(
        ~(in_category("daily") & is_valid_day("dates")).eqNullSafe(True)
    )
    return passthrough.withColumn(IS_PENDING, F.lit(False)).unionByName(
        detail, allowMissingColumns=True
    )


def compute_daily_contributions(
    detail: DataFrame, labels: Labels = LABELS, sign: int = 1
) -> DataFrame:
    """Compute each detail row's contribution to its daily totals. Use `sign=-1` to retract it."""
    channel_type = F.col("channel_type")
    return detail.select(
        "account_id",
        month_start("dates").alias("month_start"),
        "dates",
        F.lit(sign).cast("bigint").alias("row_count"),
        as_money(
            F.when(channel_type == labels.paid_type, sign * F.col("spending"))
        ).alias("spending"),
        as_money(F.when(channel_type.isNotNull(), sign * F.col("price"))).alias(
            "price"
        ),
    )


def day_sums(shares: DataFrame) -> DataFrame:
    """Sum `compute_daily_contributions` output, or existing daily totals, by account and date."""
    sums = sum_measures("row_count", "spending", "price")
    return shares.groupBy("account_id", "month_start", "dates").agg(*sums)


def compute_monthly_kpis(
    daily_totals: DataFrame, plan: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Compute paid spend, revenue, ROI and completion for each month with a positive `day_sums` row count."""
    monthly_totals = (
        daily_totals.filter(F.col("row_count") > 0)
        .groupBy("account_id", "month_start")
        .agg(
            F.max("dates").alias("as_of"),
            money_total("spending").alias("cumulate_spend"),
            money_total("price").alias("cumulate_all_price"),
        )
    )
    return with_month_targets(monthly_totals, plan, labels).select(
        *monthly_totals.columns,
        safe_divide("cumulate_all_price", "cumulate_spend").alias("cumulate_all_roi"),
        safe_divide("cumulate_spend", "month_spend_target").alias("spend_complete"),
        safe_divide("cumulate_all_price", "month_price_target").alias("price_complete"),
    )


def find_restated_days(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Find days whose spend, devices or revenue are changed by the updates, with before and after totals."""
    agg_funcs = {"spending": money_total, "num_dev": total, "price": money_total}
    campaign_key = F.struct(*CAMPAIGN_LABELS)
    versions = updates_to_versions(updates)
    new_values = [
        zero_if_null(F.when(~F.col("is_deleted"), F.col(name))).alias(f"new_{name}")
        for name in agg_funcs
    ]
    latest_updates = newest(versions).select(
        "account_id", "dates", campaign_key.alias("cell"), *new_values
    )

    # Rows without an update do not change, so they can be aggregated into a single group per day.
    updated_keys = versions.groupBy(cell_key_hash()).agg(
        F.lit(True).alias("has_update")
    )
    detail = join_lookup(
        get_dated_daily_rows(extract).select("*", cell_key_hash()),
        updated_keys,
        ["cell_hash"],
        "left",
    )
    cells = (
        detail.withColumn("cell", F.when(F.col("has_update"), campaign_key))
        .unionByName(latest_updates, allowMissingColumns=True)
        .groupBy("account_id", "dates", "cell")
        .agg(
            F.count("cell_hash").alias("extract_rows"),
            *(F.sum(name).alias(name) for name in agg_funcs),
            *(F.max(f"new_{name}").alias(f"new_{name}") for name in agg_funcs),
        )
    )

    before_after_aggs = []
    for name, agg_func in agg_funcs.items():
        before_after_aggs.append(agg_func(name).alias(f"{name}_before"))
        before_after_aggs.append(
            agg_func(F.coalesce(f"new_{name}", name)).alias(f"{name}_after")
        )
    daily_totals = cells.groupBy("account_id", "dates").agg(
        *before_after_aggs,
        F.count("new_num_dev").alias("cells_updated"),
        (F.sum("extract_rows") == 0).alias("is_new_day"),
    )
    return daily_totals.filter(
        " OR ".join(f"{name}_before <> {name}_after" for name in agg_funcs)
    )


def cell_key_hash() -> Column:
    """Hash the cell key into a compact value that is cheap to sort and shuffle.

    The hash only identifies candidate matches. A collision adds a little work but never changes the result.
    """
    return F.xxhash64(*CELL_KEY).alias("cell_hash")


def _default_version_columns() -> list[Column]:
    return [
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("is_deleted"),
    ]


def _merge_cell_versions(extract: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the latest version of each cell, with the extract's passthrough columns in the `further` struct.

    `corrections` has at most one version per cell, so `max` can select each of its columns independently.
    This aggregates and corrects the detail in a single shuffle, avoiding the sort needed to rank versions.
    """
    # Alias the extra columns, since their names could collide with those used here.
    extra_columns = get_extra_columns(extract, TABLES["daily_extract"])
    aliases = {name: f"unknown_{index}" for index, name in enumerate(extra_columns)}
    aliased_columns = [column(name).alias(aliases[name]) for name in extra_columns]
    detail = get_dated_daily_rows(extract).select(
        *CELL_KEY, "row_no", *MEASURES, *aliased_columns
    )
    new_versions = corrections.select(
        *CELL_KEY, *(F.col(name).alias(f"new_{name}") for name in _VERSION_COLUMNS)
    )
    combined = detail.withColumn("in_extract", F.lit(True)).unionByName(
        new_versions, allowMissingColumns=True
    )

    passthrough = {
        "row_no": F.min("row_no"),
        **{name: unique_value_or_null(aliases[name]) for name in extra_columns},
    }
    if (EXTRAS, "string") in extract.dtypes:
        combined = combined.unionByName(
            _get_consistent_extras(extract), allowMissingColumns=True
        )
        passthrough[EXTRAS] = F.coalesce(
            passthrough[EXTRAS], F.first(EXTRAS, ignorenulls=True)
        )

    in_extract = F.count("in_extract") > 0
    is_updated = F.max("new_is_deleted").isNotNull()
    extract_version = F.when(
        in_extract, F.struct(*_default_version_columns(), *sum_measures(*MEASURES))
    )
    update_version = F.when(
        is_updated,
        F.struct(*(F.max(f"new_{name}").alias(name) for name in _VERSION_COLUMNS)),
    )
    return (
        spread(combined, *CELL_KEY)
        .groupBy(CELL_KEY)
        .agg(
            F.greatest(extract_version, update_version).alias("winner"),
            in_extract.alias("in_extract"),
            F.struct(*(expr.alias(name) for name, expr in passthrough.items())).alias(
                "further"
            ),
        )
        .select(*CELL_KEY, "in_extract", "further", "winner.*")
    )


def _get_consistent_extras(extract: DataFrame) -> DataFrame:
    """Return the `EXTRAS` entries that have a single distinct non-null value within each cell."""
    entries = get_dated_daily_rows(extract).select(
        *CELL_KEY, F.explode(F.from_json(EXTRAS, "map<string,string>"))
    )
    consistent = (
        entries.groupBy(*CELL_KEY, "key")
        .agg(unique_value_or_null("value").alias("value"))
        .dropna(subset="value")
    )
    extras_map = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("key", "value")))
    )
    return consistent.groupBy(CELL_KEY).agg(F.to_json(extras_map).alias(EXTRAS))
