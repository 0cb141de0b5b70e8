"""Aggregations of daily detail rows by channel type, channel, region, day and campaign."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewright.functions.numbers import (
    as_money,
    sum_measures,
    money_total,
    safe_divide,
)
from pacewright.operators.extract import get_daily_rows, get_dated_daily_rows
from pacewright.operators.spreading import spread
from pacewright.sources.schemas import MEASURES

DIMENSIONS = ["channel_type", "channel_name", "region", "dates"]

GRAINS = {
    "type": ["channel_type"],
    "channel_region": ["channel_name", "region"],
    "day": ["dates"],
    "type_day": ["channel_type", "dates"],
    "channel_day": ["channel_name", "dates"],
    "region_day": ["region", "dates"],
    "type_region_day": ["channel_type", "region", "dates"],
    "total": [],
}

_ACCOUNT_PARTITIONS = 256
_ROWS_PER_CHUNK = 20_000


def aggregate_by(extract: DataFrame, *dimensions: str) -> DataFrame:
    """Sum measures and compute ROI by account and `dimensions`, excluding rows with a null dimension."""
    return (
        get_daily_rows(extract)
        .groupBy("account_id", *dimensions)
        .agg(*sum_measures(*MEASURES))
        .dropna(subset=dimensions)
        .withColumn("roi", safe_divide("price", "spending"))
    )


def grain_name(
    grains: Mapping[str, Iterable[str]], dimensions: Sequence[str]
) -> Column:
    """Return the name of each row's grouping set. `dimensions` must be the last grouping columns."""
    map_entries = []
    for name, grain_cols in grains.items():
        bits = "".join(
            "0" if dimension in grain_cols else "1" for dimension in dimensions
        )
        map_entries += [F.lit(int(bits, 2)), F.lit(name)]
    return F.create_map(*map_entries)[F.grouping_id().cast("int")]


def segment_totals(extract: DataFrame) -> DataFrame:
    """Compute `aggregate_by` for all `GRAINS` in one pass. The grand total is the sum over channel types."""
    # Chunk each export so that a small account is aggregated by one task and a large one by many.
    chunk_id = F.floor(F.col("row_no") / _ROWS_PER_CHUNK)
    detail = spread(
        get_daily_rows(extract).withColumn("stretch", chunk_id), "account_id", "stretch"
    )
    # Pre-aggregate to the finest grain to avoid replicating the detail rows for every grouping set.
    pre_aggregated = detail.groupBy("account_id", "stretch", *DIMENSIONS).agg(
        *sum_measures(*MEASURES)
    )
    flagged = pre_aggregated.withColumn(
        "has_type", F.when(F.col("channel_type").isNotNull(), True)
    )
    grains = GRAINS | {"total": ["has_type"]}
    keys = [*DIMENSIONS, "has_type"]
    has_null_key = F.greatest(
        *((F.grouping(key) == 0) & F.col(key).isNull() for key in keys)
    )
    return (
        flagged.groupingSets(
            [["account_id", *grain_cols] for grain_cols in grains.values()],
            "account_id",
            *keys,
        )
        .agg(
            grain_name(grains, keys).alias("grain"),
            has_null_key.alias("lacks_key"),
            *sum_measures(*MEASURES),
        )
        .filter(~F.col("lacks_key"))
        .select(
            "account_id",
            "grain",
            *DIMENSIONS,
            *MEASURES,
            safe_divide("price", "spending").alias("roi"),
        )
    )


def spend_movers(extract: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's top campaigns by absolute spend change between its last two days, with ties."""
    daily_rows = get_dated_daily_rows(extract)
    # The collected set is bounded by the number of calendar days, regardless of row count.
    dates_desc = F.sort_array(F.collect_set("dates"), asc=False)
    last_two_days = (
        daily_rows.groupBy("account_id")
        .agg(
            F.get(dates_desc, 0).alias("as_of"), F.get(dates_desc, 1).alias("prev_date")
        )
        .filter(F.col("prev_date").isNotNull())
        .withColumn("dates", F.explode(F.array("as_of", "prev_date")))
    )
    # An account's last two days also rank in the last two of any subset that contains them. Spark applies
    # this limit within each task before the shuffle, and the salt spreads large accounts across partitions.
    salt = F.pmod(
        F.hash("channel_name", "region", "campaign"), F.lit(_ACCOUNT_PARTITIONS)
    )
    recency = F.dense_rank().over(
        Window.partitionBy("account_id", salt).orderBy(F.desc("dates"))
    )
    is_latest = F.col("dates") == F.col("as_of")
    changes = (
        daily_rows.withColumn("recency", recency)
        .filter(F.col("recency") <= 2)
        .join(last_two_days, ["account_id", "dates"])
        .groupBy(
            "account_id", "channel_name", "region", "campaign", "as_of", "prev_date"
        )
        .agg(
            money_total("spending", is_latest).alias("spending"),
            money_total("spending", ~is_latest).alias("prev_spending"),
        )
        .withColumn(
            "spend_change", as_money(F.col("spending") - F.col("prev_spending"))
        )
        .filter(F.col("spend_change") != 0)
    )
    # Spark applies the rank limit within each task before shuffling by account.
    rank_window = Window.partitionBy("account_id").orderBy(F.abs("spend_change").desc())
    return changes.withColumn("rank_no", F.rank().over(rank_window)).filter(
        F.col("rank_no") <= top_n
    )
