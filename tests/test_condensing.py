"""Check that aggregated extracts retain exactly the data that downstream consumers need."""

from datetime import date, timedelta

import pytest

from pacewright.config import DEFAULTS, PERIOD_KINDS
from pacewright.operators import series
from pacewright.operators.columns import rows_checksum
from pacewright.operators.publications import build_publication
from pacewright.plans.inputs import Inputs
from tests.tables import PAID, values, write_data


@pytest.mark.parametrize("kind", PERIOD_KINDS, ids=lambda kind: kind.name)
def test_history_is_included_in_month_curve_but_not_in_cached_totals(
    spark, tmp_path, kind
):
    as_of = date(2024, 3, 21)
    history_rows = [
        {
            "category": "price",
            "dates": str(as_of - timedelta(n)),
            "channel_type": PAID,
            "price": 2,
        }
        for n in range(50)
    ]
    days = ["2024-03-02", "2024-03-21", "2024-03-32"]
    dated_rows = [{"category": kind.dated_categories[0], "dates": day} for day in days]
    inputs = Inputs(
        spark, write_data(tmp_path, **{kind.table: history_rows + dated_rows}), DEFAULTS
    )
    accounts_df = inputs.table("ad_accounts")
    publication = build_publication(
        kind, inputs.extract(kind), inputs.plan(), accounts_df, DEFAULTS.run_date
    )

    assert publication.totals.count() <= 4
    assert values(publication.due, "as_of", "train_mode") == [(as_of, True)]
    assert (
        dict(values(publication.tables["month_curve"], "dates", "cum_ad_price"))[as_of]
        == 42
    )


def test_pack_series_fills_gaps_without_window_function(spark, messy_dir):
    history_df = Inputs(spark, messy_dir, DEFAULTS).history()
    assert not series.find_gaps(history_df).isEmpty()
    expected = {}
    for row in series.fill_gaps(history_df).orderBy("dates").collect():
        expected.setdefault((row.account_id, row.series), []).append(row.amount)

    packed_df = series.pack_series(history_df)
    assert {
        (row.account_id, row.series): row.amounts for row in packed_df.collect()
    } == expected
    assert "Window" not in packed_df._jdf.queryExecution().executedPlan().toString()


def test_checksum_detects_column_swaps_duplicates_and_nested_changes_but_ignores_row_order(
    spark,
):
    first, second = (5, None, {"a": 1}), (6, 7, None)
    versions = [
        [first, second],
        [second, first],
        [(None, 5, {"a": 1}), second],
        [(5, None, {"a": 2}), second],
        [first, second, second, second],
    ]
    versioned_rows = [
        (version, row) for version, rows in enumerate(versions) for row in rows
    ]
    schema = (
        "version int, row struct<clicks: int, `ad.views`: int, bids: map<string, int>>"
    )
    df = spark.createDataFrame(versioned_rows, schema).select("version", "row.*")
    checksums_df = df.groupBy("version").agg(
        rows_checksum(df.drop("version")).alias("checksum")
    )
    checksums = [row.checksum for row in checksums_df.orderBy("version").collect()]
    assert checksums[0] == checksums[1] and len(set(checksums)) == 4
