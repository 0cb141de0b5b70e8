"""Tests for daily KPI business rules, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from pacewright import Labels, Settings
from pacewright.operators import breakdowns
from pacewright.plans import media_plan, performance, portfolio
from pacewright.sources.tables import read_table
from tests.tables import (
    ORGANIC,
    assert_same_table,
    make_daily_row,
    get_single_row,
    make_plan_row,
    values,
    write_data,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    extract = [
        make_daily_row("2024-02-28", spending=10, price=5),
        make_daily_row("2024/03/02", spending=10, price=5),
        make_daily_row("2024-03-01", spending=100, price=30, num_dev=4),
        make_daily_row("2024-03-03", spending=80, price=60, num_dev=3, region="中东T1"),
        make_daily_row("2024-03-03", ORGANIC, spending=50, price=50, num_dev=2),
        make_daily_row("2024-03-03", "广告 ", spending=10, price=50),
        make_daily_row(
            "2024-03-03", None, spending=10, price=1000, num_dev=5, region="中东T1"
        ),
        make_daily_row("2024-03-09", category="price", price=7),
    ]
    plan = [
        make_plan_row(None, month_spend=400, month_price=400),
        make_plan_row("自然渠道", month_price=100),
        make_plan_row("月流水", month_spend=9999),
        make_plan_row("月流水", month_price=9999),
    ]
    return write_data(
        tmp_path_factory.mktemp("kpis"), daily_extract=extract, plan_rows=plan
    )


def test_plan_targets_treat_null_channel_as_paid_and_use_first_gross_target(
    spark, data
):
    targets = get_single_row(media_plan.plan_targets(spark, data))
    assert (targets["month_spend_target"], targets["ad_price_target"]) == (400, 400)
    assert (targets["month_roi_target"], targets["amount_target"]) == (1.25, None)


def test_month_to_date_sums_paid_spend_and_revenue_with_channel_type_for_all_dates(
    spark, data
):
    assert get_single_row(performance.month_to_date_kpis(spark, data)) == {
        "account_id": 1,
        "as_of": date(2024, 3, 3),
        "cumulate_spend": 200,
        "cumulate_all_price": 200,
        "cumulate_ad_price": 100,
        "cumulate_or_price": 50,
        "cumulate_all_roi": 1,
        "cumulate_ad_roi": 0.5,
        "spend_complete": 0.5,
        "price_complete": 0.4,
        "roi_complete": 0.8,
        "ad_price_complete": 0.25,
        "or_price_complete": 0.5,
        "ad_roi_complete": 0.5,
    }


def test_latest_day_includes_all_rows_and_compares_to_previous_available_day(
    spark, data
):
    snapshot = get_single_row(performance.latest_day_snapshot(spark, data))
    assert (
        snapshot["spend_all"],
        snapshot["price_all"],
        snapshot["spend_all_pct"],
    ) == (150, 1160, 0.5)
    assert (
        snapshot["num_dev_bu"],
        snapshot["num_dev_ad_core"],
        snapshot["or_share"],
    ) == (0, 8, 0.2)


def test_labels_can_be_configured(spark, data):
    settings = Settings(labels=Labels(paid_type=ORGANIC, organic_type="广告 "))
    kpis = get_single_row(performance.month_to_date_kpis(spark, data, settings))
    assert (
        kpis["cumulate_spend"],
        kpis["cumulate_ad_price"],
        kpis["cumulate_or_price"],
    ) == (50, 50, 50)


def test_each_grain_matches_standalone_aggregation(spark, messy_dir):
    extract_df = read_table(spark, messy_dir, "daily_extract")
    segments_df = spark.createDataFrame(breakdowns.segment_totals(extract_df).toArrow())
    for grain, dimensions in breakdowns.GRAINS.items():
        if dimensions:
            expected_df = breakdowns.aggregate_by(extract_df, *dimensions)
            actual_df = segments_df.filter(segments_df.grain == grain).select(
                expected_df.columns
            )
            assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_spend_movers_includes_ties(spark, tmp_path):
    changes = [9, 8, 7, 6, 5, -5, 4, 0]
    extract = [
        make_daily_row("2024-03-05", campaign=str(change), spending=change)
        for change in changes
    ]
    data_dir = write_data(
        tmp_path, daily_extract=[make_daily_row("2024-03-01"), *extract]
    )
    result = performance.spend_movers(spark, data_dir)
    assert values(result, "rank_no", "spend_change") == [
        (1, 9),
        (2, 8),
        (3, 7),
        (4, 6),
        (5, -5),
        (5, 5),
    ]


def test_accounts_behind_plan_breaks_ties_by_account_id(spark, tmp_path):
    extract = [
        make_daily_row("2024-04-15", account_id=account_id) for account_id in range(7)
    ]
    plan = [
        make_plan_row("Alpha", "4月", account_id=account_id, month_price=0.01)
        for account_id in range(7)
    ]
    data_dir = write_data(tmp_path, daily_extract=extract, plan_rows=plan)
    result = portfolio.accounts_behind_plan(spark, data_dir)
    assert values(result, "account_id", "rank_no") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
