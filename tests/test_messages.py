"""Tests for chat message text and number formatting."""

import json
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pacewright import Settings
from pacewright.functions.numbers import safe_divide, relative_change
from pacewright.functions.text import fill_in, with_exact_ratios
from pacewright.plans import publications
from tests.tables import (
    ORGANIC,
    make_daily_row,
    history,
    get_single_row,
    make_plan_row,
    values,
    write_data,
)


@pytest.mark.parametrize(
    ("style", "value", "expected"),
    [
        ("money_w", "5000", " 5000.00"),
        ("money_w", "10000", " 10000.00"),
        ("money_w", "25050", " 2.51W"),
        ("money_k", "1000", " 1000.00"),
        ("money_k", "1500", " 1.50k"),
        ("money_k", "1004.99", " 1.00k"),
        ("money_k", "-1500", "-1500.00"),
        ("money_k", "9999999999999999.99", " 10000000000000.00k"),
        ("fixed1", "-0.04", "-0.0"),
        ("fixed1", "-0.25", "-0.3"),
        ("thousands1", "250", " 0.3k"),
        ("thousands2", "0", " 0.00k"),
        ("percent2", "0.00125", " 0.13%"),
        ("percent1", "-0.0001", "-0.0%"),
        *((style, None, "n/a") for style in ("money_w", "thousands1", "percent1")),
    ],
)
def test_number_styles(spark, style, value, expected):
    df = spark.range(1).select(F.lit(value).cast("decimal(28,5)").alias("value"))
    assert df.select(fill_in(f"%s[{{value:{style}}}]")).first()[0] == f"%s[{expected}]"


@pytest.mark.parametrize(
    ("style", "above", "below", "expected"),
    [
        ("exact_change", "1", "2", "上升 50.00%"),
        ("exact_change", "0", "2", "下降 0.00%"),
        ("exact_change", "1", "-8", "下降 12.50%"),
        ("exact_change", None, "2", "n/a"),
        ("exact1", "1", "0", "n/a"),
        ("exact1", "-0.01", "100", "-0.0%"),
        ("exact2", "-0.01", "-8", " 0.13%"),
        ("exact2", "1234567890.12", "0.07", " 1763668414457.14%"),
        ("exact2", "9999999999999999.99", "0.07", " 14285714285714285700.00%"),
        ("exact1", "499999999999.99", "1000000000000000", " 0.0%"),
    ],
)
def test_exact_ratio_styles(spark, style, above, below, expected):
    amounts_df = spark.range(1).select(
        *(F.lit(amount).cast("decimal(28,2)") for amount in (above, below))
    )
    df = with_exact_ratios(
        amounts_df.toDF("a", "b").withColumn("share", safe_divide("a", "b")),
        share=("a", "b"),
    )
    assert df.select(fill_in(f"{{share:{style}}}")).first()[0] == expected


def test_digest_preserves_precision_of_large_ratios(spark, tmp_path):
    extract = [make_daily_row("2024-03-20", spending=0.07, price=1234567890.12)]
    data_dir = write_data(
        tmp_path,
        daily_extract=extract,
        plan_rows=[make_plan_row("Alpha", month_spend=1000, month_price=3)],
    )
    line = get_single_row(
        publications.digest_month_lines(spark, data_dir).filter("line_no = 4")
    )["line_text"]
    assert line.startswith("累计项目ROI 1763668414457.14%，完成度 587889471485714.3%；")


def test_percentage_rounding_matches_exact_arithmetic(spark):
    # These divisors produce many quotients that fall exactly on a rounding tie.
    cents_df = spark.range(-3000, 60_000).withColumn(
        "base", F.explode(F.lit([32, 800, 20_000]))
    )
    amounts_df = cents_df.select(
        *((F.col(name) * Decimal("0.01")).alias(name) for name in cents_df.columns)
    )
    ratios_df = amounts_df.withColumns(
        {"share": safe_divide("id", "base"), "change": relative_change("id", "base")}
    )
    templates = ["{share:percent2}", "{change:percent2}", "{exact:exact2}"]
    exact_ratios_df = with_exact_ratios(
        ratios_df.withColumn("exact", F.col("share")), exact=("id", "base")
    )
    formatted_df = exact_ratios_df.select("id", "base", *map(fill_in, templates))

    def format_exact_percent(fraction: Fraction) -> str:
        basis_points = int(abs(fraction) * 10_000 + Fraction(1, 2))
        return f"{'-' if fraction < 0 else ' '}{basis_points // 100}.{basis_points % 100:02}%"

    for amount, base, *formatted_values in formatted_df.collect():
        share = Fraction(amount) / Fraction(base)
        assert formatted_values == [
            format_exact_percent(share),
            format_exact_percent(share - 1),
            format_exact_percent(share),
        ]


def test_renders_full_digest(spark, tmp_path):
    extract = [
        make_daily_row("2024-03-18", spending=1000, num_dev=100, price=400),
        make_daily_row(
            "2024-03-20",
            channel_name="商务",
            region="中东T1",
            spending=1200,
            num_dev=1250,
            price=700.25,
        ),
        make_daily_row(
            "2024-03-20", ORGANIC, region="中东T1", spending=50, num_dev=500, price=300
        ),
        make_daily_row("2024-03-20", None, num_dev=250, price=9),
        {"category": "month_amount", "dates": "20", "price": 25_000},
        {"category": "month_amount", "dates": "20", "price": 1},
        *history("spend", [30] * 19 + [60], "2024-03-20"),
        *history("ad_price", [10] * 20, "2024-03-20"),
    ]
    plan_rows = [
        make_plan_row("商务", month_spend=4400, month_price=4400),
        make_plan_row("自然渠道", month_price=1200),
        make_plan_row("月流水", month_price=40_000),
    ]
    accounts = [{"publication_folder": "a\\b"}]
    data_dir = write_data(
        tmp_path, daily_extract=extract, plan_rows=plan_rows, ad_accounts=accounts
    )
    assert get_single_row(publications.daily_digest(spark, data_dir))["digest"].split(
        "\n"
    ) == [
        "[2024-03-22] 早安~打工人",
        "截至03-20，时间进度 64.5%，计划ROI完成度 132.1%，计划充值金额完成度 64.5%，计划花费完成度 48.8%;",
        "累计月流水$ 2.50W，完成度 62.5%;",
        "累计项目ROI 63.65%，完成度 50.0%；累计广告ROI 50.01%，完成度 50.0%;",
        "累计充值$ 1.40k，完成度 25.0%；其中自然充值$ 300.00，完成度 25.0%；广告充值$ 1.10k，完成度 25.0%;",
        "累计花费$ 2.20k，完成度 50.0%;",
        "昨日充值$ 1009.3，其中自然充值$ 300.0，广告充值$ 700.3;",
        "昨日花费$ 1.25k，环比上升 25.00%;",
        "昨日量级 2.0k，自然量级 0.5k，自然占比 25.00%；商务量级 1.25k，商务占比 62.50%;",
        "昨日中东T1量级 1.8k，中东T1量级占比 87.50%，其中，自然中东T1量级 0.5k，广告中东T1量级 1.3k.",
        "详情见 a\\b/日报",
    ]


def test_digest_renders_with_missing_metrics(spark, tmp_path):
    data_dir = write_data(tmp_path, daily_extract=[make_daily_row("2024-03-20")])
    digest_df = publications.daily_digest(
        spark, data_dir, Settings(run_date=date(2025, 1, 2))
    )
    lines = get_single_row(digest_df)["digest"].split("\n")
    assert lines[0] == "[2025-01-02] 早安~打工人"
    assert lines[2] == "累计月流水$n/a，完成度n/a;"
    assert lines[7] == "昨日花费$ 0.00k，环比n/a;"
    assert lines[10] == "详情见 n/a/日报"


def test_digest_body_matches_numbered_lines(spark, any_dir):
    month_lines_df = publications.digest_month_lines(spark, any_dir)
    all_lines_df = month_lines_df.union(publications.digest_day_lines(spark, any_dir))
    assert values(all_lines_df, *all_lines_df.columns) == [
        (account_id, line_no, line)
        for account_id, body in values(
            publications.daily_digest(spark, any_dir), "account_id", "body"
        )
        for line_no, line in zip(range(3, 11), body.split("\n"))
    ]


def test_outbox_contains_json_payload_per_publication(spark, tmp_path):
    period_rows = [{"category": "this_month", "dates": "2024-03-17"}]
    data_dir = write_data(
        tmp_path,
        daily_extract=[make_daily_row("2024-03-17")],
        weekly_extract=period_rows,
        monthly_extract=[*period_rows, {"category": "price"}],
        ad_accounts=[{"account_name": 'Quest "II" \\', "publication_folder": "shared"}],
    )
    messages = {
        row.period_kind: row
        for row in publications.message_outbox(spark, data_dir).collect()
    }

    assert (
        messages["weekly"].content
        == '[2024-03-22] 【Quest "II" \\】市场周报已更新至：shared/周报/20240310-20240316'
    )
    assert messages["monthly"].content.endswith(
        "市场月报已更新至：shared/月报/2024年03月不完整"
    )
    assert (messages["daily"].period_label, messages["daily"].content.count("\n")) == (
        "20240321",
        10,
    )
    for message in messages.values():
        expected = {
            "msgtype": "text",
            "text": {"content": message.content},
            "isAtAll": True,
        }
        assert json.loads(message.payload) == expected
