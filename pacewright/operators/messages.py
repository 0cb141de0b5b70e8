"""Render the chat messages that announce publications and classify their delivery outcomes."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.config import LABELS, Labels, PeriodKind
from pacewright.functions.dates import month_elapsed_ratio
from pacewright.functions.numbers import safe_divide
from pacewright.functions.text import fill_in, build_webhook_payload, with_exact_ratios
from pacewright.operators import kpis
from pacewright.operators.gross import with_gross

# Line templates for the daily digest; see `functions.text` for the placeholders.
GREETING = "[{run_date}] 早安~打工人"
PACE_LINE = (
    "截至{as_of:month_day}，时间进度{time_progress:percent1}，"
    "计划ROI完成度{plan_roi_complete:percent1}，"
    "计划充值金额完成度{plan_price_complete:percent1}，"
    "计划花费完成度{plan_spend_complete:percent1};"
)
MONTH_LINES = {
    3: "累计月流水${price:money_w}，完成度{month_amount_complete:exact1};",
    4: "累计项目ROI{cumulate_all_roi:exact2}，完成度{roi_complete:exact1}；"
    "累计广告ROI{cumulate_ad_roi:exact2}，完成度{ad_roi_complete:exact1};",
    5: "累计充值${cumulate_all_price:money_k}，完成度{price_complete:exact1}；"
    "其中自然充值${cumulate_or_price:money_k}，完成度{or_price_complete:exact1}；"
    "广告充值${cumulate_ad_price:money_k}，完成度{ad_price_complete:exact1};",
    6: "累计花费${cumulate_spend:money_k}，完成度{spend_complete:exact1};",
}
DAY_LINES = {
    7: "昨日充值${price_all:fixed1}，其中自然充值${price_or:fixed1}，广告充值${price_ad:fixed1};",
    8: "昨日花费${spend_all:thousands2}，环比{spend_all_pct:exact_change};",
    9: "昨日量级{num_dev_all:thousands1}，"
    "自然量级{num_dev_or:thousands1}，自然占比{or_share:exact2}；"
    "商务量级{num_dev_bu:thousands2}，商务占比{bu_share:exact2};",
    10: "昨日{core_region}量级{num_dev_core:thousands1}，"
    "{core_region}量级占比{core_share:exact2}，"
    "其中，自然{core_region}量级{num_dev_or_core:thousands1}，"
    "广告{core_region}量级{num_dev_ad_core:thousands1}.",
}
LOCATION_LINE = "详情见 {publication_folder}/日报"

# Source amounts for each month-to-date ratio, used to round it exactly.
_MONTH_RATIOS = {
    "month_amount_complete": ("price", "amount_target"),
    "cumulate_all_roi": ("cumulate_all_price", "cumulate_spend"),
    "cumulate_ad_roi": ("cumulate_ad_price", "cumulate_spend"),
    "roi_complete": (
        "cumulate_all_price",
        "cumulate_spend",
        "month_price_target",
        "month_spend_target",
    ),
    "ad_roi_complete": (
        "cumulate_ad_price",
        "cumulate_spend",
        "ad_price_target",
        "month_spend_target",
    ),
    "price_complete": ("cumulate_all_price", "month_price_target"),
    "or_price_complete": ("cumulate_or_price", "or_price_target"),
    "ad_price_complete": ("cumulate_ad_price", "ad_price_target"),
    "spend_complete": ("cumulate_spend", "month_spend_target"),
}

# Template for the notice that a weekly or monthly publication has been updated.
NOTICE = "[{run_date}] 【{account_name}】市场{title}已更新至：{publication_folder}/{title}/{period_label}"

# Chat service response codes: message accepted, and message rejected by its security rules.
_ERRCODE_ACCEPTED = 0
_ERRCODE_REJECTED = 310000


def render_month_lines(
    extract_df: DataFrame, plan_df: DataFrame, labels: Labels = LABELS
) -> DataFrame:
    """Render the digest's four month-to-date lines, one row per account and line."""
    return _explode_lines(
        _compute_month_metrics(extract_df, plan_df, labels), MONTH_LINES
    )


def render_day_lines(extract_df: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Render the digest's four latest-day lines, one row per account and line."""
    return _explode_lines(_compute_day_metrics(extract_df, labels), DAY_LINES)


def daily_digest(
    extract_df: DataFrame,
    pace_df: DataFrame,
    plan_df: DataFrame,
    accounts_df: DataFrame,
    run_date: date,
    labels: Labels = LABELS,
) -> DataFrame:
    """Render each account's eleven-line digest. Missing metrics appear as n/a and do not block it."""
    metrics_df = (
        pace_df.drop("as_of")
        .join(
            accounts_df.select("account_id", "publication_folder"), "account_id", "left"
        )
        .join(_compute_month_metrics(extract_df, plan_df, labels), "account_id")
        .withColumns(
            {"run_date": F.lit(run_date), "time_progress": month_elapsed_ratio("as_of")}
        )
    )
    body = "\n".join([*MONTH_LINES.values(), *DAY_LINES.values(), LOCATION_LINE])
    templates = {"greeting": GREETING, "pace_line": PACE_LINE, "body": body}
    rendered_df = metrics_df.select(
        "account_id", *(fill_in(text).alias(name) for name, text in templates.items())
    )
    return rendered_df.withColumn("digest", F.concat_ws("\n", *templates))


def render_notices(
    periods_df: DataFrame, accounts_df: DataFrame, kind: PeriodKind, run_date: date
) -> DataFrame:
    """Render a one-line `notice` per account with the location of its updated publication."""
    enriched_df = periods_df.join(accounts_df, "account_id", "left").withColumns(
        {"run_date": F.lit(run_date), "title": F.lit(kind.title)}
    )
    return enriched_df.select("account_id", fill_in(NOTICE).alias("notice"))


def build_outbox_rows(messages_df: DataFrame, text_col: str) -> DataFrame:
    """Build outbox rows with each account's message `content` and its webhook `payload`."""
    return messages_df.select(
        "account_id",
        F.col(text_col).alias("content"),
        build_webhook_payload(text_col).alias("payload"),
    )


def classify_deliveries(receipts_df: DataFrame) -> DataFrame:
    """Classify the outcome of each delivery attempt. Error codes are only read from HTTP 200 responses."""
    status = F.col("http_status")
    code = F.col("errcode")
    response = F.when(status == 200, F.try_parse_json("response_body"))
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status == 404, "not_found")
        .when(status != 200, "http_error")
        .when(code == _ERRCODE_ACCEPTED, "delivered")
        .when(code == _ERRCODE_REJECTED, "refused")
        .when(code.isNotNull(), "service_error")
        .otherwise("unreadable_answer")
    )
    return (
        receipts_df.withColumns(
            {
                "errcode": F.try_variant_get(response, "$.errcode", "bigint"),
                "errmsg": F.try_variant_get(response, "$.errmsg", "string"),
            }
        )
        .drop("response_body")
        .distinct()
        .withColumn("outcome", outcome)
    )


def _compute_day_metrics(extract_df: DataFrame, labels: Labels) -> DataFrame:
    metrics_df = kpis.compute_account_metrics(kpis.day_totals(extract_df, labels))
    shares = {
        name: (numerator, "num_dev_all")
        for name, numerator in kpis.LATEST_SHARES.items()
    }
    change_expr = "spend_all - prev_spend_all"
    enriched_df = metrics_df.withColumns(
        {
            "core_region": F.lit(labels.core_region),
            "spend_all_pct": safe_divide(F.expr(change_expr), "prev_spend_all"),
        }
    )
    return with_exact_ratios(
        enriched_df, spend_all_pct=(change_expr, "prev_spend_all"), **shares
    )


def _compute_month_metrics(
    extract_df: DataFrame, plan_df: DataFrame, labels: Labels
) -> DataFrame:
    metrics_df = with_gross(
        kpis.with_completion(_compute_day_metrics(extract_df, labels), plan_df, labels),
        extract_df,
    )
    return with_exact_ratios(metrics_df, **_MONTH_RATIOS)


def _explode_lines(metrics_df: DataFrame, templates: Mapping[int, str]) -> DataFrame:
    def render_line(line_no: int) -> Column:
        return F.struct(
            F.lit(line_no).alias("line_no"),
            fill_in(templates[line_no]).alias("line_text"),
        )

    return metrics_df.select(
        "account_id", F.inline(F.array(*map(render_line, templates)))
    )
