"""Schemas of the input tables. `price` is revenue throughout, not a unit price."""

from pacewright.functions.numbers import MONEY

Columns = dict[str, str]

COHORT_WEEKS = range(1, 6)
COHORT_COLUMNS: Columns = {
    **{f"cum_rech_ndev_week{week}": "bigint" for week in COHORT_WEEKS},
    **{f"cum_price_week{week}": MONEY for week in COHORT_WEEKS},
}

# Spend, new devices, paying devices and revenue.
MEASURES: Columns = {
    "spending": MONEY,
    "num_dev": "bigint",
    "num_rech_dev": "bigint",
    "price": MONEY,
}

CAMPAIGN_LABELS: Columns = {
    "channel_type": "string",
    "channel_name": "string",
    "region": "string",
    "campaign": "string",
}

# An export is a union of several tables. `category` identifies each and determines what `dates` holds.
DAILY_EXPORT: Columns = {
    "category": "string",
    "dates": "string",
    **CAMPAIGN_LABELS,
    **MEASURES,
    **COHORT_COLUMNS,
}
PERIOD_EXPORT: Columns = {
    "category": "string",
    "dates": "string",
    "channel_type": "string",
    **MEASURES,
}

# Holds an uploaded row's unrecognized columns as a JSON object of strings; null if there are none.
EXTRAS = "extras"

PLAN_SHEET: Columns = {
    "channel_name": "string",
    "region": "string",
    "month_spend": MONEY,
    "month_ndev": "bigint",
    "spend_daily": "double",
    "ndev_daily": "double",
    "month_roi": "double",
    "week_roi": "double",
    "month_price": MONEY,
    "retent_rate": "double",
}

# Maps each `PLAN_SHEET` column to its header in a plan workbook.
PLAN_HEADERS = {
    "channel_name": "渠道",
    "region": "地理区域",
    "month_spend": "月预算",
    "month_ndev": "月导量",
    "spend_daily": "日均预算",
    "ndev_daily": "日均导量",
    "month_roi": "月ROI",
    "week_roi": "周ROI",
    "month_price": "月充值金额",
    "retent_rate": "次留率",
}

# Spreadsheet-style CSV: quotes are escaped by doubling, and quoted fields may contain line breaks.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

TABLES: dict[str, Columns] = {
    "ad_accounts": {
        "account_id": "bigint",
        "account_name": "string",
        "studio": "string",
        "publication_folder": "string",
    },
    "daily_extract": {"account_id": "bigint", "row_no": "bigint", **DAILY_EXPORT},
    "weekly_extract": {"account_id": "bigint", "row_no": "bigint", **PERIOD_EXPORT},
    "monthly_extract": {"account_id": "bigint", "row_no": "bigint", **PERIOD_EXPORT},
    "plan_rows": {
        "account_id": "bigint",
        "plan_year": "int",
        "sheet_name": "string",
        "row_no": "bigint",
        **PLAN_SHEET,
    },
    "landing_files": {
        "file_id": "bigint",
        "account_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp",
        "content": "binary",
    },
    "daily_updates": {
        "update_id": "bigint",
        "account_id": "bigint",
        "updated_at": "timestamp",
        "dates": "string",
        **CAMPAIGN_LABELS,
        **MEASURES,
        "is_deleted": "boolean",
    },
    "archive": {
        "account_id": "bigint",
        "period_kind": "string",
        "period_label": "string",
        "saved_at": "timestamp",
    },
    "message_receipts": {
        "receipt_id": "bigint",
        "account_id": "bigint",
        "period_kind": "string",
        "period_label": "string",
        "sent_at": "timestamp",
        "http_status": "int",
        "response_body": "string",
    },
}

# Maps internal table and column names to their names in the input files, where they differ.
STORED_NAMES = {
    "archive": "report_archive",
    "period_kind": "report_kind",
    "publication_folder": "report_folder",
}


def stored_name(name: str) -> str:
    return STORED_NAMES.get(name, name)


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
