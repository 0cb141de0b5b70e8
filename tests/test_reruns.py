"""A job that keeps tables gives the same result on changed input as it would without its past."""

import shutil
from dataclasses import replace

import pytest

from pacewright import Settings
from tests.files import PLAN_FILE, csv_file, make_upload, make_workbook
from tests.tables import (
    PAID,
    assert_same_table,
    make_daily_row,
    history,
    parse_utc_timestamp,
    make_plan_row,
    make_saved_period_row,
    write_data,
)

BATCH_JOBS = [
    "daily_fact_upsert",
    "extract_snapshot_merge",
    "forecast_model_fit",
    "ingest_plan_workbooks",
    "kpi_backfill",
    "landing_file_audit",
    "plan_sheet_upsert",
    "publish_corrected_daily",
    "publish_from_uploads",
]
# A streamed table only ever gains files, so these keep theirs while the other tables change.
STREAMED_TABLES = {
    "stream_month_to_date_kpis": "daily_updates",
    "stream_budget_alerts": "daily_extract",
}


def tables(days: list[int], amount: int, accounts: range) -> dict[str, list[dict]]:
    def rows(category: str) -> list[dict]:
        labels = {
            "category": category,
            "channel_name": "Alpha",
            "spending": amount,
            "price": amount,
        }
        return [
            make_daily_row(f"2024-03-{day}", account_id=account, **labels)
            for day in days
            for account in accounts
        ]

    export = [
        ["category", "dates", "channel_type", "price"],
        ["daily", "2024-03-19", PAID, amount],
    ]
    labels = {
        "daily": "20240320",
        "weekly": "20240310-20240316",
        "monthly": "2024年03月不完整",
    }
    return {
        "daily_extract": rows("daily")
        + history("or_price", [amount] * 62, "2024-03-19"),
        "weekly_extract": rows("this_month"),
        "monthly_extract": rows("this_month"),
        "plan_rows": [
            make_plan_row("Alpha", account_id=account, month_spend=amount)
            for account in accounts
        ],
        "daily_updates": [
            rows("daily")[0]
            | {
                "spending": amount + 1,
                "updated_at": parse_utc_timestamp("2024-03-21 10:00"),
            }
        ],
        "landing_files": [
            make_upload("data_daily.csv", csv_file(export), account_id=2),
            make_upload(
                PLAN_FILE,
                make_workbook({"3月": [["渠道", "月预算"], ["Beta", amount]]}),
                account_id=2,
            ),
        ],
        "archive": [
            make_saved_period_row(*publication, account)
            for publication in labels.items()
            for account in accounts
        ],
    }


@pytest.fixture(scope="module")
def reruns(spark, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("reruns")
    earlier = write_data(root / "earlier", **tables([18, 19, 20], 10, range(1, 3)))
    later = write_data(root / "later", **tables([18, 20, 21], 35, range(1, 4)))

    def rerun_and_fresh_run(job):
        data = shutil.copytree(earlier, str(root / job.__name__))
        settings = Settings(output_dir=f"{data}/out", account_buckets=2)
        job(spark, data, settings)
        streamed = shutil.ignore_patterns(
            f"{STREAMED_TABLES.get(job.__name__)}.parquet"
        )
        shutil.copytree(later, data, ignore=streamed, dirs_exist_ok=True)
        return [
            job(spark, data, chosen).toArrow()
            for chosen in (settings, replace(settings, output_dir=None))
        ]

    return side_by_side(rerun_and_fresh_run)


@pytest.mark.parametrize("job_name", [*BATCH_JOBS, *STREAMED_TABLES])
def test_rerun_on_changed_input_equals_a_fresh_run(reruns, job_name):
    rerun, fresh = reruns[job_name].result()
    assert fresh.num_rows > 0
    assert_same_table(rerun, fresh)
