"""Edge case tests for publication readiness, archive lookups and message delivery."""

from datetime import date

from pacewright.plans import extracts, publications
from tests.tables import (
    make_daily_row,
    parse_utc_timestamp,
    make_plan_row,
    make_saved_period_row,
    values,
    write_data,
)


def test_readiness_reports_first_failed_check(spark, tmp_path):
    date_by_account = {
        2: "soon",
        3: "2024-03-20",
        4: "2024-03-21",
        5: "2024-03-21",
        6: "2024-03-21",
    }
    extract = [
        make_daily_row(day, account_id=account_id)
        for account_id, day in date_by_account.items()
    ]
    data_dir = write_data(
        tmp_path,
        ad_accounts=[{"account_id": 1}],
        daily_extract=[*extract, {"account_id": 6, "category": "price"}],
        plan_rows=[
            make_plan_row("Alpha", account_id=account_id) for account_id in (5, 6)
        ],
    )
    result = extracts.publication_readiness(spark, data_dir).filter(
        "period_kind = 'daily'"
    )
    statuses = ["no_extract", "no_valid_day", "stale", "no_plan", "no_history", "ready"]
    assert values(result, "account_id", "status") == list(enumerate(statuses, start=1))


def test_daily_publication_lookback_is_sixteen_days(spark, tmp_path):
    archive = [
        make_saved_period_row("daily", "20240305"),
        make_saved_period_row("daily", "20240304", 2),
        make_saved_period_row("daily", "20240321", 2),
    ]
    extract = [
        make_daily_row("2024-03-21", account_id=account_id) for account_id in (1, 2)
    ]
    data_dir = write_data(tmp_path, daily_extract=extract, archive=archive)
    result = publications.previous_publications(spark, data_dir)
    assert values(
        result, "account_id", "previous_label", "periods_back", "already_saved"
    ) == [
        (1, "20240305", 16, False),
        (2, None, None, True),
    ]


def test_monthly_publications_alternate_between_partial_and_final(spark, tmp_path):
    labels = ["2023年12月不完整", "2023年12月整月", "2024年01月不完整"]
    extract = [
        make_daily_row("2024-01-31", category="this_month", account_id=account_id)
        for account_id in (1, 2)
    ]
    data_dir = write_data(
        tmp_path,
        monthly_extract=[*extract, {"account_id": 1, "category": "price"}],
        archive=[
            make_saved_period_row("monthly", label, account_id)
            for label in labels
            for account_id in (1, 2)
        ],
    )
    result = publications.previous_publications(spark, data_dir)
    assert values(result, "account_id", "period_label", "previous_label") == [
        (1, "2024年01月不完整", "2023年12月整月"),
        (2, "2024年01月整月", "2024年01月不完整"),
    ]


def test_gap_detection_ignores_invalid_period_labels(spark, tmp_path):
    days = ["20240227", "20240228", "20240228", "20240229 copy", None, "20240302"]
    months = ["2023年12月整月", "2024年01月不完整", "2024年02月整月"]
    archive = [make_saved_period_row("daily", label) for label in days] + [
        make_saved_period_row("monthly", label) for label in months
    ]
    result = publications.skipped_publications(
        spark, write_data(tmp_path, archive=archive)
    )
    assert values(result, "period_kind", "last_saved", "periods_skipped") == [
        ("daily", date(2024, 2, 28), 2),
        ("daily", date(2024, 3, 2), 18),
        ("monthly", date(2023, 12, 1), 1),
    ]


def test_trailing_gap_ends_at_currently_due_period(spark, tmp_path):
    current = [
        ("daily", "20240320"),
        ("weekly", "20240310-20240316"),
        ("monthly", "2024年02月整月"),
    ]
    stale = [
        ("daily", "20240319"),
        ("weekly", "20240225-20240302"),
        ("monthly", "2023年11月整月"),
    ]
    archive = [make_saved_period_row(*period) for period in current] + [
        make_saved_period_row(*period, 2) for period in stale
    ]
    result = publications.skipped_publications(
        spark, write_data(tmp_path, archive=archive)
    )
    assert values(
        result, "account_id", "periods_skipped", "period_kind", "next_saved"
    ) == [
        (2, 1, "daily", None),
        (2, 2, "weekly", None),
        (2, 3, "monthly", None),
    ]


def test_any_successful_delivery_marks_publication_announced(spark, tmp_path):
    # The chat service responses are synthetic.
    attempts = [
        ("20240318", 200, '{"errcode": 0}'),
        ("20240318", None, None),
        ("20240319", 500, '{"errcode": 0}'),
        ("20240319", 200, '{"errcode": 310000}'),
        ("20240320", 200, '{"errcode": 0, "errm'),
    ]
    sent_at = parse_utc_timestamp("2024-03-22 08:00")
    receipts = [
        make_saved_period_row("daily", label)
        | {"sent_at": sent_at, "http_status": status, "response_body": body}
        for label, status, body in attempts
    ]
    archive = [make_saved_period_row("daily", f"202403{day}") for day in range(18, 22)]
    data_dir = write_data(tmp_path, archive=archive, message_receipts=receipts)
    result = publications.unannounced_publications(spark, data_dir)
    assert values(result, "period_label", "attempts", "last_outcome") == [
        ("20240319", 2, "refused"),
        ("20240320", 1, "unreadable_answer"),
        ("20240321", 0, None),
    ]
