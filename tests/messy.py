"""Generate synthetic tables with frequent nulls, duplicates, refunds, and invalid labels and dates."""

import random
from datetime import date, timedelta
from pathlib import Path

from pacewright.config import COMPARED_MONTHS
from pacewright.sources.schemas import COHORT_WEEKS
from tests.tables import ORGANIC, PAID, parse_utc_timestamp, write_data

# Calendar edge cases: month ends, a leap day, January 1, Sundays, and weeks that span two months.
AS_OF_DATES = "2024-03-21 2024-02-29 2023-12-31 2024-01-01 2024-03-03 2024-01-30 2024-02-04".split()
INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01\n",
    "２０２４-03-01",
    "0000-01-01",
]
NUM_ACCOUNTS = 28


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def money(self):
        return self.mostly(
            self.pick(self.randrange(200_000) / 100, 8, 125, 800), None, 0, -8, 10**15
        )

    def count(self):
        return self.mostly(self.pick(self.randrange(3000), 50, 800), None, 0, -50)

    def rate(self):
        return self.mostly(
            round(self.uniform(0, 50), 2), None, 0.0, float("nan"), float("-inf")
        )

    def day(self, day: date):
        return self.mostly(str(day), *INVALID_DATES)

    def week(self, as_of: date):
        sunday = as_of - timedelta(as_of.isoweekday() + 7 * self.randrange(-1, 6))
        return self.mostly(
            f"{sunday:%Y%m%d}-{sunday + timedelta(6):%Y%m%d}", None, "", "week 9"
        )

    def labels(self) -> dict:
        return {
            "channel_type": self.mostly(
                self.pick(PAID, PAID, ORGANIC), None, "", "广告 ", "联运"
            ),
            "channel_name": self.mostly(
                self.pick("Alpha", "商务", "自然渠道"), None, "", "alpha", "月流水"
            ),
            "region": self.mostly(self.pick("中东T1", "北非"), None, ""),
            "campaign": self.pick(None, "", 'one, "two"\nthree'),
        }

    def row(self, category: str, dates) -> dict:
        measures = {
            "spending": self.money(),
            "num_dev": self.count(),
            "num_rech_dev": self.count(),
            "price": self.money(),
        }
        category = self.mostly(category, category, None, category.upper())
        return {"category": category, "dates": dates, **self.labels(), **measures}

    def some(self, max_count: int) -> range:
        return range(self.pick(0, 2, max_count // 2, max_count, max_count))


def write_tables(data_dir: Path, seed: int) -> str:
    dice = _RandomDataGenerator(seed)
    builders = {
        "ad_accounts": _generate_account,
        "daily_extract": _generate_daily_extract,
        "weekly_extract": _generate_period_extract,
        "monthly_extract": _generate_period_extract,
        "plan_rows": _generate_plan,
        "daily_updates": _generate_updates,
        "archive": _generate_saves_and_receipts,
        "message_receipts": _generate_saves_and_receipts,
    }
    tables = {name: [] for name in builders}
    for account_id in range(NUM_ACCOUNTS):
        as_of = date.fromisoformat(AS_OF_DATES[account_id % len(AS_OF_DATES)])
        for name, build in builders.items():
            tables[name] += [
                row | {"account_id": account_id} for row in build(dice, as_of)
            ]
    for name, id_column in [
        ("daily_updates", "update_id"),
        ("message_receipts", "receipt_id"),
    ]:
        rows_with_ids = [
            row | {id_column: row_id} for row_id, row in enumerate(tables[name])
        ]
        tables[name] = rows_with_ids + dice.sample(
            rows_with_ids, len(rows_with_ids) // 5
        )
    for rows in tables.values():
        dice.shuffle(rows)
    return write_data(data_dir, landing_files=_generate_uploads(dice), **tables)


def _generate_uploads(dice: _RandomDataGenerator):
    """Yield metadata-only landing file rows with duplicate names and modification times."""
    for _ in range(200):
        name = dice.pick(
            "data_daily", "data_weekly", "data_monthly", "投放计划与目标", "DATA_DAILY"
        )
        yield {
            "account_id": dice.randrange(8),
            "file_name": name + dice.mostly(dice.pick(".csv", ".xlsx"), ".csv.tmp"),
            "modified_at": parse_utc_timestamp(f"2024-03-22 0{dice.randrange(3)}:00"),
        }


def _generate_account(dice: _RandomDataGenerator, as_of: date):
    if dice.random() < 0.85:
        yield {
            "account_name": dice.pick('Quest "II" \\ {x}', None),
            "studio": dice.mostly("North", "", None),
            "publication_folder": dice.pick("publications/%s {0}", None),
        }


def _generate_histories(dice: _RandomDataGenerator, as_of: date):
    for category, channel_type in [
        ("spending", None),
        ("price", PAID),
        ("price", ORGANIC),
    ]:
        for days_ago in range(
            dice.pick(-2, 0, 0, 3), dice.pick(0, 5, 62, 63, 110, 130)
        ):
            row = dice.row(category, dice.day(as_of - timedelta(days_ago)))
            yield from [
                row | {"channel_type": dice.mostly(channel_type, PAID, None)}
            ] * dice.mostly(1, 0, 2)


def _generate_daily_extract(dice: _RandomDataGenerator, as_of: date):
    for _ in dice.some(160):
        day = as_of - timedelta(dice.pick(0, 1, dice.randrange(35)))
        yield from [dice.row("daily", dice.day(day))] * dice.mostly(1, 2)
    for _ in dice.some(40):
        row = dice.row("weekly", dice.week(as_of))
        for week in COHORT_WEEKS[: dice.pick(1, 3, 5, 5)]:
            row |= {
                f"cum_price_week{week}": dice.money(),
                f"cum_rech_ndev_week{week}": dice.count(),
            }
        yield row
    for _ in dice.some(2):
        yield dice.row("month_amount", dice.pick("21", "7.0", "21天", "121", None))
    if dice.random() < 0.65:
        yield from _generate_histories(dice, as_of)
    else:
        for _ in dice.some(80):
            yield dice.row(
                "spending", dice.day(as_of - timedelta(dice.randrange(-1, 8)))
            )


def _generate_period_extract(dice: _RandomDataGenerator, as_of: date):
    for month, days_ago in zip(COMPARED_MONTHS, [0, 31, 365]):
        for _ in dice.some(30):
            yield dice.row(
                month, dice.day(as_of - timedelta(days_ago + dice.randrange(8)))
            )
        for _ in dice.some(4):
            yield dice.row("now_month", dice.mostly(month, None, "next_month"))
        for _ in dice.some(2):
            yield dice.row("month_amount", dice.pick("29", "x")) | {
                "channel_type": dice.mostly(month, None)
            }
    for _ in dice.some(14):
        yield dice.row("weekly", dice.week(as_of))
    if dice.random() < 0.5:
        yield from _generate_histories(dice, as_of)


def _generate_plan(dice: _RandomDataGenerator, as_of: date):
    for year, month in [
        (2023, 3),
        (2023, 11),
        (2023, 12),
        (2024, 1),
        (2024, 2),
        (2024, 3),
    ]:
        sheet = {
            "plan_year": year,
            "sheet_name": dice.mostly(f"{month}月", f"{month}月 ", f"0{month}月"),
        }
        for _ in dice.some(10):
            row = sheet | dice.labels() | dice.mostly({}, {"channel_name": "月流水"})
            row |= {
                "month_spend": dice.money(),
                "month_ndev": dice.count(),
                "month_price": dice.money(),
            }
            rate_columns = [
                "spend_daily",
                "ndev_daily",
                "month_roi",
                "week_roi",
                "retent_rate",
            ]
            yield row | {name: dice.rate() for name in rate_columns}


def _generate_updates(dice: _RandomDataGenerator, as_of: date):
    for _ in dice.some(80):
        yield dice.row(
            "daily", dice.day(as_of - timedelta(dice.pick(-1, 0, 0, 1, 40)))
        ) | {
            "updated_at": parse_utc_timestamp(f"{as_of} 23:59:59")
            + timedelta(hours=dice.pick(0, 0.25, 24, 25)),
            "is_deleted": dice.pick(None, False, False, True),
        }


def _generate_saves_and_receipts(dice: _RandomDataGenerator, as_of: date):
    for _ in dice.some(24):
        month = as_of - timedelta(dice.pick(0, 31))
        kind, label = dice.pick(
            ("daily", f"202403{dice.pick(4, 5, 20, 21):02}"),
            ("weekly", dice.week(as_of)),
            ("monthly", f"{month:%Y}年{month:%m}月{dice.pick('不完整', '整月')}"),
        )
        timestamp = parse_utc_timestamp(f"{as_of} 0{dice.randrange(3)}:00")
        response_bodies = [
            '{"errcode": 0}',
            '{"errcode": 310000, "errmsg": "no"}',
            '{"errcode": 7}',
        ]
        yield {
            "period_kind": kind,
            "period_label": label,
            "saved_at": dice.mostly(timestamp, None),
            "sent_at": timestamp,
            "http_status": dice.pick(200, 200, 200, 404, 500, None),
            "response_body": dice.pick(
                *response_bodies, '{"errcode": 0, "e', "{}", "[]", "<html>", "", None
            ),
        }
