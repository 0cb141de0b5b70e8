"""Superseded uploads are filtered map-side to limit shuffle size, regardless of file count."""

import random

import pytest

from pacewright.sources import uploads
from pacewright.sources.tables import read_table
from tests.files import make_upload
from tests.tables import write_data

ACCOUNTS, VERSIONS, FILE_BYTES = 200, 4, 20_000


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Return several incompressible uploads per account, read with automatic broadcast joins disabled."""
    rng = random.Random(3)
    rows = [
        make_upload("data_daily.csv", rng.randbytes(FILE_BYTES), account_id, hour)
        for account_id in range(ACCOUNTS)
        for hour in range(VERSIONS)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_data(tmp_path_factory.mktemp("versions"), landing_files=rows)
    return read_table(session, data_dir, "landing_files")


@pytest.mark.parametrize(
    ("max_broadcast", "most_files_shuffled"),
    [
        (ACCOUNTS * VERSIONS, 2),
        (ACCOUNTS // 8, 5),
        (ACCOUNTS // 16, ACCOUNTS * VERSIONS / 2),
    ],
    ids=[
        "ids broadcast",
        "filter and exceptions broadcast",
        "overfull filter and shuffle",
    ],
)
def test_selects_only_preferred_files_with_bounded_shuffle(
    files, work_done, max_broadcast, most_files_shuffled
):
    def select_and_verify_files() -> None:
        selected_files = uploads.select_preferred_files(
            files, "daily", max_broadcast=max_broadcast
        ).toArrow()
        assert sorted(selected_files["file_id"].to_pylist()) == [
            VERSIONS * (n + 1) for n in range(ACCOUNTS)
        ]

    assert (
        work_done(select_and_verify_files).bytes_shuffled
        < most_files_shuffled * FILE_BYTES
    )
