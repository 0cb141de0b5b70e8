"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from pacewright.crosscheck import load_job_statements
from tests.tables import assert_same_table, run_sql

STATEMENTS = load_job_statements()


@pytest.fixture(scope="module")
def results(spark, any_dir, side_by_side):
    return side_by_side(lambda job: job(spark, any_dir).toArrow())


@pytest.mark.parametrize("job_name", STATEMENTS)
def test_job_matches_reference_sql(any_dir, results, job_name):
    expected = run_sql(STATEMENTS[job_name], any_dir)
    assert expected.num_rows > 0
    assert_same_table(results[job_name].result(), expected)
