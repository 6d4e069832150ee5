"""Check that every job with a plain SQL equivalent returns the same result as that query."""

import pytest

from landloom.plain_sql import list_sql_jobs, load_job_sql
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def started(start_jobs, data_dir):
    return start_jobs(data_dir)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(started, sql, job):
    actual = started[job].result()
    expected = sql(load_job_sql(job))
    assert list(actual[0]) == list(expected[0])
    assert_same_rows(actual, expected)
