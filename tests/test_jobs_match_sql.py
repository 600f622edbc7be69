"""Compare each job with its reference SQL on realistic, edge-case and empty tables."""

import pytest

from logweir import catalog
from tests.support import assert_matches_sql

JOBS = catalog.jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if catalog.check_sql(job)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    row_count = assert_matches_sql(
        JOBS[name](spark, data_dir), catalog.check_sql(JOBS[name]), data_dir
    )
    assert row_count > 0 or folder == "empty_dir"


@pytest.mark.parametrize("name", sorted(JOBS.keys() - set(JOBS_WITH_SQL)))
def test_job_without_sql_handles_empty_tables(spark, empty_dir, name):
    expected_count = 1 if name == "approx_distinct_by_weekday" else 0
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_count
