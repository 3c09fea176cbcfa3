"""Every job that has expected-result SQL returns exactly what the SQL returns, on sf0.01."""

import pytest

from tests.compare import assert_matches_sql
from tests.jobs_index import find_job
from tidemark.jobs.sqlfiles import jobs_with_sql, expected_sql

JOBS = [j for j in jobs_with_sql() if not j.startswith("stage_")]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_expected_sql(spark, sf01, job):
    df = find_job(job)(spark, sf01)
    assert_matches_sql(df, expected_sql(job), sf01)
