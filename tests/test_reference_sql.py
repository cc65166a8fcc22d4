"""Every job with reference SQL returns exactly what the SQL returns."""

import pytest

from starpulse.jobs import JOBS
from starpulse.plans.reference import jobs_with_reference_sql, reference_sql
from tests.compare import assert_same

NAMES = [n for n in jobs_with_reference_sql() if n in JOBS]


@pytest.mark.parametrize("job", NAMES)
def test_job_matches_reference_sql(spark, data_dir, job):
    root = f"{data_dir}/sf0.001"
    assert_same(JOBS[job](spark, root), reference_sql(job), root)


@pytest.mark.parametrize("job", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_without_ties, job):
    assert_same(JOBS[job](spark, odd_without_ties), reference_sql(job), odd_without_ties)
