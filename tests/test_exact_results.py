"""Tests that every job with an exact result matches its reference SQL."""

import pytest

from tests.compare import assert_matches_sql
from tests.plans import assert_distributed
from traitmill.jobs import JOBS
from traitmill.plain_sql import load_job_sql

JOBS_WITH_REFERENCE_SQL = [
    pytest.param(job, id=name) for name, job in JOBS.items() if load_job_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample, written, left_behind, job):
    result = job(spark, sample("sf0.001"))
    assert_matches_sql(result, load_job_sql(job), sample("sf0.001"))
    assert_distributed(result, *written)
    assert left_behind() <= {"output", job.__name__}


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_messy_tables_with_hot_keys(spark, messy, as_if_large, job):
    result = job(spark, messy).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, load_job_sql(job), messy)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(job(spark, empty), load_job_sql(job), empty)
