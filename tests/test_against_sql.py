"""Check that every job with an exact result matches its reference SQL query."""

from __future__ import annotations

import pytest

from sightcount.catalog import BATCH_JOBS, RECOVERY_JOBS, JOBS
from sightcount.sql_specs import has_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


@pytest.mark.concurrent
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, name)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if JOBS[name] in BATCH_JOBS + RECOVERY_JOBS]
)
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    """Streaming jobs are excluded because their restart tests cover the edge-case tables."""
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, name)
