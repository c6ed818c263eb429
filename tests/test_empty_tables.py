"""Tests that jobs run successfully on empty input tables."""

from __future__ import annotations

import pytest

from sightcount.catalog import JOBS
from tests.support import SCHEMAS, get_physical_plan, collect_sorted_rows, write_tables

JOBS_WITH_OTHER_INPUT = {"live_count_job", "total_result_log", "compact_batch_output"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_OTHER_INPUT]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    plan = get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == []
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
