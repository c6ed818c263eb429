"""Scalability checks on physical plans: column pruning, predicate pushdown and shuffles."""

from __future__ import annotations

import re

import pytest

from sightcount.catalog import JOBS
from sightcount.plans.traffic import organisations
from tests.support import assert_matches_sql, get_physical_plan, session_conf


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that plans match those for large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_physical_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize("name", ["day_key_counts", "raw_key_counts"])
def test_count_prunes_columns_parses_once_and_aggregates_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "ReadSchema: struct<payload:string>" in plan
    assert sum("from_json(" in line for line in plan.splitlines()) == 1
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["decode_message_bytes", "decode_headers", "unnest_sightings"]
)
def test_decoding_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["offset_gaps", "consumer_lag", "consumer_lag_history", "rate_cap_wait"]
)
def test_offset_reports_prune_payload_column(plan_of, name):
    assert "payload" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["rolling_week_reach", "device_flows", "traffic_rollup"]
)
def test_capture_time_filter_is_pushed_down(plan_of, name):
    assert "GreaterThanOrEqual(capture_time,946684800)" in plan_of(name)


def test_entities_are_not_shuffled_per_ancestor_org(plan_of):
    assert not re.search(
        r"hashpartitioning\(org_id#\d+, entity_id", plan_of("org_tree_totals")
    )


def test_org_rollup_partition_count_scales_with_sightings(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(organisations, "PAIRS_PER_TASK", 2_000)
    result = organisations.org_tree_totals(spark, small_dir)
    [num_partitions] = re.findall(
        r"hashpartitioning\(entity_id#\d+, (\d+)\)", get_physical_plan(result)
    )
    assert (
        int(num_partitions) >= sum(row.entities for row in result.collect()) / 2_000 > 1
    )
    assert_matches_sql(result, small_dir, "org_tree_totals")


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert ", 10, Partial" in plan_of("top_entities_per_device")


@pytest.mark.parametrize("name", ["rate_cap_wait", "offset_gaps", "device_flows"])
def test_block_wise_windows_scan_input_once(spark, small_dir, name):
    result = JOBS[name](spark, small_dir)
    result.collect()
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1
