"""Tests for the error bounds and sketch sizes of approximate queries."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from sightcount.operators.bloom import build_filter, find_definitely_absent
from sightcount.plans.devices.health import approx_delay_quantiles
from sightcount.plans.identity.unseen import approx_unseen_entities
from sightcount.plans.traffic.reach import approx_reach_rollup
from sightcount.sources.feed import Feed
from sightcount.streaming.monitors.sketches import (
    approx_daily_reach,
    approx_heavy_pairs,
)
from tests.support import (
    make_message,
    make_payload,
    query,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write three files with 450,000 IDs that occur once and a few that occur up to 120 times."""
    base_dir = tmp_path_factory.mktemp("crowd")
    for file_index in range(3):
        faces = [
            [f"{file_index}-{row_index}-{i}" for i in range(1_000)]
            for row_index in range(150)
        ]
        for row_index in range(40):
            faces[row_index * 3] += [f"regular-{i}" for i in range(row_index, 40)]
        rows = [
            make_message(file_index * 150 + row_index, make_payload(ids))
            for row_index, ids in enumerate(faces)
        ]
        write_tables(base_dir, capture_messages=rows)
    return str(base_dir)


def assert_close_counts(result_df, exact_rows):
    """Assert that the last column is within tolerance and all other columns match exactly."""
    estimates = {row[:-1]: row[-1] for row in collect_sorted_rows(result_df)}
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


@pytest.mark.parametrize("tables", ["sample_dir", "crowd_dir"])
def test_daily_reach(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT topic, capture_date, count(*), count(DISTINCT entity_id) FROM message_sightings
        WHERE capture_date IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(approx_daily_reach(spark, data_dir), query(data_dir, exact_sql))


def test_weekly_reach_per_organisation(spark, data_dir, tmp_path):
    exact_sql = """
        SELECT coalesce(org_id, ''), date_trunc('week', capture_date)::DATE,
            count(DISTINCT (device_id, capture_date)), count(DISTINCT entity_id)
        FROM archive_sightings LEFT JOIN device_registry USING (device_id)
        WHERE capture_date IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        approx_reach_rollup(spark, data_dir, str(tmp_path)), query(data_dir, exact_sql)
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/summaries")
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 9_000


@pytest.mark.parametrize("tables", ["sample_dir", "crowd_dir"])
def test_heavy_hitter_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = (
        "SELECT entity_id, device_id, count(*) FROM message_sightings GROUP BY ALL"
    )
    exact_counts = {
        (entity, device): count for entity, device, count in query(data_dir, exact_sql)
    }
    total = sum(exact_counts.values())

    rows = collect_sorted_rows(
        approx_heavy_pairs(spark, data_dir, feed=Feed(max_files=1))
    )
    estimates = {(entity, device): estimate for entity, device, estimate, _ in rows}
    assert {row[-1] for row in rows} == {total}
    assert estimates.keys() >= {
        pair for pair, count in exact_counts.items() if count >= total / 10_000
    }
    assert all(exact_counts[pair] >= total / 20_000 for pair in estimates)
    assert all(
        abs(estimate - exact_counts[pair]) <= total / 20_000
        for pair, estimate in estimates.items()
    )


def test_delay_quantiles(spark, data_dir):
    exact_sql = """
        SELECT topic, arrival_date, list_sort(list(arrival - capture_time)) FROM messages
        WHERE capture_date IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    rows = collect_sorted_rows(approx_delay_quantiles(spark, data_dir))
    for row, (*group_key, delays) in zip(rows, query(data_dir, exact_sql), strict=True):
        size = len(delays)
        rank_tolerance = 0.002 * len(delays) + 1
        assert (*row[:3], row[-1]) == (*group_key, size, delays[-1])
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99)):
            min_rank = bisect.bisect_left(delays, estimate) + 1
            max_rank = bisect.bisect(delays, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * size
                <= max_rank + rank_tolerance
            )


def test_unseen_entities(spark, sample_dir):
    exact_sql = """
        SELECT entity_id, count(*), count(DISTINCT device_id) FROM message_sightings
        WHERE entity_id NOT IN ('null', '')
            AND entity_id NOT IN (SELECT entity_id FROM archive_sightings)
        GROUP BY ALL
    """
    expected = set(query(sample_dir, exact_sql))
    actual = collect_sorted_rows(approx_unseen_entities(spark, sample_dir))
    assert expected.issuperset(actual)
    assert len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize("known", [["old", None], [None, ""]])
def test_unseen_entities_exclude_placeholder_ids(spark, tmp_path, known):
    data_dir = write_tables(
        tmp_path,
        capture_archive=[(1, None, None, None, [None, {"vids": known}])],
        capture_messages=[
            make_message(
                0, make_payload(["old", "Old", "Old", "", "null", None], time="x")
            )
        ],
    )
    expected = [("Old", 2, 1)] if "old" in known else [("Old", 2, 1), ("old", 1, 1)]
    assert collect_sorted_rows(approx_unseen_entities(spark, data_dir)) == expected


def test_bloom_filter_has_no_false_negatives_at_about_two_bytes_per_item(spark):
    values_df = spark.range(200_000).select(
        "id", col("id").cast("string").alias("value")
    )
    bloom_df = build_filter(values_df.filter("id < 100000"), "value")
    absent_stats = (
        find_definitely_absent(values_df, "value", bloom_df)
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert absent_stats[0] >= 100_000
    assert absent_stats[1] >= 99_700
    assert bloom_df.count() * 32 < 2.3 * 100_000
