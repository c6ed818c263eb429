"""Block-wise window operators match naive per-key reference implementations."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightcount.operators import ordered
from sightcount.operators.confirmation import find_first_above
from sightcount.plans.offsets.capacity import RateLimit, rate_cap_wait
from sightcount.streaming.monitors.commit_delay import stream_commit_delay
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    to_datetime,
    make_message,
    write_tables,
)

RNG = random.Random(1)
ROWS = [
    (key, position, RNG.choice([None, *range(-5, 50)]))
    for key, count in {"hot": 150, "sparse": 9, "lone": 1}.items()
    for position in RNG.sample(range(-100, 100), count)
]


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_BITS", 3)


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, place bigint, value bigint")


def values(key, low, high):
    return [
        v
        for k, position, v in ROWS
        if k == key and low <= position < high and v is not None
    ]


def test_previous_row(rows):
    result = ordered.with_previous_row(
        rows, ["key"], ["place"], ordered.get_block_id("place"), ["place"]
    )
    expected = [
        (
            key,
            position,
            max((p for k, p, _ in ROWS if k == key and p < position), default=None),
        )
        for key, position, _ in ROWS
    ]
    assert_same_rows(
        result.selectExpr("key", "place", "previous.place AS before"), expected
    )


def test_running_sum(rows):
    result = ordered.with_running_sums(
        rows, ["key"], "place", ordered.get_block_id("place"), ["value"]
    )
    assert_same_rows(
        result, [(*row, sum(values(row[0], -100, row[1] + 1))) for row in ROWS]
    )


def test_running_maximum(rows):
    result = ordered.with_running_max(
        rows, ["key"], "place", ordered.get_block_id("place"), "value"
    )
    expected = [
        (*row, max(values(row[0], -100, row[1] + 1), default=None)) for row in ROWS
    ]
    assert_same_rows(result, expected)


def test_range_sums(spark, rows):
    bounds = [(-(2**63), 2**63 - 1), (-8, 8), (-7, 7), (3, 3), (3, 4), (200, 300)]
    ranges = [(key, *pair) for key in ("hot", "sparse", "absent") for pair in bounds]
    ranges_df = spark.createDataFrame(ranges, "key string, low bigint, high bigint")
    result = ordered.with_range_sums(
        ranges_df, rows, ["key"], "place", ("low", "high"), ["value"]
    )
    assert_same_rows(result, [(*row, sum(values(*row))) for row in ranges])


def test_lower_median(rows):
    result = ordered.compute_lower_medians(
        rows.filter("value > 0"), ["key"], "place", "value"
    )
    positions_by_key = {}
    for key, position, count in ROWS:
        if count and count > 0:
            positions_by_key.setdefault(key, []).extend([position] * count)
    assert_same_rows(
        result,
        [
            (key, statistics.median_low(positions))
            for key, positions in positions_by_key.items()
        ],
    )


def simulate_queue(arrival_slots, capacity):
    assigned_slots = []
    for slot in arrival_slots:
        slot = max([slot, *assigned_slots[-1:]])
        assigned_slots.append(
            slot + 1 if assigned_slots.count(slot) == capacity else slot
        )
    waits = [slot - arrival for slot, arrival in zip(assigned_slots, arrival_slots)]
    return (
        len(assigned_slots),
        len(set(assigned_slots)),
        sum(wait > 0 for wait in waits),
        max(waits),
    )


def test_rate_limit_waits_match_queue_simulation(spark, tmp_path):
    rng = random.Random(2)
    arrivals_by_partition = {0: [START], 1: [-30]}
    for times in arrivals_by_partition.values():
        for _ in range(200):
            times.append(times[-1] + rng.choice([0] * 12 + [1, 2, 25, -9]))
    messages = [
        make_message(i * 3 // 2, None, partition, arrived=time)
        for partition, times in arrivals_by_partition.items()
        for i, time in enumerate(times)
    ]
    data_dir = write_tables(tmp_path, capture_messages=messages + messages[::5])

    limits_by_job = {"slow": (2, 1), "even": (1, 3), "roomy": (10, 500)}
    rate_limits = tuple(
        RateLimit(job, seconds * 10**6, cap)
        for job, (seconds, cap) in limits_by_job.items()
    )
    expected = [
        (
            job,
            "main",
            partition,
            *simulate_queue([time // seconds for time in times], cap),
        )
        for job, (seconds, cap) in limits_by_job.items()
        for partition, times in arrivals_by_partition.items()
    ]
    assert_same_rows(rate_cap_wait(spark, data_dir, rate_limits), expected)


@pytest.mark.parametrize("seconds", [40, 9_000])
def test_commit_delays_match_brute_force_sql(spark, tmp_path, seconds):
    """Offsets roughly increase over time, with out-of-order messages and commit regressions."""
    rng = random.Random(seconds)

    def sample_timestamp(offset):
        return START + round(seconds * (offset / 300 - 0.5 + rng.gauss(0, 0.1)))

    commits = [
        (
            i,
            rng.choice("ab"),
            "main",
            0,
            str(offset),
            to_datetime(sample_timestamp(offset) + rng.choice([0, 25])),
        )
        for i, offset in enumerate(rng.choices(range(-5, 320), k=400))
    ]
    messages = [
        make_message(offset, None, arrived=sample_timestamp(offset))
        for offset in range(300)
    ]
    data_dir = write_tables(tmp_path, capture_messages=messages, offset_commits=commits)
    assert_matches_sql(
        stream_commit_delay(spark, data_dir), data_dir, "stream_commit_delay"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=40))
def test_find_first_above_matches_linear_search(numbers):
    cases = [
        (start, limit) for start in range(len(numbers) + 1) for limit in range(-1, 10)
    ]
    expected = [
        next(
            (i for i in range(start, len(numbers)) if numbers[i] > limit), len(numbers)
        )
        for start, limit in cases
    ]
    assert find_first_above(np.array(numbers), *np.array(cases).T).tolist() == expected
