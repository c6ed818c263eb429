"""Boundary and tie-breaking tests for each report, with small inputs and hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from sightcount.catalog import JOBS
from tests.support import (
    START,
    to_datetime,
    make_message,
    make_payload,
    collect_sorted_rows,
    write_tables,
)

pytestmark = pytest.mark.concurrent

DAY = 86_400


def make_date(day_offset):
    return date(2024, 12, 23) + timedelta(days=day_offset)


def make_archive_rows(*captures):
    """Build archive rows from (device, time, entity IDs) tuples."""
    return [
        (capture_id, device, time, None, [{"vids": list(ids)}])
        for capture_id, (device, time, ids) in enumerate(captures)
    ]


def make_commits(*offset_texts, apart=False):
    """Build one consumer group's commits: all on partition 0, or one per partition if ``apart``."""
    return [
        (i, "g", "main", i * apart, offset_text, to_datetime(START))
        for i, offset_text in enumerate(offset_texts)
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("boundaries")

    def run_job(name, columns="*", **tables):
        data_dir = write_tables(root / name, **tables)
        return collect_sorted_rows(JOBS[name](spark, data_dir).select(columns.split()))

    return run_job


def test_device_silence_requires_gap_over_six_hours(run):
    end = START + 43_201
    times = [
        (START, START),
        (START + 21_600.9, START),
        (end, START + 21_600),
        (end, end - 1),
    ]
    rows = [
        make_message(offset, make_payload(time=capture_time), arrived=arrival_time)
        for offset, (arrival_time, capture_time) in enumerate(times)
    ]
    rows += [rows[-1], make_message(8, make_payload(time=end), arrived=end)]
    rows += [make_message(9, None, arrived=end + 21_601)]
    assert run("device_silences", capture_messages=rows) == [
        ("cam", START + 21_600, end, False, 1),
        ("cam", end, end + 21_601, True, 0),
    ]


def test_device_flows_count_transitions_of_zero_to_thirty_minutes(run):
    path = [("b", 0), ("a", 0), ("c", 1_800), ("d", 3_601), ("d", 3_602), ("", 3_603)]
    captures = [(device, START + time, "v") for device, time in path]
    captures += [("b", START, "w"), ("c", START + 200, "ww")]
    assert run("device_flows", capture_archive=make_archive_rows(*captures)) == [
        ("a", "b", 1, 1, 0.0),
        ("b", "c", 2, 2, 1_000.0),
    ]


def test_repeated_dst_hour_is_aggregated_as_one_local_hour(run):
    # 2024-11-03 00:00 in New York. DST ends that day, so it has 25 hours.
    midnight = 1_730_606_400
    ids_by_time = {
        -1: "a",
        0: "abc",
        3_600: "ab",
        7_200: "ad",
        25 * 3_600 - 1: "a",
        25 * 3_600: "a",
    }
    result = run(
        "local_day_counts",
        "local_date sightings entities peak_hour",
        capture_archive=make_archive_rows(
            *(("cam", midnight + time, ids) for time, ids in ids_by_time.items())
        ),
        device_registry=[("cam", None, None, "America/New_York")],
    )
    assert result == [
        (make_date(-51), 1, 1, 23),
        (make_date(-50), 8, 4, 1),
        (make_date(-49), 1, 1, 0),
    ]


def test_anomaly_requires_three_week_baseline_3x_ratio_and_delta_of_ten(run):
    weekly_counts = {
        "thrice": [5, 5, 5, 15],
        "spike": [5, 5, 5, 16],
        "nine": [1, 1, 1, 10],
    }
    weekly_counts |= {
        "ten": [1, 1, 1, 11],
        "third": [15, 15, 15, 5],
        "drop": [15, 14, 17, 16, 5],
    }
    weekly_counts |= {"young": [1, 1, 99]}
    captures = [
        (device, START + 7 * DAY * week, "v" * count)
        for device, counts in weekly_counts.items()
        for week, count in enumerate(counts)
    ]
    assert run(
        "daily_volume_anomalies", capture_archive=make_archive_rows(*captures)
    ) == [
        ("drop", make_date(28), 5, 15.5, "drop"),
        ("spike", make_date(21), 16, 5.0, "spike"),
        ("ten", make_date(21), 11, 1.0, "spike"),
    ]


def test_consumer_lag_before_at_and_beyond_log_end(run):
    rows = [
        make_message(offset, None, partition, arrived=START + offset / 2)
        for partition in range(4)
        for offset in (1, 4, 4, 9)
    ]
    result = run(
        "consumer_lag",
        "saved_offset log_end offset_lag unread_messages oldest_unread_age",
        capture_messages=rows,
        offset_commits=make_commits("4", "10", "11", " 3", "+7", apart=True),
    )
    assert result == [
        *((4, 10, 6, 2, 2), (7, None, None, 0, None)),
        *((10, 10, 0, 0, None), (11, 10, 0, 0, None)),
    ]


def test_org_rollup_counts_capture_once_per_ancestor(run):
    parents = {
        "root": None,
        "a": "root",
        "b": "root",
        "x": "y",
        "y": "x",
        "idle": "gone",
    }
    sibling_orgs_row = (
        1,
        "cam",
        None,
        ["a", "b", "a", None],
        [{"vids": ["v", None, "v"]}],
    )
    other_rows = [
        (2, "cam", None, ["b", "x"], [{"vids": ["null"]}]),
        (3, "cam", None, ["gone"], None),
    ]
    units = [(*edge, None) for edge in parents.items()]
    assert run(
        "org_tree_totals",
        capture_archive=[sibling_orgs_row, sibling_orgs_row, *other_rows],
        org_units=units,
    ) == [
        *(("a", 1, 1, 3, 2), ("b", 1, 2, 4, 2), ("idle", 1, 0, 0, 0)),
        *(("root", 3, 2, 4, 2), ("x", 2, 1, 1, 1), ("y", 2, 1, 1, 1)),
    ]


def test_gap_requires_at_least_one_missing_offset(run):
    rows = [
        make_message(offset, None, arrived=START + offset % 7)
        for offset in (3, 4, 6, 6, 2**33)
    ]
    assert run(
        "offset_gaps", "from_offset missing before_time", capture_messages=rows
    ) == [
        (5, 1, START + 4),
        (7, 2**33 - 7, START + 6),
    ]


def test_duplicate_deliveries_treat_earliest_arrival_as_original(run):
    rows = [
        make_message(0, "a", arrived=START + 1),
        make_message(5, "a", partition=1),
        make_message(1, "a "),
    ]
    rows += [make_message(2, None), make_message(3, None), rows[0]]
    columns = "partition_id deliveries redelivered resent originals"
    result = run("duplicate_deliveries", columns, capture_messages=rows)
    assert result == [(0, 5, 1, 1, 3), (1, 1, 0, 0, 1)]


def test_top_ten_breaks_ties_by_id_and_weeks_start_on_monday(run):
    captures = make_archive_rows(
        ("cam", START, "kjihgfedcbaZzz"), ("cam", START - 1, "s")
    )
    result = run(
        "top_entities_per_device",
        "week_start place entity_id",
        capture_archive=captures,
    )
    assert result == [
        (make_date(-7), 1, "s"),
        *((make_date(0), *row) for row in enumerate("zZabcdefgh", 1)),
    ]


def test_rolling_week_window_spans_seven_dates(run):
    ids_by_day = {0: "ab", 6: "bb", 7: "c"}
    captures = make_archive_rows(
        *(("cam", START + day * DAY, ids) for day, ids in ids_by_day.items())
    )
    result = run("rolling_week_reach", capture_archive=captures)
    assert result == [
        ("cam", make_date(0), 2, 2, 2),
        ("cam", make_date(6), 1, 2, 4),
        ("cam", make_date(7), 1, 2, 3),
    ]


def test_one_week_return_window_includes_day_seven(run):
    ids_by_day = {0: ["a", "b", "a", "", None], 7: ["a"], 8: ["b", "c"]}
    captures = make_archive_rows(
        *(("cam", START + day * DAY, ids) for day, ids in ids_by_day.items())
    )
    result = [
        row[1:] for row in run("new_and_returning_entities", capture_archive=captures)
    ]
    assert result == [
        (make_date(0), 2, 2, 0, 1),
        (make_date(7), 1, 0, 1, 0),
        (make_date(8), 2, 1, 1, 0),
    ]


def test_next_batch_spans_500_offsets_from_committed_offset(run):
    rows = [make_message(offset, None) for offset in (9, 10, 10, 509, 510)]
    tables = {"capture_messages": rows, "offset_commits": make_commits("0", "10")}
    assert run("next_batch_messages", "msg_offset", **tables) == [(10,), (509,)]


def test_offset_gaps_count_toward_batch_size(run):
    rows = [make_message(offset, "é") for offset in (7, 7, 506, 1_007)]
    columns = "batch_no from_offset until_offset messages payload_bytes"
    result = run("batch_offset_ranges", columns, capture_messages=rows)
    assert result == [(0, 7, 507, 2, 4), (2, 1_007, 1_008, 1, 2)]


def test_can_resume_from_log_start_and_log_end_offsets(run):
    result = run(
        "start_positions",
        "partition_id status start_offset",
        capture_messages=[
            make_message(offset, None, partition)
            for partition in range(6)
            for offset in (5, 8)
        ],
        offset_commits=make_commits("4", "5", "9", "10", "9.0", apart=True),
    )
    assert result == [
        *((0, "expired", 5), (1, "resume", 5), (2, "resume", 9)),
        *((3, "ahead", 5), (4, "invalid", 5), (5, "new_partition", 5)),
    ]


def test_rewind_range_excludes_previously_committed_offset(run):
    result = run(
        "commit_rewinds",
        "commit_id from_offset until_offset replayed_messages replayed_sightings",
        capture_messages=[
            make_message(offset, make_payload(["v", None]))
            for offset in (1, 2, 2, 4, 5)
        ],
        offset_commits=make_commits("5", "5", "none", "2"),
    )
    assert result == [(3, 2, 5, 2, 4)]


def test_late_data_restatement_starts_at_midnight(run):
    arrivals = [DAY - 0.001, DAY, DAY + 1, 3 * DAY]
    rows = [
        make_message(offset, make_payload(["v"]), arrived=START + time)
        for offset, time in enumerate(arrivals)
    ]
    assert run("late_data_restatement", capture_messages=rows) == [
        ("cam", make_date(0), make_date(1), 1, 1, 2, 3),
        ("cam", make_date(0), make_date(3), 2, 3, 1, 4),
    ]


def test_ten_second_window_start_is_inclusive(run):
    arrivals = enumerate([-0.001, 0, 9.999, 10])
    rows = [
        make_message(offset, make_payload(["v"]), arrived=START + time)
        for offset, time in arrivals
    ]
    result = run("ten_second_batch_counts", "batch_start num", capture_messages=rows)
    assert result == [(START - 10, 1), (START, 2), (START + 10, 1)]


def test_sliding_window_end_is_exclusive(run):
    rows = [
        make_message(offset, make_payload(time=START + time))
        for offset, time in enumerate([899, 900])
    ]
    tables = {"capture_messages": rows, "device_registry": []}
    result = run("stream_sliding_org_load", "window_start messages", **tables)
    assert result == list(zip(range(START - 2_700, START + 901, 900), [1, 2, 2, 2, 1]))


def test_tolerates_clock_skew_up_to_one_minute(run):
    delays = {"a": [-61, 0], "b": [-60], "c": [60, 61], "d": [0, 61, 61]}
    payloads = [
        make_payload(device=device, time=START - delay)
        for device in delays
        for delay in delays[device]
    ]
    rows = [
        make_message(offset, payload, arrived=START + 0.9)
        for offset, payload in enumerate(payloads)
    ]
    result = run("device_clock_offsets", "median_delay verdict", capture_messages=rows)
    assert result == [(-61, "ahead"), (-60, "ok"), (60, "ok"), (61, "behind")]


def test_rate_limit_delays_sixth_message_in_batch_interval(run):
    rows = [make_message(3 * i, None) for i in range(11)] + [
        make_message(99, None, arrived=START + 0.02)
    ]
    columns = "job messages batches delayed_messages max_wait"
    result = run("rate_cap_wait", columns, capture_messages=rows * 2)
    assert result == [("day", 12, 3, 6, 2), ("raw", 12, 1, 0, 0)]


def test_unregistered_device_gets_first_normalized_registry_match(run):
    devices = ["cam", " CAM\t", "É"]
    assert run(
        "registry_reconciliation",
        "device_id status likely_device_id",
        capture_messages=[
            make_message(offset, make_payload(device=device))
            for offset, device in enumerate(devices)
        ],
        device_registry=[(device, "o", None, None) for device in ("cam", "Cam", "é")],
    ) == [
        *(
            (" CAM\t", "unregistered", "Cam"),
            ("Cam", "silent", None),
            ("cam", "active", None),
        ),
        *(("É", "unregistered", None), ("é", "silent", None)),
    ]


def test_timestamp_format_bounds_are_inclusive(run):
    times = [
        946_684_799,
        946_684_800,
        4_102_444_799,
        4_102_444_800,
        946_684_800_000,
        " 5",
        "",
    ]
    payloads = [
        "{}",
        *(make_payload(time=time) for time in [*times, 4_102_444_799_999, "9" * 30]),
    ]
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    counts_by_format = dict(
        run("capture_time_audit", "time_form messages", capture_messages=rows)
    )
    assert counts_by_format == {
        "absent": 1,
        "millis": 2,
        "not_integer": 2,
        "out_of_range": 3,
        "seconds": 2,
    }


def test_day_keys_collide_on_embedded_tabs_and_across_years(run):
    payloads = [
        make_payload(["a\tb"], device="c"),
        make_payload(["a"], device="b\tc"),
        make_payload(["v", "w"]),
    ]
    payloads += [make_payload(["v"], time=START + 365 * DAY)]
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    assert run("day_key_collisions", capture_messages=rows) == [
        ("a\tb\tc\t1223", 2, 1, 2024, 2024, 2),
        ("v\tcam\t1223", 1, 2, 2024, 2025, 2),
    ]
