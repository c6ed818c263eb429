"""How late-arriving messages affect the output tables of streaming jobs."""

from __future__ import annotations

from datetime import date

import pytest

from sightcount.streaming.monitors.commit_delay import stream_commit_delay
from sightcount.streaming.monitors.rejects import (
    stream_device_status,
    stream_reject_rate_alerts,
)
from sightcount.streaming.tables.daily_totals import stream_deduplicated_counts
from sightcount.streaming.tables.landing import land_captures
from sightcount.streaming.tables.relations import stream_visits
from sightcount.streaming.tables.windows import stream_on_time_hourly_counts
from tests.support import (
    START,
    to_datetime,
    make_message,
    make_payload,
    collect_sorted_rows,
    write_tables,
)

pytestmark = pytest.mark.concurrent

# Synthetic malformed payload used only in tests.
TRUNCATED_PAYLOAD = '{"cameraId":'


def make_incremental_runner(spark, job, folder):
    """Return a function that appends input rows, reruns the job and returns its sorted output."""

    def append_and_run(**tables):
        return collect_sorted_rows(
            job(spark, write_tables(folder, **tables), f"{folder}/out")
        )

    return append_and_run


def test_late_message_merges_two_visits(spark, tmp_path):
    def make_sightings(*times):
        return [
            make_message(time + 100, make_payload(["v"], time=START + time))
            for time in times
        ]

    run = make_incremental_runner(spark, stream_visits, tmp_path)
    assert [row[2:] for row in run(capture_messages=make_sightings(0, 600, 901))] == [
        (START + time, START + time, 1) for time in (0, 600, 901)
    ]
    assert [row[2:] for row in run(capture_messages=make_sightings(300, -1))] == [
        (START - 1, START + 600, 4),
        (START + 901, START + 901, 1),
    ]


def test_late_message_updates_multi_day_visit(spark, tmp_path):
    def make_sightings(*times):
        return [
            make_message(time + 300, make_payload(["v"], time=START + time))
            for time in times
        ]

    run = make_incremental_runner(spark, stream_visits, tmp_path)
    end = 3 * 86_400
    assert (
        len(run(capture_messages=make_sightings(*range(0, end, 300), end + 300))) == 2
    )
    assert run(capture_messages=make_sightings(end)) == [
        ("v", "cam", START, START + end + 300, 866)
    ]
    assert run(capture_messages=make_sightings(-300)) == [
        ("v", "cam", START - 300, START + end + 300, 867)
    ]
    assert run(capture_messages=make_sightings(99_000))[0][2:] == (
        START - 300,
        START + end + 300,
        868,
    )


def test_deduplicates_across_restarts(spark, tmp_path):
    run = make_incremental_runner(spark, stream_deduplicated_counts, tmp_path)
    day = date(2024, 12, 23)
    payload = make_payload(["v", "v"])
    assert run(
        capture_messages=[make_message(0, payload), make_message(1, payload)]
    ) == [("cam", day, 1, 2)]
    assert run(capture_messages=[make_message(0, payload, partition=1)]) == [
        ("cam", day, 1, 2)
    ]
    assert run(
        capture_messages=[make_message(2, payload), make_message(3, f" {payload}")]
    ) == [("cam", day, 2, 4)]


def test_late_message_splits_reject_streak(spark, tmp_path):
    run = make_incremental_runner(spark, stream_device_status, tmp_path)
    malformed_messages = [
        make_message(offset, TRUNCATED_PAYLOAD) for offset in (0, 1, 3, 3)
    ]
    assert run(capture_messages=malformed_messages) == [
        ("cam", START, "malformed", None, None, 4, 4)
    ]
    valid_messages = [make_message(2, "{}")]
    assert run(capture_messages=valid_messages) == [
        ("cam", START, "malformed", START, "0", 2, 5)
    ]


def test_late_message_retracts_reject_rate_alert(spark, tmp_path):
    run = make_incremental_runner(spark, stream_reject_rate_alerts, tmp_path)
    messages = [
        make_message(offset, TRUNCATED_PAYLOAD if offset < 2 else "{}")
        for offset in range(41)
    ]
    assert run(capture_messages=messages[:40]) == [
        ("main", 0, START, 40, 2, "malformed")
    ]
    assert run(capture_messages=messages[40:]) == []


def test_commit_confirms_messages_read_before_restart(spark, tmp_path):
    def make_commit_rows(commit_id, seconds):
        return [(commit_id, "group", "main", 0, "9", to_datetime(START + seconds))]

    run = make_incremental_runner(spark, stream_commit_delay, tmp_path)
    key = ("group", "main", 0, date(2024, 12, 22))
    assert (
        run(
            capture_messages=[make_message(0, None, arrived=START - 1)],
            offset_commits=[],
        )
        == []
    )
    assert run(offset_commits=make_commit_rows(1, 3_599)) == [
        (*key, 1, 3_600.0, 3_600.0)
    ]
    assert run(offset_commits=make_commit_rows(2, 0.5)) == [(*key, 1, 1.5, 1.5)]
    assert run(capture_messages=[make_message(1, None, arrived=START - 2)]) == [
        (*key, 2, 2.0, 2.5)
    ]


def test_each_offset_is_landed_or_quarantined_once(spark, tmp_path):
    payloads = [
        make_payload(["v", None]),
        TRUNCATED_PAYLOAD,
        make_payload(time=5),
        make_payload(time="x"),
        " ",
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    run = make_incremental_runner(spark, land_captures, tmp_path)
    for batch in (messages, messages * 2, messages[1:]):
        assert run(capture_messages=batch) == [
            ("main", 0, 0, "cam", "o", START, date(2024, 12, 23), 1, ["v", "null"])
        ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "msg_offset", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (1, "malformed"),
        (2, "time_out_of_range"),
        (3, "bad_time"),
    ]


def test_lateness_cutoff_is_ten_minutes_after_window_end(spark, tmp_path):
    arrival_times = [START - 50, START + 4_199.999, START + 4_200]
    messages = [
        make_message(offset, make_payload(["v", "v"]), arrived=time)
        for offset, time in enumerate(arrival_times)
    ]
    run = make_incremental_runner(spark, stream_on_time_hourly_counts, tmp_path)
    assert run(capture_messages=messages) == [("cam", START, 2, 4, 1, 2)]
    late_df = spark.read.parquet(f"{tmp_path}/out/late_messages")
    assert collect_sorted_rows(late_df.select("msg_offset")) == [(2,)]
