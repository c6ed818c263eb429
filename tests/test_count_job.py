"""Tests for the streaming count job: batching, side outputs, offset commits and restarts."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sightcount.functions.keys import ORG_DAY_KEY
from sightcount.settings import DAY_COUNTER, RATE_LIMITED_DAY_COUNTER, RAW_COUNTER
from sightcount.sinks.offset_store import OffsetStore
from sightcount.sources.feed import Feed
from sightcount.streaming.counters import jobs, recovery
from sightcount.streaming.counters.audit import count_audit
from sightcount.streaming.counters.count_job import CountJob
from tests.support import (
    START,
    to_datetime,
    make_message,
    make_payload,
    collect_sorted_rows,
    write_tables,
)

pytestmark = pytest.mark.concurrent

ONE_SIGHTING = make_payload(["v"])


def make_sighting_messages(offsets, partition=0):
    return [make_message(offset, ONE_SIGHTING, partition) for offset in offsets]


def get_saved_offsets(store, group_id="day_counter"):
    return dict(
        collect_sorted_rows(
            store.entries(group_id).select("partition_id", "saved_offset")
        )
    )


def get_counts_per_batch(job):
    return collect_sorted_rows(job.read("counts").groupBy("batch_no").sum("num"))


@pytest.fixture
def saves(monkeypatch):
    """Record the saved offsets after each call to ``OffsetStore.advance``."""
    snapshots = []
    original_advance = OffsetStore.advance

    def spy_advance(store, group_id, held):
        original_advance(store, group_id, held)
        snapshots.append(get_saved_offsets(store, group_id))

    monkeypatch.setattr(OffsetStore, "advance", spy_advance)
    return snapshots


@pytest.mark.parametrize(
    "job", [jobs.raw_key_count_job, jobs.day_key_count_job, jobs.raw_key_job_resume]
)
def test_commits_offsets_after_each_batch_by_default(spark, tmp_path, out, saves, job):
    cap = DAY_COUNTER.intake_cap
    rows = make_sighting_messages([0, cap - 1, cap, 9 * cap])
    job(spark, write_tables(tmp_path, capture_messages=rows, offset_commits=[]), out)
    assert get_counts_per_batch(CountJob(spark, DAY_COUNTER, out)) == [
        (0, 2),
        (1, 1),
        (9, 1),
    ]
    assert saves == [{0: cap}, {0: 2 * cap}, {0: 9 * cap + 1}]


@pytest.mark.parametrize("feed", [Feed(), Feed(max_files=1)])
def test_batches_do_not_depend_on_files_or_trigger_size(spark, tmp_path, out, feed):
    for offsets in (range(7), range(7, 14)):
        data_dir = write_tables(
            tmp_path / "odd name %20", capture_messages=make_sighting_messages(offsets)
        )
    job = CountJob(spark, RATE_LIMITED_DAY_COUNTER, out)
    job.run(data_dir, feed)
    assert get_counts_per_batch(job) == [(0, 5), (1, 5), (2, 4)]


def test_no_data_loss_when_stopped_between_out_of_order_files(spark, tmp_path, out):
    for offsets in (range(10, 20), range(10)):
        data_dir = write_tables(
            tmp_path, capture_messages=make_sighting_messages(offsets)
        )
    stopped_job = CountJob(
        spark, replace(DAY_COUNTER, intake_cap=10, max_batches=1), out
    )
    stopped_job.run(data_dir, Feed(max_files=1))
    assert get_saved_offsets(stopped_job.store) == {0: 10}
    job = CountJob(spark, DAY_COUNTER, out, run_name="from_the_store")
    job.run(data_dir)
    assert collect_sorted_rows(job.totals()) == [("v\tcam\t1223", 20)]


def test_counts_and_reports_late_messages_below_saved_offset(spark, tmp_path, out):
    for run_name, offsets in [
        ("first", range(10, 20)),
        ("second", range(10)),
        ("third", [20]),
    ]:
        job = CountJob(spark, DAY_COUNTER, out, run_name=run_name)
        job.run(
            write_tables(tmp_path, capture_messages=make_sighting_messages(offsets))
        )
    assert collect_sorted_rows(job.totals()) == [("v\tcam\t1223", 21)]
    assert collect_sorted_rows(job.read("stragglers")) == [
        ("main", 0, 0, 20, "second", 0)
    ]


def test_resume_from_store_reports_skipped_late_messages_in_offset_gap(
    spark, tmp_path, out
):
    for run_name, offsets in [("first", [3, 6]), ("second", [2, 4, 5, 7])]:
        job = CountJob(spark, DAY_COUNTER, out, run_name=run_name)
        job.run(
            write_tables(tmp_path, capture_messages=make_sighting_messages(offsets))
        )
    assert collect_sorted_rows(job.totals()) == [("v\tcam\t1223", 4)]
    assert collect_sorted_rows(job.read("passed_over").select("msg_offset")) == [
        (4,),
        (5,),
    ]


def test_aggregates_each_rate_limited_batch_separately(spark, tmp_path):
    rows = make_sighting_messages([10, 11, 11, 12, 17]) + make_sighting_messages(
        [0, 1, 2, 3], partition=1
    )
    job = CountJob(spark, replace(DAY_COUNTER, intake_cap=3), f"{tmp_path}/out")
    job.run(write_tables(tmp_path, capture_messages=rows))

    assert get_counts_per_batch(job) == [(0, 7), (1, 1), (2, 1)]
    ranges_df = job.read("ranges").select(
        "partition_id", "batch_no", "from_offset", "until_offset"
    )
    assert collect_sorted_rows(ranges_df) == [
        (0, 0, 10, 13),
        (0, 2, 17, 18),
        (1, 0, 0, 3),
        (1, 1, 3, 4),
    ]
    assert collect_sorted_rows(job.totals()) == [("v\tcam\t1223", 9)]
    assert get_saved_offsets(job.store) == {0: 18, 1: 4}
    assert len(list((tmp_path / "out/progress/main").iterdir())) == 1


def test_side_outputs(spark, tmp_path):
    # The invalid payloads are synthetic test data.
    payloads = [
        make_payload(["v"], None),
        "{cut",
        "",
        make_payload(["v"], orgIds=None),
        make_payload([], time="x"),
    ]
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    data_dir = write_tables(tmp_path, capture_messages=rows)
    raw_job = CountJob(spark, replace(RAW_COUNTER, write_lines=True), f"{tmp_path}/raw")
    day_job = CountJob(spark, DAY_COUNTER, f"{tmp_path}/day")
    raw_job.run(data_dir)
    day_job.run(data_dir)

    def get_quarantined_rows(job):
        return collect_sorted_rows(
            job.read("quarantine").select("msg_offset", "reason", "payload")
        )

    assert get_quarantined_rows(raw_job) == [
        (1, "malformed", payloads[1]),
        (3, "null_header", payloads[3]),
    ]
    assert get_quarantined_rows(day_job) == [
        (1, "malformed", payloads[1]),
        (4, "bad_time", payloads[4]),
    ]
    assert collect_sorted_rows(
        raw_job.read("face_counts").select("faces", "messages")
    ) == [(1, 1), (2, 1)]
    defects_df = raw_job.read("faces_without_ids").select(
        "msg_offset", "face_no", "defect", "face"
    )
    assert collect_sorted_rows(defects_df) == [(0, 1, "no_vids", '{"vids":null}')]
    lines_df = spark.read.text(f"{tmp_path}/raw/lines").select("batch_no", "value")
    assert collect_sorted_rows(lines_df) == [
        (0, f"--------------didv\tcam\to\t{START}:1")
    ]


def test_restart_reads_only_new_messages_and_continues_batch_numbering(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path, capture_messages=make_sighting_messages(range(7)))
    CountJob(spark, RATE_LIMITED_DAY_COUNTER, out).run(data_dir)
    write_tables(
        tmp_path,
        capture_messages=make_sighting_messages([7])
        + make_sighting_messages([3], partition=5),
    )
    job = CountJob(spark, RATE_LIMITED_DAY_COUNTER, out)
    job.run(data_dir)
    job.run(data_dir)

    assert get_counts_per_batch(job) == [(0, 5), (1, 2), (2, 2)]
    assert get_saved_offsets(job.store) == {0: 8, 5: 4}


def test_processes_file_with_old_modification_time(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, capture_messages=make_sighting_messages([7]))
    jobs.day_key_count_job(spark, data_dir, out)
    write_tables(tmp_path, capture_messages=make_sighting_messages([1, 2]))
    os.utime(tmp_path / "capture_messages.parquet/part-1.parquet", (1, 1))
    assert collect_sorted_rows(jobs.day_key_count_job(spark, data_dir, out)) == [
        ("v\tcam\t1223", 3)
    ]


@pytest.mark.parametrize(("save_batch_start", "second_run"), [(False, 2), (True, 4)])
def test_new_run_starts_from_saved_offsets(
    spark, tmp_path, out, save_batch_start, second_run
):
    settings = replace(RATE_LIMITED_DAY_COUNTER, save_batch_start=save_batch_start)
    data_dir = write_tables(tmp_path, capture_messages=make_sighting_messages(range(7)))
    CountJob(spark, settings, out, run_name="first").run(data_dir)
    write_tables(tmp_path, capture_messages=make_sighting_messages([7, 8]))
    job = CountJob(spark, settings, out, run_name="second")
    job.run(data_dir)
    run_counts_df = job.read("counts").groupBy("run").sum("num")
    assert collect_sorted_rows(run_counts_df) == [("first", 7), ("second", second_run)]


def test_job_stopped_at_max_batches_resumes_when_limit_is_removed(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, capture_messages=make_sighting_messages(range(18))
    )
    limited_job = CountJob(spark, replace(RATE_LIMITED_DAY_COUNTER, max_batches=2), out)
    limited_job.run(data_dir)
    assert get_saved_offsets(limited_job.store) == {0: 10}

    job = CountJob(spark, DAY_COUNTER, out)
    job.run(data_dir)
    assert get_counts_per_batch(job) == [(0, 5), (1, 5), (2, 5), (3, 3)]


@pytest.mark.parametrize("new_cap", [2, 50, None])
def test_rate_limit_can_change_between_restarts(spark, tmp_path, out, new_cap):
    data_dir = write_tables(
        tmp_path, capture_messages=make_sighting_messages(range(18))
    )
    CountJob(spark, replace(RATE_LIMITED_DAY_COUNTER, max_batches=2), out).run(data_dir)
    job = CountJob(spark, replace(DAY_COUNTER, intake_cap=new_cap), out)
    job.run(data_dir)
    assert collect_sorted_rows(job.totals()) == [("v\tcam\t1223", 18)]


def test_follow_mode_processes_new_files(spark, tmp_path):
    interval = timedelta(seconds=0.2)
    settings = replace(
        RAW_COUNTER, key=ORG_DAY_KEY, batch_interval=interval, time_zone="America/Lima"
    )
    data_dir = write_tables(
        tmp_path / "data", capture_messages=make_sighting_messages([0])
    )
    write_tables(tmp_path / "later", capture_messages=make_sighting_messages([1, 2]))
    job = CountJob(spark, settings, f"{tmp_path}/out")
    stream = job.start(data_dir, Feed(follow=True))
    try:
        stream.processAllAvailable()
        new_file = tmp_path / "later/capture_messages.parquet/part-0.parquet"
        (tmp_path / "data/capture_messages.parquet/part-1.parquet").hardlink_to(
            new_file
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted_rows(job.totals()) == [("v\tcam\to\t1222", 3)]


def test_strict_mode_reports_poison_message_and_does_not_commit_past_it(
    spark, tmp_path
):
    rows = [
        *make_sighting_messages(range(6)),
        make_message(6, "{cut"),
        make_message(7, make_payload("not a list")),
    ]
    job = CountJob(
        spark, replace(RATE_LIMITED_DAY_COUNTER, strict=True), f"{tmp_path}/out"
    )
    expected_error = "not_array in topic main, partition 0, offset 7"
    with pytest.raises(StreamingQueryException, match=expected_error):
        job.run(write_tables(tmp_path, capture_messages=rows))
    assert get_saved_offsets(job.store) == {0: 5}


def test_resume_reports_invalid_offsets_and_commits_new_offsets(spark, tmp_path):
    offsets = {0: "12", 1: "3", 2: "99", 3: "none"}
    data_dir = write_tables(
        tmp_path,
        capture_messages=[
            row
            for partition in range(5)
            for row in make_sighting_messages([10, 11, 12], partition)
        ],
        offset_commits=[
            (
                partition + 10 * group_index,
                group,
                "main",
                partition,
                raw_offset,
                to_datetime(START),
            )
            for group_index, group in enumerate(["raw_counter", "day_counter"])
            for partition, raw_offset in offsets.items()
        ],
    )
    statuses = ["resume", "expired", "ahead", "invalid", "new_partition"]

    def get_start_positions(output_dir):
        positions_df = spark.read.parquet(f"{output_dir}/start_positions")
        return [
            row[1:]
            for row in collect_sorted_rows(
                positions_df.select("partition_id", "status", "start_offset")
            )
        ]

    out = f"{tmp_path}/checked"
    assert collect_sorted_rows(
        jobs.day_key_job_checked_resume(spark, data_dir, out).select("num")
    ) == [(13,)]
    assert get_start_positions(out) == list(zip(statuses, [12, 10, 10, 10, 10]))
    assert get_saved_offsets(OffsetStore(spark, f"{out}/offsets")) == dict.fromkeys(
        range(5), 13
    )

    out = f"{tmp_path}/unchecked"
    assert collect_sorted_rows(
        jobs.raw_key_job_resume(spark, data_dir, out).select("num")
    ) == [(4,)]
    assert get_start_positions(out) == list(zip(statuses, [12, 3, 99, None, None]))
    store = OffsetStore(spark, f"{out}/offsets")
    assert get_saved_offsets(store, "raw_counter") == {0: 13, 1: 13, 2: 99, 3: None}


def test_side_by_side_jobs_advance_independently(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, capture_messages=make_sighting_messages([0]))
    jobs.day_key_count_job(spark, data_dir, f"{out}/day_counter")
    write_tables(
        tmp_path, capture_messages=[make_message(1, make_payload(["v", "v"], time="x"))]
    )
    assert collect_sorted_rows(jobs.both_jobs_side_by_side(spark, data_dir, out)) == [
        ("cam", 3, 1, 2)
    ]


@pytest.mark.parametrize(
    ("offsets", "expected"),
    [
        ([0, 499], (2, 0, 0)),
        ([0, 500, 999, 1000], (3, 3, 2)),
        ([0, 1000, 10**12], (1, 2, 0)),
    ],
)
def test_restart_replays_only_second_batch(spark, tmp_path, offsets, expected):
    write_tables(tmp_path, capture_messages=make_sighting_messages(offsets[1:]))
    data_dir = write_tables(
        tmp_path, capture_messages=make_sighting_messages(offsets[:1])
    )
    assert collect_sorted_rows(recovery.restart_with_replay(spark, data_dir)) == [
        ("cam", *expected)
    ]


@pytest.mark.parametrize("stop_in_batch", [1, 3])
def test_batch_replay_is_idempotent_for_all_outputs(
    spark, tmp_path, out, stop_in_batch
):
    rows = make_sighting_messages(range(1, 10)) + [
        make_message(0, "{cut"),
        make_message(10, "{cut"),
    ]
    data_dir = write_tables(tmp_path, capture_messages=rows)
    result_df = recovery.restart_exactly_once(
        spark, data_dir, out, stop_in_batch=stop_in_batch
    )

    job = CountJob(spark, DAY_COUNTER, out)
    assert collect_sorted_rows(result_df) == [("main", 0, 0, 11, 11, 9)]
    assert get_counts_per_batch(job) == [(0, 3), (1, 4), (2, 2)]
    assert collect_sorted_rows(job.read("quarantine").select("msg_offset")) == [
        (0,),
        (10,),
    ]
    assert get_saved_offsets(job.store) == {0: 11}


def test_audit_detects_double_counted_and_skipped_messages(spark, tmp_path, out):
    rows = (
        make_sighting_messages(range(7))
        + make_sighting_messages([0], 1)
        + make_sighting_messages([0, 1], 2)
    )
    commits = [(1, "day_counter", "main", 2, "1", to_datetime(START))]
    data_dir = write_tables(tmp_path, capture_messages=rows, offset_commits=commits)
    replay_settings = replace(RATE_LIMITED_DAY_COUNTER, save_batch_start=True)
    jobs.day_key_job_checked_resume(spark, data_dir, out, settings=replay_settings)
    CountJob(spark, DAY_COUNTER, out, run_name="second").run(data_dir)
    write_tables(tmp_path, capture_messages=make_sighting_messages([1], partition=1))

    audit_df = count_audit(spark, data_dir, out).select(
        "messages", "written_messages", "verdict"
    )
    assert collect_sorted_rows(audit_df) == [
        (1, 1, "ok"),
        (2, 1, "short"),
        (7, 9, "surplus"),
    ]


@pytest.mark.parametrize(
    ("copies", "verdict"), [(0, "short"), (1, "ok"), (2, "surplus")]
)
def test_audit_detects_missing_and_duplicate_count_files(
    spark, tmp_path, out, copies, verdict
):
    data_dir = write_tables(tmp_path, capture_messages=make_sighting_messages(range(7)))
    jobs.day_key_count_job(spark, data_dir, out, settings=RATE_LIMITED_DAY_COUNTER)
    for file in list((tmp_path / "out/counts/run=main/batch_no=1").glob("*.parquet")):
        for copy_index in range(copies):
            shutil.copy(file, file.with_name(f"copy-{copy_index}-{file.name}"))
        file.unlink()
    audit_df = count_audit(spark, data_dir, out).select("written_sightings", "verdict")
    assert collect_sorted_rows(audit_df) == [(5 + 2 * copies, verdict)]


def test_message_log_includes_payload_and_face_json(spark, tmp_path):
    # The invalid payloads are synthetic test data.
    faces = '[null, {"q": null, "vids": null, "n": "😀"}, {"vids": 3}, {}]'
    payloads = [
        "{cut",
        f'{{"captureFaces": {faces}}}',
        "{'captureFaces': {'b': 1, 'a': [2]}}",
    ]
    payloads += [
        '{"captureFaces": "[]"}',
        '{"captureFaces": [{}], "orgIds": null}',
        "{}",
        "",
    ]
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    log_df = jobs.message_log_job(
        spark, write_tables(tmp_path, capture_messages=[*rows, rows[0]])
    )
    assert collect_sorted_rows(log_df.drop("topic", "partition_id")) == [
        *[(0, None, "ERROR", "json error format! json : {cut")] * 2,
        (1, 1, "INFO", '无vids{"q":null,"vids":null,"n":"😀"}'),
        (1, 3, "INFO", "无vids{}"),
        (1, None, "INFO", "face count : 4"),
        (2, 0, "INFO", '无vids{"b":1,"a":[2]}'),
        (2, None, "INFO", "face count : 1"),
        (3, None, "INFO", "face count : 0"),
    ]


def test_server_day_starts_at_local_midnight(spark, tmp_path, out):
    midnight = START + 16 * 3_600
    rows = [
        make_message(offset, make_payload(["v"], time=midnight + offset - 1))
        for offset in range(3)
    ]
    totals_df = jobs.server_day_lines_job(
        spark, write_tables(tmp_path, capture_messages=rows), out
    )
    expected = [
        ("--------------didv\tcam\t1223", 1),
        ("--------------didv\tcam\t1224", 2),
    ]
    assert collect_sorted_rows(totals_df) == expected
    lines_df = spark.read.text(f"{out}/lines").select("value")
    assert collect_sorted_rows(lines_df) == [
        (f"{label}:{count}",) for label, count in expected
    ]


def test_settings_reject_zero_intake_cap():
    with pytest.raises(ValueError, match="intake_cap"):
        replace(RAW_COUNTER, intake_cap=0)
