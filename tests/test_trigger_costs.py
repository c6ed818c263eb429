"""Log reads per trigger stay bounded regardless of how long the stream has run."""

from __future__ import annotations

import os

import pytest

from sightcount.catalog import JOBS
from sightcount.sinks.dated_log import DatePartitionedLog
from sightcount.sources.feed import Feed
from tests.support import (
    START,
    assert_matches_sql,
    to_datetime,
    make_message,
    make_payload,
    write_tables,
)

TRIGGERS = 10
HALF_HOUR = 1_800


@pytest.fixture(scope="module")
def half_hourly_dir(tmp_path_factory):
    """Write half-hourly message and commit files. Each batch repeats the previous batch's last message."""
    data_dir = tmp_path_factory.mktemp("half-hourly")
    redelivered = []
    for i in range(TRIGGERS):
        time = START + i * HALF_HOUR
        # The truncated payload is synthetic test data.
        messages = [make_message(2 * i, "{cut", key="broken", arrived=time)]
        messages += [make_message(2 * i + 1, make_payload(["v"]), arrived=time)]
        commit = (i, "group", "main", 0, str(2 * i + 2), to_datetime(time + 5))
        write_tables(
            data_dir, capture_messages=redelivered + messages, offset_commits=[commit]
        )
        for file in data_dir.glob(f"*/part-{i}.parquet"):
            os.utime(file, (time, time))
        redelivered = messages[-1:]
    return str(data_dir)


@pytest.fixture
def reads(monkeypatch):
    """Record the file and row counts of every log read, keyed by log path."""
    reads_by_path = {}
    original_read_parts = DatePartitionedLog.read_parts

    def spy_read_parts(log, parts):
        df = original_read_parts(log, parts)
        reads_by_path.setdefault(log.path, []).append(
            (len(df.inputFiles()), df.count())
        )
        return df

    monkeypatch.setattr(DatePartitionedLog, "read_parts", spy_read_parts)
    return reads_by_path


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("name", "logs", "most_files"),
    [
        ("stream_commit_delay", ["arrivals", "commits"], 4),
        ("land_captures", ["captures", "quarantine"], 1),
        ("stream_device_status", ["streaks"], 0),
    ],
)
def test_files_and_rows_read_stay_bounded(
    spark, half_hourly_dir, out, reads, name, logs, most_files
):
    result = JOBS[name](spark, half_hourly_dir, f"{out}/{name}", Feed(max_files=1))
    assert_matches_sql(result, half_hourly_dir, name)
    for log in logs:
        file_counts, row_counts = zip(*reads[f"{out}/{name}/{log}"])
        assert len(file_counts) >= TRIGGERS - 1
        assert max(file_counts) == most_files
        assert max(row_counts[-4:]) <= max(row_counts[:-4])
