"""In-place table maintenance jobs, including crash recovery and idempotent reruns."""

from __future__ import annotations

import shutil
from datetime import date, datetime

import pytest

from sightcount.plans.counts import compaction
from sightcount.plans.counts.rollback import daily_counts_rollback
from sightcount.plans.identity import erasure
from sightcount.sinks.offset_store import OffsetStore
from tests.support import (
    START,
    assert_matches_sql,
    to_datetime,
    make_message,
    make_payload,
    collect_sorted_rows,
    write_tables,
)

DAY = 86_400


def make_failing_write(dir_to_delete=None):
    """Return a write stub that simulates a crash, optionally after deleting the old files."""

    def failing_write(*_):
        if dir_to_delete:
            shutil.rmtree(dir_to_delete)
        raise InterruptedError

    return failing_write


def test_erasure_covers_linked_ids_preserves_totals_and_recovers_from_crash(
    spark, tmp_path, out, monkeypatch
):
    def write_requests(*ids):
        return write_tables(
            tmp_path,
            erasure_requests=[(0, entity_id, to_datetime(START)) for entity_id in ids],
        )

    undated_link = (1, "cam", None, None, [{"vids": ["b", "c"]}])
    payload = make_payload(["a", "b", None, ""], ["c"], ["d", "null"], ["e"])
    write_tables(
        tmp_path,
        capture_archive=[undated_link],
        capture_messages=[make_message(0, payload)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        partition_dir = f"{out}/daily_counts/capture_date=2024-12-23"
        patch.setattr(erasure, "replace_partitions", make_failing_write(partition_dir))
        erasure.entity_erasure(
            spark, write_requests("a", "a", "null", "", None, "E"), out
        )

    result = erasure.entity_erasure(spark, write_requests("d"), out).select(
        "entity_id", "erased", "num"
    )
    assert collect_sorted_rows(result) == [
        ("", False, 1),
        ("", True, 4),
        ("e", False, 1),
        ("null", False, 2),
    ]
    stored_ids_df = (
        spark.read.parquet(out, recursiveFileLookup=True).select("entity_id").distinct()
    )
    assert collect_sorted_rows(stored_ids_df) == [("",), ("e",), ("null",)]


@pytest.fixture
def crowd_dir(tmp_path):
    """Write 4,000 entity IDs: 40 have erasure requests and one more is linked to a requested ID."""
    faces = [[f"v{i}"] for i in range(4_000)] + [["v0", "v999"]]
    return write_tables(
        tmp_path,
        capture_archive=[
            (i, "cam", START, None, [{"vids": ids}]) for i, ids in enumerate(faces)
        ],
        capture_messages=[make_message(0, make_payload(["v1"], ["v50"]))],
        erasure_requests=[(i, f"v{i}", to_datetime(START)) for i in range(40)],
    )


def test_erasure_prefilters_rows_before_join(spark, crowd_dir, monkeypatch):
    join_input_counts = []
    original_join = erasure.join_lookup

    def spy_join_lookup(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(erasure, "join_lookup", spy_join_lookup)
    assert_matches_sql(
        erasure.entity_erasure(spark, crowd_dir), crowd_dir, "entity_erasure"
    )
    assert 41 <= sum(join_input_counts) < 100


def test_saturated_filter_does_not_erase_false_positives(
    spark, crowd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(erasure, "FILTER_IDS", 1)
    write_tables(
        tmp_path,
        erasure_requests=[(i, f"v{i}", to_datetime(START)) for i in range(60, 100)],
    )
    assert_matches_sql(
        erasure.entity_erasure(spark, crowd_dir), crowd_dir, "entity_erasure"
    )


def test_compaction_skips_active_partition_and_recovers_from_crash(
    spark, tmp_path, out, monkeypatch
):
    batches = [
        (23, 0, 1),
        (23, 3_600, 2),
        (24, DAY + 7_200, 4),
        (25, 2 * DAY + 3_600, 8),
    ]
    rows = [
        ("v", "cam", "1223", num, date(2024, 12, day), START + seconds)
        for day, seconds, num in batches
    ]
    columns = [
        "entity_id",
        "device_id",
        "month_day",
        "num",
        "arrival_date",
        "part_start",
    ]
    spark.createDataFrame(rows, columns).write.partitionBy(*columns[-2:]).parquet(out)
    active_partition_files = set((tmp_path / "out/arrival_date=2024-12-25").rglob("*"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        partition_dir = f"{out}/arrival_date=2024-12-23"
        patch.setattr(compaction, "run_together", make_failing_write(partition_dir))
        compaction.compact_batch_output(spark, out)
    for _ in range(2):
        result = compaction.compact_batch_output(spark, out)
        assert collect_sorted_rows(
            result.select(result.part_start - START, "compacted", "batches", "num")
        ) == [
            *((0, True, 2, 3), (DAY, True, 1, 4)),
            (2 * DAY + 3_600, False, 1, 8),
        ]
    assert len(list((tmp_path / "out").glob("*/part_start=*"))) == 3
    assert (
        set((tmp_path / "out/arrival_date=2024-12-25").rglob("*"))
        == active_partition_files
    )


def test_rollback_is_idempotent(spark, tmp_path, out, monkeypatch):
    messages = [make_message(offset, make_payload(["v"])) for offset in (1, 2, 3, 3)]
    commits = [
        ("g", "2", -9),
        ("g", "3", -1),
        ("g", "bad", -1),
        ("g", "4", 0),
        ("other", "7", 5),
    ]
    data_dir = write_tables(
        tmp_path,
        capture_messages=[*messages, make_message(5, make_payload(["w"]), partition=1)],
        offset_commits=[
            (i, group_id, "main", 0, raw_offset, to_datetime(START + seconds))
            for i, (group_id, raw_offset, seconds) in enumerate(commits)
        ],
    )

    def roll_back(timestamp):
        result = daily_counts_rollback(spark, data_dir, out, "g", timestamp)
        return collect_sorted_rows(result.select("entity_id", "old_num", "new_num"))

    def read_offsets(group_id):
        offsets_df = OffsetStore(spark, f"{out}/offsets").entries(group_id)
        return collect_sorted_rows(offsets_df.select("partition_id", "saved_offset"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OffsetStore, "save", make_failing_write())
        roll_back(to_datetime(START))
    assert (
        roll_back(to_datetime(START))
        == roll_back(datetime(2030, 1, 1))
        == [("v", 2, 2)]
    )
    assert (read_offsets("g"), read_offsets("other")) == ([(0, 3), (1, 5)], [(0, 7)])
    assert roll_back(to_datetime(START - 1)) == [("v", 2, 1)]
    assert roll_back(to_datetime(START - 9)) == [("v", 1, None)]
