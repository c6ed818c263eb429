"""Tests for the tables and files written by batch jobs, including rerun behavior."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from sightcount.functions.keys import DAY_KEY, RAW_KEY
from sightcount.operators.counting import PoisonMessageError
from sightcount.plans.counts.history import (
    DailyCountTables,
    ExpiredDetailError,
    archive_backfill,
    count_table_expiry,
)
from sightcount.plans.counts.recount import org_day_key_count_job
from sightcount.plans.counts.result_log import result_lines_export, total_result_log
from sightcount.plans.payloads.quarantine import quarantine_repair
from sightcount.sources.captures import read_dated_archive
from sightcount.workspace import OwnedFolder
from tests.support import (
    START,
    assert_same_rows,
    make_message,
    make_payload,
    collect_sorted_rows,
    write_tables,
)

pytestmark = pytest.mark.concurrent

DAYS = [date(2024, 12, 23), date(2024, 12, 24), date(2024, 12, 25)]


def make_daily_captures(*entity_ids):
    """Build one archive row with the given entity IDs for each date in ``DAYS``."""
    faces = [{"vids": list(entity_ids)}]
    return [(i, "cam", START + i * 86_400, None, faces) for i in range(len(DAYS))]


def test_backfill_overwrites_only_requested_date_partition(spark, tmp_path, out):
    undated_row = (9, "cam", None, None, None)
    original_dir = write_tables(
        tmp_path / "a", capture_archive=[*make_daily_captures("old"), undated_row]
    )
    archive_backfill(spark, original_dir, out)
    corrected_dir = write_tables(
        tmp_path / "b", capture_archive=make_daily_captures("new", "new")
    )
    counts_df = archive_backfill(spark, corrected_dir, out, DAYS[1], DAYS[1])

    expected = [(DAYS[0], "old", 1), (DAYS[1], "new", 2), (DAYS[2], "old", 1)]
    assert collect_sorted_rows(counts_df.drop("device_id")) == expected
    assert collect_sorted_rows(spark.read.parquet(f"{out}/undated")) == [undated_row]


def test_expiry_retains_no_entity_ids_for_expired_dates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", capture_archive=make_daily_captures("a", "a", "b")
    )
    expected = [(day, "cam", "summary", 2, 3, 0) for day in DAYS[:2]]
    expected.append((DAYS[2], "cam", "detail", 2, 3, 2))
    for _ in range(2):
        assert (
            collect_sorted_rows(
                count_table_expiry(spark, data_dir, f"{tmp_path}/out", DAYS[2])
            )
            == expected
        )

    partition_dirs = {
        path.parent.name for path in (tmp_path / "out/detail").rglob("*.parquet")
    }
    assert partition_dirs == {f"capture_date={DAYS[2]}"}
    assert "entity_id" not in spark.read.parquet(f"{tmp_path}/out/summary").columns


def test_interrupted_expiry_preserves_totals(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "data", capture_archive=make_daily_captures("a", "a", "b")
    )
    tables = DailyCountTables(spark, f"{tmp_path}/out")
    tables.load(read_dated_archive(spark, data_dir))

    def delete_files_then_fail(_, name):
        for file in (tmp_path / "out/detail" / name).iterdir():
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OwnedFolder, "remove", delete_files_then_fail)
        tables.expire(DAYS[2])
    count_table_expiry(
        spark, data_dir, f"{tmp_path}/out", DAYS[2], False, shutil.rmtree
    )
    assert tables.detail_dates() == DAYS[2:]
    assert collect_sorted_rows(tables.summary()) == [
        ("cam", 2, 3, day) for day in DAYS[:2]
    ]


def test_expiry_on_existing_table_deletes_expired_detail_or_raises(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path / "data", capture_archive=make_daily_captures("a"))
    archive_backfill(spark, data_dir, out)
    with pytest.raises(ExpiredDetailError, match=f"detail/capture_date={DAYS[0]}$"):
        count_table_expiry(spark, data_dir, out, DAYS[1], load=False)

    result_df = count_table_expiry(
        spark, data_dir, out, DAYS[1], load=False, remove=shutil.rmtree
    )
    assert collect_sorted_rows(result_df)[0] == (DAYS[0], "cam", "summary", 1, 1, 0)
    assert DailyCountTables(spark, out).detail_dates() == DAYS[1:]


@pytest.mark.parametrize("load", [True, False])
def test_late_capture_for_expired_date_updates_summary(spark, tmp_path, out, load):
    data_dir = write_tables(tmp_path / "data", capture_archive=make_daily_captures("a"))
    count_table_expiry(spark, data_dir, out, DAYS[1])
    write_tables(
        tmp_path / "data", capture_archive=make_daily_captures("b", "b", "c")[:1]
    )
    archive_backfill(spark, data_dir, out, DAYS[0], DAYS[0])
    result_df = count_table_expiry(spark, data_dir, out, DAYS[1], load, shutil.rmtree)
    assert collect_sorted_rows(result_df)[0] == (DAYS[0], "cam", "summary", 3, 4, 0)


def test_backfill_clears_stale_rows_for_date_without_sightings(spark, tmp_path, out):
    archive_backfill(
        spark,
        write_tables(tmp_path / "a", capture_archive=make_daily_captures("old")),
        out,
    )
    corrected_dir = write_tables(tmp_path / "b", capture_archive=make_daily_captures())
    counts_df = archive_backfill(spark, corrected_dir, out, DAYS[1], DAYS[1])
    assert collect_sorted_rows(counts_df.select("capture_date", "num")) == [
        (DAYS[0], 1),
        (DAYS[2], 1),
    ]


def test_export_clears_stale_lines_for_batch_without_sightings(spark, tmp_path, out):
    for folder, entity_ids in [("a", ["v"]), ("b", [])]:
        payloads = {
            0: make_payload(["v"]),
            500: make_payload(entity_ids),
            500_000: make_payload(["v"]),
        }
        rows = [make_message(offset, payload) for offset, payload in payloads.items()]
        data_dir = write_tables(tmp_path / folder, capture_messages=rows)
        result_lines_export(spark, data_dir, out, keep_rows=False)
    exported_df = spark.read.text(f"{out}/lines").select("batches_from", "batch_no")
    assert collect_sorted_rows(exported_df) == [(0, 0), (1_000, 1_000)]


def test_recount_is_idempotent_and_strict_mode_raises_on_poison_message(
    spark, tmp_path, out
):
    rows = [
        make_message(0, make_payload(["v"])),
        make_message(1, make_payload([], time="unset")),
    ]
    data_dir = write_tables(tmp_path, capture_messages=rows)
    for _ in range(2):
        counts_df = org_day_key_count_job(spark, data_dir, out)
        assert collect_sorted_rows(counts_df) == [("v", "cam", "o", "1223", 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine").select("reason")
    ) == [("bad_time",)]
    with pytest.raises(
        PoisonMessageError, match="bad_time in topic main, partition 0, offset 1"
    ):
        org_day_key_count_job(spark, data_dir, out, strict=True)


def test_unrepairable_messages_stay_in_quarantine(spark, tmp_path):
    # The malformed payloads are synthetic.
    repairable = make_payload(["v"], device=None, time=START * 1000)
    rows = [
        make_message(0, repairable),
        make_message(1, repairable, key=None),
        make_message(2, "{cut"),
        make_message(3, ""),
    ]
    quarantine_repair(
        spark, write_tables(tmp_path, capture_messages=rows), f"{tmp_path}/out"
    )

    repaired_df = spark.read.parquet(f"{tmp_path}/out/repaired")
    assert collect_sorted_rows(repaired_df) == [
        ("main", 0, 0, "cam", START, "millis", 1, repairable)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "msg_offset", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [(1, "null_header"), (2, "malformed")]


def test_counts_round_trip_through_exported_lines(spark, tmp_path, out):
    entity_ids = ["did", "", "a:1", " é ", "--------------didx"]
    rows = [
        make_message(offset, make_payload(entity_ids, time="12:30"))
        for offset in (0, 1, 500)
    ]
    data_dir = write_tables(tmp_path, capture_messages=rows)
    for _ in range(2):
        lines_df = result_lines_export(spark, data_dir, out)

    assert collect_sorted_rows(
        spark.read.text(f"{out}/lines").select("batch_no", "value")
    ) == collect_sorted_rows(lines_df)
    totals_df = total_result_log(spark, f"{out}/lines", key=RAW_KEY)
    assert_same_rows(
        totals_df, [(entity_id, "cam", "o", "12:30", 2, 3) for entity_id in entity_ids]
    )


def test_unmatched_log_lines_are_written_separately(spark, tmp_path):
    # The log lines are synthetic.
    result_lines = [
        "--------------didv\tc\t0101:2",
        "2024-01-01 00:00:00,000 > --------------didv\tc\t0101:3",
    ]
    unmatched_lines = [
        "",
        "started",
        "--------------didv\tc\t0101:",
        "--------------didv\tw\tc\t0101:1",
    ]
    unmatched_lines += [
        "--------------didv\tc\tJan1:1",
        "--------------didv\tc\t0101:" + "9" * 30,
    ]
    (tmp_path / "log").mkdir()
    (tmp_path / "log/job.log").write_text(
        "\n".join(unmatched_lines + result_lines), encoding="utf-8"
    )

    totals_df = total_result_log(spark, f"{tmp_path}/log", f"{tmp_path}/out", DAY_KEY)
    assert collect_sorted_rows(totals_df) == [("v", "c", "0101", 2, 5)]
    unmatched_df = spark.read.parquet(f"{tmp_path}/out/other_lines")
    assert_same_rows(unmatched_df, [(line,) for line in unmatched_lines])
