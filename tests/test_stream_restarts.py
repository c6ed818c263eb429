"""Streaming results are unaffected by micro-batch boundaries, post-write crashes and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from sightcount.catalog import STREAMS, Job
from sightcount.sources.feed import Feed
from sightcount.sql_specs import has_sql
from sightcount.streaming.monitors.sketches import (
    approx_daily_reach,
    approx_heavy_pairs,
)
from tests.odd_tables import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    delete_last_commit,
    make_message,
    make_payload,
    query,
    write_tables,
)

ONE_FILE_PER_TRIGGER = Feed(max_files=1)


def run_with_crash(
    spark: SparkSession, job: Job, folder: Path
) -> tuple[DataFrame, str]:
    """Run the job on three files of shuffled messages, replaying the second after a restart."""
    data_dir = folder / "data"
    output_dir = folder / "out"
    tables = dict(odd_tables())
    messages = tables.pop("capture_messages")
    write_tables(data_dir, **tables)
    write_tables(data_dir, capture_messages=messages[0::3])
    write_tables(data_dir, capture_messages=messages[1::3])
    job(spark, str(data_dir), str(output_dir), ONE_FILE_PER_TRIGGER)
    delete_last_commit(output_dir)
    write_tables(data_dir, capture_messages=messages[2::3])
    return job(spark, str(data_dir), str(output_dir), ONE_FILE_PER_TRIGGER), str(
        data_dir
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("job", [job for job in STREAMS if has_sql(job.__name__)])
def test_results_match_sql_after_crash_recovery(spark, tmp_path, job):
    result, data_dir = run_with_crash(spark, job, tmp_path / job.__name__)
    assert_matches_sql(result, data_dir, job.__name__)


def test_restart_without_checkpoint_raises(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, capture_messages=[make_message(0, make_payload(["v"]))]
    )
    approx_daily_reach(spark, data_dir, out)
    output_copy = shutil.copytree(
        out, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="another folder"):
        approx_daily_reach(spark, data_dir, str(output_copy))


def test_reach_estimates_are_exact_at_low_cardinality(spark, tmp_path):
    result, data_dir = run_with_crash(spark, approx_daily_reach, tmp_path)
    expected_sql = """
        SELECT topic, capture_date, count(*), count(DISTINCT entity_id) FROM message_sightings
        WHERE capture_date IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(result, query(data_dir, expected_sql))


def test_heavy_pairs_are_exact_for_small_input(spark, tmp_path):
    result, data_dir = run_with_crash(spark, approx_heavy_pairs, tmp_path)
    expected_sql = """
        SELECT entity_id, device_id, count(*), sum(count(*)) OVER () FROM message_sightings
        GROUP BY entity_id, device_id
    """
    assert_same_rows(result, query(data_dir, expected_sql))
