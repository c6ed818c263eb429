"""Data skew tests: a duplicated message, a faulty producer and a hot partition dominate the input."""

from __future__ import annotations

import pytest

from sightcount.catalog import JOBS
from sightcount.operators import ordered
from tests.support import (
    START,
    to_datetime,
    make_message,
    make_payload,
    collect_sorted_rows,
    write_tables,
)

FLOOD_SIZE = 20_000


@pytest.fixture(scope="module")
def flood_dir(tmp_path_factory):
    hot_payload = make_payload(["hot", "hot"])
    rows = [make_message(7, hot_payload)] * FLOOD_SIZE
    rows += [
        make_message(offset * 5, hot_payload, partition=1)
        for offset in range(FLOOD_SIZE)
    ]
    # The truncated payload is synthetic test data.
    rows += [
        make_message(offset, "{cut", partition=2, key="broken")
        for offset in range(FLOOD_SIZE)
    ]
    rows += [
        make_message(9, make_payload(["other"], time=START + 900), arrived=START + 901)
    ]
    return write_tables(tmp_path_factory.mktemp("flood"), capture_messages=rows)


def test_high_volume_commits_are_not_replicated_to_every_block(
    spark, tmp_path, monkeypatch
):
    """Replicating the hour's commits to all 1,563 blocks would shuffle 156 million rows."""
    monkeypatch.setattr(ordered, "BLOCK_BITS", 6)
    offsets = range(100_000)
    data_dir = write_tables(
        tmp_path,
        capture_messages=[
            make_message(offset, None, arrived=START + offset / 32)
            for offset in offsets
        ],
        offset_commits=[
            (
                offset,
                "group",
                "main",
                0,
                str(offset + 1),
                to_datetime(START + offset / 32 + 2),
            )
            for offset in offsets
        ],
    )
    delays_df = JOBS["stream_commit_delay"](spark, data_dir)
    assert collect_sorted_rows(
        delays_df.select("confirmed", "mean_delay", "max_delay")
    ) == [(100_000, 2.0, 2.0)]
