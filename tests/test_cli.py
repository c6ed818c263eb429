"""Tests for the command-line interface."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from sightcount import cli
from sightcount.catalog import JOBS
from sightcount.functions.keys import ORG_DAY_KEY
from sightcount.settings import RAW_COUNTER
from sightcount.sources.feed import Feed
from sightcount.sources.kafka import Broker
from tests.support import assert_matches_sql


def options(line):
    args = cli.build_parser().parse_args(line.split())
    return cli.get_job_kwargs(JOBS[args.job], args)


def test_parses_live_count_options():
    # The broker address is a placeholder.
    line = (
        "raw_key_count_job --out o --follow --brokers kafka.invalid:9092 --topic main=8"
        " --kafka-option minPartitions=16 --intake-cap 9 --batch-interval 0.5 --key org_day"
        " --no-report-faces"
    )
    broker = Broker("kafka.invalid:9092", {"main": 8}, {"minPartitions": "16"})
    assert options(line) == {
        "out_dir": "o",
        "feed": Feed(follow=True, broker=broker),
        "settings": replace(
            RAW_COUNTER,
            intake_cap=9,
            batch_interval=timedelta(seconds=0.5),
            key=ORG_DAY_KEY,
            report_faces=False,
        ),
    }


def test_live_count_accepts_preset_and_topic_without_partition_count():
    line = "live_count_job --preset paced_raw_counter --time-zone Asia/Tokyo --lines-dir lines"
    job_kwargs = options(f"{line} --brokers kafka.invalid:9092 --topic main")
    assert job_kwargs["feed"].broker.topics == {"main": None}
    assert job_kwargs["settings"] == replace(
        RAW_COUNTER, intake_cap=500, time_zone="Asia/Tokyo", lines_dir="lines"
    )


def test_omitted_options_keep_job_defaults():
    line = "archive_backfill --first-date 2024-10-01"
    assert options(line) == {"first_date": date(2024, 10, 1)}


@pytest.mark.parametrize(
    "line",
    [
        "",
        "no_such_job",
        "stream_visits --follow",
        "stream_visits --brokers b",
        "offset_gaps --follow",
        "offset_gaps --out o",
        "live_count_job --brokers b --topic main=1",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())


def test_writes_result_to_parquet_or_stdout(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(["saved_offsets", "--data", small_dir, "--result", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), small_dir, "saved_offsets"
    )
    cli.main(["saved_offsets", "--data", small_dir])
    assert "invalid_commits" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
