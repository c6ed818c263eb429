"""Kafka source options and record handling, tested without the real connector."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial

import pytest

from sightcount.settings import (
    RATE_LIMITED_COUNTERS,
    RATE_LIMITED_DAY_COUNTER,
    RATE_LIMITED_RAW_COUNTER,
)
from sightcount.sources.feed import Feed
from sightcount.sources.kafka import Broker
from sightcount.sources.tables import WIRE_MESSAGES
from sightcount.streaming.counters.jobs import live_count_job
from tests.support import (
    START,
    to_datetime,
    make_payload,
    collect_sorted_rows,
    write_tables,
)

# Dummy broker address used only in tests.
BROKER = Broker("kafka.invalid:9092", {"main": 3, "annex": 1})
SAVED_OFFSETS = {("main", 0): 17, ("main", 1): None}


def test_first_run_reads_all_topics_from_earliest():
    assert BROKER.source_options(intake_cap=500) == {
        "kafka.bootstrap.servers": "kafka.invalid:9092",
        "subscribe": "main,annex",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "2000",
    }


def test_checked_start_defaults_missing_offsets_to_earliest():
    starting_offsets = json.loads(
        BROKER.source_options(SAVED_OFFSETS)["startingOffsets"]
    )
    assert starting_offsets == {"main": {"0": 17, "1": -2, "2": -2}, "annex": {"0": -2}}


def test_unchecked_start_skips_partitions_without_offsets_in_resumed_topics():
    options = BROKER.source_options(SAVED_OFFSETS, intake_cap=5, checked=False)
    assert json.loads(options["assign"]) == {"main": [0], "annex": [0]}
    assert json.loads(options["startingOffsets"]) == {
        "main": {"0": 17},
        "annex": {"0": -2},
    }
    assert (options["failOnDataLoss"], options["maxOffsetsPerTrigger"]) == (
        "true",
        "10",
    )


@pytest.mark.parametrize("partitions", [None, 1])
def test_saved_partitions_are_read_regardless_of_partition_count(partitions):
    broker = Broker(BROKER.servers, {"main": partitions})
    offsets = {("main", 0): 4, ("main", 2): 9}
    assert json.loads(broker.source_options(offsets, checked=False)["assign"]) == {
        "main": [0, 2]
    }
    starting_offsets = json.loads(broker.source_options(offsets)["startingOffsets"])
    assert starting_offsets == {"main": {"0": 4, "1": -2, "2": 9}}


def test_newly_added_topic_requires_partition_count():
    with pytest.raises(ValueError, match="annex"):
        Broker(BROKER.servers, {"main": None, "annex": None}).source_options(
            SAVED_OFFSETS
        )


def test_live_job_counts_records_and_resumes_from_saved_offsets(spark, tmp_path):
    payload = make_payload(["é"]).encode()
    messages = [
        ("main", i, offset, b"\xff", payload, to_datetime(START))
        for i in range(4)
        for offset in (4, 5)
    ]
    commits = [
        (i, "raw_counter", "main", i, offset, to_datetime(START))
        for i, offset in enumerate("194")
    ]
    data_dir = write_tables(tmp_path, wire_messages=messages, offset_commits=commits)
    recorded_options = []

    class RecordingBroker(Broker):
        def records(self, spark, options):
            recorded_options.append(
                (options["startingOffsets"], options["maxOffsetsPerTrigger"])
            )
            return WIRE_MESSAGES.stream(spark, data_dir).toDF(
                "topic", "partition", "offset", "key", "value", "timestamp"
            )

    feed = Feed(broker=RecordingBroker(BROKER.servers, {"main": None}))
    run_job = partial(live_count_job, spark, data_dir)
    day_settings = replace(
        RATE_LIMITED_DAY_COUNTER,
        offset_store=f"{tmp_path}/store",
        time_zone="America/Lima",
    )
    follow_feed = replace(feed, follow=True, until_idle=True)
    run_job(None, follow_feed, replace(day_settings, lines_dir=f"{tmp_path}/lines"))
    run_job(None, feed, day_settings)
    run_job(f"{tmp_path}/raw", feed, RATE_LIMITED_RAW_COUNTER)

    lines_df = spark.read.text(f"{tmp_path}/lines").select("value")
    assert collect_sorted_rows(lines_df) == [("--------------didé\tcam\t1222:8",)]
    assert recorded_options == [
        ("earliest", "5"),
        ('{"main": {"0": 6, "1": 6, "2": 6, "3": 6}}', "20"),
        ('{"main": {"0": 1, "1": 9, "2": 4}}', "1500"),
    ]
    start_positions_df = spark.read.parquet(f"{tmp_path}/raw/start_positions").filter(
        "start_offset = 4"
    )
    statuses = ["expired", "ahead", "resume", "new_partition"]
    assert collect_sorted_rows(
        start_positions_df.select("partition_id", "status")
    ) == list(enumerate(statuses))


@pytest.mark.parametrize(
    ("counter", "per_second"), [("raw_counter", 50), ("day_counter", 500)]
)
def test_counter_rate_limit_per_partition(counter, per_second):
    settings = RATE_LIMITED_COUNTERS[counter]
    assert settings.intake_cap / settings.batch_interval.total_seconds() == per_second


def test_live_job_requires_broker(spark, tmp_path):
    with pytest.raises(ValueError, match="broker"):
        live_count_job(spark, str(tmp_path))
