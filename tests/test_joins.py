"""Lookup joins broadcast small lookup tables and otherwise salt skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from sightcount.operators import joins
from sightcount.streaming.counters.jobs import raw_key_job_resume
from sightcount.streaming.tables.windows import stream_sliding_org_load
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    session_conf,
)


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def rows(spark):
    skewed_key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 500)
    return spark.range(20_000).withColumn("key", skewed_key)


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(
        (col("id") % 300).alias("key"), col("id").alias("value")
    )


def test_small_lookup_is_broadcast(rows, lookup):
    assert "BroadcastHashJoin [key" in get_physical_plan(
        joins.join_lookup(rows, lookup, ["key"])
    )


def test_size_estimate_includes_string_lengths(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(spark.range(5))
    assert not joins.fits_broadcast(spark.range(5).select(lit("x" * 200).alias("text")))


def test_broadcast_check_skips_scan_when_files_exceed_limit(spark, tmp_path):
    spark.range(100_000).write.parquet(f"{tmp_path}/with space")
    lookup_df = spark.read.parquet(f"{tmp_path}/with space")
    assert not joins.fits_broadcast(
        lookup_df.select(raise_error(lit("read"))), limit=100
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, how):
    assert collect_sorted_rows(
        joins.join_lookup(rows, lookup, ["key"], how)
    ) == collect_sorted_rows(rows.join(lookup, "key", how))


@pytest.mark.usefixtures("nothing_is_small")
def test_salting_spreads_skewed_key_across_partitions(spark, rows, lookup):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = joins.join_lookup(rows, lookup, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert joined_df.filter("key = 0").select("task").distinct().count() > 3


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_handles_empty_input(rows, lookup):
    assert joins.join_lookup(rows.filter("id < 0"), lookup, ["key"]).count() == 0


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("job", [stream_sliding_org_load, raw_key_job_resume])
def test_streams_handle_large_lookup(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, job.__name__)
