"""Tests for keyed tables, the offset store and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from sightcount import workspace
from sightcount.sinks import keyed_table
from sightcount.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from sightcount.sinks.offset_store import OffsetStore
from sightcount.sources.tables import COMMITS
from tests.support import START, to_datetime, collect_sorted_rows, write_tables

SCHEMA = "key string, num bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    def make_df(**counts):
        structs = [struct(lit(key), lit(count)) for key, count in counts.items()]
        return spark.range(1).select(inline(array(*structs))).toDF("key", "num")

    return make_df


def test_upsert_inserts_updates_and_deletes(table, rows):
    assert collect_sorted_rows(table.read()) == []
    table.upsert(rows(a=1, b=2, c=3), 0)
    table.upsert(rows(b=20, c=0, d=4).withColumn(DELETED_COLUMN, col("num") == 0), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 20), ("d", 4)]
    assert collect_sorted_rows(table.matching(rows(b=0, c=0, x=0).select("key"))) == [
        ("b", 20)
    ]


def test_add_is_idempotent_on_replay(table, rows):
    for version in (0, 0, 1, 1):
        table.add(rows(a=1, **{f"new{version}": 5}), version)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("new0", 5), ("new1", 5)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.upsert(rows(a=1), 0)
    failing_expr = when(col("num") == 2, col("num")).otherwise(raise_error(lit("lost")))
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.upsert(rows(a=2, b=3).withColumn("num", failing_expr), 1)
    assert (table.version, collect_sorted_rows(table.read())) == (0, [("a", 1)])
    table.upsert(rows(b=3), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]


def list_versions(path):
    return sorted(
        tuple(map(int, version_dir.name.split("-"))) for version_dir in path.iterdir()
    )


def test_compaction_limits_directory_count_and_preserves_other_runs(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_FOLDERS", 2)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(rows(first=0), 0)
    for version in range(1, 7):
        table.upsert(rows(last=version), version)
    assert collect_sorted_rows(table.read()) == [("first", 0), ("last", 6)]
    assert list_versions(tmp_path) == [(0, 0), (0, 4), (0, 6), (5, 5)]


def test_small_upserts_do_not_rewrite_large_table(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_FOLDERS", 3)
    table.upsert(
        spark.range(20_000).select(expr("'k' || id AS key"), lit(1).alias("num")), 0
    )
    table.upsert(rows(k0=0).withColumn(DELETED_COLUMN, lit(True)), 1)
    for version in range(2, 5):
        table.upsert(rows(k1=version), version)
    assert list_versions(tmp_path) == [(0, 0), (1, 3), (4, 4)]
    assert collect_sorted_rows(
        table.matching(rows(k0=0, k1=0, k2=0).select("key"))
    ) == [("k1", 4), ("k2", 1)]


def test_offset_store_isolates_consumer_groups(spark, tmp_path):
    commits = [
        (1, "a/b", "t", 0, "7", to_datetime(START)),
        (2, "other", "t", 0, "bad", to_datetime(START)),
    ]
    store = OffsetStore(spark, f"{tmp_path}/store")
    store.import_commits(
        COMMITS.read(spark, write_tables(tmp_path, offset_commits=commits))
    )

    def make_offsets_df(*offsets):
        rows = [("t", partition, offset) for partition, offset in enumerate(offsets)]
        return spark.createDataFrame(
            rows, "topic string, partition_id long, saved_offset long"
        )

    store.save("a/b", make_offsets_df(3, 9))
    store.save("a/b", make_offsets_df(3, 9))
    store.advance(
        "a/b", make_offsets_df(5, 8).selectExpr("*", "0L log_start", "9L log_end")
    )
    OffsetStore(spark, store.path).save("third", make_offsets_df(1))
    expected = {"a/b": [(0, 5), (1, 9)], "other": [(0, None)], "third": [(0, 1)]}
    for group_id, expected_offsets in expected.items():
        assert (
            collect_sorted_rows(
                store.entries(group_id).select("partition_id", "saved_offset")
            )
            == expected_offsets
        )


def test_scratch_space_is_under_shared_root(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        workspace.get_shared_root(spark).removeprefix("file:") in f
        for f in materialized_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch_tables(spark, "steps") as write_scratch:
        scratch_df = write_scratch(spark.range(3).repartition(1))
        result, [scratch_file] = (
            workspace.materialize(scratch_df, "result"),
            scratch_df.inputFiles(),
        )
    assert collect_sorted_rows(result) == [(0,), (1,), (2,)]
    assert not workspace.Folder(spark, scratch_file).exists()


def make_session_without_shared_root(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_only_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(
            workspace.get_shared_root(make_session_without_shared_root("local[2]"))
        ).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_session_without_shared_root("yarn"))


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        workspace.OwnedFolder(spark, str(tmp_path))
