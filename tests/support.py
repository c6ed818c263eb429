"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from sightcount.sql_specs import load_sql, with_shared_views

# 2024-12-23 00:00:00 UTC, a Monday.
START = 1_734_912_000

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_POSITION_FIELDS = {"topic": _TEXT, "partition_id": _LONG, "msg_offset": _LONG}
SCHEMAS = {
    "capture_messages": {
        **_POSITION_FIELDS,
        "msg_key": _TEXT,
        "payload": _TEXT,
        "arrived_at": _TIME,
    },
    "wire_messages": {
        **_POSITION_FIELDS,
        "key_bytes": pa.binary(),
        "payload_bytes": pa.binary(),
        "arrived_at": _TIME,
    },
    "offset_commits": {
        "commit_id": _LONG,
        "group_id": _TEXT,
        "topic": _TEXT,
        "partition_id": _LONG,
        "offset_text": _TEXT,
        "committed_at": _TIME,
    },
    "capture_archive": {
        "capture_id": _LONG,
        "camera_id": _TEXT,
        "capture_time": _LONG,
        "org_ids": pa.list_(_TEXT),
        "capture_faces": pa.list_(pa.struct({"vids": pa.list_(_TEXT)})),
    },
    "device_registry": {
        "device_id": _TEXT,
        "org_id": _TEXT,
        "model": _TEXT,
        "time_zone": _TEXT,
    },
    "org_units": {"org_id": _TEXT, "parent_org_id": _TEXT, "org_name": _TEXT},
    "device_inspections": {
        "inspection_id": _LONG,
        "device_id": _TEXT,
        "inspected_on": pa.date32(),
        "faulty": pa.bool_(),
    },
    "erasure_requests": {
        "request_id": _LONG,
        "entity_id": _TEXT,
        "requested_at": _TIME,
    },
}


def to_datetime(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def make_payload(
    *faces: list, device: object = "cam", time: object = START, **fields: object
) -> str:
    """Build a JSON payload with one face per list of IDs."""
    capture_faces = [{"vids": ids} for ids in faces]
    body = {
        "cameraId": device,
        "captureTime": time,
        "orgIds": "o",
        "captureFaces": capture_faces,
    }
    return json.dumps({**body, **fields})


def make_message(
    offset: int,
    payload: str | None,
    partition: int = 0,
    key: str | None = "cam",
    arrived: float = START,
) -> tuple:
    return ("main", partition, offset, key, payload, to_datetime(arrived))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Append the given rows as one Parquet file to each named table in ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        file_index = len(list(table_dir.iterdir()))
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, table_dir / f"part-{file_index}.parquet")
    return str(folder)


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        table = (
            pq.read_table(path)
            if path.exists()
            else pa.schema(SCHEMAS[name]).empty_table()
        )
        connection.from_arrow(table).create(name)
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and their decoded views."""
    return _connect_duckdb(data_dir).sql(with_shared_views(statement)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def get_sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(rows, key=get_sort_key)


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    def approx_if_float(value: object) -> object:
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert collect_sorted_rows(df) == [
        tuple(map(approx_if_float, row)) for row in sort_rows(expected)
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, job_name: str) -> None:
    assert_matches_statement(df, data_dir, load_sql(job_name))


def assert_matches_statement(df: DataFrame, data_dir: str, statement: str) -> None:
    expected = _connect_duckdb(data_dir).sql(statement)
    expected_rows = expected.fetchall()
    assert expected_rows, "the input gives the statement nothing to find"
    assert df.columns == expected.columns
    assert_same_rows(df, expected_rows)


def delete_last_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit of each stream in ``out_dir``.

    Simulates a crash after the last batch was written but before it was committed.
    """
    for commits_dir in out_dir.rglob("commits"):
        if "checkpoint" in commits_dir.relative_to(out_dir).parts:
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def session_conf(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
