"""Decoding and repair of raw message bytes. The invalid byte sequences are synthetic test data."""

from __future__ import annotations

import pyarrow.parquet as pq

import pytest

from sightcount.plans.payloads.decoding import decode_message_bytes
from sightcount.plans.payloads.quarantine import encoding_repair
from sightcount.streaming.counters.jobs import wire_topic_count_job
from tests.support import (
    START,
    assert_same_rows,
    to_datetime,
    collect_sorted_rows,
    write_tables,
)

pytestmark = pytest.mark.concurrent


def read_wire_rows(data_dir):
    table = pq.read_table(f"{data_dir}/wire_messages.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def bytes_in_python(row):
    decoded = [
        None if raw is None else raw.decode("utf-8", "replace") for raw in row[3:5]
    ]
    has_invalid_utf8 = any(
        raw is not None and text.encode() != raw for raw, text in zip(row[3:5], decoded)
    )
    return (*row[:3], *decoded, has_invalid_utf8)


def test_invalid_utf8_decodes_to_replacement_characters(spark, tmp_path):
    values = [
        None,
        b"",
        b"ok",
        "\ufeff東\ufffd".encode(),
        b"caf\xe9",
        b"\xe6\x9d",
        b"\xe6\x9dx",
    ]
    values += [b"\x80\xbf", b"\xc0\xaf", b"\xf0\x9f\x98", b"\xf4\x90\x80\x80"]
    values += [b"\xe0\x80a", b"\xff"]
    rows = [
        ("edge", 0, 0, key, value, to_datetime(START))
        for key in values
        for value in values
    ]
    result = decode_message_bytes(spark, write_tables(tmp_path, wire_messages=rows))
    assert_same_rows(result, map(bytes_in_python, rows))


def test_sample_decoding_matches_python(spark, sample_dir):
    expected = map(bytes_in_python, read_wire_rows(sample_dir))
    assert_same_rows(decode_message_bytes(spark, sample_dir), expected)


def test_latin_1_and_byte_order_marks_are_repaired(spark, tmp_path):
    payload = '{"cameraId":"entrée","captureFaces":[{"vids":["a","b"]}]}'
    repairable = [payload.encode("latin-1"), payload.encode("utf-8-sig")]
    invalid_utf8 = payload.encode().replace(b'"a"', b'"\xff"')
    skipped = [
        None,
        b"",
        payload.encode(),
        invalid_utf8,
        repairable[0][:-1],
        b"\xef\xbb\xbf",
    ]
    rows = [
        ("edge", 0, offset, None, raw, to_datetime(START))
        for offset, raw in enumerate(repairable + skipped)
    ]
    assert collect_sorted_rows(
        encoding_repair(spark, write_tables(tmp_path, wire_messages=rows * 2))
    ) == [
        ("edge", 0, 0, "latin_1", "entrée", 2, payload),
        ("edge", 0, 1, "byte_order_mark", "entrée", 2, payload),
    ]
