"""WARC read/write round-trip tests. All pages and the records embedded in them are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import tracemalloc
from base64 import b32encode
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from sightcount.llm.kernels.warc_records import encode_record, read_record
from sightcount.llm.queries import archived_pages
from sightcount.llm.warc import read_warc, write_warc
from tests.llm.corpus import assert_matches_sql, prose, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.concurrent

PAGES_SCHEMA = "page_id long, url string, html string"


def record(page_id, block=b"decoy", compressed=False):
    return encode_record(
        {"WARC-Type": "resource", "Page-ID": page_id}, block, compressed
    )


def test_archived_pages_match_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir, archived_pages)


@pytest.mark.parametrize(
    ("compressed", "split_bytes"), [(False, 701), (True, 307), (False, 2**20)]
)
def test_ignores_records_embedded_in_payloads(spark, out, compressed, split_bytes):
    rng = random.Random(1)
    embedded_records = record(-1).decode() * 40
    # The first payload's last embedded record shares its terminator with the enclosing record,
    # so its successor offset points to the next real record.
    texts = [
        embedded_records[:-4],
        prose(rng, 500),
        f"x{embedded_records}y",
        "WARC/1.1\r\n" * 300,
        "é",
        "WARC/1.0",
    ]
    texts += ["WARC/1.0\r\nContent-Length: 99999999999999999999999\r\n\r\n", "\r\n\r\n"]
    pages_df = table(
        spark,
        [(page_id, "u", text) for page_id, text in enumerate(texts)],
        PAGES_SCHEMA,
    ).coalesce(1)
    assert write_warc(pages_df, out, compressed) == len(texts)
    records_df = read_warc(spark, out, split_bytes).select("page_id", "payload")
    assert collect_sorted_rows(records_df) == [
        (page_id, text.encode()) for page_id, text in enumerate(texts)
    ]


def test_nested_compressed_archive_is_read_as_one_record(spark, tmp_path):
    inner = record(-1, compressed=True) * 20
    outer = gzip.compress(record(1, inner), compresslevel=0) + record(
        2, compressed=True
    )
    (tmp_path / "with space.warc.gz").write_bytes(outer)
    records_df = read_warc(spark, str(tmp_path), split_bytes=256)
    assert collect_sorted_rows(records_df.select("page_id", "payload")) == [
        (1, inner),
        (2, b"decoy"),
    ]


@pytest.mark.parametrize("records", [1, 2])
def test_validates_candidate_record_without_buffering_block(records):
    member = gzip.compress(record(1, bytes(2**26)) * records, compresslevel=1)
    tracemalloc.start()
    try:
        parsed = read_record(
            io.BytesIO(member), 0, len(member), compressed=True, with_block=False
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2**23
    assert (parsed and parsed.successor) == (len(member) if records == 1 else None)


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("length", [0, 5, 8_100, 2**13, 2**20 + 1])
def test_read_record_finds_end_offset_and_rejects_truncated_input(compressed, length):
    block = random.Random(length).randbytes(length)
    data = record(1, block, compressed)
    parsed = read_record(io.BytesIO(data * 2), 0, 2 * len(data), compressed)
    assert (parsed.block, parsed.successor) == (block, len(data))
    for size in (*range(60), *range(len(data) - 60, len(data))):
        assert read_record(io.BytesIO(data[:size]), 0, size, compressed) is None


def test_reads_split_that_decompresses_to_multiple_batches(spark, tmp_path):
    records = (
        record(page_id, bytes(2**20 + page_id), compressed=True)
        for page_id in range(30)
    )
    (tmp_path / "zeros.warc.gz").write_bytes(b"".join(records))
    lengths_df = read_warc(spark, str(tmp_path)).selectExpr(
        "page_id", "length(payload)"
    )
    assert collect_sorted_rows(lengths_df) == [
        (page_id, 2**20 + page_id) for page_id in range(30)
    ]


def test_reports_corrupt_records_as_damaged(spark, tmp_path):
    size = len(record(1))
    (tmp_path / "cut.warc").write_bytes(record(1) + record(2)[:-1])
    (tmp_path / "gap.warc").write_bytes(record(3) * 2 + b"?" + record(4) * 3)
    (tmp_path / "other.warc.gz").write_bytes(b"no archive")
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path), split_bytes=2 * size)
    assert collect_sorted_rows(
        records_df.select("record_type", "page_id", "offset")
    ) == [
        *(("damaged", None, offset) for offset in (0, size, 2 * size)),
        *(("resource", 1, 0), ("resource", 3, 0), ("resource", 3, size)),
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trips_revisits_and_edge_case_rows(at_scale, out, min_revisit_bytes):
    long_text = prose(random.Random(2), 300_000)
    rows = [
        (5, "a\r\nb: c", "é"),
        (5, "a\r\nb: c", "é"),
        (7, None, "é"),
        (None, "u", "é"),
    ]
    rows += [
        (1, "u", None),
        (2, "u", ""),
        (None, "u", "alone"),
        (-(2**63), "u" * 10**6, long_text),
    ]
    original_ids = [
        None,
        None,
        5,
        5,
        None,
        None if min_revisit_bytes else 1,
        None,
        None,
    ]
    pages_df = with_conflicting_columns(
        table(at_scale, rows, PAGES_SCHEMA), "payload", "original"
    )
    write_warc(pages_df, out, min_revisit_bytes=min_revisit_bytes)

    expected = []
    for (page_id, url, html), original_id in zip(rows, original_ids, strict=True):
        payload = (html or "").encode()
        url = (url or "about:blank").replace("\r\nb: ", "%0D%0Ab:%20")
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((record_type, url, page_id, original_id, len(payload), digest))
    records_df = read_warc(at_scale, out)
    assert_same_rows(
        records_df.drop("path", "offset", "record_id", "payload"), expected
    )


def test_response_and_revisit_serialization(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "http://a.invalid/", "hi"), (2, "http://b.invalid/", "hi")],
        PAGES_SCHEMA,
    )
    write_warc(
        pages_df.coalesce(1),
        str(tmp_path),
        captured_at=datetime(2024, 1, 2, tzinfo=UTC),
    )
    [file] = tmp_path.iterdir()
    _, response, revisit = (
        gzip.decompress(file.read_bytes()).decode().split("WARC/1.1\r\n")
    )
    assert (
        "WARC-Date: 2024-01-02T00:00:00Z\r\nWARC-Target-URI: http://a.invalid/\r\n"
        in response
    )
    assert response.endswith("Content-Length: 2\r\n\r\nhi\r\n\r\n")
    assert response.splitlines()[1].replace("Record-ID", "Refers-To") in revisit
    assert revisit.endswith("Content-Length: 2\r\n\r\n\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_task_retry_writes_each_record_exactly_once(spark, out):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a loss made up for the test")

    pages_df = spark.range(0, 25_000, 1, 2).selectExpr(
        "id AS page_id", "'u' url", "string(id) html"
    )
    write_warc(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), out, compressed=False
    )
    assert collect_sorted_rows(read_warc(spark, out).select("page_id")) == [
        (page_id,) for page_id in range(25_000)
    ]


def test_round_trips_empty_table(spark, out):
    assert write_warc(table(spark, [], PAGES_SCHEMA), out) == 0
    assert read_warc(spark, out).collect() == []
