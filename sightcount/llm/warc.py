"""Write web pages as WARC archives, and read archives in parallel splits.

A task that starts in the middle of a file can't tell a record from a payload that looks like one.
So each task only lists the *candidate* records in its split, each with the offset at which the next
record would start. Pointer jumping, first within splits and then across them, finds the candidates
reachable from the start of the file, and only those are read.

Tasks open files through Arrow, which supports shared local folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sightcount.llm.frames import (
    digest,
    join_lookup,
    get_shuffle_partitions,
    sanitize_utf8,
    text_or_empty,
)
from sightcount.llm.kernels.arrays import split_batches
from sightcount.llm.kernels.warc_records import (
    GZIP_MAGIC,
    MAGIC_BYTES,
    PLAIN_MAGIC,
    Record,
    find_chain_ends,
    encode_record,
    mark_reachable,
    read_record,
    sha1_base32,
    split_http,
    parse_int64,
)
from sightcount.workspace import Folder, materialize, scratch_tables

DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F]")
_READ_AHEAD_BYTES = 2**18
# A split may decompress to 1000x its size, so records are emitted in batches of about this size.
_BATCH_BYTES = 2**22
# Target input size per task for large archives, about the same as in Spark's own file scans.
_TASK_BYTES = 2**27

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    compressed: bool = True,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisit records that refer to it and omit the payload.
    Rows that share that id are all responses, and null ids sort last. A null html is treated as
    empty, a null url becomes ``about:blank``, and whitespace and control characters in a url are
    percent-encoded.

    Each task writes one hidden temporary file and then renames it, so a retry overwrites it.
    Returns the number of records written; an empty input leaves an empty folder.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} isn't empty")
    target.create()

    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        digest(payload).alias("key"),
        col("page_id").cast("bigint"),
        sanitize_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    original = F.min(struct(isnull("page_id").alias("no_id"), "page_id", "url")).alias(
        "original"
    )
    duplicates = df.where(octet_length("payload") >= min_revisit_bytes).groupBy("key")
    duplicates = (
        duplicates.agg(original, count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    df = join_lookup(
        df, materialize(duplicates, "originals"), "key", "left", spread_by=["page_id"]
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_file, folder=target.qualified(), compressed=compressed, date=date
    )
    return (
        df.mapInArrow(write, "records long")
        .agg(zeroifnull(F.sum("records")))
        .first()[0]
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 2**23) -> DataFrame:
    """Read the WARC files at ``path``. In ``.gz`` files, each record is a separate gzip member.

    Returns each record's ``path``, ``offset``, ``record_type``, ``record_id``, ``url`` and
    ``payload``, the ``page_id`` and ``refers_to`` set by ``write_warc``, and the full payload's
    ``payload_bytes`` and base32 SHA-1 ``payload_digest``. The last two are computed from the
    payload, or taken from the headers for revisit records. If a file's record chain is broken, a
    row of type ``damaged`` reports the offset and the rest of the file is skipped.
    """
    files = (
        spark.read.format("binaryFile").load(path).selectExpr("path", "length AS size")
    )
    files = files.where("size > 0")
    num_splits = ceil(col("size") / split_bytes)
    stats = files.agg(F.sum("size"), F.sum(num_splits), F.max(num_splits)).first()
    total_bytes, total_splits, max_splits = (stat or 1 for stat in stats)
    num_tasks = min(
        total_splits, max(get_shuffle_partitions(files), total_bytes // _TASK_BYTES)
    )

    split_starts = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    candidates = (
        files.withColumn("start", split_starts)
        .repartition(num_tasks)
        .mapInArrow(
            partial(_list_candidates, split_bytes=split_bytes),
            "path string, size long, offset long, successor long, exit long",
        )
    )
    candidates = materialize(candidates, "candidates")
    entries = _find_split_entry_offsets(
        files, candidates, (max_splits - 1).bit_length()
    )

    def read(split: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_records(_read_split(pa.Table.from_batches(split), split_bytes))

    return (
        candidates.drop("exit")
        .unionByName(entries, allowMissingColumns=True)
        .withColumn("split", floor(col("offset") / split_bytes))
        .repartition(num_tasks, "path", "split")
        .groupBy("path", "split")
        .applyInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
    )


def _find_split_entry_offsets(
    files: DataFrame, candidates: DataFrame, num_jumps: int
) -> DataFrame:
    """Find the offsets at which the record chain from the start of each file enters a split.

    Uses pointer jumping: every offset at which a candidate chain enters a split points to where
    that chain exits it. Each iteration doubles the number of splits a pointer spans, and marks the
    targets of reachable offsets as reachable.
    """
    keys = ["path", "size", "offset"]

    def get_exit_offsets(df: DataFrame) -> DataFrame:
        return (
            df.where("exit < size")
            .select("path", "size", "exit")
            .toDF(*keys)
            .distinct()
        )

    with scratch_tables(files.sparkSession, "chains") as store:
        entries = files.withColumn("offset", lit(0)).union(get_exit_offsets(candidates))
        entries = entries.join(candidates, keys, "left")
        entries = store(entries.selectExpr(*keys, "exit", "offset = 0 AS reached"))
        for _ in range(num_jumps):
            marked = get_exit_offsets(entries.where("reached")).withColumn(
                "marked", lit(True)
            )
            next_hops = entries.selectExpr("path", "offset AS exit", "exit AS further")
            joined = entries.join(marked, keys, "left").join(
                next_hops, ["path", "exit"], "left"
            )
            reached_expr = "reached OR marked IS NOT NULL AS reached"
            entries = store(joined.selectExpr(*keys, "further AS exit", reached_expr))
        return materialize(entries.where("reached").select(*keys), "entries")


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _open(path: str, buffer_bytes: int) -> io.BufferedReader:
    filesystem, fs_path = _resolve_path(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), buffer_bytes)


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, compressed: bool, date: str
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    filesystem, folder = _resolve_path(folder)
    task_context, num_records = TaskContext.get(), 0
    filename = f"part-{task_context.partitionId():06}.warc{'.gz' if compressed else ''}"
    temp_path = f"{folder}/.{filename}.{task_context.taskAttemptId()}"
    with filesystem.open_output_stream(temp_path, None, _READ_AHEAD_BYTES) as file:
        for page in chain([first_page], pages):
            file.write(encode_record(*_build_page_record(page, date), compressed))
            num_records += 1
    filesystem.move(temp_path, f"{folder}/{filename}")
    yield pa.record_batch({"records": [num_records]})


def _build_page_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    payload = page["payload"]
    original = page["original"]
    payload_digest = sha1_base32(payload)

    def encode_uri(row: dict) -> str:
        return _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), row["url"] or "about:blank"
        )

    def make_record_id(row: dict) -> str:
        name = f"{encode_uri(row)} {date} {row['page_id']} {payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload
    return fields | {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": encode_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }, _HTTP_HEADER_TEMPLATE % len(payload)


def _list_candidates(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield every offset that parses as a record, with its ``successor`` and its chain's ``exit``.

    The exit is the chain's first offset beyond the split, or null if the chain ends before that.
    """
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = split["path"]
        size = split["size"]
        start = split["start"]
        compressed, links = path.endswith(".gz"), []
        with _open(path, split_bytes + _READ_AHEAD_BYTES) as file:
            file.seek(start)
            data = file.read(split_bytes + MAGIC_BYTES)
            for match in (GZIP_MAGIC if compressed else PLAIN_MAGIC).finditer(data):
                offset = start + match.start()
                if match.start() < split_bytes and (
                    record := read_record(
                        file, offset, size, compressed, with_block=False
                    )
                ):
                    links.append((offset, record.successor))
        if links:
            offsets, successors = np.array(links).T.copy()
            chain_ends = find_chain_ends(offsets, successors)
            file_columns = {"path": [path] * len(links), "size": [size] * len(links)}
            exits = pa.array(chain_ends, mask=chain_ends < start + split_bytes)
            yield pa.record_batch(
                {
                    **file_columns,
                    "offset": offsets,
                    "successor": successors,
                    "exit": exits,
                }
            )


def _read_split(split: pa.Table, split_bytes: int) -> Iterator[dict]:
    """Read the records reachable from the split's entry offset (the row with a null successor)."""
    entries = split.filter(split["successor"].is_null()).to_pylist()
    if not entries:
        return
    path, size, next_offset = (entries[0][name] for name in ("path", "size", "offset"))
    candidates = split.drop_null().sort_by("offset")
    offsets = candidates["offset"].to_numpy()
    successors = candidates["successor"].to_numpy()

    with _open(path, split_bytes + _READ_AHEAD_BYTES) as file:
        for offset in offsets[
            mark_reachable(offsets, successors, next_offset)
        ].tolist():
            record = read_record(file, offset, size, path.endswith(".gz"))
            yield {"path": path, "offset": offset, **_record_to_row(record)}
            next_offset = record.successor
    if next_offset < min(size, (entries[0]["split"] + 1) * split_bytes):
        yield {"path": path, "offset": next_offset, "record_type": DAMAGED}


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(record)
        if (
            buffered_bytes := buffered_bytes + len(record.get("payload", b""))
        ) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict[str, object]:
    fields = record.fields
    http_headers = {}
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_http(record.block)
    if fields.get("warc-type") == "revisit":
        size = parse_int64(http_headers.get("content-length"))
        payload_digest = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        size = len(payload)
        payload_digest = sha1_base32(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": payload_digest,
    }
