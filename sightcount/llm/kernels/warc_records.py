"""Read and write plain or gzip-member WARC records (ISO 28500) and follow their offset chains."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAGIC_BYTES = 10

_RECORD_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_LINES = 256
_INFLATE_BYTES = 2**13
_CHUNK_BYTES = 2**20


class Record(NamedTuple):
    """A record's header fields (keyed by lowercase name), content block and next record offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def sha1_base32(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: dict[str, object], block: bytes, compressed: bool) -> bytes:
    """Serialize a record, omitting ``None`` fields. Fields must not contain line breaks."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )
    return gzip.compress(record, compresslevel=1, mtime=0) if compressed else record


def read_record(
    file: BinaryIO,
    offset: int,
    file_size: int,
    compressed: bool,
    with_block: bool = True,
) -> Record | None:
    """Read the record at ``offset``, or return ``None`` if no well-formed record starts there.

    If ``with_block`` is false, the block is never held in memory, whatever its decompressed size.
    """
    file.seek(offset)
    if not compressed:
        return _read_plain_record(file, file_size, with_block)
    try:
        return _read_gzip_record(file, with_block)
    except zlib.error:
        return None


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its header fields and payload."""
    message = io.BytesIO(block)
    message.readline()
    fields = _read_fields(message)
    return (
        ({}, block.partition(_RECORD_TERMINATOR)[2])
        if fields is None
        else (fields, message.read())
    )


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return ``None`` if missing or invalid."""
    if text is None or not re.fullmatch("-?[0-9]{1,19}", text):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each sorted candidate offset, return the first non-candidate offset on its chain."""
    jumps = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        jumps = jumps[jumps]
    return successors[jumps]


def mark_reachable(
    offsets: np.ndarray, successors: np.ndarray, start_offset: int
) -> np.ndarray:
    """Return a mask of the sorted offsets reachable from ``start_offset``, by pointer jumping."""
    jumps = _successor_indices(offsets, successors)
    reachable = offsets == start_offset
    for _ in range(len(offsets).bit_length()):
        reachable[jumps[reachable]] = True
        jumps = jumps[jumps]
    return reachable


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own if the successor is not a candidate."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at a file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            data = self._inflater.unconsumed_tail or self._file.read(_INFLATE_BYTES)
            if content := self._inflater.decompress(data, len(buffer)):
                buffer[: len(content)] = content
                return len(content)
            if not data:
                raise zlib.error("the member is cut off")
        return 0

    def successor(self) -> int:
        """Return the offset just past the member. Only valid once it has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)


def _read_gzip_record(file: BinaryIO, with_block: bool) -> Record | None:
    stream = io.BufferedReader(member := _GzipMemberReader(file))
    if (header := _read_header(stream)) is None:
        return None
    fields, length = header
    block = b"".join(chunk for chunk in _read_chunks(stream, length) if with_block)
    is_terminated = stream.read(len(_RECORD_TERMINATOR) + 1) == _RECORD_TERMINATOR
    return Record(fields, block, member.successor()) if is_terminated else None


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while chunk := stream.read(min(length, _CHUNK_BYTES)):
        length -= len(chunk)
        yield chunk


def _read_plain_record(
    file: BinaryIO, file_size: int, with_block: bool
) -> Record | None:
    if (header := _read_header(file)) is None:
        return None
    fields, length = header
    if length > file_size - file.tell() - len(_RECORD_TERMINATOR):
        return None
    block = file.read(length) if with_block else b""
    file.seek(length - len(block), io.SEEK_CUR)
    return (
        Record(fields, block, file.tell())
        if file.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
        else None
    )


def _read_header(file: BinaryIO) -> tuple[dict[str, str], int] | None:
    """Return a record's header fields and content length, or ``None`` if the header is invalid."""
    fields = (
        _read_fields(file) if PLAIN_MAGIC.fullmatch(file.read(MAGIC_BYTES)) else None
    )
    length = parse_int64(fields.get("content-length")) if fields else None
    return None if length is None or length < 0 else (fields, length)


def _read_fields(file: BinaryIO) -> dict[str, str] | None:
    """Parse header fields up to a blank line. Leading whitespace marks a continuation line."""
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = file.readline()
        if line in (b"\r\n", b"\n"):
            return fields
        if name is not None and line.startswith((b" ", b"\t")):
            fields[name] += f" {line.strip().decode(errors='replace')}"
        elif b":" in line:
            name, value = (
                part.strip().decode(errors="replace") for part in line.split(b":", 1)
            )
            fields[name := name.lower()] = value
        else:
            break
    return None
