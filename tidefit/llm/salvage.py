"""Recover every valid record from a possibly corrupt WARC file (ISO 28500).

The file may be uncompressed or any sequence of gzip members. Each member and record is fully validated. When
validation fails, the reader resynchronizes at the next gzip magic number or WARC version line and reports
the skipped bytes as a single gap. The file is read in small chunks, so memory usage depends on the largest
record rather than on the size of the file or its members.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter
from typing import BinaryIO, NamedTuple

MAX_MEMBER_BYTES = 2**30
GAP_CHUNK_BYTES = 2**24

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ENTRY_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END = re.compile(_BLANK_LINE)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = {"warc-record-id", "warc-date", "warc-type", "content-length"}
_KNOWN_DIGESTS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 2**22
_READ_BYTES = 2**14
_FETCH_BYTES = 2**23
# Each zlib restart point takes about 40 KB. At this limit, every other one is dropped and their spacing doubles.
_MAX_RESTARTS = 2**11


class Entry(NamedTuple):
    """A byte range of the file: either a record, or a gap with its error in ``problem`` and raw bytes in ``payload``.

    All entries from the same gzip member share that member's byte range. Field names are lowercase.
    """

    offset: int
    length: int
    problem: str | None
    fields: dict[str, str]
    payload: bytes


class FileBytes:
    """A file wrapper that supports slicing like ``bytes``. Only the most recently fetched range is buffered."""

    def __init__(
        self, file: BinaryIO, size: int, fetch_bytes: int = _FETCH_BYTES
    ) -> None:
        self._file = file
        self._size = size
        self._fetch_bytes = fetch_bytes
        self._start, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._held):
            self._file.seek(start)
            self._start, self._held = start, self._file.read(
                max(stop - start, self._fetch_bytes)
            )
        return self._held[start - self._start : stop - self._start]


class _MemberFile:
    """A seekable view of a validated gzip member. Each read decompresses from the nearest preceding restart point.

    A restart point is a tuple of (uncompressed offset, compressed offset, zlib state).
    """

    def __init__(self, data: bytes | FileBytes, restart_points: list[tuple]) -> None:
        self._data = data
        self._restarts = restart_points
        self._position = 0

    def seek(self, position: int) -> None:
        self._position = position

    def read(self, size: int) -> bytes:
        start = self._position
        stop = self._position + size
        position, compressed_offset, state = self._restarts[
            bisect_right(self._restarts, start, key=itemgetter(0)) - 1
        ]
        decompressor, chunks = state.copy(), []
        while (
            position < stop
            and compressed_offset < len(self._data)
            and not decompressor.eof
        ):
            chunk = decompressor.decompress(
                self._data[compressed_offset : compressed_offset + _READ_BYTES]
            )
            chunks.append(chunk[max(start - position, 0) : stop - position])
            position = position + len(chunk)
            compressed_offset = compressed_offset + _READ_BYTES
        self._position = min(position, stop)
        return b"".join(chunks)


class _CorruptDataError(Exception):
    """Raised when validation fails. The message is the error code."""


def salvage(
    data: bytes | FileBytes, max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[Entry]:
    """Yield the file's records and gaps in order. Together they cover every byte.

    A gzip member may be any size, but ``max_member_bytes`` limits each record in it: a larger record is reported
    as an ``oversized_member`` gap, and the member's other records are still read. Pass 0 to disable gzip detection.
    Uncompressed records larger than ``MAX_MEMBER_BYTES`` are also reported as gaps. Long gaps are split into
    chunks of ``GAP_CHUNK_BYTES``.
    """
    return _entries(data, max_member_bytes, MAX_MEMBER_BYTES, "oversized_record")


def _entries(
    data: bytes | FileBytes,
    max_member_bytes: int,
    max_record_bytes: int,
    size_error_code: str,
) -> Iterator[Entry]:
    offset, gap_start, error_code = 0, 0, None
    while offset < len(data):
        try:
            if max_member_bytes and _has_marker_at(data, offset, _GZIP_MAGIC):
                content, stop = _inflate(data, offset)
                entries = _entries(content, 0, max_member_bytes, "oversized_member")
            else:
                record = _read_record(data, offset, max_record_bytes, size_error_code)
                entries, stop = [record], offset + record.length
        except _CorruptDataError as error:
            error_code = error_code or str(error)
            offset = _find_marker(
                _ENTRY_START_PATTERN if max_member_bytes else _VERSION_LINE,
                data,
                offset + 1,
                len(data),
            )
            continue
        if error_code:
            yield from _iter_gap_entries(data, gap_start, offset, error_code)
        for entry in entries:
            yield entry._replace(offset=offset, length=stop - offset)
        offset, gap_start, error_code = stop, stop, None
    if error_code:
        yield from _iter_gap_entries(data, gap_start, offset, error_code)


def _iter_gap_entries(
    data: bytes | FileBytes, start: int, stop: int, error_code: str
) -> Iterator[Entry]:
    for offset in range(start, stop, GAP_CHUNK_BYTES):
        chunk = data[offset : min(offset + GAP_CHUNK_BYTES, stop)]
        yield Entry(offset, len(chunk), error_code, {}, chunk)


def _has_marker_at(data: bytes | FileBytes, offset: int, marker: bytes) -> bool:
    return data[offset : offset + len(marker)] == marker


def _find_marker(
    pattern: re.Pattern[bytes], data: bytes | FileBytes, start: int, stop: int
) -> int:
    """Return the offset of the first match in the range, or ``stop`` if there is none."""
    for offset in range(start, stop, _READ_BYTES):
        if match := pattern.search(
            data[offset : min(offset + _READ_BYTES + _MAX_MARKER_BYTES, stop)]
        ):
            return offset + match.start()
    return stop


def _inflate(data: bytes | FileBytes, offset: int) -> tuple[bytes | FileBytes, int]:
    """Decompress a gzip member and return its content and end offset.

    zlib validates the CRC and length. Large content is returned as a lazy view instead of being kept in memory.
    """
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    size = 0
    start = offset
    restart_points = []
    spacing = _FETCH_BYTES
    while not decompressor.eof:
        if offset == len(data):
            raise _CorruptDataError("truncated_member")
        compressed_chunk = data[offset : offset + _READ_BYTES]
        try:
            chunks.append(decompressor.decompress(compressed_chunk))
        except zlib.error:
            raise _CorruptDataError("corrupt_member") from None
        offset = offset + len(compressed_chunk)
        size = size + len(chunks[-1])
        if size > _FETCH_BYTES:
            chunks.clear()
        if size >= (len(restart_points) + 1) * spacing and not decompressor.eof:
            restart_points.append((size, offset, decompressor.copy()))
            if len(restart_points) == _MAX_RESTARTS:
                restart_points = restart_points[1::2]
                spacing = 2 * spacing
    stop = offset - len(decompressor.unused_data)
    if size <= _FETCH_BYTES:
        return b"".join(chunks), stop
    return (
        FileBytes(
            _MemberFile(
                data, [(0, start, zlib.decompressobj(wbits=31)), *restart_points]
            ),
            size,
        ),
        stop,
    )


def _read_record(
    data: bytes | FileBytes, offset: int, max_bytes: int, size_error_code: str
) -> Entry:
    version_match = _VERSION_LINE.match(data[offset : offset + _MAX_MARKER_BYTES])
    if not version_match:
        raise _CorruptDataError("no_version_line")
    header_start = offset + version_match.end()
    header_limit = min(offset + _MAX_HEADER_BYTES, len(data))
    header_stop = _find_marker(_HEADER_END, data, header_start, header_limit)
    if header_stop == header_limit:
        raise _CorruptDataError("bad_header")
    fields = _parse_header_fields(data[header_start:header_stop])

    start = header_stop + len(_BLANK_LINE)
    stop = start + int(fields["content-length"])
    if not _has_marker_at(data, stop, _BLANK_LINE):
        raise _CorruptDataError("wrong_length")
    if stop - start > max_bytes:
        raise _CorruptDataError(size_error_code)
    block = data[start:stop]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptDataError("wrong_digest")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return Entry(
        offset,
        stop + len(_BLANK_LINE) - offset,
        None,
        fields,
        block.partition(_BLANK_LINE)[2] if is_http else block,
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse and validate a WARC header. A duplicate required field means a truncated header ran into the next one."""
    fields: dict[str, str] = {}
    for line in _LINE_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptDataError("bad_header")
        fields.setdefault(name, value.strip(" \t"))
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptDataError("bad_header")
    return fields


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a hex or Base32 digest such as ``sha1:...``. Missing or unsupported digests pass."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _KNOWN_DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
