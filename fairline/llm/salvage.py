"""Fault-tolerant WARC parsing that resynchronizes after corrupt data."""

import base64
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

READ_BYTES = 1 << 20
INFLATE_BYTES = 1 << 13
PIECE_BYTES = 1 << 22
MAX_HEADER_BYTES = 1 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = re.compile(rb"WARC/[01]\.\d\d?\r\n")
_RESYNC_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_PATTERN.pattern)
_MAX_MARKER_BYTES = len(b"WARC/0.18\r\n")
_DOUBLE_CRLF = b"\r\n\r\n"
_REQUIRED_HEADERS = frozenset(
    ["warc-type", "warc-record-id", "warc-date", "content-length"]
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A WARC record that passed validation."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range in which no valid record starts."""

    offset: int
    length: int
    problem: str


class _CorruptDataError(Exception):
    """Raised when a gzip member or WARC record fails validation."""


class _BufferedReader:
    """Random-access file reader that buffers the most recently fetched byte range."""

    def __init__(self, file: "pa.NativeFile | _Member") -> None:
        self.file, self.size = file, file.size()
        self.start, self.held = 0, b""

    def read(self, offset: int, count: int) -> bytes:
        stop = min(offset + count, self.size)
        if offset < stop and not self.start <= offset < stop <= self.start + len(
            self.held
        ):
            fetch_size = min(max(count, READ_BYTES), self.size - offset)
            self.start, self.held = offset, self.file.read_at(fetch_size, offset)
        return self.held[offset - self.start : stop - self.start]


class _GzipMemberReader:
    """Random-access reader for the content of a gzip member, which may be an entire archive.

    An initial pass validates the member and checkpoints the decompressor at the start of each
    chunk. Chunks are decompressed from their checkpoint on demand, and at most three are cached.
    """

    def __init__(self, source: _BufferedReader, offset: int) -> None:
        self.source = source
        self.bounds = [0]
        self.resumes = []
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        position = offset
        while not decompressor.eof:
            self.resumes.append((decompressor.copy(), position))
            chunk, position = _inflate_piece(source, decompressor, position)
            self.bounds.append(self.bounds[-1] + len(chunk))
        self.stored_length = position - offset - len(decompressor.unused_data)
        self.held = {len(self.resumes) - 1: chunk}

    def size(self) -> int:
        return self.bounds[-1]

    def read_at(self, count: int, offset: int) -> bytes:
        first_index = bisect_right(self.bounds, offset) - 1
        chunks = map(
            self._piece, range(first_index, bisect_left(self.bounds, offset + count))
        )
        chunk_offset = offset - self.bounds[first_index]
        return b"".join(chunks)[chunk_offset : chunk_offset + count]

    def _piece(self, index: int) -> bytes:
        if index not in self.held:
            decompressor, position = self.resumes[index]
            self.held = {
                i: chunk for i, chunk in self.held.items() if abs(i - index) == 1
            }
            self.held[index], _ = _inflate_piece(
                self.source, decompressor.copy(), position
            )
        return self.held[index]


def recover_records(
    file: pa.NativeFile | _GzipMemberReader, members: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield a file's valid records and corrupt ranges in order, together covering every byte.

    Validates each gzip member's stream, checksum and length, and each record's version line,
    header, content length, trailing blank line and block digest. On failure, scanning resumes one
    byte after the start of the invalid entry and looks for the next valid member or record. An
    invalid member is reported as a single corrupt range, however many records it contained.
    """
    source, offset, corrupt_range = _BufferedReader(file), 0, None
    while offset < source.size:
        try:
            if members and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                member = _GzipMemberReader(source, offset)
                entries, length = (
                    recover_records(member, members=False),
                    member.stored_length,
                )
            else:
                entries = [_parse_record(source, offset)]
                length = entries[0].length
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_resync_offset(source, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from (entry._replace(offset=offset, length=length) for entry in entries)
        offset, corrupt_range = offset + length, None
    if corrupt_range:
        yield corrupt_range._replace(length=source.size - corrupt_range.offset)


def _find_resync_offset(source: _BufferedReader, offset: int) -> int:
    for start in range(offset, source.size, INFLATE_BYTES):
        if match := _RESYNC_PATTERN.search(
            source.read(start, INFLATE_BYTES + _MAX_MARKER_BYTES)
        ):
            return start + match.start()
    return source.size


def _inflate_piece(
    source: _BufferedReader, decompressor: "zlib._Decompress", offset: int
) -> tuple[bytes, int]:
    """Decompress the next chunk of a gzip member and return it with the next input offset."""
    parts, size = [], 0
    while not decompressor.eof and size < PIECE_BYTES:
        compressed = source.read(offset, INFLATE_BYTES)
        if not compressed:
            raise _CorruptDataError("gzip member cut off")
        try:
            parts.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise _CorruptDataError("gzip member corrupt") from error
        offset = offset + len(compressed)
        size = size + len(parts[-1])
    return b"".join(parts), offset


def _parse_record(source: _BufferedReader, offset: int) -> Record:
    header_bytes = source.read(offset, INFLATE_BYTES)
    if not _VERSION_PATTERN.match(header_bytes):
        raise _CorruptDataError("no version line")
    if _DOUBLE_CRLF not in header_bytes:
        header_bytes = source.read(offset, MAX_HEADER_BYTES)
    header_bytes, terminator, _ = header_bytes.partition(_DOUBLE_CRLF)
    if not terminator:
        raise _CorruptDataError("malformed header")
    headers = _parse_headers(header_bytes)
    start = offset + len(header_bytes) + len(_DOUBLE_CRLF)
    stop = start + int(headers["content-length"])
    if source.read(stop, len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
        raise _CorruptDataError("record cut off or of another length")
    block = source.read(start, stop - start)
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptDataError("block digest differs")
    return Record(offset, stop + len(_DOUBLE_CRLF) - offset, headers, block)


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse header fields by lowercase name, joining folded lines and repeated fields' values."""
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip()
        if not colon or name in _REQUIRED_HEADERS and name in headers:
            raise _CorruptDataError("malformed header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if _REQUIRED_HEADERS - headers.keys() or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptDataError("malformed header")
    return headers


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check a block against a base32 or hex ``algorithm:value`` digest. Unknown algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (base32_digest, digest.hex())
