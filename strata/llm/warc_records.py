"""Read and write WARC records (ISO 28500), either uncompressed or with one gzip member per record.

A record's headers are parsed before its block is read. Unneeded blocks are skipped with a seek when the end offset is
known: in uncompressed files, and in gzip members that store their size in the conventional ``sl`` extra field, as all
members written here do. Other gzip files must be decompressed, but skipped blocks are neither retained nor decoded.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from http import HTTPStatus
from typing import BinaryIO

Headers = dict[str, str]

_MAX_LINE_BYTES = 1 << 20
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the 12-byte extra field "sl", which holds the member's compressed and uncompressed sizes.
_SIZED_GZIP_HEADER = struct.Struct("<4s6s6sII")
_SIZED_START = _GZIP_MAGIC + b"\x08\x04"
_SIZED_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_DEFAULT_METADATA = b"\x00\x00\x00\x00\x00\xff"
_HTTP_REASON_PHRASES = {status.value: status.phrase for status in HTTPStatus}


class MalformedArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def serialise_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null headers and percent-encoding line breaks to prevent header injection."""
    return (
        _serialise_headers("WARC/1.1", {**headers, "Content-Length": str(len(block))})
        + block
        + _RECORD_END
    )


def build_http_response(
    status: int, headers: Mapping[str, str | None], body: bytes
) -> bytes:
    """Build the block of a response record. ``Transfer-Encoding`` is dropped because the body is never chunked."""
    filtered_headers = {
        name: value
        for name, value in headers.items()
        if name.lower() != "transfer-encoding"
    }
    return (
        _serialise_headers(
            f"HTTP/1.1 {status} {_HTTP_REASON_PHRASES.get(status, '')}",
            filtered_headers,
        )
        + body
    )


def compress(record: bytes, level: int = 3) -> bytes:
    """Compress a record into a gzip member that stores its size in the ``sl`` extra field."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    size = _SIZED_GZIP_HEADER.size + len(body)
    return (
        _SIZED_GZIP_HEADER.pack(
            _SIZED_START, _GZIP_DEFAULT_METADATA, _SIZED_FIELD, size, len(record)
        )
        + body
    )


def scan_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a lazy block reader valid until the next iteration."""
    file_size, position = file.seek(0, io.SEEK_END), 0
    while position < file_size:
        file.seek(position)
        prefix, _, extra_field, size, _ = _SIZED_GZIP_HEADER.unpack(
            file.read(_SIZED_GZIP_HEADER.size).ljust(_SIZED_GZIP_HEADER.size)
        )
        if (prefix, extra_field) != (_SIZED_START, _SIZED_FIELD):
            file.seek(position)
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
            )
            return
        if not _SIZED_GZIP_HEADER.size < size <= file_size - position:
            raise MalformedArchiveError(f"The record at byte {position} is cut short.")
        file.seek(position)
        member = io.BufferedReader(_GzipMemberReader(file, size), buffer_size=512)
        headers = _read_record_headers(member) or {}
        length = _block_length(headers)
        yield headers, lambda member=member, length=length: _validate_block(
            member.read()[:length], length
        )
        position += size


def parse_http_response(block: bytes) -> tuple[int | None, Headers, bytes]:
    """Parse an HTTP response into status, headers and body. The body is dechunked but not decompressed."""
    stream = io.BytesIO(block)
    status_line = stream.readline().split()
    has_status = (
        len(status_line) > 1 and len(status_line[1]) == 3 and status_line[1].isdigit()
    )
    headers = _read_header_fields(stream)
    body = stream.read()
    is_chunked = headers.get("transfer-encoding", "").lower() == "chunked"
    return (
        int(status_line[1]) if has_status else None,
        headers,
        _decode_chunked_body(body) if is_chunked else body,
    )


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses a single gzip member. The checksum is verified once the member is fully read."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._unread = file, size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._take(len(buffer))
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise MalformedArchiveError("A gzip member is cut short.")
        return 0

    def _take(self, size: int) -> bytes:
        compressed = self._file.read(min(size, self._unread))
        self._unread -= len(compressed)
        return compressed


def _serialise_headers(first_line: str, fields: Mapping[str, str | None]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([first_line, *escaped_lines, "", ""]).encode()


def _scan_stream(stream: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    while (headers := _read_record_headers(stream)) is not None:
        start, length = stream.tell(), _block_length(headers)
        yield headers, lambda length=length: _validate_block(
            stream.read(length), length
        )
        stream.seek(start + length)
        if stream.read(1) not in (b"\r", b"\n"):
            raise MalformedArchiveError(
                f"The block at byte {start} does not have its stated length."
            )


def _read_record_headers(stream: BinaryIO) -> Headers | None:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            return _read_header_fields(stream)
        if line.strip():
            raise MalformedArchiveError(f"A record begins with {line[:20]!r}.")
    return None


def _read_header_fields(stream: BinaryIO) -> Headers:
    """Parse ``name: value`` lines up to an empty line, unfolding continuations and comma-joining repeated headers."""
    fields: Headers = {}
    name = None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _block_length(headers: Headers) -> int:
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchiveError("A record has no Content-Length.")
    return int(headers["content-length"])


def _validate_block(block: bytes, expected_length: int) -> bytes:
    if len(block) < expected_length:
        raise MalformedArchiveError("A block is cut short.")
    return block


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if parsing fails: some crawlers dechunk but keep the header."""
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(_validate_block(stream.read(min(size, len(body))), size))
            stream.readline()
    except ValueError:
        return body
    return b"".join(chunks)
