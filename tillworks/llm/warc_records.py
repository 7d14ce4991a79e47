"""Streaming reader and writer for WARC 1.1 records. At most one payload chunk is held in memory at a time."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Header blocks larger than this are treated as corrupt.
MAX_HEADER_BYTES = 16 * 1024 * 1024

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class WarcRecord(NamedTuple):
    """A streamed record with lowercase header names. Consume ``chunks`` before advancing to the next record."""

    headers: dict[str, str]
    payload_bytes: int
    chunks: Iterator[bytes]


def write_record(
    file: BinaryIO,
    headers: Mapping[str, object],
    http_head: bytes,
    payload_bytes: int,
    chunks: Iterable[bytes],
) -> None:
    """Append a record as a single gzip member to allow random access by offset. Null headers are omitted."""
    fields = {**headers, "Content-Length": len(http_head) + payload_bytes}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    compressor = zlib.compressobj(level=3, wbits=_GZIP_WBITS)
    file.write(compressor.compress("\r\n".join(lines).encode() + http_head))
    for chunk in chunks:
        payload_bytes -= len(chunk)
        file.write(compressor.compress(chunk))
    if payload_bytes:
        raise ValueError(
            f"the chunks of {headers['WARC-Record-ID']} don't add up to its length"
        )
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[WarcRecord]:
    """Yield records from a plain or gzipped archive. Raise ``ValueError`` or ``EOFError`` on corrupt input.

    For an HTTP message, the payload is the body as transferred; for any other record, it is the entire
    content block. An empty payload yields one empty chunk.
    """
    stream = io.BufferedReader(file)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while version := stream.readline(MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = _parse_fields(_read_header_lines(stream, MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").lower().startswith("application/http"):
            remaining -= sum(
                map(len, _read_header_lines(stream, min(remaining, MAX_HEADER_BYTES)))
            )

        chunks = _read_chunks(stream, remaining, chunk_bytes)
        yield WarcRecord(headers, remaining, chunks)
        for _ in chunks:
            pass
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("a record doesn't end where its Content-Length says")


def _read_header_lines(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return lines


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in lines:
        if line[:1] in b" \t" and name:
            fields[name] += " " + line.strip().decode(errors="replace")
        elif b":" in line:
            name, value = (
                part.strip().decode(errors="replace") for part in line.split(b":", 1)
            )
            fields[name := name.lower()] = value
    return fields


def _read_chunks(
    stream: BinaryIO, payload_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    for start in range(0, max(payload_bytes, 1), chunk_bytes):
        size = min(chunk_bytes, payload_bytes - start)
        if len(chunk := stream.read(size)) != size:
            raise ValueError("the archive ends inside a record")
        yield chunk
