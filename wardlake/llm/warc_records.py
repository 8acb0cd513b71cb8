"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    header_text = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        header_text.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0
    )


def unpack_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and content block from a plain or gzipped archive."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if version.isspace():
            continue
        headers = _read_fields(stream)
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError("not a WARC record")
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("the archive ends within a record")
        yield headers, block


def chunked_response(payload: bytes, chunk_bytes: int = 4096) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return _CHUNKED_RESPONSE_HEADER + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
    )


def response_payload(response: bytes) -> bytes:
    """Extract the body of an HTTP response, stripping any chunk framing, extensions and trailers.

    Raises ValueError if the response is malformed.
    """
    stream = io.BytesIO(response)
    if not stream.readline().startswith(b"HTTP/"):
        raise ValueError("not an HTTP response")
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks, offset = [], stream.tell()
    while chunk_header := _CHUNK_HEADER_PATTERN.match(response, offset):
        chunk_end = chunk_header.end() + int(chunk_header[1], 16)
        if chunk_end == chunk_header.end():
            return b"".join(chunks)
        if response[chunk_end : chunk_end + 2] != b"\r\n":
            break
        chunks.append(response[chunk_header.end() : chunk_end])
        offset = chunk_end + 2
    raise ValueError("broken chunk framing")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``Name: value`` headers up to the first blank line. Indented lines continue the previous value."""
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[name] = f"{headers[name]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers
