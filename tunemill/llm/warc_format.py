"""Read and write individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]

# A gzip member header with the "sl" (skip lengths) extra field that some crawlers write. It is
# followed by the member size and record size, so that a reader can seek past the member.
_SKIPPABLE_MEMBER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_SKIP_LENGTHS_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_SKIPPABLE_MEMBER) + struct.calcsize(_SKIP_LENGTHS_FORMAT)
_GZIP_MAGIC = _SKIPPABLE_MEMBER[:2]
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_PEEK_BYTES = 512


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, percent-encoding line breaks in headers to prevent header injection."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    body = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_SKIP_LENGTHS_FORMAT, zlib.crc32(record), len(record))
    sizes = struct.pack(
        _SKIP_LENGTHS_FORMAT,
        _MEMBER_HEADER_BYTES + len(body) + len(trailer),
        len(record),
    )
    return b"".join([_SKIPPABLE_MEMBER, sizes, body, trailer])


def read_records(
    file: io.BufferedReader, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield (headers, block) for each record matching `predicate`. Header names are lowercased.

    Unrequested blocks are never held in memory, and are not read at all if the file is
    uncompressed or has skip lengths. A truncated or non-WARC file raises an error.
    """
    while prefix := file.read(_MEMBER_HEADER_BYTES):
        offset = file.seek(-len(prefix), io.SEEK_CUR)
        if (
            prefix[:4] != _SKIPPABLE_MEMBER[:4]
            or prefix[10:16] != _SKIPPABLE_MEMBER[10:]
        ):
            stream = (
                gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
            )
            yield from _read_stream(stream, predicate, include_blocks)
            return
        member_size, _ = struct.unpack_from(
            _SKIP_LENGTHS_FORMAT, prefix, len(_SKIPPABLE_MEMBER)
        )
        headers = _peek_headers(file)
        is_match = predicate(headers)
        if is_match and include_blocks:
            file.seek(offset)
            record = io.BytesIO(zlib.decompress(file.read(member_size), _GZIP_WINDOW))
            record.seek(record.getvalue().index(_BLANK_LINE) + len(_BLANK_LINE))
            yield headers, _read_exact(record, int(headers["content-length"]))
            continue
        file.seek(offset + member_size - 1)
        _read_exact(file, 1)
        if is_match:
            yield headers, None


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (status line and headers) and its raw body."""
    message = io.BytesIO(block)
    while message.readline().strip():
        pass
    return block[: message.tell()].decode(errors="replace").rstrip(), message.read()


def _read_stream(
    stream: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    while headers := _parse_headers(stream):
        length = int(headers["content-length"])
        is_match = predicate(headers)
        block = None
        if is_match and include_blocks:
            block = _read_exact(stream, length)
        elif length:
            stream.seek(length - 1, io.SEEK_CUR)
            _read_exact(stream, 1)
        if is_match:
            yield headers, block


def _peek_headers(member: BinaryIO) -> Headers:
    """Decompress just enough of a gzip member to parse its record's headers."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    buffer = b""
    while _BLANK_LINE not in buffer:
        compressed = member.read(_PEEK_BYTES)
        if not compressed or decompressor.eof:
            raise ValueError("A WARC record is cut off")
        buffer += decompressor.decompress(compressed)
    return _parse_headers(io.BytesIO(buffer))


def _parse_headers(stream: BinaryIO) -> Headers:
    """Parse the next record's headers, joining repeated ones with commas. Return {} at EOF."""
    while (version := stream.readline(_PEEK_BYTES)).isspace():
        pass
    if not version:
        return {}
    if not version.startswith(b"WARC/"):
        raise ValueError("Expected the start of a WARC record")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A WARC record is cut off or has no Content-Length")
    return headers


def _read_exact(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise ValueError("A WARC record is cut off")
    return content
