"""Serialize and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import base64
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 8 << 10


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid WARC record."""


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def serialize(fields: Mapping[str, str], block: bytes, compressed: bool) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    record = b"".join(
        [_VERSION_LINES[-1], header.encode(), b"\r\n", block, _RECORD_END]
    )
    return zlib.compress(record, level=4, wbits=_GZIP_WBITS) if compressed else record


def skip_record(stream: BinaryIO, compressed: bool) -> int:
    """Return the expected offset of the next record, given a stream positioned at the start of a record."""
    if not compressed:
        length = _content_length(_read_fields(stream))
        return stream.tell() + length + len(_RECORD_END)
    prefix = b""
    for chunk in _inflate(stream):
        prefix += chunk[: len(PLAIN_MAGIC) - len(prefix)]
        if not PLAIN_MAGIC.startswith(prefix):
            raise InvalidRecordError("the gzip member holds something else")
    return stream.tell()


def read_record(stream: BinaryIO, compressed: bool) -> tuple[dict[str, str], bytes]:
    """Read a record and return its header fields, keyed by lowercase name, and its content block."""
    if compressed:
        member = io.BytesIO(b"".join(_inflate(stream)))
        record = read_record(member, compressed=False)
        if member.read(1):
            raise InvalidRecordError("the gzip member holds more than one record")
        return record
    fields = _read_fields(stream)
    block = stream.read(_content_length(fields))
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise InvalidRecordError("the block does not end where its length says")
    return fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the content block with any HTTP header stripped."""
    return (
        block.partition(b"\r\n\r\n")[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise InvalidRecordError("no version line")
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
            continue
        name, colon, value = line.partition(":")
        if not colon or not value.endswith("\r\n"):
            raise InvalidRecordError("a header line is no field")
        name = name.lower()
        fields[name] = value.strip(" \t\r\n")
    return fields


def _content_length(fields: Mapping[str, str]) -> int:
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) <= 18):
        raise InvalidRecordError("no usable Content-Length")
    return int(length)


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the current gzip member, leaving the stream positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed_chunk := stream.read(_READ_BYTES)):
            raise InvalidRecordError("the gzip member is cut off")
        try:
            yield decompressor.decompress(compressed_chunk)
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
