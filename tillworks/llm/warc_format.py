"""Serialize and parse WARC 1.1 (ISO 28500) records, uncompressed or gzipped per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FIRST_READ_BYTES = 1 << 12
MAX_READ_BYTES = 1 << 20

_FIELD_LINES = rb"WARC/1\.[01]\r\n((?:[^\r\n:]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*+)*+)"
_HEADER = re.compile(_FIELD_LINES + rb"\r\n")
_UNFINISHED_HEADER = re.compile(_FIELD_LINES + rb"[^\r\n]*\r?")
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.I | re.M)

# read(offset, length) returns up to `length` bytes of a file, starting at `offset`.
ReadFn = Callable[[int, int], bytes]


class Record(NamedTuple):
    """A parsed record with lowercase header names. For HTTP messages, `payload` is the raw body."""

    headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    headers: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record to bytes, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {val}" for name, val in fields.items() if val is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return gzip.compress(record, compresslevel=4, mtime=0) if compressed else record


def parse_record(raw_record: bytes, compressed: bool) -> Record:
    """Parse `raw_record`, which must contain exactly one record."""
    content = gzip.decompress(raw_record) if compressed else raw_record
    header = _HEADER.match(content)
    if not header or _record_length(header) != len(content):
        raise ValueError(
            "expected exactly one WARC record, in a gzip member of its own if any"
        )
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = (line.split(":", 1) for line in lines)
    headers = {name.strip().lower(): value.strip() for name, value in fields}
    block = content[header.end() : -len(BLANK_LINE)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(BLANK_LINE)[2] if is_http else block)


def plain_record_end(read: ReadFn, offset: int) -> int | None:
    """Return the end offset of the uncompressed record at `offset`, or None if it is invalid."""
    read_size = FIRST_READ_BYTES
    while not (header := _HEADER.match(buffer := read(offset, read_size))):
        if len(buffer) < read_size or not _UNFINISHED_HEADER.fullmatch(buffer):
            return None
        read_size *= 4
    length = _record_length(header)
    if (
        length is None
        or read(offset + length - len(BLANK_LINE), len(BLANK_LINE)) != BLANK_LINE
    ):
        return None
    return offset + length


def gzip_record_end(read: ReadFn, offset: int) -> int | None:
    """Return the end offset of the gzip member at `offset`, or None if invalid or not WARC."""
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
    position = offset
    read_size = FIRST_READ_BYTES
    prefix = b""
    while not decompressor.eof:
        data = decompressor.unconsumed_tail
        if not data:
            data = read(position, read_size)
            position = position + len(data)
            read_size = min(2 * read_size, MAX_READ_BYTES)
        try:
            decompressed = decompressor.decompress(data, MAX_READ_BYTES)
        except zlib.error:
            return None
        prefix += decompressed[: len(RECORD_MAGIC) - len(prefix)]
        if not (data or decompressed) or not RECORD_MAGIC.startswith(prefix):
            return None
    return position - len(decompressor.unused_data) if prefix == RECORD_MAGIC else None


def _record_length(header: re.Match) -> int | None:
    length_match = _CONTENT_LENGTH.search(header[1])
    return (
        header.end() + int(length_match[1]) + len(BLANK_LINE) if length_match else None
    )
