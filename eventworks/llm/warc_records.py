"""Encode and parse a single WARC record (ISO 28500), either uncompressed or as its own gzip member."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from io import BytesIO
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_WRAPPER = 16 + zlib.MAX_WBITS
INFLATE_STEP_BYTES = 8192

_VERSION = re.compile(rb"WARC/\d\.\d\d?\r\n")
_FIELD = re.compile(rb"([!#-'*+.^-`|~\w-]+):(.*)\r\n", re.DOTALL)


def encode(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )
    return zlib.compress(record, level=1, wbits=GZIP_WRAPPER) if compress else record


def next_record_offset(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the next record's offset, or None if no record can start at ``offset``. Does not buffer the content block."""
    stream.seek(offset)
    if compressed:
        prefix = _inflate(stream, keep_bytes=len(PLAIN_MAGIC))
        return stream.tell() if prefix and prefix.startswith(PLAIN_MAGIC) else None
    fields = _read_header(stream)
    if (
        fields is None
        or (block_end := stream.tell() + int(fields["content-length"])) > file_size
    ):
        return None
    stream.seek(block_end)
    return stream.tell() if stream.read(len(BLANK_LINE)) == BLANK_LINE else None


def read(stream: BinaryIO, compressed: bool) -> tuple[dict[str, str], bytes] | None:
    """Return the fields (keyed by lowercase name) and block of the record at the current position, or None if corrupt."""
    source = BytesIO(_inflate(stream) or b"") if compressed else stream
    fields = _read_header(source)
    if fields is None:
        return None
    block = source.read(int(fields["content-length"]))
    trailer = source.read() if compressed else source.read(len(BLANK_LINE))
    return (fields, block) if trailer == BLANK_LINE else None


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the undecoded body if the block is an HTTP message, otherwise the entire block."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return block.partition(BLANK_LINE)[2] if is_http else block


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    if not _VERSION.fullmatch(stream.readline(16)):
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode("utf-8", "replace")
        elif field_match := _FIELD.fullmatch(line):
            name = field_match[1].decode().lower()
            value = field_match[2].strip().decode("utf-8", "replace")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _inflate(stream: BinaryIO, keep_bytes: float = float("inf")) -> bytes | None:
    """Decompress the current gzip member, keeping at least its first ``keep_bytes``, and seek to the member's end."""
    decompressor = zlib.decompressobj(GZIP_WRAPPER)
    output = bytearray()
    while not decompressor.eof:
        if not (chunk := stream.read(INFLATE_STEP_BYTES)):
            return None
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if len(output) < keep_bytes:
            output += decompressed
    stream.seek(stream.tell() - len(decompressor.unused_data))
    return bytes(output)
