"""Read and write WARC 1.1 records, either uncompressed or as one gzip member per record.

Like common crawlers, this module stores the length of each member in the gzip extra field ``sl``.
A reader can then skip an unwanted record by seeking past it after decompressing only the record
header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from email.message import Message
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

HTTP_RESPONSE = "application/http;msgtype=response"

_BLANK_LINE = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_UNSAFE_FIELD_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]|\A | \Z")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)(?:[; \t][^\n]*)?\r?\n")

# A gzip header with no timestamp, up to the two lengths stored in its extra field.
_GZIP_MAGIC = b"\x1f\x8b"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER_PREFIX = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + _SKIP_FIELD
_FEXTRA_FLAG = 0x04
_UINT32_PAIR = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + _UINT32_PAIR.size

_HEADER_STEP, _BLOCK_STEP = 1 << 10, 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive violates the WARC format or is inconsistent with its headers."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, prefixed with ``sha1:``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields.

    Control characters and a leading or trailing space in field values are percent-encoded.
    """
    lines = (
        f"\r\n{name}: {_UNSAFE_FIELD_CHAR_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    )
    return b"".join(
        [b"WARC/1.1", "".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def compress_gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member that stores its compressed and uncompressed lengths."""
    body = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    lengths = _UINT32_PAIR.pack(
        _MEMBER_HEADER_BYTES + len(body) + _UINT32_PAIR.size, len(record)
    )
    return (
        _MEMBER_HEADER_PREFIX
        + lengths
        + body
        + _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    )


class _UncompressedReader:
    """Reads the bytes of an uncompressed record."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        self._offset, self.read = offset, file.read

    def end(self, length: int) -> int:
        """Return the offset of the next record, given this record's ``length`` in bytes."""
        return self._offset + length


class _GzipMemberReader:
    """Reads a gzip member, decompressing only as much as is requested."""

    def __init__(self, file: BinaryIO, offset: int, header: bytes) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._inflated, self._stated_end = 0, None
        prefix = header[: len(_MEMBER_HEADER_PREFIX)]
        lengths = header[len(_MEMBER_HEADER_PREFIX) :]
        is_complete = len(lengths) == _UINT32_PAIR.size
        if is_complete and prefix[3] & _FEXTRA_FLAG and prefix.endswith(_SKIP_FIELD):
            self._stated_end = offset + max(
                _UINT32_PAIR.unpack(lengths)[0], len(header)
            )

    def read(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` decompressed bytes, or ``b""`` at the end of the member."""
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(max_bytes, 1 << 14)
            )
            if data := self._inflater.decompress(compressed, max_bytes):
                self._inflated += len(data)
                return data
            if not compressed and not self._inflater.eof:
                raise CorruptArchiveError("the file ends inside a gzip member")
        return b""

    def end(self, length: int) -> int:
        """Return the offset of the next member.

        If the gzip header declares no length, the rest of the member is decompressed and discarded.
        """
        if self._stated_end is not None:
            return self._stated_end
        while self.read(_BLOCK_STEP):
            if self._inflated > length:
                raise CorruptArchiveError("a gzip member holds more than one record")
        return self._file.tell() - len(self._inflater.unused_data)


class Record:
    """A WARC record whose header is parsed eagerly into ``fields``, keyed by lowercase name.

    The block is read lazily and can only be loaded before the next record is requested.
    """

    def __init__(self, file: BinaryIO, offset: int) -> None:
        file.seek(offset)
        prefix = file.read(_MEMBER_HEADER_BYTES)
        file.seek(offset)
        is_gzip = prefix.startswith(_GZIP_MAGIC)
        self._source = (
            _GzipMemberReader(file, offset, prefix)
            if is_gzip
            else _UncompressedReader(file, offset)
        )
        data = self._source.read(_HEADER_STEP)
        if not data.startswith(b"WARC/"):
            raise CorruptArchiveError("no record starts here")
        while _BLANK_LINE not in data[-_HEADER_STEP - len(_BLANK_LINE) :]:
            data += self._more(_HEADER_STEP)
        header, _, self._read_ahead = data.partition(_BLANK_LINE)
        self.offset, self.fields = offset, _fields(header)
        if not self.fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("the record states no length")
        self._block_bytes = int(self.fields["content-length"])
        self._length = len(header) + self._block_bytes + 2 * len(_BLANK_LINE)

    def end(self) -> int:
        """Return the offset of the next record."""
        return self._source.end(self._length)

    @cached_property
    def block(self) -> bytes:
        """The content block that follows the record header."""
        parts = [self._read_ahead]
        remaining = self._block_bytes - len(self._read_ahead)
        while remaining > 0:
            parts.append(self._more(min(remaining, _BLOCK_STEP)))
            remaining -= len(parts[-1])
        return b"".join(parts)[: self._block_bytes]

    @property
    def http_status(self) -> int | None:
        """The HTTP status code, or ``None`` if the block is not an HTTP response."""
        match = re.match(rb"HTTP/\S+ +(\d{3})", self._message[0])
        return int(match[1]) if match else None

    @cached_property
    def http_fields(self) -> dict[str, str]:
        """The HTTP headers, or an empty dict if the block is not an HTTP message."""
        return _fields(self._message[0])

    @cached_property
    def payload(self) -> bytes:
        """The HTTP body with chunked transfer encoding removed, or the whole block if not HTTP."""
        is_chunked = "chunked" in self.http_fields.get("transfer-encoding", "").lower()
        return (
            _decode_chunked_body(self._message[1]) if is_chunked else self._message[1]
        )

    @property
    def text(self) -> str | None:
        """The payload decoded using its declared content encoding and charset.

        ``None`` if decompression fails. An unknown charset falls back to UTF-8, and invalid bytes
        are replaced with U+FFFD.
        """
        data, media_type = self.payload, Message()
        if self.http_fields.get("content-encoding", "identity").lower() != "identity":
            try:
                data = zlib.decompress(data, 32 + zlib.MAX_WBITS)
            except zlib.error:
                return None
        media_type["Content-Type"] = (self.http_fields or self.fields).get(
            "content-type", ""
        )
        try:
            return data.decode(media_type.get_content_charset("utf-8"), "replace")
        except (LookupError, ValueError):
            return data.decode(errors="replace")

    def verify(self) -> None:
        """Raise if the payload fails its SHA-1 check. Skips revisit and truncated records."""
        expected = self.fields.get("warc-payload-digest", "")
        is_complete = (
            self.fields.get("warc-type") != "revisit"
            and "warc-truncated" not in self.fields
        )
        if (
            is_complete
            and expected.startswith("sha1:")
            and payload_digest(self.payload) != expected
        ):
            raise CorruptArchiveError("the payload does not match its digest")

    @cached_property
    def _message(self) -> tuple[bytes, bytes]:
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        head, *body = _HEADER_END_PATTERN.split(self.block, maxsplit=1)
        return head, b"".join(body)

    def _more(self, max_bytes: int) -> bytes:
        if data := self._source.read(max_bytes):
            return data
        raise CorruptArchiveError("the record is cut off")


def read_records(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records in ``[start, stop)``. Each offset must be a record boundary or EOF."""
    while start < stop:
        yield (record := Record(file, start))
        start = record.end()
    if start > stop:
        raise CorruptArchiveError("the record is cut off")


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, joining repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\n"
    )[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    A body without chunks is returned unchanged, because some crawlers decode it but keep the
    ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while (match := _CHUNK_SIZE_PATTERN.match(body, position)) and (
        size := int(match[1], 16)
    ):
        position = min(match.end() + size, len(body))
        chunks.append(body[match.end() : position])
    return b"".join(chunks) if chunks or match else body
