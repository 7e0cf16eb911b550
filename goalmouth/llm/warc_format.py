"""Encode and parse individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_CHUNK_BYTES = 1 << 14

Record = tuple[dict[str, str], bytes]


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete record."""


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding its ``Content-Length``. Headers must not contain line breaks."""
    fields = {**headers, "Content-Length": len(block)}
    header_bytes = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items()
    ).encode()
    record = b"".join([_VERSIONS[-1], header_bytes, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP) if compress else record


def find_candidate_offsets(stream: BinaryIO, size: int, compressed: bool) -> list[int]:
    """Return the offsets within the next ``size`` bytes at which a record could start.

    An uncompressed record follows a blank line, and its headers end at the next one. Parsing every
    candidate therefore never reads a header line twice, however often the magic bytes appear in a
    payload.
    """
    magic, separator = (_GZIP_MAGIC, b"") if compressed else (_PLAIN_MAGIC, _BLANK_LINE)
    start = stream.tell()
    data = stream.read(size + len(magic) - 1)
    offsets = (match.start() for match in re.finditer(re.escape(magic), data))
    return [
        start + n
        for n in offsets
        if separator.endswith(data[max(n - len(separator), 0) : n])
    ]


def read_record(stream: BinaryIO, compressed: bool, keep_block: bool = True) -> Record:
    """Read the headers and content block of the record at the current stream position.

    Header names are lowercased. The stream is left at the start of the next record.
    """
    if not compressed:
        return _read_uncompressed_record(stream, keep_block)
    member = io.BufferedReader(_GzipMember(stream), _READ_CHUNK_BYTES)
    record = _read_uncompressed_record(member, keep_block)
    if member.read(1):
        raise InvalidRecordError("a gzip member holds more than one record")
    return record


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw body of an HTTP message, or the whole block for other content types."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    separator = _END_OF_HTTP_HEADERS.search(block)
    return block[separator.end() :] if separator else b""


def _read_uncompressed_record(stream: BinaryIO, keep_block: bool) -> Record:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        raise InvalidRecordError("the version line is missing")
    headers = _read_headers(stream)
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise InvalidRecordError("the length is missing")
    remaining = int(headers["content-length"])
    chunks = []
    if not keep_block and stream.seekable():
        if stream.tell() + remaining > stream.raw.size():
            raise InvalidRecordError("the block runs past the end of the file")
        stream.seek(remaining, io.SEEK_CUR)
        remaining = 0
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        remaining -= len(chunk)
        chunks += [chunk] if keep_block else []
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise InvalidRecordError("the block does not end where its length says")
    return headers, b"".join(chunks)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated fields with commas."""
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidRecordError("a header line has no name")
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _GzipMember(io.RawIOBase):
    """Stream that decompresses one gzip member. At EOF, ``source`` is positioned just past it."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            compressed_data = inflater.unconsumed_tail or self._source.read(
                _READ_CHUNK_BYTES
            )
            try:
                data = inflater.decompress(compressed_data, len(buffer))
            except zlib.error as error:
                raise InvalidRecordError("the gzip member is damaged") from error
            if not compressed_data and not data:
                raise InvalidRecordError("the gzip member is cut off")
            if inflater.eof:
                self._source.seek(-len(inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)
