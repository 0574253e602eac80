"""Parse and serialize WARC/1.1 records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 24
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)++\r\n")
_PARTIAL_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+[^\n]*+"
)
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


class Record(NamedTuple):
    """A parsed record: WARC headers keyed by lowercase name, HTTP header (if any) and payload."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def parse_record(record: bytes) -> Record:
    """Parse an uncompressed record."""
    raw_header, _, block = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, b"", block)
    http_head, _, payload = block.partition(_BLANK_LINE)
    return Record(headers, http_head, payload)


def _parse_record_size(data: bytes) -> int | None:
    """Return the size of the record at the start of ``data``, or None if its header is invalid."""
    length_match = (header_match := _HEADER.match(data)) and _CONTENT_LENGTH.search(
        header_match[0]
    )
    return (
        header_match.end() + int(length_match[1]) + len(_BLANK_LINE)
        if length_match
        else None
    )


class Split:
    """An archive's byte range from ``start`` to ``end``. Records may extend past ``end``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, compressed: bool):
        self._file = file
        self._start = start
        self._end = end
        self._compressed = compressed
        self._size = file.size()
        self._held = file.read_at(end - start + len(_PLAIN_MAGIC), start)

    def _read(self, offset: int, count: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset + count <= len(self._held):
            return self._held[buffer_offset : buffer_offset + count]
        return self._file.read_at(count, offset) if offset < self._size else b""

    def _inflate(self, offset: int) -> tuple[bytes, int] | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        chunk_size = 4096
        while not decompressor.eof:
            data = self._read(offset, chunk_size)
            try:
                record += decompressor.decompress(data)
            except zlib.error:
                return None
            size = _parse_record_size(record)
            is_oversized = len(record) > (size or _MAX_HEADER_BYTES)
            if not data or is_oversized or not record.startswith(_PLAIN_MAGIC):
                return None
            offset = offset + len(data)
            chunk_size = min(2 * chunk_size, 1 << 16)
        return (
            (bytes(record), offset - len(decompressor.unused_data))
            if size == len(record)
            else None
        )

    def _plain_successor(self, offset: int) -> int | None:
        count = 4096
        while (
            _PARTIAL_HEADER.fullmatch(header := self._read(offset, count))
            and count < _MAX_HEADER_BYTES
        ):
            count *= 8
        size = _parse_record_size(header)
        is_terminated = size and self._read(offset + size - 4, 4) == _BLANK_LINE
        return offset + size if is_terminated else None

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, next offset) for each candidate record, including any inside a payload."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        for match in re.finditer(re.escape(magic), self._held):
            if (offset := self._start + match.start()) >= self._end:
                return
            if not self._compressed:
                next_offset = self._plain_successor(offset)
            else:
                _, next_offset = self._inflate(offset) or (None, None)
            if next_offset:
                yield offset, next_offset

    def records(self, offset: int) -> Iterator[tuple[int, Record]]:
        """Yield records that start in this split, from ``offset`` on. Raise if one is invalid."""
        while offset < self._end:
            if self._compressed:
                record, next_offset = self._inflate(offset) or (None, None)
            elif next_offset := self._plain_successor(offset):
                record = self._read(offset, next_offset - offset)
            if not next_offset:
                raise ValueError(f"no valid WARC record at offset {offset}")
            yield offset, parse_record(record)
            offset = next_offset
