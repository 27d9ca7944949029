"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member to allow random access by offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

VERSION_LINE = "WARC/1.1"
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 2**14


@dataclass(frozen=True)
class Record:
    """An HTTP response record: WARC headers (``fields``), HTTP headers (``http_fields``) and the ``payload``."""

    fields: Mapping[str, object]
    http_fields: Mapping[str, object]
    payload: bytes

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a single gzip member, omitting fields that are None."""
        block = _encode_header("HTTP/1.1 200 OK", self.http_fields) + self.payload
        fields = {
            **self.fields,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        return zlib.compress(
            _encode_header(VERSION_LINE, fields) + block + HEADER_TERMINATOR,
            level,
            GZIP_WBITS,
        )

    @classmethod
    def parse(cls, content: bytes) -> Record:
        """Parse a single uncompressed record, lowercasing its field names."""
        header, _, body = content.partition(HEADER_TERMINATOR)
        fields = _parse_header_fields(header)
        block_size = int(fields.get("content-length", -1))
        if not header.startswith(b"WARC/") or body[block_size:] != HEADER_TERMINATOR:
            raise ValueError("Not one whole WARC record")
        http_header, _, payload = body[:block_size].partition(HEADER_TERMINATOR)
        return cls(fields, _parse_header_fields(http_header), payload)


def read_records(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed_size, record)`` for each record, starting at the current file position."""
    offset, buffer = file.tell(), b""
    while buffer := buffer or file.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        compressed_size = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"The archive ends within the record at {offset}")
            chunks.append(decompressor.decompress(buffer))
            compressed_size += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or file.read(READ_BYTES)
        yield offset, compressed_size, Record.parse(b"".join(chunks))
        offset += compressed_size


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def _parse_header_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}
