"""Encode and parse WARC records, either uncompressed or with one gzip member per record.

Members written here store their length in the gzip extra field `sl`, as the standard suggests.
This lets a reader skip a record without decompressing more than its header.
"""

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# Header of a gzip member with an extra field: magic, method, flags, mtime, extra flags, OS.
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_HAS_EXTRA_FIELD = 0x04
# A 12-byte extra field with an 8-byte `sl` value: the member length and the uncompressed record length.
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_PAIR, _PAIR_BYTES = "<II", 8
_LENGTHS_OFFSET = len(_GZIP_START) + len(_SKIP_FIELD)
_END_OF_HEADER = _END_OF_RECORD = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES, _HEADER_BUFFER_BYTES = 8192, 768


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


class Record:
    """A WARC record with parsed headers. Its payload is only readable until the next record is requested.

    `fields` holds the WARC headers and `http_fields` any HTTP headers, both keyed by lowercase name.
    """

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset, self._stream = offset, stream
        version, self.fields, header_bytes = _read_header(stream, _MAX_LINE_BYTES)
        length = self.fields.get("content-length", "")
        if not version.startswith("WARC/") or not length.isdecimal():
            raise CorruptArchiveError(f"no WARC header at byte {offset}")
        self.length = self._payload_bytes = int(length)
        self.stored_bytes = header_bytes + self.length + len(_END_OF_RECORD)
        self.http_status, self.http_fields = None, {}
        if self.fields.get("content-type", "").startswith("application/http"):
            first_line, self.http_fields, http_bytes = _read_header(stream, self.length)
            status = first_line.partition(" ")[2][:3]
            self.http_status = (
                int(status)
                if first_line.startswith("HTTP/") and status.isdecimal()
                else None
            )
            self._payload_bytes -= http_bytes

    def payload(self) -> bytes:
        """Read the raw content block, excluding any HTTP headers."""
        remaining = self._stream.read(self._payload_bytes + len(_END_OF_RECORD))
        if remaining[self._payload_bytes :] != _END_OF_RECORD:
            raise CorruptArchiveError(
                f"the record at byte {self.offset} does not end where it says"
            )
        return remaining[: self._payload_bytes]


def encode_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member. Line breaks in header fields are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join([header.encode(), _END_OF_HEADER, block, _END_OF_RECORD])
    deflater = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = deflater.compress(record) + deflater.flush()
    lengths = struct.pack(
        _PAIR, _LENGTHS_OFFSET + 2 * _PAIR_BYTES + len(body), len(record)
    )
    return b"".join(
        [
            _GZIP_START,
            _SKIP_FIELD,
            lengths,
            body,
            struct.pack(_PAIR, zlib.crc32(record), len(record)),
        ]
    )


def scan_records(file: BinaryIO, size: int) -> Iterator[Record]:
    """Yield the records of a seekable archive of `size` bytes. Payloads are read on demand."""
    offset = 0
    while offset < size:
        file.seek(offset)
        prefix = file.read(_LENGTHS_OFFSET + _PAIR_BYTES)
        file.seek(offset)
        if prefix.startswith(_GZIP_MAGIC):
            member = _GzipMember(file)
            yield Record(io.BufferedReader(member, _HEADER_BUFFER_BYTES), offset)
            offset += _parse_member_length(prefix) or member.end() - offset
        else:
            yield (record := Record(file, offset))
            offset += record.stored_bytes
    if offset > size:
        raise CorruptArchiveError("the last record is cut short")


def _parse_member_length(prefix: bytes) -> int | None:
    if (
        prefix[3] & _HAS_EXTRA_FIELD
        and prefix[len(_GZIP_START) : _LENGTHS_OFFSET] == _SKIP_FIELD
    ):
        return struct.unpack_from(_PAIR, prefix, _LENGTHS_OFFSET)[0]
    return None


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[str, dict[str, str], int]:
    """Read up to a blank line and return the first line, the `name: value` fields and the byte count."""
    first_line = stream.readline(max_bytes)
    fields, name, bytes_read = {}, "", len(first_line)
    while True:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return first_line.decode(errors="replace"), fields, bytes_read
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t")


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise CorruptArchiveError("the last record is cut short")
        return 0

    def end(self) -> int:
        """Decompress and discard the rest of this member, then return the offset of the next one."""
        discard_buffer = bytearray(_READ_BYTES)
        while self.readinto(discard_buffer):
            pass
        return self._file.tell() - len(self._inflater.unused_data)
