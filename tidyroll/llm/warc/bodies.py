"""Decode the HTTP content and transfer encodings of payloads, which crawlers store as received."""

import re
import zlib
from collections.abc import Mapping

# Guard against decompression bombs: a few kilobytes can expand to gigabytes and exhaust a task's memory.
MAX_BODY_BYTES = 256 << 20

_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_ZLIB_OR_GZIP = 32 + zlib.MAX_WBITS
_BARE_DEFLATE = -zlib.MAX_WBITS
_COMPRESSIONS = ("deflate", "gzip", "x-gzip")


def decode_body(
    payload: bytes, http_headers: Mapping[str, str], max_bytes: int = MAX_BODY_BYTES
) -> bytes | None:
    """Return the decoded payload, or `None` if it has an unknown encoding, is corrupt or decompresses beyond `max_bytes`."""
    encodings = f"{http_headers.get('content-encoding', '')} {http_headers.get('transfer-encoding', '')}"
    body = payload
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        # A record without a payload, such as a revisit, still lists the encodings of the original response.
        if not body:
            break
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in _COMPRESSIONS:
            decompressed = _decompress(body, _ZLIB_OR_GZIP, max_bytes)
            body = (
                _decompress(body, _BARE_DEFLATE, max_bytes)
                if decompressed is None and encoding == "deflate"
                else decompressed
            )
        elif encoding != "identity":
            return None
    return body


def _decode_chunked(data: bytes) -> bytes | None:
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(data, offset):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if data[end : (offset := end + 2)] != b"\r\n":
            break
        chunks.append(data[start:end])
    return None


def _decompress(data: bytes, wbits: int, max_bytes: int) -> bytes | None:
    body = bytearray()
    while data:
        decompressor = zlib.decompressobj(wbits)
        try:
            body += decompressor.decompress(data, max_bytes + 1 - len(body))
        except zlib.error:
            return None
        if not decompressor.eof or len(body) > max_bytes:
            return None
        data = decompressor.unused_data
    return bytes(body)
