"""WARC 1.1 records in the format of the IIPC's "Zstandard Compression for WARC Files".

A file starts with a skippable frame containing a dictionary. Each record is compressed as a separate frame to allow
random access by offset, and the dictionary recovers most of the compression ratio lost by using separate frames.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER_FORMAT = "<II"
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14
# The dictionary trainer fails on too few samples, and only reads a prefix of each.
_MIN_SAMPLES = 16
_SAMPLE_BYTES = 128 << 10


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    fields: Mapping[str, object], payload: bytes, payload_bytes: int
) -> bytes:
    """Serialize a record with the non-null ``fields`` and an HTTP response. A revisit has an empty ``payload``."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**fields, **content_fields}.items()
        if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}\r\n{http_header}".encode() + payload + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields, keyed by lowercase name, and its payload (the content block minus any HTTP header)."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(fields.get("content-length", len(body))) :] != _BLANK_LINE
    ):
        raise ValueError("A frame does not hold exactly one WARC record.")
    block = body.removesuffix(_BLANK_LINE)
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block


def train_dictionary(
    records: Sequence[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on ``records``. Small inputs get a smaller dictionary to limit its overhead."""
    samples = [record[:_SAMPLE_BYTES] for record in records]
    dictionary_size = min(max_bytes, max(1024, sum(map(len, samples)) // 32))
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dictionary_size, samples, k=256, d=8, f=18, level=level
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that starts a file. The dictionary is stored compressed, as the spec allows."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(content)) + content
    )


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record's frame, one at a time."""
    buffer = stream.read(struct.calcsize(_SKIPPABLE_HEADER_FORMAT))
    offset = 0
    dictionary = None
    if buffer.startswith(DICTIONARY_MAGIC.to_bytes(4, "little")):
        content = stream.read(struct.unpack(_SKIPPABLE_HEADER_FORMAT, buffer)[1])
        buffer, offset = b"", len(buffer) + len(content)
        is_compressed = content.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content) if is_compressed else content
        )
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
        frame_decoder = decompressor.decompressobj()
        bytes_read = len(buffer)
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            parts.append(frame_decoder.decompress(chunk))
            bytes_read += len(chunk)
        buffer = frame_decoder.unused_data
        yield offset, bytes_read - len(buffer), b"".join(parts)
        offset += bytes_read - len(buffer)
