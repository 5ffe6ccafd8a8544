"""WARC records (ISO 28500) in Zstandard files: a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable frame that holds the dictionary, and for the dictionary itself.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
_RUN_LENGTH_BLOCK = 1
_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")

# Fields required in every record, and additional fields required per record type.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised for an invalid frame or record. The message is a short error code."""


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 of ``content``, formatted as a WARC digest value."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _check_digest(digest_field: str | None, content: bytes, error_code: str) -> None:
    algorithm, _, expected = (digest_field or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        encodings = actual.hex(), base64.b32encode(actual).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encodings:
            raise ArchiveError(error_code)


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [_VERSIONS[-1], *(f"{name}: {value}" for name, value in all_fields.items())]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def _parse_header_lines(header: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    return start_line, [line.partition(":") for line in lines]


def _headers_to_dict(lines: list[tuple[str, str, str]]) -> dict[str, str]:
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Validate a record and return (WARC fields, HTTP fields, payload), lowercasing field names."""
    header, separator, body = record.partition(_BLANK_LINE)
    version, lines = _parse_header_lines(header)
    fields = _headers_to_dict(lines)
    if version not in _VERSIONS:
        raise ArchiveError("unknown_version")
    if not separator or not all(
        name and colon and " " not in name for name, colon, _ in lines
    ):
        raise ArchiveError("malformed_header")
    names = [name.lower() for name, _, _ in lines]
    for name in _REQUIRED_FIELDS + _REQUIRED_BY_TYPE.get(fields.get("warc-type"), ()):
        if names.count(name) != 1:
            raise ArchiveError(
                f"{'repeated' if name in names else 'missing'}_field:{name}"
            )
    try:
        datetime.fromisoformat(fields["warc-date"])
    except ValueError:
        raise ArchiveError("malformed_date") from None
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise ArchiveError("malformed_length")
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ArchiveError("wrong_length")

    http_fields, payload = {}, body[:length]
    _check_digest(fields.get("warc-block-digest"), payload, "wrong_block_digest")
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(_BLANK_LINE)
        http_fields = _headers_to_dict(_parse_header_lines(header)[1])
    # For partial, revisit or transfer-encoded records, the digest may not match the stored bytes.
    partial = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if not (
        partial
        or fields["warc-type"] == "revisit"
        or "transfer-encoding" in http_fields
    ):
        _check_digest(
            fields.get("warc-payload-digest"), payload, "wrong_payload_digest"
        )
    return fields, http_fields, payload


def compress(records: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Yield compressed frames, training a dictionary on the first records if there are enough."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(_DICTIONARY_BYTES, sample_bytes // 8), samples, k=256, d=8
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        yield DICTIONARY_FRAME_MAGIC + struct.pack(
            "<I", len(compressed_dict)
        ) + compressed_dict
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(samples, records))


class FrameReader:
    """Streaming archive reader that buffers one frame of at most ``max_bytes`` at a time."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream, self._max_bytes = stream, max_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        """Yield each record frame, setting ``offset`` to the start of the current frame."""
        while True:
            self.offset = self._stream.tell()
            magic = self._stream.read(4)
            if magic == zstandard.FRAME_HEADER:
                yield self._rest_of_frame(magic)
            elif (
                magic[1:] == DICTIONARY_FRAME_MAGIC[1:]
                and magic[0] >> 4 == DICTIONARY_FRAME_MAGIC[0] >> 4
            ):
                skippable_data = self._read(*struct.unpack("<I", self._read(4)))
                if magic == DICTIONARY_FRAME_MAGIC:
                    self._load_dictionary(skippable_data)
            elif magic:
                raise ArchiveError("not_a_frame")
            else:
                return

    def decompress(self, frame: bytes) -> bytes:
        try:
            if zstandard.frame_content_size(frame) > self._max_bytes:
                raise ArchiveError("record_too_large")
            return self._decompressor.decompress(frame, max_output_size=self._max_bytes)
        except zstandard.ZstdError:
            raise ArchiveError("corrupt_frame") from None

    def _read(self, size: int, buffered_bytes: int = 0) -> bytes:
        if buffered_bytes + size > self._max_bytes:
            raise ArchiveError("frame_too_large")
        if len(content := self._stream.read(size)) < size:
            raise ArchiveError("truncated")
        return content

    def _rest_of_frame(self, magic: bytes) -> bytes:
        """Read a frame using its block headers (RFC 8878), isolating corrupt content to it."""
        frame = bytearray(magic + self._read(1))
        has_checksum = frame[4] & 4
        frame += self._read(zstandard.frame_header_size(frame) - len(frame))
        is_last = False
        while not is_last:
            frame += self._read(3)
            header = int.from_bytes(frame[-3:], "little")
            is_last = header & 1
            block_type = (header >> 1) & 3
            block_size = header >> 3
            frame += self._read(
                1 if block_type == _RUN_LENGTH_BLOCK else block_size, len(frame)
            )
        return bytes(frame + self._read(4 if has_checksum else 0))

    def _load_dictionary(self, content: bytes) -> None:
        self._decompressor = zstandard.ZstdDecompressor()
        try:
            if not content.startswith(_DICTIONARY_MAGIC):
                content = self.decompress(content)
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_FULLDICT
            )
            self._decompressor = zstandard.ZstdDecompressor(dictionary)
        except (ArchiveError, zstandard.ZstdError):
            raise ArchiveError("corrupt_dictionary") from None
