"""Encode and decode WARC records (ISO 28500) and their Zstandard frames. Runs in :mod:`tallylake.llm.warc` tasks."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers for a Zstandard frame, the skippable frame containing the dictionary, and any skippable frame.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_FRAME_MAGICS = {
    struct.pack("<I", magic) for magic in range(0x184D2A50, 0x184D2A60)
}

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_WITH_TARGET = {
    "response",
    "request",
    "resource",
    "revisit",
    "conversion",
    "continuation",
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")

_DICTIONARY_BYTES = 32 << 10
_READ_BYTES = 4 << 10
# Spark limits a single value to just under 2 GiB.
_MAX_RECORD_BYTES = (1 << 31) - (1 << 20)


class CorruptRecordError(ValueError):
    """Raised when a frame does not contain exactly one valid record."""


def base32_sha1(content: bytes) -> str:
    """Return the base32 SHA-1 digest commonly used in web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the headers. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records. Return the leading dictionary frame and a compressor that uses it.

    If there are too few samples to train on, the frame is empty and the compressor uses no dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    content = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = _DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(content)) + content
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Yield each frame's ``offset`` and ``length`` with either its record's fields or an ``error``.

    If a frame cannot be decoded, reading resumes at the next one.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    file_size = file.seek(0, io.SEEK_END)
    while frame_header := _read_at(file, offset, 8):
        fields, end = None, None
        try:
            if frame_header[:4] in _SKIPPABLE_FRAME_MAGICS and len(frame_header) == 8:
                size = int.from_bytes(frame_header[4:], "little")
                if offset + 8 + size > file_size:
                    raise CorruptRecordError(
                        "the archive ends inside a skippable frame"
                    )
                end = offset + 8 + size
                if offset == 0 and frame_header[:4] == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _make_decompressor(_read_at(file, 8, size))
            else:
                record, end = _decode_frame(file, offset, decompressor)
                fields = parse_record(record)
        except (CorruptRecordError, zstandard.ZstdError) as error:
            fields, end = {"error": str(error)}, end or _find_next_frame(file, offset)
        if fields:
            yield {"offset": offset, "length": end - offset, **fields}
        offset = end


def parse_record(record: bytes) -> dict:
    """Validate a record's headers, length and digests, and return its fields.

    The payload of an HTTP message is its body. A revisit record has no payload and reports the length and digest
    of the original payload instead.
    """
    head, _, rest = record.partition(_BLANK_LINE)
    version, headers, malformed = _parse_head(head)
    if version not in _VERSIONS or malformed:
        raise CorruptRecordError("the record does not start with a WARC header")
    for name, pattern in _REQUIRED_HEADERS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise CorruptRecordError(f"{name} is missing or malformed")
    if headers["warc-type"] in _TYPES_WITH_TARGET and not headers.get(
        "warc-target-uri"
    ):
        raise CorruptRecordError("warc-target-uri is missing")
    if len(rest) != int(headers["content-length"]) + len(
        _BLANK_LINE
    ) or not rest.endswith(_BLANK_LINE):
        raise CorruptRecordError(
            "the block does not have the length that content-length states"
        )
    payload = rest[: -len(_BLANK_LINE)]
    http_headers = {}
    _check_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_head(http_head)[1]

    if headers["warc-type"] == "revisit":
        length_match = _REQUIRED_HEADERS["content-length"].fullmatch(
            http_headers.get("content-length", "")
        )
        payload = None
        length = int(length_match[0]) if length_match else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        length = len(payload)
        digest = base32_sha1(payload)
        # Skip transfer-encoded, truncated and segmented records: their digest may cover the decoded or full body.
        if (
            "transfer-encoding" not in http_headers
            and not {"warc-truncated", "warc-segment-number"} & headers.keys()
        ):
            _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_head(head: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the start line, the headers keyed by lowercase name, and whether any header line is malformed."""
    start_line, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
        "\r\n"
    )
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    return start_line, headers, not all(name and colon for name, colon, _ in fields)


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(f"the content does not match {name}")


def _make_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(_FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_frame(
    file: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    frame = decompressor.decompressobj()
    content = bytearray()
    file.seek(offset)
    while not frame.eof:
        if not (chunk := file.read(_READ_BYTES)):
            raise CorruptRecordError("the archive ends inside a frame")
        content += frame.decompress(chunk)
        offset += len(chunk)
        if len(content) > _MAX_RECORD_BYTES:
            raise CorruptRecordError("the record is larger than a column value can be")
    return bytes(content), offset - len(frame.unused_data)


def _find_next_frame(file: BinaryIO, offset: int) -> int:
    """Return the position of the next frame magic number after ``offset`` (possibly a false positive), or EOF."""
    offset += 1
    while True:
        chunk = _read_at(file, offset, _READ_BYTES)
        if (index := chunk.find(_FRAME_MAGIC)) >= 0:
            return offset + index
        if len(chunk) < _READ_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(_FRAME_MAGIC) + 1


def _read_at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)
