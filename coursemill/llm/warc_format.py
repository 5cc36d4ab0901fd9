"""WARC records (ISO 28500) in the Zstandard container of the IIPC's "warc.zst" specification.

An archive may begin with a skippable frame holding an optionally compressed dictionary, followed
by one frame per record. Any other skippable frame is an extension, which readers ignore.
"""

from __future__ import annotations

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Container magic numbers, and the layout of a skippable frame header: magic and length.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"

EMPTY_EXTENSION_FRAME = struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGICS[0], 0)

# Requirements that the standard places on every record.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_PATTERN = re.compile(r"\d{1,18}", re.ASCII)

BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 32 << 10
_TRAINING_RECORDS = 256
_TRAINING_RECORD_BYTES = 8 << 10

# Frames are decompressed in chunks of this size; one chunk expands to at most 128 MB.
_DECOMPRESS_CHUNK_BYTES = 4 << 10


class WarcError(ValueError):
    """Raised when an archive or a record is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with its decoded content or the decoding error."""

    offset: int
    length: int
    content: bytes | None
    error: str | None = None


class Record(NamedTuple):
    """A valid record. Field names are lowercase, and a revisit record has no payload of its own."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest in Base32, the usual encoding in web archives."""
    return b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding the block's digest and length."""
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **computed}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join([_VERSIONS[-1], *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def encode_archive(records: Sequence[bytes], level: int) -> bytes:
    """Compress records with a dictionary trained on them, or without one if there are too few."""
    step = -(-len(records) // _TRAINING_RECORDS)
    samples = [record[:_TRAINING_RECORD_BYTES] for record in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
        compressed = zstandard.compress(dictionary.as_bytes(), level)
        header = (
            struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed))
            + compressed
        )
    except zstandard.ZstdError:
        dictionary, header = None, b""
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join([header, *map(compressor.compress, records)])


def decode_frames(archive: bytes, max_record_bytes: int) -> Iterator[Frame]:
    """Decode the record frames. After a corrupt frame, resume at the next magic number."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            if archive.startswith(_FRAME_MAGIC, offset):
                content, end = _decode_frame(
                    decompressor, archive, offset, max_record_bytes
                )
                yield Frame(offset, end - offset, content)
            else:
                magic, content, end = _read_skippable_frame(archive, offset)
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_dictionary_decompressor(
                        content, max_record_bytes
                    )
        except (WarcError, zstandard.ZstdError) as error:
            end = archive.find(_FRAME_MAGIC, offset + 1)
            end = len(archive) if end < 0 else end
            yield Frame(offset, end - offset, None, str(error))
        offset = end


def _read_skippable_frame(archive: bytes, offset: int) -> tuple[int, bytes, int]:
    start = offset + struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
    if start > len(archive):
        raise WarcError("truncated frame")
    magic, length = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, archive, offset)
    if magic not in _SKIPPABLE_MAGICS:
        raise WarcError("not a Zstandard frame")
    if start + length > len(archive):
        raise WarcError("truncated frame")
    return magic, archive[start : start + length], start + length


def _create_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(_FRAME_MAGIC):
        content, _ = _decode_frame(zstandard.ZstdDecompressor(), content, 0, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    archive: bytes,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := archive[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
            raise WarcError("truncated frame")
        content += decoder.decompress(chunk)
        offset += len(chunk)
        if len(content) > max_bytes:
            raise WarcError(f"record of more than {max_bytes} bytes")
    return bytes(content), offset - len(decoder.unused_data)


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its version, required fields, length and digests."""
    header, separator, body = content.partition(BLANK_LINE)
    version, fields = _parse_headers(header, strict=True)
    if version not in _VERSIONS or not separator:
        raise WarcError("no WARC header")
    if missing := [name for name in _REQUIRED_FIELDS if not fields.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("malformed warc-date")
    length = _parse_content_length(fields)
    if length is None or body[length:] != BLANK_LINE:
        raise WarcError("content-length does not match the block")
    payload = block = body[:length]
    _verify_digest(fields, "warc-block-digest", block)
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        size = _parse_content_length(_parse_headers(http_header, strict=False)[1])
        return Record(
            fields, None, size, digest.upper() if algorithm.lower() == "sha1" else None
        )
    digest = sha1_base32(payload)
    if fields.get("warc-payload-digest") != f"sha1:{digest}":
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, len(payload), digest)


def _parse_headers(header: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Return the start line and header fields, joining folded lines and merging repeated fields."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if strict and not (name and colon):
            raise WarcError("malformed header line")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


def _parse_content_length(fields: Mapping[str, str]) -> int | None:
    raw_length = fields.get("content-length", "")
    return int(raw_length) if _LENGTH_PATTERN.fullmatch(raw_length) else None


def _verify_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    """Raise on a digest mismatch. Digests are optional, and unknown algorithms are skipped."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = digest.hex(), b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise WarcError(f"{field_name} does not match")
