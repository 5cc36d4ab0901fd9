"""Read and write Zstandard-compressed WARC archives of web pages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from typing import Any, TypeVar
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coursemill import files
from coursemill.llm import warc_format
from coursemill.llm.frames import checkpoint_to_scratch, with_key_summary
from coursemill.llm.warc_format import (
    BLANK_LINE,
    Frame,
    WarcError,
    format_record,
    sha1_base32,
)

ARCHIVE_SUFFIX = ".warc.zst"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

# The WARC 1.1 profile URI for a revisit record whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 4 << 20

_Item = TypeVar("_Item")


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Recursively read ``*.warc.zst`` files under a path into one `RECORD_SCHEMA` row per record.

    ``offset`` and ``length`` locate the record's frame, and ``fields`` holds its headers with
    lowercase names. ``payload`` is the HTTP body, or the whole block for non-HTTP records;
    ``payload_digest`` is its Base32 SHA-1. Revisit records have their declared size and digest and
    a null payload.

    A corrupt frame, a record larger than ``max_record_bytes``, or an invalid header, length or
    digest raises `WarcError`. With ``strict=False``, a row with its location and ``error`` is
    emitted instead and reading continues. Empty archives and directories produce no rows. Each task
    holds one compressed archive in memory at a time, which Spark limits to 2 GB.
    """
    reader = spark.read.format("binaryFile")
    archives = reader.load(
        path, pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    decode = partial(_decode_archives, strict, max_record_bytes)
    return archives.select("path", "content").mapInArrow(
        decode, from_arrow_schema(RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records that refer to it. The ids are
    stored in the ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID`` headers. Records are timestamped
    with ``captured_at``, which defaults to the current time. An archive is closed once its
    uncompressed size reaches ``archive_bytes``.

    Null html becomes an empty payload, and pages are never split across records. A null url is
    written as ``about:blank``; characters not allowed in a header are percent-encoded. A null id is
    omitted and sorts first. Rows tied for the largest id all become responses with the same record
    id. Empty input produces a directory with no records. Other columns are ignored.
    """
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    payload_hash = F.sha2("payload", 256)
    payload_groups = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(payload_hash.alias("key"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_rows"))
    )
    payload_groups = checkpoint_to_scratch(
        payload_groups.where("n_rows > 1"), "equal-payloads"
    )
    rows = with_key_summary(
        rows,
        payload_hash,
        payload_groups,
        lambda summary: {"original": summary["original"]},
        F.col("page_id"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = rows.mapInArrow(
        partial(_encode_archives, date, archive_bytes, level), "file binary"
    )
    _save_as_files(archives, path)


def _save_as_files(archives: DataFrame, path: str) -> None:
    """Write one file per row with Spark's text writer, which is storage-agnostic and retry-safe.

    The writer copies bytes unchanged but appends a line separator to each row. Using an empty
    extension frame as the separator keeps the archive valid.
    """
    writer = archives.select(F.col("file").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        path, compression="none", lineSep=warc_format.EMPTY_EXTENSION_FRAME.decode()
    )
    files.rename_file_extensions(archives.sparkSession, path, ".txt", ARCHIVE_SUFFIX)


def _batch_by_size(
    sized_items: Iterable[tuple[_Item, int]], target_size: int
) -> Iterator[list[_Item]]:
    """Batch consecutive items, flushing each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _encode_archives(
    date: str, archive_bytes: int, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    records = (
        _build_page_record(date, *(value.as_py() for value in row)) for row in rows
    )
    for archive_records in _batch_by_size(
        ((record, len(record)) for record in records), archive_bytes
    ):
        yield pa.record_batch(
            {"file": [warc_format.encode_archive(archive_records, level)]}
        )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = f"sha1:{sha1_base32(payload)}"
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original_id, digest)
        fields["WARC-Refers-To-Page-ID"] = original_id
    header_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = header_template % len(payload) + BLANK_LINE
    return format_record(fields, http_header if is_revisit else http_header + payload)


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build an id that is stable across task retries and lets a revisit derive its response's id."""
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _decode_archives(
    strict: bool, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, content in (row for batch in batches for row in zip(*batch.columns)):
        to_row = partial(_frame_to_row, path.as_py(), strict)
        frames = warc_format.decode_frames(content.as_py(), max_record_bytes)
        sized_rows = (
            (to_row(frame), len(frame.content or b"") + 1024) for frame in frames
        )
        for rows in _batch_by_size(sized_rows, _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _frame_to_row(archive: str, strict: bool, frame: Frame) -> dict[str, Any]:
    location = {"archive": archive, "offset": frame.offset, "length": frame.length}
    try:
        if frame.content is None:
            raise WarcError(frame.error)
        record = warc_format.parse_record(frame.content)
    except WarcError as error:
        if strict:
            raise WarcError(f"{archive} at byte {frame.offset}: {error}") from None
        return location | {"error": str(error)}
    record_type = record.fields["warc-type"]
    url = record.fields.get("warc-target-uri")
    return location | record._asdict() | {"record_type": record_type, "url": url}
