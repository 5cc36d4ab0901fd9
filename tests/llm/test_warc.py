"""Tests for WARC round trips and for reading hand-built and corrupted archives."""

import struct
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard

from coursemill.llm.warc import read_archives, write_archives
from coursemill.llm.warc_format import (
    WarcError,
    decode_frames,
    parse_record,
    sha1_base32,
)
from tests.llm.support import SCHEMAS, create_df, prose, add_conflicting_columns
from tests.support.compare import assert_rows

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"WARC-Date: 2024-01-01T00:00:00Z\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def round_trip(spark, base_dir, rows, **options):
    pages_df = add_conflicting_columns(
        create_df(spark, rows, SCHEMAS["pages"]), "payload key original file"
    )
    write_archives(pages_df, str(base_dir / "out"), **options)
    return read_archives(spark, str(base_dir / "out")).selectExpr(
        "bigint(fields['warc-page-id']) AS page_id",
        "bigint(fields['warc-refers-to-page-id']) AS original",
        "*",
    )


def test_round_trip_preserves_payloads_and_writes_standard_archives(spark, tmp_path):
    rng = Random(0)
    pages = [f"<p>{prose(rng, 200)} é😀\r\n\r\nWARC/1.1\x00</p>" for _ in range(600)]
    pages.append(prose(rng, 600_000))
    rows = [
        (page_id, f"https://site.example/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    options = {
        "archive_bytes": 200_000,
        "captured_at": datetime(2024, 5, 6, tzinfo=UTC),
    }
    records_df = round_trip(spark, tmp_path, rows, **options)
    expected = [
        (page_id, url, html.encode(), sha1_base32(html.encode()))
        for page_id, url, html in rows
    ]
    assert_rows(
        records_df.select("page_id", "url", "payload", "payload_digest"), expected
    )

    first_record = records_df.where("page_id = 0").first()
    assert first_record.fields["warc-date"] == "2024-05-06T00:00:00Z"
    assert len(list(tmp_path.glob("out/*.warc.zst"))) > 3
    archive = (tmp_path / "out" / first_record.archive.rpartition("/")[2]).read_bytes()
    assert archive[:8] == struct.pack("<II", 0x184D2A5D, first_record.offset - 8)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : first_record.offset])
    )
    record_frame = archive[
        first_record.offset : first_record.offset + first_record.length
    ]
    assert pages[0].encode() in zstandard.ZstdDecompressor(dictionary).decompress(
        record_frame
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(record_frame)


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    ("least", "empty_page"), [(0, ("revisit", 5)), (1, ("response", None))]
)
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, least, empty_page
):
    rows = [
        (page_id, "https://a.example/é b\r\nX: y", "same")
        for page_id in (1, None, 3, 3)
    ]
    rows += [(4, None, None), (5, "", "")]
    records_df = round_trip(spark, tmp_path, rows, min_revisit_bytes=least)
    expected = [
        (1, 4, "revisit", 3),
        (None, 4, "revisit", 3),
        *[(3, 4, "response", None)] * 2,
    ]
    expected += [(4, 0, *empty_page), (5, 0, "response", None)]
    assert_rows(
        records_df.select("page_id", "payload_bytes", "record_type", "original"),
        expected,
    )
    by_id = {row.page_id: row for row in records_df.collect()}
    assert by_id[1].fields["warc-refers-to"] == by_id[3].fields["warc-record-id"]
    assert (by_id[1].payload, by_id[1].payload_digest) == (
        None,
        by_id[3].payload_digest,
    )
    assert by_id[1].url == "https://a.example/%C3%A9%20b%0D%0AX:%20y"
    assert by_id[4].url == "about:blank"


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).collect() == []


@pytest.mark.parametrize("packed", [bytes, zstandard.compress])
def test_decoder_accepts_raw_or_compressed_dictionary_and_skips_extension_frames(
    packed,
):
    samples = [RECORD + prose(Random(seed), 50).encode() for seed in range(100)]
    dictionary = zstandard.train_dictionary(2_000, samples)
    record_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = make_skippable_frame(0x184D2A5D, packed(dictionary.as_bytes()))
    frames = decode_frames(
        dictionary_frame
        + record_frame
        + make_skippable_frame(0x184D2A53, b"x")
        + record_frame,
        10_000,
    )
    assert [frame.content for frame in frames] == [RECORD, RECORD]
    record = parse_record(RECORD)
    assert (record.payload, record.fields["note"]) == (b"hello", "folded line")


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "no WARC header"),
        (b"WARC-Record-ID", b"Other", "missing warc-record-id"),
        (b"Note:", b"Note", "malformed header"),
        (b"2024-01-01T", b"yesterday ", "malformed warc-date"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: 50", "content-length"),
        (b"Length: 5", b"Length: -5", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length"),
        (b"hello", b"jello", "warc-block-digest"),
    ],
)
def test_rejects_malformed_record(right, wrong, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(RECORD.replace(right, wrong))


def test_corruption_raises_in_strict_mode_and_is_reported_in_lenient_mode(
    spark, tmp_path
):
    valid_frame = zstandard.compress(RECORD)
    oversized_frame = zstandard.compress(bytes(5_000))
    parts = [
        valid_frame,
        b"not a frame at all",
        valid_frame,
        oversized_frame,
        valid_frame,
        valid_frame[:-4],
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    with pytest.raises(
        Exception, match=f"damaged.warc.zst at byte {len(valid_frame)}: not a Zstandard"
    ):
        read_archives(spark, str(tmp_path)).collect()
    rows = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=1_000
    ).collect()
    assert [row.length for row in rows] == [len(part) for part in parts]
    assert [row.payload for row in rows] == [b"hello", None] * 3
    expected_errors = [
        "not a Zstandard frame",
        "record of more than 1000 bytes",
        "truncated frame",
    ]
    assert [row.error for row in rows[1::2]] == expected_errors
