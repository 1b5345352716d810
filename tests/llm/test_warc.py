"""Tests for WARC reading and writing: exact round trips, hand-built archives and simulated corruption."""

import base64
import hashlib
import io
import random
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext

from tallylake.llm.corpus import read_table
from tallylake.llm.warc import archived_pages, read_warc, write_warc
from tallylake.llm.warc_records import read_records
from tallylake.runtime.actions import create_local_df
from tests.llm.support import FORCE_SHUFFLE_CONF, random_words, with_clashing_columns
from tests.support import assert_rows, sample_data_dir, session_settings

_PAGE_SCHEMA = "page_id bigint, url string, html string"
_DICTIONARY = zstandard.ZstdCompressionDict(
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\n" * 4
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record(block: bytes) -> bytes:
    header = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nwarc-date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI:\r\n http://a.example/\r\nWARC-Block-Digest: sha1:{_digest(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def _compress_frame(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(
        dict_data=_DICTIONARY, write_checksum=True
    ).compress(record)


def _make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _read_frames(
    *frames: bytes, dictionary: bytes = _DICTIONARY.as_bytes()
) -> list[bytes | str]:
    archive = io.BytesIO(
        _make_skippable_frame(0x184D2A5D, dictionary) + b"".join(frames)
    )
    return [
        record.get("error") or record["payload"] for record in read_records(archive)
    ]


def test_round_trip_preserves_sample_page_sizes_and_digests(spark):
    data_dir = sample_data_dir("sf0.01")
    payloads = {
        row.page_id: row.html.encode()
        for row in read_table(spark, data_dir, "pages").collect()
    }
    expected = [
        (page_id, len(payload), _digest(payload), "response", None)
        for page_id, payload in payloads.items()
    ]
    assert_rows(archived_pages(spark, data_dir), expected)


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    header_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    long_text = "x" * 5_000_000
    pages = [
        (5, "u", header_like_text),
        (3, "a b\r\nX: y", header_like_text),
        (3, "a b\r\nX: y", header_like_text),
        (None, "u", header_like_text),
    ]
    pages += [(7, None, None), (8, "", ""), (9, "u", long_text)]
    with_clashing_columns(create_local_df(spark, pages, _PAGE_SCHEMA)).repartition(
        3
    ).write.parquet(f"{tmp_path}/pages.parquet")
    size_and_digest = {
        text: (len(text.encode()), _digest(text.encode()))
        for text in (header_like_text, "", long_text)
    }
    expected = [
        (page_id, *size_and_digest[header_like_text], "response", None)
        for page_id in (3, 3, None)
    ]
    expected += [
        (5, *size_and_digest[header_like_text], "revisit", 3),
        (9, *size_and_digest[long_text], "response", None),
    ]
    expected += [
        (7, *size_and_digest[""], "response", None),
        (8, *size_and_digest[""], "revisit", 7),
    ]
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        assert_rows(archived_pages(spark, str(tmp_path)), expected)


def test_revisit_references_original_record_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = [(1, "u1", "ab"), (2, "u2", "ab"), (3, "u3", "abc"), (4, "u4", "abc")]
    write_warc(
        create_local_df(spark, pages, _PAGE_SCHEMA), str(tmp_path), revisit_from=3
    )
    records = {row.url: row for row in read_warc(spark, str(tmp_path)).collect()}
    assert [records[url].payload for url in ("u1", "u2", "u3", "u4")] == [
        b"ab",
        b"ab",
        b"abc",
        None,
    ]
    assert records["u4"].headers["warc-refers-to"] == records["u3"].record_id
    with pytest.raises(FileExistsError):
        write_warc(create_local_df(spark, pages, _PAGE_SCHEMA), str(tmp_path))


def test_retried_task_writes_one_archive_with_independently_decodable_frames(
    spark, tmp_path
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost.")

    pages = [
        (page_id, f"u{page_id}", " ".join(random_words(random.Random(page_id), 900)))
        for page_id in range(200)
    ]
    flaky_df = (
        create_local_df(spark, pages, _PAGE_SCHEMA)
        .coalesce(1)
        .mapInArrow(fail_once, _PAGE_SCHEMA)
    )
    (archive,) = write_warc(flaky_df, str(tmp_path), revisit_from=None).collect()
    content = Path(archive.path.removeprefix("file:")).read_bytes()
    magic, size = struct.unpack("<II", content[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    records = read_warc(spark, str(tmp_path)).collect()
    assert (magic, archive.records) == (0x184D2A5D, 200)
    assert_rows(
        [(row.url, row.payload.decode()) for row in records],
        [page[1:] for page in pages],
    )
    for row in records:
        assert decompressor.decompress(content[row.offset :][: row.length]).endswith(
            row.payload + b"\r\n\r\n"
        )


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    assert write_warc(create_local_df(spark, [], _PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_reader_accepts_raw_compressed_or_missing_dictionary_and_ignores_other_skippable_frames():
    frames = [
        _compress_frame(_make_record(b"one")),
        _make_skippable_frame(0x184D2A50, b"extension"),
        _compress_frame(_make_record(b"two")),
    ]
    assert (
        _read_frames(*frames)
        == _read_frames(*frames, dictionary=zstandard.compress(_DICTIONARY.as_bytes()))
        == [b"one", b"two"]
    )
    (record,) = read_records(io.BytesIO(zstandard.compress(_make_record(b"one"))))
    assert (record["url"], record["payload"]) == ("http://a.example/", b"one")


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "WARC header"),
        (b"WARC-Type: resource", b"no colon", "WARC header"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"2020-01-02", b"yesterday", "warc-date"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri"),
        (b"Length: 5", b"Length: 4", "length"),
        (b"Length: 5", b"Length: -5", "content-length"),
        (b"block\r\n\r\n", b"block\r\n\r\nWARC/1.0", "length"),
        (b"\nblock", b"\nblack", "warc-block-digest"),
    ],
)
def test_invalid_record_is_reported_without_affecting_next_record(old, new, complaint):
    error, payload = _read_frames(
        _compress_frame(_make_record(b"block").replace(old, new)),
        _compress_frame(_make_record(b"next")),
    )
    assert complaint in error and payload == b"next"


def test_reader_recovers_from_corrupt_frames_and_reports_truncation():
    valid_frame = _compress_frame(_make_record(b"good"))
    corrupt_frame = (
        valid_frame[:-6] + bytes([valid_frame[-6] ^ 0xFF]) + valid_frame[-5:]
    )
    results = _read_frames(
        valid_frame,
        corrupt_frame,
        valid_frame,
        b"stray bytes",
        valid_frame,
        valid_frame[:-9],
    )
    assert [isinstance(entry, str) for entry in results] == [False, True] * 3
    assert "ends inside" in results[-1]
    assert (
        "ends inside"
        in _read_frames(_make_skippable_frame(0x184D2A51, b"cut short")[:-2])[0]
    )
