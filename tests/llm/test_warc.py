"""Round-trip tests for WARC archives across split sizes. All pages and corrupted data are synthetic."""

import gzip
import hashlib
import io
import random

import pytest

from draftlens.llm.warc import page_inventory, read_warc, write_warc
from draftlens.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    pack_record,
    read_records_in_range,
)
from tests.llm.corpora import sort_rows, make_prose, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def read_blocks_by_split(archive, split_bytes):
    file, size = io.BytesIO(archive), len(archive)
    return [
        record.block
        for start in range(0, size, split_bytes)
        for record in read_records_in_range(
            file, start, min(start + split_bytes, size), size
        )
    ]


def uncompressed_member(block):
    return gzip.compress(
        gzip.decompress(pack_record({"WARC-Type": "resource"}, block)), compresslevel=0
    )


@pytest.mark.parametrize("split_bytes", [1, 2, 37, 500, 10**6])
def test_reads_each_record_once_when_payloads_resemble_records(split_bytes):
    nested_archive = b"".join(
        pack_record({"WARC-Type": "response"}, b"inner %d" % n) for n in range(3)
    )
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested_archive,
        gzip.compress(b"no record"),
        b"WARC/1.1\r\n\r\n",
        nested_archive,
    ]
    assert (
        read_blocks_by_split(b"".join(map(uncompressed_member, blocks)), split_bytes)
        == blocks
    )


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(1)
    blocks = [
        b"first",
        b"".join(pack_record({}, rng.randbytes(900)) for _ in range(200)),
        b"last",
    ]
    assert (
        read_blocks_by_split(b"".join(map(uncompressed_member, blocks)), 30_000)
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [150, 10**6])
def test_corrupt_archive_raises_error(split_bytes):
    archive = b"".join(
        pack_record({}, make_prose(20, seed).encode()) for seed in range(20)
    )
    for corrupt_archive in (
        archive[:-5],
        archive[:900] + archive[930:],
        b"junk" + archive,
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(corrupt_archive, split_bytes)


def test_pages_round_trip_across_many_splits(spark, tmp_path):
    pages = [
        (n, f"https://example.org/é {n}", make_prose(300, n) + "\r\n\r\n霧\x00")
        for n in range(120)
    ]
    pages.append((120, "https://example.org/long", make_prose(120_000, 0)))
    output_dir = tmp_path / "100% a folder"
    write_warc(spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2), str(output_dir))
    records_df = read_warc(spark, str(output_dir), split_bytes=20_000)
    assert records_df.rdd.getNumPartitions() > 10
    actual = [
        (int(row.headers["warc-page-id"]), row.url, row.payload.decode())
        for row in records_df.collect()
    ]
    assert sorted(actual) == pages
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == len(pages)


def test_preserves_non_utf8_payload_bytes(spark, tmp_path):
    url, page = (
        text.encode("latin-1") for text in ("https://example.org/é", "<p>Un café.</p>")
    )
    raw_df = spark.createDataFrame(
        [(1, url, page)], "page_id long, url binary, html binary"
    )
    write_warc(
        raw_df.selectExpr("page_id", "string(url) AS url", "string(html) AS html"),
        str(tmp_path),
    )
    actual = read_warc(spark, str(tmp_path)).select("url", "payload").collect()
    assert actual == [("https://example.org/\ufffd", page)]


def test_handles_revisits_nulls_ties_and_clashing_columns(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    cases = [
        ((7, "a\r\nWARC-Type: forged", at_threshold), 3),
        ((3, None, at_threshold), None),
        ((3, None, at_threshold), None),
        ((None, "b", at_threshold), 3),
        ((8, "c", below_threshold), None),
        ((9, "c", below_threshold), None),
        ((10, "", None), None),
        ((11, "d", ""), None),
    ]
    pages_df = spark.createDataFrame([page for page, _ in cases], PAGES_SCHEMA)
    write_warc(
        with_clashing_columns(pages_df, "payload", "digest", "is_revisit"),
        str(tmp_path),
    )
    expected = []
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    records_df = read_warc(spark, str(tmp_path))
    assert sort_rows(page_inventory(records_df).collect()) == sort_rows(expected)
    assert [
        row.payload for row in records_df.filter("record_type = 'revisit'").collect()
    ] == [b"", b""]


def test_ignores_partial_files_and_rejects_non_empty_output_dir(spark, tmp_path):
    pages_df = spark.createDataFrame([(1, "u", "text")], PAGES_SCHEMA)
    write_warc(pages_df, str(tmp_path))
    (tmp_path / "_of a lost task.open").write_bytes(pack_record({}, b"half")[:20])
    assert read_warc(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))
