"""Tests for WARC write/read round trips and index-based record lookup."""

import gzip
import hashlib
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from basketcast.llm.warc import (
    RecordLocation,
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_warc,
)
from basketcast.llm.warc_records import pack_record, build_record, unpack_record
from basketcast.session import create_small_df
from tests.llm.support import collect_by_id, generate_text
from tests.support import assert_same_rows

# The synthetic HTML and URL deliberately imitate WARC record headers.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
HTML = [
    None,
    "",
    *["é" * 500] * 3,
    *["x" * 999] * 2,
    FAKE_WARC_HEADER,
    generate_text(300_000, 1),
]
URLS = [
    None,
    "https://example.org/a b\r\nWARC-Type: revisit",
    *(f"https://example.org/{n}?q=%20" for n in range(7)),
]
PAGES = [
    {"page_id": page_id, "url": URLS[page_id], "html": html}
    for page_id, html in enumerate(HTML)
]


@pytest.fixture(scope="module")
def pages(spark):
    pages_df = create_small_df(
        spark,
        [*PAGES, PAGES[2], PAGES[3] | {"page_id": None}],
        "page_id long, url string, html string",
    )
    return pages_df.withColumn("payload", lit("clash")).repartition(2)


@pytest.fixture(scope="module")
def folder(pages, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "a crawl"
    write_warc(pages, str(path), archive_bytes=900)
    return path


def test_large_duplicate_payloads_become_revisit_records_referring_to_last_page(
    spark, folder
):
    records = collect_by_id(
        read_records(read_index(spark, str(folder)), str(folder)), "page_id"
    )
    assert {
        page_id: row["refers_to"]
        for page_id, row in records.items()
        if row["record_type"] != "response"
    } == {2: 4, 3: 4}
    assert len(records) == len(HTML) and [
        records[page_id]["url"] for page_id in (0, 2)
    ] == [None, URLS[2]]
    for page_id, payload in enumerate((html or "").encode() for html in HTML):
        row = records[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        assert row["payload"] == (None if row["refers_to"] else payload)


def test_read_pages_resolves_revisits_when_response_is_filtered_out(spark, folder):
    filtered_index_df = read_index(spark, str(folder)).filter("page_id != 4")
    assert_same_rows(
        read_pages(filtered_index_df, str(folder)),
        [PAGES[0] | {"html": ""}, *PAGES[1:4], *PAGES[5:]],
    )


def test_index_covers_archives_as_contiguous_gzip_members(spark, folder):
    end_offsets = {}
    record_ids = set()
    referenced_ids = set()
    for row in read_index(spark, str(folder)).orderBy("offset").collect():
        assert row.offset == end_offsets.get(row.archive, 0)
        end_offsets[row.archive] = row.offset + row.length
        record = gzip.decompress(
            (folder / "archives" / row.archive).read_bytes()[
                row.offset : end_offsets[row.archive]
            ]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and len(block) == int(header.rpartition(b"Content-Length: ")[2]) + 4
        )
        record_ids.update(re.findall(rb"WARC-Record-ID: (\S+)", header))
        referenced_ids.update(re.findall(rb"WARC-Refers-To: (\S+)", header))
    assert (
        end_offsets
        == {file.name: file.stat().st_size for file in (folder / "archives").iterdir()}
        and len(end_offsets) > 2
    )
    assert len(record_ids) == len(PAGES) and len(referenced_ids & record_ids) == 1


def test_write_warc_fails_if_output_exists(pages, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages, str(folder))


def test_nearby_byte_ranges_are_coalesced():
    byte_ranges = [(0, 10), (10, 5), (900, 5), (10**7, 5), (10**7 + 5, 10**7)]
    assert [
        len(group)
        for group in coalesce_ranges(
            RecordLocation("a", *byte_range) for byte_range in byte_ranges
        )
    ] == [3, 1, 1]


def test_unpack_record_rejects_corrupted_records():
    member = pack_record(build_record(1, None, b"payload"), "2025-01-01T00:00:00Z", 1)
    for corrupted in (
        member[:-9],
        gzip.compress(gzip.decompress(member).replace(b"payload", b"PAYLOAD")),
    ):
        with pytest.raises(ValueError):
            unpack_record(corrupted)
