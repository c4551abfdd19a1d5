"""Tests for indexing crawler-written WARC archives and reading their records by byte range."""

import gzip
import hashlib
import io
import random
import shutil

import pytest
from pyspark.errors import AnalysisException

from basketcast.llm.warc import index_archives, read_pages, read_records, write_warc
from basketcast.llm.warc_records import scan_archive
from tests.llm.support import collect_by_id


def make_warc_record(
    warc_type,
    name,
    block=b"",
    *headers,
    content_type="application/http; msgtype=response",
):
    """Build a synthetic, uncompressed WARC record."""
    lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: <urn:test:{name}>",
        f"Content-Type:{content_type}",
    ]
    lines += [
        f"WARC-Target-URI: <http://example.org/{name}>",
        f"Content-Length: {len(block)}",
        *headers,
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_response_record(name, payload, *headers):
    return make_warc_record(
        "response",
        name,
        b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\nno colon\r\n\r\n" + payload,
        *headers,
    )


def write_archive(base_dir, filename, *records):
    (base_dir / "archives").mkdir(exist_ok=True)
    (base_dir / "archives" / filename).write_bytes(
        b"".join(map(gzip.compress, records))
    )


def test_indexes_and_reads_crawl_archives(spark, tmp_path):
    long_page = random.Random(0).randbytes(200_000).hex()
    digest = hashlib.sha1(b"<p>a</p>").hexdigest()
    write_archive(
        tmp_path,
        "first part.warc.gz",
        make_warc_record(
            "warcinfo",
            "info",
            b"software: none",
            content_type="application/warc-fields",
        ),
        make_warc_record(
            "response", "dns", b"example.org. IN A 192.0.2.1", content_type="text/dns"
        ),
        make_warc_record("request", "asked", b"GET /a HTTP/1.1\r\n\r\n"),
        make_response_record("a", b"<p>a</p>", f"WARC-Payload-Digest: sha1:{digest}"),
        make_response_record("long", long_page.encode()),
        make_response_record("empty", b"", "WARC-Payload-Digest: sha256:unchecked"),
    )
    write_archive(
        tmp_path,
        "second.warc.gz",
        make_warc_record("revisit", "again", b"", "WARC-Refers-To: <urn:test:a>"),
        make_warc_record(
            "revisit", "older", b"", "WARC-Refers-To: <urn:test:of-another-crawl>"
        ),
        make_warc_record("revisit", "vague"),
    )
    write_archive(tmp_path, "nothing.warc.gz")
    write_archive(tmp_path, "other.gz", make_response_record("stray", b""))

    index = index_archives(spark, str(tmp_path))

    pages = {
        url.rsplit("/")[-1]: row["html"]
        for url, row in collect_by_id(read_pages(index, str(tmp_path)), "url").items()
    }
    assert pages == {
        "a": "<p>a</p>",
        "long": long_page,
        "empty": "",
        "again": "<p>a</p>",
        "older": None,
        "vague": None,
    }
    (record,) = read_records(
        index.filter(index.payload_digest == digest), str(tmp_path)
    ).collect()
    assert (record.url, record.payload_bytes) == ("http://example.org/a", 8)


def test_rebuilt_index_matches_original(spark, tmp_path):
    rows = [
        (1, "http://example.org/", "x" * 1000),
        (2, None, "x" * 1000),
        (3, "http://example.org/3", None),
    ]
    original_index = write_warc(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        str(tmp_path / "old"),
    )
    shutil.copytree(tmp_path / "old" / "archives", tmp_path / "new" / "archives")
    assert collect_by_id(
        index_archives(spark, str(tmp_path / "new")), "page_id"
    ) == collect_by_id(original_index, "page_id")
    with pytest.raises(AnalysisException, match="already exists"):
        index_archives(spark, str(tmp_path / "old"))


def test_duplicate_record_yields_two_pages(spark, tmp_path):
    write_archive(tmp_path, "twice.warc.gz", *[make_response_record("a", b"text")] * 2)
    pages = read_pages(index_archives(spark, str(tmp_path)), str(tmp_path))
    assert [page.html for page in pages.collect()] == ["text"] * 2


def test_empty_archive_directory_yields_empty_index(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    assert index_archives(spark, str(tmp_path)).collect() == []


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    ("archive", "message"),
    [
        (gzip.compress(make_response_record("a", b"text"))[:-5], "ends within"),
        (make_response_record("a", b"text"), "damaged"),
        (
            gzip.compress(
                make_warc_record("warcinfo", "info")
                + make_response_record("a", b"text")
            ),
            "exactly one",
        ),
        (
            gzip.compress(
                make_response_record(
                    "a", b"text", f"WARC-Payload-Digest: sha1:{'A' * 32}"
                )
            ),
            "digest",
        ),
    ],
    ids=["cut off", "not compressed", "compressed as a whole", "wrong digest"],
)
def test_corrupt_archive_raises(archive, message):
    with pytest.raises(ValueError, match=message):
        list(scan_archive(io.BytesIO(archive)))
