"""Serialization and parsing of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import contextlib
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_SCAN_BYTES = 32 << 10


class WarcRecord(NamedTuple):
    """A page's metadata and payload. A revisit has no payload, but may include the original's size and digest."""

    page_id: int
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def build_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None = None
) -> WarcRecord:
    """Build a response record, or a revisit record if ``refers_to`` gives the id of the original page."""
    record_type, stored_payload = (
        (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    )
    return WarcRecord(
        page_id,
        url,
        record_type,
        refers_to,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        stored_payload,
    )


def pack_record(
    record: WarcRecord,
    warc_date: str,
    compression_level: int,
    refers_to_url: str | None = None,
) -> bytes:
    """Serialize and gzip a record. Invalid URI characters in URLs, including line breaks, are percent-encoded."""
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _build_record_id(
            record.page_id, record.payload_digest, warc_date
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _build_target_uri(record.page_id, record.url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record.payload_digest)).decode(),
        "WARC-Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if record.record_type == REVISIT:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(
                record.refers_to, record.payload_digest, warc_date
            ),
            "WARC-Refers-To-Target-URI": _build_target_uri(
                record.refers_to, refers_to_url
            ),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": record.refers_to,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    return zlib.compress(
        _serialize_header("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR,
        compression_level,
        _GZIP_WBITS,
    )


def unpack_record(member: bytes | memoryview) -> WarcRecord:
    """Decompress and parse a record, reversing ``pack_record``. Raise ``ValueError`` if the record is corrupt."""
    with _wrap_decode_errors():
        return _parse_record(*_split_record(zlib.decompress(member, _GZIP_WBITS)))


def scan_archive(archive: BinaryIO) -> Iterator[tuple[WarcRecord, int, int]]:
    """Stream an archive, yielding each HTTP response and revisit record with its offset and length."""
    with _wrap_decode_errors():
        for raw_record, offset, length in _iter_gzip_members(archive):
            warc_headers, block = _split_record(raw_record)
            is_http = warc_headers.get("content-type", "").startswith(
                "application/http"
            )
            if warc_headers["warc-type"] == REVISIT or (
                warc_headers["warc-type"] == RESPONSE and is_http
            ):
                yield _parse_record(warc_headers, block), offset, length


@contextlib.contextmanager
def _wrap_decode_errors() -> Iterator[None]:
    try:
        yield
    except (zlib.error, KeyError, EOFError) as error:
        raise ValueError(f"damaged WARC record: {error}") from error


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[bytes, int, int]]:
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_SCAN_BYTES)):
                raise EOFError("the archive ends within it")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield b"".join(chunks), offset, length
        offset += length


def _split_record(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    warc_headers, body = _split_header(raw_record)
    content_length = int(warc_headers["content-length"])
    if len(body) < content_length or body[content_length:].strip():
        raise ValueError(
            "each gzip member of an archive must hold exactly one whole record"
        )
    return warc_headers, body[:content_length]


def _parse_record(warc_headers: dict[str, str], block: bytes) -> WarcRecord:
    http_headers, payload = _split_header(block)
    page_id = _parse_page_id(warc_headers, "warc-page-id", "warc-record-id")
    digest = _parse_payload_digest(warc_headers)
    url = warc_headers["warc-target-uri"].strip("<>")
    url = None if url == _build_target_uri(page_id, None) else url
    if warc_headers["warc-type"] == REVISIT:
        refers_to = _parse_page_id(
            warc_headers, "warc-refers-to-page-id", "warc-refers-to"
        )
        content_length = http_headers.get("content-length", "")
        return WarcRecord(
            page_id,
            url,
            REVISIT,
            refers_to,
            int(content_length) if content_length.isdecimal() else None,
            digest,
            None,
        )
    record = build_record(page_id, url, payload)
    # Skip verification for chunked payloads: crawlers disagree on whether the digest includes the chunk framing.
    if (
        digest not in (None, record.payload_digest)
        and "transfer-encoding" not in http_headers
    ):
        raise ValueError(f"the payload of page {page_id} does not match its digest")
    return record


def _parse_page_id(
    warc_headers: dict[str, str], page_id_header: str, record_id_header: str
) -> int | None:
    """Return the id in ``page_id_header``, falling back to a 64-bit hash of the value of ``record_id_header``."""
    if page_id_header in warc_headers:
        return int(warc_headers[page_id_header])
    if record_id_header in warc_headers:
        return int.from_bytes(
            hashlib.sha1(warc_headers[record_id_header].encode()).digest()[:8],
            signed=True,
        )
    return None


def _parse_payload_digest(warc_headers: dict[str, str]) -> str | None:
    """Return the payload's SHA-1 as hex, or None if it is absent. The header value may be base32 or hex."""
    algorithm, _, value = (
        warc_headers.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _build_record_id(page_id: int, digest: str, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{warc_date}').urn}>"


def _build_target_uri(page_id: int, url: str | None) -> str:
    return (
        urllib.parse.quote(url, safe="%:/?#[]@!$&'()*+,;=")
        if url
        else f"urn:page:{page_id}"
    )


def _serialize_header(start_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _HEADER_TERMINATOR
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
