"""Deterministic serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension headers that store the source page ids.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_LINE_END = b"\r\n"
_SECTION_END = 2 * _LINE_END


class Capture(NamedTuple):
    """A record's identity. ``repeat`` is its index among rows with the same id and payload."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(f"{self.page_id}/{self.payload_digest}/{self.repeat}")

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header, or a URN if the URL is missing."""
        return quote(self.url or f"urn:page:{self.page_id}", safe=string.punctuation)


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(file_id: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts the archive file identified by ``file_id``."""
    block = _serialize_headers(
        {"software": "offerloom", "format": "WARC File Format 1.1"}
    )
    headers = {
        "WARC-Record-ID": _record_id(file_id),
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member("warcinfo", date, headers, block)


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record or, given ``original``, a revisit record with HTTP headers only."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = (
        b"HTTP/1.1 200 OK" + _LINE_END + _serialize_headers(http_headers) + _LINE_END
    )
    headers = {
        "WARC-Record-ID": capture.record_id,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{capture.payload_digest}",
        PAGE_ID: capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _build_gzip_member("response", date, headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        REFERS_TO_PAGE_ID: original.page_id,
    }
    return _build_gzip_member("revisit", date, headers | revisit_headers, http_head)


def read_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and content block. Raise on corrupt input."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"a record starts with {version[:20]!r}")
            lines = []
            while line := stream.readline().rstrip(_LINE_END):
                lines.append(line)
            headers = _fields(lines)
            block = stream.read(int(headers["content-length"]))
            if stream.read(len(_SECTION_END)) != _SECTION_END:
                raise ValueError(f"record {headers['warc-record-id']} is cut off")
            _verify(headers, "warc-block-digest", block)
            yield headers, block


def read_pages(compressed: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield a page for each response or revisit record produced by ``build_page_record``."""
    for headers, block in read_records(compressed):
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http_head, _, payload = block.partition(_SECTION_END)
        is_response = headers["warc-type"] == "response"
        if is_response:
            _verify(headers, "warc-payload-digest", payload)
        ids = [headers.get(name.lower()) for name in (PAGE_ID, REFERS_TO_PAGE_ID)]
        page_id, refers_to = (None if value is None else int(value) for value in ids)
        yield {
            "page_id": page_id,
            "payload_bytes": int(
                _fields(http_head.split(_LINE_END)[1:])["content-length"]
            ),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": headers["warc-type"],
            "refers_to": refers_to,
            "url": headers["warc-target-uri"],
            "payload": payload if is_response else None,
        }


def _build_gzip_member(
    record_type: str, date: str, headers: Mapping[str, object], block: bytes
) -> bytes:
    """Compress one record as a separate gzip member, so readers can seek to any record."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_bytes = _serialize_headers(
        {"WARC-Type": record_type, "WARC-Date": date, **headers, **block_headers}
    )
    record = VERSION + _LINE_END + header_bytes + _LINE_END + block + _SECTION_END
    return gzip.compress(record, compresslevel=6, mtime=0)


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _serialize_headers(headers: Mapping[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return "".join(lines).encode()


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify(headers: Mapping[str, str], digest_header: str, data: bytes) -> None:
    if headers.get(digest_header) != f"sha1:{digest(data)}":
        raise ValueError(
            f"record {headers['warc-record-id']} does not match its {digest_header}"
        )
