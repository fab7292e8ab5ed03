"""Serialize and parse WARC 1.1 response and revisit records, one gzip member per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from urllib.parse import quote

import pyarrow as pa

PAGE_URN_PREFIX = "urn:spinlake:page:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:\s*(\d+)", re.IGNORECASE)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 1 << 14


def build_page_record(page: dict, original: dict | None) -> bytes:
    """Build a gzipped WARC record from a page's `page_id`, `url`, epoch `seconds` and `payload`.

    If `original` (another page with the same payload) is given, build a revisit that refers to it.
    """
    payload = page["payload"]
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    record_id, url, date = _format_record_identity(page)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if original:
        names = "WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            **dict(zip(names, _format_record_identity(original))),
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        _BLANK_LINE.join([warc_header.encode(), block, b""]), compresslevel=3, mtime=0
    )


def members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, content) per gzip member from the current file position."""
    offset, pending = file.tell(), b""
    stream = pa.BufferedInputStream(file, 1 << 20)
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        bytes_read = len(pending)
        parts = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            bytes_read += len(chunk)
        pending = decompressor.unused_data
        yield offset, bytes_read - len(pending), b"".join(parts)
        offset += bytes_read - len(pending)


def parse_capture(record: bytes) -> dict | None:
    """Parse a response or revisit record. Return None for other types; raise if it is corrupt."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = warc_header.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or body[int(headers["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("a gzip member does not hold exactly one WARC record")
    if headers["warc-type"] not in ("response", "revisit"):
        return None

    http_header, _, payload = body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    digest = expected_digest = _sha1_as_hex(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == "response":
        payload_bytes = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} fails its digest"
            )
    else:
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        payload_bytes = int(length_match[1]) if length_match else None
        payload = None
    return {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "payload": payload,
    }


def _format_record_identity(page: dict) -> tuple[str, str, str]:
    url = _UNSAFE_HEADER_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    date = datetime(1970, 1, 1) + timedelta(seconds=page["seconds"])
    return f"<{PAGE_URN_PREFIX}{page['page_id']}>", url, f"{date.isoformat()}Z"


def _sha1_as_hex(digest_header: str) -> str | None:
    algorithm, _, value = digest_header.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )
