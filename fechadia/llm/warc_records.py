"""Serialization and parsing of WARC 1.1 records (ISO 28500) for captured pages."""

import uuid
from collections.abc import Iterator, Mapping
from string import punctuation
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: fechadia\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit (HTTP headers only) if the page has an ``original``."""
    original_id = page["original"]
    headers = {
        "WARC-Type": REVISIT if original_id else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}"
    )
    return _serialize_record(
        headers,
        http_header.encode() + _BLANK_LINE + (b"" if original_id else page["payload"]),
    )


def parse_pages(data: bytes) -> Iterator[dict]:
    """Parse the responses and revisits in ``data``, which must contain only complete records."""
    start = 0
    while start < len(data):
        header_end = data.index(_BLANK_LINE, start)
        version, *lines = data[start:header_end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(headers["Content-Length"])
        start = block_end + len(_BLANK_LINE)
        if not version.startswith("WARC/") or data[block_end:start] != _BLANK_LINE:
            raise ValueError("not a whole WARC record")
        if headers["WARC-Type"] in (RESPONSE, REVISIT):
            yield {
                "record_id": headers["WARC-Record-ID"].strip("<>"),
                "record_type": headers["WARC-Type"],
                "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
                "url": headers["WARC-Target-URI"],
                "original": headers.get("WARC-Refers-To", "").strip("<>") or None,
                "payload": data[block_start:block_end].partition(_BLANK_LINE)[2],
            }


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE
