"""Serialise and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Mapping
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit whose payload digest matches an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholder for a missing URL, since every record requires a target URI.
_UNKNOWN_TARGET_URI = "urn:x-unknown:target"

_VERSION, _BLANK_LINE = "WARC/1.1", b"\r\n\r\n"


def format_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping[str, str | None] | None,
    date: str,
) -> bytes:
    """Serialise a page as a response, or as a revisit if ``original`` gives a record id and url.

    A revisit keeps the HTTP header, including the payload length, but omits the payload.
    """
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header(_VERSION, fields) + block + _BLANK_LINE


def parse_record(content: bytes, start: int) -> tuple[dict, int]:
    """Parse the record at ``start`` and return it with its end offset. Verify response digests."""
    version, fields, block_start = _parse_header(content, start)
    end = block_start + int(fields.get("Content-Length", 0))
    if version != _VERSION or not content.startswith(_BLANK_LINE, end):
        raise ValueError(f"no whole WARC record at offset {start}")
    _, http_fields, payload_start = _parse_header(content, block_start)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = content[payload_start:end] if fields["WARC-Type"] == RESPONSE else None
    if payload is not None and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not have its digest"
        )
    target_uri = fields["WARC-Target-URI"]
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": None if target_uri == _UNKNOWN_TARGET_URI else target_uri,
        "date": fields["WARC-Date"],
        "original_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_bytes": (
            int(http_fields["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest.hex(),
        "payload": payload,
    }
    return record, end + len(_BLANK_LINE)


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode everything but visible ASCII in ``url``, so it cannot break the header."""
    return quote(url, safe=string.punctuation) if url else _UNKNOWN_TARGET_URI


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(content: bytes, start: int) -> tuple[str, dict[str, str], int]:
    end = content.index(_BLANK_LINE, start)
    first_line, *lines = content[start:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.partition(": ")[::2] for line in lines),
        end + len(_BLANK_LINE),
    )
