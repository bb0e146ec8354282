"""Serialize and parse individual WARC 1.1 records for web pages."""

import base64
import hashlib
import string
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# The profile that the WARC standard prescribes for a revisit with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_NO_URL = "urn:x-unknown-address"
_BLANK_LINE = b"\r\n\r\n"


def format_record(page: dict[str, Any], warc_date: str) -> tuple[str, bytes]:
    """Serialize a page and return the record's id and bytes.

    ``page`` must contain ``page_id``, ``url``, ``payload``, ``size`` and ``sha1``. A null payload
    produces a revisit instead of a response and also requires ``original_id`` and ``original_url``.
    """
    payload, digest = page["payload"], page["sha1"]
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_sha1_digest(digest),
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if payload is None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(page["original_id"], digest)
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(page["original_url"])
        fields["WARC-Refers-To-Date"] = warc_date
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (payload or b"")
    fields["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    return (
        fields["WARC-Record-ID"],
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE,
    )


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a WARC record into ``record_id, record_type, page_id, url, refers_to, payload``."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError("No WARC record starts at this offset.")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError(f"The record {fields['WARC-Record-ID']} has the wrong length.")
    is_response = fields["WARC-Type"] == "response"
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": body[:length].partition(_BLANK_LINE)[2] if is_response else None,
    }


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    """Build a deterministic id so a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest.hex()}').urn}>"


def _format_target_uri(url: bytes | None) -> str:
    return _NO_URL if url is None else quote(url, safe=string.punctuation)


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _format_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE
