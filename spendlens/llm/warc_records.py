"""Serialize and parse individual WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import uuid
from typing import Any
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


def build_record(page: dict[str, Any], date: str) -> tuple[str, bytes]:
    """Return a page's record id and serialized record: a revisit if ``refers_to`` is set, otherwise a response.

    Page ids are stored in the custom headers ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``.
    """
    is_revisit = page["refers_to"] is not None
    digest = _base32(
        page["sha1"] if is_revisit else hashlib.sha1(page["payload"]).digest()
    )
    block = (
        _HTTP_HEADER_TEMPLATE
        % (page["payload_bytes"] if is_revisit else len(page["payload"]))
        + page["payload"]
    )
    record_id = _record_id(page["page_id"], digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(page['refers_to'], digest)}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return record_id, b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes, offset: int) -> tuple[dict[str, Any], int]:
    """Parse the record at ``offset`` and return it with the next offset. Raise ``ValueError`` on a digest mismatch."""
    fields, block_offset = _parse_headers(data, offset, "WARC/")
    http_fields, payload_offset = _parse_headers(data, block_offset, "HTTP/")
    end = block_offset + int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = data[payload_offset:end] if fields["WARC-Type"] == "response" else None
    if payload is not None and _base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": _get_optional_int(fields, "WARC-Page-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
        "payload_bytes": (
            int(http_fields["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": _get_optional_int(fields, "WARC-Refers-To-Page-ID"),
        "refers_to_record_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }
    return record, end + len(_BLANK_LINE)


def _parse_headers(
    data: bytes, offset: int, protocol: str
) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, offset)
    first_line, *lines = data[offset:end].decode().split("\r\n")
    if not first_line.startswith(protocol):
        raise ValueError(f"No {protocol} header starts at offset {offset}.")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _get_optional_int(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{digest}").urn


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL so an embedded line break cannot terminate the header."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
