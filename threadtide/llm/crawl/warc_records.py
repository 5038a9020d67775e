"""Serialize, parse and validate individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
import string
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

from threadtide.llm.crawl.zstd_frames import ArchiveError

VERSIONS = ("WARC/1.0", "WARC/1.1")
HEADER_TERMINATOR = b"\r\n\r\n"
# Header fields that the standard requires for all records and for specific record types.
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
MANDATORY_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
UNKNOWN_URI = "about:blank"
INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URI


def serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Serialize a page as a response record, or as a revisit record if `original` (page_id, url) is given.

    A revisit record keeps the HTTP headers and omits the payload.
    """
    digest = _encode_base32(hashlib.sha1(payload).digest())
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + HEADER_TERMINATOR + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]
    )


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text and INTEGER_PATTERN.fullmatch(text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Unfold and validate a WARC header, and return its fields keyed by lowercase name."""
    try:
        version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")
    except UnicodeDecodeError as error:
        raise ArchiveError("the header is not UTF-8") from error
    if version not in VERSIONS:
        raise ArchiveError("the record does not start with a known WARC version")
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not (name and colon):
            raise ArchiveError("a header line is no field")
        if name.lower() in fields and name.lower() in MANDATORY_FIELDS:
            raise ArchiveError(f"the header repeats {name}")
        fields[name.lower()] = value.strip()
    for name in MANDATORY_FIELDS + MANDATORY_FIELDS_BY_TYPE.get(
        fields.get("warc-type"), ()
    ):
        if not fields.get(name):
            raise ArchiveError(f"the header lacks {name}")
    return fields


def _parse_date(text: str) -> datetime:
    try:
        date = datetime.fromisoformat(text)
    except ValueError as error:
        raise ArchiveError("warc-date is no date") from error
    return date if date.tzinfo else date.replace(tzinfo=UTC)


def _verify_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    algorithm, _, expected_digest = fields.get(field_name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        actual_digest = hashlib.new(algorithm, data).digest()
        if expected_digest.rstrip("=") not in (
            _encode_base32(actual_digest).lower(),
            actual_digest.hex(),
        ):
            raise ArchiveError(f"{field_name} does not match the content")


def _extract_payload_columns(fields: dict[str, str], block: bytes) -> dict:
    http_headers, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(HEADER_TERMINATOR)
    if fields["warc-type"] == "revisit":
        length_match = re.search(rb"(?im)^content-length:\s*([0-9]+)", http_headers)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        return {
            "payload_bytes": length_match and _parse_int64(length_match[1].decode()),
            "payload_digest": digest or None,
        }
    if not fields.keys() & {"warc-truncated", "warc-segment-number"}:
        _verify_digest(fields, "warc-payload-digest", payload)
    digest = _encode_base32(hashlib.sha1(payload).digest())
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def parse_record(record: bytes) -> dict:
    """Parse exactly one WARC record into column values. Raises `ArchiveError` if it is invalid."""
    header, _, body = record.partition(HEADER_TERMINATOR)
    fields = _parse_header_fields(header)
    block = body.removesuffix(HEADER_TERMINATOR)
    if len(block) == len(body):
        raise ArchiveError("the record does not end with a blank line")
    if _parse_int64(fields["content-length"]) != len(block):
        raise ArchiveError(
            f"content-length is {fields['content-length']}, but the block has {len(block)} bytes"
        )
    _verify_digest(fields, "warc-block-digest", block)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": _parse_date(fields["warc-date"]),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        **_extract_payload_columns(fields, block),
    }
