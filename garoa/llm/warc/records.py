"""Serialise, parse and validate WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_HEADER_SEPARATOR = b"\r\n\r\n"

# Headers that the standard requires on every record, and additional ones per record type.
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
}


class Record(NamedTuple):
    """A parsed record: headers keyed by lowercase name, and the payload, its size and hex SHA-1.

    A revisit record has no payload; its size and digest are those it declares for the original.
    """

    headers: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None


def format_sha1_digest(hex_digest: str) -> str:
    """Format a hex SHA-1 digest as a ``sha1:<base32>`` header value."""
    return f"sha1:{base64.b32encode(bytes.fromhex(hex_digest)).decode()}"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding ``Content-Length``. Header values must not contain line breaks."""
    fields = (f"{name}: {value}" for name, value in headers.items())
    header_text = "\r\n".join([_VERSIONS[-1], *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _HEADER_SEPARATOR, block, _HEADER_SEPARATOR])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise ValueError("unknown version line")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("header line without a colon")
        headers[name.strip().lower()] = value.strip()
    for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise ValueError(f"missing header {name}")
    datetime.fromisoformat(headers["warc-date"])
    return headers


def _parse_sha1_digest(headers: Mapping[str, str]) -> str | None:
    algorithm, _, value = headers.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value.upper())
    ).hex()


def parse_record(data: bytes) -> Record:
    """Parse exactly one WARC record. Raises ``ValueError`` with the reason if it is invalid."""
    raw_headers, _, remainder = data.partition(_HEADER_SEPARATOR)
    headers = _parse_headers(raw_headers)
    block = remainder.removesuffix(_HEADER_SEPARATOR)
    if len(block) == len(remainder):
        raise ValueError("record does not end with two line breaks")
    if not headers["content-length"].isdecimal() or int(
        headers["content-length"]
    ) != len(block):
        raise ValueError(f"content length is not that of the block, {len(block)}")

    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_HEADER_SEPARATOR)
    declared_digest = _parse_sha1_digest(headers)
    if headers["warc-type"] == "revisit":
        length_match = re.search(
            rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", http_headers
        )
        return Record(
            headers, None, length_match and int(length_match[1]), declared_digest
        )
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise ValueError("payload does not match its digest")
    return Record(headers, payload, len(payload), digest)
