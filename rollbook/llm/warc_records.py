"""Serialization and parsing of WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 1
_READ_BYTES = 32 << 10
# Skips the scheme and userinfo; captures the host, port, path and query.
_URL_PATTERN = (
    r"(?:[^:/?#]+://)?(?:[^/?#]*@)?([^/?#]*?)(:[0-9]*)?(?=[/?#]|\Z)([^?#]*)\??([^#]*)"
)


def render_record(page: Mapping) -> bytes:
    """Serialize a page as a gzipped response record, or a revisit record if `original` is set."""
    capture = page["capture"]
    original = page["original"]
    block = (
        _HTTP_HEADER_TEMPLATE.format(page["payload_bytes"]).encode()
        + _BLANK_LINE
        + page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_url(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": capture["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    record = f"WARC/1.1\r\n{header_text}\r\n".encode() + block + _BLANK_LINE
    return compressor.compress(record) + compressor.flush()


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(buffer)]
        bytes_read = len(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            bytes_read += len(chunk)
        buffer = decompressor.unused_data
        yield offset, bytes_read - len(buffer), b"".join(parts)
        offset += bytes_read - len(buffer)


def parse_capture(record: bytes) -> dict | None:
    """Parse a response or revisit record, returning None for other record types.

    A response's digest is computed from its payload and must match the declared SHA-256, if any.
    """
    headers, body = _split_headers_and_body(record)
    record_type = headers.get("warc-type")
    block = body[: int(headers["content-length"])]
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers_and_body(block)
    digest = _parse_sha256_digest(headers.get("warc-payload-digest", ""))
    if record_type == "response":
        declared_digest = digest
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
    url = headers.get("warc-target-uri", PLACEHOLDER_URL)
    captured_at = datetime.fromisoformat(headers["warc-date"].replace("Z", "+00:00"))
    payload_size = (
        len(payload)
        if record_type == "response"
        else _parse_int(http_headers.get("content-length"))
    )
    return {
        "url_key": url_key(url),
        "captured_at": captured_at.astimezone(timezone.utc).replace(tzinfo=None),
        "url": url,
        "record_type": record_type,
        "payload_digest": digest,
        "payload_bytes": payload_size,
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload": payload if record_type == "response" else None,
    }


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT key, so its variants match and a site's URLs sort together.

    `https://www.Example.com:443/a?y=1&x=2#top` becomes `com,example)/a?x=2&y=1`.
    """
    host, port, path, query = re.match(_URL_PATTERN, url.lower()).groups("")
    labels = host.removeprefix("www.").split(".")
    key = f"{','.join(reversed(labels))}{'' if port in (':80', ':443') else port}){path or '/'}"
    return f"{key}?{'&'.join(sorted(query.split('&')))}" if query else key


def _escape_url(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_sha256_digest(header_value: str) -> str | None:
    """Return a base16- or base32-encoded SHA-256 digest as hex, or None for other algorithms."""
    algorithm, _, digest = header_value.lower().partition(":")
    if algorithm != "sha256":
        return None
    return (
        digest
        if len(digest) == 64
        else base64.b32decode(digest.upper().ljust(56, "=")).hex()
    )


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"-?[0-9]{1,19}", value) else None
