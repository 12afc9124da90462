"""Column expressions for base64 payloads and file names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# List characters explicitly: Java regex matches such a class with one table lookup, unlike ranges.
_BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"
_NON_BASE64_CHARS = "".join(
    f"\\x{code:02x}" for code in range(128) if chr(code) not in _BASE64_ALPHABET + "="
)
_PADDED_BASE64 = rf"\A(?=(?:....)*+\z)[{_BASE64_ALPHABET}]*={{0,2}}\z"
_PATH_WITHOUT_EXTENSION = r"(?s)\A((?>(?:.*/)?)\.*+[^/]+)\.[^./]*+\z"


def payload_bytes(payload: Column | str) -> Column:
    """Decode base64, ignoring line breaks, quotes and other non-base64 ASCII; null if invalid.

    Missing padding is treated as invalid because it is indistinguishable from a truncated payload.
    """
    cleaned = F.regexp_replace(payload, f"[{_NON_BASE64_CHARS}]+", "")
    return F.when(cleaned.rlike(_PADDED_BASE64), F.unbase64(cleaned))


def to_payload(content: Column | str) -> Column:
    """Encode bytes as padded base64 without line breaks."""
    return F.replace(F.base64(content), F.lit("\r\n"))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are malformed."""
    return F.try_validate_utf8(content.cast("string"))


def byte_size(content: Column | str) -> Column:
    """Return the size in bytes, measuring strings as UTF-8."""
    return F.octet_length(content).cast("bigint")


def file_stem(name: Column | str) -> Column:
    """Strip the last extension from the final path segment; leading dots are not extensions."""
    return F.regexp_replace(name, _PATH_WITHOUT_EXTENSION, "$1")
