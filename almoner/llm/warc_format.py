"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import hashlib
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

# The standard WARC profile URI for revisit records with an identical payload digest.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"


def make_record_id(*key_parts: object) -> str:
    """Return a deterministic record id from a unique key, such as the record's file and offset."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return "about:blank" if it is None or empty."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def build_http_header(payload_bytes: int) -> bytes:
    return (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}\r\n\r\n"
    ).encode()


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record, omitting headers whose value is None."""
    block_headers = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    fields = (
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *fields]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def unpack_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its headers and block. Raises ValueError if it is corrupt."""
    try:
        header_bytes, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
    except zlib.error as error:
        raise ValueError(f"not a whole gzip member: {error}") from error
    version, *lines = header_bytes.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body[: int(headers["Content-Length"])]
    if headers.get("WARC-Block-Digest") != _digest(block):
        raise ValueError(
            f"record {headers.get('WARC-Record-ID')} does not match its digest"
        )
    return headers, block


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"
