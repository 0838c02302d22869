"""Encode and parse compressed WARC files (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 14
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_DIGESTS = {
    "md5": hashlib.md5,
    "sha1": hashlib.sha1,
    "sha256": hashlib.sha256,
    "sha512": hashlib.sha512,
}
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


@dataclass
class Record:
    """A WARC record with the offset and length of its gzip member and its validation error, if any.

    Header names are lowercase. The payload of an HTTP message is its raw body, as transferred.
    """

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member. Omit null headers and percent-encode control characters in the others."""
    framing = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, **framing}.items()
        if value is not None
    )
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line)
                for line in lines
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a file in order, holding one in memory at a time.

    A byte range that fails to decompress is reported as one record with the problem `corrupt_gzip`, and reading
    resumes at the next valid gzip member.
    """
    offset, buffer, corrupt_start = 0, b"", None
    while buffer := buffer or file.read(_READ_BYTES):
        try:
            content, length, buffer = _inflate_member(file, buffer)
        except (zlib.error, EOFError):
            corrupt_start = offset if corrupt_start is None else corrupt_start
            offset, buffer = _find_member(file, offset + 1)
            continue
        if corrupt_start is not None:
            yield Record(corrupt_start, offset - corrupt_start, problem="corrupt_gzip")
        yield _parse_record(Record(offset, length), content)
        offset, corrupt_start = offset + length, None
    if corrupt_start is not None:
        yield Record(corrupt_start, offset - corrupt_start, problem="corrupt_gzip")


def _inflate_member(file: BinaryIO, chunk: bytes) -> tuple[bytes, int, bytes]:
    """Decompress the gzip member that starts with `chunk` and return (content, compressed length, unused bytes).

    Buffering stops once the content exceeds one record, which limits memory use if a whole archive is one member.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    length = 0
    while chunk:
        decompressed = decompressor.decompress(chunk)
        if _is_record_prefix(content):
            content += decompressed
        length += len(chunk)
        if decompressor.eof:
            return (
                bytes(content),
                length - len(decompressor.unused_data),
                decompressor.unused_data,
            )
        chunk = file.read(_READ_BYTES)
    raise EOFError("the file ends inside a gzip member")


def _is_record_prefix(content: bytearray) -> bool:
    """Return whether `content` could be a single record or a prefix of one."""
    if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
        return False
    if (header_end := content.find(_BLANK_LINE)) < 0:
        return True
    return len(content) <= header_end + (
        _parse_content_length(_parse_headers(content[:header_end])) or 0
    ) + 2 * len(_BLANK_LINE)


def _find_member(file: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Scan from `offset` and return the position of the next gzip header (or EOF) and the bytes read from there."""
    file.seek(offset)
    window = b""
    while chunk := file.read(_READ_BYTES):
        offset += len(chunk)
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return offset - len(window) + magic_index, window[magic_index:]
    return offset, b""


def _parse_headers(raw_headers: bytes | bytearray) -> dict[str, str]:
    lines = _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split("\r\n")
    fields = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def _parse_record(record: Record, content: bytes) -> Record:
    if not content.startswith(_VERSION_PREFIX):
        record.problem = "not_warc"
        return record
    raw_headers, _, remainder = content.partition(_BLANK_LINE)
    headers = record.headers = _parse_headers(raw_headers)

    length = _parse_content_length(headers)
    if length is None or remainder[length:] != _BLANK_LINE:
        record.problem = "wrong_length"
        return record
    block = remainder[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    record.payload = block.partition(_BLANK_LINE)[2] if is_http else block

    # Revisit, segmented and truncated records lack the full payload, so their payload digest cannot be verified.
    is_complete = headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    record.problem = _verify_digest("block", headers, block)
    if is_complete and not record.problem:
        record.problem = _verify_digest("payload", headers, record.payload)
    return record


def _verify_digest(
    digest_type: str, headers: Mapping[str, str], data: bytes
) -> str | None:
    """Check `data` against its declared hex or base32 digest. Return an error code, or None if valid or undeclared."""
    if (declared_digest := headers.get(f"warc-{digest_type}-digest")) is None:
        return None
    algorithm_name, _, value = declared_digest.lower().partition(":")
    if not (algorithm := _DIGESTS.get(algorithm_name.replace("-", ""))):
        return "unknown_digest"
    digest = algorithm(data).digest()
    matches = value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
    return None if matches else f"wrong_{digest_type}_digest"
