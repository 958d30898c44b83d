"""Serialization and parsing of WARC 1.1 records and the Zstandard archives that contain them.

An archive begins with a skippable frame containing its dictionary. Each record follows in its own
frame, which allows random access by offset. Any other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import zstandard

# Skippable frame magic numbers, the one reserved for the dictionary, and the frame header layout.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
_HEADER, _HEADER_BYTES = "<II", 8

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since every response record requires a target URI.
UNKNOWN_TARGET = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 2**14


def _format_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _format_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_TARGET
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {_format_target_uri(page['url'])} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(page: dict, date: str, original: dict | None = None) -> bytes:
    """Serialize `page_id`, `url` and `payload` as a response, or a revisit if `original` is set."""
    payload = page["payload"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a WARC record. Raise `ValueError` on a content length or payload digest mismatch."""

    def get_int(fields: dict[str, str], name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    fields, body = _parse_message(record)
    warc_type = fields.get("warc-type")
    target_uri = fields.get("warc-target-uri")
    if len(body) - len(_BLANK_LINE) != get_int(fields, "content-length"):
        raise ValueError(f"The record of {target_uri} does not have its stated length")
    http_fields, payload = _parse_message(body.removesuffix(_BLANK_LINE))
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    if warc_type == "response" and digest not in (
        None,
        hashlib.sha1(payload).hexdigest(),
    ):
        raise ValueError(f"The payload of {target_uri} does not fit its digest")
    return {
        "page_id": get_int(fields, "page-id"),
        "url": None if target_uri == UNKNOWN_TARGET else target_uri,
        "record_type": warc_type,
        "payload": payload if warc_type == "response" else None,
        "payload_bytes": (
            len(payload)
            if warc_type == "response"
            else get_int(http_fields, "content-length")
        ),
        "payload_digest": digest,
        "refers_to": get_int(fields, "refers-to-page-id"),
    }


def skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    """Wrap `content` in a skippable frame, which is excluded from the decompressed stream."""
    return struct.pack(_HEADER, magic, len(content)) + content


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def iter_archive_records(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed size and content. Raise if the archive is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset + _HEADER_BYTES <= len(archive):
        start, (magic, size) = offset, struct.unpack_from(_HEADER, archive, offset)
        if magic in SKIPPABLE_MAGICS:
            offset += _HEADER_BYTES + size
            if magic == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(
                    bytes(archive[offset - size : offset])
                )
            continue
        decoder, parts = decompressor.decompressobj(), []
        while not decoder.eof and (chunk := archive[offset : offset + _READ_BYTES]):
            parts.append(decoder.decompress(chunk))
            offset += len(chunk) - len(decoder.unused_data)
        if not decoder.eof:
            raise ValueError("The archive ends inside a record")
        yield start, offset - start, b"".join(parts)
    if offset != len(archive):
        raise ValueError("The archive ends inside a frame")
