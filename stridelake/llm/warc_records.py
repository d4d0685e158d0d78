"""Serialize and parse WARC 1.1 records and the leading dictionary frame of a `.warc.zst` file."""

import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Header of the skippable dictionary frame: a magic number followed by the content length.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
FRAME_HEADER_FORMAT = "<II"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Non-alphanumeric characters allowed in a URI without percent-encoding.
URI_SAFE_CHARACTERS = "-._~:/?#[]@!$&'()*+,;=%"

PAGE_ID_FIELD = "X-Page-ID"


class ArchiveError(ValueError):
    """Raised when an archive is truncated or malformed."""


def build_page_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an `original`."""
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _page_record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    if original := page["original"]:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _page_record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _serialize_record(
        fields,
        _serialize_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b""),
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: stridelake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )


def open_archive(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor using the file's dictionary, if any, and seek to the first record."""
    header_size = struct.calcsize(FRAME_HEADER_FORMAT)
    magic, length = struct.unpack(
        FRAME_HEADER_FORMAT, file.read(header_size).ljust(header_size)
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def iter_frames(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each frame after the dictionary."""
    decompressor = open_archive(file)
    buffer = b""
    while buffer := buffer or file.read(io.DEFAULT_BUFFER_SIZE):
        offset = file.tell() - len(buffer)
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        while not frame.eof:
            if not (chunk := file.read(io.DEFAULT_BUFFER_SIZE)):
                raise ArchiveError(f"The frame at byte {offset} is cut short")
            parts.append(frame.decompress(chunk))
        buffer = frame.unused_data
        yield offset, b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields, keyed by lowercase name, and its payload without HTTP headers."""
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(body) - 4
    ):
        raise ArchiveError("A frame does not hold exactly one record")
    block = body[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return fields, block


def _serialize_record(fields: Mapping, block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _serialize_headers(start_line: str, fields: Mapping) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=URI_SAFE_CHARACTERS) if url else "about:blank"


def _page_record_id(page: Mapping, digest: str, date: str) -> str:
    return _record_id(page["page_id"], page["url"], digest, date)


def _record_id(*parts: object) -> str:
    """Return a deterministic record ID, so that a retried task writes the same ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"
