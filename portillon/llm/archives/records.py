"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import zlib
from typing import NamedTuple

from portillon.llm.archives.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to_id string, page_id bigint, url string, date string, "
    "payload_digest string, status int, payload binary"
)

# Standard WARC profile for a revisit whose payload matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A ``RECORD_SCHEMA`` row. ``payload`` is the HTTP body, the content block if not HTTP, or empty for revisits."""

    record_type: str
    record_id: str
    refers_to_id: str | None
    page_id: int | None
    url: str | None
    date: str
    payload_digest: str | None
    status: int | None
    payload: bytes


def encode_record(record: Record) -> bytes:
    """Serialize and gzip a response or revisit record for an HTML page."""
    block = (
        f"HTTP/1.1 {record.status} OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n".encode()
        + record.payload
    )
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": record.payload_digest,
        "WARC-Refers-To": record.refers_to_id,
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if record.record_type == REVISIT else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        head.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, 1, _GZIP_FORMAT
    )


def decode_record(data: bytes) -> Record:
    """Parse a record from gzipped or uncompressed bytes."""
    try:
        content = (
            zlib.decompress(data, _GZIP_FORMAT)
            if data.startswith(_GZIP_MAGIC)
            else data
        )
        version, headers, body = _parse_message(content)
        length = int(headers["content-length"])
        if not version.startswith("WARC/") or len(body) < length:
            raise ValueError("not a whole record")
        is_http = (
            headers.get("content-type", "").startswith("application/http") and length
        )
        status, payload = (
            _parse_http_message(body[:length]) if is_http else (None, body[:length])
        )
        page_id = headers.get("warc-page-id", "")
        return Record(
            headers["warc-type"],
            headers["warc-record-id"],
            headers.get("warc-refers-to"),
            int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            headers.get("warc-target-uri"),
            headers["warc-date"],
            headers.get("warc-payload-digest"),
            status,
            payload,
        )
    except (KeyError, ValueError, zlib.error) as error:
        raise ArchiveError(f"unreadable WARC record: {error!r}") from error


def _parse_message(content: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = content.partition(_HEADER_TERMINATOR)
    start_line, *lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def _parse_http_message(block: bytes) -> tuple[int | None, bytes]:
    start_line, headers, body = _parse_message(block)
    status = (
        int(start_line.partition(" ")[2][:3])
        if start_line.startswith("HTTP/")
        else None
    )
    return status, (
        _decode_chunked_body(body)
        if body and headers.get("transfer-encoding", "").lower() == "chunked"
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (
        size := int(
            body[offset : (line_end := body.index(b"\r\n", offset))].partition(b";")[0],
            16,
        )
    ) > 0:
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        offset = line_end + size + 4
    return b"".join(chunks)
