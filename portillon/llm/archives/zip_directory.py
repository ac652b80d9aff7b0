"""Locate the members of a ZIP file by parsing its central directory with a few range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and layouts (PKWARE's APPNOTE, section 4.3); unused fields are skipped.
_EOCD_RECORD = b"PK\x05\x06", struct.Struct("<4x6xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4x4xQ4x")
_ZIP64_EOCD_RECORD = b"PK\x06\x06", struct.Struct("<4x28xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4x22xHH")
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF


class ArchiveError(ValueError):
    """Raised when a package or record is malformed or unsupported."""


class ZipMember(NamedTuple):
    """A ZIP entry whose data occupies ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def iter_zip_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file without reading their data."""
    num_entries, size, start = _locate_central_directory(file)
    directory, offset = file.read_at(size, start), 0
    for _ in range(num_entries):
        flags, method, size, uncompressed_size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, directory, offset
        )
        name_start = offset + _DIRECTORY_ENTRY[1].size
        extra_start = name_start + lengths[0]
        offset = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, size, header_offset = _resolve_zip64_fields(
            (uncompressed_size, size, header_offset),
            directory[extra_start : extra_start + lengths[1]],
        )
        # The name and extra field lengths in the local header can differ from those in the central directory.
        local_lengths = _unpack(
            _LOCAL_HEADER, file.read_at(_LOCAL_HEADER[1].size, header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL_HEADER[1].size + sum(local_lengths),
            size,
        )


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and start offset."""
    signature, layout = _EOCD_RECORD
    tail_size = min(
        file.size(), _ZIP64_LOCATOR[1].size + layout.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the ZIP comment; the real EOCD record is the one whose comment ends at EOF.
    offset = tail.rfind(signature, 0, max(len(tail) - layout.size + len(signature), 0))
    while offset >= 0 and offset + layout.size + layout.unpack_from(tail, offset)[
        -1
    ] != len(tail):
        offset = tail.rfind(signature, 0, offset)
    if offset < 0:
        raise ArchiveError(
            "no central directory: the file is cut short or is no ZIP file"
        )
    locator_offset = offset - _ZIP64_LOCATOR[1].size
    if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        return _unpack(
            _ZIP64_EOCD_RECORD,
            file.read_at(
                _ZIP64_EOCD_RECORD[1].size,
                *_unpack(_ZIP64_LOCATOR, tail, locator_offset),
            ),
        )
    return layout.unpack_from(tail, offset)[:3]


def _resolve_zip64_fields(fields: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace overflowed fields with their 64-bit values from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{fields.count(_IN_ZIP64_EXTRA)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if field == _IN_ZIP64_EXTRA else field
                for field in fields
            )
        extra = extra[4 + size :]
    return fields


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ArchiveError(f"expected a ZIP record with signature {signature!r}")
    return layout.unpack_from(data, offset)
