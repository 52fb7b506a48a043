"""Locate the members of a ZIP file using range reads, without extracting them."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class CorruptArchiveError(ValueError):
    """Raised when a package, index or record is malformed."""


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def read(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise CorruptArchiveError(
                f"the ZIP record {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.fields, data, offset)


# ZIP record signatures and struct layouts; unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<12x II H")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8x Q 4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40x QQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8x HH 8x II HHH 8x I")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26x HH")
_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A ZIP entry whose raw, possibly compressed data spans ``size`` bytes from file ``offset``."""

    name: str
    method: int
    offset: int
    size: int


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 EOCD record if present."""
    eocd_size = _EOCD.size
    locator_size = _ZIP64_EOCD_LOCATOR.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The comment may also contain the signature; the real EOCD is followed only by its comment.
    pos = tail.rfind(
        _EOCD.signature, 0, max(len(tail) - eocd_size + len(_EOCD.signature), 0)
    )
    while pos >= 0 and pos + eocd_size + _EOCD.read(tail, pos)[2] != len(tail):
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise CorruptArchiveError("this is no ZIP file, or its end is cut off")
    if pos < locator_size or not tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, pos - locator_size
    ):
        return _EOCD.read(tail, pos)[:2]
    (offset,) = _ZIP64_EOCD_LOCATOR.read(tail, pos - locator_size)
    return _ZIP64_EOCD.read(file.read_at(_ZIP64_EOCD.size, offset))


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while _SEE_ZIP64 in values and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_HEADER.read(directory, pos)
        )
        name_offset = pos + _CENTRAL_HEADER.size
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], extra
        )
        # The local header has its own name and extra field, often with different lengths.
        header_size = _LOCAL_HEADER.size + sum(
            _LOCAL_HEADER.read(file.read_at(_LOCAL_HEADER.size, header_offset))
        )
        yield ZipMember(name, method, header_offset + header_size, size)
        pos = name_offset + sum(lengths)


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the non-empty lines of a stored or deflated member, which may itself be gzipped."""
    end = member.offset + member.size
    starts = range(member.offset, end, _READ_BYTES)
    chunks = (file.read_at(min(_READ_BYTES, end - start), start) for start in starts)
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    elif member.method != STORED:
        raise CorruptArchiveError(
            f"{member.name} uses the unknown compression {member.method}"
        )
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from filter(bytes.strip, lines)
    if partial_line.strip():
        yield partial_line
