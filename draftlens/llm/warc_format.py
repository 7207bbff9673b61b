"""Serialize WARC 1.1 records, one per gzip member, and read them from a byte range."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_COMPRESSION_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_CONTROL_OR_OUTER_SPACE = re.compile(r"[\x00-\x1f\x7f]|^ | \Z")
_SCAN_BYTES = 1 << 16
_READ_BYTES = 1 << 13
# Deflate stores at most this many payload bytes uncompressed before writing another block header.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when no valid WARC record is found at the expected offset."""


class Record(NamedTuple):
    """A WARC record with its gzip member's start and end offsets, and headers keyed by lowercase name."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting null headers and percent-encoding control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                f"{name}: {_CONTROL_OR_OUTER_SPACE.sub(lambda match: quote(match[0]), str(value))}"
            )
    record = b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_FORMAT)


def read_records_in_range(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[Record]:
    """Yield the records whose gzip member starts in the byte range ``[start, end)``."""
    valid_offsets = (
        offset
        for offset in _find_magic_offsets(file, start, end)
        if _is_record_start(file, offset, file_size)
    )
    offset = next(valid_offsets, end) if start else 0
    if offset >= end:
        return
    while offset < end:
        record = _read_record(file, offset)
        yield record
        offset = record.end
    # The next split skips members that closely precede corrupt data. Raise here to avoid silent data loss.
    _validate_member_chain(file, offset, file_size)


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _SCAN_BYTES):
        file.seek(chunk_start)
        data = file.read(min(_SCAN_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, data)
        )


def _is_record_start(file: BinaryIO, offset: int, file_size: int) -> bool:
    """Return whether ``offset`` starts a top-level record, as opposed to a false match or nested archive.

    Records nested in a payload are contiguous only within one stored block, so they fail chain validation.
    """
    try:
        _validate_member_chain(file, offset, file_size)
    except CorruptArchiveError:
        return False
    return True


def _validate_member_chain(file: BinaryIO, offset: int, file_size: int) -> None:
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, file_size)
    while offset < lookahead_end:
        offset = _read_record(file, offset).end


def _read_record(file: BinaryIO, offset: int) -> Record:
    try:
        data, end = _inflate_member(file, offset)
        header_bytes, _, body = data.partition(_BLANK_LINE)
        lines = re.split(r"\r\n(?![ \t])", header_bytes.decode(errors="replace"))[1:]
        headers = {
            name.lower(): value.strip(" \t")
            for name, value in (line.split(":", 1) for line in lines)
        }
        length = int(headers["content-length"])
        if body[length:] != _BLANK_LINE:
            raise ValueError("the member does not hold exactly one record")
    except (zlib.error, KeyError, ValueError) as error:
        raise CorruptArchiveError(
            f"No WARC record at byte {offset}: {error}"
        ) from error
    return Record(offset, end, headers, body[:length])


def _inflate_member(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    data = bytearray()
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise ValueError("the file ends inside the member")
        data += decompressor.decompress(compressed)
        if not _VERSION_PREFIX.startswith(data[: len(_VERSION_PREFIX)]):
            raise ValueError("the version line is missing")
    return bytes(data), file.tell() - len(decompressor.unused_data)
