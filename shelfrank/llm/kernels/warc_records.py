"""WARC record (ISO 28500) serialization and a fault-tolerant reader that resynchronizes after corrupt data."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_RECORD_START_BYTES = len(b"WARC/0.18\r\n")
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HEADER = re.compile(_BLANK_LINE + rb"|\r\nWARC/")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HEADER_FIELD = re.compile(r"([!-9;-~]+):[ \t]*([^\r\n]*)")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_SEGMENT_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A valid record with lowercase field names and its byte range in the file."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the first validation failure in that range."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def format_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting None fields. Compress it as a separate gzip member unless `gzip_level` is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def recover_records(
    stream: BinaryIO | _GzipMemberStream, size: int, may_inflate: bool = True
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records and corrupt ranges of a seekable stream, which together cover every byte.

    After a validation failure, scanning for a gzip member or version line resumes at the next byte, because the
    length declared by a corrupt record cannot be trusted. Items inside a gzip member are reported with the member's
    byte range. A corrupt member is reported as a corrupt range; any of its records that pass block digest
    verification are still yielded, with a zero-length range at the member's start.
    """
    position = 0
    corrupt_range = None
    recovered_ids = set()
    while position < size:
        try:
            if (
                may_inflate
                and _read_at(stream, position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                items = _read_gzip_member(stream, position)
            else:
                items = [_read_record(stream, position, size)]
                # Rescanning a stored (uncompressed) gzip member finds its records again, so skip the duplicates.
                if not recovered_ids.isdisjoint(_get_record_identity(items[0])):
                    raise _CorruptRecordError("corrupt gzip member")
            for item in items:
                if corrupt_range:
                    yield corrupt_range._replace(end=position)
                yield item
                corrupt_range = None
                if item.end == position:
                    recovered_ids.update(_get_record_identity(item))
            position, recovered_ids = item.end, set()
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, size, str(error))
            position = _find_pattern(stream, _RECORD_START, position + 1, size)
    if corrupt_range:
        yield corrupt_range


def _get_record_identity(record: WarcRecord) -> tuple[str, str | None]:
    return record.fields["warc-record-id"], record.fields.get("warc-block-digest")


def _read_at(stream: BinaryIO | _GzipMemberStream, position: int, count: int) -> bytes:
    stream.seek(position)
    return stream.read(count)


def _find_pattern(
    stream: BinaryIO | _GzipMemberStream, pattern: re.Pattern, position: int, size: int
) -> int:
    for chunk_start in range(position, size, _CHUNK_BYTES):
        if match := pattern.search(
            _read_at(stream, chunk_start, _CHUNK_BYTES + _MAX_RECORD_START_BYTES)
        ):
            return chunk_start + match.start()
    return size


class _GzipMemberStream:
    """A seekable stream over the decompressed content of a gzip member, up to the first `failure`, if any.

    At most two segments are cached. Others are decompressed again on demand from the state saved at their start.
    """

    def __init__(self, stream: BinaryIO, start: int):
        self._stream = stream
        self._position = 0
        self._starts = []
        self._states = []
        self.size = 0
        self.end = start
        self.failure = None
        inflater = zlib.decompressobj(_GZIP_WBITS)
        while not inflater.eof and not self.failure:
            self._starts.append(self.size)
            self._states.append((self.end, inflater))
            segment, self.end, inflater, self.failure = self._inflate(
                self.end, inflater
            )
            self.size += len(segment)
        self._held = {len(self._starts) - 1: segment}

    def seek(self, position: int) -> None:
        self._position = position

    def read(self, count: int) -> bytes:
        parts = []
        end = min(self._position + count, self.size)
        while self._position < end:
            index = bisect_right(self._starts, self._position) - 1
            if index not in self._held:
                self._held = dict(
                    [
                        self._held.popitem(),
                        (index, self._inflate(*self._states[index])[0]),
                    ]
                )
            parts.append(
                self._held[index][
                    self._position - self._starts[index] : end - self._starts[index]
                ]
            )
            self._position += len(parts[-1])
        return b"".join(parts)

    def _inflate(self, position: int, inflater) -> tuple:
        """Decompress one segment and return (data, next position, inflater state, failure reason or None)."""
        parts = []
        size = 0
        read_size = _CHUNK_BYTES
        failure = None
        while size < _SEGMENT_BYTES and not inflater.eof and not failure:
            chunk = _read_at(self._stream, position, read_size)
            inflater_copy = inflater.copy()
            try:
                parts.append(inflater_copy.decompress(chunk))
            except zlib.error:
                # Retry with half the read size to recover the data before the corrupt byte.
                read_size, failure = read_size // 2, (
                    None if read_size > 1 else "corrupt gzip member"
                )
            else:
                position, size = position + len(chunk) - len(
                    inflater_copy.unused_data
                ), size + len(parts[-1])
                inflater, failure = inflater_copy, (
                    None if chunk else "truncated gzip member"
                )
        return b"".join(parts), position, inflater, failure


def _read_gzip_member(
    stream: BinaryIO, start: int
) -> Iterator[WarcRecord | CorruptRange]:
    member = _GzipMemberStream(stream, start)
    for item in recover_records(member, member.size, may_inflate=False):
        if member.failure:
            if (
                isinstance(item, WarcRecord)
                and _parse_block_digest(item.fields)[0] in _DIGEST_ALGORITHMS
            ):
                yield item._replace(start=start, end=start)
        elif isinstance(item, CorruptRange) and item.end - item.start == member.size:
            raise _CorruptRecordError(item.reason)
        else:
            yield item._replace(start=start, end=member.end)
    if member.failure or not member.size:
        raise _CorruptRecordError(member.failure or "empty gzip member")


def _read_record(
    stream: BinaryIO | _GzipMemberStream, start: int, size: int
) -> WarcRecord:
    if not _VERSION_LINE.match(_read_at(stream, start, _MAX_RECORD_START_BYTES)):
        raise _CorruptRecordError("no version line")
    header_end = _find_pattern(stream, _END_OF_HEADER, start, size)
    if _read_at(stream, header_end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("unterminated header")
    fields = _parse_fields(
        _read_at(stream, start, header_end - start).decode(errors="replace")
    )

    length = int(fields["content-length"])
    block_start = header_end + len(_BLANK_LINE)
    end = block_start + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("truncated record")
    # Check the record terminator before reading the block, so an invalid length cannot cause a large allocation.
    if _read_at(stream, block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    block = _read_at(stream, block_start, length)
    if not _digest_matches(block, *_parse_block_digest(fields)):
        raise _CorruptRecordError("wrong block digest")
    return WarcRecord(start, end, fields, block)


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in _HEADER_CONTINUATION.sub(" ", header).split("\r\n")[1:]:
        # A duplicate required field indicates a truncated header that runs into the next record's header.
        if not (match := _HEADER_FIELD.fullmatch(line)) or (
            (name := match[1].lower()) in fields and name in _REQUIRED_FIELDS
        ):
            raise _CorruptRecordError("malformed header")
        fields[name] = match[2].rstrip(" \t")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    return fields


def _parse_block_digest(fields: Mapping[str, str]) -> tuple[str, str]:
    return fields.get("warc-block-digest", "").lower().partition(":")[::2]


def _digest_matches(block: bytes, algorithm: str, expected: str) -> bool:
    """Check the block against a hex or base32 digest. A missing digest or unsupported algorithm passes."""
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
