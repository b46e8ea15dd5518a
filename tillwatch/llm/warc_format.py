"""One WARC record to bytes, and the salvaging scan of one archive, for use inside tasks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII | re.DOTALL)
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
READ_BYTES = 1 << 13
PAGE_BYTES = 1 << 23
MAX_HEADER_BYTES = 1 << 24


class Record(NamedTuple):
    """A sound record in the bytes from `start` to `end`. Field names are in lower case."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one. Transfer encodings are left as is."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """Bytes that gave no sound record, and the first check that they failed."""

    start: int
    end: int
    reason: str


class CorruptRecordError(Exception):
    """A failed check, named by the message."""


def encode(fields: dict[str, str], block: bytes, compress: bool) -> bytes:
    """A record with its length and block digest, as a gzip member of its own if compressed."""
    checks = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in (fields | checks).items()),
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return gzip.compress(record, compresslevel=6, mtime=0) if compress else record


def scan(
    file: pa.NativeFile, most_bytes: int, members: bool = True
) -> Iterator[Record | Gap]:
    """Every sound record of the file, and a gap for each stretch of bytes between them.

    After a failed check, the scan goes on at the next gzip member or version line that starts a
    sound record. It streams members of any size, and records of at most `most_bytes`.
    """
    at, size, gap = 0, file.size(), None
    while at < size:
        try:
            if members and _read(file, at, len(GZIP_MAGIC)) == GZIP_MAGIC:
                member = _GzipMemberReader(file, at, most_bytes)
                found, end, fault = member.entries(), member.end, member.fault
            else:
                record = _read_record(file, at, most_bytes)
                found, end, fault = [record], record.end, None
        except CorruptRecordError as damage:
            gap = gap or Gap(at, size, str(damage))
            at = _find_next_record_start(file, at + 1)
            continue
        if gap:
            yield gap._replace(end=at)
        yield from found
        at = end
        gap = Gap(end, size, fault) if fault else None
    if gap:
        yield gap


class _GzipMemberReader:
    """The content of the gzip member at `start` as a file, of which only a few pages are held.

    A first pass finds the member's `end`, and lets zlib check its CRC and length. It saves the
    inflater's state before each page, so that any page can be inflated again by itself.

    A member with a `fault`, being cut off or corrupt, ends with the last record that is trusted.
    """

    def __init__(self, file: pa.NativeFile, start: int, most_bytes: int):
        self._file = file
        self._most_bytes = most_bytes
        self._states = []
        self._size = 0
        self.start = self.end = start
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        goes_on = True
        while goes_on:
            self._states.append((inflater.copy(), self.end))
            page, self.end, self._is_corrupt = _decompress_chunk(
                file, inflater, self.end, PAGE_BYTES
            )
            self._size += len(page)
            goes_on = len(page) == PAGE_BYTES and not inflater.eof
        self._pages = {len(self._states) - 1: page}
        self.fault = None
        if self._is_corrupt or not inflater.eof:
            self.fault = "bad_gzip" if self._is_corrupt else "truncated"
            self._shorten()

    def entries(self) -> Iterator[Record | Gap]:
        """The records and gaps inside. Content without any sound record is damage to the member."""
        inside = self._scan()
        first = list(islice(inside, 2))
        if len(first) == 1 and isinstance(first[0], Gap):
            raise CorruptRecordError(first[0].reason)
        return (
            one._replace(start=self.start, end=self.end) for one in chain(first, inside)
        )

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, at: int) -> bytes:
        return b"".join(
            self._page(edge // PAGE_BYTES)[max(at - edge, 0) : at + length - edge]
            for edge in range(at - at % PAGE_BYTES, at + length, PAGE_BYTES)
        )

    def _scan(self) -> Iterator[Record | Gap]:
        """Corrupt bytes may inflate to wrong ones unnoticed, so only a digest vouches for those."""
        for one in scan(self, self._most_bytes, members=False):
            unproven = (
                self._is_corrupt and isinstance(one, Record) and not _digest(one.fields)
            )
            yield Gap(one.start, one.end, self.fault) if unproven else one

    def _shorten(self) -> None:
        """With no CRC to vouch for it, a sound record counts only if another starts after it."""
        ends = (one.end for one in self._scan() if isinstance(one, Record))
        followed = (
            end for end in ends if VERSION_LINE.match(_read(self, end, READ_BYTES))
        )
        self._size = max(followed, default=0)
        if not self._size:
            raise CorruptRecordError(self.fault)
        number, length = divmod(self._size, PAGE_BYTES)
        inflater, at = self._states[number]
        _, self.end, _ = _decompress_chunk(self._file, inflater.copy(), at, length)

    def _page(self, number: int) -> bytearray:
        if number not in self._pages:
            inflater, at = self._states[number]
            self._pages = {
                n: page for n, page in self._pages.items() if abs(n - number) == 1
            }
            self._pages[number], *_ = _decompress_chunk(
                self._file, inflater.copy(), at, PAGE_BYTES
            )
        return self._pages[number]


def _read_record(file: pa.NativeFile, start: int, most_bytes: int) -> Record:
    head = _read(file, start, READ_BYTES)
    if not VERSION_LINE.match(head):
        raise CorruptRecordError("no_version_line")
    while BLANK_LINE not in head:
        if len(head) >= min(MAX_HEADER_BYTES, file.size() - start):
            raise CorruptRecordError("unended_header")
        head = _read(file, start, 2 * len(head))
    head = head[: head.index(BLANK_LINE)]
    fields = _parse_header_fields(head.decode(errors="replace"))
    length = int(fields["content-length"])
    block_start = start + len(head) + len(BLANK_LINE)
    end = block_start + length + len(BLANK_LINE)
    if end > file.size():
        raise CorruptRecordError("truncated")
    if _read(file, block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong_length")
    if length > most_bytes:
        raise CorruptRecordError("too_large")
    block = _read(file, block_start, length)
    if (stated := _digest(fields)) and not _digest_matches(*stated, block):
        raise CorruptRecordError("wrong_digest")
    return Record(start, end, fields, block)


def _parse_header_fields(head: str) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", head)
    matches = [FIELD_PATTERN.fullmatch(line) for line in unfolded.split("\r\n")[1:]]
    if not all(matches):
        raise CorruptRecordError("bad_header")
    names = [match[1].lower() for match in matches]
    fields = dict(zip(names, (match[2].strip(" \t") for match in matches)))
    # A header that was cut off runs into the next record's, and then has these fields twice.
    once = all(names.count(name) == 1 for name in MANDATORY_FIELDS)
    if not once or not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("bad_header")
    return fields


def _digest(fields: dict[str, str]) -> tuple[str, str] | None:
    """The algorithm and value of the block digest, unless it is absent or of an unknown kind."""
    label, _, value = fields.get("warc-block-digest", "").partition(":")
    algorithm = label.lower().replace("-", "")
    return (algorithm, value) if algorithm in DIGEST_ALGORITHMS else None


def _digest_matches(algorithm: str, value: str, block: bytes) -> bool:
    """Digests are written in base 16, 32 or 64."""
    digest = hashlib.new(algorithm, block).digest()
    written = value.rstrip("=").lower().encode()
    codes = base64.b16encode, base64.b32encode, base64.b64encode
    return any(code(digest).rstrip(b"=").lower() == written for code in codes)


def _decompress_chunk(
    file: pa.NativeFile, inflater: zlib._Decompress, at: int, length: int
) -> tuple[bytearray, int, bool]:
    """Up to `length` more bytes of content, where the input goes on, and whether it is corrupt."""
    page = bytearray()
    while len(page) < length and not inflater.eof:
        data = _read(file, at, READ_BYTES)
        try:
            page += inflater.decompress(data, length - len(page))
        except zlib.error:
            return page, at, True
        if not data:
            break
        at += len(data) - len(
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
    return page, at, False


def _find_next_record_start(file: pa.NativeFile, at: int) -> int:
    overlap = len(b"WARC/1.1\r\n")
    for offset in range(at, file.size(), READ_BYTES):
        if match := RECORD_START.search(_read(file, offset, READ_BYTES + overlap)):
            return offset + match.start()
    return file.size()


def _read(file: pa.NativeFile, at: int, length: int) -> bytes:
    return file.read_at(min(length, file.size() - at), at)
