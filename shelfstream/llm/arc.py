"""Read ARC web archive files (versions 1 and 2), either uncompressed or gzipped.

A file starts with a `filedesc://` record whose block specifies the version. Each record consists of a header line, a
block of the byte length declared in that header, and a line feed.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from typing import BinaryIO

# Header line fields, by ARC version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}

# Early crawlers left spaces in URLs and content types, and wrote dates with missing or fractional seconds.
_FIELD_PATTERNS = {
    "url": r"[A-Za-z][\w+.-]*:.*?",
    "date": r"\d{8}|\d{12}|\d{14,17}",
    "content_type": r"\S.*?",
    "result_code": r"-|-?\d+",
    "offset": r"-|\d+",
    "length": r"\d{1,18}",
}
_HEADER_PATTERNS = {
    version: re.compile(
        " ".join(
            f"(?P<{name}>{_FIELD_PATTERNS.get(name, '[^ ]+')})" for name in fields
        ),
        re.ASCII,
    )
    for version, fields in HEADER_FIELDS.items()
}
_MAX_LINE_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 14
# Buffer up to this many decompressed bytes of a gzip member until its checksum is verified.
_MAX_UNVERIFIED_BYTES = 1 << 26
_GZIP_MAGIC = b"\x1f\x8b\x08"
_LINE_ENDS = (b"\n", b"\r\n")


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record, with the `offset` of its header line in the uncompressed file."""

    offset: int
    version: int
    header: dict[str, str]
    date: datetime
    block: bytes

    @property
    def url(self) -> str:
        return self.header["url"]

    @property
    def describes_file(self) -> bool:
        return self.url.startswith("filedesc:")


@dataclass(frozen=True)
class CorruptSpan:
    """A section of a file that cannot be parsed as a record."""

    offset: int
    problem: str


def _parse_header(
    line: bytes, version: int
) -> tuple[int, dict[str, str], datetime] | None:
    """Parse a header line into (version, fields, date), or return None if it is invalid.

    The version of a `filedesc:` header is inferred from its format.
    """
    text = line.rstrip(b"\r\n").decode("utf-8", "surrogateescape")
    for candidate in (2, 1) if text.startswith("filedesc:") else (version,):
        if match := _HEADER_PATTERNS[candidate].fullmatch(text):
            digits = match["date"].ljust(14, "0")
            parts = [digits[:4], *(digits[i : i + 2] for i in range(4, 14, 2))]
            try:
                return (
                    candidate,
                    match.groupdict(),
                    datetime(*map(int, parts), tzinfo=UTC),
                )
            except ValueError:
                return None
    return None


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """Decompress the gzip member at the current file position, leaving the position at the end of the member."""
    decompressor = zlib.decompressobj(wbits=31)
    buffer = bytearray()
    while not decompressor.eof:
        if len(buffer) > _MAX_UNVERIFIED_BYTES:
            yield bytes(buffer)
            buffer.clear()
        if not (compressed := file.read(_READ_CHUNK_BYTES)):
            raise zlib.error("the file ends inside a member")
        buffer += decompressor.decompress(compressed)
    file.seek(file.tell() - len(decompressor.unused_data))
    yield bytes(buffer)


def _read_gzip_members(file: BinaryIO) -> Iterator[bytes | zlib.error]:
    """Yield the decompressed content of each gzip member. On a corrupt member, yield the error and scan for the next."""
    start, size = 0, file.seek(0, io.SEEK_END)
    while file.seek(start) < size:
        try:
            yield from _inflate(file)
            start = file.tell()
        except zlib.error as error:
            yield error
            file.seek(start + 1)
            magic_offset = file.read(_READ_CHUNK_BYTES + len(_GZIP_MAGIC)).find(
                _GZIP_MAGIC
            )
            start = min(
                start + 1 + (magic_offset if magic_offset >= 0 else _READ_CHUNK_BYTES),
                size,
            )


class _PushbackStream:
    """A stream over byte chunks that supports pushing bytes back to be read again."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks, self._open = iter(chunks), []

    def read(self, size: int, line: bool = False) -> bytes:
        """Read up to `size` bytes. A corrupt length may be huge, so memory is allocated only for the available data."""
        parts = [b""]
        while size and not (line and parts[-1].endswith(b"\n")):
            if not self._open:
                if (chunk := next(self._chunks, None)) is None:
                    break
                self.hand_back(chunk)
            if part := (
                self._open[-1].readline(size) if line else self._open[-1].read(size)
            ):
                parts.append(part)
                size -= len(part)
            else:
                self._open.pop()
        return b"".join(parts)

    def hand_back(self, data: bytes) -> None:
        self._open.append(io.BytesIO(data))


def read_arc(content: bytes | BinaryIO) -> Iterator[ArcRecord | CorruptSpan]:
    """Yield the records of an ARC file, and a `CorruptSpan` for each section that cannot be parsed.

    After corrupt data, reading resumes at the next header line, skipping to the next valid gzip member if necessary.
    """
    file = io.BytesIO(content) if isinstance(content, bytes) else content
    prefix, gzip_magic, _ = file.read(_READ_CHUNK_BYTES).partition(_GZIP_MAGIC)
    file.seek(0)
    # The first gzip member may itself be corrupt. In an uncompressed file, a header line precedes any gzipped payload.
    is_gzipped = gzip_magic and not any(
        _parse_header(line, version=1) for line in prefix.splitlines()
    )
    chunks = (
        _read_gzip_members(file)
        if is_gzipped
        else iter(partial(file.read, _MAX_LINE_BYTES), b"")
    )
    version, offset, is_resyncing = 1, 0, False
    for is_valid, group in groupby(chunks, lambda chunk: isinstance(chunk, bytes)):
        if not is_valid:
            yield CorruptSpan(offset, f"the compressed data breaks off: {next(group)}")
            is_resyncing = True
            continue
        stream = _PushbackStream(group)
        while line := stream.read(_MAX_LINE_BYTES, line=True):
            start, offset = offset, offset + len(line)
            if line in _LINE_ENDS:
                continue
            if (parsed := _parse_header(line, version)) is None:
                if not is_resyncing:
                    yield CorruptSpan(start, f"no header line of version {version}")
                is_resyncing = True
                continue
            version, header, date = parsed
            record = ArcRecord(
                start, version, header, date, stream.read(int(header["length"]))
            )
            # Writers differ on whether the length of a `filedesc:` record includes its trailing line feed.
            terminator = b"" if record.describes_file else stream.read(2, line=True)
            if is_resyncing := len(record.block) < int(
                header["length"]
            ) or terminator not in (b"", *_LINE_ENDS):
                yield CorruptSpan(
                    start,
                    f"the block does not end after the {header['length']} bytes declared",
                )
                stream.hand_back(record.block + terminator)
                continue
            if record.describes_file and record.block[:2] in (b"1 ", b"2 "):
                version = int(record.block[:1])
            offset += len(record.block) + len(terminator)
            yield record
