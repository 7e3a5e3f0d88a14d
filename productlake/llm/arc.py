"""Reader for the legacy ARC web archive format, versions 1 and 2."""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO, NamedTuple

READ_BYTES = 2**24

# Header line fields. Some crawlers wrote spaces in URLs and content types, or truncated the date.
_HEADER_PREFIX = rb"(?>(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]{2,45}|-) (?P<date>[0-9]{8,17}) )(?P<content_type>.*?)"
_HEADER_V2_FIELDS = rb" (?P<status>[0-9]{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>[0-9]+|-) (?P<file>\S+)"
_HEADER_SUFFIX = rb" (?P<length>[0-9]{1,15})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(_HEADER_PREFIX + _HEADER_V2_FIELDS + _HEADER_SUFFIX),
}
HTTP_HEADER_PATTERN = re.compile(rb"HTTP/[0-9].*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class ArcRecord(NamedTuple):
    """An ARC record: its offset in the uncompressed file, its header fields and its content block."""

    offset: int
    fields: dict[str, bytes]
    block: bytes

    @property
    def is_file_header(self) -> bool:
        """Whether this is the ``filedesc`` record, which declares the file's ARC version."""
        return self.fields["url"].startswith(b"filedesc:")

    @property
    def is_truncated(self) -> bool:
        """Whether the content is shorter than its declared length because the file ended early."""
        return len(self.block) < int(self.fields["length"])

    @property
    def http_head(self) -> bytes:
        """The HTTP status line and headers, including the trailing blank line; empty for non-HTTP records."""
        match = HTTP_HEADER_PATTERN.match(self.block)
        return match[0] if match else b""

    @property
    def date(self) -> str:
        """The capture timestamp in ISO 8601 format, or ``UNKNOWN_DATE`` if it is invalid."""
        digits = self.fields["date"].decode().ljust(14, "0")
        try:
            return (
                f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:14]}').isoformat()}Z"
            )
        except ValueError:
            return UNKNOWN_DATE


class ArcReader:
    """Iterate over the records of an uncompressed stream by declared length. Lines and fields have no size limit.

    If an expected header line is malformed, lines are skipped until the next valid header and counted in
    ``skipped_bytes``. If decompression fails, iteration stops and the message is stored in ``error``.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes, self.error = 0, None

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (BadGzipFile, EOFError, zlib.error) as exc:
            self.error = str(exc)

    def _records(self) -> Iterator[ArcRecord]:
        version, position = None, 0
        while line := self._stream.readline():
            start, position = position, position + len(line)
            # Files are often concatenated, and each file's first line must be parsed before its version is known.
            versions = (
                (2, 1)
                if version is None or line.startswith(b"filedesc:")
                else (version,)
            )
            header = next(
                filter(
                    None,
                    (
                        HEADER_PATTERNS[candidate].fullmatch(line)
                        for candidate in versions
                    ),
                ),
                None,
            )
            if header is None:
                self.skipped_bytes += len(line) if line.strip() else 0
                continue
            record = ArcRecord(
                start,
                header.groupdict(),
                read_up_to(self._stream, int(header["length"])),
            )
            position += len(record.block)
            if record.is_file_header:
                version = 2 if record.block.startswith(b"2 ") else 1
            yield record


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read at most ``length`` bytes, in chunks so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
