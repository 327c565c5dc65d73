"""Read legacy ARC records (versions 1 and 2), and read and write WARC records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from fundflow.llm.task_files import open_file

# Record header patterns by ARC version. URLs and content types may contain spaces.
_COMMON_FIELDS = r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<mime>.+?)"
_HEADER_PATTERNS = {
    b"1": re.compile(rf"{_COMMON_FIELDS} (?P<length>\d+)", re.ASCII),
    b"2": re.compile(
        rf"{_COMMON_FIELDS} (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) "
        r"(?P<offset>\d+) (?P<filename>\S+) (?P<length>\d+)",
        re.ASCII,
    ),
}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_MAX_READ_BYTES = 1 << 20
_CORRUPTION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


@contextmanager
def _open_decompressed(uri: str) -> Iterator[BinaryIO]:
    with open_file(uri) as raw_stream:
        stream = io.BufferedReader(raw_stream, _MAX_READ_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


def _read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length > 0:
        chunks.append(stream.read(min(length, _MAX_READ_BYTES)))
        if not chunks[-1]:
            raise EOFError("a record is shorter than its declared length")
        length -= len(chunks[-1])
    return b"".join(chunks)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of an HTTP or WARC header, keyed by lowercase name."""
    lines = (
        line.decode(errors="replace").partition(":") for line in header.splitlines()[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header (empty if absent) and its payload."""
    header_end = _BLANK_LINE.search(block).end() if block.startswith(b"HTTP/") else 0
    return block[:header_end], block[header_end:]


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(archive_path: str, ordinal: int) -> str:
    """Return a deterministic record ID derived from the archive path and the record's ordinal."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive_path}#{ordinal}').urn}>"


class ArcRecord(NamedTuple):
    """An ARC record. The version block has ``ordinal`` 0, and ``date`` is in WARC format."""

    ordinal: int
    url: str
    ip: str
    date: str
    mime: str
    block: bytes


class ArcReader:
    """Streams the records of a plain or gzipped ARC file, reporting corruption in ``problem``.

    After a malformed header line, reading resumes at the next valid one.
    """

    def __init__(self, uri: str):
        self._uri = uri
        self.problem: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            with _open_decompressed(self._uri) as stream:
                yield from self._captures(stream)
        except _CORRUPTION_ERRORS as error:
            self.problem = f"cut short: {error}"

    def _captures(self, stream: BinaryIO) -> Iterator[ArcRecord]:
        self.problem, header_pattern, ordinal = (
            "no version block",
            _HEADER_PATTERNS[b"1"],
            0,
        )
        while line := stream.readline(_MAX_READ_BYTES):
            if not (text := line.strip().decode(errors="replace")):
                continue
            header = header_pattern.fullmatch(text)
            if not ordinal and not (header and text.startswith("filedesc:")):
                return
            if not header:
                self.problem = f"unreadable header line after record {ordinal - 1}"
                continue
            block = _read_in_chunks(stream, int(header["length"]))
            if not ordinal:
                if not (
                    header_pattern := _HEADER_PATTERNS.get(block.partition(b" ")[0])
                ):
                    return
                self.problem = None
            date = "{}{}{}{}-{}{}-{}{}T{}{}:{}{}:{}{}Z".format(
                *header["date"].ljust(14, "0")
            )
            yield ArcRecord(
                ordinal, header["url"], header["ip"], date, header["mime"], block
            )
            ordinal += 1


def encode_warc_record(
    fields: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a WARC record as a separate gzip member, allowing random access by offset."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return gzip.compress(record, compression_level, mtime=0)


def iter_warc_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in a plain or gzipped WARC file.

    Raises:
        ValueError: If a record has no WARC header, or a block does not match its SHA-1 digest.
    """
    with _open_decompressed(uri) as stream:
        while header := stream.readline(_MAX_READ_BYTES):
            if not header.strip():
                continue
            if not header.startswith(b"WARC/"):
                raise ValueError(f"{uri} holds something other than WARC records")
            while (line := stream.readline(_MAX_READ_BYTES)).strip():
                header += line
            fields = parse_header_fields(header)
            block = _read_in_chunks(stream, int(fields["content-length"]))
            digest = fields.get("warc-block-digest", "")
            if digest.startswith("sha1:") and digest != sha1_digest(block):
                raise ValueError(
                    f"{fields['warc-record-id']} in {uri} fails its digest"
                )
            yield fields, block
