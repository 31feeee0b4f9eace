"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record is malformed, oversized or fails digest verification."""


@dataclass
class WarcRecord:
    """A record stored in `length` bytes at `offset`. `payload` is None if `error` is set."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compute_labelled_digest(content: bytes) -> str:
    """Return the WARC digest header value for `content`, as `sha256:<hex>`."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def build_gzip_member(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting None headers and adding the length and block digest."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        wbits=_GZIP_WBITS,
    )


class _BufferedCursor:
    """Buffered sequential reader that can rewind to recover from corrupt data."""

    def __init__(self, file: BinaryIO):
        self.position = 0
        self._file = file
        self._buffer = memoryview(b"")
        self._buffer_start = 0

    def peek(self) -> memoryview:
        """Return the next chunk without advancing the position, or an empty view at EOF."""
        if not 0 <= self.position - self._buffer_start < len(self._buffer):
            self._file.seek(self.position)
            self._buffer_start, self._buffer = self.position, memoryview(
                self._file.read(_READ_CHUNK_BYTES)
            )
        offset = self.position - self._buffer_start
        return self._buffer[offset : offset + _INFLATE_CHUNK_BYTES]

    def skip_to(self, marker: bytes) -> None:
        """Advance to the next occurrence of `marker`, or to EOF if there is none."""
        overlap = b""
        while chunk := self.peek():
            window = overlap + chunk
            if (index := window.find(marker)) >= 0:
                self.position += index - len(overlap)
                return
            self.position += len(chunk)
            overlap = window[1 - len(marker) :]


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Yield the records of an archive in order, holding one in memory at a time.

    If a member fails to decompress, reading resumes at the next gzip header.
    """
    cursor = _BufferedCursor(file)
    while cursor.peek():
        record = WarcRecord(cursor.position, 0)
        try:
            _parse_record(_inflate(cursor, max_record_bytes), record)
        except zlib.error as exc:
            record.error = f"broken gzip member: {exc}"
            cursor.position = record.offset + 1
            cursor.skip_to(_GZIP_MAGIC)
        except CorruptRecordError as exc:
            record.error = str(exc)
        record.length = cursor.position - record.offset
        yield record


def _inflate(cursor: _BufferedCursor, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    size = 0
    while not decompressor.eof:
        if not (compressed := cursor.peek()):
            raise zlib.error("the file ends inside it")
        chunk = decompressor.decompress(compressed)
        cursor.position += len(compressed) - len(decompressor.unused_data)
        size += len(chunk)
        if size <= max_bytes:
            chunks.append(chunk)
    if size > max_bytes:
        raise CorruptRecordError(
            f"a record of {size} bytes is over the limit of {max_bytes}"
        )
    return b"".join(chunks)


def _parse_record(content: bytes, record: WarcRecord) -> None:
    header_bytes, _, body = content.partition(_HEADER_TERMINATOR)
    if not header_bytes.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    headers = record.headers = _fields(header_bytes)
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise CorruptRecordError("no valid Content-Length")
    block = body[: int(length)]
    terminator = body[int(length) :]
    if terminator != _HEADER_TERMINATOR:
        raise CorruptRecordError("the record doesn't end where Content-Length says")
    _verify_digest(block, headers.get("warc-block-digest"), "block")

    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_HEADER_TERMINATOR)
        record.http_headers = _fields(http_header_bytes)
    if headers.get("warc-type") != "revisit":
        # A payload truncated at fetch time carries the full payload's digest, so skip the check.
        if "warc-truncated" not in headers:
            _verify_digest(payload, headers.get("warc-payload-digest"), "payload")
        record.payload = payload


def _fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the headers after the start line, lowercasing names and comma-joining duplicates."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields: dict[str, str] = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _verify_digest(
    content: bytes, expected_digest: str | None, digest_kind: str
) -> None:
    """Verify `content` against a hex or base32 digest header, if one is present."""
    if expected_digest is None:
        return
    algorithm, _, value = expected_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"the {digest_kind} digest uses an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if value != digest.hex() and value.rstrip("=") != _encode_base32(digest):
        raise CorruptRecordError(f"the {digest_kind} digest doesn't match")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=").lower()
