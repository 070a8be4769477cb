"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_INPUT_BYTES = 1 << 13
_CHUNK_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def base32_sha1(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding its length and block digest and omitting null headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _RECORD_END]),
        wbits=_GZIP_WBITS,
    )


@dataclass
class Record:
    """A WARC record parsed from ``length`` bytes at ``offset``. Header names are lowercased."""

    offset: int
    length: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    http_status: int | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record cannot be parsed any further. The argument is the error code."""


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current position of ``source``, leaving ``source`` at the member's end."""

    def __init__(self, source: io.BufferedIOBase) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read1(
                _INPUT_BYTES
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise _CorruptRecordError("bad_gzip") from error
            if self._inflater.eof:
                self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise _CorruptRecordError("truncated")
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0


class _Digest:
    """Incrementally verifies a digest header such as ``sha1:...`` using the algorithm it declares."""

    def __init__(self, header_value: str | None) -> None:
        algorithm, _, self._declared = (header_value or "").partition(":")
        algorithm = algorithm.lower().replace("-", "")
        self._hash = hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def differs(self) -> bool:
        """Return True on a digest mismatch. A missing digest or an unsupported algorithm returns False."""
        if not self._hash:
            return False
        encoded_digests = (
            base64.b32encode(self._hash.digest()).decode().rstrip("="),
            self._hash.hexdigest().upper(),
        )
        return self._declared.upper().rstrip("=") not in encoded_digests


def _read_headers(
    member: io.BufferedReader, limit: int
) -> tuple[bytes, dict[str, str]]:
    """Read through the first blank line, consuming at most ``limit`` bytes.

    Returns the raw bytes and the header fields parsed after the start line.
    """
    lines, fields, name = [], {}, None
    while line := member.readline(limit):
        lines.append(line)
        limit -= len(line)
        if not line.strip(b"\r\n"):
            break
    for line in (line.decode(errors="replace") for line in lines[1:]):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = (part.strip() for part in line.split(":", 1))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return b"".join(lines), fields


def _read_record(
    member: io.BufferedReader, record: Record, most_payload_bytes: int
) -> None:
    raw_headers, record.headers = _read_headers(member, _CHUNK_BYTES)
    headers = record.headers
    content_length = record.headers.get("content-length", "")
    if (
        not raw_headers.startswith(b"WARC/")
        or not content_length.isdecimal()
        or len(content_length) > 18
    ):
        raise _CorruptRecordError("bad_header")
    remaining = int(content_length)
    block_digest = _Digest(headers.get("warc-block-digest"))
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_headers, record.http_headers = _read_headers(
            member, min(remaining, _CHUNK_BYTES)
        )
        status = b"".join(raw_headers.split(None, 2)[1:2])
        record.http_status = (
            int(status) if len(status) == 3 and status.isdigit() else None
        )
        block_digest.update(raw_headers)
        remaining -= len(raw_headers)

    # Skip payload verification for revisit and truncated records: their digest covers bytes not in this record.
    skip_verification = (
        headers.get("warc-type") == "revisit" or "warc-truncated" in headers
    )
    payload_digest = _Digest(
        None if skip_verification else headers.get("warc-payload-digest")
    )
    sha1 = hashlib.sha1()
    payload_size, chunks = remaining, []
    while remaining and (chunk := member.read(min(remaining, _CHUNK_BYTES))):
        remaining -= len(chunk)
        for digest in (block_digest, payload_digest, sha1):
            digest.update(chunk)
        if payload_size <= most_payload_bytes:
            chunks.append(chunk)
    if remaining or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise _CorruptRecordError("bad_length")
    record.payload = b"".join(chunks) if payload_size <= most_payload_bytes else None
    record.payload_bytes, record.payload_digest = (
        payload_size,
        base64.b32encode(sha1.digest()).decode(),
    )
    if payload_digest.differs() or block_digest.differs():
        record.error = (
            "bad_payload_digest" if payload_digest.differs() else "bad_block_digest"
        )


def _seek_member(source: io.BufferedIOBase, start: int) -> None:
    """Seek to the first gzip magic number at or after ``start``, or to EOF if there is none."""
    while True:
        source.seek(start)
        chunk = source.read(_INPUT_BYTES)
        if _GZIP_MAGIC in chunk:
            source.seek(start + chunk.index(_GZIP_MAGIC))
        if _GZIP_MAGIC in chunk or len(chunk) < _INPUT_BYTES:
            return
        start += len(chunk) - len(_GZIP_MAGIC) + 1


def read_records(
    source: io.BufferedReader, most_payload_bytes: int
) -> Iterator[Record]:
    """Stream a file's records in order, one at a time. After a corrupt record, resume at the next gzip member."""
    while source.peek(1):
        record = Record(source.tell())
        try:
            _read_record(
                io.BufferedReader(_GzipMemberReader(source)), record, most_payload_bytes
            )
        except _CorruptRecordError as error:
            record.error = str(error)
            _seek_member(source, record.offset + 1)
        record.length = source.tell() - record.offset
        yield record
