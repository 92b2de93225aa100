"""Streaming WARC 1.1 reader and writer for any file system supported by Arrow."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain

from pyarrow.fs import FileSystem

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FAST_COMPRESSION = 1


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields, whose names may repeat, and a content block."""

    fields: list[tuple[str, str]]
    block: bytes

    def by_name(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {name.lower(): value for name, value in self.fields}

    def http_head(self) -> bytes:
        """Return the HTTP header section before the payload, or empty bytes for non-HTTP blocks."""
        if not self.by_name().get("content-type", "").startswith("application/http"):
            return b""
        end = self.block.find(_BLANK_LINE)
        return self.block if end < 0 else self.block[: end + len(_BLANK_LINE)]

    def with_fields(self, updates: dict[str, str | None], block: bytes) -> "Record":
        """Return a copy with updated fields, block, length and digest. None removes a field."""
        updates = updates | {
            "WARC-Block-Digest": format_digest_field(block),
            "Content-Length": len(block),
        }
        updated_names = {name.lower() for name in updates}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        new_fields = [
            (name, str(value)) for name, value in updates.items() if value is not None
        ]
        return Record(unchanged_fields + new_fields, block)


def format_digest_field(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def parse_sha1_digest(field: str | None) -> str | None:
    """Parse a digest field into a SHA-1 hex string. Return None for any other algorithm."""
    algorithm, _, value = (field or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()


def record_id(archive: str, position: int) -> str:
    """Derive a deterministic id from archive and position, so task retries write the same ids."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}').urn}>"


def read_archive(uri: str) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. Raise if the archive is corrupt."""
    file_system, path = FileSystem.from_uri(uri)
    with closing(file_system.open_input_stream(path)) as source:
        stream = io.BufferedReader(source, 1 << 16)
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream, uri)
            elif line.strip():
                raise ValueError(f"{uri} has {line[:40]!r} where a record should begin")


def _read_record(stream: io.BufferedReader, uri: str) -> Record:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            line = ":".join(fields.pop()) + line
        name, _, value = line.partition(":")
        fields.append((name, value.strip()))
    length = Record(fields, b"").by_name().get("content-length", "")
    if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
        raise ValueError(f"{uri} has a record that is cut short")
    return Record(fields, block)


def write_archive(uri: str, records: Iterable[Record]) -> int:
    """Write each record as a separate gzip member and return the record count.

    Writes to a temporary file and renames it on completion, so a failed or duplicate task attempt
    leaves no partial archive. No file is created if there are no records.
    """
    records = iter(records)
    if (first := next(records, None)) is None:
        return 0
    file_system, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for count, record in enumerate(chain([first], records), 1):
            header = "\r\n".join(["WARC/1.1", *map(": ".join, record.fields)]).encode()
            compressor = zlib.compressobj(_FAST_COMPRESSION, wbits=_GZIP_WBITS)
            file.write(
                compressor.compress(header + _BLANK_LINE + record.block + _BLANK_LINE)
            )
            file.write(compressor.flush())
    file_system.move(temp_path, path)
    return count
