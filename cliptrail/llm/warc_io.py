"""Stream chunk rows to and from WARC 1.1 files, buffering only one chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import BinaryIO

MAX_HEADER_BYTES = 1 << 24


def write_record(
    first_chunk: dict, chunks: Iterator[dict], output: BinaryIO, level: int
) -> None:
    """Write one record as a gzip member, consuming its remaining chunks from `chunks`."""
    compressor = zlib.compressobj(level, wbits=31)
    headers = dict(first_chunk["headers"])
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    output.write(
        compressor.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + first_chunk["http"])
    )
    remaining = int(headers["Content-Length"]) - len(first_chunk["http"])
    for chunk_no, chunk in enumerate(chain([first_chunk], chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        output.write(compressor.compress(chunk["data"]))
        remaining -= len(chunk["data"])
        if chunk["last"] and not remaining:
            output.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise ValueError(
        f"the chunks of {first_chunk['record_id']} are incomplete or out of order"
    )


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield each record's payload in chunks, with a running byte count and SHA-1 digest."""
    while version := source.readline(MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers = _fields(_read_header(source))
        if not headers.get("Content-Length", "").isdigit():
            raise ValueError("a record has no length")
        remaining = int(headers["Content-Length"])
        digest = hashlib.sha1()
        bytes_read = 0
        has_http = headers.get("Content-Type", "").startswith("application/http")
        http = _read_header(source, remaining) if has_http else b""
        remaining -= len(http)
        for chunk_no in count():
            data = source.read(min(remaining, chunk_bytes))
            if remaining and not data:
                raise ValueError("the last record is cut short")
            digest.update(data)
            remaining = remaining - len(data)
            bytes_read = bytes_read + len(data)
            yield {
                "record_id": headers.get("WARC-Record-ID"),
                "chunk_no": chunk_no,
                "last": not remaining,
                "headers": headers,
                "http": http,
                "data": data,
                "bytes_so_far": bytes_read,
                "digest_so_far": base64.b32encode(digest.digest()).decode(),
            }
            if not remaining:
                break


def _read_header(source: BinaryIO, remaining: int = MAX_HEADER_BYTES + 1) -> bytes:
    """Read through the next blank line, or all `remaining` bytes of the record if it has none."""
    header = bytearray()
    max_bytes = min(remaining, MAX_HEADER_BYTES + 1)
    while line := source.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header) > MAX_HEADER_BYTES:
        raise ValueError(
            f"a record's headers are longer than {MAX_HEADER_BYTES:,} bytes"
        )
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and normalizing the case of names."""
    unfolded = header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    fields = {}
    for name, _, value in (
        line.partition(b":") for line in unfolded.splitlines() if line
    ):
        parts = name.decode(errors="replace").strip().upper().split("-")
        normalized = (
            p if p in ("WARC", "ID", "URI", "IP") else p.capitalize() for p in parts
        )
        fields["-".join(normalized)] = value.strip().decode(errors="replace")
    return fields
