"""All test pages are synthetic, and some archives are intentionally corrupted."""

import gzip
import io
import tracemalloc
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from cliptrail.llm import warc, warc_io
from tests.helpers import assert_rows
from tests.llm.corpus import make_df, prose

NOW = datetime(2025, 1, 8, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string, record_id int, data int"
LONG = prose(1, 20_000, "é 漢 a")
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def archive(spark, folder, pages, **options):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(*page, 0, 0) for page in pages]
    ).repartition(2)
    return warc.write_archives(
        warc.build_page_chunks(pages_df, NOW, **options), str(folder), file_bytes=2000
    )


def test_pages_round_trip_in_chunks_with_running_digest(spark, tmp_path):
    pages = [
        (1, "http://a/ b\r\nX: y", LONG),
        (2, None, TRICKY),
        (3, "", None),
        (4, "u", "x" * 2000),
    ]
    manifest_df = archive(spark, tmp_path / "a b", pages, chunk_bytes=1000)
    payloads = {page_id: b"" for page_id, _, _ in pages}
    for chunk in (
        warc.read_archives(manifest_df, chunk_bytes=700).orderBy("chunk_no").collect()
    ):
        page_id = int(chunk.headers[warc.PAGE_HEADER])
        payloads[page_id] += chunk.data
        assert len(chunk.data) <= 700 and "X" not in chunk.headers
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payloads[page_id]),
            digest(payloads[page_id]),
        )
    assert payloads == {page_id: (html or "").encode() for page_id, _, html in pages}
    decompressed = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    ]
    assert len(decompressed) == manifest_df.count()
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in decompressed
    )


@pytest.mark.parametrize(("least", "empty_refers_to"), [(0, "5"), (1, None)])
def test_identical_payloads_are_deduplicated(spark, tmp_path, least, empty_refers_to):
    cases = [
        (10, LONG, "9"),
        (9, LONG, None),
        (9, LONG, None),
        (None, LONG, "9"),
        (10, LONG, "9"),
    ]
    cases += [(5, None, None), (6, "", empty_refers_to), (None, "alone", None)]
    pages = [(page_id, "u", html) for page_id, html, _ in cases]
    result_df = warc.list_pages(
        warc.read_archives(archive(spark, tmp_path, pages, least_revisit_bytes=least))
    )
    expected = [
        (
            page_id and str(page_id),
            digest((html or "").encode()),
            "revisit" if refers_to else "response",
            refers_to,
            True,
        )
        for page_id, html, refers_to in cases
    ]
    assert_rows(
        result_df, "page_id payload_digest record_type refers_to intact", expected
    )


def test_large_record_streams_with_bounded_memory(tmp_path):
    num_chunks, data = 1024, bytes(1 << 16)
    common = {
        "record_id": "r",
        "headers": {"Content-Length": num_chunks << 16},
        "http": b"",
    }
    chunks = (
        common | {"chunk_no": n, "last": n == num_chunks - 1, "data": data}
        for n in range(num_chunks)
    )
    tracemalloc.start()
    with (tmp_path / "huge.gz").open("wb") as output:
        warc_io.write_record(next(chunks), chunks, output, level=1)
    with gzip.open(tmp_path / "huge.gz") as source:
        sizes = [
            chunk["bytes_so_far"] for chunk in warc_io.read_chunks(source, len(data))
        ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes[-1] == num_chunks << 16 and peak_bytes < 2 << 20


def test_truncated_records_are_rejected_on_write_and_read(spark, tmp_path):
    first_chunk = {
        "record_id": "r",
        "chunk_no": 0,
        "last": False,
        "http": b"",
        "data": b"a",
    }
    with pytest.raises(ValueError, match="incomplete"):
        warc_io.write_record(
            first_chunk | {"headers": {"Content-Length": 2}}, iter([]), io.BytesIO(), 1
        )
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.0\r\ncontent-length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="cut.warc: the last record is cut short"):
        warc.read_archives(
            make_df(spark, "uri string", [(str(tmp_path / "cut.warc"),)])
        ).collect()


def test_oversized_http_headers_are_rejected_not_parsed_as_payload():
    def read_payloads(header_bytes):
        block = b"x" * (header_bytes - 4) + b"\r\n\r\nbody"
        warc_headers = f"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n"
        source = io.BytesIO(f"{warc_headers}\r\n".encode() + block)
        return [chunk["data"] for chunk in warc_io.read_chunks(source, 1 << 16)]

    assert read_payloads(warc_io.MAX_HEADER_BYTES) == [b"body"]
    with pytest.raises(ValueError, match="headers are longer"):
        read_payloads(warc_io.MAX_HEADER_BYTES + 1)
