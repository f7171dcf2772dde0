"""Read and write WARC archives as chunk rows: (record_id, chunk_no, last, headers, http, data).

Payloads of any size are split into consecutive rows of bounded size for both reads and writes.
Identical payloads are deduplicated; only their digests are shuffled to find the duplicates.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cliptrail.functions.binding import let, with_materialized_column
from cliptrail.llm import blocks as B
from cliptrail.llm import files, warc_io
from cliptrail.llm.tables import (
    ROW_KEY,
    join_sparse,
    row_key,
    save,
    temporary_tables,
    utf8,
)
from cliptrail.operators.joins import join_skewed
from cliptrail.storage import Location

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 64 << 10
PAGE_HEADER = "Page-ID"
_CHUNKS_SCHEMA = (
    "record_id string, chunk_no int, last boolean, headers map<string, string>, http binary,"
    " data binary, bytes_so_far long, digest_so_far string"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_page_chunks(
    pages: DataFrame,
    fetched_at: datetime,
    least_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one WARC record per (page_id, url, html) row, split into consecutive chunks.

    Among pages with an identical payload of at least `least_revisit_bytes`, the one with the lowest
    id becomes a response and the rest become revisit records that refer to it and have no payload.
    Null ids sort last. Rows tied for the lowest id, such as duplicate rows, all become responses.

    Null html is treated as empty, and a null URL as "about:blank". Long pages are not truncated,
    empty input produces empty output, and other columns are ignored.
    """
    records = pages.select(
        "page_id", *row_key("page_id", "html"), "url", utf8("html")
    ).withColumn("record_id", _uuid(F.to_json(F.struct("page_id", "text_hash", "url"))))
    records = join_sparse(
        records, _find_revisits(records, least_revisit_bytes), ROW_KEY, "left"
    )
    is_revisit = F.col("refers_to").isNotNull()
    http = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("html")).cast("binary")
    stored_bytes = F.when(is_revisit, 0).otherwise(F.length("html"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_whitespace(F.coalesce("url", F.lit("about:blank"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), let(F.sha1("html"), _base32)),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(is_revisit, profile),
        PAGE_HEADER: _escape_whitespace(F.col("page_id").cast("string")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http) + stored_bytes.cast("long")).cast("string"),
    }
    headers = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    last_chunk_no = F.floor(F.greatest(stored_bytes - 1, F.lit(0)) / chunk_bytes).cast(
        "int"
    )
    chunk_no = F.col("chunk_no")
    data = F.substring(
        "html", chunk_no * chunk_bytes + 1, F.least(stored_bytes, F.lit(chunk_bytes))
    )
    return (
        with_materialized_column(
            records,
            "headers",
            F.map_filter(headers, lambda _, value: value.isNotNull()),
        )
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no)))
        .withColumns({"last": chunk_no == last_chunk_no, "http": http, "data": data})
        .select("record_id", "chunk_no", "last", "headers", "http", "data")
    )


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = 1 << 30, level: int = 1
) -> DataFrame:
    """Stream chunks into .warc.gz files and return their manifest: (uri, records, bytes).

    A record's chunks must be consecutive within one partition, as returned by `build_page_chunks`
    and `read_archives`. `folder` must be new and shared by the executors. The manifest is saved in
    the `manifest` subfolder and lists only files from task attempts that Spark committed.
    """
    location = Location(chunks.sparkSession, folder)
    location.make_folder()
    write = partial(
        _write, folder=location.qualified(), file_bytes=file_bytes, level=level
    )
    manifest = chunks.mapInArrow(write, "uri string, records long, bytes long")
    return save(manifest, (location / "manifest").path)


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files in the `uri` column as chunks, with `bytes_so_far` and `digest_so_far`.

    On a record's last chunk, these hold the length and base32 SHA-1 of the full payload. A record
    without a payload has one empty chunk. A corrupt file fails the read with an error naming the
    file. So do WARC or HTTP headers over 16 MB, since headers are repeated on every chunk.
    """
    schema = StructType.fromDDL(_CHUNKS_SCHEMA)
    uris = manifest.select("uri").dropna()
    read = partial(
        _read_archive_batches, schema=to_arrow_schema(schema), chunk_bytes=chunk_bytes
    )
    return uris.repartition(max(uris.count(), 1)).mapInArrow(read, schema)


def list_pages(chunks: DataFrame) -> DataFrame:
    """Return the page, record type and payload metadata of each response and revisit record.

    A revisit takes `payload_bytes` and `payload_digest` from its response, whose page id is given
    in `refers_to`. These are null if the response is missing. `intact` indicates whether the
    computed digest matches the declared one.
    """
    headers = F.col("headers")
    records = save(
        chunks.where(
            F.col("last") & headers["WARC-Type"].isin("response", "revisit")
        ).select(
            headers[PAGE_HEADER].alias("page_id"),
            headers["WARC-Target-URI"].alias("url"),
            headers["WARC-Type"].alias("record_type"),
            headers["WARC-Payload-Digest"].alias("declared"),
            F.coalesce(headers["WARC-Refers-To"], "record_id").alias("holder"),
            "bytes_so_far",
            "digest_so_far",
        )
    )
    payloads = (
        records.where(F.col("record_type") == "response")
        .groupBy("holder")
        .agg(
            F.min(F.struct("page_id", "bytes_so_far", "digest_so_far")).alias("payload")
        )
    )
    payload = F.col("payload")
    return join_skewed(records, payloads, ["holder"], "left").select(
        "page_id",
        "url",
        payload["bytes_so_far"].alias("payload_bytes"),
        payload["digest_so_far"].alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", payload["page_id"]).alias(
            "refers_to"
        ),
        (F.col("declared") == F.concat(F.lit("sha1:"), payload["digest_so_far"])).alias(
            "intact"
        ),
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    with temporary_tables(records.sparkSession) as save_temp:
        digests = save_temp(
            records.where(F.length("html") >= min_bytes).select(
                "page_id",
                *ROW_KEY,
                "record_id",
                F.unhex(F.sha2("html", 256)).alias("digest"),
            )
        )
        canonical = F.min(
            F.struct(F.col("page_id").isNull(), "page_id", "record_id")
        ).alias("first")
        return save(
            join_skewed(digests, digests.groupBy("digest").agg(canonical), ["digest"])
            .where(~F.col("page_id").eqNullSafe(F.col("first.page_id")))
            .select(*ROW_KEY, F.col("first.record_id").alias("refers_to"))
            .distinct()
        )


def _uuid(name: Column) -> Column:
    """Build a name-based UUID from an MD5 hash by setting the version and variant digits."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(hex_digest: Column) -> Column:
    groups = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _escape_whitespace(value: Column) -> Column:
    def percent_encode(text: Column, char: str) -> Column:
        return F.replace(text, F.lit(char), F.lit(f"%{ord(char):02X}"))

    return reduce(percent_encode, " \t\r\n", value)


def _write(batches: Batches, folder: str, file_bytes: int, level: int) -> Batches:
    chunks = (
        chunk for block in B.blocks(batches, "data") for chunk in block.to_pylist()
    )
    for first_chunk in chunks:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        with files.create(uri) as output:
            while first_chunk:
                warc_io.write_record(first_chunk, chunks, output, level)
                record_count, size = record_count + 1, output.tell()
                first_chunk = next(chunks, None) if size < file_bytes else None
        yield pa.record_batch(
            {"uri": [uri], "records": [record_count], "bytes": [size]}
        )


def _read_archive_batches(
    batches: Batches, schema: pa.Schema, chunk_bytes: int
) -> Batches:
    buffer, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        try:
            with io.BufferedReader(files.stream(uri), B.BLOCK_BYTES) as source:
                for chunk in warc_io.read_chunks(source, chunk_bytes):
                    buffer.append(chunk)
                    buffered_bytes += len(chunk["data"]) + len(chunk["http"]) + 1024
                    if buffered_bytes >= B.BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read the archive {uri}: {error}") from error
    yield pa.RecordBatch.from_pylist(buffer, schema)
