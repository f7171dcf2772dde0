"""Archive raw files and cover images in tables, so millions of them are cheap to list and read."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.functions.paths import content_type
from cliptrail.operators.assets import get_cover_urls, resolve_downloads
from cliptrail.operators.waves import split_into_waves
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import BINARY_FILES, LONG, TEXT, build_schema
from cliptrail.scratch import materialize, make_scratch_path
from cliptrail.sources.files import BadFileError, FileSource, Folder, split_into_chunks
from cliptrail.sources.transports import ImageTransport
from cliptrail.storage import Location, StagingFolder
from cliptrail.stores.connection import Digest, write_file_atomically
from cliptrail.stores.tasks import RowIterator, Store, map_partitions

PREFIX = "archive/"

_VERIFICATION_SCHEMA = build_schema(
    name=TEXT, content_type=TEXT, length=LONG, sha256=TEXT, error=TEXT
)


def pack_files(workspace: Workspace, files: FileSource, prefix: str = PREFIX) -> None:
    """Upsert files byte for byte into `file_archive`, keyed by the name <prefix><path>.

    Files read from a folder are streamed into chunk rows, so they may exceed a task's memory.
    """
    if isinstance(files, str):
        folder = Folder.listed(workspace.spark, files)
        files, chunks = folder.files, folder.chunks()
    else:
        chunks = split_into_chunks(files)
    name = F.concat(F.lit(prefix), "path").alias("name")
    entries = chunks.select(
        "*",
        name,
        content_type(F.col("path")).alias("content_type"),
        F.col("modified_at").cast("date").alias("file_date"),
    )
    workspace.file_archive.upsert(entries, ["name"], replacing=files.select(name))


def read_archived_files(workspace: Workspace, prefix: str = PREFIX) -> DataFrame:
    """Reassemble the files named <prefix><path> into a DataFrame that any file reader accepts.

    A corrupt file fails the read with an error that includes its name.
    """

    def reassemble_files(chunks: RowIterator) -> RowIterator:
        for first_chunk, byte_stream in _iter_files(chunks):
            try:
                content = b"".join(byte_stream)
            except OSError as error:
                raise BadFileError(f"{first_chunk['name']}: {error}") from error
            yield first_chunk | {
                "path": first_chunk["name"].removeprefix(prefix),
                "content": content,
            }

    return _map_files(workspace, prefix, reassemble_files, BINARY_FILES)


def verify_files(workspace: Workspace, prefix: str = "") -> DataFrame:
    """Verify the checksums of archived files whose names start with `prefix`.

    Returns name, content_type, length and sha256, or an `error` identifying the first bad chunk.
    """

    def verify_partition(chunks: RowIterator) -> RowIterator:
        return _describe_files(chunks, lambda _, byte_stream: Digest(byte_stream))

    return _map_files(workspace, prefix, verify_partition, _VERIFICATION_SCHEMA)


def unpack_files(workspace: Workspace, folder: str, prefix: str = PREFIX) -> DataFrame:
    """Extract files named <prefix><path> to <folder>/<path> and report as `verify_files` does.

    Corrupt files are skipped and existing files are never overwritten; both report an `error`.
    """
    store = Store.at(workspace.spark, folder)
    staging_folder = StagingFolder.inside(Location(workspace.spark, folder) / "_staged")
    restore_partition = partial(
        _restore_files,
        store=store,
        prefix=prefix,
        drafts=f"_staged/{staging_folder.name}",
    )
    try:
        return materialize(
            _map_files(workspace, prefix, restore_partition, _VERIFICATION_SCHEMA)
        )
    finally:
        staging_folder.discard()


def archive_covers(
    workspace: Workspace, snapshots: DataFrame, transport: ImageTransport
) -> DataFrame:
    """Download missing covers, append valid ones to `cover_archive`, and return each URL's outcome.

    Downloads run in batches of the transport's `wave_size`, each archived before the next starts.
    """
    archive = workspace.cover_archive
    # Force a sort-merge join to avoid a broadcast: with one cover per post, there are far more rows
    # than Spark estimates.
    covers = materialize(get_cover_urls(snapshots)).hint("merge")
    missing_covers = covers.join(archive.read(), "url", "left_anti")
    is_successful = F.col("outcome") == "ok"
    first_date = F.col("first_date").cast("string")
    failures_path = make_scratch_path(workspace.spark, "refused-covers")
    for batch in split_into_waves(
        missing_covers, ["url"], getattr(transport, "wave_size", None)
    ):
        attempts = transport.fetch_images(batch.select("url").hint("merge"))
        downloads = materialize(resolve_downloads(attempts, keep_content=True))
        archive.append(
            downloads.filter(is_successful)
            .join(batch.hint("merge"), "url")
            .withColumn(
                "name",
                F.format_string("covers/%s/%s.jpg", first_date, F.sha2("url", 256)),
            )
            .withColumn("content_type", content_type(F.col("name")))
        )
        downloads.filter(~is_successful).select("url", "outcome").write.parquet(
            failures_path, mode="append"
        )
    archived_covers = archive.read().select(
        "url", F.lit("ok").alias("outcome"), "length", "sha256", "content_type", "name"
    )
    outcomes = archived_covers.unionByName(
        workspace.spark.read.parquet(failures_path), allowMissingColumns=True
    )
    return covers.join(outcomes, "url", "left").fillna({"outcome": "not_fetched"})


def _map_files(
    workspace: Workspace,
    prefix: str,
    partition_fn: Callable[[RowIterator], RowIterator],
    schema: StructType,
) -> DataFrame:
    """Apply `partition_fn` to each file's chunks in order. Only multi-chunk files are shuffled."""
    chunks = workspace.file_archive.read().filter(F.col("name").startswith(prefix))
    is_single_chunk = (F.col("chunk") == 0) & F.col("last")
    multi_chunk_df = chunks.filter(~is_single_chunk).repartition("name")
    sorted_df = multi_chunk_df.sortWithinPartitions("name", "modified_at", "chunk")
    return map_partitions(chunks.filter(is_single_chunk), partition_fn, schema).union(
        map_partitions(sorted_df, partition_fn, schema)
    )


def _iter_files(chunks: RowIterator) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each file's first chunk row and an iterator over the file's verified bytes."""
    for _, file_chunks in groupby(chunks, itemgetter("name", "modified_at")):
        first_chunk = next(file_chunks)
        yield first_chunk, _iter_verified_bytes(chain([first_chunk], file_chunks))


def _describe_files(
    chunks: RowIterator, process_file: Callable[[dict, Iterator[bytes]], Digest]
) -> RowIterator:
    for first_chunk, byte_stream in _iter_files(chunks):
        try:
            outcome = process_file(first_chunk, byte_stream).cells()
        except OSError as error:
            outcome = {"error": str(error)}
        yield {
            "name": first_chunk["name"],
            "content_type": first_chunk["content_type"],
            **outcome,
        }


def _iter_verified_bytes(chunks: RowIterator) -> Iterator[bytes]:
    """Yield a file's bytes, raising `OSError` on a running checksum mismatch or missing chunk."""
    digest, is_complete = Digest(), False
    for index, chunk in enumerate(chunks):
        digest.add(chunk["content"])
        if digest.cells()["sha256"] != chunk["sha256"]:
            raise OSError(f"chunk {index} is missing or damaged")
        is_complete = chunk["last"]
        yield chunk["content"]
    if not is_complete:
        raise OSError("the last chunk is missing")


def _restore_files(
    chunks: RowIterator, store: Store, prefix: str, drafts: str
) -> RowIterator:
    with store.connect() as connection:

        def write_file(first_chunk: dict, byte_stream: Iterator[bytes]) -> Digest:
            path = first_chunk["name"].removeprefix(prefix)
            return write_file_atomically(
                connection, path, byte_stream, drafts, first_chunk["modified_at"]
            )

        yield from _describe_files(chunks, write_file)
