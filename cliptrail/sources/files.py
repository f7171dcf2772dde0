"""Read files as rows of (path, modified_at, content), whole or in chunks.

Every file reader accepts either such a DataFrame or a folder. Listing millions of small files is
slow on any store, so archive them once and run later jobs on `plans.archive.read_archived_files`.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.functions.blobs import try_decode_utf8
from cliptrail.functions.paths import is_marker
from cliptrail.schemas import BINARY_FILES, FILE_CHUNKS, TEXT
from cliptrail.sources.listing import list_store
from cliptrail.stores.connection import Digest
from cliptrail.stores.tasks import RowIterator, Store, deal_by_size, map_partitions

FileSource = DataFrame | str

# Uncommitted output from this library and Spark, plus Hadoop's success markers and checksum files.
INTERNAL_PATH_PATTERN = r"/_staged/[0-9a-f]{32}/|/_temporary/[0-9]+/|/\.spark-staging-|/_SUCCESS\z|/\.[^/]+\.crc\z"
# Spark reads tables in batches of 4,096 rows, which is 64 MB at this chunk size.
CHUNK_BYTES = 16 << 10
# The size limit for a single column value.
MAX_FILE_BYTES = 2_000_000_000


class BadFileError(ValueError):
    """Raised when a strict read encounters an unusable file."""


@dataclass(frozen=True)
class Folder:
    """A listing of `files` in a store, with paths prefixed by the name of the store's root."""

    store: Store
    files: DataFrame

    @classmethod
    def listed(
        cls, spark: SparkSession, folder: str, predicate: Column | bool = True
    ) -> "Folder":
        """Recursively list files whose `path` satisfies `predicate`.

        Paths that match `INTERNAL_PATH_PATTERN` are excluded.
        """
        store = Store.at(spark, folder)
        path = F.col("path")
        prefixed_path = F.concat(F.lit(f"{store.name}/"), path)
        df = list_store(spark, folder).withColumn("path", prefixed_path)
        return cls(
            store,
            df.filter(
                ~is_marker(path) & ~path.rlike(INTERNAL_PATH_PATTERN) & predicate
            ),
        )

    def whole(self, lenient: bool = False) -> DataFrame:
        """Read one row per file. If `lenient`, files that cannot be opened have null content."""
        read_partition = partial(_read_whole_files, store=self.store, lenient=lenient)
        return map_partitions(deal_by_size(self.files), read_partition, BINARY_FILES)

    def chunks(self) -> DataFrame:
        """Stream files in the `split_into_chunks` format, without loading them into memory."""
        read_partition = partial(_read_chunks, store=self.store)
        return map_partitions(deal_by_size(self.files), read_partition, FILE_CHUNKS)


def to_store_path(path: str) -> str:
    """Convert a `Folder` path to a path relative to the store's root."""
    return path.partition("/")[2]


def read_folder(
    spark: SparkSession, folder: str, predicate: Column | bool = True
) -> DataFrame:
    """List a folder recursively on the executors and read only the files matching `predicate`."""
    return Folder.listed(spark, folder, predicate).whole()


def read_binary_files(files: FileSource, predicate: Column | bool = True) -> DataFrame:
    """Read the paths matching `predicate` from a DataFrame or folder, with binary content."""
    if isinstance(files, str):
        return read_folder(SparkSession.active(), files, predicate)
    return files.filter(F.lit(predicate)).withColumn(
        "content", F.col("content").cast("binary")
    )


def read_text_files(files: FileSource, predicate: Column | bool = True) -> DataFrame:
    """Like `read_binary_files`, but decode the content as text; null if it is not valid UTF-8."""
    if isinstance(files, DataFrame) and files.schema["content"].dataType == TEXT:
        return files.filter(F.lit(predicate))
    return read_binary_files(files, predicate).withColumn(
        "content", try_decode_utf8(F.col("content"))
    )


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into rows numbered by `chunk`, with a cumulative `length` and `sha256`.

    The `last` chunk therefore describes the whole file. An empty file produces one empty chunk.
    """

    def split_files(rows: RowIterator) -> RowIterator:
        return chain.from_iterable(
            _iter_file_chunks(file, [file["content"] or b""]) for file in rows
        )

    return map_partitions(
        read_binary_files(files).select(*BINARY_FILES.names), split_files, FILE_CHUNKS
    )


def raise_on_bad_files(bad_files: DataFrame, reason: str) -> None:
    """Raise `BadFileError` for the first `path` in sort order if `bad_files` is not empty."""
    path = bad_files.agg(F.min("path")).first()[0]
    if path is not None:
        raise BadFileError(f"{path}: {reason}")


def _read_whole_files(listed: RowIterator, store: Store, lenient: bool) -> RowIterator:
    with store.connect() as conn:
        for file in listed:
            try:
                if file["length"] > MAX_FILE_BYTES:
                    raise OSError(
                        f"{file['path']}: too large to be read as one document"
                    )
                file["content"] = b"".join(conn.read(to_store_path(file["path"])))
            except OSError:
                if not lenient:
                    raise
            yield file


def _read_chunks(listed: RowIterator, store: Store) -> RowIterator:
    with store.connect() as conn:
        for file in listed:
            yield from _iter_file_chunks(file, conn.read(to_store_path(file["path"])))


def _iter_file_chunks(file: dict, blocks: Iterable[bytes]) -> RowIterator:
    chunks = (
        b[i : i + CHUNK_BYTES] for b in blocks for i in range(0, len(b), CHUNK_BYTES)
    )
    digest = Digest()
    for index, (chunk, next_chunk) in enumerate(
        pairwise(chain([next(chunks, b"")], chunks, [None]))
    ):
        chunk_fields = {
            "chunk": index,
            "last": next_chunk is None,
            "content": digest.add(chunk),
        }
        yield file | chunk_fields | digest.cells()
