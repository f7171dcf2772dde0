"""Read Parquet files with schema drift in both columns and types.

Spark's schema merging rejects columns with conflicting types. Instead, the executors read every
footer and group the files by schema fingerprint (`layout`). Each group is then scanned with its own
schema and widened to a common one.
"""

import fnmatch
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.functions.binding import column_named
from cliptrail.functions.paths import file_name, segment
from cliptrail.functions.urls import percent_decode
from cliptrail.functions.widening import common_type, widen_fields
from cliptrail.operators.frames import create_literal_df
from cliptrail.schemas import LONG, TEXT, build_schema
from cliptrail.scratch import materialize, make_scratch_path
from cliptrail.sources.files import Folder, to_store_path, raise_on_bad_files
from cliptrail.storage import escape_glob_path
from cliptrail.stores.connection import Connection, write_file_atomically
from cliptrail.stores.tasks import RowIterator, Store, deal_by_size, map_partitions

FILES_PER_SCAN = 10_000

_PARQUET_MAGIC = b"PAR1"
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# Folder markers, plus the summary files and commit markers that some writers create.
_NON_DATA_FILE_PATTERN = (
    r"_\$folder\$\z|/_(?:common_)?metadata\z|/_(?:started|committed)_[^/]*\z"
)
# File names that Spark's scans skip or cannot open.
_UNSCANNABLE_NAME_PATTERN = r"\A[._]|:|\._COPYING_\Z"
_FILE_INFO_SCHEMA = build_schema(path=TEXT, layout=TEXT, uri=TEXT)


@dataclass(frozen=True)
class ParquetExports:
    """The `files` under a prefix as (path, layout, uri) rows, and the schema of each layout."""

    files: DataFrame
    layouts: dict[str, StructType]

    @classmethod
    def under(
        cls, spark: SparkSession, prefix: str, pattern: str = "*"
    ) -> "ParquetExports":
        """Find files whose names match `pattern`. Raise `BadFileError` if any is not Parquet."""
        path = F.col("path")
        predicate = file_name(path).rlike(
            rf"\A{fnmatch.translate(pattern)}"
        ) & ~path.rlike(_NON_DATA_FILE_PATTERN)
        folder = Folder.listed(spark, prefix, predicate)
        copies = Store.at(spark, make_scratch_path(spark, "renamed-exports"))
        inspect_partition = partial(_inspect_files, store=folder.store, copies=copies)
        # Only footers are read, so weight all files equally when partitioning.
        balanced_df = deal_by_size(
            folder.files.selectExpr("path", "length AS end", "0 AS length")
        )
        files_df = materialize(
            map_partitions(balanced_df, inspect_partition, _FILE_INFO_SCHEMA)
        )
        raise_on_bad_files(
            files_df.filter(F.isnull("layout")), "not a readable Parquet file"
        )
        samples = files_df.groupBy("layout").agg(F.min("path"), F.min("uri")).collect()
        if not samples:
            raise FileNotFoundError(f"no Parquet file below {prefix}")
        sample_uris = (
            (key, escape_glob_path(uri))
            for key, _, uri in sorted(samples, key=itemgetter(1))
        )
        return cls(
            files_df, {key: spark.read.parquet(uri).schema for key, uri in sample_uris}
        )

    @cached_property
    def schema(self) -> StructType:
        return common_type(self.layouts.values())

    def scans(
        self, *extra_cols: Column, size: int = FILES_PER_SCAN
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame per batch of `size` files, widened to `schema`, plus `extra_cols`.

        Spark needs the file paths to plan a scan, so only one batch of paths is held at a time.
        """
        files = (
            self.files.select("layout", "uri")
            .orderBy("layout", "uri")
            .toLocalIterator()
        )
        while batch := list(islice(files, size)):
            scans = (
                self._scan(*group, extra_cols)
                for group in groupby(batch, itemgetter(0))
            )
            yield reduce(DataFrame.union, scans)

    def describe(self) -> DataFrame:
        """Summarize each layout: its `columns`, its number of `files` and the `first` path."""
        counts = self.files.groupBy("layout").agg(F.count("*"), F.min("path")).collect()
        rows = [
            (self.layouts[layout].simpleString(), *stats) for layout, *stats in counts
        ]
        report_schema = build_schema(columns=TEXT, files=LONG, first=TEXT)
        return create_literal_df(self.files.sparkSession, report_schema, rows)

    def _scan(
        self, layout: str, files: Iterable[Row], extra_cols: Iterable[Column]
    ) -> DataFrame:
        file_schema = self.layouts[layout]
        uris = (escape_glob_path(file.uri) for file in files)
        df = self.files.sparkSession.read.schema(file_schema).parquet(*uris)
        return df.select(
            *widen_fields(column_named, file_schema, self.schema), *extra_cols
        )


def read_parquet_prefix(
    spark: SparkSession, prefix: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Union all Parquet files under a prefix by column name, widening to common types.

    `folder` is the name of the folder that a row was read from. Folder markers and other objects
    that do not match `pattern` are skipped.
    """
    folder = percent_decode(segment(F.col("_metadata.file_path"), -2)).alias("folder")
    return reduce(
        DataFrame.union, ParquetExports.under(spark, prefix, pattern).scans(folder)
    )


def _inspect_files(listed: RowIterator, store: Store, copies: Store) -> RowIterator:
    """Yield each file's layout and a readable URI, copying files whose names Spark cannot scan."""
    with store.connect() as conn:
        for file in listed:
            path, (parent, _, name) = to_store_path(file["path"]), file[
                "path"
            ].rpartition("/")
            layout, uri = (
                _compute_schema_fingerprint(conn, path, file["end"]),
                f"{store.uri}/{path}",
            )
            if layout and re.search(_UNSCANNABLE_NAME_PATTERN, name):
                copy_path = f"{parent}/{hashlib.sha256(name.encode()).hexdigest()}"
                with copies.connect() as copy_conn:
                    write_file_atomically(
                        copy_conn, copy_path, conn.read(path), "_drafts", None
                    )
                uri = f"{copies.uri}/{copy_path}"
            yield file | {"layout": layout, "uri": uri}


def _compute_schema_fingerprint(
    conn: Connection, path: str, file_size: int
) -> str | None:
    """Hash a file's Parquet schema and Spark schema metadata; return None if its footer is bad."""
    tail = b"".join(conn.read(path, max(file_size - 8, 0)))
    footer_offset = file_size - 8 - int.from_bytes(tail[:4], "little")
    if not tail.endswith(_PARQUET_MAGIC) or footer_offset < len(_PARQUET_MAGIC):
        return None
    footer = b"".join(conn.read(path, footer_offset))
    try:
        file_meta = pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer))
    except (OSError, pa.ArrowException):
        return None
    # Strip the object's memory address from the start of the schema's repr.
    schema_bytes = re.sub(r"\A<.*>", "", repr(file_meta.schema)).encode()
    return hashlib.sha256(
        schema_bytes + (file_meta.metadata or {}).get(_SPARK_SCHEMA_KEY, b"")
    ).hexdigest()
