"""Distribute files across Spark tasks, each of which opens its own store connection."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cliptrail.operators.frames import sum_or_zero
from cliptrail.storage import Location
from cliptrail.stores.connection import Connection
from cliptrail.stores.hadoop import HadoopAccess, HadoopFiles
from cliptrail.stores.mounted import MountedFiles

RowIterator = Iterator[dict]

BATCH_ROWS = 2000
_BATCH_BYTES = 8 << 20
_TASK_BYTES = 64 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


@dataclass(frozen=True)
class Store:
    """A serializable handle to a root folder. If `hadoop` is None, the folder is a local mount."""

    uri: str
    hadoop: HadoopAccess | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Store":
        uri = Location(spark, root).qualified()
        return cls(uri, None if uri.startswith("file:") else HadoopAccess.of(spark))

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def holds(self, other: "Store") -> bool:
        """Return whether the root of `other` equals or is nested under this store's root."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def connect(self) -> closing[Connection]:
        if self.hadoop:
            return closing(HadoopFiles(self.uri, self.hadoop))
        return closing(MountedFiles(re.sub("^file:/*", "/", self.uri)))


def deal_by_size(files: DataFrame, *keys: str) -> DataFrame:
    """Repartition a materialized file listing based on its file count and total `length`.

    If `keys` are given, rows with the same key values go to the same partition.
    """
    cost_bytes = files.agg(
        sum_or_zero(F.col("length") + _FILE_OPEN_COST_BYTES)
    ).first()[0]
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(
        max(cost_bytes // _TASK_BYTES, min(cost_bytes >> 20, cores), 1), *keys
    )


def map_partitions(
    df: DataFrame, func: Callable[[RowIterator], RowIterator], schema: StructType
) -> DataFrame:
    """Apply a generator function to each non-empty partition, emitting batches of bounded size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            yield from to_arrow_batches(func(chain([first_row], rows)), schema)

    return df.mapInArrow(process_partition, schema)


def to_arrow_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow batches, flushing on row count or total `content` size."""
    arrow_schema = to_arrow_schema(schema)
    buffer = []
    buffered_bytes = 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content") or b"")
        if len(buffer) >= BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
