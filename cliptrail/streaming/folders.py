"""A streaming source that lists files laid out as <root>/<Monday>/<day>/<file>.

Spark's file source lists and tracks every file name on the driver. It also skips empty files, names
that start with a dot or an underscore, and files that arrive with an old modification time. This
source lists the day folders on the executors and relies on a table to track processed files.
"""

import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from cliptrail.functions.dates import monday_of
from cliptrail.operators.frames import create_literal_df
from cliptrail.schemas import STORE_OBJECTS, TEXT, build_schema
from cliptrail.stores.connection import Connection, Entry
from cliptrail.stores.tasks import RowIterator, Store, to_arrow_batches, map_partitions


def watch_day_folders(spark: SparkSession, store: Store, since: str = "") -> DataFrame:
    """Return a stream in which each batch is a full listing of the day folders from `since` onward.

    Paths start with the name of the root folder, which need not exist yet. No files are opened.
    """
    reader = _DayFolderStreamReader(store, since, spark.sparkContext.defaultParallelism)
    source_name = f"day_folders_{uuid.uuid4().hex}"

    # Capture the store in a closure: it may hold credentials, which options would expose in logs.
    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return STORE_OBJECTS

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return reader

    spark.dataSource.register(Source)
    return spark.readStream.format(source_name).load()


def list_day_folders(
    spark: SparkSession, store: Store, days: Iterable[date]
) -> DataFrame:
    """List the current files for the given days. The batch equivalent of `watch_day_folders`."""
    folders = [(f"{monday_of(day)}/{day}/",) for day in days]
    return map_partitions(
        create_literal_df(spark, build_schema(folder=TEXT), folders),
        lambda rows: _list_files(store, (row["folder"] for row in rows)),
        STORE_OBJECTS,
    )


class _DayFolderStreamReader(DataSourceStreamReader):
    def __init__(self, store: Store, since: str, max_partitions: int):
        self._store = store
        self._since = since
        self._tasks = max_partitions

    def initialOffset(self) -> dict:
        return {"listed_at": 0}

    def latestOffset(self) -> dict:
        return {"listed_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        with self._store.connect() as conn:
            weeks = _list_subfolders(conn, "")
            days = [
                week + day
                for week in weeks
                for day in _list_subfolders(conn, week)
                if day >= self._since
            ]
        num_partitions = max(min(len(days), self._tasks), 1)
        return [InputPartition(days[i::num_partitions]) for i in range(num_partitions)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            _list_files(self._store, partition.value), STORE_OBJECTS
        )


def _list_files(store: Store, folders: Iterable[str]) -> RowIterator:
    with store.connect() as conn:
        for folder in folders:
            for entry in _list_entries(conn, folder):
                if not entry.name.endswith("/"):
                    yield entry._asdict() | {
                        "path": f"{store.name}/{folder}{entry.name}"
                    }


def _list_entries(conn: Connection, folder: str) -> Iterator[Entry]:
    with suppress(FileNotFoundError):
        yield from conn.entries(folder)


def _list_subfolders(conn: Connection, folder: str) -> list[str]:
    return [
        entry.name for entry in _list_entries(conn, folder) if entry.name.endswith("/")
    ]
