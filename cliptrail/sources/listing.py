"""List a folder tree or store prefix on the executors. Only counts are sent to the driver."""

from collections import deque
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.operators.frames import create_literal_df
from cliptrail.schemas import BOOLEAN, STORE_OBJECTS, build_schema
from cliptrail.scratch import materialize_measuring
from cliptrail.storage import Location
from cliptrail.stores.tasks import RowIterator, Store, map_partitions

MAX_EXTRA_FOLDERS = 64
_ENTRY_COUNT_THRESHOLD = 1000
_FOLDERS_PER_TASK = 256
_ENTRY_SCHEMA = build_schema(STORE_OBJECTS, unopened=BOOLEAN)


def list_store(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    extra_folders: int = MAX_EXTRA_FOLDERS,
) -> DataFrame:
    """List `path`, `length` and `modified_at` for files under `root` that start with `prefix`.

    An empty folder produces a marker: its path with a trailing slash, and length 0. No content is
    read. Each task lists its assigned folders, plus up to `extra_folders` subfolders while its
    entry count stays low. The remaining folders are repartitioned so that large ones are listed in
    parallel. Entries are streamed page by page, so memory use does not depend on folder size.
    """
    if not Location(spark, root).exists():
        raise FileNotFoundError(root)
    walk = partial(
        _walk, store=Store.at(spark, root), prefix=prefix, extra_folders=extra_folders
    )
    pending_df = create_literal_df(spark, _ENTRY_SCHEMA, [("", 0, None, True)])
    num_pending = 1
    listings = []
    cores = spark.sparkContext.defaultParallelism
    while num_pending:
        num_tasks = max(min(num_pending, cores), num_pending // _FOLDERS_PER_TASK)
        entries_df, (num_pending,) = materialize_measuring(
            map_partitions(pending_df.repartition(num_tasks), walk, _ENTRY_SCHEMA),
            F.count_if("unopened"),
        )
        pending_df = entries_df.filter("unopened")
        listings.append(entries_df.filter("NOT unopened").drop("unopened"))
    return reduce(DataFrame.union, listings)


def _walk(
    own: RowIterator, store: Store, prefix: str, extra_folders: int
) -> RowIterator:
    subfolder_queue, entry_count = deque(), 0

    def iter_folders() -> RowIterator:
        yield from own
        while subfolder_queue and entry_count < _ENTRY_COUNT_THRESHOLD:
            yield subfolder_queue.popleft()

    with store.connect() as conn:
        for folder in iter_folders():
            count_before = entry_count
            for child in conn.entries(folder["path"]):
                entry_count += 1
                path = folder["path"] + child.name
                entry = child._asdict() | {"path": path, "unopened": path.endswith("/")}
                should_descend = entry["unopened"] and prefix.startswith(
                    path[: len(prefix)]
                )
                if should_descend and extra_folders:
                    extra_folders -= 1
                    subfolder_queue.append(entry)
                elif should_descend or path.startswith(prefix):
                    yield entry
            if (
                entry_count == count_before
                and folder["path"]
                and folder["path"].startswith(prefix)
            ):
                yield folder | {"unopened": False}
    yield from subfolder_queue
