"""Streaming sources and the micro-batch runner shared by all streaming jobs."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import get_checkpoint_dir
from cliptrail.storage import Location, StagingFolder

_MIN_ROWS_PER_TASK = 2000


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


@contextmanager
def replay(table: DataFrame, batches: int = 3) -> Iterator[DataFrame]:
    """Replay a stored table as a stream of micro-batches, read from a temporary copy."""
    spark = table.sparkSession
    staging = StagingFolder.inside(Location(spark, get_checkpoint_dir(spark)))
    rows_per_batch = table.count() / batches
    rows_per_core = max(
        rows_per_batch / spark.sparkContext.defaultParallelism, _MIN_ROWS_PER_TASK
    )
    table.write.save(
        staging.path,
        "parquet",
        maxRecordsPerFile=math.ceil(min(rows_per_batch, rows_per_core)),
    )
    num_files = len(staging.children("part-"))
    try:
        yield read_feed(
            spark, staging.path, table.schema, max(1, round(num_files / batches))
        )
    finally:
        staging.discard()


def start_job(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from checkpoints/<name> in the workspace.

    With a trigger `interval` such as "1 minute" it keeps running; otherwise it stops once all
    available data has been processed.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda batch, _: apply_batch(batch))
        .option("checkpointLocation", workspace.folder(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
