"""Snapshot the storage listing for inventory, retention and backfill queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.plans.workspace import Workspace
from cliptrail.sources.listing import list_store
from cliptrail.sources.tables import read_table


def take_inventory(workspace: Workspace, root: str, prefix: str = "") -> DataFrame:
    """Overwrite `store_objects` with the objects under `root`, truncating timestamps to seconds."""
    modified_at = F.col("modified_at")
    fractional_seconds = F.make_dt_interval(
        secs=F.extract(F.lit("second"), modified_at) % 1
    )
    objects = list_store(workspace.spark, root, prefix).withColumn(
        "modified_at", modified_at - fractional_seconds
    )
    objects.write.parquet(workspace.folder("store_objects.parquet"), mode="overwrite")
    return read_table(workspace.spark, workspace.root, "store_objects")
