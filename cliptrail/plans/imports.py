"""Import the visit schedule and Parquet exports from external systems."""

import logging
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame

from cliptrail.operators.frames import create_literal_df
from cliptrail.plans.export import NothingDueError
from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import materialize
from cliptrail.sources.external import ExternalTable
from cliptrail.sources.parquet_exports import FILES_PER_SCAN, ParquetExports
from cliptrail.storage import StagingFolder
from cliptrail.stores.tasks import Store

log = logging.getLogger(__name__)


def import_config(
    workspace: Workspace, source: ExternalTable, start_date: date, end_date: date
) -> Counter[date]:
    """Overwrite an inclusive date range of `job_config` from `source`; return row counts by day.

    The source is read once and fully materialized before any write. If the read fails or the whole
    range is empty, the job fails and the table is unchanged.
    """
    table = workspace.job_config
    source_df = materialize(
        source.read_days(table.spark, table.schema, table.day, start_date, end_date)
    )
    if not (counts := Counter(dict(source_df.groupBy(table.day).count().collect()))):
        raise NothingDueError(
            f"the source has no visit from {start_date} to {end_date}"
        )
    stale_days = {day for day in table.days() if day and start_date <= day <= end_date}
    table.replace_days(source_df, stale_days.union(counts))
    log.info("imported %d visits on %d days", counts.total(), len(counts))
    return counts


def consolidate_exports(
    workspace: Workspace,
    prefix: str,
    table_name: str = "exports",
    files_per_scan: int = FILES_PER_SCAN,
) -> DataFrame:
    """Overwrite <table_name>.parquet with the rows of all files under `prefix`, and return it.

    Each column is widened to a common type; see `functions.widening`. The `layouts/<table_name>`
    report lists the source types. An unreadable file fails the job and leaves any existing table
    unchanged.
    """
    spark = workspace.spark
    if not table_name.isidentifier() or Store.at(spark, prefix).holds(
        Store.at(spark, workspace.root)
    ):
        raise ValueError(
            "the table needs a plain name, and a workspace outside the prefix"
        )
    exports = ParquetExports.under(spark, prefix)
    table_location = workspace.location(f"{table_name}.parquet")
    staging_folder = StagingFolder.inside(workspace.location("_staged"))
    try:
        for batch in exports.scans(size=files_per_scan):
            batch.write.parquet(staging_folder.path, mode="append")
        create_literal_df(spark, exports.schema).write.parquet(
            table_location.path, mode="overwrite"
        )
        for part_file in staging_folder.children("part-"):
            part_file.rename(table_location / part_file.name)
    finally:
        staging_folder.discard()
    workspace.report(f"layouts/{table_name}", exports.describe())
    return spark.read.parquet(table_location.path)
