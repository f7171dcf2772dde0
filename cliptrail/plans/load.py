"""Load, backfill and deduplicate the weekly `post_snapshots` tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.dates import is_in_days
from cliptrail.operators.frames import enforce_schema, create_literal_df
from cliptrail.operators.posts import transform
from cliptrail.plans.capture import read_stored_captures
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import DATE, LONG, POST_SNAPSHOTS, build_schema
from cliptrail.scratch import materialize
from cliptrail.sinks.day_table import Days, collect_distinct_dates
from cliptrail.sources.files import FileSource
from cliptrail.sources.record_files import (
    build_file_report,
    read_record_files,
    filter_valid_records,
)

log = logging.getLogger(__name__)


def load_snapshots(
    workspace: Workspace, records: DataFrame, replace: bool = False
) -> None:
    """Cast records to the snapshot schema, drop exact duplicates, and append to the weekly tables.

    With `replace`, the affected days are overwritten instead. The `duplicates` report lists each
    day's row count before and after deduplication.
    """
    _store_distinct(workspace, enforce_schema(records, POST_SNAPSHOTS), replace)


def load_record_files(
    workspace: Workspace, files: FileSource, replace: bool = False
) -> None:
    """Recursively load record files from day folders using `load_snapshots`.

    Files that contain invalid records or are outside any day folder are listed in the
    `skipped_records` report.
    """
    entries = materialize(read_record_files(files, strays=True))
    workspace.report(
        "skipped_records", build_file_report(entries).filter(F.isnotnull("problem"))
    )
    load_snapshots(workspace, filter_valid_records(entries), replace)


def load_flat_records(workspace: Workspace, replace: bool = False) -> None:
    """Load the files written by `transform_folders` in this run or an earlier one."""
    workspace.flat_records.finish_stopped_change()
    load_record_files(workspace, workspace.flat_records.path, replace)


def backfill(
    workspace: Workspace, config: DataFrame, external_captures: DataFrame | None = None
) -> Days:
    """Rebuild the snapshots for every day that has captures, and return those days.

    A day whose captures are all quarantined becomes empty. Days without captures are unchanged.
    """
    captures = read_stored_captures(workspace, external_captures)
    days = collect_distinct_dates(captures)
    posts = materialize(
        transform(captures, config.filter(is_in_days("job_date", days)))
    )
    workspace.quarantine.replace_days(posts.filter(F.isnotnull("reason")), days)
    records = posts.filter(F.isnull("reason")).select(*POST_SNAPSHOTS.names)
    workspace.post_snapshots.replace_days(records.distinct(), days)
    log.info("reloaded %d days", len(days))
    return days


def remove_duplicates(workspace: Workspace, snapshots: DataFrame) -> DataFrame:
    """Deduplicate `snapshots` and overwrite the corresponding days in `post_snapshots`.

    `snapshots` may be read from the target table itself. Returns the distinct rows with their
    occurrence count in `copies`, and writes the `duplicates` report.
    """
    return _store_distinct(workspace, snapshots, replace=True)


def _store_distinct(
    workspace: Workspace, snapshots: DataFrame, replace: bool
) -> DataFrame:
    deduplicated_df = materialize(
        snapshots.groupBy(*POST_SNAPSHOTS.names).agg(F.count("*").alias("copies"))
    )
    counts = (
        deduplicated_df.groupBy("scrape_date")
        .agg(F.sum("copies"), F.count("*"))
        .collect()
    )
    table = workspace.post_snapshots
    days = [day for day, _, _ in counts]
    (table.replace_days if replace else table.append)(deduplicated_df, days)
    for day, rows_before, rows_after in counts:
        log.info("%s: %d records, %d of them distinct", day, rows_before, rows_after)
    report_schema = build_schema(scrape_date=DATE, rows_before=LONG, rows_after=LONG)
    workspace.report(
        "duplicates",
        create_literal_df(workspace.spark, report_schema, counts).coalesce(1),
    )
    return deduplicated_df
