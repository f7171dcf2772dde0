"""Streaming ingestion into the capture, record and weekly tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliptrail.functions.dates import is_in_days, week_label, week_table
from cliptrail.functions.paths import parse_folder_day, segment
from cliptrail.operators.frames import merge_counts
from cliptrail.operators.ordering import first_per_key
from cliptrail.operators.posts import CAPTURE_KEY, WRITE_ORDER
from cliptrail.plans.transform import store_records
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import POST_RECORD, STORE_OBJECTS
from cliptrail.scratch import materialize
from cliptrail.sinks.day_table import Days, collect_distinct_dates
from cliptrail.sources.capture_files import (
    CAPTURE_FILE_SUFFIX,
    UNOPENED,
    to_captures,
    read_capture_files,
)
from cliptrail.sources.files import Folder
from cliptrail.sources.record_files import (
    build_file_report,
    read_record_files,
    filter_valid_records,
)
from cliptrail.stores.tasks import Store
from cliptrail.streaming.feeds import start_job
from cliptrail.streaming.folders import list_day_folders, watch_day_folders


def ingest_captures(
    workspace: Workspace, captures: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append to `captures`, deduplicating by day and post and keeping the first to arrive."""

    def apply_batch(batch: DataFrame) -> None:
        deduplicated = first_per_key(batch, CAPTURE_KEY, WRITE_ORDER)
        workspace.captures.append_new(
            deduplicated, ["post_id"], collect_distinct_dates(batch), nulls=False
        )

    return start_job(workspace, "ingest_captures", captures, apply_batch, interval)


def ingest_capture_files(
    workspace: Workspace,
    root: str,
    since: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest files arriving at <root>/raw/<Monday>/<day>/<post id>.json into `captures`.

    Posts already stored for the same day are skipped. `arrived_files` tracks each file's status,
    and a file is reread only if it changed or failed to open. Every batch lists all day folders
    (or those from `since` onward), so files may arrive arbitrarily late. Tasks emit only a checksum
    per folder, and file names are compared only where the checksum differs from `watched_days`.
    """
    spark = workspace.spark
    watched_days = workspace.watched_days
    store = Store.at(spark, f"{root}/raw")

    def apply_batch(listing: DataFrame) -> None:
        if changed_days := collect_distinct_dates(
            _compute_daily_checksums(listing).subtract(watched_days.read())
        ):
            # Materialize so the saved checksums match the exact listing that was processed.
            files = materialize(
                _filter_capture_files(list_day_folders(spark, store, changed_days))
            )
            retry_days = _ingest_changed_files(
                workspace, Folder(store, files), changed_days
            )
            watched_days.overwrite_days(
                _compute_daily_checksums(files).filter(
                    ~is_in_days("scrape_date", retry_days)
                )
            )

    stream = _filter_capture_files(watch_day_folders(spark, store, str(since or "")))
    return start_job(workspace, "ingest_capture_files", stream, apply_batch, interval)


def maintain_records(
    workspace: Workspace,
    captures: DataFrame,
    config: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `records` and `quarantine` to match a batch transform of all captures."""

    def apply_batch(batch: DataFrame) -> None:
        store_records(workspace, batch, config)

    return start_job(workspace, "maintain_records", captures, apply_batch, interval)


def load_arriving_files(
    workspace: Workspace, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append records to `post_snapshots`, deduplicated per day, and log files in `loaded_files`."""

    def apply_batch(batch: DataFrame) -> None:
        entries = materialize(batch)
        days = collect_distinct_dates(entries)
        records = filter_valid_records(entries).distinct()
        workspace.post_snapshots.append_new(records, POST_RECORD.names, days)
        workspace.loaded_files.append_new(build_file_report(entries), ["path"], days)

    return start_job(
        workspace, "load_files", read_record_files(files), apply_batch, interval
    )


def load_progress(workspace: Workspace) -> DataFrame:
    """Return daily counts of the files and records read and rows loaded by `load_arriving_files`."""
    file_counts = (
        workspace.loaded_files.read()
        .groupBy("scrape_date")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("records") == 0).alias("skipped_files"),
            F.sum("records").alias("records"),
        )
    )
    row_counts = (
        workspace.post_snapshots.read()
        .groupBy("scrape_date")
        .agg(F.count("*").alias("loaded"))
    )
    counts = merge_counts([file_counts, row_counts], ["scrape_date"])
    day = F.col("scrape_date")
    return counts.select(day, week_table(day).alias("week_table"), *counts.columns[1:])


def _filter_capture_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to paths that match the capture file layout, and add `scrape_date`."""
    path = F.col("path")
    week_matches_date = segment(path, 2) == week_label(F.col("scrape_date"))
    with_date = listing.withColumn("scrape_date", parse_folder_day(path))
    return with_date.filter(path.endswith(CAPTURE_FILE_SUFFIX) & week_matches_date)


def _compute_daily_checksums(files: DataFrame) -> DataFrame:
    checksum = F.bit_xor(F.xxhash64(*STORE_OBJECTS.names)).alias("checksum")
    return files.groupBy("scrape_date").agg(F.count("*").alias("files"), checksum)


def _ingest_changed_files(workspace: Workspace, folder: Folder, days: Days) -> Days:
    """Ingest new or changed files and return the days with files that failed to open."""
    file_log = workspace.arrived_files
    version_key = STORE_OBJECTS.names
    open_failed = F.col("status") == UNOPENED
    pending = materialize(
        folder.files.join(
            file_log.read(days).filter(~open_failed), version_key, "left_anti"
        )
    )
    if not (days := collect_distinct_dates(pending)):
        return days
    scanned = materialize(
        read_capture_files(Folder(folder.store, pending).whole(lenient=True))
    )
    workspace.captures.append_new(to_captures(scanned), ["post_id"], days, nulls=False)
    statuses = pending.join(scanned.select("path", "status"), "path")
    file_log.append_new(statuses, [*version_key, "status"], days)
    return collect_distinct_dates(scanned.filter(open_failed))
