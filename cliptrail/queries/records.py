"""Queries that transform captures and load the weekly tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.functions.dates import local_date, is_in_days, week_table
from cliptrail.functions.payloads import (
    PHOTO_ITEM,
    STATUS_CODE,
    VIDEO_DETAIL,
    VIDEO_ITEM,
)
from cliptrail.operators.audits import describe_loaded_days
from cliptrail.operators.posts import (
    extract_paths,
    flatten_captures,
    get_latest_captures,
)
from cliptrail.plans import load, repair, transform
from cliptrail.plans.current_posts import get_current_state, merge_visits
from cliptrail.plans.daily import run_day
from cliptrail.plans.workspace import Workspace
from cliptrail.queries.worklist import RUN_INSTANT
from cliptrail.schemas import POST_RECORD
from cliptrail.sinks.day_table import Days
from cliptrail.sources.tables import (
    read_table,
    read_table_for_parsing,
    create_workspace_for_table,
)
from cliptrail.sources.transports import ReplayPostTransport

Paths = Mapping[str, Sequence[str | int]]

KEY_PATHS = {
    "status_code": (*VIDEO_DETAIL, STATUS_CODE),
    "video_desc": (*VIDEO_ITEM, "desc"),
    "video_handle": (*VIDEO_ITEM, "author", "uniqueId"),
    "photo_plays": (*PHOTO_ITEM, "statsV2", "playCount"),
}
INDEX_PATHS = {
    "first_image": (*PHOTO_ITEM, "imagePost", "images", 0, "urlList", 0),
    "last_image": (*PHOTO_ITEM, "imagePost", "images", -1, "urlList", -1),
    "second_gear": (*VIDEO_ITEM, "video", "bitrateInfo", 1, "gear"),
    "last_bitrate": (*VIDEO_ITEM, "video", "bitrateInfo", -1, "bitrate"),
}


def daily_run(
    spark: SparkSession, data_dir: str, *, now: datetime = RUN_INSTANT
) -> DataFrame:
    """Run the daily pipeline end to end on replayed request logs; return the loaded records."""
    workspace = create_workspace_for_table(spark, data_dir, "captures", "daily")
    day = local_date(now)
    logs = [
        read_table(spark, data_dir, name) for name in ("post_pages", "api_responses")
    ]
    run_day(
        workspace,
        read_table(spark, data_dir, "job_config"),
        ReplayPostTransport(*logs, day),
        now,
        external_captures=read_table(spark, data_dir, "captures"),
    )
    return workspace.post_snapshots.read([day]).drop("scrape_date")


def transform_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 36-column record per day and post from its latest capture and that day's config."""
    return transform.store_records(
        create_workspace_for_table(spark, data_dir, "captures", "transform"),
        read_table_for_parsing(spark, data_dir, "captures"),
        read_table(spark, data_dir, "job_config"),
    )


def quarantine_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine captures that cannot be transformed and return them with the failure reason."""
    captures = read_table_for_parsing(spark, data_dir, "captures")
    workspace = create_workspace_for_table(spark, data_dir, "captures", "quarantine")
    invalid = transform.quarantine_invalid_captures(workspace, captures)
    return invalid.select(
        "scrape_date", "post_id", "capture_id", "share_url", "reason", "field"
    )


def transform_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build flat records from per-post capture files and each day's TSV configs."""
    return transform.transform_folders(
        create_workspace_for_table(
            spark, data_dir, "capture_files", "transform-folders"
        ),
        read_table_for_parsing(spark, data_dir, "capture_files"),
        read_table_for_parsing(spark, data_dir, "config_files"),
    )


def load_weekly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, deduplicate and load rows from the record files; return the weekly tables."""
    workspace = Workspace.scratch(spark, "load")
    load.load_record_files(
        workspace, read_table_for_parsing(spark, data_dir, "record_files")
    )
    return _read_weekly_tables(workspace)


def load_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the capture files, load the resulting record files and return the weekly tables."""
    workspace = create_workspace_for_table(
        spark, data_dir, "capture_files", "load-folders"
    )
    files = [
        read_table_for_parsing(spark, data_dir, name)
        for name in ("capture_files", "config_files")
    ]
    transform.transform_folders(workspace, *files)
    load.load_flat_records(workspace)
    return _read_weekly_tables(workspace)


def backfill_weekly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every captured day into a copy of the weekly tables; return a per-day summary."""
    workspace = Workspace.scratch(spark, "backfill")
    days = _backfill(workspace, data_dir)
    summary = describe_loaded_days(workspace.post_snapshots.read())
    reloaded = is_in_days("scrape_date", days).alias("reloaded")
    return summary.select(*summary.columns[:2], reloaded, *summary.columns[2:])


def repair_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct post IDs and delete rows without a URL in the backfilled weekly tables."""
    workspace = Workspace.scratch(spark, "repair")
    _backfill(workspace, data_dir)
    return repair.repair_ids(workspace)


def requeue_bad_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove unreadable and login-gated captures from a capture table; return the requeued URLs."""
    workspace = create_workspace_for_table(spark, data_dir, "captures", "requeue")
    workspace.captures.append(
        get_latest_captures(read_table(spark, data_dir, "captures"))
    )
    return repair.requeue_captures(workspace, read_table(spark, data_dir, "job_config"))


def dedupe_weekly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly tables without exact duplicates; return each row with its occurrence count."""
    snapshots = read_table(spark, data_dir, "post_snapshots")
    return load.remove_duplicates(Workspace.scratch(spark, "dedupe"), snapshots)


def merge_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current state of each post from the loaded weeks, then merge in new captures."""
    workspace = Workspace.scratch(spark, "current-posts")
    merge_visits(workspace, read_table(spark, data_dir, "post_snapshots"))
    captures = read_table_for_parsing(spark, data_dir, "captures")
    flattened = flatten_captures(
        captures, columns=["stats_playCount", "stats_diggCount"]
    )
    actions = merge_visits(workspace, flattened.filter(F.isnull("reason")))
    posts = get_current_state(workspace.current_posts.read())
    return actions.join(posts, "share_url", "right").fillna({"action": "kept"})


def payload_json_path(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Paths = KEY_PATHS,
    default: str = "missing"
) -> DataFrame:
    """Extract payload values by key path, using `default` to distinguish missing keys from nulls."""
    return extract_paths(
        read_table_for_parsing(spark, data_dir, "captures"), paths, default
    )


def payload_index_path(
    spark: SparkSession, data_dir: str, *, paths: Paths = INDEX_PATHS
) -> DataFrame:
    """Extract payload values by paths of keys and array indexes, returning null on any failure."""
    return extract_paths(read_table_for_parsing(spark, data_dir, "captures"), paths)


def _read_weekly_tables(workspace: Workspace) -> DataFrame:
    week = week_table(F.col("scrape_date")).alias("week_table")
    return workspace.post_snapshots.read().select(
        "scrape_date", week, *POST_RECORD.names
    )


def _backfill(workspace: Workspace, data_dir: str) -> Days:
    spark = workspace.spark
    workspace.post_snapshots.append(read_table(spark, data_dir, "post_snapshots"))
    captures = read_table_for_parsing(spark, data_dir, "captures")
    return load.backfill(workspace, read_table(spark, data_dir, "job_config"), captures)
