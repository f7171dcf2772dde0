"""Queries for the daily worklist."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.operators import worklist
from cliptrail.operators.search_grid import parse_page_path
from cliptrail.plans.export import export_worklist
from cliptrail.plans.workspace import Workspace
from cliptrail.sources.json_files import read_hits
from cliptrail.sources.tables import read_table, read_table_for_parsing

RUN_INSTANT = datetime(2025, 1, 7, 16, 30, tzinfo=UTC)


def schedule_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build config rows for the day-3 and day-7 visits of each post found by a keyword search."""
    hits_df = read_hits(read_table_for_parsing(spark, data_dir, "search_files"))
    return worklist.schedule_visits(hits_df.withColumns(parse_page_path(F.col("path"))))


def export_due_worklist(
    spark: SparkSession, data_dir: str, *, now: datetime = RUN_INSTANT
) -> DataFrame:
    """Export posts due today as a config file and a URL list, and return them in worklist order."""
    config_df = read_table(spark, data_dir, "job_config")
    return export_worklist(Workspace.scratch(spark, "export"), config_df, now)


def config_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the config by day and URL, keeping the last row in worklist order."""
    return worklist.build_config_lookup(read_table(spark, data_dir, "job_config"))


def route_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post type (video or photo), request ID and storage ID for each distinct URL."""
    urls_df = read_table(spark, data_dir, "job_config").select("share_url")
    return worklist.route(urls_df.filter(F.isnotnull("share_url")).distinct())


def split_pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each worklist URL `processed` if its post was captured that day, else `pending`."""
    state = F.when(F.col("captured"), "processed").otherwise("pending")
    return _read_urls_with_capture_status(spark, data_dir).select(
        "job_date", "share_url", "post_id", state.alias("state")
    )


def assign_workers(
    spark: SparkSession, data_dir: str, *, workers: int = 8, batch_size: int = 5
) -> DataFrame:
    """Assign each day's pending URLs to workers and request batches, in worklist order."""
    pending_df = _read_urls_with_capture_status(spark, data_dir).filter(
        ~F.col("captured")
    )
    return worklist.assign_to_workers(pending_df, workers, batch_size)


def _read_urls_with_capture_status(spark: SparkSession, data_dir: str) -> DataFrame:
    urls_df = worklist.get_worklist_urls(read_table(spark, data_dir, "job_config"))
    return worklist.mark_captured(urls_df, read_table(spark, data_dir, "captures"))
