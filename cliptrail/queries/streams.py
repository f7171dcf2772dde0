"""Queries that replay a table through a streaming job in micro-batches and return its final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliptrail.functions.dates import week_label
from cliptrail.plans.workspace import Workspace
from cliptrail.sources.tables import read_table, create_workspace_for_table
from cliptrail.streaming import ingest, monitors
from cliptrail.streaming.episodes import follow_block_episodes
from cliptrail.streaming.feeds import replay
from cliptrail.streaming.revisits import follow_revisits


def stream_ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming captures, deduplicated by day and post."""
    workspace = create_workspace_for_table(spark, data_dir, "captures", "ingest")
    _run_stream_job(
        ingest.ingest_captures,
        read_table(spark, data_dir, "captures"),
        workspace=workspace,
    )
    week = week_label(F.col("scrape_date")).alias("period_web")
    return workspace.captures.read().select(
        "scrape_date", "post_id", week, "capture_id", "share_url", "data", "stored_at"
    )


def stream_post_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flat record for each day and post as captures arrive."""
    workspace = create_workspace_for_table(spark, data_dir, "captures", "records")
    tables = [read_table(spark, data_dir, name) for name in ("captures", "job_config")]
    _run_stream_job(ingest.maintain_records, *tables, workspace=workspace)
    return workspace.records.read().drop("capture_id", "stored_at")


def stream_load_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming record files, deduplicating records within each day; return daily load counts."""
    workspace = _run_stream_job(
        ingest.load_arriving_files, read_table(spark, data_dir, "record_files")
    )
    return ingest.load_progress(workspace)


def stream_day_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track progress through each day's worklist as captures arrive."""
    captures = read_table(spark, data_dir, "captures").select(
        "scrape_date", "post_id", "stored_at"
    )
    config = read_table(spark, data_dir, "job_config")
    return _run_stream_job(
        monitors.follow_day_progress, captures, config
    ).day_progress.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successes, rate limits, errors and wait time in 10-minute windows."""
    workspace = _run_stream_job(
        monitors.follow_fetch_health, read_table(spark, data_dir, "api_responses")
    )
    return workspace.fetch_health.read().drop("day")


def stream_block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and for how long the site blocked each worker."""
    workspace = _run_stream_job(
        follow_block_episodes, read_table(spark, data_dir, "post_pages")
    )
    return workspace.block_episodes.read().drop("day")


def stream_revisit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair day-3 and day-7 visits as they arrive, and keep the posts whose plays doubled."""
    snapshots = read_table(spark, data_dir, "post_snapshots").select(
        "scrape_date", "share_url", "rescrape_3d", "rescrape_7d", "stats_playCount"
    )
    return _run_stream_job(follow_revisits, snapshots).revisit_pairs.read()


def _run_stream_job(
    job: Callable[..., StreamingQuery],
    source_df: DataFrame,
    *static_dfs: DataFrame,
    workspace: Workspace | None = None,
) -> Workspace:
    """Stream `source_df` through a job until all input is processed, in a new workspace by default."""
    workspace = workspace or Workspace.scratch(source_df.sparkSession, job.__name__)
    with replay(source_df) as stream:
        job(workspace, stream, *static_dfs).awaitTermination()
    return workspace
