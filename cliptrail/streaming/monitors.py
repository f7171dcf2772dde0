"""Streaming jobs that monitor a run's work list progress and request health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliptrail.functions.dates import is_in_days, utc_timestamp_literal, window_start
from cliptrail.functions.urls import post_id
from cliptrail.operators.posts import CAPTURE_KEY
from cliptrail.operators.responses import classify_attempts
from cliptrail.operators.worklist import get_worklist_urls
from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import broadcast_if_small, materialize
from cliptrail.sinks.day_table import Days, collect_distinct_dates
from cliptrail.streaming.feeds import start_job

HEALTH_WINDOW_MINUTES = 10

_COUNTED_CLASSES = {
    "ok": "ok",
    "rate_limited": "rate_limited",
    "auth_errors": "auth_error",
    "network_errors": "network_error",
}


def follow_day_progress(
    workspace: Workspace,
    captures: DataFrame,
    config: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `day_progress`: total URLs, captured URLs and the last progress time per day.

    Each micro-batch joins, shuffles and upserts only its own posts in `processed_posts`. The daily
    metrics are then aggregated from that table as the sum of `urls` and the max of `stored_at`.
    """
    progress_table = workspace.day_progress
    processed_table = workspace.processed_posts
    urls_df = get_worklist_urls(config).select(
        F.col("job_date").alias("scrape_date"), "share_url"
    )

    def count_urls(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count_distinct("share_url").alias("urls"))

    daily_totals_df = materialize(count_urls(urls_df, "scrape_date"))

    def refresh_progress(days: Days) -> None:
        metrics = [
            F.sum("urls").alias("processed"),
            F.max("stored_at").alias("last_progress_at"),
        ]
        progress_table.overwrite_days(
            daily_totals_df.filter(is_in_days("scrape_date", days))
            .join(
                processed_table.read(days).groupBy("scrape_date").agg(*metrics),
                "scrape_date",
                "left",
            )
            .fillna({"processed": 0})
            .withColumn("pending", F.col("urls") - F.col("processed"))
            .withColumnRenamed("scrape_date", "job_date")
        )

    def process_batch(batch_df: DataFrame) -> None:
        days = collect_distinct_dates(batch_df)
        post_keys_df = broadcast_if_small(batch_df.select(*CAPTURE_KEY).distinct())
        worklist_df = urls_df.filter(is_in_days("scrape_date", days))
        worklist_df = worklist_df.withColumn("post_id", post_id(F.col("share_url")))
        url_counts_df = count_urls(
            worklist_df.join(post_keys_df, CAPTURE_KEY, "left_semi"), *CAPTURE_KEY
        )
        existing_df = (
            processed_table.read(days)
            .join(post_keys_df, CAPTURE_KEY, "left_semi")
            .drop("urls")
        )
        first_captures_df = (
            batch_df.unionByName(existing_df)
            .groupBy(*CAPTURE_KEY)
            .agg(F.min("stored_at").alias("stored_at"))
            .join(url_counts_df, CAPTURE_KEY)
        )
        processed_table.upsert(materialize(first_captures_df), CAPTURE_KEY, days)
        refresh_progress(days)

    refresh_progress(collect_distinct_dates(daily_totals_df) - progress_table.days())
    stream_df = captures.select(*CAPTURE_KEY, "stored_at")
    return start_job(workspace, "day_progress", stream_df, process_batch, interval)


def follow_fetch_health(
    workspace: Workspace, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `fetch_health`: attempts by response class and wait time per ten-minute window.

    Each micro-batch recomputes only the windows it affects.
    """
    attempts_table = workspace.classified_tries
    fetched_at = F.col("fetched_at")
    stream_df = (
        classify_attempts(responses)
        .withColumn("window_start", window_start(fetched_at, HEALTH_WINDOW_MINUTES))
        .withColumn("day", fetched_at.cast("date"))
        .select(*attempts_table.schema.names)
    )

    def process_batch(batch_df: DataFrame) -> None:
        attempts_df = materialize(batch_df.distinct())
        range_aggs = F.collect_set("day"), F.min("window_start"), F.max("window_start")
        days, min_start, max_start = attempts_df.agg(*range_aggs).first()
        if not days:
            return
        # Safe to broadcast: there are at most 144 windows per day.
        windows_df = F.broadcast(attempts_df.select("window_start").distinct())
        in_range = F.col("window_start").between(
            utc_timestamp_literal(min_start), utc_timestamp_literal(max_start)
        )

        def read_stored_attempts() -> DataFrame:
            return (
                attempts_table.read(days)
                .filter(in_range)
                .join(windows_df, "window_start", "left_semi")
            )

        attempts_table.append(
            attempts_df.join(read_stored_attempts(), "response_id", "left_anti"), days
        )
        workspace.fetch_health.upsert(
            materialize(_aggregate_attempts(read_stored_attempts())),
            ["window_start"],
            days,
        )

    return start_job(workspace, "fetch_health", stream_df, process_batch, interval)


def _aggregate_attempts(attempts_df: DataFrame) -> DataFrame:
    response_class = F.col("response_class")
    return attempts_df.groupBy("day", "window_start").agg(
        F.count("*").alias("tries"),
        *[
            F.count_if(response_class == name).alias(column)
            for column, name in _COUNTED_CLASSES.items()
        ],
        F.count_if(~response_class.isin(*_COUNTED_CLASSES.values())).alias("other"),
        F.sum("wait_seconds").alias("wait_seconds"),
    )
