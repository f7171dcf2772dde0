"""Request and response queries. Request logs are replayed in place of network calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.functions.urls import content_id, build_item_query
from cliptrail.operators import capture, pages, responses
from cliptrail.operators.assets import resolve_downloads
from cliptrail.plans.archive import archive_covers
from cliptrail.plans.capture import capture_posts
from cliptrail.plans.workspace import Workspace
from cliptrail.sources.tables import read_table, read_table_for_parsing
from cliptrail.sources.transports import ReplayImageTransport, ReplayPostTransport


def capture_due_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture due posts that are not yet stored, in up to 20 passes; return each URL's outcome."""
    return capture_posts(
        Workspace.scratch(spark, "capture"),
        read_table(spark, data_dir, "job_config"),
        ReplayPostTransport(*_read_request_logs(spark, data_dir)),
        external_captures=read_table(spark, data_dir, "captures"),
    )


def capture_pass_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending URLs per day and pass, computed directly from the request logs."""
    worklist = capture.classify_urls(
        read_table(spark, data_dir, "job_config"),
        read_table(spark, data_dir, "captures"),
    )
    return capture.summarize_pass_progress(
        capture.states_from_logs(worklist, *_read_request_logs(spark, data_dir))
    )


def rebuild_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild captures from the request logs, e.g. after data loss or a parser change."""
    return capture.captures_from_logs(*_read_request_logs(spark, data_dir)).select(
        "scrape_date", "post_id", "share_url", "kind", "pass_no", "data"
    )


def extract_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's embedded JSON or the reason it is missing, and flag login-gated pages."""
    states = pages.parse_page_states(
        read_table_for_parsing(spark, data_dir, "post_pages")
    )
    return states.select("fetch_id", "outcome", "state", "gated")


def supersede_gated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video request's final page, using the signed-in one if login was required."""
    resolved = pages.resolve_page_requests(
        read_table_for_parsing(spark, data_dir, "post_pages")
    )
    return resolved.drop("fetched_at")


def flag_challenge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages that show a challenge instead of content, with the rule that matched."""
    flagged = pages.flag_challenges(
        read_table_for_parsing(spark, data_dir, "post_pages")
    )
    return flagged.select("fetch_id", "flagged", "rule")


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response class, next action and wait time for each logged attempt."""
    attempts = responses.classify_attempts(
        read_table_for_parsing(spark, data_dir, "api_responses")
    )
    return attempts.select(
        "response_id", "response_class", "action", "wait_seconds"
    ).distinct()


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo request's outcome: success, refusal, or exhausted after three attempts."""
    attempts = read_table_for_parsing(spark, data_dir, "api_responses")
    return responses.resolve_detail_requests(attempts).drop("fetched_at")


def rewrite_request_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each detail request's query string to drop stale signatures and set its post ID."""
    query = build_item_query(F.col("request_url"), content_id(F.col("share_url")))
    attempts = read_table_for_parsing(spark, data_dir, "api_responses")
    return attempts.select("response_id", query.alias("query")).distinct()


def resolve_asset_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image download's outcome, with the size and hash of successful downloads."""
    return resolve_downloads(read_table(spark, data_dir, "asset_fetches"))


def archive_cover_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each distinct cover once and archive successful downloads under dated names."""
    return archive_covers(
        Workspace.scratch(spark, "covers"),
        read_table(spark, data_dir, "post_snapshots"),
        ReplayImageTransport(read_table(spark, data_dir, "asset_fetches")),
    )


def _read_request_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    recorded_pages = read_table_for_parsing(spark, data_dir, "post_pages")
    return recorded_pages, read_table_for_parsing(spark, data_dir, "api_responses")
