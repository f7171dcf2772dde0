"""Classify due URLs, build captures from successful requests and summarize run progress."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match
from cliptrail.operators.frames import sum_or_zero
from cliptrail.operators.joins import join_skewed
from cliptrail.operators.ordering import last_per_key
from cliptrail.operators.pages import REQUEST_KEY, resolve_page_requests
from cliptrail.operators.posts import CAPTURE_KEY
from cliptrail.operators.responses import resolve_detail_requests
from cliptrail.operators.worklist import get_worklist_urls, mark_captured, route

MAX_PASSES = 20


def classify_urls(config: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each distinct date and URL with its initial `state`: stored, invalid or pending."""
    urls = route(get_worklist_urls(config).select("job_date", "share_url").distinct())
    state = first_match(
        [(F.col("captured"), "stored"), (F.col("fetchable"), "pending")], "invalid"
    )
    return mark_captured(urls, stored).select(
        F.col("job_date").alias("scrape_date"),
        "share_url",
        "kind",
        "content_id",
        "post_id",
        state.alias("state"),
    )


def get_pending_requests(classified_urls: DataFrame) -> DataFrame:
    """Filter the output of `classify_urls` to the URLs that still need to be requested."""
    return classified_urls.filter(F.col("state") == "pending").drop("state")


def get_successful_requests(
    pages: DataFrame, responses: DataFrame, keep_html: bool
) -> DataFrame:
    """Return the requests that produced a payload, with their `kind`, `fetched_at` and `data`."""
    videos = (
        resolve_page_requests(pages, keep_html)
        .filter(F.col("outcome") == "ok")
        .drop("was_gated", "fetch_id", "outcome")
        .withColumnRenamed("state", "data")
    )
    photos = (
        resolve_detail_requests(responses)
        .filter("has_payload")
        .select(*REQUEST_KEY, "fetched_at", F.col("payload").alias("data"))
    )
    return videos.withColumn("kind", F.lit("video")).unionByName(
        photos.withColumn("kind", F.lit("photo")), allowMissingColumns=True
    )


def join_successful_requests(requests: DataFrame, successes: DataFrame) -> DataFrame:
    """Join requests to `get_successful_requests` output: pages for videos, responses for photos."""
    return requests.join(successes, ["scrape_date", "share_url", "kind"])


def build_captures(results: DataFrame) -> DataFrame:
    """Build one capture per date and post, preferring the earliest pass, then the greatest URL.

    `capture_id` is a hash, so it is stable across task retries and needs no shared counter.
    """
    return (
        last_per_key(results, CAPTURE_KEY, [-F.col("pass_no"), "share_url"])
        .withColumnRenamed("fetched_at", "stored_at")
        .withColumn("capture_id", F.xxhash64(*CAPTURE_KEY, "stored_at"))
    )


def captures_from_logs(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a capture for every date and post that has a payload in the request logs."""
    successes = get_successful_requests(pages, responses, keep_html=False)
    routed = route(successes.withColumnRenamed("kind", "answered_as"))
    results = routed.filter(
        F.col("fetchable") & (F.col("kind") == F.col("answered_as"))
    )
    return build_captures(results.drop("answered_as", "content_id", "fetchable"))


def resolve_final_states(
    classified_urls: DataFrame, new_captures: DataFrame
) -> DataFrame:
    """Mark pending `classify_urls` rows `captured` if their post was captured, else `failed`."""
    captured = new_captures.select(
        *CAPTURE_KEY,
        F.lit("pending").alias("state"),
        "pass_no",
        F.col("share_url").alias("captured_url"),
    )
    state = first_match(
        [
            (F.col("state") != "pending", F.col("state")),
            (F.isnull("pass_no"), "failed"),
        ],
        "captured",
    )
    return join_skewed(
        classified_urls, captured, [*CAPTURE_KEY, "state"], "left"
    ).select(
        F.col("scrape_date").alias("job_date"),
        "share_url",
        "kind",
        "post_id",
        state.alias("state"),
        "pass_no",
        "captured_url",
    )


def states_from_logs(
    urls: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Compute `resolve_final_states` from a run's request logs without replaying each pass."""
    successes = get_successful_requests(pages, responses, keep_html=False).drop("data")
    within_limit = successes.filter(F.col("pass_no").between(1, max_passes))
    return resolve_final_states(
        urls,
        build_captures(
            join_successful_requests(get_pending_requests(urls), within_limit)
        ),
    )


def summarize_pass_progress(
    states: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Count the URLs pending before and after each pass, per date, from `resolve_final_states`."""

    def count_captured_in_pass(kind: str) -> Column:
        in_this_pass = (F.col("kind") == kind) & (F.col("won_in") == F.col("pass_no"))
        return sum_or_zero(F.when(in_this_pass, F.col("count")))

    passes_pending = F.sequence(F.lit(1), F.coalesce("won_in", F.lit(max_passes)))
    return (
        states.filter(F.col("state").isin("captured", "failed"))
        .groupBy("job_date", "kind", F.col("pass_no").alias("won_in"))
        .count()
        .withColumn("pass_no", F.explode(passes_pending))
        .groupBy("job_date", "pass_no")
        .agg(
            F.sum("count").alias("pending_before"),
            count_captured_in_pass("video").alias("videos_captured"),
            count_captured_in_pass("photo").alias("photos_captured"),
        )
        .withColumn(
            "pending_after",
            F.col("pending_before")
            - F.col("videos_captured")
            - F.col("photos_captured"),
        )
    )
