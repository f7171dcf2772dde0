"""Extract cover image URLs from posts and resolve their download outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match
from cliptrail.functions.blobs import fingerprint
from cliptrail.operators.ordering import top_per_key

MAX_TRIES = 5

# These errors come back with HTTP 200, so detect them by body text. The first matching entry wins.
ERROR_BODY_MARKERS = {
    "bad_timestamp": b"Bad URL timestamp",
    "signature_expired": b"URL signature expired",
    "access_denied": b"Access Denied",
}


def get_cover_urls(snapshots: DataFrame) -> DataFrame:
    """Return each distinct cover `url` with the `first_date` it was seen and its `posts` count."""
    covers = F.array_compact(F.array("video_cover", "video_originCover"))
    return (
        snapshots.select("scrape_date", "share_url", F.explode(covers).alias("url"))
        .groupBy("url")
        .agg(
            F.min("scrape_date").alias("first_date"),
            F.count_distinct("share_url").alias("posts"),
        )
    )


def first_tries(fetches: DataFrame, count: int = MAX_TRIES) -> DataFrame:
    """Return the earliest `count` attempts for each URL, with their 1-based rank in `place`."""
    return top_per_key(fetches, ["url"], ["fetched_at", "try_id"], count)


def resolve_downloads(
    fetches: DataFrame, max_tries: int = MAX_TRIES, keep_content: bool = False
) -> DataFrame:
    """Return one outcome per URL, from the earliest of its first `max_tries` attempts with a body.

    Bodies are classified and hashed before the shuffle, and only shuffled if `keep_content` is set.
    """
    body = F.col("body")
    error_cases = [
        (F.contains(body, F.lit(marker)), name)
        for name, marker in ERROR_BODY_MARKERS.items()
    ]
    valid_body = F.when(F.col("outcome") == "ok", body)
    body_columns = fingerprint(valid_body)
    if keep_content:
        body_columns.append(valid_body.alias("content"))
    outcome = first_match([*error_cases, (body.isNotNull(), "ok")])
    attempts = fetches.withColumn("outcome", outcome).select(
        "url", "fetched_at", "try_id", "outcome", F.struct(*body_columns).alias("facts")
    )
    response_rank = F.when(F.col("outcome").isNotNull(), F.col("place"))
    return (
        first_tries(attempts, max_tries)
        .groupBy("url")
        .agg(
            F.coalesce(
                F.min_by("outcome", response_rank), F.lit("network_error")
            ).alias("outcome"),
            F.coalesce(F.min(response_rank), F.max("place")).alias("tries"),
            F.min_by("facts", response_rank).alias("facts"),
        )
        .select("url", "outcome", "tries", "facts.*")
    )
