"""Build the daily worklist from the job config: filter, sort, and identify pending URLs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.dates import week_label
from cliptrail.functions.text import SEPARATORS, strip
from cliptrail.functions.urls import content_id, post_id, post_kind
from cliptrail.operators.frames import enforce_schema
from cliptrail.operators.joins import join_skewed
from cliptrail.operators.ordering import (
    first_per_key,
    number_rows,
    number_sorted,
    sort_into_ranges,
)
from cliptrail.schemas import JOB_CONFIG, VISIT_FLAGS

# Applied after region and first_seen_date to make the sort order deterministic within a day.
_TIE_BREAKERS = (
    "share_url",
    "period",
    "aweme_id",
    "create_time",
    "rescrape_3d",
    "rescrape_7d",
)


def work_order(*tie_breakers: str) -> list[Column | str]:
    """Return the worklist sort keys: region, first_seen_date descending, then any tie-breakers."""
    return [
        F.asc_nulls_first("region"),
        F.desc_nulls_last("first_seen_date"),
        *tie_breakers,
    ]


def schedule_visits(search_hits: DataFrame) -> DataFrame:
    """Build config rows that schedule visits 3 and 7 days after each post was first seen.

    `search_hits` must have share_url, aweme_id, region and search_date. Ties on search_date are
    broken by the lowest region and id. Search results have no creation time, so create_time is null.
    """
    search_date = F.col("search_date")
    sort_keys = [search_date, "region", "aweme_id"]
    valid_hits = search_hits.filter(F.isnotnull("share_url") & search_date.isNotNull())
    posts = first_per_key(
        valid_hits.select("share_url", *sort_keys), ["share_url"], sort_keys
    )
    visits = posts.withColumn(
        "visit_day", F.explode(F.lit(list(VISIT_FLAGS)))
    ).withColumns(
        {
            "job_date": F.date_add(search_date, "visit_day"),
            "period": week_label(search_date),
            "first_seen_date": search_date,
            **{flag: F.col("visit_day") == day for day, flag in VISIT_FLAGS.items()},
        }
    )
    return enforce_schema(visits, JOB_CONFIG)


def filter_due_on(config: DataFrame, day: date) -> DataFrame:
    """Return the config rows due on the given day."""
    return config.filter(F.col("job_date") == day)


def sort_worklist(due_df: DataFrame) -> DataFrame:
    """Sort one day's config rows once, for reuse by all exports and row numbering."""
    return sort_into_ranges(
        due_df.select(*JOB_CONFIG.names), work_order(*_TIE_BREAKERS)
    )


def number_worklist(sorted_df: DataFrame) -> DataFrame:
    """Number the output of `sort_worklist`: `pos` for all rows, `url_pos` for rows with a URL."""
    numbered_df = number_sorted(sorted_df)
    has_url = F.isnotnull("share_url")
    return (
        number_sorted(numbered_df.filter(has_url), name="url_pos")
        .unionByName(numbered_df.filter(~has_url), allowMissingColumns=True)
        .select("pos", "url_pos", *JOB_CONFIG.names)
    )


def build_config_lookup(config: DataFrame) -> DataFrame:
    """Deduplicate the config by job date and stripped URL, keeping the last row in worklist order.

    `candidates` is the row count per key before deduplication.
    """
    # Structs compare field by field, ascending with nulls first, so this matches `work_order`.
    sort_struct = F.struct(
        "region",
        F.isnull("first_seen_date").alias("undated"),
        (-F.unix_date("first_seen_date")).alias("age"),
        *_TIE_BREAKERS,
        "first_seen_date",
    )
    key_columns = ("job_date", "share_url")
    columns = [
        name if name in key_columns else f"last.{name}" for name in JOB_CONFIG.names
    ]
    return (
        config.filter(F.col("job_date").isNotNull() & (F.col("share_url") != ""))
        .groupBy("job_date", strip(F.col("share_url"), SEPARATORS).alias("share_url"))
        .agg(F.max(sort_struct).alias("last"), F.count("*").alias("candidates"))
        .select(*columns, "candidates")
    )


def route(urls: DataFrame) -> DataFrame:
    """Add each URL's `kind`, `content_id` and `post_id`, and a `fetchable` flag."""
    url = F.col("share_url")
    return urls.withColumns(
        {"kind": post_kind(url), "content_id": content_id(url), "post_id": post_id(url)}
    ).withColumn("fetchable", F.col("kind").isNotNull() & F.col("post_id").isNotNull())


def get_worklist_urls(config: DataFrame) -> DataFrame:
    """Return the config rows with a non-null job_date and share_url."""
    return config.dropna(subset=["job_date", "share_url"])


def mark_captured(urls: DataFrame, captures: DataFrame) -> DataFrame:
    """Add each URL's `post_id` and whether that post was `captured` on the URL's job_date."""
    captured_keys = captures.select(
        F.col("scrape_date").alias("job_date"), "post_id"
    ).distinct()
    return join_skewed(
        urls.withColumn("post_id", post_id(F.col("share_url"))),
        captured_keys.withColumn("captured", F.lit(True)),
        ["job_date", "post_id"],
        "left",
    ).withColumn("captured", F.col("captured").isNotNull())


def assign_to_workers(
    pending_df: DataFrame, workers: int, batch_size: int
) -> DataFrame:
    """Assign each day's rows to workers round-robin, then group them into request batches."""
    if workers < 1 or batch_size < 1:
        raise ValueError("workers and batch_size must be at least 1")
    urls = pending_df.select("job_date", "region", "first_seen_date", "share_url")
    return number_rows(urls, work_order("share_url"), within=["job_date"]).select(
        "job_date",
        "pos",
        "share_url",
        (F.col("pos") % workers).cast("int").alias("worker"),
        F.expr(f"pos div {workers * batch_size}").alias("batch"),
    )
