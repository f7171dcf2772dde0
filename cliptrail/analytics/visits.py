"""The weekly tables with their counters as numbers, and the reach of any grouping of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.dates import week_start
from cliptrail.functions.text import counter
from cliptrail.operators.frames import sum_or_zero
from cliptrail.schemas import VISIT_FLAGS

COUNTER_COLUMNS = {
    "plays": "stats_playCount",
    "likes": "stats_diggCount",
    "comments": "stats_commentCount",
    "shares": "stats_shareCount",
    "followers": "author_followerCount",
    "following": "author_followingCount",
    "hearts": "author_heartCount",
    "videos": "author_videoCount",
}


def with_counters(snapshots: DataFrame) -> DataFrame:
    """Add `week` and those `COUNTERS` that the rows have. Only the ones used later are read."""
    present = set(snapshots.columns)
    numbers = {
        name: counter(F.col(text))
        for name, text in COUNTER_COLUMNS.items()
        if text in present
    }
    return snapshots.withColumns({"week": week_start(F.col("scrape_date")), **numbers})


def filter_post_rows(snapshots: DataFrame) -> DataFrame:
    """`with_counters` for the rows that belong to a post."""
    return with_counters(snapshots.filter(F.isnotnull("share_url")))


def explode_visit_days(snapshots: DataFrame) -> DataFrame:
    """The post rows with a play count, once for each `visit_day`, 3 or 7, that they stand for."""
    days = [F.when(F.col(flag) == 1, day) for day, flag in VISIT_FLAGS.items()]
    return (
        filter_post_rows(snapshots)
        .withColumn("visit_day", F.explode(F.array(*days)))
        .filter(F.isnotnull("visit_day") & F.isnotnull("plays"))
    )


def aggregate_posts_and_authors(
    rows: DataFrame, keys: Sequence[str], greatest: Sequence[str]
) -> DataFrame:
    """Reduce post rows, in one scan and one shuffle, to each group's posts and its authors.

    A post's row has its share_url and the maxima of the `greatest` columns. An author's row has
    only its author_id.
    """
    members = F.array(
        F.struct("share_url", F.lit(None).cast("string").alias("author_id")),
        F.struct(F.lit(None).cast("string").alias("share_url"), "author_id"),
    )
    maxima = [
        F.max(F.when(F.isnotnull("share_url"), F.col(name))).alias(name)
        for name in greatest
    ]
    return (
        rows.select(*keys, *greatest, F.inline(members))
        .groupBy(*keys, "share_url", "author_id")
        .agg(*maxima)
    )


def reach(
    rows: DataFrame, keys: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Per group of post rows: distinct `posts` and `authors`, `plays`, and greatest `labels`."""
    return (
        aggregate_posts_and_authors(rows, keys, ["plays", *labels])
        .groupBy(*keys)
        .agg(
            F.count("share_url").alias("posts"),
            F.count("author_id").alias("authors"),
            sum_or_zero("plays").alias("plays"),
            *[F.max(name).alias(name) for name in labels],
        )
    )
