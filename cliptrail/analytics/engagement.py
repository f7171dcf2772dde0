"""Engagement metrics for posts, regions, tracks and search keywords."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.analytics.visits import (
    filter_post_rows,
    aggregate_posts_and_authors,
    reach,
)
from cliptrail.functions.paths import segment
from cliptrail.operators.frames import sum_or_zero
from cliptrail.operators.joins import join_skewed
from cliptrail.operators.ordering import histogram_median, top_per_key
from cliptrail.schemas import VISIT_FLAGS
from cliptrail.scratch import materialize

_GAIN_COLUMNS = {
    "play_gain": "plays",
    "like_gain": "likes",
    "comment_gain": "comments",
    "share_gain": "shares",
}
_INTERACTION_COLUMNS = ("likes", "comments", "shares")


def growth_between_visits(snapshots: DataFrame) -> DataFrame:
    """Compute the change in counters from day 3 to day 7 for each post with both visits."""
    is_visit_day = {day: F.col(flag) == 1 for day, flag in VISIT_FLAGS.items()}

    def max_on_day(day: int, name: str) -> Column:
        return F.max(F.when(is_visit_day[day], F.col(name)))

    return (
        filter_post_rows(snapshots)
        .groupBy("share_url")
        .agg(
            (F.bool_or(is_visit_day[3]) & F.bool_or(is_visit_day[7])).alias("has_both"),
            max_on_day(3, "plays").alias("plays_3d"),
            max_on_day(7, "plays").alias("plays_7d"),
            *[
                (max_on_day(7, name) - max_on_day(3, name)).alias(gain)
                for gain, name in _GAIN_COLUMNS.items()
            ],
        )
        .filter("has_both")
        .drop("has_both")
        .withColumn("growth", F.try_divide("plays_7d", "plays_3d"))
        .withColumn("fell", F.least(F.lit(0), *_GAIN_COLUMNS) < 0)
    )


def summarize_regions(snapshots: DataFrame) -> DataFrame:
    """Compute reach, engagement and median plays by week, region and ad flag."""
    keys = ["week", "region", "is_ads"]
    interactions = sum(F.coalesce(name, F.lit(0)) for name in _INTERACTION_COLUMNS)
    # Use a struct as the join key, because struct fields are compared null-safely.
    histogram = materialize(
        aggregate_posts_and_authors(
            filter_post_rows(snapshots), keys, ["plays", *_INTERACTION_COLUMNS]
        )
        .groupBy(*keys, "plays")
        .agg(
            F.count("share_url").alias("posts"),
            F.count("author_id").alias("authors"),
            F.sum(interactions).alias("interactions"),
        )
        .withColumn("group", F.struct(*keys))
    )
    totals = histogram.groupBy("group").agg(
        F.sum("posts").alias("posts"),
        F.sum("authors").alias("authors"),
        sum_or_zero(F.col("plays") * F.col("posts")).alias("plays"),
        F.sum("interactions").alias("interactions"),
    )
    medians = histogram_median(histogram, "group", "plays", "posts")
    return totals.join(medians, "group", "left").select(
        "group.*",
        *totals.columns[1:],
        F.try_divide("interactions", "plays").alias("engagement_rate"),
        F.col("median").alias("median_plays"),
    )


def top_posts_by_plays(snapshots: DataFrame, count: int = 10) -> DataFrame:
    """Return the most played posts per week and region, with their share of the group's plays."""
    keys = ["week", "region"]
    posts = (
        filter_post_rows(snapshots)
        .filter(F.isnotnull("plays"))
        .groupBy(*keys, "share_url")
        .agg(F.max("author_id").alias("author_id"), F.max("plays").alias("plays"))
    )
    top_posts = top_per_key(posts, keys, [F.desc("plays"), "share_url"], count)
    # Keep the same columns in the totals as in the posts, so both branches reuse one scan and shuffle.
    totals = posts.groupBy(*keys).agg(
        F.max("author_id").alias("author_id"),
        F.sum(F.col("plays").cast("decimal(28)")).alias("total"),
    )
    total_plays = F.max("total").over(Window.partitionBy(*keys)).cast("double")
    return (
        top_posts.unionByName(totals, allowMissingColumns=True)
        .withColumn("play_share", F.try_divide("plays", total_plays))
        .filter(F.isnotnull("place"))
        .select(*keys, "place", "share_url", "author_id", "plays", "play_share")
    )


def top_tracks_by_posts(snapshots: DataFrame, count: int = 20) -> DataFrame:
    """Return each week's top tracks by post count, with the week each track was first seen."""
    posts_with_music = filter_post_rows(snapshots).filter(F.col("music_id") != "")
    tracks = reach(
        posts_with_music, ["week", "music_id"], labels=["music_title"]
    ).withColumn("first_week", F.min("week").over(Window.partitionBy("music_id")))
    sort_order = [F.desc("posts"), F.desc("plays"), "music_id"]
    return top_per_key(tracks, ["week"], sort_order, count).select(
        "week",
        "place",
        "music_id",
        "music_title",
        "posts",
        "authors",
        "plays",
        "first_week",
    )


def keyword_performance(
    keywords: DataFrame, hits: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Summarize search `hits` per keyword: posts found and revisited, plays and most played post."""
    posts = (
        filter_post_rows(snapshots)
        .groupBy("share_url")
        .agg(F.max("plays").alias("plays"), F.lit(True).alias("visited"))
    )
    sort_key = F.when(F.isnotnull("plays"), F.struct(-F.col("plays"), "share_url"))
    keyword_urls = (
        hits.select(segment(F.col("path"), 2).alias("keyword"), "share_url")
        .dropna()
        .distinct()
    )
    keyword_stats = (
        join_skewed(keyword_urls, posts, ["share_url"], "left")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("found"),
            F.count("visited").alias("revisited"),
            F.sum("plays").alias("plays"),
            F.min(sort_key)["share_url"].alias("top_url"),
        )
    )
    return (
        keywords.select("keyword")
        .distinct()
        .join(keyword_stats, "keyword", "left")
        .fillna(0)
    )
