"""Reports, estimates and models built on the weekly tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.analytics import authors, engagement, hashtags, sketches
from cliptrail.functions.text import greedy_hashtags, hashtag_set, split_hashtags
from cliptrail.models.ads import classify_ads
from cliptrail.models.plays import forecast_plays
from cliptrail.models.segments import segment_authors
from cliptrail.plans.workspace import Workspace
from cliptrail.sources.json_files import read_hits
from cliptrail.sources.tables import read_table, read_table_for_parsing

HELD_OUT_FROM = date(2024, 12, 16)


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each post's plays, likes, comments and shares from day 3 to day 7."""
    return engagement.growth_between_visits(_read_snapshots(spark, data_dir))


def weekly_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reach and engagement by week and region, separating ads from other posts."""
    return engagement.summarize_regions(_read_snapshots(spark, data_dir))


def top_posts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 posts by play count for each week and region."""
    return engagement.top_posts_by_plays(_read_snapshots(spark, data_dir))


def music_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tracks by post count for each week."""
    return engagement.top_tracks_by_posts(_read_snapshots(spark, data_dir))


def keyword_post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts found, posts revisited and their play counts for each search keyword."""
    return engagement.keyword_performance(
        read_table(spark, data_dir, "search_keywords"),
        read_hits(read_table_for_parsing(spark, data_dir, "search_files")),
        _read_snapshots(spark, data_dir),
    )


def author_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each author's audience and reach week over week."""
    return authors.weekly_growth(_read_snapshots(spark, data_dir))


def author_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's handles and nicknames with their effective dates."""
    return authors.build_name_history(_read_snapshots(spark, data_dir))


def hashtag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each caption's hashtags in order, both split at every # and matched up to whitespace."""
    caption = F.col("desc")
    return _read_snapshots(spark, data_dir).select(
        "scrape_date",
        "share_url",
        F.array_join(split_hashtags(caption), " ").alias("split_tags"),
        F.array_join(greedy_hashtags(caption), " ").alias("greedy_tags"),
    )


def hashtags_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each caption's distinct hashtags, both as typed and truncated to word characters."""
    tagged = _read_snapshots(spark, data_dir).withColumn(
        "tags", hashtag_set(F.col("desc"))
    )
    return tagged.select(
        "scrape_date",
        "share_url",
        F.array_join("tags", " ").alias("tags"),
        F.size("tags").alias("tag_count"),
    )


def hashtag_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's weekly usage, reach and week-over-week change."""
    return hashtags.weekly_trends(_read_snapshots(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtags as candidates for new search keywords."""
    return hashtags.compute_tag_cooccurrence(_read_snapshots(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags connected by frequent co-occurrence into topics."""
    return hashtags.find_tag_communities(_read_snapshots(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posts, authors and tracks from stored, mergeable sketches."""
    table = Workspace.scratch(spark, "reach").reach_sketches
    sketches.merge_reach_sketches(table, _read_snapshots(spark, data_dir))
    return sketches.estimate_reach(table.read())


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper quantiles of day-3 and day-7 play counts by region."""
    return sketches.play_quantiles(_read_snapshots(spark, data_dir))


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent hashtags across all weeks, with bounded counting error."""
    return sketches.frequent_hashtags(_read_snapshots(spark, data_dir))


def predict_day7_plays(
    spark: SparkSession, data_dir: str, *, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict each post's day-7 plays from its day-3 visit to identify trending posts early."""
    workspace = Workspace.scratch(spark, "day7-plays")
    return forecast_plays(workspace, _read_snapshots(spark, data_dir), held_out_from)


def classify_ad_posts(
    spark: SparkSession, data_dir: str, *, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each post is an ad, using only its caption."""
    return classify_ads(
        Workspace.scratch(spark, "ads"), _read_snapshots(spark, data_dir), held_out_from
    )


def cluster_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by audience and activity."""
    return segment_authors(
        Workspace.scratch(spark, "segments"), _read_snapshots(spark, data_dir)
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_snapshots")
