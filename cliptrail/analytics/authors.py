"""Author history. Rows are pre-aggregated per author and week or day to bound window sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.analytics.visits import with_counters
from cliptrail.functions.text import COUNTER_DIGITS
from cliptrail.operators.frames import sum_or_zero


def weekly_growth(snapshots: DataFrame) -> DataFrame:
    """Return each author's weekly posts, plays, followers and change from the last known count."""
    # Encode the weekday as the leading digit, so an integer max selects the latest follower count.
    weekday_multiplier = 10**COUNTER_DIGITS
    dated_followers = F.weekday("scrape_date") * F.lit(weekday_multiplier) + F.col(
        "followers"
    )
    weekly_stats = (
        with_counters(snapshots.filter(F.isnotnull("author_id")))
        .groupBy("author_id", "week", "share_url")
        .agg(
            F.max("plays").alias("plays"),
            F.max(dated_followers).alias("dated_followers"),
        )
        .groupBy("author_id", "week")
        .agg(
            F.count("share_url").alias("posts"),
            sum_or_zero(F.when(F.isnotnull("share_url"), F.col("plays"))).alias(
                "plays"
            ),
            (F.max("dated_followers") % weekday_multiplier).alias("followers"),
        )
    )
    prior_weeks_window = (
        Window.partitionBy("author_id")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observation = F.when(F.isnotnull("followers"), F.struct("week", "followers"))
    follower_change = F.col("followers") - F.col("previous.followers")
    return weekly_stats.withColumn(
        "previous", F.last(observation, ignorenulls=True).over(prior_weeks_window)
    ).select(
        *weekly_stats.columns,
        F.col("previous.week").alias("previous_week"),
        follower_change.alias("follower_change"),
        F.try_divide(follower_change, "previous.followers").alias("follower_growth"),
    )


def build_name_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of an author's handle and nickname."""
    date_window = Window.partitionBy("author_id").orderBy("scrape_date")
    version_window = Window.partitionBy("author_id").orderBy("version")
    return (
        snapshots.filter(F.isnotnull("author_id") & F.isnotnull("author_uniqueId"))
        .groupBy("author_id", "scrape_date")
        .agg(F.max(F.struct("author_uniqueId", "author_nickname")).alias("name"))
        .withColumn(
            "renamed", ~F.col("name").eqNullSafe(F.lag("name").over(date_window))
        )
        .withColumn("version", F.count_if("renamed").over(date_window).cast("int"))
        .groupBy("author_id", "version", "name.author_uniqueId", "name.author_nickname")
        .agg(F.min("scrape_date").alias("valid_from"), F.count("*").alias("days_seen"))
        .select(
            "author_id",
            "version",
            "author_uniqueId",
            "author_nickname",
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            "days_seen",
        )
    )
