"""Maintain a table with one row per post by incrementally merging new visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.text import counter
from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import materialize
from cliptrail.sinks.day_table import collect_distinct_dates


def merge_visits(workspace: Workspace, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots into `current_posts` and return each post's `action`: inserted or updated.

    The merge is idempotent because each post keeps one history entry per visit date. The table is
    partitioned by first visit date, so new visits rewrite only recent partitions.
    """
    table = workspace.current_posts
    visits = snapshots.filter(F.isnotnull("share_url")).select(
        "share_url",
        "scrape_date",
        counter(F.col("stats_playCount")).alias("plays"),
        counter(F.col("stats_diggCount")).alias("likes"),
    )
    existing_posts = table.read().select(
        "share_url",
        F.col("first_date").alias("stored_day"),
        F.lit("updated").alias("action"),
    )
    posts = materialize(
        _by_post(visits)
        .join(existing_posts, "share_url", "left")
        .fillna({"action": "inserted"})
    )
    updated_posts = posts.filter(F.col("action") == "updated")
    stored_days = collect_distinct_dates(updated_posts, "stored_day")

    def merge_histories(df: DataFrame) -> DataFrame:
        # Only updated posts have two rows, so skip the aggregation if there are none.
        return (
            _by_post(df.select("share_url", F.inline("history"))) if stored_days else df
        )

    table.merge(
        posts, ["share_url"], merge_histories, stored_days, replacing=updated_posts
    )
    return posts.select("share_url", "action")


def get_current_state(posts: DataFrame) -> DataFrame:
    """Return the visit date range, visit count and latest metrics for each `current_posts` row.

    Metrics come from the latest visit with a non-null play count.
    """
    visits_with_plays = F.filter("history", lambda visit: visit["plays"].isNotNull())
    return posts.withColumn(
        "metrics", F.try_element_at(visits_with_plays, F.lit(-1))
    ).select(
        "share_url",
        "first_date",
        F.array_max("history.scrape_date").alias("last_date"),
        F.size("history").cast("long").alias("visits"),
        F.col("metrics.scrape_date").alias("metrics_date"),
        "metrics.plays",
        "metrics.likes",
    )


def _by_post(visits: DataFrame) -> DataFrame:
    history = F.sort_array(F.collect_list(F.struct("scrape_date", "plays", "likes")))
    return (
        visits.groupBy("share_url", "scrape_date")
        .agg(F.max("plays").alias("plays"), F.max("likes").alias("likes"))
        .groupBy("share_url")
        .agg(F.min("scrape_date").alias("first_date"), history.alias("history"))
    )
