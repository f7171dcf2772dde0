"""Hashtag trends, co-occurrence and communities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.analytics.visits import filter_post_rows, reach
from cliptrail.functions.text import split_hashtags
from cliptrail.operators.components import connected_components
from cliptrail.operators.cooccurrence import find_cooccurring_pairs
from cliptrail.operators.joins import join_skewed
from cliptrail.scratch import materialize

# Two tags are linked if their Jaccard index is at least 1 / LINK_THRESHOLD_DENOMINATOR.
LINK_THRESHOLD_DENOMINATOR = 10


def weekly_trends(snapshots: DataFrame) -> DataFrame:
    """Compute reach, week-over-week change and rank by post count for each week and tag."""
    tags = materialize(reach(_explode_hashtags(snapshots), ["week", "tag"]))
    # Rank over each week's distinct post counts, which have much lower cardinality than its tags.
    rank_window = Window.partitionBy("week").orderBy(F.desc("posts"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        tags.groupBy("week", "posts")
        .count()
        .select("week", "posts", rank.alias("place"))
    )

    previous = F.lag(F.struct("week", "posts")).over(
        Window.partitionBy("tag").orderBy("week")
    )
    previous_week_posts = F.when(
        F.col("before.week") == F.date_sub("week", 7), F.col("before.posts")
    )
    post_change = (F.col("posts") - previous_week_posts.otherwise(0)).alias(
        "post_change"
    )
    return join_skewed(
        tags.withColumn("before", previous), ranks, ["week", "posts"]
    ).select(*tags.columns, post_change, "place")


def compute_tag_cooccurrence(snapshots: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift of tag pairs that co-occur in at least two posts."""
    total_posts = snapshots.agg(F.count_distinct("share_url").cast("double")).scalar()
    count_product = F.col("posts_a").cast("double") * F.col("posts_b")
    return _count_tag_pairs(_distinct_post_tags(snapshots)).withColumns(
        {
            "jaccard": F.col("posts") / _union_size(),
            "lift": F.col("posts") * total_posts / count_product,
        }
    )


def find_tag_communities(snapshots: DataFrame) -> DataFrame:
    """Assign each tag a `community`, labeled by the minimum tag in its connected component.

    Tags with identical post sets have identical edges, so they form an equivalence class whose size
    is stored in `twins`. Only the minimum tag of each class is used to generate pairs, so a long tag
    list repeated across posts costs no more than a single tag.
    """
    post_tags = materialize(_distinct_post_tags(snapshots))
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "share_url")) for seed in range(2)]
    post_set_signature = F.struct(F.count("*").alias("count"), *digests).alias("posts")
    tags = materialize(post_tags.groupBy("tag").agg(post_set_signature))
    equivalence_classes = materialize(
        tags.groupBy("posts").agg(
            F.min("tag").alias("node"), F.count("*").alias("twins")
        )
    )
    nodes = equivalence_classes.filter(F.col("posts.count") > 1)
    pairs = _count_tag_pairs(
        join_skewed(
            post_tags, nodes.select(F.col("node").alias("tag")), ["tag"], "semi"
        )
    )
    edges = materialize(
        pairs.filter(
            F.col("posts") * LINK_THRESHOLD_DENOMINATOR >= _union_size()
        ).select("tag_a", "tag_b")
    )
    symmetric_edges = edges.union(edges.select("tag_b", "tag_a")).toDF("own", "node")
    neighbor_counts = (
        join_skewed(symmetric_edges, nodes, ["node"]).groupBy("own").sum("twins")
    )
    labeled_nodes = materialize(
        nodes.join(connected_components(edges, "tag_a", "tag_b"), "node", "left")
        .join(neighbor_counts.toDF("node", "others"), "node", "left")
        .withColumn("community", F.coalesce("root", "node"))
        .withColumn("links", F.coalesce("others", F.lit(0)) + F.col("twins") - 1)
    )
    community_sizes = labeled_nodes.groupBy("community").agg(
        F.sum("twins").alias("community_size")
    )
    return (
        join_skewed(
            tags,
            join_skewed(labeled_nodes, community_sizes, ["community"]),
            ["posts"],
            "left",
        )
        .select(
            "tag",
            F.coalesce("community", "tag").alias("community"),
            "community_size",
            "links",
        )
        .fillna({"community_size": 1, "links": 0})
    )


def _explode_hashtags(snapshots: DataFrame) -> DataFrame:
    return filter_post_rows(snapshots).withColumn(
        "tag", F.explode(split_hashtags(F.col("desc")))
    )


def _distinct_post_tags(snapshots: DataFrame) -> DataFrame:
    return _explode_hashtags(snapshots).select("share_url", "tag").distinct()


def _count_tag_pairs(post_tags: DataFrame) -> DataFrame:
    pairs = find_cooccurring_pairs(
        post_tags.select("share_url", "tag").toDF("basket", "item")
    )
    return pairs.toDF("tag_a", "tag_b", "posts", "posts_a", "posts_b")


def _union_size() -> Column:
    return F.col("posts_a") + F.col("posts_b") - F.col("posts")
