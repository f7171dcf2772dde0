"""Approximate aggregates from fixed-size sketches, for when exact ones need too large a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.analytics.visits import explode_visit_days
from cliptrail.functions.dates import week_start
from cliptrail.functions.text import split_hashtags
from cliptrail.scratch import materialize
from cliptrail.sinks.day_table import DayTable

DISTINCT_COUNT_COLUMNS = {
    "posts": "share_url",
    "authors": "author_id",
    "tracks": "music_id",
}
GROUPING_SETS = {
    "week_region": ("week", "region"),
    "week": ("week",),
    "region": ("region",),
    "total": (),
}

# 2**15 registers: 16 KB per sketch, with a standard error of 0.6%.
HLL_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# These top-k sketch limits keep the count error below 0.04% of all tag occurrences.
MAX_TRACKED_TAGS = 24_000
TOP_K_TAGS = 5_000

# Shard the merge of per-partition tag sketches, so that no single task reads them all.
_NUM_SHARDS = 256


def merge_reach_sketches(sketches: DayTable, snapshots: DataFrame) -> None:
    """Idempotently merge snapshots into the stored HLL sketches for their week and region."""
    keys = GROUPING_SETS["week_region"]
    # Hash values first because the sketch would otherwise skip empty strings.
    sketch_aggs = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), HLL_BITS
        ).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    union_aggs = [F.hll_union_agg(name).alias(name) for name in DISTINCT_COUNT_COLUMNS]
    updates = (
        snapshots.withColumn("week", week_start(F.col("scrape_date")))
        .groupBy(*keys)
        .agg(*sketch_aggs)
    )
    sketches.merge(
        materialize(updates), keys, lambda df: df.groupBy(*keys).agg(*union_aggs)
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts, authors and tracks from the sketches for each of `GROUPING_SETS`."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    rollups = [
        sketches.groupBy(*keys).agg(*estimates).select(F.lit(level).alias("level"), "*")
        for level, keys in GROUPING_SETS.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rollups
    )


def play_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return the post count and approximate plays for each region, visit day and percentile."""
    quantiles = F.percentile_approx(
        "plays", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        explode_visit_days(snapshots)
        .groupBy("region", "visit_day", "share_url")
        .agg(F.max("plays").alias("plays"))
        .groupBy("region", "visit_day")
        .agg(F.count("*").alias("posts"), quantiles.alias("plays"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            "region", "visit_day", "posts", F.inline(F.arrays_zip("percent", "plays"))
        )
        .select("region", "visit_day", "percent", "posts", "plays")
    )


def frequent_hashtags(snapshots: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the tags whose estimated count is at least `min_share` of the exact `total`."""
    top_tags = F.expr(f"approx_top_k(tag, {TOP_K_TAGS}, {MAX_TRACKED_TAGS})")
    shards = materialize(
        snapshots.select(F.explode(split_hashtags(F.col("desc"))).alias("tag"))
        .withColumn("shard", F.spark_partition_id() % _NUM_SHARDS)
        .groupBy("shard")
        .agg(top_tags.alias("top_tags"), F.count("*").alias("total"))
    )
    return (
        shards.select(F.inline("top_tags").alias("tag", "count"))
        .groupBy("tag")
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("total", shards.agg(F.sum("total")).scalar())
        .filter(F.col("occurrences") >= min_share * F.col("total"))
    )
