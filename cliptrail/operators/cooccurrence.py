"""Exact co-occurrence counts for item pairs that share at least two baskets.

Enumerating a basket's pairs is quadratic in its size, and nearly all pairs occur only once.
Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids that cost: order the baskets by
size and remove each item from its last basket. Two items that share two baskets still co-occur in
the earlier one, so no result is lost. Items seen only once are dropped, the largest basket becomes
empty, and the others keep only items that also appear in a larger basket. At most one shared basket
per pair is missed (the earlier of the two items' last baskets), and a single lookup corrects that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.operators.joins import join_skewed
from cliptrail.scratch import materialize

TILE_ITEMS = 256


def find_cooccurring_pairs(
    baskets: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find the item pairs that share at least two baskets, given distinct (basket, item) rows.

    The result has `item_a` < `item_b`, plus the basket counts `shared`, `count_a` and `count_b`.
    """
    basket_sizes = baskets.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = materialize(join_skewed(baskets, basket_sizes, ["basket"]))
    item_stats = materialize(
        with_sizes.groupBy("item").agg(
            F.count("*").alias("count"), F.max(F.struct("size", "basket")).alias("last")
        )
    ).filter(F.col("count") > 1)
    prefixes = join_skewed(with_sizes, item_stats, ["item"]).filter(
        F.col("basket") != F.col("last.basket")
    )

    def alias_item_stats(suffix: str) -> DataFrame:
        return item_stats.toDF(*[f"{name}_{suffix}" for name in item_stats.columns])

    a_ends_first = F.col("last_a") <= F.col("last_b")
    correction_keys = {
        "basket": F.least("last_a", "last_b")["basket"],
        "item": F.when(a_ends_first, F.col("item_b")).otherwise(F.col("item_a")),
    }
    return (
        _count_pairs(prefixes, tile_items)
        .transform(join_skewed, alias_item_stats("a"), ["item_a"])
        .transform(join_skewed, alias_item_stats("b"), ["item_b"])
        .withColumns(correction_keys)
        .join(with_sizes.hint("merge"), ["basket", "item"], "left")
        .withColumn("shared", F.col("count") + F.isnotnull("size").cast("int"))
        .filter(F.col("shared") > 1)
        .select("item_a", "item_b", "shared", "count_a", "count_b")
    )


def _count_pairs(prefixes: DataFrame, tile_items: int) -> DataFrame:
    """Count candidate pairs. Large baskets are split into slices; each task pairs two slices."""
    slices = (
        prefixes.withColumn("slices", F.ceil(F.col("size") / tile_items))
        .groupBy("basket", F.pmod(F.xxhash64("item"), F.col("slices")).alias("slice"))
        .agg(F.max("slices").alias("slices"), F.collect_list("item").alias("items"))
    )
    unsplit = slices.filter(F.col("slices") == 1).select(
        "items", F.col("items").alias("others")
    )
    split = slices.filter(F.col("slices") > 1).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    swapped = split.selectExpr(
        "basket", "partner AS slice", "slice AS partner", "items AS others"
    )
    # Force a sort-merge join: a broadcast join would leave all of a slice's tiles in one task.
    tiles = split.join(swapped.hint("merge"), ["basket", "slice", "partner"])
    return (
        unsplit.union(tiles.select("items", "others"))
        .select(F.explode("items").alias("item_a"), "others")
        .select("item_a", F.explode("others").alias("item_b"))
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .count()
    )
