"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup that is unique on `keys`, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A lookup just aggregated on
    the same keys does not qualify, so a single task would process the entire hot key. Adding a hash
    of the keys as an extra join key forces a new shuffle on both sides. The hash also sorts faster
    than URLs, which share long prefixes.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")
