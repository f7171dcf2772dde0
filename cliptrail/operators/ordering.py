"""Deduplication, row numbering, top-N and medians without shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.scratch import broadcast_if_small, materialize

Columns = Sequence[Column | str]


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Columns) -> DataFrame:
    """Return the last row per key by `order_by`, with nulls sorting lowest. Key columns come first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _select_row_per_key(df, keys, order_by, F.max_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Columns) -> DataFrame:
    """Return the first row per key by `order_by`; see `last_per_key`."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Columns,
    count: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1.

    Spark applies the limit in every task before the shuffle, for counts up to the setting
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= count)


def sort_into_ranges(df: DataFrame, order_by: Columns) -> DataFrame:
    """Range-partition, sort and checkpoint the rows so that every read sees the same order.

    The source partition ID is a tiebreaker that spreads equal rows across partitions.
    """
    sort_key = [*order_by, "_source"]
    return materialize(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .drop("_source")
    )


def number_sorted(
    sorted_df: DataFrame, within: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """Number the (optionally filtered) output of `sort_into_ranges` from 0 in each `within` group.

    A window would shuffle a whole group to one task. Instead, each task numbers its own partition,
    and only the partition sizes are summed to compute the offsets.
    """
    indexed = sorted_df.withColumns(
        {
            "_group": F.struct(*within) if within else F.lit(0),
            "_range": F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
    )
    running_count = F.sum("size").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = (
        indexed.groupBy("_group", "_range")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first"))
        .select(
            "_group",
            "_range",
            (running_count - F.col("size") - F.col("first")).alias("_shift"),
        )
    )
    # Without groups there is one offset per partition; with groups, maybe too many to broadcast.
    offsets = broadcast_if_small(offsets) if within else F.broadcast(offsets)
    return indexed.join(offsets, ["_group", "_range"]).select(
        *sorted_df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def number_rows(
    df: DataFrame, order_by: Columns, within: Sequence[str] = ()
) -> DataFrame:
    """Add `pos`, a consecutive zero-based row number per group, sorted by `order_by`."""
    return number_sorted(sort_into_ranges(df, [*within, *order_by]), within)


def histogram_median(
    histogram: DataFrame, key: str, value: str, weight: str
) -> DataFrame:
    """Compute the exact `median` per key from non-negative integers and their frequencies.

    Values are first bucketed by their three leading digits into at most 16,000 bands. Only the one
    or two bands that contain the middle positions are then sorted.
    """
    band_width = F.pow(10, F.greatest(F.length(value) - 3, F.lit(0))).cast("long")
    values = histogram.filter(F.col(value).isNotNull()).withColumn(
        "band", F.col(value) - F.col(value) % band_width
    )

    def contains_position(position: str) -> Column:
        return (F.col("before") <= F.col(position)) & (
            F.col(position) < F.col("through")
        )

    key_window = Window.partitionBy(key)
    total = F.sum("size").over(key_window)
    median_bands = (
        values.groupBy(key, "band")
        .agg(F.sum(weight).alias("size"))
        .withColumns(
            {
                "through": F.sum("size").over(key_window.orderBy("band")),
                "low": F.shiftright(total - 1, 1),
                "high": F.shiftright(total, 1),
            }
        )
        .withColumn("before", F.col("through") - F.col("size"))
        .filter(contains_position("low") | contains_position("high"))
    )
    running_weight = F.sum(weight).over(Window.partitionBy(key, "band").orderBy(value))
    return (
        values.join(median_bands, [key, "band"])
        .withColumn("through", F.col("before") + running_weight)
        .withColumn("before", F.col("through") - F.col(weight))
        .filter(contains_position("low") | contains_position("high"))
        .groupBy(key)
        .agg(F.avg(value).alias("median"))
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Columns, agg_fn: Callable
) -> DataFrame:
    selected_row = agg_fn(F.struct("*").dropFields(*keys), F.struct(*order_by))
    return df.groupBy(*keys).agg(selected_row.alias("_row")).select(*keys, "_row.*")
