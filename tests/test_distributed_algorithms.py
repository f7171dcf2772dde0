"""Check algorithms that split a group across tasks against single-task reference versions."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cliptrail.operators.batching import assign_batches, json_size
from cliptrail.operators.components import connected_components
from cliptrail.operators.cooccurrence import find_cooccurring_pairs
from cliptrail.operators.frames import create_literal_df
from cliptrail.operators.ordering import histogram_median, number_rows
from cliptrail.schemas import LONG, TEXT, build_schema
from cliptrail.scratch import broadcast_if_small
from tests import brute_force
from tests.helpers import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=LONG)


def test_number_rows_handles_skew_duplicates_and_null_keys(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 2, 3, None]), rng.randrange(50)) for _ in range(600)]
    rows += [(1, 7)] * 400
    expected = [
        (key, value, pos)
        for key in (1, 2, 3, None)
        for pos, value in enumerate(
            sorted((v for k, v in rows if k == key), reverse=True)
        )
    ]
    numbered_df = number_rows(
        create_literal_df(spark, KEY_VALUE_SCHEMA, rows),
        [F.desc("value")],
        within=["key"],
    )
    assert_rows(numbered_df, "key value pos", expected)


def test_number_rows_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        F.lit("same").alias("value")
    )
    numbered_rows = (
        number_rows(duplicates_df, ["value"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.pos for row in numbered_rows) == list(range(4000))
    assert max(Counter(row.task for row in numbered_rows).values()) <= 1000


def test_number_rows_handles_empty_input(spark):
    assert (
        number_rows(create_literal_df(spark, KEY_VALUE_SCHEMA), ["value"]).collect()
        == []
    )


def test_broadcast_hint_is_skipped_above_size_threshold(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(spark.range(100), max_bytes=10_000))
    assert not has_broadcast_hint(broadcast_if_small(spark.range(100), max_bytes=100))


def test_histogram_median_is_exact(spark):
    rng = random.Random(2)
    groups = [
        [0],
        [999, 1000],
        [5, 5, 5, 10**15 - 1],
        [123_456, 123_457, 123_458, 123_999],
    ]
    groups += [
        [int(10 ** rng.uniform(0, 7)) for _ in range(size)] for size in range(1, 40)
    ]
    counts = Counter(
        (key, value) for key, values in enumerate(groups) for value in values
    )
    rows = [(*pair, count) for pair, count in counts.items()] + [
        (0, None, 9),
        (-1, None, 1),
    ]
    histogram_df = create_literal_df(
        spark, build_schema(KEY_VALUE_SCHEMA, weight=LONG), rows
    )
    medians = dict(histogram_median(histogram_df, "key", "value", "weight").collect())
    assert medians == {
        key: statistics.median(values) for key, values in enumerate(groups)
    }


@pytest.mark.parametrize(
    ("step", "limit", "block_chunks"),
    [(1, 1, 7), (1, 60, 1), (3, 200, 8), (2, 2500, 5), (7, 90, 999)],
)
def test_batches_span_block_boundaries(spark, step, limit, block_chunks):
    sizes = random.Random(limit).choices([0, 8, 8, 18, 28, 400], k=301)
    records_df = create_literal_df(
        spark, build_schema(pos=LONG, record_bytes=LONG), list(enumerate(sizes))
    )
    expected = enumerate(brute_force.batches(sizes, step, limit))
    assert_rows(
        assign_batches(records_df, step, limit, block_chunks), "pos batch", expected
    )


def test_json_size_counts_escapes_and_separators(spark):
    df = create_literal_df(
        spark, build_schema(x=TEXT, n=TEXT), [("é", None), ('"\n\x01\x7f🔥/', "")]
    )
    assert_rows(df.withColumn("size", json_size(["x", "n"])), "size", [(22,), (34,)])


@pytest.mark.parametrize("tile_items", [3, 256])
def test_prefix_filter_preserves_all_repeated_pairs(spark, tile_items):
    rng = random.Random(3)
    baskets = [sorted(rng.sample(range(30), rng.randrange(6))) for _ in range(80)]
    baskets += [list(range(60)), list(range(20, 45)), list(range(20, 45)), [99]]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_cooccurring_pairs(
        create_literal_df(spark, KEY_VALUE_SCHEMA, rows).toDF("basket", "item"),
        tile_items,
    )
    assert_rows(pairs_df, "item_a item_b shared count_a count_b", expected)


def test_basket_with_all_items_does_not_cause_pair_explosion(spark):
    items_df = spark.range(100_000).toDF("item")
    full_basket_df = items_df.select(F.lit(-1).alias("basket"), "item")
    pair_baskets_df = items_df.select(F.expr("item div 2").alias("basket"), "item")
    assert (
        find_cooccurring_pairs(full_basket_df.union(pair_baskets_df)).count() == 50_000
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(400, 450)]]
    edges += [(601, 602), (602, 603), (603, 601), (601, 602), (700, 700)]
    expected = [(node, 0) for node in range(1, 200)] + [(602, 601), (603, 601)]
    expected += [(node, 400) for node in (*range(401, 450), 500)]
    components_df = connected_components(
        create_literal_df(spark, KEY_VALUE_SCHEMA, edges), "key", "value"
    )
    assert_rows(components_df, "node root", expected)
