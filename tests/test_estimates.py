import re
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from cliptrail.analytics import sketches
from cliptrail.queries import insights
from cliptrail.schemas import POST_SNAPSHOTS
from tests.helpers import DAY, assert_rows, make_df, read_parquet_rows


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_parquet_rows(data_dir, "post_snapshots"):
        week = row["scrape_date"] - timedelta(row["scrape_date"].weekday())
        region = row["region"]
        for key in [
            ("week_region", week, region),
            ("week", week, None),
            ("region", None, region),
        ]:
            groups[key].append(row)
        groups["total", None, None].append(row)
    estimates = insights.approx_distinct_reach(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for estimate in estimates:
        for metric, column in sketches.DISTINCT_COUNT_COLUMNS.items():
            exact_count = len({row[column] for row in groups[estimate[:3]]} - {None})
            assert abs(estimate[metric] - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_new_rows_merge_into_stored_sketches(spark, workspace):
    table = workspace.reach_sketches
    assert_rows(sketches.estimate_reach(table.read()), "level posts", [("total", 0)])
    for urls, day in [
        (["a", ""], DAY),
        (["a", "b"], DAY),
        (["b", "c"], date(2025, 2, 1)),
    ]:
        rows = [{"scrape_date": day, "share_url": url} for url in urls]
        sketches.merge_reach_sketches(table, make_df(spark, POST_SNAPSHOTS, rows))
    totals_df = sketches.estimate_reach(table.read()).filter(
        "level IN ('week', 'total')"
    )
    assert_rows(
        totals_df,
        "level posts authors",
        [("week", 3, 0), ("week", 2, 0), ("total", 4, 0)],
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(Counter)
    for row in read_parquet_rows(data_dir, "post_snapshots"):
        url = row["share_url"]
        plays = row["stats_playCount"] or ""
        is_valid = url is not None and re.fullmatch("[0-9]{1,15}", plays)
        for day in (3, 7):
            if is_valid and row[f"rescrape_{day}d"] == 1:
                max_plays = groups[row["region"], day]
                max_plays[url] = max(max_plays[url], int(plays))
    quantiles = insights.approx_play_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(groups)
    for row in quantiles:
        values = sorted(groups[row.region, row.visit_day].values())
        ranks = [rank for rank, value in enumerate(values, 1) if value == row.plays]
        assert row.posts == len(values)
        rank_error = min(abs(rank - row.percent * row.posts / 100) for rank in ranks)
        assert rank_error <= 0.005 * row.posts + 1


def assert_frequent_tags(estimates, exact_counts):
    total = exact_counts.total()
    assert {row.total for row in estimates} == {total}
    frequent_tags = {
        tag for tag, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_tags <= {row.tag for row in estimates}
    for row in estimates:
        assert exact_counts[row.tag] >= 0.001 * total
        assert abs(row.occurrences - exact_counts[row.tag]) <= 0.001 * total


def test_frequent_hashtags_in_snapshots_are_within_error_bound(spark, data_dir):
    captions = [
        row["desc"] or "" for row in read_parquet_rows(data_dir, "post_snapshots")
    ]
    exact_counts = Counter(
        tag for caption in captions for tag in re.findall(r"#([^#\s]+)", caption)
    )
    assert_frequent_tags(
        insights.approx_frequent_hashtags(spark, data_dir).collect(), exact_counts
    )


def test_frequent_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    caption_col = F.format_string(
        "#rare%d #common%d", "id", F.expr("bit_count(id)")
    ).alias("desc")
    df = spark.range(200_000, numPartitions=5).select(caption_col)
    exact_counts = Counter(
        tag for n in range(200_000) for tag in (f"rare{n}", f"common{n.bit_count()}")
    )
    assert_frequent_tags(sketches.frequent_hashtags(df).collect(), exact_counts)


def test_frequent_hashtags_is_empty_without_hashtags(spark):
    assert (
        sketches.frequent_hashtags(
            make_df(spark, POST_SNAPSHOTS, [{"desc": "#"}])
        ).collect()
        == []
    )
