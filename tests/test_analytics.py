from datetime import date, timedelta

from cliptrail.analytics import authors, engagement, hashtags
from cliptrail.schemas import POST_SNAPSHOTS
from tests.helpers import assert_rows, make_df

MONDAY = date(2024, 12, 30)


def day(offset):
    return MONDAY + timedelta(days=offset)


def make_snapshots_df(spark, columns, rows):
    """Build a post snapshots DataFrame from (day offset from MONDAY, *column values) tuples."""
    names = ["scrape_date", *columns.split()]
    records = [
        dict(zip(names, (day(offset), *values), strict=True))
        for offset, *values in rows
    ]
    return make_df(spark, POST_SNAPSHOTS, records)


def test_growth_requires_both_visits_but_allows_unparseable_counts(spark):
    rows = [
        (0, "zero", 1, 0, "0"),
        (4, "zero", 0, 1, "5"),
        (0, "early only", 1, None, "1"),
    ]
    rows += [(0, "fell", 1, 0, "8"), (0, "fell", 1, 0, "1"), (4, "fell", 0, 1, "2")]
    rows += [(0, "unread", 1, 1, "1.2K")]
    snapshots_df = make_snapshots_df(
        spark, "share_url rescrape_3d rescrape_7d stats_playCount", rows
    )
    assert_rows(
        engagement.growth_between_visits(snapshots_df),
        "share_url play_gain growth fell",
        [
            ("zero", 5, None, False),
            ("fell", -6, 0.25, True),
            ("unread", None, None, False),
        ],
    )


def test_region_metrics_keep_null_regions_and_deduplicate_posts(spark):
    rows = [
        (0, None, "a", "x", "1"),
        (6, None, "a", "y", "3"),
        (1, None, "b", None, "4"),
    ]
    rows += [
        (1, None, "c", "x", "-1"),
        (1, None, None, "z", "9"),
        (0, "", "a", None, None),
    ]
    snapshots_df = make_snapshots_df(
        spark, "region share_url author_id stats_playCount", rows
    )
    assert_rows(
        engagement.summarize_regions(snapshots_df),
        "region posts authors plays engagement_rate median_plays",
        [(None, 3, 2, 7, 0.0, 3.5), ("", 1, 0, 0, None, None)],
    )
    top_posts_df = engagement.top_posts_by_plays(snapshots_df, count=1)
    assert_rows(
        top_posts_df,
        "region share_url author_id play_share",
        [(None, "b", None, 4 / 7)],
    )


def test_follower_change_skips_weeks_without_a_count(spark):
    rows = [
        (0, "a", "90"),
        (6, "a", "0"),
        (6, "a", None),
        (7, "a", "many"),
        (21, "a", "5"),
    ]
    assert_rows(
        authors.weekly_growth(
            make_snapshots_df(spark, "author_id author_followerCount", rows)
        ),
        "week followers previous_week follower_change follower_growth",
        [
            (day(0), 0, None, None, None),
            (day(7), None, day(0), None, None),
            (day(21), 5, day(0), 5, None),
        ],
    )


def test_reverting_to_previous_name_creates_new_version(spark):
    rows = [
        (0, "a", "x", None),
        (5, "a", "x", None),
        (6, "a", "x", None),
        (6, "a", "x", ""),
    ]
    rows += [(7, "a", None, "ignored"), (9, "a", "x", None)]
    assert_rows(
        authors.build_name_history(
            make_snapshots_df(spark, "author_id author_uniqueId author_nickname", rows)
        ),
        "version author_nickname valid_from valid_to days_seen",
        [
            (1, None, day(0), day(6), 2),
            (2, "", day(6), day(9), 1),
            (3, None, day(9), None, 1),
        ],
    )


def test_weekly_trends_rank_ties_equally_and_compare_to_previous_calendar_week(spark):
    rows = [(0, "1", "#a#a #b"), (1, "2", "#a #b #c"), (7, "1", "#a"), (14, "1", "#b")]
    assert_rows(
        hashtags.weekly_trends(make_snapshots_df(spark, "share_url desc", rows)),
        "tag posts post_change place",
        [
            ("a", 2, 2, 1),
            ("b", 2, 2, 1),
            ("c", 1, 1, 3),
            ("a", 1, -1, 1),
            ("b", 1, 1, 1),
        ],
    )


def test_tags_merge_across_snapshots_and_connected_tags_form_communities(spark):
    captions = {"1": "#a", "2": "#a #b", "3": "#b #c", "4": "#b #c #alone", "5": None}
    rows = [(0, *post) for post in captions.items()] + [
        (4, "1", "#b"),
        (0, None, "#a #c"),
    ]
    snapshots_df = make_snapshots_df(spark, "share_url desc", rows)
    pairs = [("a", "b", 2, 0.5, 1.25), ("b", "c", 2, 0.5, 1.25)]
    assert_rows(
        hashtags.compute_tag_cooccurrence(snapshots_df),
        "tag_a tag_b posts jaccard lift",
        pairs,
    )
    assert_rows(
        hashtags.find_tag_communities(snapshots_df),
        "tag community community_size links",
        [
            ("a", "a", 3, 1),
            ("b", "a", 3, 2),
            ("c", "a", 3, 1),
            ("alone", "alone", 1, 0),
        ],
    )
