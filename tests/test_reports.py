"""Check report queries on small synthetic inputs against hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from cliptrail.cli import discover_queries
from cliptrail.schemas import TABLES
from tests.helpers import (
    DAY,
    assert_rows,
    capture,
    make_df,
    page,
    page_html,
    photo_payload,
    response,
    url,
    video_payload,
)

MONDAY = date(2025, 1, 6)
NEXT_DAY = date(2025, 1, 9)
NEXT_WEEK = date(2025, 1, 13)
PAYLOAD = video_payload({"desc": "video"})
PAGE = page_html(PAYLOAD)
BODY = json.dumps(photo_payload({"desc": "photo"}))


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            make_df(spark, TABLES[table], rows).write.parquet(
                str(tmp_path / f"{table}.parquet")
            )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def due(address, day=DAY, **columns):
    return {"job_date": day, "share_url": address, **columns}


def make_visit(share_url, day=DAY, **columns):
    return {"scrape_date": day, "share_url": share_url, **columns}


def plays(count):
    return photo_payload({"statsV2": {"playCount": count}})


def test_run_counts_returns_one_row_per_day(query):
    config = [
        due(url(1)),
        due(url(1)),
        due(url(2)),
        due(None),
        due(None, NEXT_DAY),
        due("u", None),
    ]
    captures = [
        capture(1, 1, {}),
        capture(2, 3, {}, share_url=url(1)),
        capture(3, 4, {}),
    ]
    captures += [capture(4, 4, "{"), capture(5, 2, {}, scrape_date=NEXT_WEEK)]
    assert_rows(
        query("run_counts", job_config=config, captures=captures),
        "folder urls processed pending captured quarantined records distinct_records",
        [
            ("2025-01-06/2025-01-08", 3, 2, 1, 3, 1, 2, 1),
            ("2025-01-06/2025-01-09", 0, 0, 0, 0, 0, 0, 0),
            ("2025-01-13/2025-01-13", 0, 0, 0, 1, 0, 1, 1),
        ],
    )


def test_config_keys_are_trimmed_of_separators_and_whitespace(query):
    config = [due("\x1c u\xa0\x1f", region="b"), due("u", region="a"), due("u\x1b")]
    result_df = query("config_last_wins", job_config=config)
    assert_rows(
        result_df, "share_url region candidates", [("u", "b", 2), ("u\x1b", None, 1)]
    )


def test_coverage_counts_each_visit_once(query):
    config = [
        due(f" {url(1)}", region="x"),
        *(due(url(n), region="x") for n in (1, 2, 3)),
    ]
    config += [due(url(1), NEXT_DAY, region="x"), due(url(5)), due("", region="x")]
    captures = [capture(1, 1, plays("7")), capture(2, 9, plays("8"), share_url=url(1))]
    captures += [capture(3, 2, plays("1.2K")), capture(4, 3, "{")]
    captures += [capture(5, 5, plays("1"), share_url=f"{url(5)} ")]
    assert_rows(
        query("revisit_coverage", job_config=config, captures=captures),
        "region due recorded measured coverage",
        [("x", 4, 2, 1, 0.25), (None, 1, 0, 0, 0.0)],
    )


def test_key_drift_uses_latest_capture_and_distinguishes_types(query):
    captures = [
        capture(1, 1, photo_payload({"old": 1})),
        capture(2, 1, video_payload({}) | photo_payload({"a": 1.5, "A": None})),
        capture(3, 2, video_payload({"a": "1"})),
        capture(4, 3, photo_payload({})),
        capture(5, 4, None),
        capture(6, 1, photo_payload({"a": 2}), scrape_date=NEXT_DAY),
    ]
    assert_rows(
        query("payload_key_drift", captures=captures),
        "scrape_date item_key value_type items share first_date last_date",
        [
            (DAY, "a", "number", 1, 0.5, DAY, NEXT_DAY),
            (DAY, "A", "null", 1, 0.5, DAY, DAY),
            (DAY, "a", "string", 1, 0.5, DAY, DAY),
            (NEXT_DAY, "a", "number", 1, 1.0, DAY, NEXT_DAY),
        ],
    )


def test_column_profile_distinguishes_null_empty_and_malformed_values(query):
    values = [("5", "a"), ("5", "a"), ("", "A"), ("-1", "None"), (None, None)]
    rows = [
        make_visit(None, stats_playCount=count, desc=text) for count, text in values
    ]
    profile_df = query("snapshot_column_profile", post_snapshots=rows)
    assert profile_df.count() == 36
    assert_rows(
        profile_df.filter("column_name IN ('stats_playCount', 'desc', 'is_ads')"),
        "week column_name row_count nulls empties distinct_values bad_counters",
        [
            (MONDAY, "stats_playCount", 5, 1, 1, 3, 2),
            (MONDAY, "desc", 5, 1, 0, 3, None),
            (MONDAY, "is_ads", 5, 5, 0, 0, None),
        ],
    )


def test_pass_progress_continues_after_pass_without_captures(query):
    photo_url = url(3, "photo")
    config = [
        *map(due, [url(1), url(2), url(2), photo_url, url(4), "no id"]),
        due("no id", NEXT_DAY),
    ]
    assert_rows(
        query(
            "capture_pass_progress",
            job_config=config,
            captures=[capture(1, 1, None)],
            post_pages=[page(1, url(2), PAGE), page(2, url(4), PAGE, pass_no=21)],
            api_responses=[response(1, photo_url, 1, 200, BODY, pass_no=3)],
        ),
        "pass_no pending_before videos_captured photos_captured pending_after",
        [
            (1, 3, 1, 0, 2),
            (2, 2, 0, 0, 2),
            (3, 2, 0, 1, 1),
            *((n, 1, 0, 0, 1) for n in range(4, 21)),
        ],
    )


def test_rebuild_prefers_earliest_pass_then_greatest_url(query):
    alias_url = url(1, handle="zz")
    photo_url = url(2, "photo")
    pages = [
        page(1, url(1), None),
        page(2, url(1), PAGE, pass_no=2),
        page(3, alias_url, PAGE, pass_no=2),
    ]
    pages += [
        page(4, url(1, handle="zzz"), PAGE, pass_no=3),
        page(5, url(3, "photo"), PAGE),
    ]
    responses = [response(1, photo_url, 1, 429), response(2, photo_url, 2, 200, BODY)]
    assert_rows(
        query("rebuild_captures", post_pages=pages, api_responses=responses),
        "post_id share_url kind pass_no data",
        [
            ("1", alias_url, "video", 2, json.dumps(PAYLOAD)),
            ("2", photo_url, "photo", 1, BODY),
        ],
    )


def test_objects_are_listed_by_string_prefix_in_code_point_order(query):
    paths = [
        "live/exports/2024-11-31/_a",
        "live/export",
        "live/exports/",
        "Live/exports/b",
    ]
    assert_rows(
        query("list_objects", store_objects=[{"path": path} for path in paths]),
        "pos name is_marker name_date",
        [
            (0, "export", False, None),
            (1, "", True, None),
            (2, "_a", False, "2024-11-31"),
        ],
    )


def test_partition_range_is_lexicographic_and_inclusive(query):
    included = [
        "2023-10-01/",
        "2024-11-31/a",
        "2024-11-31/b/c",
        "2024-12-31/a",
        "dt=2023-01-01/a",
    ]
    excluded = ["2023-09-30/a", "2025-01-01/a", "undated/2024-01-01/a", "2024-01-01"]
    paths = [
        *(f"b/e/one/{name}" for name in included + excluded),
        "b/e/two/2024-01-01/",
    ]
    expected_dates = enumerate(["2023-10-01", "2024-11-31", "2024-12-31", "2023-01-01"])
    assert_rows(
        query("partitions_in_range", store_objects=[{"path": path} for path in paths]),
        "prefix pos folder_date",
        [
            *(("b/e/one/", *entry) for entry in expected_dates),
            ("b/e/two/", 0, "2024-01-01"),
        ],
    )


def test_tracks_rank_by_posts_then_plays_then_id(query):
    def make_row(share_url, music_id, count=None, day=DAY, **columns):
        return make_visit(
            share_url, day, music_id=music_id, stats_playCount=count, **columns
        )

    rows = [
        make_row("p", "c", author_id="1", music_title="same"),
        make_row("q", "c", author_id="1"),
    ]
    rows += [
        make_row("r", "b", "5", music_title="same"),
        make_row("r", "b", "3"),
        make_row("s", "a", "5"),
    ]
    rows += [
        make_row("t", "d", "6"),
        make_row("u", ""),
        make_row(None, "e"),
        make_row("p", "c", "1.2K", NEXT_WEEK),
    ]
    assert_rows(
        query("music_leaderboard", post_snapshots=rows),
        "week place music_id music_title posts authors plays first_week",
        [
            (MONDAY, 1, "c", "same", 2, 1, 0, MONDAY),
            (MONDAY, 2, "d", None, 1, 0, 6, MONDAY),
            (MONDAY, 3, "a", None, 1, 0, 5, MONDAY),
            (MONDAY, 4, "b", "same", 1, 0, 5, MONDAY),
            (NEXT_WEEK, 1, "c", None, 1, 0, 0, MONDAY),
        ],
    )


def test_post_is_attributed_to_every_matching_keyword(query):
    hits = json.dumps(
        [{"share_url": share_url} for share_url in ("p", "p", "q", "r", "new", 5)]
    )
    contents = {
        "s/a/1": hits,
        "s/b/1": '{"share_url": "r"}',
        "s/c/1": "[",
        "s/A/1": hits,
    }
    play_counts = [("p", "9"), ("p", "2"), ("q", "9"), ("r", "1.2K")]
    assert_rows(
        query(
            "keyword_post_performance",
            search_keywords=[{"keyword": keyword} for keyword in "aabc"],
            search_files=[
                {"path": path, "content": text} for path, text in contents.items()
            ],
            post_snapshots=[
                make_visit(share_url, stats_playCount=count)
                for share_url, count in play_counts
            ],
        ),
        "keyword found revisited plays top_url",
        [("a", 4, 3, 18, "p"), ("b", 1, 1, 0, None), ("c", 0, 0, 0, None)],
    )


def test_revisits_are_scheduled_from_first_seen_date(query):
    def make_search_file(region, day, *hits):
        path = f"search/k/{region}/keyword_search_k_{region}_0_{day}.json"
        return {"path": path, "content": json.dumps(hits)}

    files = [
        make_search_file(
            "VN", 20250108, {"share_url": "p", "aweme_id": "1"}, {"aweme_id": "4"}
        )
    ]
    files += [make_search_file("KR", 20250108, {"share_url": "p", "aweme_id": "2"})]
    files += [
        make_search_file("AU", 20250109, {"share_url": "p"}),
        make_search_file("VN", 20250132, {"share_url": "q"}),
    ]
    assert_rows(
        query("schedule_revisits", search_files=files),
        "job_date period aweme_id share_url region first_seen_date rescrape_3d rescrape_7d",
        [
            (
                DAY + timedelta(days),
                "2025-01-06",
                "2",
                "p",
                "KR",
                DAY,
                days == 3,
                days == 7,
            )
            for days in (3, 7)
        ],
    )


def test_play_share_does_not_overflow_on_max_counts(query):
    rows = [make_visit(str(i), stats_playCount="9" * 15) for i in range(10_000)]
    assert_rows(
        query("top_posts_by_region", post_snapshots=rows), "play_share", [(1e-4,)] * 10
    )


def test_long_repeated_hashtag_list_forms_one_community_without_enumerating_pairs(
    query,
):
    caption = "".join(f"#t{i:05}" for i in range(30_000))
    captions = [f"{caption}#wider", f"{caption}#wider", "#wider #once"]
    rows = [make_visit(str(i), desc=text) for i, text in enumerate(captions)]
    result_df = query("hashtag_communities", post_snapshots=rows)
    assert_rows(
        result_df.groupBy("community", "community_size", "links").count(),
        "community community_size links count",
        [("t00000", 30_001, 30_000, 30_001), ("once", 1, 0, 1)],
    )
