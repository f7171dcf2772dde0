"""Tests for text, date, URL and path functions.

The captions, URLs and query strings are synthetic, and many are deliberately malformed.
"""

import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cliptrail.functions import dates, paths, text, urls
from tests import brute_force
from tests.helpers import assert_maps, evaluate

# Letters, a combining mark, numbers, an emoji, unusual whitespace and a full-width number sign.
CAPTION_FRAGMENTS = [
    *"####aB_,'/ \t\n한é²٣🔥＃",
    *map(chr, (0x301, 0xA0, 0x1C, 0x85, 0x200B, 0x3000)),
]
QUERY_FRAGMENTS = [
    *"ab===&&&+%*~é?#",
    *"itemId X-Bogus %2 %20 %2520 %2B %C3 %A9 %ED%A0%80".split(),
]


def texts(fragments):
    string_strategy = st.lists(st.sampled_from(fragments), max_size=24).map("".join)
    return st.lists(string_strategy, min_size=150, max_size=150)


@given(texts(CAPTION_FRAGMENTS))
def test_hashtags_and_categories_follow_unicode_rules(spark, captions):
    def reference_hashtag_set(caption):
        tags = {*re.findall(r"#(\S+)", caption), *re.findall(r"#(\w+)", caption)}
        return sorted(tag for tag in tags if tag.count("#") < 2)

    for column_fn, reference_fn in [
        (text.split_hashtags, lambda caption: re.findall(r"#([^#\s]+)", caption)),
        (text.greedy_hashtags, lambda caption: re.findall(r"#(\S+)", caption)),
        (text.hashtag_set, reference_hashtag_set),
        (
            text.clean_category,
            lambda name: re.sub(r"[^\w\s]", "_", name).replace(" ", ""),
        ),
    ]:
        assert evaluate(spark, column_fn, captions) == list(map(reference_fn, captions))


def test_hashtag_extraction_handles_concatenated_tags_and_nulls(spark):
    caption = "#a#b #c, #x#y#z"
    assert_maps(spark, text.split_hashtags, {caption: "a b c, x y z".split(), None: []})
    assert_maps(
        spark, text.greedy_hashtags, {caption: "a#b c, x#y#z".split(), None: []}
    )
    assert_maps(
        spark, text.hashtag_set, {caption: "a a#b b c c, x y z".split(), None: []}
    )


def test_counters_are_one_to_fifteen_ascii_digits(spark):
    rejected = dict.fromkeys(["1.2K", "-1", "", " 1", "1\n", "٣", "9" * 16, None])
    assert_maps(spark, text.counter, {"007": 7, "9" * 15: 10**15 - 1} | rejected)


def test_parse_flag_accepts_only_tinyint_values(spark):
    rejected = dict.fromkeys(["128", "1.0", " 1", "x", "", None])
    assert_maps(spark, text.parse_flag, {"1": 1, "-128": -128} | rejected)


def test_strip_trims_unicode_whitespace(spark):
    assert_maps(spark, text.strip, {"\xa0\t a b\n\x85": "a b", " ": "", None: None})


def test_parse_date_rejects_invalid_and_partial_dates(spark):
    rejected = [
        "2025-02-30",
        "2025-01",
        "25-1-8",
        "2025-01-08 ",
        "2025-01-08T00",
        "0000-01-01",
        None,
    ]
    assert_maps(
        spark,
        dates.parse_date,
        {"2024-2-29": date(2024, 2, 29)} | dict.fromkeys(rejected),
    )


def test_parse_timestamp_requires_t_separator_and_preserves_microseconds(spark):
    accepted = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-08T01:02:03.123456999": datetime(2025, 1, 8, 1, 2, 3, 123456),
    }
    rejected = [
        "2025-01-08 01:02:03",
        "2025-01-08T01:02:03Z",
        "2025-01-08T24:00:00",
        "2025-01-08",
    ]
    assert_maps(spark, dates.parse_timestamp, accepted | dict.fromkeys(rejected))


def test_weeks_start_on_monday_across_years(spark):
    expected = {
        "2026-01-01": "2025-12-29/2026-01-01",
        "2025-10-26": "2025-10-20/2025-10-26",
    }
    assert_maps(spark, lambda day: dates.day_folder(day.cast("date")), expected)


def test_window_start_ignores_daylight_saving_time(spark):
    expected = {"2025-03-09 02:39:59.999999": datetime(2025, 3, 9, 2, 30)}
    assert_maps(
        spark,
        lambda timestamp: dates.window_start(timestamp.cast("timestamp_ntz"), 10),
        expected,
    )


def test_local_date_respects_time_zone():
    instant = datetime(2025, 1, 7, 16, 30, tzinfo=UTC)
    assert dates.local_date(instant) == date(2025, 1, 8)
    assert dates.local_date(instant, "UTC") == date(2025, 1, 7)
    with pytest.raises(ValueError):
        dates.local_date(datetime(2025, 1, 7))


def test_post_id_matches_only_at_end_of_url(spark):
    rejected = dict.fromkeys(
        ["/video/12?x=1", "/video/12/", "/12 ", "/12\r", "/12\n\n", "12", None]
    )
    assert_maps(spark, urls.post_id, {"/video/012": "012", "/٣٤\n": "٣٤"} | rejected)


def test_post_kind_and_content_id_use_first_route_with_numeric_id(spark):
    routes = {
        "/video/x/photo/12?a=/video/3": "photo 12",
        "/music/12": "",
        "/VIDEO/12": "",
    }
    assert_maps(
        spark,
        lambda url: F.concat_ws(" ", urls.post_kind(url), urls.content_id(url)),
        routes,
    )


@given(texts(QUERY_FRAGMENTS))
def test_build_item_query_matches_urllib(spark, queries):
    request_urls = [f"https://api.example/?{query}" for query in queries] + [
        "https://api.example/"
    ]
    rewritten = evaluate(
        spark, lambda url: urls.build_item_query(url, F.lit("9")), request_urls
    )
    assert rewritten == [
        brute_force.item_query(request_url, "9") for request_url in request_urls
    ]


def test_build_item_url_preserves_endpoint(spark):
    expected = {
        "https://x.example/d?a=1&b=&a=2&c=x%2520y#z": "https://x.example/d?a=1&c=x%20y&itemId=9"
    }
    assert_maps(spark, lambda url: urls.build_item_url(url, F.lit("9")), expected)


def test_path_parsing(spark):
    assert_maps(
        spark,
        paths.embedded_date,
        {"x9999-99-99/2024-01-01": "9999-99-99", "abc": None},
    )
    assert_maps(spark, paths.content_type, {"a.JPEG": "image/jpeg", "a.json.tmp": None})
    assert_maps(
        spark, lambda path: paths.leading_folders(path, 2), {"a//c": "a//", "a/b": None}
    )
    expected_prefixes = {"k.json/p.json.tmp": ["k.json", "k.json/p.json"], "none": []}
    assert_maps(
        spark, lambda path: paths.prefixes_ending_in(path, ".json"), expected_prefixes
    )
