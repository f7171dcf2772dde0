from datetime import date

from cliptrail.operators import audits, posts, worklist
from cliptrail.operators.frames import enforce_schema
from cliptrail.schemas import (
    CAPTURES,
    JOB_CONFIG,
    LONG,
    POST_SNAPSHOTS,
    TEXT,
    build_schema,
)
from tests.helpers import (
    DAY,
    assert_rows,
    at,
    capture,
    detail_payload,
    make_df,
    photo_payload,
    url,
    video_payload,
)


def make_captures_df(spark, payloads):
    return make_df(
        spark, CAPTURES, [capture(n, n, payload) for n, payload in enumerate(payloads)]
    )


def test_invalid_payloads_report_first_rejection_reason(spark):
    # Synthetic payloads, most of them intentionally malformed.
    cases = [
        (None, "unreadable", None),
        ("{} trailing", "unreadable", None),
        ("[1]", None, None),
        ({"itemInfo": 5}, None, None),
        (video_payload(0), None, None),
        (photo_payload(None), "bad_item", None),
        (photo_payload([]), "bad_item", None),
        (video_payload("text"), "bad_item", None),
        (
            video_payload({"author": None, "music": [], "video": 0, "statsV2": ""}),
            None,
            None,
        ),
        (video_payload({"statsV2": [1], "author": "0"}), "bad_field", "author"),
    ]
    flat_df = posts.flatten_captures(
        make_captures_df(spark, [payload for payload, *_ in cases])
    )
    assert_rows(
        flat_df,
        "capture_id reason field",
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_empty_video_item_falls_back_to_photo_item(spark):
    photo = photo_payload(
        {"desc": "photo", "createTime": 17, "isAd": True, "author": {"id": [1]}}
    )
    payloads = [video_payload({}) | photo, video_payload({"isAd": "true"}) | photo, {}]
    assert_rows(
        posts.flatten_captures(make_captures_df(spark, payloads)),
        "capture_id desc createTime_web is_ads author_id",
        [
            (0, "photo", "17", True, "[1]"),
            (1, None, "None", None, None),
            (2, None, "None", None, None),
        ],
    )


def test_transform_keeps_latest_capture_and_trims_only_config_url(spark):
    captures = [
        capture(1, 1, photo_payload({"desc": "tied, lower id"}), stored_at=at(9)),
        capture(2, 1, photo_payload({"desc": "winner"}), stored_at=at(9)),
        capture(3, 1, "broken, but older"),
        capture(4, 2, {}, share_url=f" {url(2)}"),
        capture(5, 3, {}, share_url=None),
    ]
    config = [
        {"job_date": DAY, "share_url": f"\xa0{url(n)} ", "region": "east"}
        for n in (1, 1, 2)
    ]
    records_df = posts.transform(
        make_df(spark, CAPTURES, captures), make_df(spark, JOB_CONFIG, config)
    )
    expected = [("1", "winner", "east"), ("2", None, None), ("3", None, None)]
    assert_rows(records_df, "post_id desc region", expected)


def test_config_lookup_keeps_last_row_in_worklist_order(spark):
    early, late = date(2025, 1, 1), date(2025, 1, 5)
    rows = [("a", "asia", early), ("a", "zz", late), ("a", None, None), ("", "x", late)]
    rows += [("b", "x", early), ("b", "x", late), ("c", "x", early), ("c", "x", None)]
    config = [
        {
            "job_date": DAY,
            "share_url": share_url,
            "region": region,
            "first_seen_date": first_seen,
        }
        for share_url, region, first_seen in rows
    ]
    assert_rows(
        worklist.build_config_lookup(
            make_df(spark, JOB_CONFIG, [*config, {"share_url": "a"}])
        ),
        "share_url region first_seen_date candidates",
        [("a", "zz", late, 3), ("b", "x", early, 2), ("c", "x", None, 2)],
    )


def test_assigns_workers_round_robin_and_fills_batches(spark):
    config_df = make_df(
        spark, JOB_CONFIG, [{"job_date": DAY, "share_url": url(n)} for n in range(7)]
    )
    expected = [(url(n), n % 2, n // 4) for n in range(7)]
    assert_rows(
        worklist.assign_to_workers(config_df, 2, 2), "share_url worker batch", expected
    )


def test_post_is_unavailable_when_payload_has_only_failure_status(spark):
    details = [
        {"statusCode": code, "statusMsg": "m"}
        for code in (404, None, "0", 0, 0.0, False)
    ]
    details += [{"statusCode": 404}, {"statusCode": 404, "statusMsg": "m", "more": 1}]
    payloads = [
        *map(detail_payload, details),
        video_payload({"serverABVersions": None}),
        "",
    ]
    captures_df = make_captures_df(spark, payloads)
    expected = [("0", "404"), ("1", None), ("2", "0")]
    assert_rows(audits.find_unavailable(captures_df), "post_id status_code", expected)
    counts_df = audits.count_capture_classes(captures_df)
    assert_rows(
        counts_df, "total unreadable gated unavailable other", [(10, 1, 1, 3, 5)]
    )


def test_extract_paths_distinguishes_missing_from_null(spark):
    captures_df = make_captures_df(spark, [{"a": None}, {}, [1], {"a": "x"}, "{"])
    values_df = posts.extract_paths(
        captures_df, {"a": ["a"], "nowhere": []}, default="missing"
    )
    expected = [None, "missing", "missing", "x", "missing"]
    assert_rows(
        values_df,
        "capture_id a nowhere",
        [(n, a, None) for n, a in enumerate(expected)],
    )


def test_id_mismatch_audit_uses_literal_substring_match(spark):
    pairs = [
        ("/123", "12"),
        ("/123", ""),
        ("/None", None),
        ("/123", "1_3"),
        ("/1", None),
        (None, "1"),
    ]
    df = make_df(
        spark, POST_SNAPSHOTS, [{"share_url": a, "aweme_id": b} for a, b in pairs]
    )
    expected = [("/123", "mismatch"), ("/1", "null_id"), (None, "null_url")]
    assert_rows(audits.find_id_mismatches(df), "share_url reason", expected)


def test_enforce_schema_preserves_all_rows(spark):
    source_schema = build_schema(
        job_date=TEXT, aweme_id=LONG, rescrape_3d=LONG, extra=TEXT
    )
    rows = [
        {"job_date": "2025-1-8", "aweme_id": 7, "rescrape_3d": 300},
        {"job_date": "soon"},
    ]
    typed_df = enforce_schema(make_df(spark, source_schema, rows), JOB_CONFIG)
    assert typed_df.schema.simpleString() == JOB_CONFIG.simpleString()
    assert_rows(
        typed_df,
        "job_date aweme_id rescrape_3d",
        [(DAY, "7", None), (None, None, None)],
    )
