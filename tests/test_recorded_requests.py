"""Tests for resolving recorded requests, using synthetic pages, response bodies and images."""

from hashlib import sha256

from cliptrail.operators.assets import resolve_downloads
from cliptrail.operators.pages import parse_page_states, resolve_page_requests
from cliptrail.operators.responses import classify_attempts, resolve_detail_requests
from cliptrail.schemas import API_RESPONSES, ASSET_FETCHES, POST_PAGES
from tests.helpers import (
    assert_rows,
    at,
    make_df,
    page,
    page_html,
    response,
    video_payload,
)

PUBLIC_PAGE = page_html(video_payload({"desc": "open"}))
LOGIN_GATED_PAGE = page_html(video_payload({"serverABVersions": None}))
BLOCKED_PAGE = page_html(video_payload({"desc": "Security Check"}))


def test_page_outcomes(spark):
    cases = [
        (None, "empty", False),
        ("", "empty", False),
        (BLOCKED_PAGE, "blocked", False),
        ("<p>security check</p>", "no_state", False),
        (page_html(1).replace("1", "1 2"), "bad_json", False),
        (page_html([]), "empty_state", False),
        (page_html("text"), "ok", False),
        (LOGIN_GATED_PAGE, "ok", True),
    ]
    pages_df = make_df(
        spark, POST_PAGES, [page(n, "u", case[0]) for n, case in enumerate(cases)]
    )
    assert_rows(parse_page_states(pages_df), "html outcome gated", cases)


def test_signed_in_fetch_supersedes_only_login_gated_pages(spark):
    fetches_by_url = {
        "open": [(PUBLIC_PAGE, False), (BLOCKED_PAGE, True)],
        "retaken": [
            (PUBLIC_PAGE, False),
            (LOGIN_GATED_PAGE, False),
            (LOGIN_GATED_PAGE, True),
        ],
        "blocked": [
            (LOGIN_GATED_PAGE, False),
            (PUBLIC_PAGE, True),
            (BLOCKED_PAGE, True),
        ],
        "alone": [(LOGIN_GATED_PAGE, False)],
        "signed in only": [(PUBLIC_PAGE, True)],
    }
    pages = [
        page(fetch_id, share_url, html, signed_in=signed_in)
        for share_url, fetches in fetches_by_url.items()
        for fetch_id, (html, signed_in) in enumerate(fetches)
    ]
    assert_rows(
        resolve_page_requests(make_df(spark, POST_PAGES, pages)),
        "share_url was_gated fetch_id outcome",
        [
            ("open", False, 0, "ok"),
            ("retaken", True, 2, "ok"),
            ("blocked", True, 2, "blocked"),
            ("alone", True, None, "no_retake"),
        ],
    )


def test_response_classification_and_backoff(spark):
    cases = [
        (200, "{}", "", "network_error", 3.0),
        (None, None, None, "network_error", 3.0),
        (200, None, None, "empty", 1.0),
        (200, "\xa0\n", None, "empty", 1.0),
        (200, "\n <html>", None, "html", 2.0),
        (200, "<HTML>", None, "bad_json", 1.0),
        (200, "null", None, "ok", 0.0),
        (503, "{}", None, "rate_limited", 4.0),
        (401, None, None, "auth_error", 0.0),
        (500, "{}", None, "unexpected", 1.0),
    ]
    attempts = [
        response(0, "u", 2, status, body, error=error)
        for status, body, error, *_ in cases
    ]
    classified_df = classify_attempts(make_df(spark, API_RESPONSES, attempts))
    assert_rows(classified_df, "status body error response_class wait_seconds", cases)


def test_detail_request_uses_first_terminal_response_within_three_attempts(spark):
    responses_by_url = {
        "second try": [(1, 429, None), (2, 200, "[1]"), (3, 403, None)],
        "refused": [(1, 403, None), (2, 200, "[1]")],
        "exhausted": [(1, 500, None), (2, 500, None), (3, 500, None), (4, 200, "[1]")],
        "repeated": [(3, 200, "[1]"), (3, 200, "{}")],
        "only a fourth": [(4, 200, "[1]")],
    }
    attempts = [
        response(response_id, share_url, *fields)
        for share_url, responses in responses_by_url.items()
        for response_id, fields in enumerate(responses)
    ]
    assert_rows(
        resolve_detail_requests(make_df(spark, API_RESPONSES, attempts)),
        "share_url outcome tries wait_seconds has_payload payload",
        [
            ("second try", "ok", 2, 2.0, True, "[1]"),
            ("refused", "auth_error", 1, 0.0, False, None),
            ("exhausted", "exhausted", 3, 3.0, False, None),
            ("repeated", "ok", 1, 0.0, False, None),
            ("only a fourth", "exhausted", 0, 0.0, False, None),
        ],
    )


def test_download_uses_first_non_null_body_within_five_attempts(spark):
    bodies_by_url = {
        "empty": [None, b"", b"Access Denied"],
        "refused": [b"\xffAccess Denied \xc3Bad URL timestamp", b"image"],
        "too late": [None] * 5 + [b"image"],
    }
    attempts = [
        {"try_id": try_id, "url": asset_url, "fetched_at": at(0), "body": body}
        for asset_url, bodies in bodies_by_url.items()
        for try_id, body in enumerate(bodies)
    ]
    assert_rows(
        resolve_downloads(make_df(spark, ASSET_FETCHES, attempts)),
        "url outcome tries length sha256",
        [
            ("empty", "ok", 2, 0, sha256(b"").hexdigest()),
            ("refused", "bad_timestamp", 1, None, None),
            ("too late", "network_error", 5, None, None),
        ],
    )
