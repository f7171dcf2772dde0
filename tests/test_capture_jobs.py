"""The site and its responses are mocked; these tests make no network calls."""

import io
import json
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from cliptrail.plans import daily
from cliptrail.plans.archive import archive_covers
from cliptrail.plans.capture import UncapturedUrlsError, capture_posts
from cliptrail.plans.daily import DayCounts, run_day
from cliptrail.schemas import (
    API_RESPONSES,
    CAPTURES,
    JOB_CONFIG,
    POST_PAGES,
    POST_SNAPSHOTS,
)
from cliptrail.sinks.day_table import DayTable
from cliptrail.sources import web
from cliptrail.sources.transports import (
    LiveImageTransport,
    LivePostTransport,
    ReplayPostTransport,
)
from tests.helpers import (
    DAY,
    assert_rows,
    capture,
    read_file_tree,
    make_df,
    page,
    page_html,
    photo_payload,
    response,
    stopped_at,
    url,
    video_payload,
)

NOW = datetime(2025, 1, 7, 16, 30, tzinfo=UTC)
PAGE = page_html(video_payload({"desc": "video"}))
BODY = json.dumps(photo_payload({"desc": "photo"}))

STORED = url(1)
FIRST = url(2)
ALIAS = url(2, handle="zz")
FAILING = url(4)
PHOTO = url(3, "photo")
INVALID = f"{url(5)}?from=share"


class SpyTransport:
    """Record the URLs requested in each pass and optionally interrupt the run at pass `stop_at`."""

    def __init__(self, transport, stop_at=None):
        self.transport = transport
        self.stop_at = stop_at
        self.requested = {}

    def fetch_posts(self, requests, pass_no):
        if pass_no == self.stop_at:
            raise KeyboardInterrupt
        self.requested[pass_no] = {row.share_url for row in requests.collect()}
        return self.transport.fetch_posts(requests, pass_no)


def due(spark, urls):
    return make_df(
        spark,
        JOB_CONFIG,
        [{"job_date": DAY, "share_url": share_url} for share_url in urls],
    )


@pytest.fixture(scope="module")
def config(spark):
    return due(spark, [STORED, FIRST, FIRST, ALIAS, PHOTO, FAILING, INVALID, None])


@pytest.fixture(scope="module")
def earlier(spark):
    return make_df(spark, CAPTURES, [capture(1, 1, "broken"), capture(2, 9, {})])


@pytest.fixture(scope="module")
def recorded(spark):
    pages = [
        page(1, FIRST, PAGE),
        page(2, ALIAS, PAGE, pass_no=2),
        page(3, PHOTO, PAGE),
        page(4, FAILING, PAGE, pass_no=21),
        page(5, STORED, PAGE),
    ]
    responses = [
        response(1, PHOTO, 1, 403),
        response(2, PHOTO, 1, 200, BODY, pass_no=3),
    ]
    return ReplayPostTransport(
        make_df(spark, POST_PAGES, pages), make_df(spark, API_RESPONSES, responses)
    )


def test_each_pass_requests_only_pending_urls(workspace, config, earlier, recorded):
    transport = SpyTransport(recorded)
    assert_rows(
        capture_posts(workspace, config, transport, earlier),
        "share_url state pass_no captured_url",
        [
            (STORED, "stored", None, None),
            (FIRST, "captured", 1, FIRST),
            (ALIAS, "captured", 1, FIRST),
            (PHOTO, "captured", 3, PHOTO),
            (FAILING, "failed", None, None),
            (INVALID, "invalid", None, None),
        ],
    )
    first_passes = {
        1: {FIRST, ALIAS, PHOTO, FAILING},
        2: {PHOTO, FAILING},
        3: {PHOTO, FAILING},
    }
    assert transport.requested == first_passes | dict.fromkeys(range(4, 21), {FAILING})
    assert_rows(
        workspace.fetched_captures.read(), "post_id html", [("2", PAGE), ("3", None)]
    )
    assert_rows(workspace.leftover_urls.read(), "share_url", [(FAILING,), (INVALID,)])


def test_strict_mode_raises_after_saving_successful_captures(
    workspace, config, earlier, recorded
):
    with pytest.raises(UncapturedUrlsError, match="3 URLs"):
        capture_posts(workspace, config, recorded, earlier, max_passes=1, strict=True)
    assert workspace.fetched_captures.read().count() == 1


def test_interrupted_daily_run_resumes_and_rerun_is_idempotent(
    workspace, config, earlier, recorded
):
    with pytest.raises(KeyboardInterrupt):
        run_day(
            workspace,
            config,
            SpyTransport(recorded, stop_at=2),
            NOW,
            external_captures=earlier,
        )
    assert workspace.post_snapshots.read().isEmpty()

    expected = [(FIRST, "video", DAY), (PHOTO, "photo", DAY), (url(9), None, None)]
    for pending, stored, captured in [({PHOTO, FAILING}, 3, 1), ({FAILING}, 4, 0)]:
        transport = SpyTransport(recorded)
        counts = run_day(workspace, config, transport, NOW, external_captures=earlier)
        assert transport.requested[1] == pending
        assert counts == DayCounts(
            DAY, 8, stored, captured, 1, 1, quarantined=1, records=3, loaded=3
        )
        assert_rows(
            workspace.post_snapshots.read(), "share_url desc job_date", expected
        )
    assert_rows(workspace.read_report(f"runs/{DAY}"), "run_date loaded", [(DAY, 3)])


def test_restart_after_failed_load_reruns_only_load_stage(
    workspace, config, earlier, recorded
):
    with stopped_at(
        DayTable, "replace_days", lambda table, *_: table == workspace.post_snapshots
    ):
        run_day(workspace, config, recorded, NOW, external_captures=earlier)
    with pytest.MonkeyPatch.context() as patch:
        for stage in ("export_worklist", "capture_posts", "store_records"):
            patch.delattr(daily, stage)
        counts = run_day(workspace, config, recorded, NOW, external_captures=earlier)
    assert counts == DayCounts(DAY, 8, 1, 3, 1, 1, quarantined=1, records=3, loaded=3)

    files_before = read_file_tree(Path(workspace.records.path))
    run_day(workspace, config, recorded, NOW, external_captures=earlier)
    assert read_file_tree(Path(workspace.records.path)) == files_before


def test_restart_reruns_stages_with_changed_inputs(spark, workspace, recorded):
    def run(region, caption):
        config = due(spark, [STORED]).withColumn("region", F.lit(region))
        captures_df = make_df(
            spark, CAPTURES, [capture(1, 1, photo_payload({"desc": caption}))]
        )
        run_day(workspace, config, recorded, NOW, external_captures=captures_df)

    for new_inputs in [("old", "new"), ("new", "old")]:
        with stopped_at(daily, "_report"):
            run("old", "old")
        run(*new_inputs)
        assert_rows(workspace.post_snapshots.read(), "region desc", [new_inputs])


def test_live_requests_are_logged_retried_and_authenticated(spark, workspace, tmp_path):
    full_page = PAGE.encode()
    body = BODY.encode()
    request_marker = tmp_path / "asked"
    login_required_page = page_html(video_payload({"serverABVersions": []})).encode()

    def fake_get(request_url):
        if request_url.endswith("/video/1"):
            raise ConnectionError("made-up outage")
        if request_url.endswith("itemId=3") and not request_marker.exists():
            request_marker.touch()
            return 500, b""
        if request_url.endswith("itemId=4"):
            return 403, b""
        return 200, login_required_page if request_url.endswith("/video/2") else body

    transport = LivePostTransport(
        web.Client(fake_get, requests_per_second=1000, workers=2),
        "https://api.example/detail?X-Bogus=made-up&app=1",
        workspace.post_pages,
        workspace.api_responses,
        signed_in_client=web.Client(lambda _: (200, full_page), workers=1),
    )
    config = due(spark, [url(1), url(2), url(3, "photo"), url(4, "photo")])
    states_df = capture_posts(workspace, config, transport, max_passes=1)
    expected = [("1", "failed"), ("2", "captured"), ("3", "captured"), ("4", "failed")]
    assert_rows(states_df, "post_id state", expected)
    pages = [(url(1), False, None), (url(2), False, 200), (url(2), True, 200)]
    assert_rows(workspace.post_pages.read(), "share_url signed_in status", pages)

    attempts_df = workspace.api_responses.read()
    first, second, forbidden = attempts_df.orderBy("share_url", "attempt").collect()
    assert (first.status, second.status, forbidden.status) == (500, 200, 403)
    assert second.request_url == "https://api.example/detail?app=1&itemId=3"
    assert (second.fetched_at - first.fetched_at).total_seconds() >= 1


def test_rate_limit_is_shared_across_workers_and_responses_are_not_refetched(spark):
    client = web.Client(lambda _: (200, b""), requests_per_second=40, workers=4)
    responses_df = client.request(
        spark.range(40).select(F.col("id").cast("string").alias("url"))
    )
    rows = responses_df.collect()
    assert responses_df.collect() == rows
    assert len(rows) == 40
    for worker in range(4):
        timestamps = sorted(row.fetched_at for row in rows if row.worker_id == worker)
        intervals = [
            (curr - prev).total_seconds() for prev, curr in pairwise(timestamps)
        ]
        assert sum(intervals) >= 0.09 * len(intervals)


def test_http_get_returns_error_responses_and_rejects_file_urls(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, 429, "slow down", None, io.BytesIO(b"later"))

    monkeypatch.setattr(web, "urlopen", raise_http_error)
    assert web.http_get("https://video.example/") == (429, b"later")
    with pytest.raises(ValueError):
        web.http_get("file:///made/up")


def test_covers_are_retried_on_network_errors_only_and_archived_once(
    spark, workspace, tmp_path
):
    call_log = tmp_path / "calls"

    def fake_get(request_url):
        with call_log.open("a") as log:
            log.write(f"{request_url}\n")
        if request_url == "down":
            raise TimeoutError
        return 200, b"Access Denied" if request_url == "refused" else b"\xff\xd8"

    covers = [("good", "good"), ("good", "refused"), ("down", None)]
    rows = [
        {
            "scrape_date": DAY,
            "share_url": url(n),
            "video_cover": cover,
            "video_originCover": origin_cover,
        }
        for n, (cover, origin_cover) in enumerate(covers)
    ]
    transport = LiveImageTransport(
        web.Client(fake_get, requests_per_second=1000, workers=1)
    )
    expected = [
        ("good", 2, "ok"),
        ("refused", 1, "access_denied"),
        ("down", 1, "network_error"),
    ]
    for _ in range(2):
        outcomes_df = archive_covers(
            workspace, make_df(spark, POST_SNAPSHOTS, rows), transport
        )
        assert_rows(outcomes_df, "url posts outcome", expected)
    assert (
        sorted(call_log.read_text().split())
        == ["down"] * 10 + ["good"] + ["refused"] * 2
    )
    (image,) = workspace.cover_archive.read().collect()
    assert (image.content, image.content_type) == (b"\xff\xd8", "image/jpeg")
    assert image.name.startswith("covers/2025-01-08/") and image.name.endswith(".jpg")


@pytest.mark.parametrize("job", ["posts", "covers"])
def test_interrupted_pass_refetches_at_most_one_batch(spark, workspace, tmp_path, job):
    call_log = tmp_path / "calls"
    interrupt_marker = tmp_path / "stopped"
    body = PAGE.encode()
    urls = [url(post_id) for post_id in range(120)]

    def fake_get(request_url):
        with call_log.open("a") as log:
            log.write(f"{request_url}\n")
        if len(call_log.read_text().split()) == 110 and not interrupt_marker.exists():
            interrupt_marker.touch()
            raise SystemExit("made-up stop")
        return 200, body

    def run():
        client = web.Client(
            fake_get, requests_per_second=10_000, workers=1, wave_requests=40
        )
        if job == "covers":
            rows = [
                {"scrape_date": DAY, "share_url": share_url, "video_cover": share_url}
                for share_url in urls
            ]
            return archive_covers(
                workspace,
                make_df(spark, POST_SNAPSHOTS, rows),
                LiveImageTransport(client),
            )
        log_tables = workspace.post_pages, workspace.api_responses
        return capture_posts(
            workspace,
            due(spark, urls),
            LivePostTransport(client, "https://api/", *log_tables),
        )

    output_table = (
        workspace.cover_archive if job == "covers" else workspace.fetched_captures
    )
    with pytest.raises(Exception, match="made-up stop"):
        run()
    saved_count = output_table.read().count()
    assert 60 <= saved_count < 110
    run()
    assert output_table.read().count() == 120
    assert (
        Counter(Counter(call_log.read_text().split()).values())[2] == 110 - saved_count
    )


def test_batch_size_scales_with_request_rate_unless_set_explicitly():
    clients = [web.Client(requests_per_second=rate) for rate in (0.001, 2.5, 1000)]
    assert [client.wave_size for client in clients] == [5, 250, 100_000]
    assert web.Client(requests_per_second=1000, wave_requests=7).wave_size == 35
