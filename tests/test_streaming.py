"""Tests for streaming jobs. Each input batch starts a new run, so restarts are also exercised.

The rows are synthetic, and some payloads are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cliptrail.operators.frames import create_literal_df
from cliptrail.schemas import (
    API_RESPONSES,
    CAPTURES,
    JOB_CONFIG,
    POST_PAGES,
    POST_SNAPSHOTS,
    TEXT_FILES,
)
from cliptrail.sinks.day_table import DayTable
from cliptrail.streaming import episodes, ingest, monitors, revisits
from cliptrail.streaming.feeds import read_feed, replay, start_job
from tests.helpers import (
    DAY,
    assert_rows,
    at,
    spy_on,
    capture,
    make_df,
    page,
    photo_payload,
    response,
    url,
)


@pytest.fixture
def deliver(spark, workspace, tmp_path, monkeypatch):
    """Return a function that appends rows to the feed and runs a streaming job.

    If `crash_after` names a `DayTable` write method, the job fails once after that write
    and is restarted.
    """
    feed_path = str(tmp_path / "feed")

    def deliver(job, schema, rows, *tables, crash_after=None):
        make_df(spark, schema, rows).coalesce(1).write.parquet(feed_path, mode="append")
        if crash_after:
            original_write = getattr(DayTable, crash_after)

            def write_and_crash(*args, **kwargs):
                original_write(*args, **kwargs)
                monkeypatch.undo()
                raise RuntimeError("made-up crash")

            monkeypatch.setattr(DayTable, crash_after, write_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(
                    workspace, read_feed(spark, feed_path, schema), *tables
                ).awaitTermination()
        job(workspace, read_feed(spark, feed_path, schema), *tables).awaitTermination()

    return deliver


def test_replay_emits_each_row_once_across_micro_batches(spark, workspace):
    batches = []
    with replay(spark.range(10, numPartitions=1)) as stream_df:
        query = start_job(
            workspace, "test", stream_df, lambda df: batches.append(df.collect())
        )
        query.awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(10))


def test_ingest_keeps_first_arriving_capture_per_key(workspace, deliver):
    last_week = date(2025, 1, 1)
    deliver(
        ingest.ingest_captures,
        CAPTURES,
        [capture(5, 1, None)] * 2,
        crash_after="append",
    )
    late_rows = [capture(1, 1, {}), capture(9, 1, {}, scrape_date=last_week)]
    deliver(ingest.ingest_captures, CAPTURES, late_rows)
    assert_rows(
        workspace.captures.read(), "scrape_date capture_id", [(DAY, 5), (last_week, 9)]
    )


def test_records_reflect_latest_capture_regardless_of_arrival_order(
    spark, workspace, deliver
):
    def make_valid_capture(capture_id, post_id):
        return capture(
            capture_id, post_id, photo_payload({"desc": f"write {capture_id}"})
        )

    config_df = make_df(spark, JOB_CONFIG, [])
    first_batch = [
        make_valid_capture(11, 1),
        make_valid_capture(12, 2),
        capture(13, 3, "{"),
        capture(14, 4, "{"),
    ]
    second_batch = [
        make_valid_capture(1, 1),
        capture(22, 2, "{"),
        make_valid_capture(3, 3),
        make_valid_capture(24, 4),
    ]
    deliver(ingest.maintain_records, CAPTURES, first_batch, config_df)
    deliver(
        ingest.maintain_records, CAPTURES, second_batch, config_df, crash_after="upsert"
    )
    assert_rows(
        workspace.records.read(), "post_id desc", [("1", "write 11"), ("4", "write 24")]
    )
    assert_rows(workspace.quarantine.read(), "capture_id data", [(22, "{"), (13, "{")])


def test_load_deduplicates_records_within_day(workspace, deliver):
    def make_file(name, records):
        return {
            "path": f"records/2025-01-06/2025-01-08/{name}.json",
            "content": json.dumps(records),
        }

    first_batch = [make_file("a", [{"rescrape_3d": 1}] * 2), make_file("b", {})]
    deliver(ingest.load_arriving_files, TEXT_FILES, first_batch, crash_after="append")
    deliver(
        ingest.load_arriving_files,
        TEXT_FILES,
        [make_file("c", [{"rescrape_3d": "1"}, {"desc": ""}])],
    )
    assert_rows(
        ingest.load_progress(workspace),
        "files skipped_files records loaded",
        [(3, 1, 4, 2)],
    )


def test_late_arriving_capture_backdates_progress_timestamp(spark, workspace, deliver):
    next_day = date(2025, 1, 9)
    scheduled = [
        (DAY, url(1)),
        (DAY, url(1)),
        (DAY, url(2)),
        (DAY, "no id"),
        (next_day, url(1)),
    ]
    config_df = make_df(
        spark,
        JOB_CONFIG,
        [{"job_date": day, "share_url": share_url} for day, share_url in scheduled],
    )
    for capture_id, crash_after in [(9, None), (4, "append")]:
        rows = [capture(capture_id, 1, None), capture(capture_id + 20, 7, None)]
        deliver(
            monitors.follow_day_progress,
            CAPTURES,
            rows,
            config_df,
            crash_after=crash_after,
        )
        assert_rows(
            workspace.day_progress.read(),
            "job_date urls processed pending last_progress_at",
            [(DAY, 3, 1, 2, at(capture_id)), (next_day, 1, 0, 1, None)],
        )


def test_attempt_is_counted_once_in_its_event_time_window(workspace, deliver):
    first_batch = [response(9, "u", 2, 429), response(10, "u", 1, 200, "{}")]
    deliver(monitors.follow_fetch_health, API_RESPONSES, first_batch)
    second_batch = [*first_batch, response(0, "u", 1, 500)]
    deliver(
        monitors.follow_fetch_health, API_RESPONSES, second_batch, crash_after="append"
    )
    assert_rows(
        workspace.fetch_health.read(),
        "window_start tries ok rate_limited other wait_seconds",
        [(at(0), 2, 0, 1, 1, 5.0), (at(10), 1, 1, 0, 0, 0.0)],
    )


def test_late_arriving_page_merges_two_episodes_across_midnight(workspace, deliver):
    def to_timestamp(minutes):
        return datetime(2025, 1, 9) + timedelta(minutes=minutes)

    def make_blocked_page(fetch_id, minutes, share_url="u", **overrides):
        return page(
            fetch_id,
            share_url,
            "Security Check",
            fetched_at=to_timestamp(minutes),
            **overrides,
        )

    first_batch = [
        make_blocked_page(1, -5),
        make_blocked_page(2, 15, "v"),
        make_blocked_page(3, 25.001),
        make_blocked_page(4, 5, worker_id=1),
    ]
    deliver(episodes.follow_block_episodes, POST_PAGES, first_batch)
    assert workspace.block_episodes.read().count() == 4
    deliver(
        episodes.follow_block_episodes,
        POST_PAGES,
        [page(5, "u", None, fetched_at=to_timestamp(20))],
    )
    deliver(
        episodes.follow_block_episodes,
        POST_PAGES,
        [make_blocked_page(6, 5)],
        crash_after="_overwrite",
    )
    assert_rows(
        workspace.block_episodes.read(),
        "worker_id started_at ended_at pages urls",
        [
            (0, to_timestamp(-5), to_timestamp(15), 3, 2),
            (0, to_timestamp(25.001), to_timestamp(25.001), 1, 1),
            (1, to_timestamp(5), to_timestamp(5), 1, 1),
        ],
    )


def test_visits_are_paired_regardless_of_arrival_order(workspace, deliver):
    def make_visit(interval, plays, day_offset):
        day = DAY + timedelta(days=day_offset)
        return {
            "share_url": "u",
            "scrape_date": day,
            f"rescrape_{interval}": 1,
            "stats_playCount": plays,
        }

    visits_7d = [
        make_visit("7d", "20", 4),
        make_visit("7d", "19", 4),
        make_visit("7d", "99", 5),
    ]
    deliver(revisits.follow_revisits, POST_SNAPSHOTS, visits_7d)
    visits_3d = [make_visit("3d", "10", 0), make_visit("3d", "0", 0)]
    deliver(revisits.follow_revisits, POST_SNAPSHOTS, visits_3d, crash_after="append")
    deliver(
        revisits.follow_revisits,
        POST_SNAPSHOTS,
        [*visits_3d, make_visit("7d", "30", 4)],
    )
    assert_rows(
        workspace.revisit_pairs.read(), "plays_3d plays_7d", [(10, 20), (10, 30)]
    )


def make_visits(share_url, plays_3d=(), plays_7d=(), date_3d=DAY):
    date_7d = date_3d and date_3d + timedelta(days=4)
    return [
        {"share_url": share_url, "scrape_date": day, flag: 1, "stats_playCount": plays}
        for day, flag, counts in [
            (date_3d, "rescrape_3d", plays_3d),
            (date_7d, "rescrape_7d", plays_7d),
        ]
        for plays in counts
    ]


def test_pairwise_count_matching_runs_only_for_reloaded_posts(
    workspace, deliver, monkeypatch
):
    rows = make_visits("once", ["5", "5", "0"], ["10"]) + make_visits(
        "flat", ["5", "6"], ["9"]
    )
    rows += make_visits("reloaded", ["5", "6", "7"], ["10", "12"])
    calls = spy_on(monkeypatch, revisits, "doubled_plays")
    deliver(revisits.follow_revisits, POST_SNAPSHOTS, rows)
    paired_urls = {
        row.share_url for args in calls for df in args for row in df.collect()
    }
    assert paired_urls == {"reloaded"}
    expected = [
        ("once", 5, 10),
        ("reloaded", 5, 10),
        ("reloaded", 5, 12),
        ("reloaded", 6, 12),
    ]
    assert_rows(workspace.revisit_pairs.read(), "share_url plays_3d plays_7d", expected)


def test_pairing_ignores_duplicates_and_visits_missing_url_date_or_count(
    workspace, deliver
):
    next_day = DAY + timedelta(days=1)
    rows = make_visits("u", ["4"], ["8"]) + make_visits("u", ["1"], ["3"], next_day)
    rows += make_visits(None, ["1"], ["9"]) + make_visits("undated", ["1"], ["9"], None)
    rows += make_visits("uncounted", [None, "", "1.2K"], ["9"])
    deliver(revisits.follow_revisits, POST_SNAPSHOTS, rows)
    deliver(revisits.follow_revisits, POST_SNAPSHOTS, rows + make_visits("u", ["2"]))
    expected = [("u", DAY, 4, 8), ("u", DAY, 2, 8), ("u", next_day, 1, 3)]
    assert_rows(
        workspace.revisit_pairs.read(), "share_url date_3d plays_3d plays_7d", expected
    )
    assert workspace.visits.read().count() == 8


def test_page_extends_multi_day_episode_without_rewriting_unaffected_partitions(
    workspace, deliver
):
    def make_blocked_page(minutes):
        return page(minutes, "u", "Security Check")

    def list_partition_files():
        return set(
            Path(workspace.block_episodes.path).glob(
                "*/day=2025-01-02/bucket=*/*.parquet"
            )
        )

    isolated_minute, end_minute = -6 * 1440, 3 * 1440
    deliver(
        episodes.follow_block_episodes,
        POST_PAGES,
        [*map(make_blocked_page, [isolated_minute, *range(0, end_minute, 10)])],
    )
    files_before = list_partition_files()
    late_rows = [make_blocked_page(2 * isolated_minute), make_blocked_page(end_minute)]
    deliver(episodes.follow_block_episodes, POST_PAGES, late_rows, crash_after="upsert")
    expected = [
        (at(2 * isolated_minute), 1),
        (at(isolated_minute), 1),
        (at(0), end_minute // 10 + 1),
    ]
    assert_rows(workspace.block_episodes.read(), "started_at pages", expected)
    assert files_before and list_partition_files() == files_before


def test_doubled_plays_is_exact_and_scales_with_output_size(spark, workspace):
    rng = random.Random(1)
    plays_3d, plays_7d = (
        {0, 1, 2, 10**15 - 1, *rng.sample(range(300), 60)} for _ in range(2)
    )
    expected = [(a, b) for a in plays_3d for b in plays_7d if 0 < 2 * a <= b]
    counts = [("few", 3, n) for n in plays_3d] + [("few", 7, n) for n in plays_7d]
    small_df = create_literal_df(
        spark,
        workspace.visits.schema,
        [(share_url, DAY, *rest) for share_url, *rest in counts],
    )
    # Ten billion candidate pairs; only those with the minimum 3d or maximum 7d count match.
    large_df = spark.range(1, 200_001).selectExpr(
        "'many'",
        f"DATE '{DAY}'",
        "if(id % 2 = 1, 3, 7)",
        "CASE id WHEN 1 THEN 1 WHEN 2 THEN 9999999 ELSE 1000000 + id END",
    )
    pairs_df = revisits.doubled_plays(
        small_df.union(large_df), small_df.union(large_df)
    )
    assert_rows(pairs_df.filter("share_url = 'few'"), "plays_3d plays_7d", expected)
    assert pairs_df.filter("share_url = 'many'").count() == 199_999
