"""Tests for table repairs, using synthetic rows with some deliberately malformed payloads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cliptrail.operators.audits import find_id_mismatches
from cliptrail.plans.repair import repair_ids, requeue_captures
from cliptrail.plans.statements import delete_rows, update_rows
from cliptrail.schemas import CAPTURES, JOB_CONFIG, POST_SNAPSHOTS
from cliptrail.sinks.day_table import DayTable
from tests.helpers import (
    DAY,
    assert_rows,
    spy_on,
    capture,
    make_df,
    stopped_at,
    url,
    video_payload,
)


def test_second_audit_finds_only_unrepaired_rows(spark, workspace):
    inputs = [(url(1), "1"), (url(1), "9"), (url(2), None), ("no id", "3"), (None, "4")]
    rows = [
        {"scrape_date": DAY, "share_url": share_url, "aweme_id": aweme_id}
        for share_url, aweme_id in inputs
    ]
    table = workspace.post_snapshots
    unrepaired = ("mismatch", "3", "left", "3")
    table.append(make_df(spark, POST_SNAPSHOTS, rows))
    repaired = [("mismatch", "9", "updated", "1"), ("null_id", None, "updated", "2")]
    repaired += [("null_url", "4", "deleted", None)]
    for expected, counts in [([*repaired, unrepaired], (2, 1)), ([unrepaired], (0, 0))]:
        assert_rows(repair_ids(workspace), "reason old_id action new_id", expected)
        assert_rows(workspace.read_report("repaired_ids"), "updated deleted", [counts])
    assert_rows(table.read(), "aweme_id", [("1",), ("1",), ("2",), ("3",)])
    assert_rows(find_id_mismatches(table.read()), "share_url", [("no id",)])


@pytest.fixture
def odd_days(spark, workspace):
    """Write edge-case partitions and return a function that asserts they were repaired.

    The partitions cover duplicate rows, all-null URLs, valid data and a null scrape date.
    """
    null_url_day = date(2025, 1, 9)
    valid_day = date(2025, 1, 10)
    inputs = [
        *[(DAY, url(1), "9"), (DAY, None, None)] * 2,
        (DAY, "", None),
        (null_url_day, None, "4"),
    ]
    inputs += [(valid_day, url(5), "5"), (None, url(2), None), (None, None, "6")]
    columns = ("scrape_date", "share_url", "aweme_id")
    rows = [dict(zip(columns, row, strict=True)) for row in inputs]
    workspace.post_snapshots.append(make_df(spark, POST_SNAPSHOTS, rows))

    def assert_repaired():
        expected = [
            *[(DAY, url(1), "1")] * 2,
            (DAY, "", None),
            inputs[-3],
            (None, url(2), "2"),
        ]
        assert_rows(
            spark.read.parquet(workspace.post_snapshots.path),
            " ".join(columns),
            expected,
        )
        assert_rows(workspace.read_report("repaired_ids"), "updated deleted", [(3, 4)])

    return assert_repaired


def test_repair_reads_and_overwrites_table_once(workspace, odd_days, monkeypatch):
    reads, writes = (
        spy_on(monkeypatch, DayTable, name) for name in ("read", "_overwrite")
    )
    action_counts_df = repair_ids(workspace).groupBy("action").count()
    assert (len(reads), len(writes)) == (1, 1)
    assert_rows(
        action_counts_df, "action count", [("updated", 3), ("deleted", 4), ("left", 1)]
    )
    odd_days()


def test_interrupted_repair_resumes_and_reports_counts(workspace, odd_days):
    with stopped_at(DayTable, "_empty"):
        repair_ids(workspace)
    repair_ids(workspace)
    odd_days()


def test_requeue_deletes_invalid_captures_from_both_tables_and_returns_pending_urls(
    spark, workspace
):
    gated_payload = video_payload({"serverABVersions": None})
    next_day = date(2025, 1, 9)
    merged_rows = [capture(1, 1, {}), capture(2, 2, "{"), capture(3, 3, {})]
    workspace.captures.append(
        make_df(
            spark, CAPTURES, [*merged_rows, capture(4, 1, {}, scrape_date=next_day)]
        )
    )
    fetched_table = workspace.fetched_captures
    fetched_table.append(
        make_df(spark, fetched_table.schema, [capture(5, 1, gated_payload)])
    )
    urls = [url(1), url(1), url(1, handle="zz"), url(3)]
    config_df = make_df(
        spark,
        JOB_CONFIG,
        [{"job_date": DAY, "share_url": share_url} for share_url in urls],
    )
    pending = [(url(1), 5, "gated"), (url(1, handle="zz"), 5, "gated")]
    for requeued, removed in [(pending, [(5,), (2,)]), ([], [])]:
        assert_rows(
            requeue_captures(workspace, config_df),
            "share_url capture_id reason",
            requeued,
        )
        assert_rows(workspace.read_report("removed_captures"), "capture_id", removed)
        assert_rows(workspace.all_captures(), "capture_id", [(3,), (4,)])


@pytest.fixture
def store(spark, workspace):
    def store(merged=(), fetched=()):
        for table, rows in [
            (workspace.captures, merged),
            (workspace.fetched_captures, fetched),
        ]:
            table.append(make_df(spark, table.schema, rows))

    return store


def test_requeue_interrupted_between_tables_does_not_restore_stale_capture(
    spark, workspace, store
):
    store(merged=[capture(3, 1, "{"), capture(4, 2, "{")], fetched=[capture(1, 1, {})])
    config_df = make_df(
        spark, JOB_CONFIG, [{"job_date": DAY, "share_url": url(n)} for n in (1, 2)]
    )
    with stopped_at(
        DayTable, "delete_keys", lambda table, *_: table == workspace.fetched_captures
    ):
        requeue_captures(workspace, config_df)
    store(fetched=[capture(9, 2, {})])
    for removed in ([("1", 3, "unreadable")], []):
        assert_rows(
            requeue_captures(workspace, config_df), "post_id capture_id reason", removed
        )
        assert_rows(
            workspace.read_report("removed_captures"),
            "post_id capture_id reason",
            removed,
        )
        assert_rows(workspace.all_captures(), "capture_id", [(9,)])


def test_capture_dml_includes_fetched_table_and_applies_once_after_interruption(
    workspace, store
):
    def increment_ids():
        assignments = {"capture_id": F.col("capture_id") + 10}
        return update_rows(workspace, "captures", F.lit(True), assignments)

    store(merged=[capture(1, 1, {}), capture(2, 2, {})], fetched=[capture(3, 1, {})])
    with stopped_at(
        DayTable, "update", lambda table, *_: table == workspace.fetched_captures
    ):
        increment_ids()
    for expected_ids in ([11, 12, 13], [21, 22, 23]):
        assert increment_ids() == 3
        assert_rows(workspace.all_captures(), "capture_id", zip(expected_ids))
    assert delete_rows(workspace, "captures", F.col("post_id") == "1") == 2
    assert_rows(workspace.all_captures(), "post_id", [("2",)])
