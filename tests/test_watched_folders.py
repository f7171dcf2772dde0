"""Tests for watched-folder ingestion, using synthetic capture files, some deliberately corrupt."""

import json
import os
import time
from datetime import date

from cliptrail.sinks.day_table import DayTable
from cliptrail.sources.files import Folder
from cliptrail.streaming import ingest
from cliptrail.streaming.folders import list_day_folders
from cliptrail.streaming.ingest import ingest_capture_files
from tests.helpers import DAY, assert_rows, stopped_at, url, write_files

TODAY = "raw/2025-01-06/2025-01-08"
LAST_WEEK = "raw/2024-12-30/2025-01-01"


def document(post_id, data=None):
    return json.dumps({"share_url": url(post_id), "data": data})


def test_ingests_files_once_across_restarts_and_reports_invalid_files(
    workspace, tmp_path, uri_of
):
    root = tmp_path / "watched"

    def run_ingest():
        ingest_capture_files(workspace, uri_of(root)).awaitTermination()

    run_ingest()
    valid_files = {
        f"{TODAY}/{post_id}.json": document(post_id, 10**40)
        for post_id in ("1", "_2", ".3")
    }
    invalid_files = {"empty": "", "unreadable": b"\xff", "not_object": "[1]"}
    invalid_files["too_large"] = "[" * 9000 + "]" * 9000
    ignored_paths = [
        f"{TODAY}/old/4.json",
        f"{TODAY}/5.JSON",
        "raw/2025-01-07/2025-01-08/6.json",
    ]
    write_files(
        root,
        valid_files
        | {
            f"{TODAY}/{status}.json": content
            for status, content in invalid_files.items()
        },
    )
    ignored_paths += ["raw/7.json", f"{TODAY.upper()}/8.json"]
    write_files(root, dict.fromkeys(ignored_paths, document(0)))
    with stopped_at(
        DayTable, "append_new", lambda table, *_: table == workspace.arrived_files
    ):
        run_ingest()

    write_files(root, {f"{LAST_WEEK}/1.json": document(1)})
    os.utime(root / LAST_WEEK / "1.json", (86_400, 86_400))
    run_ingest()
    expected = [(DAY, post_id, str(10**40)) for post_id in ("1", "_2", ".3")]
    expected.append((date(2025, 1, 1), "1", None))
    assert_rows(workspace.captures.read(), "scrape_date post_id data", expected)
    assert_rows(
        workspace.arrived_files.read(),
        "status",
        [(s,) for s in [*invalid_files, *["ok"] * 4]],
    )

    write_files(
        root,
        {
            f"{TODAY}/{post_id}.json": document(post_id, "later")
            for post_id in ("1", "empty")
        },
    )
    run_ingest()
    expected.append((DAY, "empty", '"later"'))
    assert_rows(workspace.captures.read(), "scrape_date post_id data", expected)


def test_retries_file_that_failed_to_open(workspace, tmp_path, monkeypatch):
    file_path = tmp_path / TODAY / "1.json"
    original_read = Folder.whole

    def move_file_then_read(folder, **kwargs):
        file_path.rename(tmp_path / "away")
        monkeypatch.undo()
        return original_read(folder, **kwargs)

    write_files(tmp_path, {file_path: document(1)})
    monkeypatch.setattr(Folder, "whole", move_file_then_read)
    ingest_capture_files(workspace, str(tmp_path)).awaitTermination()
    (tmp_path / "away").rename(file_path)
    ingest_capture_files(workspace, str(tmp_path)).awaitTermination()
    assert_rows(workspace.arrived_files.read(), "status", [("unopened",), ("ok",)])
    assert_rows(workspace.captures.read(), "post_id", [("1",)])


def test_compares_file_names_only_in_changed_day_folders(
    workspace, tmp_path, monkeypatch
):
    listed_days = []

    def spy_list_day_folders(spark, store, days):
        listed_days.append(days)
        return list_day_folders(spark, store, days)

    monkeypatch.setattr(ingest, "list_day_folders", spy_list_day_folders)
    initial_files = {f"{TODAY}/1.json": document(1), f"{LAST_WEEK}/2.json": "{"}
    for incoming_files in (initial_files, {}, {f"{LAST_WEEK}/2.json": document(2)}):
        write_files(tmp_path, incoming_files)
        ingest_capture_files(workspace, str(tmp_path)).awaitTermination()
    assert listed_days == [{DAY, date(2025, 1, 1)}, {date(2025, 1, 1)}]
    assert_rows(workspace.captures.read(), "post_id", [("1",), ("2",)])


def test_running_job_discovers_new_day_folders_on_or_after_start_date(
    workspace, tmp_path
):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    query = ingest_capture_files(
        workspace, str(tmp_path), since=DAY, interval="1 second"
    )
    try:
        wait_for(lambda: query.lastProgress)
        write_files(
            tmp_path / "new",
            {f"{day}/1.json": document(1) for day in (LAST_WEEK, TODAY)},
        )
        (tmp_path / "new/raw").rename(tmp_path / "raw")
        wait_for(workspace.arrived_files.days)
    finally:
        query.stop()
    assert_rows(workspace.captures.read(), "scrape_date post_id", [(DAY, "1")])
