"""Tests for load jobs, using synthetic captures, some of them intentionally malformed."""

import json
import re
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from cliptrail.operators.frames import project
from cliptrail.plans import current_posts, load
from cliptrail.plans.capture import merge_captures
from cliptrail.plans.current_posts import get_current_state, merge_visits
from cliptrail.plans.transform import store_records
from cliptrail.schemas import CAPTURES, JOB_CONFIG, POST_SNAPSHOTS
from cliptrail.session import setting
from cliptrail.sinks import day_table
from cliptrail.sources.files import read_folder
from cliptrail.sources.record_files import build_file_report, read_record_files
from tests.helpers import (
    DAY,
    assert_rows,
    to_multiset,
    spy_on,
    capture,
    read_file_tree,
    make_df,
    url,
    write_files,
)
from tests.test_plan_shapes import get_executed_plan

NEXT_DAY = date(2025, 1, 9)


def test_rerun_overwrites_record_using_current_config(spark, workspace):
    def run_transform(captures, region):
        config = [
            {"job_date": DAY, "share_url": url(post), "region": region}
            for post in (1, 2)
        ]
        return store_records(
            workspace,
            make_df(spark, CAPTURES, captures),
            make_df(spark, JOB_CONFIG, config),
        )

    run_transform([capture(1, 1, {}), capture(2, 2, {})], "old")
    assert_rows(
        run_transform([capture(1, 1, {})], "new"),
        "post_id region",
        [("1", "new"), ("2", "old")],
    )


def test_later_write_replaces_capture_even_with_invalid_data(spark, workspace):
    merge_captures(
        workspace, make_df(spark, CAPTURES, [capture(2, 1, {}), capture(3, 2, {})])
    )
    updates_df = make_df(spark, CAPTURES, [capture(1, 1, []), capture(4, 2, None)])
    for action in ("replaced", "kept"):
        files_before = read_file_tree(Path(workspace.captures.path))
        expected = [(2, "{}", "kept"), (4, None, action)]
        assert_rows(
            merge_captures(workspace, updates_df), "capture_id data action", expected
        )
    assert read_file_tree(Path(workspace.captures.path)) == files_before


def test_backfill_clears_partition_when_all_captures_are_invalid(spark, workspace):
    existing_rows = [
        {"scrape_date": day, "desc": "old"} for day in (DAY, NEXT_DAY, NEXT_DAY)
    ]
    workspace.post_snapshots.append(make_df(spark, POST_SNAPSHOTS, existing_rows))
    invalid_df = make_df(spark, CAPTURES, [capture(1, 1, "{")])
    load.backfill(workspace, make_df(spark, JOB_CONFIG, []), invalid_df)
    assert_rows(workspace.post_snapshots.read(), "scrape_date", [(NEXT_DAY,)] * 2)
    assert_rows(workspace.quarantine.read(), "data reason", [("{", "unreadable")])


def test_backfill_preserves_posts_fetched_by_workspace(spark, workspace):
    fetched_table = workspace.fetched_captures
    fetched_table.append(make_df(spark, fetched_table.schema, [capture(1, 1, {})]))
    external_df = make_df(spark, CAPTURES, [capture(2, 2, {})])
    load.backfill(workspace, make_df(spark, JOB_CONFIG, []), external_df)
    assert_rows(workspace.post_snapshots.read(), "share_url", [(url(1),), (url(2),)])


def test_merge_visits_is_idempotent(spark, workspace):
    def make_visits_df(*rows):
        columns = ("share_url", "scrape_date", "stats_playCount", "stats_diggCount")
        return make_df(
            spark,
            POST_SNAPSHOTS,
            [dict(zip(columns, row, strict=True)) for row in rows],
        )

    merge_visits(
        workspace, make_visits_df(("a", NEXT_DAY, "1.2K", "9"), ("b", DAY, None, "7"))
    )
    for _ in range(2):
        merge_visits(
            workspace,
            make_visits_df(
                ("a", DAY, "5", "1"), ("b", DAY, "3", "2"), (None, DAY, "1", "1")
            ),
        )
        assert_rows(
            get_current_state(workspace.current_posts.read()),
            "share_url first_date last_date visits metrics_date plays likes",
            [("a", DAY, NEXT_DAY, 2, DAY, 5, 1), ("b", DAY, DAY, 1, DAY, 3, 7)],
        )


def merge_plays(workspace, *rows):
    columns = ("share_url", "scrape_date", "stats_playCount")
    rows = [dict(zip(columns, row, strict=True)) for row in rows]
    return merge_visits(workspace, make_df(workspace.spark, POST_SNAPSHOTS, rows))


def test_new_posts_are_aggregated_once_and_inserted_without_lookup(
    workspace, monkeypatch
):
    merge_plays(workspace, ("a", DAY, "1"))
    aggregation_calls = spy_on(monkeypatch, current_posts, "_by_post")
    lookup_calls = spy_on(monkeypatch, day_table, "materialize_measuring")
    actions_df = merge_plays(workspace, *[("b", DAY, "2")] * 2, (None, DAY, "3"))
    assert (len(aggregation_calls), len(lookup_calls)) == (1, 0)
    assert_rows(actions_df, "share_url action", [("b", "inserted")])
    posts_df = get_current_state(workspace.current_posts.read())
    assert_rows(posts_df, "share_url visits plays", [("a", 1, 1), ("b", 1, 2)])


def test_history_column_is_rebuilt_only_on_type_mismatch(workspace):
    merge_plays(workspace, ("a", DAY, "1"))
    table = workspace.current_posts
    assert "transform(" not in get_executed_plan(project(table.read(), table.schema))
    mismatched_df = table.read().withColumn(
        "history",
        F.expr(
            "array(struct(2 AS likes, 1 AS plays, first_date AS scrape_date), null)"
        ),
    )
    assert project(mismatched_df, table.schema).first().history == [(DAY, 1, 2), None]


def test_post_with_null_date_is_merged_and_empty_merge_is_noop(workspace):
    merge_plays(workspace, ("a", None, "1"), ("", None, None))
    assert_rows(
        merge_plays(workspace, ("a", DAY, "2")), "share_url action", [("a", "updated")]
    )
    assert merge_plays(workspace).isEmpty()
    posts_df = get_current_state(workspace.current_posts.read())
    assert_rows(
        posts_df,
        "share_url first_date visits plays",
        [("a", DAY, 2, 2), ("", None, 1, None)],
    )


def test_large_part_file_is_split_across_tasks_with_same_rows_and_report(
    spark, tmp_path
):
    lines = [
        json.dumps({"desc": f"caption\r\u2028 {n}"}, ensure_ascii=False)
        for n in range(3000)
    ]
    part_path = (
        "re[c]ords/week_table=20250106/scrape_date=2025-01-08/bucket=3/part 한%20.json"
    )
    write_files(tmp_path, {part_path: "\n".join([*lines, "", "{}", '{"cut'])})
    folder = str(tmp_path / "re[c]ords")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "10k"):
        split_df = read_record_files(folder, strays=True)
        assert not re.search("Python|Arrow|ExistingRDD", get_executed_plan(split_df))
        assert split_df.select(F.spark_partition_id()).distinct().count() > 5
        whole_file_df = read_record_files(read_folder(spark, folder))
        assert to_multiset(split_df.collect()) == to_multiset(whole_file_df.collect())

    other_files = {
        "re[c]ords/stray.json": "{}",
        "re[c]ords/week/2025-01-08/1.json": '{"desc":\n""}',
    }
    write_files(tmp_path, other_files)
    expected = [(3000, 1, "bad_json"), (0, 0, "no_day_folder"), (1, 0, None)]
    assert_rows(
        build_file_report(read_record_files(folder, strays=True)),
        "path records empty_records problem",
        [
            (path, *stats)
            for path, stats in zip([part_path, *other_files], expected, strict=True)
        ],
    )
