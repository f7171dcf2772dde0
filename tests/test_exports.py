"""Test exports using synthetic URLs that cover quoting, escaping and encoding edge cases."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
import yaml

from cliptrail.plans.export import NothingDueError, export_worklist
from cliptrail.schemas import JOB_CONFIG
from cliptrail.sinks.catalog import load_table
from cliptrail.sinks.exports import append_lines, read_dataset, write_dataset
from cliptrail.sinks.formats import FORMATS
from cliptrail.sources.config_files import (
    explode_url_lists,
    parse_url_lists,
    read_config,
)
from tests.helpers import DAY, assert_rows, to_multiset, make_df

NOW = datetime(2025, 1, 7, 16, 30, tzinfo=UTC)
EDGE_CASE_URLS = [" padded\t", 'q"uo\\te', "two\nlines", "cr\r", "a\r\nb", "# 한: 🔥"]
EDGE_CASE_URLS += ["null", "\x00", "", None]


def make_config_df(spark, urls, day=DAY):
    create_time = datetime(2025, 3, 9, 2, 30, 1, 123456)
    rows = [
        {"job_date": day, "share_url": url, "create_time": create_time} for url in urls
    ]
    return make_df(spark, JOB_CONFIG, rows)


def nullify_empty_strings(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


@pytest.mark.usefixtures("many_partitions")
def test_worklist_exports_round_trip_in_order_and_overwrite_on_rerun(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("cliptrail.sinks.exports.ROWS_PER_FILE", 2)
    export_worklist(workspace, make_config_df(spark, ["replaced"] * 30), NOW)
    exported_df = export_worklist(
        workspace, make_config_df(spark, EDGE_CASE_URLS * 3), NOW
    ).orderBy("pos")
    rows = exported_df.select(*JOB_CONFIG.names).collect()
    urls = sorted(url for url in EDGE_CASE_URLS * 3 if url is not None)
    assert [row.share_url for row in rows] == [None] * 3 + urls

    folder = workspace.folder("config")
    config_df = read_config(folder).orderBy("path", "row_no").select(*JOB_CONFIG.names)
    assert config_df.collect() == nullify_empty_strings(rows)
    url_rows = (
        explode_url_lists(parse_url_lists(folder)).orderBy("path", "pos").collect()
    )
    assert [row.share_url for row in url_rows] == urls
    part_files = sorted(Path(folder).glob("2025-01-06/2025-01-08/share_urls/*.yaml"))
    assert len(part_files) > 1
    assert yaml.safe_load("".join(part.read_text() for part in part_files)) == urls


def test_export_fails_without_writing_when_nothing_is_due(spark, workspace):
    with pytest.raises(NothingDueError):
        export_worklist(workspace, make_config_df(spark, ["u"]), NOW, zone="UTC")
    assert not Path(workspace.root).exists()


def test_append_lines_preserves_existing_lines(spark, tmp_path):
    log_path = str(tmp_path / "log")
    append_lines(make_config_df(spark, ["a\r\nb", "", None]), "share_url", log_path)
    append_lines(make_config_df(spark, [" é"]), "share_url", log_path)
    assert_rows(spark.read.text(log_path), "value", [("a  b",), ("",), (" é",)])


@pytest.mark.parametrize("form", ["json", "parquet"])
def test_dataset_round_trips_and_overwrites_only_written_partitions(
    spark, tmp_path, form
):
    retained_df = make_config_df(spark, ["kept"], date(2025, 1, 9)).union(
        make_config_df(spark, ["no date"], None)
    )
    new_df = make_config_df(spark, EDGE_CASE_URLS)
    write_dataset(
        make_config_df(spark, ["replaced"]).union(retained_df),
        str(tmp_path),
        form,
        "job_date",
    )
    write_dataset(new_df, str(tmp_path), form, "job_date")
    stored_df = read_dataset(spark, str(tmp_path), form, JOB_CONFIG)
    assert to_multiset(stored_df.drop("folder").collect()) == to_multiset(
        new_df.union(retained_df).collect()
    )
    assert {row.folder for row in stored_df.collect()} == {
        "2025-01-08",
        "2025-01-09",
        "undated",
    }


def test_unpartitioned_json_keeps_unicode_unescaped(spark, tmp_path):
    write_dataset(make_config_df(spark, ["한🔥"]), str(tmp_path), name="flat")
    text = "".join(part.read_text() for part in (tmp_path / "flat").glob("*.json"))
    assert "한🔥" in text
    assert list(json.loads(text)) == JOB_CONFIG.names


@pytest.mark.parametrize("form", FORMATS)
def test_load_modes(spark, tmp_path, form):
    table_name = f"loaded_{form}"
    edge_case_df = make_config_df(spark, EDGE_CASE_URLS)

    def load(df, mode):
        return load_table(df, table_name, form, mode, path=str(tmp_path / "table"))

    assert load(make_config_df(spark, ["first"]), "anything else")
    assert not load(edge_case_df, "if_empty")
    assert load(
        make_config_df(spark, ["second"]).select(*reversed(JOB_CONFIG.names)), "append"
    )
    assert_rows(spark.table(table_name), "share_url", [("first",), ("second",)])
    assert load(edge_case_df, "overwrite")
    stored_rows = spark.table(table_name).collect()
    assert to_multiset(nullify_empty_strings(stored_rows)) == to_multiset(
        nullify_empty_strings(edge_case_df.collect())
    )


def test_unknown_formats_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        write_dataset(make_config_df(spark, []), str(tmp_path), "csv")
    with pytest.raises(ValueError, match="unknown format"):
        load_table(make_config_df(spark, []), "never_made", "xml")
