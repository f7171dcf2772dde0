import json
from pathlib import Path

import pytest

from cliptrail import cli
from cliptrail.plans import daily
from cliptrail.schemas import CAPTURES, JOB_CONFIG, TABLES
from cliptrail.sinks.day_table import DayTable
from tests.helpers import (
    DAY,
    assert_rows,
    capture,
    read_file_tree,
    make_df,
    photo_payload,
    stopped_at,
    url,
    write_files,
)

DAY_FOLDER = "2025-01-06/2025-01-08"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def run(workspace, *args):
    cli.main([*map(str, args), "--workspace", workspace.root])


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_output_path(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "clean_category",
            "--tables",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "keyword_pos",
        "category",
        "cleaned",
    ]


def test_sql_accepts_parameters(data_dir, capsys):
    statement = "SELECT DISTINCT :word AS echo FROM job_config"
    cli.main(["sql", statement, "--tables", data_dir, "--param", "word=a=b"])
    assert "a=b" in capsys.readouterr().out


def test_rerunning_transform_replaces_existing_post_records(workspace, tmp_path):
    def write_capture(post_id, item):
        document = {"share_url": url(post_id), "data": photo_payload(item)}
        write_files(
            tmp_path, {f"raw/{DAY_FOLDER}/{post_id}.json": json.dumps(document)}
        )

    def run_transform():
        run(
            workspace,
            "transform",
            tmp_path / "raw",
            "--configs",
            tmp_path / "config",
            "--load",
        )

    config = f"share_url\tjob_date\n{url(1)}\tloses\n {url(1)}\t2025-1-8\n"
    write_files(
        tmp_path, {f"config/{DAY_FOLDER}/c.tsv": config, f"raw/{DAY_FOLDER}/3.json": ""}
    )
    write_capture(1, {"desc": "first"})
    write_capture(2, {"desc": "fit for now"})
    run_transform()
    write_capture(1, {"desc": "second"})
    write_capture(2, {"author": "misshapen"})
    run_transform()
    assert_rows(workspace.flat_records.read(), "post_id job_date", [("1", "2025-1-8")])
    assert_rows(workspace.post_snapshots.read(), "desc job_date", [("second", DAY)])
    skipped = [("bad_field", "author"), ("empty", None)]
    assert_rows(workspace.read_report("skipped_captures"), "reason field", skipped)


def test_repeated_load_duplicates_rows_until_dedupe_or_replace(workspace, tmp_path):
    records = json.dumps([{"rescrape_3d": 1}, {"rescrape_3d": "1"}, {"desc": "other"}])
    write_files(tmp_path, {f"records/{DAY_FOLDER}/retry/1.json": records})
    folder = tmp_path / "records"
    table = workspace.post_snapshots
    run(workspace, "load", folder)
    assert_rows(workspace.read_report("duplicates"), "rows_before rows_after", [(3, 2)])
    run(workspace, "load", folder)
    assert table.read().count() == 4
    run(workspace, "dedupe")
    assert table.read().count() == 2
    run(workspace, "load", folder, "--replace")
    assert table.read().count() == 2


def test_archive_upserts_files_by_name(workspace, tmp_path):
    write_files(tmp_path, {"raw/a.JSON": b"old", "raw/empty": b""})
    run(workspace, "archive", tmp_path / "raw")
    write_files(tmp_path, {"raw/a.JSON": b"\xff"})
    run(workspace, "archive", tmp_path / "raw")
    expected = [
        ("archive/raw/a.JSON", "application/json", b"\xff"),
        ("archive/raw/empty", None, b""),
    ]
    assert_rows(workspace.file_archive.read(), "name content_type content", expected)


def test_export_uses_given_timestamp_and_time_zone(workspace, data_dir):
    run(
        workspace,
        "export",
        "--tables",
        data_dir,
        "--now",
        "2025-01-07T16:30Z",
        "--zone",
        "UTC",
    )
    assert [day_dir.name for day_dir in Path(workspace.root).glob("config/*/*")] == [
        "2025-01-07"
    ]


def test_packed_and_streamed_captures_are_loaded_into_weekly_tables(
    spark, workspace, data_dir, tmp_path
):
    tables_dir = tmp_path / "tables"
    tables_dir.mkdir()
    for name in ("job_config.parquet", "asset_fetches.parquet"):
        (tables_dir / name).symlink_to(Path(data_dir, name))
    downloads_df = cli.discover_queries()["resolve_asset_fetches"](spark, data_dir)
    cover_url = downloads_df.filter("outcome = 'ok'").first().url
    document = {
        "share_url": url(1),
        "data": photo_payload({"video": {"cover": cover_url}}),
    }
    write_files(tmp_path, {f"raw/{DAY_FOLDER}/1.json": json.dumps(document)})
    make_df(spark, CAPTURES, [capture(2, 2, {})]).write.parquet(str(tmp_path / "feed"))

    run(workspace, "pack", tmp_path / "raw")
    run(
        workspace,
        "stream",
        "ingest-captures",
        tmp_path / "feed",
        "--tables",
        tables_dir,
    )
    run(workspace, "backfill", "--tables", tables_dir)
    run(workspace, "covers", "--tables", tables_dir)
    assert_rows(workspace.post_snapshots.read(), "share_url", [(url(1),), (url(2),)])
    assert_rows(workspace.cover_archive.read(), "url", [(cover_url,)])


def test_transform_load_and_sql_commands_share_workspace(
    spark, workspace, tmp_path, capsys
):
    for post_id, caption in enumerate(["two\nlines\u2028", "", None]):
        document = {"share_url": url(post_id), "data": photo_payload({"desc": caption})}
        write_files(
            tmp_path, {f"raw/{DAY_FOLDER}/{post_id}.json": json.dumps(document)}
        )
    write_files(
        tmp_path, {f"config/{DAY_FOLDER}/c.tsv": f"share_url\taweme_id\n{url(0)}\t0\n"}
    )
    run(workspace, "transform", tmp_path / "raw", "--configs", tmp_path / "config")
    run(workspace, "load", workspace.flat_records.path)
    assert workspace.read_report("skipped_records").isEmpty()
    run(
        workspace,
        "update",
        "post_snapshots",
        "--set",
        "region='a=b'",
        "--where",
        "`desc` = ''",
    )
    run(workspace, "delete", "post_snapshots", "--where", "`desc` IS NULL")
    assert capsys.readouterr().out.splitlines() == ["1 rows updated", "1 rows deleted"]
    for command, query, expected in [
        (
            "sql",
            "SELECT `desc`, region FROM post_snapshots",
            [("", "a=b"), ("two\nlines\u2028", None)],
        ),
        ("query", "id_url_mismatches", [(DAY, url(1), None, "null_id")]),
    ]:
        cli.main(
            [
                command,
                query,
                "--tables",
                workspace.root,
                "--output",
                str(tmp_path / command),
            ]
        )
        assert sorted(spark.read.parquet(str(tmp_path / command)).collect()) == expected


def test_imported_days_override_input_table(
    spark, workspace, data_dir, tmp_path, capsys
):
    external_df = make_df(
        spark, JOB_CONFIG, [{"job_date": DAY, "share_url": "imported"}]
    )
    external_df.write.orc(str(tmp_path / "orc"))
    source_args = ["--format", "orc", "--option", f"path={tmp_path / 'orc'}"]
    run(workspace, "import-config", *source_args, "--days", DAY, DAY)
    run(workspace, "export", "--tables", data_dir, "--now", f"{DAY}T00:00Z")
    (url_list,) = Path(workspace.root).rglob("*.yaml")
    assert url_list.read_text() == '- "imported"\n'
    cli.main(
        [
            "sql",
            "SELECT upper(share_url) FROM source",
            "--tables",
            data_dir,
            *source_args,
        ]
    )
    assert "IMPORTED" in capsys.readouterr().out


def test_raw_files_are_mirrored_watched_archived_and_restored(workspace, tmp_path):
    files = {f"raw/{DAY_FOLDER}/1.json": b'{"data": {}}'}
    write_files(tmp_path / "live", files)
    cli.main(
        ["mirror", str(tmp_path / "live"), str(tmp_path / "copy"), "--since", str(DAY)]
    )
    run(workspace, "watch", tmp_path / "copy", "--buckets", 1)
    assert [path.name for path in Path(workspace.captures.path).glob("*/*/*")] == [
        "bucket=0"
    ]
    run(workspace, "archive", tmp_path / "copy/raw")
    run(workspace, "verify")
    run(workspace, "restore", tmp_path / "restored")
    assert read_file_tree(tmp_path / "restored") == files
    run(
        workspace,
        "update",
        "file_archive",
        "--set",
        "content='damaged'",
        "--where",
        "true",
    )
    with pytest.raises(SystemExit, match="1 files failed"):
        run(workspace, "verify")


def test_consolidate_merges_exports_into_named_table(
    spark, workspace, tmp_path, capsys
):
    for value in ("1", "'two'"):
        spark.sql(f"SELECT {value} AS n").write.parquet(
            str(tmp_path / "exports"), mode="append"
        )
    run(workspace, "consolidate", tmp_path / "exports", "--table-name", "numbers")
    assert capsys.readouterr().out == "2 rows as struct<n:string>\n"
    assert_rows(
        spark.read.parquet(workspace.folder("numbers.parquet")), "n", [("1",), ("two",)]
    )


def test_rebucket_increases_bucket_count(spark, workspace, capsys):
    workspace.captures.append(
        make_df(spark, CAPTURES, [capture(n, n, None) for n in range(200)])
    )
    run(workspace, "rebucket", "captures", "--into", 12)
    assert "12 buckets" in capsys.readouterr().out
    captures_df = spark.read.parquet(workspace.captures.path)
    assert (captures_df.count(), captures_df.select("bucket").distinct().count()) == (
        200,
        12,
    )


def test_resume_completes_interrupted_run_from_earlier_day(
    spark, workspace, tmp_path, monkeypatch, capsys
):
    tables = {"job_config": [{"job_date": DAY, "share_url": url(1)}], "post_pages": []}
    tables |= {"captures": [capture(1, 1, photo_payload({}))], "api_responses": []}
    for name, rows in tables.items():
        make_df(spark, TABLES[name], rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    options = ["--tables", tmp_path, "--zone", "Pacific/Kiritimati"]
    with stopped_at(
        DayTable, "replace_days", lambda table, *_: table == workspace.post_snapshots
    ):
        run(workspace, "daily", *options, "--now", "2025-01-08T23:00+14:00")

    run(workspace, "resume", *options, "--dry-run")
    assert capsys.readouterr().out == "2025-01-08 stopped after its transform stage\n"
    monkeypatch.delattr(daily, "store_records")
    run(workspace, "resume", *options)
    assert_rows(
        workspace.post_snapshots.read(), "scrape_date share_url", [(DAY, url(1))]
    )
    assert daily.find_interrupted_runs(workspace) == {}


def test_search_results_load_with_inferred_or_explicit_schema(
    spark, workspace, tmp_path
):
    write_files(
        tmp_path,
        {"search/a.json": '[{"id": "7", "a.b": 2}, {"id": "8", "seen": true}]'},
    )
    run(workspace, "load-hits", tmp_path / "search")
    run(workspace, "hits", "a.b", "id", "--output", tmp_path / "out")
    assert {*map(tuple, spark.read.parquet(f"{tmp_path}/out").collect())} == {
        (2, "7"),
        (None, "8"),
    }
    run(
        workspace,
        "load-hits",
        tmp_path / "search",
        "--schema",
        "id string, seen boolean",
    )
    hits_df = spark.read.parquet(workspace.folder("search_hits"))
    assert_rows(hits_df, "*", [("7", None), ("8", True)])
