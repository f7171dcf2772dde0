"""Test imports using synthetic warehouse rows and export files, some deliberately corrupted."""

from datetime import date, datetime
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cliptrail.functions.widening import common_type
from cliptrail.plans.export import NothingDueError
from cliptrail.plans.imports import consolidate_exports, import_config
from cliptrail.schemas import JOB_CONFIG
from cliptrail.sinks.formats import get_format_options
from cliptrail.sources.external import CATALOG, ExternalTable
from cliptrail.sources.files import BadFileError
from cliptrail.sources.parquet_exports import read_parquet_prefix
from tests.helpers import assert_rows, to_multiset, read_file_tree, make_df, write_files
from tests.test_plan_shapes import get_executed_plan

BEFORE, FIRST, BETWEEN, LAST, AFTER = (date(2025, 1, day) for day in range(5, 10))
# This timestamp falls in a DST gap in the test session's time zone (New York).
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123_456)
VISITS = [
    {
        "job_date": FIRST,
        "share_url": " padded ",
        "region": "",
        "create_time": SAMPLE_TIMESTAMP,
    },
    *[{"job_date": LAST, "aweme_id": "007", "rescrape_7d": 1}] * 2,
]
OUT_OF_RANGE_VISITS = [
    {"job_date": day, "region": "outside"} for day in (BEFORE, AFTER, None)
]


@pytest.fixture
def stale(spark, workspace):
    rows = [
        {"job_date": day, "region": "stale"} for day in (BEFORE, None, FIRST, BETWEEN)
    ]
    workspace.job_config.append(make_df(spark, JOB_CONFIG, rows))
    return rows[:2]


def assert_config(workspace, rows):
    expected = make_df(workspace.spark, JOB_CONFIG, rows).collect()
    assert to_multiset(workspace.job_config.read().collect()) == to_multiset(expected)


@pytest.mark.parametrize("form", ["orc", "parquet", "json", "csv"])
def test_import_pushes_down_date_filter_and_matches_across_formats(
    spark, workspace, stale, tmp_path, form
):
    source = ExternalTable(form, {"path": str(tmp_path / "outside")})
    source_df = make_df(spark, JOB_CONFIG, VISITS + OUT_OF_RANGE_VISITS).select(
        *JOB_CONFIG.names[::-1], F.lit("more")
    )
    options = get_format_options(form) if form != "orc" else {}
    source_df.write.save(source.options["path"], form, **options)
    files_before = read_file_tree(
        week_dir := Path(workspace.job_config.path, "week_table=20241230")
    )
    assert import_config(workspace, source, FIRST, LAST) == {FIRST: 1, LAST: 2}
    assert_config(workspace, stale + VISITS)
    assert read_file_tree(week_dir) == files_before
    plan = get_executed_plan(
        source.read_days(spark, JOB_CONFIG, "job_date", FIRST, LAST)
    )
    assert f"GreaterThanOrEqual(job_date,{FIRST})" in plan


def test_catalog_import_casts_types_in_utc_and_is_idempotent(spark, workspace):
    timestamp_col = F.when(
        F.isnotnull("create_time"), F.expr(f"TIMESTAMP '{SAMPLE_TIMESTAMP}Z'")
    )
    retyped_columns = {
        "create_time": timestamp_col,
        "rescrape_7d": F.col("rescrape_7d").cast("long"),
    }
    source_df = make_df(spark, JOB_CONFIG, VISITS + OUT_OF_RANGE_VISITS).withColumns(
        retyped_columns
    )
    source_df.toDF(*map(str.upper, source_df.columns)).createOrReplaceTempView(
        "outside_visits"
    )
    for _ in range(2):
        import_config(
            workspace, ExternalTable(CATALOG, {"name": "outside_visits"}), FIRST, LAST
        )
        assert_config(workspace, VISITS)


def test_unreadable_or_empty_source_leaves_workspace_unchanged(
    spark, workspace, stale, tmp_path
):
    source_df = make_df(spark, JOB_CONFIG, VISITS)
    files_before = read_file_tree(Path(workspace.root))
    write_files(tmp_path, {"cut.json": f'{{"job_date": "{FIRST}"}}\n{{"job_'})

    def make_view_source(name, df):
        df.createOrReplaceTempView(name)
        return ExternalTable(CATALOG, {"name": name})

    for source, expected_error in [
        (ExternalTable("orc", {"path": str(tmp_path / "missing")}), "PATH_NOT_FOUND"),
        (ExternalTable("json", {"path": str(tmp_path / "cut.json")}), "cut.json"),
        (make_view_source("narrow", source_df.drop("region")), "region"),
        (
            make_view_source("misfit", source_df.withColumn("rescrape_3d", F.lit(300))),
            "rescrape_3d cannot hold 300",
        ),
    ]:
        with pytest.raises(Exception, match=expected_error):
            import_config(workspace, source, FIRST, LAST)
    with pytest.raises(NothingDueError):
        import_config(workspace, make_view_source("sound", source_df), BETWEEN, BETWEEN)
    assert read_file_tree(Path(workspace.root)) == files_before


def export(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(pa.table(columns), file)


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ("tinyint; int; void", "int"),
        ("int; bigint; float", "double"),
        ("int; double; string", "string"),
        ("decimal(5,4); bigint", "decimal(23,4)"),
        ("decimal(38,30); bigint", "string"),
        ("date; timestamp; timestamp_ntz", "timestamp_ntz"),
        ("binary; string", "binary"),
        ("boolean; int", "string"),
        ("map<int,array<int>>; map<bigint,array<string>>", "map<bigint,array<string>>"),
        ("array<int>; int", "string"),
    ],
)
def test_common_type_is_order_independent(spark, given, expected):
    for data_types in permutations(map(DataType.fromDDL, given.split(";"))):
        assert common_type(data_types).simpleString() == expected


def test_consolidate_exports_merges_schemas_and_handles_special_filenames(
    spark, workspace, tmp_path, uri_of
):
    root = tmp_path / "exports"
    utc_timestamps = pa.array([SAMPLE_TIMESTAMP], pa.timestamp("us", "UTC"))
    export(
        root / "a/1.parquet",
        n=pa.array([1], "int32"),
        at=utc_timestamps,
        tags=[[{"id": 1}]],
    )
    export(root / "a/[2]*", n=[2**40], at=[FIRST], **{"x.y": [Decimal("1.50")]})
    export(root / "b/_3.parquet", tags=[[{"name": "t", "id": 0.5}, None]], N=[" 007"])
    export(root / "b/4.parquet", n=["", None], **{"x.y": [2, None]})
    write_files(root, dict.fromkeys(["a/_SUCCESS", "a/_metadata", "b_$folder$"], ""))
    consolidated_df = consolidate_exports(workspace, uri_of(root), files_per_scan=3)
    assert consolidated_df.schema.simpleString() == (
        "struct<n:string,at:timestamp_ntz,tags:array<struct<id:double,name:string>>,"
        "x.y:decimal(21,2)>"
    )
    assert consolidated_df.orderBy("n").collect() == [
        (None, None, None, None),
        ("", None, None, 2),
        (" 007", None, [(0.5, "t"), None], None),
        ("1", SAMPLE_TIMESTAMP, [(1.0, None)], None),
        (str(2**40), datetime(2025, 1, 6), None, 1.5),
    ]
    assert_rows(workspace.read_report("layouts/exports"), "files", [(1,)] * 4)
    expected_by_folder = [("a", "1"), ("b", " 007"), ("b", ""), ("b", None)]
    assert_rows(
        read_parquet_prefix(spark, uri_of(root)), "folder n", expected_by_folder
    )


def test_corrupt_export_fails_consolidation_and_preserves_existing_table(
    spark, workspace, tmp_path
):
    root = tmp_path / "exports"
    export(root / "good.parquet", n=range(1000))
    consolidate_exports(workspace, str(root))
    valid_bytes = (root / "good.parquet").read_bytes()
    for content in (
        b"",
        valid_bytes[:-1],
        valid_bytes[:-100] + b"\xff" * 92 + valid_bytes[-8:],
    ):
        write_files(root, {"bad.parquet": content})
        with pytest.raises(BadFileError, match="bad.parquet"):
            consolidate_exports(workspace, str(root))
    write_files(
        root, {"bad.parquet": valid_bytes[:4] + b"\xff" * 100 + valid_bytes[104:]}
    )
    with pytest.raises(Exception, match="bad.parquet"):
        consolidate_exports(workspace, str(root))
    assert spark.read.parquet(workspace.folder("exports.parquet")).count() == 1000
    export(root / "bad.parquet", n=["mended"])
    assert consolidate_exports(workspace, str(root)).count() == 1001
    with pytest.raises(ValueError, match="outside the prefix"):
        consolidate_exports(workspace, str(tmp_path))
