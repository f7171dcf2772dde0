import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cliptrail.operators.frames import create_literal_df
from cliptrail.schemas import DATE, LONG, TEXT, build_schema
from cliptrail.sinks.day_table import DayTable
from cliptrail.storage import Location
from tests.helpers import SimulatedFailure, assert_rows, stopped_at, write_files

TABLE_SCHEMA = build_schema(key=TEXT, day=DATE, value=LONG)
SUNDAY, MONDAY, TUESDAY = (date(2025, 1, day) for day in (5, 6, 7))
INITIAL_ROWS = [
    ("a", SUNDAY, 1),
    ("b", MONDAY, 2),
    (None, MONDAY, None),
    ("c", None, 3),
]


@pytest.fixture
def table(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "table"), TABLE_SCHEMA, "day")
    table.append(make_table_df(table, INITIAL_ROWS))
    return table


def make_table_df(table, rows):
    return create_literal_df(table.spark, TABLE_SCHEMA, rows)


def assert_table_rows(table, expected):
    assert_rows(table.read(), "key day value", expected)


def list_partition_files(table, day):
    return set(Path(table.path).glob(f"week_table=*/day={day}/*.parquet"))


def fail_after_partition_write(monkeypatch, day):
    """Make the next overwrite fail after writing only the given day's partition."""
    original_overwrite = DayTable._overwrite

    def partial_overwrite(table, df):
        original_overwrite(table, df.filter(F.col("day") == day))
        monkeypatch.undo()
        raise SimulatedFailure

    monkeypatch.setattr(DayTable, "_overwrite", partial_overwrite)


def test_table_is_partitioned_by_week_and_day(spark, table, tmp_path):
    assert_table_rows(table, INITIAL_ROWS)
    assert [
        path.parent.parent.name for path in list_partition_files(table, SUNDAY)
    ] == ["week_table=20241230"]
    assert table.days() == {SUNDAY, MONDAY, None}
    assert_rows(table.read([None, SUNDAY]), "key", [("a",), ("c",)])
    assert (
        DayTable(spark, str(tmp_path / "unwritten"), TABLE_SCHEMA, "day")
        .read()
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="value"):
        table.append(make_table_df(table, INITIAL_ROWS).drop("value"))


def test_append_new_uses_null_safe_key_matching_per_day(table):
    table.append_new(make_table_df(table, [*INITIAL_ROWS, ("a", MONDAY, 9)]), ["key"])
    assert_table_rows(table, [*INITIAL_ROWS, ("a", MONDAY, 9)])


def test_replace_days_clears_days_without_new_rows_and_preserves_unlisted_days(table):
    sunday_files = list_partition_files(table, SUNDAY)
    table.replace_days(
        make_table_df(table, [("d", TUESDAY, 4)]), [MONDAY, TUESDAY, None]
    )
    assert_table_rows(table, [("a", SUNDAY, 1), ("d", TUESDAY, 4)])
    assert list_partition_files(table, SUNDAY) == sunday_files
    assert not list(Path(table.path, "_staged").iterdir())


def test_replace_days_rejects_rows_outside_target_partitions(table):
    with pytest.raises(Exception, match="outside the days"):
        table.replace_days(make_table_df(table, [("stray", SUNDAY, 0)]), [TUESDAY])
    assert_table_rows(table, INITIAL_ROWS)


def test_append_splits_only_large_partitions_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    table = DayTable(session, str(tmp_path), TABLE_SCHEMA, "day")
    day_col = F.when(F.col("id") % 1000 == 0, SUNDAY).otherwise(MONDAY).alias("day")
    ids_df = session.range(100_000, numPartitions=8)
    table.append(
        ids_df.select(F.lit("k").alias("key"), day_col, F.col("id").alias("value"))
    )
    assert len(list_partition_files(table, SUNDAY)) == 1
    assert len(list_partition_files(table, MONDAY)) >= 4


def test_append_ignores_temporary_files_from_killed_job(table):
    (file,) = list_partition_files(table, SUNDAY)
    task_dir = "_temporary/0/task_202501080000_0001_m_000000"
    write_files(
        Path(table.path, task_dir),
        {file.relative_to(table.path).with_name("x"): file.read_bytes()},
    )
    table.append(make_table_df(table, []))
    assert_table_rows(table, INITIAL_ROWS)


def test_upsert_moves_key_and_rewrites_only_its_old_partition(table):
    monday_files = list_partition_files(table, MONDAY)
    table.upsert(make_table_df(table, [("a", MONDAY, 7)]), ["key"])
    assert_table_rows(table, [("a", MONDAY, 7), *INITIAL_ROWS[1:]])
    assert monday_files < list_partition_files(table, MONDAY)


def test_delete_keeps_rows_where_predicate_is_null(table):
    assert table.delete(F.col("value") != 3) == 2
    assert table.delete(F.col("value") != 3) == 0
    assert_table_rows(table, INITIAL_ROWS[2:])


def test_update_evaluates_assignments_against_original_row(table):
    assignments = {"value": F.col("value") + 1, "key": F.col("value")}
    assert table.update(F.col("value") < 3, assignments) == 2
    assert_table_rows(table, [("1", SUNDAY, 2), ("2", MONDAY, 3), *INITIAL_ROWS[2:]])
    with pytest.raises(ValueError, match="typo"):
        table.update(F.lit(True), {"typo": F.lit(1)})


def test_rewrite_applies_statements_sequentially(table):
    with table.rewriting() as rewrite:
        assert table.update(F.col("key") == "a", {"day": F.lit(MONDAY)}, rewrite) == 1
        assert table.delete((F.col("day") == MONDAY) & F.isnotnull("key"), rewrite) == 2
        assert table.update(F.col("value") > 0, {"value": F.lit(9)}, rewrite) == 1
    assert_parquet_rows(table, [INITIAL_ROWS[2], ("c", None, 9)])


def test_delete_all_removes_rows_from_parquet_files(table):
    assert table.delete(F.lit(True)) == 4
    assert_parquet_rows(table, [])


def test_interrupted_update_loses_no_rows_and_applies_exactly_once(table, monkeypatch):
    def increment_day():
        return table.update(F.col("value") > 0, {"day": F.date_add("day", 1)})

    expected = [("a", MONDAY, 1), ("b", TUESDAY, 2), *INITIAL_ROWS[2:]]
    fail_after_partition_write(monkeypatch, MONDAY)
    with pytest.raises(SimulatedFailure):
        increment_day()
    assert_table_rows(table, expected)
    assert increment_day() == 3
    assert_rows(table.spark.read.parquet(table.path), "key day value", expected)


def test_next_write_completes_interrupted_write(table, monkeypatch):
    fail_after_partition_write(monkeypatch, MONDAY)
    with pytest.raises(SimulatedFailure):
        table.upsert(make_table_df(table, [("b", SUNDAY, 5)]), ["key"])
    table.upsert(make_table_df(table, [("a", SUNDAY, 6)]), ["key"])
    assert_table_rows(table, [("a", SUNDAY, 6), ("b", SUNDAY, 5), *INITIAL_ROWS[2:]])


def test_update_evaluation_error_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made-up failure"):
        table.update(F.col("key") == "b", {"value": F.raise_error("made-up failure")})
    assert_table_rows(table, INITIAL_ROWS)


@pytest.fixture
def bucketed(spark, tmp_path):
    table = DayTable(
        spark, str(tmp_path / "keyed"), TABLE_SCHEMA, "day", bucket_by=["key"]
    )
    table.append(make_table_df(table, INITIAL_ROWS))
    return table


def assert_parquet_rows(table, expected):
    assert_table_rows(table, expected)
    assert_rows(table.spark.read.parquet(table.path), "key day value", expected)


def test_single_row_change_rewrites_one_bucket(spark, bucketed):
    key_col = F.col("id").cast("string").alias("key")
    root = Path(bucketed.path)
    bucketed.append(
        spark.range(50_000).select(
            key_col, F.lit(TUESDAY).alias("day"), F.lit(0).alias("value")
        )
    )
    for operation, expected_totals in [
        (
            lambda: bucketed.upsert(
                make_table_df(bucketed, [("5", TUESDAY, 7)]), ["key"]
            ),
            (50_000, 7),
        ),
        (
            lambda: bucketed.update(F.col("value") == 7, {"value": F.lit(8)}),
            (50_000, 8),
        ),
        (lambda: bucketed.delete(F.col("value") == 8), (49_999, 0)),
    ]:
        files_before = set(root.rglob("*.parquet"))
        operation()
        assert (
            len({file.parent for file in files_before ^ set(root.rglob("*.parquet"))})
            == 1
        )
        for df in (bucketed.read(), spark.read.parquet(bucketed.path)):
            tuesday_df = df.filter(F.col("day") == TUESDAY)
            assert (
                tuesday_df.agg(F.count("*"), F.sum("value")).first() == expected_totals
            )


def test_updating_key_or_day_moves_row_to_new_bucket(bucketed):
    assignments = {"key": F.concat("key", F.lit("2")), "day": F.lit(TUESDAY)}
    assert bucketed.update(F.col("value") > 0, assignments) == 3
    new_rows = [(key, TUESDAY, 9) for key in ("a2", "b2", "c2", "d2")]
    bucketed.upsert(make_table_df(bucketed, new_rows), ["key", "day"], [TUESDAY])
    assert_parquet_rows(bucketed, [INITIAL_ROWS[2], *new_rows])


def test_existing_table_ignores_changed_bucket_settings(table, bucketed):
    new_rows = [("a", SUNDAY, 7), ("b", MONDAY, 8), ("c", None, 9)]
    for existing in (table, bucketed):
        replace(existing, bucket_by=["key"], buckets=1000).upsert(
            make_table_df(existing, new_rows), ["key"]
        )
        assert_parquet_rows(existing, [INITIAL_ROWS[2], *new_rows])


def test_overwrite_days_clears_buckets_without_new_rows(bucketed):
    bucketed.overwrite_days(make_table_df(bucketed, [("z", MONDAY, 4)]))
    bucketed.delete_keys(make_table_df(bucketed, INITIAL_ROWS[3:]), ["key"])
    assert_parquet_rows(bucketed, [INITIAL_ROWS[0], ("z", MONDAY, 4)])


def test_interrupted_bucketed_upsert_does_not_lose_or_duplicate_rows(
    bucketed, monkeypatch
):
    new_rows = [("b", MONDAY, 9), ("c", None, 9), ("d", TUESDAY, 9)]
    fail_after_partition_write(monkeypatch, MONDAY)
    with pytest.raises(SimulatedFailure):
        bucketed.upsert(make_table_df(bucketed, new_rows), ["key"])
    # Spark deletes a partition directory before moving its replacement into place.
    shutil.rmtree(next(Path(bucketed.path).glob("week_table=__*/*/bucket=*")))
    assert_table_rows(bucketed, [INITIAL_ROWS[0], INITIAL_ROWS[2], *new_rows])
    bucketed.upsert(make_table_df(bucketed, new_rows), ["key"])
    assert_parquet_rows(bucketed, [INITIAL_ROWS[0], INITIAL_ROWS[2], *new_rows])


def test_rebucket_rewrites_only_when_buckets_exceed_target_size(bucketed):
    root = Path(bucketed.path)
    files_before = set(root.rglob("*.parquet"))
    assert bucketed.rebucket() == 8
    assert set(root.rglob("*.parquet")) == files_before
    assert bucketed.rebucket(bucket_bytes=50) >= 16
    bucketed.upsert(
        make_table_df(bucketed, [("a", SUNDAY, 7), ("b", MONDAY, 8)]), ["key"]
    )
    assert_parquet_rows(
        bucketed, [("a", SUNDAY, 7), ("b", MONDAY, 8), *INITIAL_ROWS[2:]]
    )
    with pytest.raises(ValueError, match="buckets"):
        bucketed.rebucket(0)


@pytest.mark.parametrize("noted", [False, True])
def test_interrupted_rebucket_preserves_key_lookups(bucketed, monkeypatch, noted):
    if noted:
        fail_after_partition_write(monkeypatch, MONDAY)
    with (
        pytest.raises(SimulatedFailure)
        if noted
        else stopped_at(Location, "write_note", is_bucket_note)
    ):
        bucketed.rebucket(3)
    assert_table_rows(bucketed, INITIAL_ROWS)
    bucketed.delete_keys(make_table_df(bucketed, INITIAL_ROWS[:2]), ["key"])
    assert_parquet_rows(bucketed, INITIAL_ROWS[2:])
    assert bucketed.rebucket() == (3 if noted else 8)


def is_bucket_note(note, text):
    return note.name.startswith("_buckets")
