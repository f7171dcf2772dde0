"""Tests for store listing, using synthetic files."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cliptrail.plans.archive import pack_files
from cliptrail.plans.inventory import take_inventory
from cliptrail.plans.load import load_record_files
from cliptrail.queries.store import list_objects
from cliptrail.schemas import STORE_OBJECTS
from cliptrail.sources.files import read_folder
from cliptrail.sources.listing import _walk, list_store
from cliptrail.stores.tasks import BATCH_ROWS, Store, deal_by_size, to_arrow_batches
from tests.helpers import assert_rows, measure_peak_memory, write_files

DAY_FOLDER = "raw/2025-01-06/2025-01-08"
NAMES = ["1.json", "_2.json", ".3.json", "_retry/4.json", "a b/[한]*%20.json"]


@pytest.fixture
def store(tmp_path):
    root = tmp_path / "store"
    write_files(
        root,
        {f"{DAY_FOLDER}/{name}": f'{{"desc": "{i}"}}' for i, name in enumerate(NAMES)},
    )
    write_files(
        root, dict.fromkeys(["raw/stray.json", "raw/_SUCCESS", "raw/.part-0.crc"], "")
    )
    (root / "rawer" / "empty").mkdir(parents=True)
    return root


@pytest.mark.parametrize("extra_folders", [0, 64])
def test_lists_all_files_and_empty_folders(spark, store, extra_folders):
    files = [
        (str(p.relative_to(store)), p.stat().st_size)
        for p in store.rglob("*")
        if p.is_file()
    ]
    listing_df = list_store(spark, str(store), extra_folders=extra_folders)
    assert_rows(listing_df, "path length", [*files, ("rawer/empty/", 0)])


def test_reads_hidden_and_empty_files_with_mtimes_from_any_store(spark, store, uri_of):
    os.utime(store / "raw/stray.json", (1741487400.75,) * 2)
    files = {
        row.path: row for row in read_folder(spark, uri_of(store / "raw")).collect()
    }
    assert files.pop("raw/stray.json")[1:] == (
        datetime(2025, 3, 9, 2, 30, 0, 750_000),
        b"",
    )
    assert sorted(files) == sorted(f"{DAY_FOLDER}/{name}" for name in NAMES)
    assert all(
        row.content == (store / path).read_bytes() for path, row in files.items()
    )


def test_flat_folder_listing_memory_is_bounded_by_page_size(spark, tmp_path, uri_of):
    def profile_listing(folder, num_entries):
        (tmp_path / folder).mkdir()
        for i in range(num_entries):
            (Path.mkdir if i % 2 else Path.touch)(tmp_path / folder / str(i))
        entries = _walk(
            [{"path": ""}], Store.at(spark, uri_of(tmp_path / folder)), "", 64
        )
        return measure_peak_memory(
            lambda: sum(map(len, to_arrow_batches(entries, STORE_OBJECTS)))
        )

    (_, baseline_peak), (count, peak) = profile_listing(
        "few", BATCH_ROWS
    ), profile_listing("many", 10 * BATCH_ROWS)
    assert count == 10 * BATCH_ROWS and peak < 1.2 * baseline_peak


def test_listing_task_defers_folders_after_entry_limit(spark, tmp_path):
    def walk(folders):
        folder_rows = ({"path": folder} for folder in folders)
        entries = list(
            _walk(
                folder_rows, Store.at(spark, str(tmp_path)), prefix="", extra_folders=64
            )
        )
        return (
            [e["path"] for e in entries if e["unopened"] == flag]
            for flag in (False, True)
        )

    paths = [f"{day}/{post}.json" for day in range(3) for post in range(1000)]
    write_files(tmp_path, dict.fromkeys(paths, ""))
    first_files, deferred_folders = walk([""])
    assert (len(first_files), len(deferred_folders)) == (1000, 2)
    other_files, remaining_folders = walk(deferred_folders)
    assert (sorted(first_files + other_files), remaining_folders) == (sorted(paths), [])


@pytest.mark.parametrize("paths", [20_000, 200_000])
def test_partitioning_by_path_colocates_duplicates_and_bounds_partition_size(
    spark, paths
):
    duplicated_df = spark.range(2 * paths, numPartitions=1).selectExpr(
        "concat('day/', id div 2) AS path", "0L AS length"
    )
    partitioned_df = deal_by_size(duplicated_df, "path").withColumn(
        "task", F.spark_partition_id()
    )
    stats = (
        partitioned_df.groupBy("task")
        .agg(F.count("*"), F.count_distinct("path"))
        .collect()
    )
    _, row_counts, distinct_counts = zip(*stats, strict=True)
    assert (sum(row_counts), sum(distinct_counts)) == (2 * paths, paths) and max(
        row_counts
    ) < 5000


def test_inventory_filters_by_string_prefix_and_is_queryable(spark, workspace, store):
    os.utime(store / "rawer" / "empty", (1741487400.75,) * 2)
    folder_marker = [("rawer/empty/", datetime(2025, 3, 9, 2, 30))]
    assert_rows(
        take_inventory(workspace, str(store), "rawe"), "path modified_at", folder_marker
    )
    assert take_inventory(workspace, str(store), f"{DAY_FOLDER}/_").count() == 2
    assert_rows(
        list_objects(spark, workspace.root, prefix=""),
        "name",
        [("_2.json",), ("4.json",)],
    )
    with pytest.raises(FileNotFoundError):
        list_store(spark, str(store / "missing"))


def test_hidden_and_empty_files_are_archived_and_loaded(workspace, store):
    pack_files(workspace, str(store / "raw"), prefix="")
    names = [(f"{DAY_FOLDER}/{name}",) for name in NAMES]
    assert_rows(workspace.file_archive.read(), "name", [*names, ("raw/stray.json",)])
    load_record_files(workspace, str(store / "raw"))
    assert workspace.post_snapshots.read().count() == len(NAMES)
    skipped_df = workspace.read_report("skipped_records")
    assert_rows(skipped_df, "path problem", [("raw/stray.json", "no_day_folder")])
