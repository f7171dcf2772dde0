"""Test inventory operators using synthetic object names and contents, some deliberately malformed."""

from datetime import timedelta

from cliptrail.operators import inventory
from cliptrail.operators.search_grid import SearchGrid
from cliptrail.plans.keyword_backfill import backfill_keywords
from cliptrail.schemas import TABLES
from tests.helpers import DAY, NOON, assert_rows, make_df, make_text_files_df


def make_listing_df(spark, paths):
    rows = [{"path": path, "length": 10, "modified_at": NOON} for path in paths]
    return make_df(spark, TABLES["store_objects"], rows)


def make_keywords_df(spark, keywords):
    rows = [
        {"keyword_pos": pos, "keyword": keyword} for pos, keyword in enumerate(keywords)
    ]
    return make_df(spark, TABLES["search_keywords"], rows)


def page_path(keyword, page):
    return f"s/{keyword}/VN/keyword_search_{keyword}_VN_{page}_20250108.json"


def test_expiry_uses_exclusive_cutoff_and_skips_folder_markers(spark):
    objects_df = make_listing_df(spark, ["file", "marker/"])
    one_day = timedelta(days=1)
    assert inventory.find_expired_files(objects_df, NOON + one_day, one_day).isEmpty()
    as_of = NOON + 90 * one_day - timedelta(microseconds=1)
    assert_rows(
        inventory.find_expired_files(objects_df, as_of, one_day),
        "path age_days",
        [("file", 89)],
    )


def test_latest_date_folder_requires_valid_date_in_immediate_parent(spark):
    relative_paths = [
        "2024-01-02/a",
        "2024-13-40/a",
        "2024-02-01/x/a",
        "2024-03-01-redo/",
    ]
    objects_df = make_listing_df(
        spark,
        [f"b/e/p/{path}" for path in relative_paths] + ["b/e/q/", "b/2024-05-05/a"],
    )
    expected = [("b/e/p/", 4, "2024-01-02"), ("b/e/q/", 1, None)]
    assert_rows(
        inventory.get_latest_date_folders(objects_df),
        "prefix objects latest_folder",
        expected,
    )


def test_folders_to_copy_are_compared_lexicographically(spark):
    source_paths = [
        "2023-09-30/a",
        "2024-01-01/",
        "2024-02-02/a",
        "tmp/a",
        "tmp/b/c",
        "loose",
    ]
    objects_df = make_listing_df(
        spark, [f"live/d/{path}" for path in source_paths] + ["mirror/d/2024-02-02/"]
    )
    missing_df = inventory.find_folders_to_copy(
        objects_df, "live/", "mirror/", since="2023-10-01"
    )
    assert_rows(
        missing_df,
        "folder pos objects bytes",
        [("2024-01-01/", 0, 0, 0), ("tmp/", 1, 2, 20)],
    )


def test_invalid_last_document_does_not_fall_back_to_earlier_file(spark):
    files_df = make_text_files_df(
        spark, {"s/a/1": "[]", "s/a/2": "[", "s/b/x/1": "0", "s/c": "[]"}
    )
    expected = [("s/a/2", 2, None), ("s/b/x/1", 1, "0")]
    assert_rows(
        inventory.get_last_documents(files_df, 2), "path objects content", expected
    )


def test_stored_cells_match_by_path_prefix_with_special_characters_in_keywords(spark):
    keywords = ["a/b.json", "100%s", "a/b.json"]
    objects_df = make_listing_df(
        spark, [page_path(keywords[0], 0) + ".tmp", page_path("100%S", 0)]
    )
    missing_df = SearchGrid("s/", ["VN"], [DAY], pages=1).missing(
        make_keywords_df(spark, keywords), objects_df
    )
    assert_rows(missing_df, "keyword_pos path", [(1, page_path("100%s", 0))])


def test_progress_reports_zero_counts_without_keywords(spark):
    progress_df = SearchGrid("s/", ["VN"], [DAY]).progress(
        make_keywords_df(spark, []), make_listing_df(spark, []), 5
    )
    assert progress_df.collect() == [("VN", DAY, 0, 0, 0, 0, 0, 0, 0)]


def test_backfill_resumes_without_refetching_stored_pages(spark):
    keywords_df = make_keywords_df(spark, ["z", "a"])
    stored_paths = [page_path("z", 1)]

    def fake_fetch(cells_df):
        stored_paths.extend(cell.path for cell in cells_df.collect())

    def run_backfill():
        return backfill_keywords(
            keywords_df,
            make_listing_df(spark, stored_paths),
            fake_fetch,
            "s/",
            "VN",
            DAY,
            budget=5,
        )

    first_batch = [(0, "z", 0), (1, "z", 2), (2, "z", 3), (3, "z", 4), (4, "a", 0)]
    assert_rows(
        run_backfill(),
        "pos keyword page done remaining",
        [(*cell, 6, 4) for cell in first_batch],
    )
    assert_rows(
        run_backfill(), "page done remaining", [(page, 10, 0) for page in range(1, 5)]
    )
    assert run_backfill().isEmpty()
    assert len(stored_paths) == len(set(stored_paths)) == 10
