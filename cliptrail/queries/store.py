"""Queries on the object store and the keyword search that populates it."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.functions import text
from cliptrail.operators import inventory
from cliptrail.operators.search_grid import SearchGrid
from cliptrail.plans.keyword_backfill import DEFAULT_FETCH_LIMIT, backfill_keywords
from cliptrail.plans.workspace import Workspace
from cliptrail.queries.files import KEYWORD_DEPTH
from cliptrail.sources.tables import read_table

SEARCH_GRID = SearchGrid(
    "live/search/", ("VN", "KR"), (date(2025, 1, 7), date(2025, 1, 8))
)


def list_objects(
    spark: SparkSession, data_dir: str, *, prefix: str = "live/export"
) -> DataFrame:
    """List the objects matching a prefix in order, with the date parsed from each name."""
    return inventory.filter_by_prefix(_read_store_objects(spark, data_dir), prefix)


def expired_objects(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2025, 1, 8, 12),
    retention: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return files older than the retention period."""
    return inventory.find_expired_files(
        _read_store_objects(spark, data_dir), now, retention
    )


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date partition of each dataset."""
    return inventory.get_latest_date_folders(_read_store_objects(spark, data_dir))


def partitions_in_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2023-01-01",
    end: str = "2024-12-31",
    floor: str = "2023-10",
) -> DataFrame:
    """List each dataset's partitions within a date range, in order."""
    return inventory.find_folders_in_range(
        _read_store_objects(spark, data_dir), start, end, floor
    )


def missing_partitions(
    spark: SparkSession, data_dir: str, *, since: str = "2023-10-01"
) -> DataFrame:
    """Return export partitions missing from the mirror bucket, with the data volume to copy."""
    objects = _read_store_objects(spark, data_dir)
    return inventory.find_folders_to_copy(
        objects, "live/exports/", "mirror/exports/", since
    )


def last_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last stored file for each search keyword, with its content if it is valid JSON."""
    return inventory.get_last_documents(
        read_table(spark, data_dir, "search_files"), KEYWORD_DEPTH
    )


def missing_keyword_pages(
    spark: SparkSession, data_dir: str, *, grid: SearchGrid = SEARCH_GRID
) -> DataFrame:
    """Return the search result pages that are not yet stored."""
    return grid.missing(
        _read_search_keywords(spark, data_dir), _read_store_objects(spark, data_dir)
    )


def backfill_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: SearchGrid = SEARCH_GRID,
    budget: int = DEFAULT_FETCH_LIMIT,
) -> DataFrame:
    """Count completed and remaining search result pages by region and day."""
    return grid.progress(
        _read_search_keywords(spark, data_dir),
        _read_store_objects(spark, data_dir),
        budget,
    )


def keyword_backfill_run(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = "VN",
    day: date = date(2025, 1, 8),
    budget: int = DEFAULT_FETCH_LIMIT,
) -> DataFrame:
    """Queue the next batch of missing search result pages and report how many remain."""
    queue_path = Workspace.scratch(spark, "keyword-backfill").folder("search_requests")
    return backfill_keywords(
        _read_search_keywords(spark, data_dir),
        _read_store_objects(spark, data_dir),
        fetch=lambda missing_pages: missing_pages.write.json(queue_path, mode="append"),
        prefix=SEARCH_GRID.prefix,
        region=region,
        day=day,
        budget=budget,
    )


def clean_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each keyword's free-text category for use in directory and table names."""
    cleaned = text.clean_category(F.col("category")).alias("cleaned")
    return _read_search_keywords(spark, data_dir).select(
        "keyword_pos", "category", cleaned
    )


def _read_store_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_objects")


def _read_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_keywords")
