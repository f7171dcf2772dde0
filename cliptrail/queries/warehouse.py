"""Querying, loading, modifying and exporting tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.functions.payloads import NO_CREATE_TIME
from cliptrail.operators.batching import (
    BATCH_BYTES,
    CHUNK_ROWS,
    assign_batches,
    json_size,
)
from cliptrail.operators.frames import merge_counts, create_literal_df, sum_or_zero
from cliptrail.operators.ordering import number_rows
from cliptrail.plans.archive import pack_files, unpack_files, verify_files
from cliptrail.plans.search_hits import load_hits, load_hits_with_images
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import LONG, build_schema
from cliptrail.scratch import materialize_measuring
from cliptrail.sinks.exports import DATASET_FORMATS, read_dataset, write_dataset
from cliptrail.sources.tables import read_table, read_table_for_parsing, run_sql

VISITS_DUE_SQL = """
    SELECT job_date, region,
           count(*) AS visits,
           count(DISTINCT share_url) AS urls,
           count_if(rescrape_3d = 1) AS due_3d,
           count_if(rescrape_7d = 1) AS due_7d
    FROM job_config
    WHERE job_date BETWEEN :first_day AND :last_day
    GROUP BY job_date, region
"""
VISIT_DATE_RANGE = {"first_day": date(2024, 12, 30), "last_day": date(2025, 1, 13)}

# (rows per chunk, bytes per batch) for bulk uploads and for small requests.
BATCH_SETTINGS = ((CHUNK_ROWS, BATCH_BYTES), (21, 60 * 1024))


def warehouse_query(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = VISITS_DUE_SQL,
    parameters: Mapping[str, object] = VISIT_DATE_RANGE,
) -> DataFrame:
    """Run parameterized SQL on job_config. By default, count the visits due per day and region."""
    tables = {"job_config": read_table(spark, data_dir, "job_config")}
    return run_sql(spark, statement, parameters, tables)


def write_dated_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export snapshots as date-partitioned JSON and Parquet, then summarize the written data."""
    workspace = Workspace.scratch(spark, "datasets")
    snapshots_df = read_table(spark, data_dir, "post_snapshots")
    exported_dfs = []
    for fmt in DATASET_FORMATS:
        write_dataset(
            snapshots_df, workspace.folder(fmt), fmt, date_column="scrape_date"
        )
        stored_df = read_dataset(spark, workspace.folder(fmt), fmt, snapshots_df.schema)
        exported_dfs.append(stored_df.withColumn("format", F.lit(fmt)))
    return (
        reduce(DataFrame.union, exported_dfs)
        .groupBy("format", "folder")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("share_url").alias("posts"),
            F.count_if(F.isnull("desc")).alias("null_captions"),
            sum_or_zero(F.octet_length("desc")).alias("caption_bytes"),
            F.max("create_time").alias("last_created"),
        )
    )


def load_detected_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the search hits with a schema inferred from all records, and return that schema."""
    files_df = read_table_for_parsing(spark, data_dir, "search_files")
    return load_hits(Workspace.scratch(spark, "search-hits"), files_df)


def load_normalized_images(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Load the search hits with `images` as canonical JSON, and return that value for each hit."""
    files_df = read_table_for_parsing(spark, data_dir, "search_files")
    return load_hits_with_images(
        Workspace.scratch(spark, "search-images"), files_df, strict
    )


def update_config_rows(
    spark: SparkSession, data_dir: str, *, region: str = "east"
) -> DataFrame:
    """Postpone a region's day-7 visits by one day in a copy of job_config, and return the copy."""
    table = Workspace.scratch(spark, "update").job_config
    table.append(read_table(spark, data_dir, "job_config"))
    affected_count = table.update(
        where=(F.col("region") == region) & (F.col("rescrape_7d") == 1),
        assignments={"job_date": F.date_add("job_date", 1)},
    )
    return table.read().withColumn("affected_rows", F.lit(affected_count).cast("long"))


def delete_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete visits with no item from a copy of the weekly tables, and return daily row counts."""
    snapshots_df = read_table(spark, data_dir, "post_snapshots")
    workspace = Workspace.scratch(spark, "delete")
    table = workspace.post_snapshots
    table.append(snapshots_df)
    affected_count = table.delete(F.col("createTime_web") == NO_CREATE_TIME)
    before_df = snapshots_df.groupBy("scrape_date").agg(
        F.count("*").alias("rows_before")
    )
    after_aggs = [
        F.count("*").alias("rows_after"),
        F.count_distinct("share_url").alias("posts_after"),
    ]
    after_df = table.read().groupBy("scrape_date").agg(*after_aggs)
    deleted_expr = F.col("rows_before") - F.col("rows_after")
    daily_counts_df, (deleted_count,) = materialize_measuring(
        merge_counts([before_df, after_df], ["scrape_date"]), sum_or_zero(deleted_expr)
    )
    if deleted_count != affected_count:
        raise RuntimeError(
            f"{affected_count} rows were to be deleted, but {deleted_count} are gone"
        )
    workspace.report(
        "deleted_rows",
        create_literal_df(spark, build_schema(affected_rows=LONG), [(affected_count,)]),
    )
    return daily_counts_df.select(
        "scrape_date",
        "rows_before",
        deleted_expr.alias("deleted"),
        "rows_after",
        "posts_after",
    )


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the raw capture files into an archive table, and return the verification results."""
    workspace = Workspace.scratch(spark, "archive")
    pack_files(workspace, read_table(spark, data_dir, "capture_files"))
    return verify_files(workspace).drop("error")


def restore_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and restore the raw capture files, and return metadata for each restored file."""
    workspace = Workspace.scratch(spark, "restore")
    pack_files(workspace, read_table(spark, data_dir, "capture_files"))
    return unpack_files(workspace, workspace.folder("restored"))


def size_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Sequence[tuple[int, int]] = BATCH_SETTINGS,
) -> DataFrame:
    """Assign captures to batches by their serialized JSON size, in `capture_id` order."""
    sizes_df = read_table_for_parsing(spark, data_dir, "captures").select(
        "capture_id",
        json_size(["scrape_date", "share_url", "data"]).alias("record_bytes"),
    )
    numbered_df = number_rows(sizes_df.distinct(), ["capture_id"])
    batched_dfs = [
        assign_batches(numbered_df, chunk_rows, batch_bytes).withColumn(
            "step", F.lit(chunk_rows)
        )
        for chunk_rows, batch_bytes in settings
    ]
    return reduce(DataFrame.union, batched_dfs).select(
        "step", "capture_id", "record_bytes", "batch"
    )
