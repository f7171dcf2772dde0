"""File exports for downstream consumers: worklists, text logs and date-partitioned datasets."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.functions.documents import yaml_quote
from cliptrail.functions.paths import segment
from cliptrail.sinks.formats import get_format_options
from cliptrail.storage import Location, StagingFolder

DATASET_FORMATS = ("json", "parquet")

# Worklists are read back one whole file at a time, so keep the files small.
ROWS_PER_FILE = 100_000

_MAX_CONCURRENT_FOLDERS = 8


def write_config(worklist_df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with config_<n>.tsv files, preserving the input's sort order."""
    options = {
        **get_format_options("csv"),
        "sep": "\t",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    worklist_df.write.save(folder, "csv", "overwrite", **options)
    _rename_part_files(Location(worklist_df.sparkSession, folder), "config", ".tsv")


def write_url_list(worklist_df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with share_urls_<n>.yaml URL block sequences, preserving sort order."""
    entries_df = worklist_df.filter(F.isnotnull("share_url")).select(
        F.concat(F.lit("- "), yaml_quote(F.col("share_url")))
    )
    entries_df.write.save(folder, "text", "overwrite", maxRecordsPerFile=ROWS_PER_FILE)
    _rename_part_files(
        Location(worklist_df.sparkSession, folder), "share_urls", ".yaml"
    )


def append_lines(df: DataFrame, column: str, folder: str) -> None:
    """Append a column's non-null values to a text dataset, replacing line breaks with spaces."""
    lines_df = df.filter(F.isnotnull(column)).select(F.translate(column, "\r\n", "  "))
    lines_df.write.mode("append").text(folder)


def write_dataset(
    df: DataFrame,
    prefix: str,
    format: str = "json",
    date_column: str | None = None,
    name: str = "undated",
) -> None:
    """Write `df` under <prefix>/<yyyy-MM-dd>/, overwriting only the dates it contains.

    Rows with a null date, or all rows if `date_column` is omitted, overwrite <prefix>/<name>/.
    """
    spark = df.sparkSession
    options = get_format_options(format, DATASET_FORMATS)
    root = Location(spark, prefix)
    if date_column is None:
        df.write.save((root / name).path, format, "overwrite", **options)
        return

    # Spark always names partition directories column=value, so stage them and then move them.
    staging_dir = StagingFolder.inside(root / "_staged")
    partition_value = F.coalesce(
        F.col(date_column).cast("date").cast("string"), F.lit(name)
    )
    partitioned_df = df.withColumn("date_folder", partition_value).hint(
        "rebalance", "date_folder"
    )
    partitioned_df.write.save(
        staging_dir.path, format, partitionBy="date_folder", **options
    )

    @inheritable_thread_target(spark)
    def publish_partition(source_dir: Location) -> None:
        target_dir = root / source_dir.name.partition("=")[2]
        if target_dir.exists():
            staged_df = spark.read.load(source_dir.path, format, df.schema, **options)
            staged_df.write.save(target_dir.path, format, "overwrite", **options)
        else:
            source_dir.rename(target_dir)

    with ThreadPoolExecutor(_MAX_CONCURRENT_FOLDERS) as pool:
        list(pool.map(publish_partition, staging_dir.children("date_folder=")))
    staging_dir.discard()


def read_dataset(
    spark: SparkSession, prefix: str, format: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_dataset`, adding each row's source directory name as `folder`."""
    options = get_format_options(format, DATASET_FORMATS)
    df = spark.read.load(prefix, format, schema, recursiveFileLookup=True, **options)
    return df.withColumn("folder", segment(F.col("_metadata.file_path"), -2))


def _rename_part_files(folder: Location, stem: str, extension: str) -> None:
    """Rename Spark's part files to the names consumers expect, preserving their order."""
    for part_file in folder.children("part-"):
        task_id, *_, file_index = part_file.name.partition(".")[0].split("-")[1:]
        part_file.rename(
            folder
            / f"{stem}_{task_id:0>7}_{file_index.removeprefix('c'):0>4}{extension}"
        )
