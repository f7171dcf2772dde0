"""Queries over an object store listing (path, length, modified_at)."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions import paths
from cliptrail.functions.dates import parse_date, utc_timestamp_literal
from cliptrail.functions.json_values import parse_json
from cliptrail.operators.frames import sum_or_zero
from cliptrail.operators.ordering import number_rows
from cliptrail.scratch import broadcast_if_small

# A dataset is stored at <bucket>/<area>/<dataset>/, with its folders directly below.
DATASET_DEPTH = 3


def filter_by_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the objects whose path starts with the string `prefix`, numbered in listing order."""
    path = F.col("path")
    return number_rows(objects.filter(path.startswith(prefix)), ["path"]).select(
        "path",
        "pos",
        paths.file_name(path).alias("name"),
        paths.is_marker(path).alias("is_marker"),
        paths.embedded_date(path).alias("name_date"),
        "length",
        "modified_at",
    )


def find_expired_files(
    objects: DataFrame, now: datetime, retention: timedelta
) -> DataFrame:
    """Return files last modified before `now - retention`, with their age. Nothing is deleted."""
    modified = F.col("modified_at")
    age = F.extract(F.lit("day"), utc_timestamp_literal(now) - modified)
    return objects.filter(
        (modified < utc_timestamp_literal(now) - F.lit(retention))
        & ~paths.is_marker(F.col("path"))
    ).select("path", "length", "modified_at", age.alias("age_days"))


def get_latest_date_folders(
    objects: DataFrame, depth: int = DATASET_DEPTH
) -> DataFrame:
    """Return each dataset's latest valid date among its objects' immediate parent folder names."""
    parent = paths.segment(F.col("path"), -2)
    return (
        _with_prefix(objects, depth)
        .groupBy("prefix", parent.alias("parent"))
        .count()
        .withColumn(
            "dated", F.when(parse_date(F.col("parent")).isNotNull(), F.col("parent"))
        )
        .groupBy("prefix")
        .agg(F.sum("count").alias("objects"), F.max("dated").alias("latest_folder"))
    )


def find_folders_in_range(
    objects: DataFrame,
    start: str,
    end: str,
    min_name: str = "",
    depth: int = DATASET_DEPTH,
) -> DataFrame:
    """Return each dataset's folders with an embedded date in [`start`, `end`], numbered in order.

    Folder names must also sort at or after `min_name`. All comparisons are lexicographic.
    """
    path, child = F.col("path"), F.col("child")
    folders = (
        _with_prefix(objects, depth)
        .filter(paths.depth(path) > depth)
        .select("prefix", paths.segment(path, depth + 1).alias("child"))
        .distinct()
        .filter(paths.embedded_date(child).between(start, end) & (child >= min_name))
        .select(
            "prefix",
            F.concat("prefix", child, F.lit("/")).alias("folder_path"),
            paths.embedded_date(child).alias("folder_date"),
        )
    )
    numbered = number_rows(folders, ["folder_path"], within=["prefix"])
    return numbered.withColumn("pos", F.col("pos").cast("int"))


def find_folders_to_copy(
    objects: DataFrame, source: str, target: str, since: str = ""
) -> DataFrame:
    """Return the <dataset>/<folder>/ pairs that exist under the `source` prefix but not `target`.

    Only folders whose name sorts at or after `since` are included, with object and byte counts.
    """
    path = F.col("path")
    in_source = path.startswith(source)
    relative_path = F.substr(
        path, F.when(in_source, len(source)).otherwise(len(target)) + 1
    )
    size = F.when(~paths.is_marker(path), F.col("length"))
    missing = (
        objects.filter(in_source | path.startswith(target))
        .filter(paths.depth(relative_path) >= 2)
        .groupBy(
            paths.segment(relative_path, 1).alias("dataset"),
            F.concat(paths.segment(relative_path, 2), F.lit("/")).alias("folder"),
        )
        .agg(
            F.bool_and(in_source).alias("only_in_source"),
            F.count(size).alias("objects"),
            sum_or_zero(size).alias("bytes"),
        )
        .filter(F.col("only_in_source") & (F.col("folder") >= since))
    )
    return number_rows(missing, ["folder"], within=["dataset"]).select(
        "dataset", "folder", F.col("pos").cast("int"), "objects", "bytes"
    )


def get_last_documents(files: DataFrame, depth: int) -> DataFrame:
    """Return the last file under each prefix of `depth` folders, with its content if valid JSON.

    Files are selected by path alone, and only the selected files are parsed.
    """
    last_paths = (
        _with_prefix(files, depth)
        .groupBy("prefix")
        .agg(F.count("*").alias("objects"), F.max("path").alias("path"))
    )
    parsed, document = parse_json(
        files.join(broadcast_if_small(last_paths), "path"), "content"
    )
    is_valid = document.readable()
    return parsed.select(
        "prefix",
        "objects",
        "path",
        is_valid.alias("valid"),
        F.when(is_valid, F.col("content")).alias("content"),
    )


def _with_prefix(objects: DataFrame, depth: int) -> DataFrame:
    path = F.col("path")
    return objects.filter(paths.depth(path) >= depth).withColumn(
        "prefix", paths.leading_folders(path, depth)
    )
