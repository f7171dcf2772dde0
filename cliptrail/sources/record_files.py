"""Read flat post records staged for loading: <root>/<Monday>/<day>/.../<name>.json.

Also reads the transform's JSON Lines output: <root>/week_table=<week>/scrape_date=<day>/<name>.json.
Spark scans those files line by line, so a large file can be split across tasks.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cliptrail.functions.blobs import try_decode_utf8
from cliptrail.functions.dates import parse_padded_date
from cliptrail.functions.json_values import Json
from cliptrail.functions.paths import segment
from cliptrail.functions.urls import percent_decode
from cliptrail.operators.frames import enforce_schema
from cliptrail.schemas import BOOLEAN, FLAG, POST_RECORD, POST_SNAPSHOTS
from cliptrail.sources.files import FileSource, read_text_files
from cliptrail.sources.json_files import read_elements
from cliptrail.storage import Location, escape_glob_path

_WEEK, _DAY = "week_table=", "scrape_date="
_TABLE_ENTRY_PATTERN = re.compile(
    rf"(?s){_WEEK}.*|_SUCCESS|_buckets(\.\d+)?|_staged|_temporary"
)


def read_record_files(files: FileSource, strays: bool = False) -> DataFrame:
    """Read all record file entries as `path`, `scrape_date`, `problem` and the 36 typed columns.

    `problem` is null for a valid record, `empty_record` for {}, and otherwise as in
    `read_elements`. With `strays`, .json files outside a day folder are reported as
    `no_day_folder`.
    """
    path = F.col("path")
    scrape_date = parse_padded_date(F.regexp_replace(segment(path, 3), f"^{_DAY}", ""))
    predicate = path.endswith(".json") & (scrape_date.isNotNull() | F.lit(strays))
    docs_df = (
        _scan_folder(files, predicate)
        if isinstance(files, str)
        else _split_record_files(files, predicate)
    )
    dated_df = docs_df.withColumns(
        {
            "scrape_date": scrape_date,
            "content": F.when(scrape_date.isNotNull(), F.col("content")),
        }
    )
    record = Json(F.col("record"))

    def extract_field(field: StructField) -> Column:
        value = record.at(field.name)
        if field.dataType == BOOLEAN:
            return value.boolean()
        if field.dataType == FLAG:
            return F.coalesce(value.string(), value.integer().cast("string"))
        return value.text()

    path_error = F.when(F.isnull("scrape_date"), "no_day_folder")
    elements_df = read_elements(
        dated_df, ["path", "scrape_date"], exact_numbers=True, set_aside=True
    )
    entries_df = elements_df.select(
        "path",
        "scrape_date",
        F.coalesce(
            path_error, "problem", F.when(record.is_empty(), "empty_record")
        ).alias("problem"),
        *[extract_field(field).alias(field.name) for field in POST_RECORD],
    )
    return enforce_schema(
        entries_df, POST_RECORD, keep=["path", "scrape_date", "problem"]
    )


def filter_valid_records(entries_df: DataFrame) -> DataFrame:
    """Return the valid records from `read_record_files`, including duplicates."""
    return entries_df.filter(F.isnull("problem")).select(*POST_SNAPSHOTS.names)


def build_file_report(entries_df: DataFrame) -> DataFrame:
    """Count `records` and `empty_records` per file, with a `problem` if anything was skipped."""
    return entries_df.groupBy("scrape_date", "path").agg(
        F.count_if(F.isnull("problem")).alias("records"),
        F.count_if(F.col("problem") == "empty_record").alias("empty_records"),
        F.min("problem").alias("problem"),
    )


def _split_record_files(files: FileSource, predicate: Column) -> DataFrame:
    """Return (path, content) rows: one per line for transform output, otherwise one per file."""
    content = F.col("content")
    is_jsonl = segment(F.col("path"), 3).startswith(_DAY) & content.isNotNull()
    docs = F.when(is_jsonl, F.array_remove(F.split(content, "\n"), "")).otherwise(
        F.array(content)
    )
    return read_text_files(files, predicate).select(
        "path", F.explode(docs).alias("content")
    )


def _scan_folder(folder: str, predicate: Column) -> DataFrame:
    """Like `_split_record_files` for a folder, but stream the transform's output line by line."""
    spark = SparkSession.active()
    root = Location(spark, Location(spark, folder).qualified())
    if not root.children(_WEEK):
        return _split_record_files(folder, predicate)
    file_path = percent_decode(F.col("_metadata.file_path"))
    path = F.concat(
        F.lit(f"{root.name}/{_WEEK}"), F.substring_index(file_path, f"/{_WEEK}", -1)
    )
    lines_df = (
        spark.read.options(lineSep="\n", recursiveFileLookup=True)
        .text(f"{escape_glob_path(root.path)}/{_WEEK}*")
        .filter(F.octet_length("value") > 0)
        .select(path.alias("path"), try_decode_utf8(F.col("value")).alias("content"))
        .filter(predicate)
    )
    if all(_TABLE_ENTRY_PATTERN.fullmatch(entry.name) for entry in root.children()):
        return lines_df
    return lines_df.union(
        _split_record_files(
            folder, predicate & ~segment(F.col("path"), 2).startswith(_WEEK)
        )
    )
