"""Read daily folders with one JSON capture per post: <root>/<Monday>/<day>/<post id>.json."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions import paths
from cliptrail.functions.binding import first_match, with_materialized_column
from cliptrail.functions.blobs import try_decode_utf8
from cliptrail.functions.json_text import extract_member_text
from cliptrail.functions.json_values import Json, is_too_large, parse_json
from cliptrail.sources.files import FileSource, read_binary_files

CAPTURE_FILE_SUFFIX = ".json"
UNOPENED = "unopened"


def parse_capture_files(files: FileSource) -> tuple[DataFrame, Json]:
    """Parse capture files and return a DataFrame and an accessor for the JSON payload.

    Adds `scrape_date`, `post_id`, `status` and `share_url`. The status is ok, empty, unreadable,
    not_object, too_large (valid JSON over the variant size limit) or `UNOPENED` (null content).
    A bad file never fails the scan. Subfolders and other file extensions are ignored.
    """
    path = F.col("path")
    name = paths.file_name(path)
    candidates_df = (
        read_binary_files(
            files, path.endswith(CAPTURE_FILE_SUFFIX) & (paths.depth(path) == 3)
        )
        .withColumn("scrape_date", paths.parse_folder_day(path))
        .filter(F.col("scrape_date").isNotNull())
        .withColumn("text", try_decode_utf8(F.col("content")))
    )
    parsed_df, document = parse_json(
        candidates_df, "text", exact_numbers=True, set_aside=True
    )
    parse_error = F.when(is_too_large(F.col("text")), "too_large").otherwise(
        "unreadable"
    )
    status = first_match(
        [
            (F.isnull("content"), UNOPENED),
            (~document.readable() & (F.length("content") > 0), parse_error),
            (document.is_empty(), "empty"),
            (~document.is_object(), "not_object"),
        ],
        default="ok",
    )
    captures_df = parsed_df.withColumns(
        {
            "post_id": F.left(name, F.length(name) - len(CAPTURE_FILE_SUFFIX)),
            "status": status,
            "share_url": document.at("share_url").string(),
        }
    )
    return captures_df, document.at("data")


def read_capture_files(files: FileSource) -> DataFrame:
    """Run `parse_capture_files` and add the raw payload text as `data`, or null if absent."""
    parsed_df, payload = parse_capture_files(files)
    payload_text = F.when(payload.exists(), extract_member_text(F.col("text"), "data"))
    return with_materialized_column(parsed_df, "data", payload_text).select(
        "path",
        "scrape_date",
        "post_id",
        "status",
        "share_url",
        F.nullif("data", F.lit("null")).alias("data"),
        "modified_at",
    )


def to_captures(files_df: DataFrame) -> DataFrame:
    """Convert valid `read_capture_files` rows to captures, using `modified_at` as `stored_at`."""
    return files_df.filter(F.col("status") == "ok").withColumns(
        {
            "capture_id": F.xxhash64("path", "modified_at"),
            "stored_at": F.col("modified_at"),
        }
    )
