"""Read files that contain one JSON record or an array of records, such as stored search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match, with_materialized_column
from cliptrail.functions.documents import canonical_json
from cliptrail.functions.json_values import Json, is_too_large, parse_json, parse_list
from cliptrail.functions.paths import depth, leading_folders
from cliptrail.operators.detection import (
    profile_keys,
    schema_from_key_profile,
    cast_records,
)
from cliptrail.operators.joins import join_skewed
from cliptrail.scratch import materialize
from cliptrail.sources.files import FileSource, raise_on_bad_files, read_text_files

FILE_PROBLEMS = ("bad_json", "not_records", "too_large")


def read_elements(
    files: FileSource,
    keep: Sequence[str] = ("path",),
    exact_numbers: bool = False,
    set_aside: bool = False,
) -> DataFrame:
    """Read one row per array element, with the variant `record` and its index `pos`.

    A top-level object is treated as a single-element array. `problem` is null for objects and
    `not_object` for other elements. A file without elements produces one row with a null `pos`,
    whose problem is `bad_json`, `not_records` or `empty_list`. A record over the variant size
    limit fails the job or, with `set_aside`, marks its file as `too_large`.
    """
    df = read_text_files(files).withColumn(
        "is_list", F.col("content").rlike(r"\A\s*+\[")
    )
    df = df.withColumn("single", F.when(~F.col("is_list"), F.col("content")))
    parsed_array = F.when(
        F.col("is_list"), parse_list(df, "content", exact_numbers, set_aside)
    )
    df = with_materialized_column(df, "listed", parsed_array)
    parsed_df, document = parse_json(df, "single", exact_numbers, set_aside)
    elements = F.when(document.is_object(), F.array(document.variant())).otherwise(
        F.col("listed")
    )
    record = Json(F.col("record"))
    problem = first_match(
        [
            (record.is_object(), None),
            (F.isnotnull("pos"), "not_object"),
            (F.isnotnull("fault"), F.col("fault")),
            (F.col("is_list"), "empty_list"),
        ],
        default="not_records",
    )
    error_code = F.when(is_too_large(F.col("content")), "too_large").otherwise(
        "bad_json"
    )
    return (
        parsed_df.withColumn(
            "fault", F.when(~document.readable() & F.isnull("listed"), error_code)
        )
        .select(
            *keep,
            "fault",
            "is_list",
            F.posexplode_outer(elements).alias("pos", "record")
        )
        .select(*keep, "pos", "record", problem.alias("problem"))
    )


def read_records(files: FileSource, exact_numbers: bool = False) -> DataFrame:
    """Return only the JSON objects from `read_elements`, as `path`, `pos` and `record`."""
    elements_df = read_elements(files, exact_numbers=exact_numbers)
    return elements_df.filter(F.isnull("problem")).drop("problem")


def read_hits(files: FileSource) -> DataFrame:
    """Read one row per search hit, plus one with only `path` and `problem` per unusable file."""
    hit = Json(F.col("record"))
    return (
        read_elements(files, set_aside=True)
        .filter(F.isnull("problem") | F.col("problem").isin(*FILE_PROBLEMS))
        .select(
            "path",
            "pos",
            hit.at("aweme_id").string().alias("aweme_id"),
            hit.at("share_url").string().alias("share_url"),
            hit.at("play_count").integer().alias("play_count"),
            "problem",
        )
    )


def normalize_embedded_json(df: DataFrame, key: str) -> DataFrame:
    """Add each record's `key` as a canonical JSON column, along with a `valid` flag.

    Strings must contain JSON; other values are used as is, and missing values become JSON null.
    A valid value whose canonical form is too long to serialize is null.
    """
    embedded = F.coalesce(Json(F.col("record")).at(key).text(), F.lit("null"))
    embedded_df = with_materialized_column(df, "embedded", embedded)
    parsed_df, document = parse_json(embedded_df, "embedded", exact_numbers=True)
    compact = F.col("compact")
    return with_materialized_column(parsed_df, "compact", document.source()).select(
        *df.columns,
        compact.isNotNull().alias("valid"),
        canonical_json(compact).alias(key)
    )


def read_json_table(files: FileSource) -> DataFrame:
    """Read all records as one table with an inferred schema. Any bad file raises `BadFileError`."""
    elements_df = materialize(read_elements(files))
    raise_on_bad_files(
        elements_df.filter(F.col("problem") != "empty_list"),
        "not a record or a list of them",
    )
    valid_df = elements_df.filter(F.isnull("problem"))
    return cast_records(
        valid_df, schema_from_key_profile(profile_keys(valid_df).toLocalIterator())
    )


def read_prefixes_strictly(
    files: FileSource, prefix_depth: int
) -> tuple[DataFrame, DataFrame]:
    """Read the files under each prefix as one table; a bad file invalidates only its own prefix.

    Returns a report with one row per prefix, and the records of the valid prefixes. Each record is
    a `cells` map from column name to a variant that preserves the value's type. Missing columns
    read as null.
    """
    path = F.col("path")
    elements_df = materialize(
        read_elements(read_text_files(files, depth(path) >= prefix_depth)).select(
            leading_folders(path, prefix_depth).alias("prefix"),
            "path",
            "pos",
            "problem",
            Json(F.col("record")).fields().alias("cells"),
        )
    )
    column_stats = (
        elements_df.select("prefix", F.explode("cells"))
        .groupBy("prefix", "key")
        .agg(F.count_if(~F.is_variant_null("value")).alias("filled"))
        .groupBy("prefix")
        .agg(
            F.sort_array(F.collect_list("key")).alias("names"),
            F.sum("filled").alias("filled"),
        )
    )
    prefix_stats = materialize(
        elements_df.groupBy("prefix")
        .agg(
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("files"),
            F.min(F.when(F.col("problem") != "empty_list", path)).alias(
                "first_bad_path"
            ),
            F.count("cells").alias("records"),
        )
        .join(column_stats, "prefix", "left")
        .withColumns(
            {"names": F.coalesce("names", F.array()), "ok": F.isnull("first_bad_path")}
        )
        .fillna({"filled": 0})
    )
    is_valid = F.col("ok")
    report_df = prefix_stats.select(
        "prefix",
        "files",
        is_valid,
        "first_bad_path",
        F.when(is_valid, F.col("records")).alias("records"),
        F.when(is_valid, F.array_join("names", ",")).alias("column_names"),
        F.when(is_valid, F.col("records") * F.size("names") - F.col("filled")).alias(
            "null_cells"
        ),
    )
    records_df = elements_df.filter(F.isnull("problem")).drop("problem")
    return report_df, join_skewed(
        records_df, prefix_stats.filter(is_valid).select("prefix"), ["prefix"], "semi"
    )
