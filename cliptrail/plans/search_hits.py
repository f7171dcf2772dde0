"""Load stored search results into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.functions.json_values import Json
from cliptrail.operators.detection import profile_keys, cast_records
from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import materialize
from cliptrail.sinks.wide_table import ROW_ID, WideTable
from cliptrail.sources.files import FileSource, raise_on_bad_files
from cliptrail.sources.json_files import normalize_embedded_json, read_records


def load_hits(
    workspace: Workspace, files: FileSource, schema: StructType | None = None
) -> DataFrame:
    """Overwrite `search_hits` with all records, using `schema` or inferring one from every record.

    An inferred schema has a typed column for every key; see `hit_table`. Returns a profile of the
    record keys: column_name, data_type, filled and nulls.
    """
    row_id = F.monotonically_increasing_id().alias(ROW_ID)
    records = materialize(read_records(files).select(row_id, "record"))
    key_profile = materialize(profile_keys(records))
    table = hit_table(workspace)
    if schema:
        cast_records(records, schema).write.parquet(table.path, "overwrite")
    else:
        table.write(records, key_profile)
    return key_profile.select("column_name", "data_type", "filled", "nulls")


def hit_table(workspace: Workspace) -> WideTable:
    """Return the table of search hits loaded with an inferred schema."""
    return WideTable(workspace.spark, workspace.folder("search_hits"))


def load_hits_with_images(
    workspace: Workspace, files: FileSource, strict: bool = False
) -> DataFrame:
    """Overwrite `search_hit_images` with the hits whose `images` is valid JSON, in canonical form.

    Hits whose `images` is invalid or too long to serialize go to the `invalid_images` report or, if
    `strict`, fail the load before any write. Returns path, pos, `valid` and `images` for every hit.
    """
    hits = materialize(
        normalize_embedded_json(read_records(files, exact_numbers=True), "images")
    )
    invalid_hits = hits.filter(F.isnull("images"))
    if strict:
        raise_on_bad_files(
            invalid_hits, "a hit's images are not valid JSON, or too long to print"
        )
    raw_images = Json(F.col("record")).at("images").text().alias("images")
    workspace.report(
        "invalid_images", invalid_hits.select("path", "pos", "valid", raw_images)
    )
    hit_json = Json(F.col("record")).source().alias("hit")
    valid_hits = hits.filter(F.isnotnull("images")).select(
        "path", "pos", hit_json, "images"
    )
    valid_hits.write.parquet(workspace.folder("search_hit_images"), "overwrite")
    return hits.drop("record")
