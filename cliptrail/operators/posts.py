"""Transform stored captures into flat post records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match, with_materialized_column
from cliptrail.functions.dates import week_label
from cliptrail.functions.json_values import Json, parse_json
from cliptrail.functions.payloads import (
    item_columns,
    first_malformed_field,
    resolve_item,
)
from cliptrail.operators.joins import join_skewed
from cliptrail.operators.ordering import last_per_key
from cliptrail.operators.worklist import build_config_lookup
from cliptrail.schemas import CAPTURES, CONFIG_COLUMNS, ITEM

CAPTURE_KEY = ["scrape_date", "post_id"]
WRITE_ORDER = ["stored_at", "capture_id"]


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture for each date and post.

    Callers should extract the fields they need first to avoid shuffling full payloads.
    """
    return last_per_key(captures, CAPTURE_KEY, WRITE_ORDER)


def drop_stale_writes(
    writes: DataFrame, stored: DataFrame, repeats: bool = True
) -> DataFrame:
    """Drop writes older than the stored capture, and already stored writes unless `repeats`."""
    existing = stored.select(
        *(F.col(name).alias(f"_{name}") for name in [*CAPTURE_KEY, *WRITE_ORDER])
    )
    same_post = [F.col(name) == F.col(f"_{name}") for name in CAPTURE_KEY]
    existing_order = F.struct(*(F.col(f"_{name}").alias(name) for name in WRITE_ORDER))
    incoming_order = F.struct(*WRITE_ORDER)
    is_stale = (
        incoming_order < existing_order if repeats else incoming_order <= existing_order
    )
    return writes.join(existing, [*same_post, is_stale], "left_anti")


def flatten_payloads(df: DataFrame, payload: Json, keep: Sequence[str]) -> DataFrame:
    """Return the `keep` and item columns, with `reason` and `field` set for invalid payloads.

    The reason is `unreadable` for invalid JSON, `bad_item` for an item that is not an object and
    `bad_field` for a malformed nested object. A payload with no item is valid: the post was
    fetched but no longer exists.
    """
    item = Json(F.col("_item"))
    reason = first_match(
        [
            (~payload.readable(), "unreadable"),
            (item.exists() & ~item.is_object(), "bad_item"),
            (F.col("field").isNotNull(), "bad_field"),
        ]
    )
    columns = [column.alias(name) for name, column in item_columns(item).items()]
    return (
        with_materialized_column(df, "_item", resolve_item(payload))
        .withColumn("field", first_malformed_field(item))
        .select(*keep, reason.alias("reason"), "field", *columns)
    )


def flatten_captures(
    captures: DataFrame, columns: Sequence[str] = tuple(ITEM.names)
) -> DataFrame:
    """Flatten the latest capture for each date and post. Only invalid captures keep their `data`.

    Spark cannot prune columns through the deduplication, so pass only the item `columns` you need.
    """
    parsed, payload = parse_json(captures, "data", exact_numbers=bool(columns))
    return get_latest_captures(
        flatten_payloads(parsed, payload, keep=CAPTURES.names)
        .withColumn("data", F.when(F.isnotnull("reason"), F.col("data")))
        .select(*CAPTURES.names, "reason", "field", *columns)
    )


def enrich_with_config(posts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add `period_web` and the config columns from a lookup unique on scrape_date and share_url."""
    join_keys = ["scrape_date", "share_url"]
    return join_skewed(
        posts, lookup.select(*join_keys, *CONFIG_COLUMNS), join_keys, "left"
    ).withColumn("period_web", week_label(F.col("scrape_date")))


def transform(captures: DataFrame, config: DataFrame) -> DataFrame:
    """Return one record per date and post, with a `reason` if its latest capture is invalid."""
    lookup = build_config_lookup(config).withColumn("scrape_date", F.col("job_date"))
    return enrich_with_config(flatten_captures(captures), lookup)


def extract_paths(
    captures: DataFrame,
    paths: Mapping[str, Sequence[str | int]],
    default: str | None = None,
) -> DataFrame:
    """Return one row per capture_id, with a string column per JSON path of keys and array indices.

    A path that does not exist yields `default`. A JSON null or an empty path yields null.
    """
    parsed, payload = parse_json(captures, "data", exact_numbers=True)
    columns = []
    for name, path in paths.items():
        value = payload.at(*path)
        extracted = F.coalesce(value.text(), F.when(~value.exists(), default))
        columns.append((extracted if path else F.lit(None).cast("string")).alias(name))
    return parsed.select("capture_id", *columns).distinct()
