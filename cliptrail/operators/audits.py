"""Data quality reports on captures and loaded records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.functions import payloads
from cliptrail.functions.binding import first_match
from cliptrail.functions.dates import day_folder, week_label, week_start, week_table
from cliptrail.functions.json_values import Json, parse_json
from cliptrail.functions.text import counter
from cliptrail.operators.frames import merge_counts, sum_or_zero
from cliptrail.operators.posts import (
    CAPTURE_KEY,
    WRITE_ORDER,
    flatten_captures,
    get_latest_captures,
)
from cliptrail.operators.worklist import (
    build_config_lookup,
    get_worklist_urls,
    mark_captured,
)
from cliptrail.schemas import COUNTER_COLUMNS, ITEM, POST_RECORD
from cliptrail.scratch import materialize

CAPTURE_CLASSES = ("unreadable", "gated", "unavailable", "other")


def classify_captures(captures: DataFrame) -> DataFrame:
    """Label the latest capture per day and post with the first match in `CAPTURE_CLASSES`."""
    parsed, payload = parse_json(captures, "data")
    label = first_match(
        [
            (~payload.readable(), "unreadable"),
            (payloads.is_gated(payload), "gated"),
            (payloads.is_unavailable(payload), "unavailable"),
        ],
        default="other",
    )
    return _evaluate_latest_captures(parsed, label=label)


def count_capture_classes(captures: DataFrame) -> DataFrame:
    """Count each day's posts by the class of their latest capture."""
    counts = [
        F.count_if(F.col("label") == name).alias(name) for name in CAPTURE_CLASSES
    ]
    return (
        classify_captures(captures)
        .groupBy("scrape_date")
        .agg(F.count("*").alias("total"), *counts)
    )


def find_unavailable(captures: DataFrame) -> DataFrame:
    """Return posts reported removed or hidden in their latest daily capture, with their status."""
    parsed, payload = parse_json(captures, "data", exact_numbers=True)
    detail = payload.at(*payloads.VIDEO_DETAIL)
    status = F.struct(
        "share_url",
        detail.at(payloads.STATUS_CODE).text().alias("status_code"),
        detail.at(payloads.STATUS_MESSAGE).text().alias("status_msg"),
    )
    return (
        _evaluate_latest_captures(
            parsed, notice=F.when(payloads.is_unavailable(payload), status)
        )
        .filter(F.col("notice").isNotNull())
        .select(*CAPTURE_KEY, "notice.*")
    )


def id_problem() -> Column:
    """Return the reason a record's URL does not contain its id, or null if it does.

    A null id is matched as the string "None".
    """
    url = F.col("share_url")
    post_id = F.col("aweme_id")
    id_matches = url.contains(F.coalesce(post_id, F.lit("None")))
    cases = [
        (url.isNull(), "null_url"),
        (id_matches, None),
        (post_id.isNull(), "null_id"),
    ]
    return first_match(cases, "mismatch")


def find_id_mismatches(snapshots: DataFrame) -> DataFrame:
    """Return the records flagged by `id_problem`, with the cause in `reason`."""
    reasons = snapshots.select(
        "scrape_date", "share_url", "aweme_id", id_problem().alias("reason")
    )
    return reasons.filter(F.isnotnull("reason"))


def reconcile_runs(config: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each day's labels and per-stage counts, from scheduled URLs to distinct records."""
    url_counts = (
        mark_captured(get_worklist_urls(config), captures)
        .groupBy(F.col("job_date").alias("run_date"))
        .agg(
            F.count("*").alias("urls"),
            F.count_if("captured").alias("processed"),
            F.count_if(~F.col("captured")).alias("pending"),
        )
    )
    # Day and URL determine a record's config columns, so counting distinct records needs no join.
    is_valid = F.col("fit")
    record_counts = (
        flatten_captures(captures)
        .groupBy(
            "scrape_date", F.isnull("reason").alias("fit"), "share_url", *ITEM.names
        )
        .count()
        .groupBy(F.col("scrape_date").alias("run_date"))
        .agg(
            F.sum("count").alias("captured"),
            F.sum(F.when(~is_valid, F.col("count"))).alias("quarantined"),
            F.sum(F.when(is_valid, F.col("count"))).alias("records"),
            F.count_if(is_valid).alias("distinct_records"),
        )
    )
    job_dates = config.select(F.col("job_date").alias("run_date")).dropna()
    counts = merge_counts([url_counts, record_counts, job_dates], ["run_date"])
    day = F.col("run_date")
    return counts.select(
        day,
        week_label(day).alias("period_web"),
        week_table(day).alias("week_table"),
        day_folder(day).alias("folder"),
        *counts.columns[1:],
    )


def measure_coverage(config: DataFrame, captures: DataFrame) -> DataFrame:
    """Count visits that were due, recorded and had a play count, by cohort, region and type."""
    recorded = (
        flatten_captures(captures, columns=["stats_playCount"])
        .filter(F.isnull("reason"))
        .groupBy(F.col("scrape_date").alias("job_date"), "share_url")
        .agg(
            F.bool_or(counter(F.col("stats_playCount")).isNotNull()).alias("has_plays")
        )
    )
    return (
        build_config_lookup(config)
        .join(recorded, ["job_date", "share_url"], "left")
        .groupBy("period", "region", "rescrape_3d", "rescrape_7d")
        .agg(
            F.count("*").alias("due"),
            F.count("has_plays").alias("recorded"),
            F.count_if("has_plays").alias("measured"),
        )
        .withColumn("coverage", F.col("measured") / F.col("due"))
    )


def item_key_census(captures: DataFrame) -> DataFrame:
    """Count items by day, top-level key and value type."""
    parsed, payload = parse_json(captures, "data")
    video = payload.at(*payloads.VIDEO_ITEM)
    photo = payload.at(*payloads.PHOTO_ITEM)
    fields = F.when(F.array_size(video.keys()) > 0, video.fields()).otherwise(
        photo.fields()
    )
    field_types = F.transform_values(fields, lambda _, value: Json(value).kind())
    key_counts = materialize(
        _evaluate_latest_captures(parsed, shape=field_types)
        .select(
            "scrape_date", F.posexplode("shape").alias("pos", "item_key", "value_type")
        )
        .groupBy("scrape_date", "item_key", "value_type")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("pos") == 0).alias("first_keys"),
        )
    )
    # Every item has exactly one first key, so the totals (one row per day) need no second scan.
    totals = key_counts.groupBy("scrape_date").agg(F.sum("first_keys").alias("total"))
    key_window = Window.partitionBy("item_key", "value_type")
    return key_counts.join(F.broadcast(totals), "scrape_date").select(
        "scrape_date",
        "item_key",
        "value_type",
        "items",
        (F.col("items") / F.col("total")).alias("share"),
        F.min("scrape_date").over(key_window).alias("first_date"),
        F.max("scrape_date").over(key_window).alias("last_date"),
    )


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Count nulls, empty strings, distinct values and malformed counters per week and column."""
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    is_counter = F.col("column_name").isin(*COUNTER_COLUMNS)
    malformed_count = count_rows_where(
        is_counter & value.isNotNull() & counter(value).isNull()
    )
    string_columns = [F.col(name).cast("string") for name in POST_RECORD.names]
    return (
        snapshots.select(
            week_start(F.col("scrape_date")).alias("week"), *string_columns
        )
        .unpivot("week", POST_RECORD.names, "column_name", "value")
        .groupBy("week", "column_name", "value")
        .count()
        .groupBy("week", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("nulls"),
            count_rows_where(value == "").alias("empties"),
            F.count(value).alias("distinct_values"),
            F.when(is_counter, malformed_count).alias("bad_counters"),
        )
    )


def describe_loaded_days(snapshots: DataFrame) -> DataFrame:
    """Summarize each loaded day: rows, posts, rows missing a config or item, and total plays."""
    return snapshots.groupBy("scrape_date").agg(
        week_table(F.col("scrape_date")).alias("week_table"),
        F.count("*").alias("row_count"),
        F.count_distinct("share_url").alias("posts"),
        F.count_if(F.isnull("job_date")).alias("unmatched"),
        F.count_if(F.col("createTime_web") == payloads.NO_CREATE_TIME).alias(
            "without_item"
        ),
        sum_or_zero(counter(F.col("stats_playCount"))).alias("plays"),
    )


def _evaluate_latest_captures(parsed: DataFrame, **expressions: Column) -> DataFrame:
    columns = [expression.alias(name) for name, expression in expressions.items()]
    return get_latest_captures(parsed.select(*CAPTURE_KEY, *WRITE_ORDER, *columns))
