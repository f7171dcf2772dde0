"""Transform captures into flat records and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.blobs import row_hash
from cliptrail.functions.dates import is_in_days
from cliptrail.operators.posts import (
    CAPTURE_KEY,
    enrich_with_config,
    flatten_captures,
    flatten_payloads,
    transform,
    drop_stale_writes,
)
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import POST_RECORD
from cliptrail.scratch import materialize
from cliptrail.sinks.day_table import Days, collect_distinct_dates
from cliptrail.sources.capture_files import parse_capture_files
from cliptrail.sources.config_files import read_config_lookup
from cliptrail.sources.files import FileSource


def store_records(
    workspace: Workspace,
    captures: DataFrame,
    config: DataFrame,
    days: Days | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """Upsert captures into `records` and `quarantine`, and return the affected days' records.

    A post's latest capture determines its target table, regardless of arrival order or batching.
    Reprocessing a capture replaces its record using the current config.
    Pass `days` if the capture dates are already known. When reprocessing whole days, set
    `only_changes` to compare against the stored rows and write only those that differ.
    """
    records = workspace.records
    quarantine = workspace.quarantine
    days = collect_distinct_dates(captures) if days is None else set(days)
    posts = transform(captures, config.filter(is_in_days("job_date", days)))
    overlapping_tables = [
        table for table in (records, quarantine) if days & table.days()
    ]
    for table in overlapping_tables:
        posts = drop_stale_writes(posts, table.read(days))
    posts = materialize(posts)
    for table, row_filter in [
        (quarantine, F.isnotnull("reason")),
        (records, F.isnull("reason")),
    ]:
        compare = only_changes and table in overlapping_tables
        changed = (
            materialize(_find_changed_posts(posts, row_filter, table.read(days)))
            if compare
            else posts
        )
        table.upsert(changed.filter(row_filter), CAPTURE_KEY, days, replacing=changed)
    return records.read(days).select(*CAPTURE_KEY, *POST_RECORD.names)


def quarantine_invalid_captures(workspace: Workspace, captures: DataFrame) -> DataFrame:
    """Validate whole days of captures without building records; return those days' quarantined rows."""
    days = collect_distinct_dates(captures)
    invalid = flatten_captures(captures, columns=[]).filter(F.isnotnull("reason"))
    workspace.quarantine.replace_days(invalid, days)
    return workspace.quarantine.read(days)


def transform_folders(
    workspace: Workspace, capture_files: FileSource, config_files: FileSource
) -> DataFrame:
    """Transform daily capture folders into `flat_records` and return the new records.

    Config values remain strings until the load step. The `skipped_captures` report lists files that
    produce no record, and `written_records` counts the rest by day. A rerun replaces the records
    of the posts it reads.
    """
    parsed, payload = parse_capture_files(capture_files)
    flattened = flatten_payloads(
        parsed, payload, keep=["path", *CAPTURE_KEY, "status", "share_url"]
    )
    reason = F.coalesce(F.nullif("status", F.lit("ok")), "reason")
    posts = materialize(
        enrich_with_config(
            flattened.withColumn("reason", reason), read_config_lookup(config_files)
        )
    )
    skipped = posts.filter(F.isnotnull("reason"))
    workspace.report("skipped_captures", skipped.select("path", "reason", "field"))

    records = posts.filter(F.isnull("reason")).select(
        "path", *CAPTURE_KEY, *POST_RECORD.names
    )
    workspace.flat_records.upsert(
        records, CAPTURE_KEY, collect_distinct_dates(posts), replacing=posts
    )
    workspace.report("written_records", records.groupBy("scrape_date").count())
    return records


def _find_changed_posts(
    posts: DataFrame, row_filter: Column, stored: DataFrame
) -> DataFrame:
    """Return all posts except those that match `row_filter` and have an identical row in `stored`."""
    digest = row_hash(stored.columns)
    stored_hashes = stored.select(*CAPTURE_KEY, digest.alias("digest"))
    return posts.withColumn("digest", F.when(row_filter, digest)).join(
        stored_hashes, stored_hashes.columns, "left_anti"
    )
