"""Fix audit findings: correct the weekly tables and requeue invalid captures."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match
from cliptrail.functions.urls import post_id
from cliptrail.journal import Backlog
from cliptrail.operators.audits import classify_captures, find_id_mismatches, id_problem
from cliptrail.operators.frames import create_literal_df
from cliptrail.operators.joins import join_skewed
from cliptrail.operators.posts import (
    CAPTURE_KEY,
    get_latest_captures,
    drop_stale_writes,
)
from cliptrail.operators.worklist import get_worklist_urls
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import LONG, build_schema
from cliptrail.scratch import materialize
from cliptrail.sinks.day_table import collect_distinct_dates

log = logging.getLogger(__name__)

REQUEUED_CLASSES = ("unreadable", "gated")


def repair_ids(workspace: Workspace) -> DataFrame:
    """Replace mismatched snapshot ids with the id from the URL, and delete rows without a URL.

    Returns every row flagged by the audit with its `action`: updated, deleted, or left if the URL
    has no id. Counts are written to the `repaired_ids` report. Rerun the job if it is interrupted.
    """
    table = workspace.post_snapshots
    url = F.col("share_url")
    mismatches = materialize(find_id_mismatches(table.read()))
    is_correctable = id_problem().isNotNull() & post_id(url).isNotNull()
    with table.rewriting(candidates=mismatches) as rewrite:
        updated_count = table.update(
            is_correctable, {"aweme_id": post_id(url)}, rewrite
        )
        counts = updated_count, table.delete(url.isNull(), rewrite)
    log.info("updated %d rows and deleted %d", *counts)
    report_schema = build_schema(updated=LONG, deleted=LONG)
    workspace.report(
        "repaired_ids", create_literal_df(workspace.spark, report_schema, [counts])
    )
    action = first_match(
        [(url.isNull(), "deleted"), (post_id(url).isNull(), "left")], "updated"
    )
    return mismatches.select(
        "scrape_date",
        url,
        "reason",
        F.col("aweme_id").alias("old_id"),
        action.alias("action"),
        F.when(url.isNotNull(), F.coalesce(post_id(url), "aweme_id")).alias("new_id"),
    )


def requeue_captures(workspace: Workspace, config: DataFrame) -> DataFrame:
    """Delete a post's captures for a day if the latest one is unreadable or gated.

    Returns the scheduled URLs that are pending again. The `removed_captures` report lists all
    deletions, scheduled or not. Deletions are journaled first, so a rerun after an interruption
    completes and reports them, skipping posts that have since been recaptured.
    """
    stored_captures = workspace.all_captures()
    invalid_captures = classify_captures(stored_captures).withColumnRenamed(
        "label", "reason"
    )
    invalid_captures = invalid_captures.filter(F.col("reason").isin(*REQUEUED_CLASSES))
    backlog = Backlog(workspace.location("journal/requeue"), invalid_captures.schema)
    deletions = materialize(
        get_latest_captures(
            invalid_captures.union(
                drop_stale_writes(backlog.unfinished(), stored_captures)
            )
        )
    )
    with backlog.working_on(deletions):
        days = collect_distinct_dates(deletions)
        for table in workspace.tables_behind("captures").values():
            table.delete_keys(deletions, CAPTURE_KEY, days)
        workspace.report("removed_captures", deletions)
    scheduled_urls = (
        get_worklist_urls(config).select("job_date", "share_url").distinct()
    )
    return join_skewed(
        scheduled_urls.withColumn("post_id", post_id(F.col("share_url"))),
        deletions.withColumnRenamed("scrape_date", "job_date"),
        ["job_date", "post_id"],
    ).select("job_date", "share_url", "post_id", "capture_id", "reason")
