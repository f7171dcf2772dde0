"""Ingest payloads by fetching posts, importing legacy day folders, or merging later writes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match
from cliptrail.functions.dates import is_in_days
from cliptrail.operators.capture import (
    MAX_PASSES,
    resolve_final_states,
    get_pending_requests,
    classify_urls,
    build_captures,
)
from cliptrail.operators.posts import (
    CAPTURE_KEY,
    get_latest_captures,
    drop_stale_writes,
)
from cliptrail.operators.waves import split_into_waves
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import CAPTURES
from cliptrail.scratch import (
    MAX_BROADCAST_BYTES,
    materialize,
    materialize_measuring,
    total_bytes,
)
from cliptrail.sinks.day_table import Days, DayTable, collect_distinct_dates
from cliptrail.sources.capture_files import to_captures, read_capture_files
from cliptrail.sources.files import FileSource
from cliptrail.sources.transports import PostTransport

log = logging.getLogger(__name__)


class UncapturedUrlsError(RuntimeError):
    """Raised when a strict run ends with uncaptured URLs."""


def read_stored_captures(
    workspace: Workspace, external_captures: DataFrame | None, days: Days | None = None
) -> DataFrame:
    """Return the union of merged, fetched and external captures, optionally filtered to `days`."""
    captures = workspace.all_captures(days)
    if external_captures is not None:
        captures = captures.union(external_captures.select(*CAPTURES.names))
    return (
        captures if days is None else captures.filter(is_in_days("scrape_date", days))
    )


def capture_posts(
    workspace: Workspace,
    config: DataFrame,
    transport: PostTransport,
    external_captures: DataFrame | None = None,
    max_passes: int = MAX_PASSES,
    strict: bool = False,
    days: Days | None = None,
) -> DataFrame:
    """Fetch the posts in `config` with no capture for their job date, and return each URL's state.

    Each pass fetches only pending URLs, in batches of the transport's `wave_size`. Captures and
    pages are persisted after each batch, so a restart repeats at most one batch. Uncaptured URLs
    are written to `leftover_urls`; if there are any and `strict` is set, `UncapturedUrlsError` is
    then raised. Pass the config's job dates as `days` if they are already known.
    """
    capture_table = workspace.fetched_captures
    wave_size = getattr(transport, "wave_size", None)
    days = collect_distinct_dates(config, "job_date") - {None} if days is None else days
    worklist, (pending_count, size_bytes) = materialize_measuring(
        classify_urls(config, read_stored_captures(workspace, external_captures, days)),
        F.count_if(F.col("state") == "pending"),
        total_bytes(),
    )
    pending_df = get_pending_requests(worklist)
    # If these days have no earlier captures, the worklist size measured above bounds the new ones.
    can_broadcast_captures = (
        size_bytes <= MAX_BROADCAST_BYTES and capture_table.days().isdisjoint(days)
    )

    def read_captured_keys() -> DataFrame:
        captured_keys = capture_table.read(days).select(
            *CAPTURE_KEY, "pass_no", "share_url"
        )
        return F.broadcast(captured_keys) if can_broadcast_captures else captured_keys

    for pass_no in range(1, max_passes + 1):
        if not pending_count:
            break
        log.info("pass %d: %d URLs pending", pass_no, pending_count)
        has_responses = False
        for batch in split_into_waves(
            pending_df, CAPTURE_KEY, wave_size, pending_count
        ):
            requests = (
                F.broadcast(batch) if size_bytes <= MAX_BROADCAST_BYTES else batch
            )
            if (responses := transport.fetch_posts(requests, pass_no)) is not None:
                capture_table.append(build_captures(responses), days)
                has_responses = True
        if has_responses:
            new_captures = read_captured_keys().filter(F.col("pass_no") == pass_no)
            pending_df, (pending_count, size_bytes) = materialize_measuring(
                pending_df.join(new_captures, CAPTURE_KEY, "left_anti"),
                F.count("*"),
                total_bytes(),
            )

    is_uncaptured = F.col("state").isin("invalid", "failed")
    states, (uncaptured_count,) = materialize_measuring(
        resolve_final_states(worklist, read_captured_keys()), F.count_if(is_uncaptured)
    )
    workspace.leftover_urls.replace_days(states.filter(is_uncaptured), days)
    if strict and uncaptured_count:
        raise UncapturedUrlsError(
            f"{uncaptured_count} URLs have no capture; see {workspace.leftover_urls.path}"
        )
    return states


def merge_captures(workspace: Workspace, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `captures`, keeping the latest capture per day and post.

    Only buckets with replaced captures are rewritten, so repeating a merge writes nothing.
    Returns the resulting table with each row's `action`: inserted, replaced or kept.
    """
    table = workspace.captures
    days = collect_distinct_dates(updates)
    previous_ids = materialize(
        table.read(days).select(*CAPTURE_KEY, F.col("capture_id").alias("held"))
    )
    _upsert_latest(table, updates, days)
    is_unchanged = ~is_in_days("scrape_date", days) | (
        F.col("held") == F.col("capture_id")
    )
    action = first_match(
        [(is_unchanged, "kept"), (F.isnull("held"), "inserted")], "replaced"
    )
    return (
        table.read()
        .join(previous_ids, CAPTURE_KEY, "left")
        .withColumn("action", action)
        .drop("held")
    )


def pack_capture_files(workspace: Workspace, files: FileSource) -> DataFrame:
    """Upsert readable files from day folders into `captures`, and return every file's status."""
    scanned_files = materialize(read_capture_files(files))
    captures = to_captures(scanned_files)
    _upsert_latest(workspace.captures, captures, collect_distinct_dates(captures))
    return scanned_files.withColumn("has_data", F.isnotnull("data")).drop(
        "data", "modified_at"
    )


def _upsert_latest(table: DayTable, updates: DataFrame, days: Days) -> None:
    latest_captures = get_latest_captures(updates.select(*CAPTURES.names))
    new_captures = drop_stale_writes(latest_captures, table.read(days), repeats=False)
    table.upsert(materialize(new_captures), CAPTURE_KEY, days)
