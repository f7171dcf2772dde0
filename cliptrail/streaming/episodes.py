"""Detect block episodes: periods when the site repeatedly served its block page to a worker."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliptrail.functions.dates import window_start
from cliptrail.functions.markup import is_blocked
from cliptrail.operators.joins import join_skewed
from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import broadcast_if_small, materialize
from cliptrail.sinks.day_table import collect_distinct_dates
from cliptrail.streaming.feeds import start_job

GAP_MINUTES = 10

_SLOTS_PER_DAY = 24 * 60 // GAP_MINUTES
_SLOT_KEY = ["worker_id", "slot"]


def find_episodes(blocked: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessionize each worker's blocked pages; a gap over `gap_minutes` starts a new episode.

    Pages in the same slot (a tumbling window of `gap_minutes`) always share an episode, so only a
    worker's slots need sorting, regardless of how many pages it has.
    """
    pages = blocked.withColumn("slot", window_start(F.col("fetched_at"), gap_minutes))
    worker_window = Window.partitionBy("worker_id").orderBy("slot")
    within_gap = F.col("first") - F.lag("last").over(worker_window) <= _minutes(
        gap_minutes
    )
    opened_at = F.when(within_gap, None).otherwise(F.col("first"))
    slots = (
        pages.groupBy("worker_id", "slot")
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        .withColumn("opened_at", opened_at)
        .select(
            "worker_id",
            "slot",
            F.max("opened_at").over(worker_window).alias("started_at"),
        )
    )
    return (
        join_skewed(pages, slots, ["worker_id", "slot"])
        .groupBy("worker_id", "started_at")
        .agg(
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("pages"),
            F.count_distinct("share_url").alias("urls"),
        )
    )


def follow_block_episodes(
    workspace: Workspace, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `block_episodes`, including ongoing ones. Late pages can extend or merge episodes.

    Each batch recomputes episodes from `blocked_pages`, but only for the slots covered by its pages
    and by adjacent stored episodes. Episodes are partitioned by start date, and
    `overnight_episodes` maps each day to the start dates of earlier episodes that extend into it.
    """
    blocked_pages = workspace.blocked_pages
    episodes = workspace.block_episodes
    overnight = workspace.overnight_episodes
    slot = F.col("slot")
    stream = (
        pages.filter(is_blocked(F.col("html")))
        .withColumn("day", F.col("fetched_at").cast("date"))
        .select(*blocked_pages.schema.names)
    )

    def apply_batch(batch: DataFrame) -> None:
        blocked = materialize(batch.distinct())
        if not (batch_days := collect_distinct_dates(blocked, "day")):
            return
        blocked_pages.append_new(blocked, ["fetch_id"], batch_days)
        batch_slots = blocked.select(
            "worker_id", _slot_index("fetched_at").alias("slot")
        ).distinct()
        nearby_slots = broadcast_if_small(
            batch_slots.withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1)))
        )
        days = _collect_slot_dates(nearby_slots)
        days |= collect_distinct_dates(overnight.read(days), "started_on")
        affected_episodes = materialize(
            _explode_slots(episodes.read(days))
            .join(nearby_slots, _SLOT_KEY, "left_semi")
            .drop("slot")
            .distinct()
        )
        affected_slots = broadcast_if_small(
            _explode_slots(affected_episodes).select(*_SLOT_KEY).union(batch_slots)
        )
        pages = blocked_pages.read(_collect_slot_dates(affected_slots)).withColumn(
            "slot", _slot_index("fetched_at")
        )
        recomputed = materialize(
            find_episodes(
                pages.join(affected_slots, _SLOT_KEY, "left_semi")
            ).withColumn("day", F.col("started_at").cast("date"))
        )
        spanned_days = _explode_slots(recomputed).select(
            F.col("day").alias("started_on"), _slot_date()
        )
        overnight.append(
            spanned_days.filter(F.col("day") > F.col("started_on")).distinct()
        )
        key = ["worker_id", "started_at"]
        episodes.upsert(
            recomputed,
            key,
            days,
            replacing=affected_episodes.select(*key).union(recomputed.select(*key)),
        )

    return start_job(workspace, "block_episodes", stream, apply_batch, interval)


def _slot_index(timestamp_col: str) -> Column:
    """Return a timestamp's slot index, counted from the Unix epoch."""
    slot_of_day = F.floor(
        (F.hour(timestamp_col) * 60 + F.minute(timestamp_col)) / GAP_MINUTES
    )
    return F.unix_date(F.col(timestamp_col).cast("date")) * _SLOTS_PER_DAY + slot_of_day


def _explode_slots(episodes: DataFrame) -> DataFrame:
    return episodes.withColumn(
        "slot",
        F.explode(F.sequence(_slot_index("started_at"), _slot_index("ended_at"))),
    )


def _slot_date() -> Column:
    return F.date_from_unix_date(
        F.floor(F.col("slot") / _SLOTS_PER_DAY).cast("int")
    ).alias("day")


def _collect_slot_dates(slots: DataFrame) -> set[date]:
    return collect_distinct_dates(slots.select(_slot_date()), "day")


def _minutes(count: int) -> Column:
    return F.lit(timedelta(minutes=count))
