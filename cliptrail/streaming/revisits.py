"""Streaming detection of posts whose plays at least doubled between day-3 and day-7 visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliptrail.analytics.visits import explode_visit_days
from cliptrail.operators.joins import join_skewed
from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import broadcast_if_small, materialize
from cliptrail.sinks.day_table import collect_distinct_dates
from cliptrail.streaming.feeds import start_job

GROWTH_FACTOR = 2

_PAIR_KEY = ["share_url", "date_3d"]
_PLAY_COUNT_COLUMNS = ["plays_3d", "plays_7d"]


def follow_revisits(
    workspace: Workspace, snapshots: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each qualifying visit pair to `revisit_pairs` once, regardless of arrival order.

    `visits` is partitioned by the date of the day-3 visit, so both visits of a pair share a
    partition. A micro-batch reads the partitions it writes to once, filtered to its own posts.
    """
    visits_table = workspace.visits
    pairs_table = workspace.revisit_pairs
    date_3d = F.date_sub("scrape_date", F.col("visit_day") - 3).alias("date_3d")
    stream_df = explode_visit_days(snapshots).select(
        "share_url", date_3d, "visit_day", "plays"
    )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df.distinct())
        days = collect_distinct_dates(incoming_df, "date_3d")
        existing_df = materialize(
            _filter_by_posts(
                visits_table.read(days), incoming_df.select("share_url").distinct()
            )
        )
        visits_table.append_new(
            incoming_df,
            ["share_url", "visit_day", "plays"],
            days,
            candidates=existing_df,
        )
        visits_df = incoming_df.unionByName(existing_df)
        max_growth_df = materialize(_get_max_growth_pairs(visits_df))
        reloaded_df = _filter_by_posts(
            visits_df, max_growth_df.filter("reloaded").select(*_PAIR_KEY)
        )
        reloaded_df = materialize(reloaded_df.distinct())
        pairs_df = _to_revisit_pairs(max_growth_df.filter(~F.col("reloaded"))).union(
            doubled_plays(reloaded_df, reloaded_df)
        )
        existing_pairs_df = _filter_by_posts(
            pairs_table.read(days), max_growth_df.select(*_PAIR_KEY)
        )
        pairs_table.append_new(
            pairs_df,
            ["share_url", *_PLAY_COUNT_COLUMNS],
            days,
            candidates=existing_pairs_df,
        )

    return start_job(workspace, "revisit_pairs", stream_df, process_batch, interval)


def doubled_plays(early_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Pair day-3 play counts in `early_df` with day-7 counts in `late_df` at least twice as large.

    The inequality join is rewritten as an equi-join: a < b if and only if, at some bit, a has 0 and
    b has 1 while all higher bits match. Joining on that bit position and prefix yields only
    qualifying pairs, so the cost for a post with many counts is bounded by its output size.
    """

    def get_plays_on_day(visits_df: DataFrame, day: int) -> DataFrame:
        valid_df = visits_df.filter((F.col("visit_day") == day) & (F.col("plays") > 0))
        return valid_df.select(*_PAIR_KEY, F.col("plays").alias(f"plays_{day}d"))

    def explode_bit_prefixes(
        number: Column, bit_value: int, upper_bound_col: str
    ) -> Column:
        def build_join_key(bit: Column) -> Column:
            prefix = F.call_function("shiftright", number, bit + 1)
            return F.struct(bit.alias("bit"), prefix.alias("above"))

        bit_positions = F.sequence(F.lit(0), F.length(F.bin(upper_bound_col)) - 1)
        matching_bits = F.filter(
            bit_positions, lambda bit: F.getbit(number, bit) == bit_value
        )
        return F.inline(F.transform(matching_bits, build_join_key))

    day7_df = get_plays_on_day(late_df, 7)
    exclusive_threshold = GROWTH_FACTOR * F.col("plays_3d") - 1
    max_plays_df = day7_df.groupBy(*_PAIR_KEY).agg(F.max("plays_7d").alias("most"))
    day7_prefixes_df = day7_df.select(
        "*", explode_bit_prefixes(F.col("plays_7d"), 1, "plays_7d")
    )
    return _to_revisit_pairs(
        join_skewed(get_plays_on_day(early_df, 3), max_plays_df, _PAIR_KEY)
        .filter(exclusive_threshold < F.col("most"))
        .select("*", explode_bit_prefixes(exclusive_threshold, 0, "most"))
        .join(day7_prefixes_df, [*_PAIR_KEY, "bit", "above"])
    )


def _get_max_growth_pairs(visits_df: DataFrame) -> DataFrame:
    """Return each post's minimum day-3 and maximum day-7 play counts, if they meet `GROWTH_FACTOR`.

    This is the post's only pair unless one of its visits was `reloaded` with a different count.
    """
    plays_3d, plays_7d = (
        F.when(F.col("visit_day") == day, F.col("plays")) for day in (3, 7)
    )
    return (
        visits_df.filter(F.isnotnull("date_3d") & (F.col("plays") > 0))
        .groupBy(*_PAIR_KEY)
        .agg(
            F.min(plays_3d).alias("plays_3d"),
            F.max(plays_7d).alias("plays_7d"),
            (
                (F.min(plays_3d) < F.max(plays_3d))
                | (F.min(plays_7d) < F.max(plays_7d))
            ).alias("reloaded"),
        )
        .filter(F.col("plays_7d") >= GROWTH_FACTOR * F.col("plays_3d"))
    )


def _filter_by_posts(rows: DataFrame, posts: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(posts), posts.columns, "left_semi")


def _to_revisit_pairs(counts: DataFrame) -> DataFrame:
    return counts.select(
        *_PAIR_KEY, F.date_add("date_3d", 7 - 3).alias("date_7d"), *_PLAY_COUNT_COLUMNS
    )
