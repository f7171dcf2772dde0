"""Parse logged video pages and resolve the outcome of each request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match, with_materialized_column
from cliptrail.functions.json_values import parse_json
from cliptrail.functions.markup import (
    challenge_rule,
    is_blocked,
    extract_script_content,
)
from cliptrail.functions.payloads import is_gated
from cliptrail.functions.text import strip

REQUEST_KEY = ["scrape_date", "share_url", "pass_no"]


def parse_page_states(pages: DataFrame) -> DataFrame:
    """Add each page's `outcome`, its embedded JSON `state` if the outcome is ok, and `gated`."""
    html, script = F.col("html"), F.col("script")
    scripts = with_materialized_column(
        pages, "script", F.when(~is_blocked(html), extract_script_content(html))
    )
    parsed, state = parse_json(scripts, "script")
    outcome = first_match(
        [
            (html.isNull() | (html == ""), "empty"),
            (
                script.isNull(),
                F.when(is_blocked(html), "blocked").otherwise("no_state"),
            ),
            (~state.readable(), "bad_json"),
            (state.is_empty(), "empty_state"),
        ],
        default="ok",
    )
    return parsed.withColumn("outcome", outcome).select(
        *pages.columns,
        "outcome",
        F.when(F.col("outcome") == "ok", strip(script)).alias("state"),
        is_gated(state).alias("gated"),
    )


def resolve_page_requests(pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """Return one row per video request, with the page that determines its outcome.

    Use the latest signed-out page unless it is login-gated. In that case, use the latest signed-in
    page regardless of its content, or set the outcome to `no_retake` if there is none.
    """
    fields = ["fetch_id", "fetched_at", "outcome", "state"] + (
        ["html"] if keep_html else []
    )

    def get_latest_page(signed_in: bool) -> Column:
        fetch_order = F.when(
            F.col("signed_in") == signed_in, F.struct("fetched_at", "fetch_id")
        )
        return F.max_by(F.struct(*fields, "gated"), fetch_order)

    was_gated = F.col("first.gated")
    return (
        parse_page_states(pages)
        .groupBy(*REQUEST_KEY)
        .agg(
            get_latest_page(False).alias("first"), get_latest_page(True).alias("retake")
        )
        .filter(F.col("first").isNotNull())
        .withColumn(
            "page", F.when(was_gated, F.col("retake")).otherwise(F.col("first"))
        )
        .select(
            *REQUEST_KEY,
            was_gated.alias("was_gated"),
            *[f"page.{name}" for name in fields],
        )
        .fillna({"outcome": "no_retake"})
    )


def flag_challenges(pages: DataFrame) -> DataFrame:
    """Add `flagged` to mark suspected challenge pages, and the first matching `rule`.

    Pages are labelled rather than filtered, as ordinary pages can also have confirmation prompts.
    """
    return pages.withColumn("rule", challenge_rule(F.col("html"))).withColumn(
        "flagged", F.col("rule").isNotNull()
    )
