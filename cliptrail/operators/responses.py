"""Apply the retry policy for detail requests to logged attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match, with_materialized_column
from cliptrail.functions.json_values import parse_json
from cliptrail.operators.pages import REQUEST_KEY

MAX_ATTEMPTS = 3
FINAL_CLASSES = ("ok", "auth_error")

# Backoff in seconds after an attempt: either linear in the attempt number or fixed.
WAIT_PER_ATTEMPT = {"network_error": 1.5, "rate_limited": 2.0}
FIXED_WAIT = {"empty": 1.0, "html": 2.0, "bad_json": 1.0, "unexpected": 1.0}

_BLANK_PATTERN = r"\A\p{IsWhite_Space}*+\z"
_HTML_PATTERN = r"\A\p{IsWhite_Space}*+(?:<!DOCTYPE html>|<html)"


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Add each attempt's `response_class`, next `action`, `wait_seconds` and `has_payload`."""
    parsed, document = parse_json(responses, "body")
    status = F.col("status")
    body = F.col("body")
    label = F.col("response_class")
    response_class = first_match(
        [
            (F.col("error").isNotNull() | status.isNull(), "network_error"),
            (status.isin(429, 503), "rate_limited"),
            (status.isin(401, 403), "auth_error"),
            (status != 200, "unexpected"),
            (document.readable(), "ok"),
            (body.isNull() | body.rlike(_BLANK_PATTERN), "empty"),
            (body.rlike(_HTML_PATTERN), "html"),
        ],
        default="bad_json",
    )
    waits = {
        name: F.col("attempt") * wait for name, wait in WAIT_PER_ATTEMPT.items()
    } | FIXED_WAIT
    wait = first_match(
        ((label == name, wait) for name, wait in waits.items()), default=0.0
    )
    return with_materialized_column(parsed, "response_class", response_class).select(
        *responses.columns,
        "response_class",
        F.when(label.isin(*FINAL_CLASSES), "stop").otherwise("retry").alias("action"),
        wait.alias("wait_seconds"),
        ((label == "ok") & ~document.is_empty()).alias("has_payload"),
    )


def resolve_detail_requests(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Resolve each photo request to its first terminal attempt, or `exhausted` if there is none.

    Only the latest row for each attempt from 1 to `max_attempts` is used. Partial aggregation
    reduces a request to that many entries before the shuffle, however often it was logged.
    """
    attempt = F.struct(
        "response_id",
        "fetched_at",
        "response_class",
        "action",
        "wait_seconds",
        F.when(F.col("has_payload"), F.col("body")).alias("payload"),
    )
    latest_per_attempt = [
        F.max_by(
            attempt,
            F.when(F.col("attempt") == number, F.struct("fetched_at", "response_id")),
        )
        for number in range(1, max_attempts + 1)
    ]
    final_position = F.nullif(F.array_position("made.action", "stop"), F.lit(0)).cast(
        "int"
    )
    final_attempt = F.try_element_at("made", final_position)
    num_attempts = F.coalesce(final_position, F.size("made"))
    total_wait = F.aggregate(
        F.slice("made.wait_seconds", 1, num_attempts),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        classify_attempts(responses)
        .groupBy(*REQUEST_KEY)
        .agg(F.array_compact(F.array(*latest_per_attempt)).alias("made"))
        .select(
            *REQUEST_KEY,
            F.coalesce(final_attempt["response_class"], F.lit("exhausted")).alias(
                "outcome"
            ),
            final_attempt["response_id"].alias("response_id"),
            final_attempt["fetched_at"].alias("fetched_at"),
            num_attempts.alias("tries"),
            total_wait.alias("wait_seconds"),
            final_attempt["payload"].isNotNull().alias("has_payload"),
            final_attempt["payload"].alias("payload"),
        )
    )
