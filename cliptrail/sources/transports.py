"""Transports that fetch responses from the live site or replay them from request logs.

A transport takes a DataFrame of requests, so it can resolve them with a join or on the executors.
"""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.blobs import decode_utf8_lossy
from cliptrail.functions.urls import build_item_url
from cliptrail.operators.assets import MAX_TRIES, first_tries
from cliptrail.operators.capture import (
    join_successful_requests,
    get_successful_requests,
)
from cliptrail.operators.pages import REQUEST_KEY, parse_page_states
from cliptrail.operators.responses import MAX_ATTEMPTS, classify_attempts
from cliptrail.schemas import API_RESPONSES, ASSET_FETCHES, POST_PAGES
from cliptrail.scratch import make_scratch_path
from cliptrail.sinks.day_table import DayTable
from cliptrail.sources.web import Client
from cliptrail.storage import Location


class PostTransport(Protocol):
    """Fetches posts. Slow transports also define `wave_size`, the request count between writes."""

    def fetch_posts(self, requests: DataFrame, pass_no: int) -> DataFrame | None:
        """Run one fetch pass over requests (scrape_date, share_url, kind, content_id, post_id).

        Returns the successful requests with `pass_no`, `fetched_at`, the payload `data` and, for
        videos, the page `html`. Returns None if the pass is known to have no successful requests.
        """


class ImageTransport(Protocol):
    def fetch_images(self, urls: DataFrame) -> DataFrame:
        """Download each `url` and return one row per attempt, with the `ASSET_FETCHES` schema."""


class ReplayPostTransport:
    """Replays the logged responses for each pass. Requests with no log entry count as failed."""

    def __init__(self, pages: DataFrame, responses: DataFrame, day: date | None = None):
        """Write the logs' successful requests, optionally for one `day`, partitioned by pass."""
        spark = pages.sparkSession
        successful = get_successful_requests(pages, responses, keep_html=True)
        if day:
            successful = successful.filter(F.col("scrape_date") == day)
        self._folder = Location(spark, make_scratch_path(spark, "recorded-answers"))
        successful.write.partitionBy("pass_no").parquet(self._folder.path)
        self._answers = spark.read.schema(successful.schema).parquet(self._folder.path)

    def fetch_posts(self, requests: DataFrame, pass_no: int) -> DataFrame | None:
        if not (self._folder / f"pass_no={pass_no}").exists():
            return None
        return join_successful_requests(
            requests, self._answers.filter(F.col("pass_no") == pass_no)
        )


@dataclass(frozen=True)
class ReplayImageTransport:
    """Replays the earliest logged download attempts for each URL."""

    fetches: DataFrame

    def fetch_images(self, urls: DataFrame) -> DataFrame:
        return first_tries(self.fetches).drop("place").join(urls, "url", "left_semi")


@dataclass(frozen=True)
class LivePostTransport:
    """Fetches posts from the live site, logging every response before it is parsed.

    Photo requests use `detail_url`, any earlier detail request URL, as a template. Videos that
    require a login are retried only if a `signed_in_client` is provided.
    """

    client: Client
    detail_url: str
    page_log: DayTable
    response_log: DayTable
    signed_in_client: Client | None = None

    @property
    def wave_size(self) -> int:
        return self.client.wave_size

    def fetch_posts(self, requests: DataFrame, pass_no: int) -> DataFrame:
        pass_requests = requests.withColumn("pass_no", F.lit(pass_no))
        pages = self._fetch_videos(pass_requests.filter(F.col("kind") == "video"))
        responses = self._fetch_photos(pass_requests.filter(F.col("kind") == "photo"))
        # The rate limit caps fetch parallelism, so repartition to parse on every core.
        pages = pages.repartition(
            requests.sparkSession.sparkContext.defaultParallelism, "fetch_id"
        )
        return join_successful_requests(
            requests, get_successful_requests(pages, responses, keep_html=True)
        )

    def _fetch_videos(self, requests: DataFrame) -> DataFrame:
        pages = self._request_pages(requests, self.client, signed_in=False)
        if self.signed_in_client is None:
            return pages
        login_required = parse_page_states(pages).filter("gated")
        return pages.union(
            self._request_pages(login_required, self.signed_in_client, signed_in=True)
        )

    def _request_pages(
        self, requests: DataFrame, client: Client, signed_in: bool
    ) -> DataFrame:
        raw_responses = client.request(
            requests.select(*REQUEST_KEY, F.col("share_url").alias("url"))
        )
        pages = raw_responses.withColumns(
            {
                "fetch_id": F.xxhash64(*REQUEST_KEY, "fetched_at"),
                "signed_in": F.lit(signed_in),
                "html": decode_utf8_lossy(F.col("body")),
            }
        ).select(*POST_PAGES.names)
        self.page_log.append(pages)
        return pages

    def _fetch_photos(self, requests: DataFrame) -> DataFrame:
        url = build_item_url(F.lit(self.detail_url), F.col("content_id"))
        responses = latest = self._request_details(
            requests.select(*REQUEST_KEY, url.alias("url"))
        )
        for attempt in range(2, MAX_ATTEMPTS + 1):
            not_before = F.col("fetched_at") + F.make_dt_interval(
                secs=F.col("wait_seconds")
            )
            retries = (
                classify_attempts(latest)
                .filter(F.col("action") == "retry")
                .withColumns({"url": F.col("request_url"), "not_before": not_before})
                .select(*REQUEST_KEY, "url", "not_before")
            )
            if retries.isEmpty():
                break
            latest = self._request_details(retries, attempt)
            responses = responses.union(latest)
        return responses

    def _request_details(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        raw_responses = self.client.request(requests)
        responses = raw_responses.withColumns(
            {
                "response_id": F.xxhash64(*REQUEST_KEY, "fetched_at"),
                "attempt": F.lit(attempt),
                "request_url": F.col("url"),
                "body": decode_utf8_lossy(F.col("body")),
            }
        ).select(*API_RESPONSES.names)
        self.response_log.append(responses)
        return responses


@dataclass(frozen=True)
class LiveImageTransport:
    """Downloads images, retrying only on network errors."""

    client: Client

    @property
    def wave_size(self) -> int:
        return self.client.wave_size

    def fetch_images(self, urls: DataFrame) -> DataFrame:
        attempts = self.client.request(urls.select("url"), tries=MAX_TRIES)
        attempts_with_id = attempts.withColumn(
            "try_id", F.xxhash64("url", "fetched_at")
        )
        return attempts_with_id.select(*ASSET_FETCHES.names)
