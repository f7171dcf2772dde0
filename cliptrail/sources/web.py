"""Distributed HTTP requests for a column of URLs, under a cluster-wide rate limit."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.parse import urlparse
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cliptrail.schemas import BYTES, INT, LONG, TEXT, TIMESTAMP, build_schema
from cliptrail.scratch import materialize

# Takes a URL and returns (status, body). Any exception it raises is recorded as a network error.
RequestSender = Callable[[str], tuple[int, bytes]]

TIMEOUT_SECONDS = 15.0
WAVE_SECONDS = 100

RESPONSE_SCHEMA = build_schema(
    worker_id=LONG, fetched_at=TIMESTAMP, status=INT, body=BYTES, error=TEXT
)

# Keep output batches small because response bodies can be large.
_BATCH_ROWS = 64


def http_get(url: str, headers: Mapping[str, str] | None = None) -> tuple[int, bytes]:
    """Send a GET request. URLs are untrusted, so reject schemes that could read local files."""
    if urlparse(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP URL: {url}")
    try:
        with urlopen(
            Request(url, headers=dict(headers or {})), timeout=TIMEOUT_SECONDS
        ) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, error.read()


@dataclass(frozen=True)
class Client:
    """Sends requests from `workers` tasks, each throttled to its share of `requests_per_second`.

    Jobs write their results every `wave_requests` requests per worker. The default is the number
    of requests the rate limit allows in `WAVE_SECONDS`.
    Keep `spark.speculation` disabled: speculative tasks would send duplicate requests.
    """

    send: RequestSender = http_get
    requests_per_second: float = 2.5
    workers: int = 5
    wave_requests: int | None = None

    @property
    def wave_size(self) -> int:
        default_per_worker = max(
            round(WAVE_SECONDS * self.requests_per_second / self.workers), 1
        )
        return self.workers * (self.wave_requests or default_per_worker)

    def request(self, requests: DataFrame, tries: int = 1) -> DataFrame:
        """Request each row's `url` and add the `RESPONSE_SCHEMA` columns, one row per attempt.

        Only network errors are retried, up to `tries` attempts in total. An optional `not_before`
        column delays a request until that time. Responses are materialized, so reading the result
        never resends a request; only a lost task resends its own requests when it is retried.
        """
        partitioned = requests.repartition(self.workers, "url")
        return materialize(
            partitioned.mapInArrow(
                lambda batches: self._work(batches, tries),
                build_schema(requests.schema, RESPONSE_SCHEMA),
            )
        )

    def _work(
        self, batches: Iterator[pa.RecordBatch], tries: int
    ) -> Iterator[pa.RecordBatch]:
        limiter = _throttle(self.workers / self.requests_per_second)
        for batch in batches:
            schema = pa.schema([*batch.schema, *to_arrow_schema(RESPONSE_SCHEMA)])
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS).to_pylist()
                responses = [
                    row | response
                    for row in rows
                    for response in self._try(row, tries, limiter)
                ]
                yield pa.RecordBatch.from_pylist(responses, schema)

    def _try(self, row: dict, tries: int, limiter: Iterator[None]) -> Iterator[dict]:
        if row.get("not_before"):
            time.sleep(max(0.0, (row["not_before"] - _utc_now()).total_seconds()))
        for _ in range(tries):
            next(limiter)
            response = {"worker_id": TaskContext.get().partitionId()}
            try:
                response["status"], response["body"] = self.send(row["url"])
            except Exception as error:
                response["error"] = f"{type(error).__name__}: {error}"
            yield response | {"fetched_at": _utc_now()}
            if "error" not in response:
                return


def _throttle(interval: float) -> Iterator[None]:
    """Yield indefinitely, at most once every `interval` seconds."""
    while True:
        next_allowed_at = time.monotonic() + interval
        yield
        time.sleep(max(0.0, next_allowed_at - time.monotonic()))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
