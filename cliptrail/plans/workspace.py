"""The workspace directory where jobs store their tables, exports and reports."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from cliptrail import schemas as S
from cliptrail.schemas import (
    BOOLEAN,
    BYTES,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from cliptrail.scratch import make_scratch_path
from cliptrail.sinks.day_table import DEFAULT_NUM_BUCKETS, Days, DayTable
from cliptrail.storage import Location

log = logging.getLogger(__name__)

_POST_KEY = ["post_id"]
_CAPTURE_VERSION_SCHEMA = build_schema(
    scrape_date=DATE, post_id=TEXT, capture_id=LONG, stored_at=TIMESTAMP
)
_UNTYPED_RECORD_SCHEMA = build_schema(
    **{
        f.name: TEXT if f.name in S.CONFIG_COLUMNS else f.dataType
        for f in S.POST_RECORD
    }
)
_ARCHIVE_SCHEMA = build_schema(
    name=TEXT, content_type=TEXT, length=LONG, sha256=TEXT, content=BYTES
)
_HEALTH_COUNTS = (
    "tries",
    "ok",
    "rate_limited",
    "auth_errors",
    "network_errors",
    "other",
)


class _Table:
    """Descriptor for a workspace table, stored in a directory named after the attribute."""

    def __init__(self, schema: StructType, **options: object):
        self._schema, self._options = schema, options

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, workspace: "Workspace", owner: type) -> DayTable:
        path = workspace.folder(self._name)
        options = self._options
        return DayTable(
            workspace.spark, path, self._schema, buckets=workspace.buckets, **options
        )


@dataclass(frozen=True)
class Workspace:
    """A set of tables that are created on first write and read as empty until then.

    Tables with row-level upserts split each date partition into `buckets` buckets. Aim for a few
    hundred megabytes per bucket. An existing table keeps its original bucket count.
    """

    spark: SparkSession
    root: str
    buckets: int = DEFAULT_NUM_BUCKETS

    # Capture: the config, request logs, payloads, and URLs left unresolved by a run.
    job_config = _Table(S.JOB_CONFIG, day="job_date")
    post_pages = _Table(S.POST_PAGES)
    api_responses = _Table(S.API_RESPONSES)
    captures = _Table(S.CAPTURES, bucket_by=_POST_KEY)
    fetched_captures = _Table(build_schema(S.CAPTURES, pass_no=INT, html=TEXT))
    leftover_urls = _Table(
        build_schema(job_date=DATE, share_url=TEXT, state=TEXT), day="job_date"
    )

    # Transform: a post is in either `records` or `quarantine`, depending on its latest capture.
    records = _Table(
        build_schema(_CAPTURE_VERSION_SCHEMA, S.POST_RECORD), bucket_by=_POST_KEY
    )
    quarantine = _Table(
        build_schema(S.CAPTURES, reason=TEXT, field=TEXT), bucket_by=_POST_KEY
    )
    flat_records = _Table(
        build_schema(_UNTYPED_RECORD_SCHEMA, path=TEXT, post_id=TEXT, scrape_date=DATE),
        format="json",
        bucket_by=_POST_KEY,
    )

    # Load: the weekly tables, per-file load results, and the current state of each post.
    post_snapshots = _Table(S.POST_SNAPSHOTS)
    loaded_files = _Table(
        build_schema(
            scrape_date=DATE, path=TEXT, records=LONG, empty_records=LONG, problem=TEXT
        )
    )
    current_posts = _Table(
        build_schema(
            share_url=TEXT,
            first_date=DATE,
            history=ArrayType(build_schema(scrape_date=DATE, plays=LONG, likes=LONG)),
        ),
        day="first_date",
    )

    # Archives. A file is stored as one or more chunks, each with a cumulative length and digest.
    file_archive = _Table(
        build_schema(
            _ARCHIVE_SCHEMA,
            chunk=LONG,
            last=BOOLEAN,
            modified_at=TIMESTAMP,
            file_date=DATE,
        ),
        day="file_date",
        bucket_by=["name"],
    )
    cover_archive = _Table(
        build_schema(_ARCHIVE_SCHEMA, url=TEXT, first_date=DATE), day="first_date"
    )

    # Streaming: each job's processed input and derived results.
    arrived_files = _Table(build_schema(S.STORE_OBJECTS, scrape_date=DATE, status=TEXT))
    watched_days = _Table(build_schema(scrape_date=DATE, files=LONG, checksum=LONG))
    processed_posts = _Table(
        build_schema(scrape_date=DATE, post_id=TEXT, urls=LONG, stored_at=TIMESTAMP),
        bucket_by=_POST_KEY,
    )
    day_progress = _Table(
        build_schema(
            job_date=DATE,
            urls=LONG,
            processed=LONG,
            pending=LONG,
            last_progress_at=TIMESTAMP,
        ),
        day="job_date",
    )
    classified_tries = _Table(
        build_schema(
            day=DATE,
            response_id=LONG,
            window_start=TIMESTAMP,
            response_class=TEXT,
            wait_seconds=DOUBLE,
        ),
        day="day",
    )
    fetch_health = _Table(
        build_schema(
            day=DATE,
            window_start=TIMESTAMP,
            **dict.fromkeys(_HEALTH_COUNTS, LONG),
            wait_seconds=DOUBLE,
        ),
        day="day",
    )
    blocked_pages = _Table(
        build_schema(
            day=DATE,
            fetch_id=LONG,
            worker_id=LONG,
            fetched_at=TIMESTAMP,
            share_url=TEXT,
        ),
        day="day",
    )
    block_episodes = _Table(
        build_schema(
            day=DATE,
            worker_id=LONG,
            started_at=TIMESTAMP,
            ended_at=TIMESTAMP,
            pages=LONG,
            urls=LONG,
        ),
        day="day",
        bucket_by=["worker_id"],
    )
    overnight_episodes = _Table(build_schema(day=DATE, started_on=DATE), day="day")
    visits = _Table(
        build_schema(share_url=TEXT, date_3d=DATE, visit_day=INT, plays=LONG),
        day="date_3d",
    )
    revisit_pairs = _Table(
        build_schema(
            share_url=TEXT, date_3d=DATE, date_7d=DATE, plays_3d=LONG, plays_7d=LONG
        ),
        day="date_3d",
    )

    # Sketches persisted for merging with later weeks.
    reach_sketches = _Table(
        build_schema(week=DATE, region=TEXT, posts=BYTES, authors=BYTES, tracks=BYTES),
        day="week",
    )

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory."""
        return cls(spark, make_scratch_path(spark, label), buckets)

    @classmethod
    def table_names(cls) -> list[str]:
        return [name for name, value in vars(cls).items() if isinstance(value, _Table)]

    def all_captures(self, days: Days | None = None) -> DataFrame:
        """Return the union of ingested and fetched captures."""
        fetched = self.fetched_captures.read(days).select(*S.CAPTURES.names)
        return self.captures.read(days).union(fetched)

    def tables_behind(self, name: str) -> dict[str, DayTable]:
        """Return the underlying tables of the named entry in `views`."""
        names = ["captures", "fetched_captures"] if name == "captures" else [name]
        return {name: getattr(self, name) for name in names}

    def views(self, names: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Read existing tables, optionally limited to `names`. `captures` includes fetched captures."""
        existing = {entry.name for entry in Location(self.spark, self.root).children()}
        if "fetched_captures" in existing:
            existing.add("captures")
        return {
            name: (
                self.all_captures()
                if name == "captures"
                else getattr(self, name).read()
            )
            for name in existing.intersection(self.table_names(), names or existing)
        }

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def location(self, name: str) -> Location:
        return Location(self.spark, self.folder(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a report as Parquet to reports/<name>, overwriting the previous run's output."""
        folder = self.folder(f"reports/{name}")
        df.write.parquet(folder, mode="overwrite")
        log.info("wrote the report %s", folder)

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(f"reports/{name}"))
