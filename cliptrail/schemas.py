"""Schemas for the input tables and the output post record."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
FLAG = ByteType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by the named `columns`."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


JOB_CONFIG = build_schema(
    job_date=DATE,
    period=TEXT,
    aweme_id=TEXT,
    share_url=TEXT,
    region=TEXT,
    first_seen_date=DATE,
    create_time=TIMESTAMP,
    rescrape_3d=FLAG,
    rescrape_7d=FLAG,
)

# Config columns included in a post record, in output order.
CONFIG_COLUMNS = (
    "aweme_id",
    "job_date",
    "period",
    "region",
    "first_seen_date",
    "create_time",
    "rescrape_3d",
    "rescrape_7d",
)

# Days from a post's discovery to a visit -> flag column that marks that visit.
VISIT_FLAGS = {3: "rescrape_3d", 7: "rescrape_7d"}

# Nested object in a payload's item -> (column prefix, keys to extract).
ITEM_OBJECTS = {
    "video": ("video", ("cover", "originCover")),
    "author": ("author", ("id", "verified", "uniqueId", "nickname")),
    "authorStatsV2": (
        "author",
        (
            "followerCount",
            "followingCount",
            "heart",
            "heartCount",
            "videoCount",
            "diggCount",
            "friendCount",
        ),
    ),
    "music": ("music", ("id", "title", "playUrl", "authorName")),
    "statsV2": (
        "stats",
        (
            "diggCount",
            "shareCount",
            "commentCount",
            "playCount",
            "collectCount",
            "repostCount",
        ),
    ),
}

# Record column -> (nested object in the item, key in that object).
ITEM_PATHS = {
    f"{prefix}_{key}": (name, key)
    for name, (prefix, keys) in ITEM_OBJECTS.items()
    for key in keys
}

COUNTER_COLUMNS = tuple(
    column
    for column, (name, _) in ITEM_PATHS.items()
    if name in ("authorStatsV2", "statsV2")
)

ITEM = build_schema(
    createTime_web=TEXT, desc=TEXT, is_ads=BOOLEAN, **dict.fromkeys(ITEM_PATHS, TEXT)
)

POST_RECORD = build_schema(
    build_schema(period_web=TEXT, share_url=TEXT),
    StructType([JOB_CONFIG[name] for name in CONFIG_COLUMNS]),
    ITEM,
)

POST_SNAPSHOTS = build_schema(build_schema(scrape_date=DATE), POST_RECORD)

CAPTURES = build_schema(
    capture_id=LONG,
    scrape_date=DATE,
    post_id=TEXT,
    share_url=TEXT,
    data=TEXT,
    stored_at=TIMESTAMP,
)

POST_PAGES = build_schema(
    fetch_id=LONG,
    scrape_date=DATE,
    share_url=TEXT,
    pass_no=INT,
    signed_in=BOOLEAN,
    worker_id=LONG,
    fetched_at=TIMESTAMP,
    status=INT,
    html=TEXT,
)

API_RESPONSES = build_schema(
    response_id=LONG,
    scrape_date=DATE,
    share_url=TEXT,
    pass_no=INT,
    attempt=INT,
    worker_id=LONG,
    fetched_at=TIMESTAMP,
    request_url=TEXT,
    status=INT,
    body=TEXT,
    error=TEXT,
)

ASSET_FETCHES = build_schema(
    try_id=LONG, url=TEXT, fetched_at=TIMESTAMP, status=INT, body=BYTES, error=TEXT
)

TEXT_FILES = build_schema(path=TEXT, modified_at=TIMESTAMP, content=TEXT)
BINARY_FILES = build_schema(path=TEXT, modified_at=TIMESTAMP, content=BYTES)
FILE_CHUNKS = build_schema(
    BINARY_FILES, chunk=LONG, last=BOOLEAN, length=LONG, sha256=TEXT
)
STORE_OBJECTS = build_schema(path=TEXT, length=LONG, modified_at=TIMESTAMP)

TABLES = {
    "job_config": JOB_CONFIG,
    "captures": CAPTURES,
    "post_pages": POST_PAGES,
    "api_responses": API_RESPONSES,
    "asset_fetches": ASSET_FETCHES,
    "post_snapshots": POST_SNAPSHOTS,
    "record_files": TEXT_FILES,
    "capture_files": BINARY_FILES,
    "config_files": TEXT_FILES,
    "search_files": TEXT_FILES,
    "search_keywords": build_schema(keyword_pos=LONG, keyword=TEXT, category=TEXT),
    "store_objects": STORE_OBJECTS,
    "recent_search_files": TEXT_FILES,
}
