"""Builders for small synthetic test inputs, and assertion helpers."""

import json
import tracemalloc
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cliptrail.functions.markup import STATE_SCRIPT_ID
from cliptrail.operators.frames import create_literal_df
from cliptrail.schemas import TABLES, TEXT, TEXT_FILES, build_schema

DAY = date(2025, 1, 8)
NOON = datetime(2025, 1, 8, 12)


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts, filling missing columns with null."""
    return create_literal_df(
        spark, schema, [tuple(map(row.get, schema.names)) for row in rows]
    )


def make_text_files_df(spark, contents):
    rows = [{"path": path, "content": content} for path, content in contents.items()]
    return make_df(spark, TEXT_FILES, rows)


def write_files(root, contents):
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def read_file_tree(root):
    """Return {relative path: bytes} as accepted by `write_files`, skipping Hadoop checksum files."""
    files = (
        path for path in root.rglob("*") if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_at(owner, method, when=lambda *args: True):
    """Inject a failure before a call whose arguments satisfy `when`; expect the block to raise."""
    original = getattr(owner, method)

    def fail_or_call(*args, **kwargs):
        if when(*args):
            raise SimulatedFailure("made-up stop")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(owner, method, fail_or_call)
        yield


def spy_on(monkeypatch, owner, name):
    """Patch a function and return a list that records the positional arguments of each call."""
    original, calls = getattr(owner, name), []

    def record_and_call(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, name, record_and_call)
    return calls


def measure_peak_memory(func):
    """Call `func` and return its result and the peak memory allocated by Python objects."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def evaluate(spark, column_func, texts):
    """Apply a column function to each text and collect the results."""
    df = create_literal_df(spark, build_schema(text=TEXT), [(text,) for text in texts])
    return [value for (value,) in df.select(column_func(F.col("text"))).collect()]


def assert_maps(spark, column_func, expected):
    assert (
        dict(zip(expected, evaluate(spark, column_func, expected), strict=True))
        == expected
    )


def to_multiset(rows):
    """Return the rows as an unordered multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows(actual_df, columns, expected):
    assert to_multiset(actual_df.select(*columns.split()).collect()) == to_multiset(
        expected
    )


def assert_matches_sql(actual_df, query, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query)
        assert actual_df.columns == list(expected.columns)
        assert to_multiset(actual_df.collect()) == to_multiset(expected.fetchall())


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def url(post_id, post_type="video", handle="maker"):
    return f"https://video.example/@{handle}/{post_type}/{post_id}"


def photo_payload(item):
    return {"itemInfo": {"itemStruct": item}}


def detail_payload(detail):
    return {"__DEFAULT_SCOPE__": {"webapp.video-detail": detail}}


def video_payload(item):
    return detail_payload(photo_payload(item))


def page_html(payload):
    return f'<html><script id="{STATE_SCRIPT_ID}">{json.dumps(payload)}</script></html>'


def capture(capture_id, post_id, payload, **overrides):
    data = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    row = {
        "capture_id": capture_id,
        "scrape_date": DAY,
        "post_id": str(post_id),
        "stored_at": at(capture_id),
    }
    return row | {"share_url": url(post_id), "data": data} | overrides


def page(row_id, page_url, html, **overrides):
    row = {"fetch_id": row_id, "scrape_date": DAY, "share_url": page_url, "pass_no": 1}
    row |= {"signed_in": False, "worker_id": 0, "fetched_at": at(row_id), "html": html}
    return row | overrides


def response(row_id, page_url, attempt, status, body=None, **overrides):
    row = {
        "response_id": row_id,
        "scrape_date": DAY,
        "share_url": page_url,
        "pass_no": 1,
    }
    row |= {
        "attempt": attempt,
        "fetched_at": at(row_id),
        "status": status,
        "body": body,
    }
    return row | overrides
