"""Check queries with no SQL equivalent against plain Python references on the full tables."""

import json
import re
from datetime import date, datetime, timedelta

import yaml

from cliptrail.operators.frames import enforce_schema
from cliptrail.queries import fetching, files, records, streams, warehouse
from cliptrail.schemas import (
    CAPTURES,
    CONFIG_COLUMNS,
    ITEM_OBJECTS,
    ITEM_PATHS,
    JOB_CONFIG,
    POST_SNAPSHOTS,
)
from tests import brute_force
from tests.brute_force import INVALID, to_canonical_json, strict_json
from tests.helpers import to_multiset, read_parquet_rows


def load_yaml(content):
    try:
        return yaml.safe_load(content)
    except yaml.YAMLError:
        return INVALID


def read_config_rows(data_dir):
    for file in sorted(
        read_parquet_rows(data_dir, "config_files"), key=lambda file: file["path"]
    ):
        if file["path"].endswith(".tsv"):
            for row_number, row in enumerate(
                brute_force.parse_tsv_rows(file["content"]), 1
            ):
                yield file["path"], row_number, {
                    name: row.get(name) or None for name in JOB_CONFIG.names
                }


def test_flag_challenge_pages(spark, data_dir):
    rules = {
        page["fetch_id"]: brute_force.detect_challenge_rule(page["html"])
        for page in read_parquet_rows(data_dir, "post_pages")
    }
    expected = [(fetch_id, rule is not None, rule) for fetch_id, rule in rules.items()]
    assert to_multiset(
        fetching.flag_challenge_pages(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_rewrite_request_query(spark, data_dir):
    expected = {}
    for row in read_parquet_rows(data_dir, "api_responses"):
        id_match = re.search(r"/(?:video|photo)/(\d+)", row["share_url"])
        expected[row["response_id"]] = id_match and brute_force.item_query(
            row["request_url"], id_match[1]
        )
    assert to_multiset(
        fetching.rewrite_request_query(spark, data_dir).collect()
    ) == to_multiset(expected.items())


def test_read_config_tsv(spark, data_dir):
    def parse_cell(name, text):
        try:
            if name.endswith("_date"):
                return datetime.strptime(text, "%Y-%m-%d").date()
            if name == "create_time":
                return datetime.fromisoformat(
                    re.fullmatch(r".{10}T.{8}(\.\d{1,9})?", text)[0]
                )
            if name.startswith("rescrape"):
                return int(text) if -128 <= int(text) <= 127 else None
        except (TypeError, ValueError):
            return None
        return text

    expected = [
        (path, row_number, *[parse_cell(name, text) for name, text in cells.items()])
        for path, row_number, cells in read_config_rows(data_dir)
    ]
    assert to_multiset(files.read_config_tsv(spark, data_dir).collect()) == to_multiset(
        expected
    )


def test_read_url_lists(spark, data_dir):
    expected = [
        (file["path"], pos, entry if isinstance(entry, str) else None)
        for file in read_parquet_rows(data_dir, "config_files")
        if re.search(r"/share_urls[^/]*\.yaml$", file["path"])
        and isinstance(entries := load_yaml(file["content"]), list)
        for pos, entry in enumerate(entries)
    ]
    assert to_multiset(files.read_url_lists(spark, data_dir).collect()) == to_multiset(
        expected
    )


def test_read_documents(spark, data_dir):
    expected = []
    for file in read_parquet_rows(data_dir, "config_files"):
        path, content = file["path"], file["content"]
        extension = path.rpartition(".")[2]
        if parse := {"json": strict_json, "yaml": load_yaml}.get(extension):
            is_valid = (value := parse(content)) is not INVALID
            expected.append(
                (
                    path,
                    extension,
                    is_valid,
                    to_canonical_json(value) if is_valid else None,
                )
            )
        else:
            expected.append((path, "text", True, content))
    assert to_multiset(files.read_documents(spark, data_dir).collect()) == to_multiset(
        expected
    )


def test_transform_day_folders(spark, data_dir):
    def get_nested(value, path):
        for key in path.split("/"):
            if not isinstance(value, dict) or key not in value:
                return {}
            value = value[key]
        return value

    def to_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else to_canonical_json(value)
        )

    config_lookup = {
        (path.split("/")[2], cells["share_url"].strip()): cells
        for path, _, cells in read_config_rows(data_dir)
        if cells["share_url"]
    }
    expected = []
    for file in read_parquet_rows(data_dir, "capture_files"):
        path_match = re.fullmatch(
            r"[^/]*/[^/]*/([\d-]{10})/([^/]*)\.json", file["path"]
        )
        document = strict_json(file["content"])
        if not (path_match and document and isinstance(document, dict)):
            continue
        item = get_nested(
            document, "data/__DEFAULT_SCOPE__/webapp.video-detail/itemInfo/itemStruct"
        )
        item = item or get_nested(document, "data/itemInfo/itemStruct")
        if not isinstance(item, dict):
            continue
        item_objects = {name: item.get(name) or {} for name in ITEM_OBJECTS}
        if not all(isinstance(obj, dict) for obj in item_objects.values()):
            continue
        day = date.fromisoformat(path_match[1])
        share_url = document.get("share_url")
        share_url = share_url if isinstance(share_url, str) else None
        config = config_lookup.get((path_match[1], share_url), {})
        expected.append(
            (
                *(
                    file["path"],
                    day,
                    path_match[2],
                    str(day - timedelta(day.weekday())),
                    share_url,
                ),
                *map(config.get, CONFIG_COLUMNS),
                str(to_text(item.get("createTime"))),
                to_text(item.get("desc")),
                item["isAd"] if isinstance(item.get("isAd"), bool) else None,
                *[
                    to_text(item_objects[name].get(key))
                    for name, key in ITEM_PATHS.values()
                ],
            )
        )
    assert to_multiset(
        records.transform_day_folders(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_load_day_folders_casts_transform_output_to_schema(spark, data_dir):
    transformed_df = records.transform_day_folders(spark, data_dir)
    expected = enforce_schema(transformed_df, POST_SNAPSHOTS).distinct().collect()
    assert to_multiset(
        records.load_day_folders(spark, data_dir).drop("week_table").collect()
    ) == to_multiset(expected)


def test_size_batches(spark, data_dir):
    def get_serialized_size(row):
        record = {name: row[name] for name in ("scrape_date", "share_url", "data")}
        return len(json.dumps(record, ensure_ascii=False, default=str).encode())

    sizes = dict(
        sorted(
            (row["capture_id"], get_serialized_size(row))
            for row in read_parquet_rows(data_dir, "captures")
        )
    )
    expected = [
        (step, *record, batch)
        for step, limit in warehouse.BATCH_SETTINGS
        for record, batch in zip(
            sizes.items(), brute_force.batches([*sizes.values()], step, limit)
        )
    ]
    assert to_multiset(
        warehouse.size_batches(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_stream_ingest_captures_keeps_one_source_row_per_key(spark, data_dir):
    source_rows = read_parquet_rows(data_dir, "captures")
    stored_rows = (
        streams.stream_ingest_captures(spark, data_dir)
        .select(*CAPTURES.names)
        .collect()
    )
    keys = {(row["scrape_date"], row["post_id"]) for row in source_rows}
    assert to_multiset(
        (row.scrape_date, row.post_id) for row in stored_rows
    ) == to_multiset(keys)
    assert set(map(tuple, stored_rows)) <= {tuple(row.values()) for row in source_rows}
