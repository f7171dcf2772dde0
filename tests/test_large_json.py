"""Tests for valid JSON beyond the default parser limits and lossless parsing, on synthetic data."""

import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cliptrail.functions.documents import MAX_YAML_DEPTH
from cliptrail.functions.json_text import extract_member_text
from cliptrail.functions.json_values import MAX_JSON_DEPTH, Json, parse_json
from cliptrail.operators.posts import extract_paths, flatten_captures
from cliptrail.schemas import CAPTURES
from cliptrail.sources import documents, json_files
from cliptrail.sources.config_files import parse_url_lists
from cliptrail.sources.files import BadFileError
from tests.helpers import (
    assert_maps,
    assert_rows,
    capture,
    make_df,
    photo_payload,
    make_text_files_df,
)
from tests.test_json_values import JSON_VALUE_STRATEGY

LONG_KEY = "k" * 60_000
OVERSIZED_FIELDS = [
    '"x": "' + "s" * 20_100_000 + '"',
    '"x": ' + "[" * 1000 + "]" * 1000,
    '"x": ' + "7" * 1001,
    f'"{LONG_KEY}": 1',
]


def test_capture_with_oversized_field_is_parsed_unless_malformed(spark):
    payload = json.dumps(photo_payload({"desc": "kept"}))[1:]
    texts = [
        f"{{{field}, {payload}{suffix}"
        for suffix in ("", "]")
        for field in OVERSIZED_FIELDS
    ]
    captures_df = make_df(
        spark, CAPTURES, [capture(n, n, text) for n, text in enumerate(texts)]
    )
    expected = [(None, "kept"), ("unreadable", None)] * len(OVERSIZED_FIELDS)
    assert_rows(flatten_captures(captures_df), "reason desc", expected)


def test_array_over_variant_size_limit_yields_all_records(spark):
    record = F.format_string(
        '{"play_count": 1, "pad": "%s"},', F.repeat(F.lit("p"), F.col("id"))
    )
    content = F.concat(F.lit("["), F.repeat(record, 140), F.lit("{}]"))
    files_df = spark.range(10**6, 10**6 + 1).select(
        F.lit("big").alias("path"), content.alias("content")
    )
    assert json_files.read_hits(files_df).agg(
        F.count("*"), F.sum("play_count")
    ).first() == (141, 140)


def test_unwraps_large_double_encoded_file(spark):
    files_df = make_text_files_df(
        spark, {"big": json.dumps(json.dumps(["w" * 1000] * 25_000))}
    )
    assert_rows(
        documents.unwrap_documents(files_df),
        "wrapped kind elements",
        [(True, "array", 25_000)],
    )


def test_distinguishes_json_over_variant_depth_limit_from_malformed_json(spark):
    depth = 10 * MAX_JSON_DEPTH
    malformed_df = json_files.read_hits(
        make_text_files_df(spark, {"open": "[" * depth})
    )
    assert_rows(malformed_df, "problem", [("bad_json",)])
    nested_df = make_text_files_df(spark, {"deep.json": "[" * depth + "]" * depth})
    assert_rows(
        json_files.read_hits(nested_df), "path problem", [("deep.json", "too_large")]
    )
    with pytest.raises(Exception, match="deep.json: valid JSON"):
        json_files.read_records(nested_df).collect()


def test_preserves_long_keys(spark):
    text = json.dumps({LONG_KEY: {f"{LONG_KEY}2": [1]}}, separators=(",", ":"))
    parsed_df, document = parse_json(
        make_text_files_df(spark, {"file": text}), "content"
    )
    columns = document.source(), document.size(), F.map_keys(document.fields())
    assert parsed_df.select(*columns).first() == (text, 1, [LONG_KEY])
    records_df = json_files.read_records(
        make_text_files_df(spark, {"file": f"[{text}]"})
    )
    assert records_df.select(Json(F.col("record")).source()).collect() == [(text,)]


def test_preserves_numeric_precision(spark):
    numbers = [
        "1234567890" * 4,
        "1e400",
        "-2.5E-400",
        "0." + "123" * 20,
        "1e23",
        "9" * 5000,
    ]
    quoted = '"1e400, 1e400]"'
    payloads = [f'{{"n": {n}, "list": [{quoted}, {n}]}}' for n in numbers] + [
        "{1e400: 1}",
        "[01e4]",
    ]
    captures_df = make_df(
        spark, CAPTURES, [capture(i, i, text) for i, text in enumerate(payloads)]
    )
    extracted_df = extract_paths(
        captures_df, {"n": ["n"], "list": ["list"], "last": ["list", -1]}
    )
    assert_rows(
        extracted_df,
        "n list last",
        [(n, f"[{quoted},{n}]", n) for n in numbers] + [(None,) * 3] * 2,
    )
    files_df = make_text_files_df(
        spark, {f"{i}.json": f"[{n}]" for i, n in enumerate(numbers)}
    )
    assert_rows(
        documents.load_documents(files_df),
        "document",
        [(f"[{Decimal(n):f}]",) for n in numbers],
    )


@given(
    st.lists(
        st.tuples(JSON_VALUE_STRATEGY, JSON_VALUE_STRATEGY), min_size=40, max_size=40
    )
)
def test_extract_member_text_preserves_raw_json(spark, pairs):
    expected = {
        '{"data": 1, "d\\u0061ta" :\n1.0e0 }': "1.0e0",
        '{"x": {"data": 1}}': None,
    }
    for value, other in pairs:
        member = json.dumps(value, indent=2, ensure_ascii=False)
        nested = json.dumps({"data": other})
        expected[f'{{"a": {nested}, "data": {member}, "z": ["data", {nested}]}}'] = (
            member
        )
    assert_maps(spark, lambda text: extract_member_text(text, "data"), expected)


def test_expands_scientific_notation_or_reports_file_as_too_large(spark):
    contents = {"long.json": "[1e10002, 1e-20000]", "endless.json": "1e999999999"}
    files_df = make_text_files_df(spark, contents | {"absurd.json": "1e" + "9" * 30})
    expected = [(True, f"[1{'0' * 10_002},0.{'0' * 19_999}1]", None)]
    expected += [(True, None, "too_large")] * 2
    assert_rows(documents.load_documents(files_df), "ok document problem", expected)
    with pytest.raises(BadFileError, match="absurd.json: too large"):
        documents.load_documents(files_df, strict=True)


def test_deeply_nested_yaml_matches_json_and_is_not_flagged_invalid(spark):
    def make_nested_array(depth):
        return "[" * depth + "]" * depth

    contents = {"a.json": make_nested_array(401), "a.yaml": make_nested_array(401)}
    contents["share_urls.yaml"] = make_nested_array(MAX_YAML_DEPTH)
    expected = [(path, True, text, None) for path, text in contents.items()]
    contents |= {
        "share_urls_2.yaml": make_nested_array(MAX_YAML_DEPTH + 1),
        "b.json": make_nested_array(MAX_YAML_DEPTH),
    }
    expected += [
        ("share_urls_2.yaml", None, None, "too_deep"),
        ("b.json", True, None, "too_large"),
    ]
    files_df = make_text_files_df(spark, contents)
    assert_rows(
        documents.load_documents(files_df), "path ok document problem", expected
    )
    url_lists_df = parse_url_lists(files_df).orderBy("path").select("urls", "problem")
    assert url_lists_df.collect() == [([None], None), (None, "too_deep")]
