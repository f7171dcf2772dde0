import json

import yaml
from hypothesis import given
from hypothesis import strategies as st

from cliptrail.functions.documents import canonical_json, yaml_quote, yaml_to_json
from cliptrail.functions.json_values import Json, parse_json
from cliptrail.schemas import TEXT, build_schema
from tests.brute_force import INVALID, to_canonical_json, strict_json
from tests.helpers import assert_maps, evaluate, make_df

JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**30), 10**30) | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=2), inner),
    max_leaves=6,
)


def read(spark, accessor, texts):
    df = make_df(spark, build_schema(text=TEXT), [{"text": text} for text in texts])
    parsed_df, document = parse_json(df, "text")
    return dict(parsed_df.select("text", accessor(document)).collect())


def assert_reads(spark, accessor, expected):
    assert read(spark, accessor, expected) == expected


def test_valid_json_requires_exactly_one_value(spark):
    # Synthetic documents, most of them intentionally malformed.
    valid = ["1", " null\r\n", '{"a":1,"a":2}', '""', "[[]]"]
    invalid = [
        "",
        " ",
        "404 not found",
        "{} x",
        "[1]]",
        "1,2",
        "1],[2",
        "[1,]",
        "{'a':1}",
        "NaN",
    ]
    invalid += ['"a\tb"', "01", "\xa01", '{"a":', None]
    assert_reads(
        spark, Json.readable, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


@given(st.lists(st.text('[]{},:"01-.e a\\', max_size=7), min_size=300, max_size=300))
def test_json_validation_matches_python(spark, texts):
    assert_reads(
        spark, Json.readable, {text: strict_json(text) is not INVALID for text in texts}
    )


@given(st.lists(JSON_VALUE_STRATEGY, min_size=60, max_size=60))
def test_is_empty_and_canonical_json_match_python(spark, values):
    documents = {json.dumps(value, indent=1): value for value in values}
    assert_reads(
        spark, Json.is_empty, {text: not value for text, value in documents.items()}
    )
    expected = {text: to_canonical_json(value) for text, value in documents.items()}
    assert_reads(spark, lambda document: canonical_json(document.source()), expected)


def test_canonical_json_normalizes_numbers_and_sorts_keys(spark):
    expected = {
        "[1.50, 1.0, 1e2, 1e-7, -0.0, 2.5E+20]": "[1.5,1,100,0.0000001,0,250000000000000000000]",
        '{"🔥":1,"Ａ":2,"a":3,"a":4}': '{"a":4,"Ａ":2,"🔥":1}',
    }
    assert_reads(spark, lambda document: canonical_json(document.source()), expected)


def test_type_detection_and_typed_accessors(spark):
    kinds = {
        "1": "integer",
        "1.0": "number",
        "1e0": "number",
        str(2**63): "number",
        "x": None,
    }
    kinds |= {
        '"1"': "string",
        "null": "null",
        "true": "boolean",
        "[]": "array",
        "{}": "object",
    }
    assert_reads(spark, Json.fine_kind, kinds)
    assert_reads(spark, Json.integer, dict.fromkeys(kinds) | {"1": 1})
    assert_reads(spark, Json.string, dict.fromkeys(kinds) | {'"1"': "1"})
    assert_reads(spark, Json.boolean, dict.fromkeys(kinds) | {"true": True})


def test_paths_support_arbitrary_keys_and_negative_indexes(spark):
    text = json.dumps({"a.b": {"q\"'": [1, {"": [2, 3]}]}, "A.B": 0})
    for path, value in [
        (("a.b", "q\"'", -1, "", -2), "2"),
        (("a.b", "q\"'", 1), '{"":[2,3]}'),
        (("a.b", "q\"'", -3), None),
        (("a.b", 0), None),
        (("a", "b"), None),
    ]:
        assert_reads(
            spark, lambda document, path=path: document.at(*path).text(), {text: value}
        )


def test_yaml_to_json_converts_documents_and_reports_errors(spark):
    valid = {
        "": "null",
        "b: '5'\na: [yes, ~, 0x10, 1.50]": '{"a":[true,null,16,1.5],"b":"5"}',
        "2024-01-02: 2024-01-03\n1: é": '{"1":"é","2024-01-02":"2024-01-03"}',
    }
    invalid = ["[a, b", "a: 1\n---\nb: 2", "!custom x", "2024-13-45"]
    errors = dict.fromkeys(invalid, "invalid") | {"&a [*a]": "too_large", None: None}
    expected = {text: (valid.get(text), errors.get(text)) for text in valid | errors}
    assert_maps(spark, yaml_to_json, expected)


@given(st.lists(st.text(max_size=8), min_size=100, max_size=100))
def test_yaml_quote_round_trips_arbitrary_text(spark, texts):
    texts += [
        "null",
        " a #b: ",
        "\\\"'",
        "".join(map(chr, (0, 0x85, 0x2028, 0xFEFF, 0xFFFF))),
    ]
    lines = [f"- {scalar}\n" for scalar in evaluate(spark, yaml_quote, texts)]
    assert yaml.safe_load("".join(lines)) == texts
