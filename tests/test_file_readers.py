"""Test file readers using synthetic files, many of them deliberately corrupted."""

import json
from datetime import date

import pytest
import yaml
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cliptrail.functions.documents import block_sequence, yaml_quote
from cliptrail.plans.search_hits import load_hits, load_hits_with_images
from cliptrail.schemas import LONG, TEXT, build_schema
from cliptrail.sources import config_files, documents, json_files, record_files
from cliptrail.sources.capture_files import read_capture_files
from cliptrail.sources.files import BadFileError, read_folder
from cliptrail.sources.parquet_exports import read_parquet_prefix
from cliptrail.sources.tables import run_sql
from tests import brute_force
from tests.helpers import DAY, assert_rows, evaluate, make_text_files_df, write_files

pytestmark = pytest.mark.usefixtures("spark")

DAY_FOLDER = "raw/2025-01-06/2025-01-08"


def test_read_folder_returns_all_files_with_binary_content(spark, tmp_path):
    contents = {
        "in box/a b/한%20.json": b"\xff",
        "in box/k=1/empty +%41": b"",
        "in box/top": b"x",
    }
    write_files(tmp_path / "some where", contents)
    files_df = read_folder(spark, str(tmp_path / "some where" / "in box"))
    assert {row.path: bytes(row.content) for row in files_df.collect()} == contents
    assert files_df.count() == 3


def test_capture_files_are_classified_without_raising(tmp_path):
    cases = {
        "1": (b'{"share_url": "u",\n "data": {"a": 1}}', "ok", "u", '{"a": 1}'),
        "2": (b'{"share_url": 5, "data": null}', "ok", None, None),
        "3": (b"", "empty", None, None),
        "4": (b"0", "empty", None, None),
        "5": (b'{"share_url": "\xff"}', "unreadable", None, None),
        "6": (b" ", "unreadable", None, None),
        "7": (b"[{}]", "not_object", None, None),
    }
    ignored_paths = [
        f"{DAY_FOLDER}/old/8.json",
        f"{DAY_FOLDER}/9.JSON",
        "raw/x/2025-02-30/10.json",
    ]
    write_files(
        tmp_path,
        {f"{DAY_FOLDER}/{post_id}.json": case[0] for post_id, case in cases.items()},
    )
    write_files(tmp_path, dict.fromkeys(ignored_paths, '{"data": 1}'))
    expected = [(DAY, post_id, *case[1:]) for post_id, case in cases.items()]
    captures_df = read_capture_files(str(tmp_path / "raw"))
    assert_rows(captures_df, "scrape_date post_id status share_url data", expected)


def test_config_columns_are_resolved_from_each_file_header(tmp_path):
    tsv_text = 'region\tx\tjob_date\r\n\r\n"a\t""b""\nc"\t\t2025-1-8\r\n short \n\t\tsoon\textra'
    write_files(
        tmp_path,
        {
            "c/1.tsv": tsv_text,
            "c/2.tsv": "Region\nq\n",
            "c/3.tsv": "",
            "c/4.txt": "a\nb",
        },
    )
    assert_rows(
        config_files.read_config(str(tmp_path / "c")),
        "path row_no region job_date",
        [
            ("c/1.tsv", 1, 'a\t"b"\nc', DAY),
            ("c/1.tsv", 2, " short ", None),
            ("c/1.tsv", 3, None, None),
            ("c/2.tsv", 1, None, None),
        ],
    )


@given(
    st.lists(
        st.lists(st.sampled_from([*'aé ""\t\t\n', "\r\n"])), min_size=150, max_size=150
    )
)
def test_config_parser_matches_csv_module(spark, bodies):
    contents = {
        f"{n}.tsv": "period\tregion\n" + "".join(body) for n, body in enumerate(bodies)
    }
    expected = [
        (path, row_no, row["period"] or None, row["region"] or None)
        for path, content in contents.items()
        for row_no, row in enumerate(brute_force.parse_tsv_rows(content), 1)
    ]
    config_df = config_files.read_config_text(make_text_files_df(spark, contents))
    assert_rows(config_df, "path row_no period region", expected)


def test_url_lists_preserve_order_and_invalid_lists_yield_no_rows(spark):
    lines = [
        "# note",
        "- a#b # note",
        "",
        "- ' c'",
        "- 2025-01-08",
        r'- "d\t"',
        "- a#b",
    ]
    contents = {
        "share_urls_1.yaml": "\r\n".join(lines),
        "share_urls_2.yaml": "- good\n- 'cut",
        "share_urls_3.yaml": "key: value",
        "share_urls_4.yaml": "",
        "other.yaml": "- x",
    }
    url_lists_df = config_files.parse_url_lists(make_text_files_df(spark, contents))
    expected = enumerate(["a#b", " c", None, "d\t", "a#b"])
    assert_rows(config_files.explode_url_lists(url_lists_df), "pos share_url", expected)
    assert url_lists_df.filter("urls IS NULL").count() == 2


ENTRY_STRATEGY = st.lists(
    st.sampled_from([*"ab#: '\"\\né1-[", "''", "null", "\\u0041", "\t"]), max_size=5
)
LINE_STRATEGY = st.tuples(
    st.sampled_from(["- ", "- ", "- a", "- '", '- "', " ", "#"]),
    ENTRY_STRATEGY.map("".join),
)


@given(
    st.lists(
        st.lists(LINE_STRATEGY, min_size=1, max_size=2), min_size=300, max_size=300
    )
)
def test_jvm_list_parser_matches_pyyaml(spark, files):
    texts = [
        "\r\n".join(prefix + body + prefix[2:] for prefix, body in lines)
        for lines in files
    ]
    for text, entries in zip(
        texts, evaluate(spark, block_sequence, texts), strict=True
    ):
        assert entries is None or entries == (yaml.safe_load(text) or [])


def test_exported_lists_parse_without_python_fallback(spark):
    urls = ["https://a/b#c", " null ", "", "\\\"'\n\x00\u2028😀"]
    text = "".join(f"- {scalar}\n" for scalar in evaluate(spark, yaml_quote, urls))
    assert evaluate(spark, block_sequence, [text * 20_000]) == [urls * 20_000]


def test_deeply_nested_yaml_is_reported_and_invalid_date_nulls_only_its_entry(spark):
    files_df = make_text_files_df(
        spark,
        {"share_urls_1.yaml": "[" * 60_000, "share_urls_2.yaml": "- 2024-11-31\n- a"},
    )
    url_lists = config_files.parse_url_lists(files_df).orderBy("path").collect()
    assert [row.urls for row in url_lists] == [None, [None, "a"]]
    assert not documents.load_documents(files_df).orderBy("path").first().ok


def test_records_are_cast_leniently_and_invalid_input_is_reported(spark):
    raw_record = {
        "aweme_id": 7,
        "job_date": "2025-1-8",
        "rescrape_3d": "1",
        "rescrape_7d": 1.0,
    }
    contents = {
        f"{DAY_FOLDER}/retry/list.json": json.dumps(
            [raw_record, {}, 5, {"Aweme_id": "x", "is_ads": 1}]
        ),
        f"{DAY_FOLDER}/cut.json": json.dumps([raw_record])[:-1],
        f"{DAY_FOLDER}/scalar.json": "5",
        "raw/2025-01-06/2025-1-8/unpadded.json": json.dumps(raw_record),
    }
    entries_df = record_files.read_record_files(make_text_files_df(spark, contents))
    assert_rows(
        record_files.filter_valid_records(entries_df),
        "aweme_id job_date rescrape_3d rescrape_7d is_ads",
        [("7", DAY, 1, None, None), (None,) * 5],
    )
    expected_report = [
        (2, 1, "empty_record"),
        (0, 0, "bad_json"),
        (0, 0, "not_records"),
    ]
    assert_rows(
        record_files.build_file_report(entries_df),
        "records empty_records problem",
        expected_report,
    )


def test_strict_document_load_raises_with_bad_file_path(tmp_path):
    write_files(
        tmp_path,
        {"d/a.json": '{"b": 1, "a": 2}', "d/b.json": "", "d/c.yaml": "", "d/d": ""},
    )
    expected = [
        ("json", '{"a":2,"b":1}'),
        ("json", None),
        ("yaml", "null"),
        ("text", ""),
    ]
    assert_rows(
        documents.load_documents(str(tmp_path / "d")), "format document", expected
    )
    with pytest.raises(BadFileError, match="d/b.json"):
        documents.load_documents(str(tmp_path / "d"), strict=True)


def test_documents_are_unwrapped_at_most_once(spark):
    cases = [
        (json.dumps('{"a": 1, "a": 2}'), True, "object", 1, '{"a": 1, "a": 2}'),
        (json.dumps(json.dumps("[]")), True, "string", None, '"[]"'),
        ('"prose"', True, "invalid", None, None),
        ('"cut', False, "invalid", None, None),
        (" null", False, "null", None, " null"),
    ]
    unwrapped_df = documents.unwrap_documents(
        make_text_files_df(spark, {case[0]: case[0] for case in cases})
    )
    assert_rows(unwrapped_df, "path wrapped kind elements document", cases)


def test_read_json_table_merges_files_and_fails_on_any_bad_file(tmp_path):
    write_files(
        tmp_path,
        {"1.json": '[{"a": 1}]', "deep/2.json": '{"b": "x", "a": 2}', "3": "[]"},
    )
    assert_rows(json_files.read_json_table(str(tmp_path)), "a b", [(1, None), (2, "x")])
    write_files(tmp_path, {"4.json": ""})
    with pytest.raises(BadFileError, match="4.json"):
        json_files.read_json_table(str(tmp_path))


def test_bad_file_fails_only_its_own_prefix(spark):
    contents = {
        "s/good/1": '[{"a": 1}, {"B": null}, {}]',
        "s/good/deep/2": '{"a": "1"}',
        "s/bad/1": '{"a": 1}',
        "s/bad/2": '[{"a": 1}, 2]',
        "s/bad/3": "",
        "s/none/1": "[]",
        "s/shallow": "",
    }
    report_df, records_df = json_files.read_prefixes_strictly(
        make_text_files_df(spark, contents), 2
    )
    assert_rows(
        report_df,
        "prefix files first_bad_path records column_names null_cells",
        [
            ("s/good/", 2, None, 4, "B,a", 6),
            ("s/bad/", 3, "s/bad/2", None, None, None),
            ("s/none/", 1, None, 0, "", 0),
        ],
    )
    cells_df = records_df.orderBy("path", "pos").selectExpr(
        "to_json(cells.a)", "to_json(cells.B)"
    )
    assert cells_df.collect() == [
        ("1", None),
        (None, "null"),
        (None, None),
        ('"1"', None),
    ]


def test_schema_inference_scans_all_records_and_accepts_arbitrary_keys(
    spark, workspace
):
    hits = [
        {"n": 1, "N": 1, "mix": 1, "none": None, "a.`b": True, "o": {"x": 1}, "l": []},
        {
            "n": 2,
            "N": 2.5,
            "mix": "x",
            "big": 2**63,
            "o": {"OBJECT<": [None]},
            "l": [{"y": "z"}],
        },
    ]
    extra_json = json.dumps({"": "", "e": {}})
    profile_df = load_hits(
        workspace,
        make_text_files_df(spark, {"a": json.dumps(hits), "b": extra_json, "c": "["}),
    )
    expected_types = {
        "n": "bigint",
        "N": "double",
        "big": "double",
        "a.`b": "boolean",
        "l": "array",
    }
    expected_types |= dict.fromkeys(["mix", "none", ""], "string") | dict.fromkeys(
        "oe", "struct"
    )
    assert_rows(profile_df, "column_name data_type", expected_types.items())
    assert {row.filled + row.nulls for row in profile_df.collect()} == {3}
    hits_df = spark.read.parquet(workspace.folder("search_hits"))
    assert_rows(
        hits_df, "n_ N mix o.x", [(1, 1.0, "1", 1), (2, 2.5, "x", None), (None,) * 4]
    )


def test_explicit_schema_overrides_inference_and_fails_on_invalid_cast(
    spark, workspace
):
    files_df = make_text_files_df(spark, {"a": '[{"n": 1, "word": "x"}]'})
    load_hits(workspace, files_df, build_schema(n=TEXT))
    assert spark.read.parquet(workspace.folder("search_hits")).collect() == [("1",)]
    with pytest.raises(Exception, match="INVALID_VARIANT_CAST"):
        load_hits(workspace, files_df, build_schema(word=LONG))


def test_invalid_images_are_reported_or_raise_in_strict_mode(spark, workspace):
    hits = [
        {},
        {"images": '[{"b": 1.0, "a": "é"}]'},
        {"images": {"z": 1}},
        4,
        {"images": ""},
    ]
    files_df = make_text_files_df(spark, {"hits": json.dumps(hits)})
    with pytest.raises(BadFileError):
        load_hits_with_images(workspace, files_df, strict=True)
    valid_rows = [(0, "null"), (1, '[{"a":"é","b":1}]'), (2, '{"z":1}')]
    assert_rows(
        load_hits_with_images(workspace, files_df),
        "pos images",
        [*valid_rows, (4, None)],
    )
    assert_rows(
        spark.read.parquet(workspace.folder("search_hit_images")),
        "pos images",
        valid_rows,
    )
    assert_rows(workspace.read_report("invalid_images"), "pos images", [(4, "")])


def test_parquet_schemas_are_merged_by_name_and_folder_markers_skipped(spark, tmp_path):
    spark.sql("SELECT 1 AS a, '' AS b").write.parquet(str(tmp_path / "old one"))
    spark.sql("SELECT 'x' AS c, 2 AS a").write.parquet(str(tmp_path / "new"))
    write_files(tmp_path, {"new_$folder$": b""})
    expected = [("old one", 1, "", None), ("new", 2, None, "x")]
    assert_rows(read_parquet_prefix(spark, str(tmp_path)), "folder a b c", expected)


def test_run_sql_binds_parameters_and_propagates_errors(spark):
    parameters = {"text": "' OR '", "day": date(2025, 1, 8)}
    result_df = run_sql(
        spark, "SELECT :text, :day FROM one", parameters, {"one": spark.range(1)}
    )
    assert result_df.collect() == [tuple(parameters.values())]
    with pytest.raises(PySparkException):
        run_sql(spark, "SELECT nothing FROM one")


def test_config_lookup_trims_mixed_whitespace_and_separators_from_keys(spark):
    content = "share_url\tregion\nu\tfirst\n\x1c \x1fu\xa0\x1d\tlast\nu\x1ev\tinner\n"
    files_df = make_text_files_df(
        spark, {"config/2025-01-06/2025-01-08/a.tsv": content}
    )
    lookup_df = config_files.read_config_lookup(files_df)
    assert_rows(lookup_df, "share_url region", [("u", "last"), ("u\x1ev", "inner")])
