"""Tests for the corpus pipeline, using synthetic documents with one case for each stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cliptrail.llm import queries
from cliptrail.llm.__main__ import COMMANDS
from cliptrail.llm.tables import save
from tests.helpers import assert_rows
from tests.llm.corpus import documents, apply_random_edits, make_df, prose
from tests.llm.test_bpe import packed

CLEAN = prose(1, 20_000)
ORIGINAL = prose(2, 300)
PASSAGE = prose(3, 51)
ITEM = prose(4, 30)
FIRST = prose(5, 90, "é ka")
SECOND = prose(6, 90)
TEXTS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, None),
    (3, "spam " * 50),
    (4, ORIGINAL),
    (5, ORIGINAL),
    (6, apply_random_edits(ORIGINAL, 1, 3)),
    (7, f"{FIRST} {PASSAGE}"),
    (8, f"{PASSAGE}\n{SECOND}"),
    (9, PASSAGE),
    (10, f"{prose(7, 100)} {ITEM}"),
    (None, prose(8, 60)),
]
EXPECTED_TEXTS = [
    (1, CLEAN),
    (4, ORIGINAL),
    (7, f"{FIRST} "),
    (8, f"\n{SECOND}"),
    TEXTS[-1],
]


def write_tables(spark, folder, docs):
    tables = {
        "documents": docs,
        "labels": make_df(spark, "doc_id long, quality int, toxic int", []),
        "benchmark": make_df(spark, "item_id long, text string", [(1, ITEM)]),
        "pages": make_df(spark, "page_id long, url string, html string", []),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_applies_all_filters_and_encodes_clean_documents_in_full(
    spark, tmp_path
):
    ids, texts = zip(*TEXTS, strict=True)
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, texts, ids))
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    assert_rows(
        encoded_df,
        "doc_id ids",
        [(doc_id, packed(tokenizer, text)) for doc_id, text in EXPECTED_TEXTS],
    )


@pytest.mark.parametrize(
    ("stage", "changes"),
    [
        (corpus_pipeline.keep_good_documents, {0: None, 1: None}),
        (corpus_pipeline.keep_one_of_each_class, {}),
        (corpus_pipeline.cut_repeated_passages, {2: f"{FIRST} ", 3: None}),
        (corpus_pipeline.drop_contaminated, {}),
    ],
)
def test_stage_handles_nulls_and_preserves_all_columns(spark, tmp_path, stage, changes):
    docs = documents(spark, [None, "", f"{FIRST} {PASSAGE}", PASSAGE], langs=[None] * 4)
    result_df = save(stage(spark, docs, write_tables(spark, tmp_path, docs)))
    expected = {row.doc_id: row.asDict() for row in docs.collect()}
    for doc_id, text in changes.items():
        row = expected.pop(doc_id)
        if text:
            expected[doc_id] = row | {"text": text, "n_chars": len(text)}
    assert result_df.dtypes == docs.dtypes
    assert {row.doc_id: row.asDict() for row in result_df.collect()} == expected


@pytest.mark.parametrize("query", [corpus_pipeline.run, *COMMANDS.values()])
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert (
        query(spark, write_tables(spark, tmp_path, documents(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.cut_repeated_passages, [2, 3]),
        (corpus_pipeline.drop_contaminated, [1, 3]),
        (corpus_pipeline.encode_tokens, [1, 2, 3]),
    ],
)
def test_downstream_stages_handle_duplicate_rows_consistently(
    spark, tmp_path, stage, kept
):
    docs = documents(spark, [CLEAN, ITEM, "a few words"] * 2, [1, 2, 3] * 2)
    result_df = stage(spark, docs, write_tables(spark, tmp_path, docs))
    assert_rows(result_df, "doc_id", [(doc_id,) for doc_id in kept * 2])


def test_deduplication_breaks_id_and_text_ties_using_other_columns(spark, tmp_path):
    docs = documents(
        spark, [ORIGINAL] * 5, [1] * 5, langs=["de", "es", "fr", "en", "ar"]
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_class(spark, docs, str(tmp_path))
    assert_rows(deduplicated_df, "lang", [("fr",)])
