"""Tests for language identification, using synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliptrail.llm import language, queries
from cliptrail.llm.blocks import lengths_to_bounds
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose

SYLLABLES = {"aa": "ba ko mi tu re", "bb": "sch ung ei tz ö", "cc": "да ни ко ст ро"}


def generate_text(lang, words, seed=0):
    return prose(seed, words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 3
    texts = [generate_text(lang, 300, seed) for seed, lang in enumerate(langs, 1)]
    docs = documents(
        spark, [*texts, None, "12", "unlabelled"], langs=[*langs, "aa", "digits", None]
    )
    return language.train(docs)


@settings(max_examples=100)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 99),
    st.integers(0, 6),
)
def test_viterbi_finds_optimal_path_for_each_text(lengths, seed, penalty):
    bounds = lengths_to_bounds(lengths)
    scores = np.random.default_rng(seed).integers(-6, 1, (3, bounds[-1])).astype(float)
    labels = language.viterbi(scores, bounds, penalty)

    def score_path(path, start):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[label, start + i] for i, label in enumerate(path))
            - penalty * switches
        )

    for start, end in pairwise(bounds):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == best_score


@settings(max_examples=200)
@given(
    lengths=st.lists(st.integers(0, 90), max_size=4),
    seed=st.integers(0, 99),
    penalty=st.sampled_from([0, 2, 15, 1000]),
    stride=st.integers(1, 20),
)
def test_strided_viterbi_matches_single_pass(lengths, seed, penalty, stride):
    bounds = lengths_to_bounds(lengths)
    scores = (
        np.random.default_rng(seed).integers(-3, 1, (3, bounds[-1])).astype(np.float32)
    )
    expected = language.viterbi(scores, bounds, penalty, stride=bounds[-1] + 1)
    assert (
        language.viterbi(scores, bounds, penalty, stride).tolist() == expected.tolist()
    )


def test_spans_split_on_passages_and_script_changes_but_not_isolated_words(
    spark, model
):
    first = generate_text("aa", 30)
    second = generate_text("bb", 12).upper()
    texts = [f"😀 {first}. {second}!", f"{first} schung {first}", f"{first}да{first}"]
    texts += [generate_text("bb", 2000) + " " + generate_text("aa", 30_000)]
    mixed_lang, isolated_word, mixed_script, long_doc = by_id(
        language.identify(documents(spark, texts), model)
    )
    assert [(texts[0][start:end], lang) for start, end, lang in mixed_lang.spans] == [
        (first, "aa"),
        (second, "bb"),
    ]
    assert mixed_lang.lang_pred == "aa" and 0.5 < mixed_lang.score < 0.8
    assert (len(isolated_word.spans), isolated_word.score) == (1, pytest.approx(1))
    assert [span.lang for span in mixed_script.spans] == ["aa", "cc", "aa"]
    assert (long_doc.lang_pred, len(long_doc.spans)) == ("aa", 2)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == [*SYLLABLES]
    texts = [*EDGE_CASE_TEXTS, "12 ²", "\u0301", "עברית"]
    for row, text in zip(
        by_id(language.identify(documents(spark, texts), model)), texts, strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert (0 < row.score <= 1) if has_letter else (row.score, row.spans) == (0, [])
    edge_case_docs = documents(spark, [None, None, ""], [1, 1, None])
    assert_rows(
        language.identify(edge_case_docs, model),
        "doc_id lang_pred",
        [(1, "und")] * 2 + [(None, "und")],
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, ["some words"], langs=[None])
    assert_rows(
        language.identify(docs, language.train(docs)), "lang_pred score", [("und", 0.0)]
    )


def test_query_supports_300_languages(spark, tmp_path):
    langs = [f"l{i:03}" for i in range(300)] * 8
    texts = [chr(0x4E00 + int(lang[1:])) * 5 for lang in langs]
    documents(spark, texts, langs=langs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = by_id(queries.document_languages(spark, str(tmp_path)))
    assert [row.lang_pred for row in rows] == langs


def test_letter_count_ties_are_broken_by_language_name(spark, model):
    docs = documents(spark, ["bako mitu дани кост", "дани кост bako mitu"])
    assert_rows(language.identify(docs, model), "lang_pred", [("aa",)] * 2)
