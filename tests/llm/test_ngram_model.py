"""Tests for the n-gram language model, using synthetic texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cliptrail.llm import elias_fano, ngram_model
from cliptrail.llm.ngram_layout import ShardLayout, pack, unpack
from cliptrail.llm.ngram_trie import Trie, write_trie
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose

NUMBERS_STRATEGY = st.lists(st.integers(0, 300) | st.integers(0, 2**50), max_size=200)


@settings(max_examples=200)
@given(NUMBERS_STRATEGY, NUMBERS_STRATEGY)
def test_elias_fano_returns_values_and_successors(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    encoded = elias_fano.EliasFano(iter(elias_fano.encode(values)))
    indices, is_exact_match = encoded.successor(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_handles_dense_and_sparse_lookups():
    values = np.cumsum(np.random.default_rng(1).integers(0, 50, 50_000))
    encoded = elias_fano.EliasFano(iter(elias_fano.encode(values)))
    for step in (1, 997):
        indices = np.arange(0, len(values), step)
        targets = values[::step] + 1
        assert encoded[indices].tolist() == values[::step].tolist()
        assert (
            encoded.successor(targets)[0].tolist()
            == np.searchsorted(values, targets).tolist()
        )


def test_multi_block_corpus_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 2000)
    texts = [*EDGE_CASE_TEXTS, *(prose(n, 60) for n in range(40))]
    corpus = ngram_model.index_words(documents(spark, texts), F.col("doc_id") % 5 > 0)
    reference_scorer = brute_force.train_language_model(
        [t for n, t in enumerate(texts) if n % 5], (0.9, 0.9)
    )
    rows = by_id(ngram_model.score(corpus, ngram_model.train(corpus)))
    assert corpus.size > 10
    for row, text in zip(rows, texts, strict=True):
        assert row.score == pytest.approx(
            reference_scorer(text), abs=0.01 * row.n_tokens
        )


def test_elias_fano_encoding_is_compact():
    assert (
        sum(part.nbytes for part in elias_fano.encode(np.arange(10_000) * 1000)) * 8
        < 14 * 10_000
    )


@settings(max_examples=100)
@given(NUMBERS_STRATEGY)
def test_pack_unpack_round_trip(values):
    columns = np.array([values, values[::-1]], np.int64)
    bounds = [0, len(values) // 3, len(values)]
    unpacked_columns, unpacked_bounds = unpack(pack(columns, np.array(bounds)), 2)
    assert (unpacked_columns.tolist(), unpacked_bounds.tolist()) == (
        columns.tolist(),
        bounds,
    )


def test_frequent_words_are_split_across_dedicated_shards():
    layout = ShardLayout([(500, 1), (90, 2), (7, 30), (1, 200)], shard_tokens=8)
    ids = np.arange(layout.unknown + 1)
    for word_id, min_shards in [(0, 20), (2, 5), (40, 1)]:
        shards = layout.shards(ids, np.full(len(ids), word_id), ids)
        assert len(set(shards)) >= min_shards
        next_word_shards = layout.shards(ids, np.full(len(ids), word_id + 1), ids)
        for shard in set(shards):
            assert (
                layout.is_slice(shard)
                == (word_id < layout.sliced_words)
                == (min_shards > 1)
            )
            assert not (layout.is_slice(shard) and shard in next_word_shards)
            assert (np.diff(ids[shards == shard]) == 1).all()


def test_trie_probabilities_sum_to_one_for_any_context(tmp_path):
    ngrams = np.random.default_rng(1).zipf(1.5, (3, 5000)) % 50
    write_trie(
        str(tmp_path / "trie"), ngrams, np.ones(5000), np.full(5000, 1 / 60), (0.7, 1.0)
    )
    trie = Trie(str(tmp_path / "trie"), 2)
    for context in [(1, 1), (2, 49), (1, 55), (55, 1)]:
        query_ngrams = [np.arange(60), *(np.full(60, word_id) for word_id in context)]
        log_probs = trie.log_probabilities(query_ngrams, np.log10(np.full(60, 1 / 60)))
        assert (10**log_probs).sum() == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize("discounts", [(0.9, 0.9), (0.9, 1.0), (0.5, 0.6, 0.7)])
def test_new_corpus_scores_match_brute_force_within_quantization_error(
    spark, discounts
):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0, 30_000, "a b c"),
        *(prose(n, 50) for n in range(20)),
    ]
    model = ngram_model.train(
        ngram_model.index_words(documents(spark, training_texts)), discounts
    )
    texts = [
        *training_texts[-3:],
        *EDGE_CASE_TEXTS,
        prose(30, 300, "a b c d"),
        "never seen before",
    ]
    corpus = ngram_model.index_words(
        documents(spark, texts), vocabulary=model.vocabulary
    )
    reference_scorer = brute_force.train_language_model(training_texts, discounts)
    for row, text in zip(by_id(ngram_model.score(corpus, model)), texts, strict=True):
        assert row.n_tokens == len(brute_force.tokenize(text))
        assert row.score == pytest.approx(
            reference_scorer(text), abs=0.01 * row.n_tokens
        )


def test_contexts_split_across_shards_predict_held_out_text(spark):
    texts = [
        " ".join(f"the {w} {w}x" for w in prose(n, 60, "a b").split())
        for n in range(40)
    ]
    corpus = ngram_model.index_words(
        documents(spark, texts), F.col("doc_id") >= 5, shard_tokens=300
    )
    model = ngram_model.train(corpus)
    assert model.shards.agg(F.max("tokens")).first()[0] < 35 * 60 * 0.6
    reference_scorer = brute_force.train_language_model(texts[5:], model.discounts)
    for row in ngram_model.score(corpus, model).filter("NOT training").collect():
        assert row.score > row.unigram_score / 2
        assert row.score == pytest.approx(reference_scorer(texts[row.doc_id]), rel=0.1)


@pytest.mark.parametrize("discounts", [(0.9, 1.0), (0.8,), (0.5, 0.6, 0.7)])
def test_scores_are_independent_of_shard_size(spark, discounts):
    phrases = [
        "in the house",
        "on the table",
        "at the door of the house",
        "the the end",
        "",
    ]
    training_texts = [
        *phrases * 30,
        "by the sea",
        "in the sea",
        *(prose(n, 12) for n in range(10)),
    ]
    texts = [
        *phrases,
        "in the table",
        "on the",
        "by the door",
        "in the unseen",
        "unseen the end",
    ]
    texts += training_texts[-4:]
    docs = documents(spark, [*texts, *training_texts])
    reference_scorer = brute_force.train_language_model(training_texts, discounts)
    for shard_tokens in (8, 1 << 30):
        corpus = ngram_model.index_words(
            docs, F.col("doc_id") >= len(texts), None, shard_tokens
        )
        scores_df = ngram_model.score(corpus, ngram_model.train(corpus, discounts))
        for row, text in zip(
            by_id(scores_df.filter("NOT training")), texts, strict=True
        ):
            assert row.score == pytest.approx(
                reference_scorer(text), abs=0.01 * row.n_tokens
            ), text


def test_trigram_seen_once_scores_higher_than_unseen_trigram(spark):
    # The first two texts have the same word and bigram counts, and differ only in their trigrams.
    texts = ["a b c", "a b e", "a b c", "d b e"]
    corpus = ngram_model.index_words(documents(spark, texts), F.col("doc_id") >= 2)
    seen, unseen, *_ = by_id(ngram_model.score(corpus, ngram_model.train(corpus)))
    assert seen.score > unseen.score + 0.1


def test_all_tokens_are_unknown_without_training_rows(spark):
    corpus = ngram_model.index_words(
        documents(spark, ["a b", "a b", None], [1, 1, None]), False
    )
    scores_df = ngram_model.score(corpus, ngram_model.train(corpus))
    assert_rows(
        scores_df,
        "doc_id n_tokens n_known score",
        [(1, 3, 0, 0.0)] * 2 + [(None, 1, 0, 0.0)],
    )


def test_duplicate_rows_are_counted_and_null_ids_are_scored(spark):
    texts = ["a b c", "a b c", "a b d", "a b d e"]
    ids = [1, 1, None, None]
    corpus = ngram_model.index_words(documents(spark, texts, ids))
    model = ngram_model.train(corpus)
    reference_scorer = brute_force.train_language_model(texts, model.discounts)
    rows = (
        ngram_model.score(corpus, model).orderBy(F.desc("doc_id"), "n_tokens").collect()
    )
    assert [row.doc_id for row in rows] == ids
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference_scorer, texts)), abs=0.02
    )
