"""Tests for BM25 indexing and top-k search, using synthetic texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliptrail.llm.best_position import ImpactLists
from cliptrail.llm.blocks import lengths_to_bounds
from cliptrail.llm.search import Index, Ranking, build_index, combine_indexes, search
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, prose

NO_COMPETITORS = np.empty(0, np.int64)
ITEMS_SCHEMA = "item_id long, text string, term string, block int"


def make_posting_lists(impacts):
    """Build posting lists from `impacts[term, row]`; a negative value means the term is absent."""
    present = impacts >= 0
    return ImpactLists(
        lengths_to_bounds(present.sum(axis=1)), present.nonzero()[1], impacts[present]
    )


def make_items_df(spark, items):
    return make_df(spark, ITEMS_SCHEMA, [(*item, "extra", 0) for item in items])


@settings(max_examples=300)
@given(
    seed=st.integers(0, 999),
    count=st.integers(1, 6),
    step=st.integers(1, 4),
    rivals=st.lists(st.integers(1, 12), max_size=6),
)
def test_shard_top_k_matches_exhaustive_scoring(seed, count, step, rivals):
    impacts = np.random.default_rng(seed).integers(-3, 5, (5, 40))
    terms = np.arange(seed % 5, 5)
    scores = impacts[terms].clip(0).sum(axis=0)
    top_rows = sorted(np.flatnonzero(scores), key=lambda row: (-scores[row], row))[
        :count
    ]
    expected = [
        row
        for row in top_rows
        if (np.append(scores, rivals) > scores[row]).sum() < count
    ]
    result = make_posting_lists(impacts).top(
        terms, count, np.array(rivals, np.int64), step
    )
    assert (result.rows.tolist(), result.scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


def test_best_position_bound_terminates_earlier_than_last_read_bound():
    # Scoring the three list heads covers the first three positions of every list.
    # A bound based on the heads alone would be 300, too high to terminate early.
    top_impacts = np.array([[100, 90, 80], [80, 100, 90], [90, 80, 100]])
    impacts = np.hstack([top_impacts, np.full((3, 1000), 70)])
    result = make_posting_lists(impacts).top(np.arange(3), 1, NO_COMPETITORS, step=1)
    assert (result.rows.tolist(), result.scores.tolist(), result.scored) == (
        [0],
        [270],
        3,
    )


def test_search_continues_when_threshold_equals_kth_score():
    result = make_posting_lists(np.array([[5, 9, 1], [5, 1, 9]])).top(
        np.arange(2), 1, NO_COMPETITORS, step=1
    )
    assert result.rows.tolist() == [0]


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms"), [(1500, 400), (1 << 23, 50_000)]
)
def test_ranking_matches_brute_force_for_edge_case_documents_and_queries(
    spark, shard_bytes, block_terms
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, n) for n in range(60)),
        *[prose(7, 7)] * 20,
        prose(1, 40_000),
    ]
    docs = [*enumerate(texts[::-1]), (3, texts[-2]), (None, texts[-2]), (None, "one")]
    items = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "unknown", prose(7, 7), prose(2, 3000), "BA, ba; Ko!"]
        )
    ]
    items += [(None, "one ba"), (None, "ko"), (50, "mi"), (50, "mi"), (50, "tu")]
    ids, texts = zip(*docs, strict=True)
    index = build_index(documents(spark, texts, ids), shard_bytes=shard_bytes)
    result_df = search(index, make_items_df(spark, items), 8, block_terms=block_terms)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force.rank_by_bm25(docs, items, 8)
    )


def test_saved_index_supports_custom_bm25_parameters_and_string_ids(spark, tmp_path):
    docs = [(f"d{n}", prose(n, 5 * n)) for n in range(30)]
    items = [(1, prose(0, 20))]
    build_index(
        make_df(spark, "doc_id string, text string", docs), str(tmp_path / "index")
    )
    index = Index.of(spark.read.parquet(str(tmp_path / "index")))
    result_df = search(index, make_items_df(spark, items), 10, Ranking(k1=12, b=75))
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force.rank_by_bm25(docs, items, 10, k1=12, b=75)
    )


def test_combined_incremental_indexes_match_full_corpus_ranking(spark):
    batches = [
        [(n, prose(n % 25, n % 25)) for n in range(start, 60, 2)] for start in (0, 1)
    ] + [[]]
    index = combine_indexes(
        *(
            build_index(make_df(spark, "doc_id long, text string", batch))
            for batch in batches
        )
    )
    items = [(n, prose(n, 6)) for n in range(5)]
    result_df = search(index, make_items_df(spark, items), 7)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force.rank_by_bm25(batches[0] + batches[1], items, 7)
    )


def test_returns_no_results_for_empty_inputs_or_zero_weight_terms(spark):
    zero_weight_index = build_index(documents(spark, ["word"] * 600))
    assert (
        search(zero_weight_index, make_items_df(spark, [(1, "word")])).collect() == []
    )
    assert search(zero_weight_index, make_items_df(spark, [])).collect() == []
    empty_index = build_index(documents(spark, [None]))
    assert search(empty_index, make_items_df(spark, [(1, "word")])).collect() == []
