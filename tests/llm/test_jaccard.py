"""Tests for Jaccard near-duplicate clustering, using synthetic texts."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliptrail.llm import jaccard
from cliptrail.llm.jaccard import cluster_near_duplicates
from cliptrail.llm.prefix_tree import PrefixTree
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose

SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
)


def collect_clusters(df):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


@settings(max_examples=300)
@given(SETS_STRATEGY, st.integers(1, 10))
def test_prefix_tree_clusters_match_pairwise_comparison(sets, threshold_tenths):
    sizes = [len(shared) + n_unique for shared, n_unique in sets]
    members = range(len(sets))
    tree = PrefixTree([np.array(sorted(shared)) for shared, _ in sets], sizes, members)
    for probe in members:
        tree.link(probe, Fraction(threshold_tenths, 10))
    expected_roots = list(members)
    neighbors = dict(tree.partners(np.array(members), Fraction(threshold_tenths, 10)))
    for a, b in combinations(members, 2):
        overlap = len(sets[a][0] & sets[b][0])
        is_similar = 10 * overlap >= threshold_tenths * (sizes[a] + sizes[b] - overlap)
        assert (b in neighbors.get(a, [])) == (a in neighbors.get(b, [])) == is_similar
        if is_similar:
            low, high = sorted((expected_roots[a], expected_roots[b]))
            expected_roots = [low if root == high else root for root in expected_roots]
    assert [tree.class_of(member) for member in members] == expected_roots


def test_dense_and_chained_clusters_match_brute_force_across_tiles(spark):
    base = prose(1, 200)
    chain = [prose(2, 150)]
    long_text = prose(3, 40_000)
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 100 + step, 2))
    variants = [apply_random_edits(base, 200 + n, 4) for n in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two",
        *chain[::-1],
        long_text,
        apply_random_edits(long_text, 4, 50),
        *variants,
    ]
    texts += [apply_random_edits(base, n, n % 9) for n in range(40)]
    texts += [
        apply_random_edits(variant, 300 + n, 2) for n, variant in enumerate(variants)
    ]
    texts += [f"{base[:500]} {prose(n, n)}" for n in range(5, 25)]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), words=4, threshold=0.85, tile_sets=5
    )
    assert collect_clusters(clusters_df) == brute_force.find_duplicate_clusters(
        dict(enumerate(texts)), 4, 85
    )


def test_links_are_counted_once_across_groups_tiles_and_duplicates(spark):
    base = prose(1, 200)
    variants = [apply_random_edits(base, n, n % 7) for n in range(40)]
    variants += [
        apply_random_edits(text, 100 + n, 1) for n, text in enumerate(variants[:20])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *variants[::3],
        *variants[::5],
    ]
    ids = list(range(len(texts)))
    docs = documents(spark, [*texts, base], [*ids, None])
    clusters_df = cluster_near_duplicates(
        docs, words=4, threshold=0.85, tile_sets=5, count_links=True
    )
    pairs = brute_force.links(dict(enumerate(texts)), 4, 85)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    assert dict(clusters_df.select("doc_id", "n_links").collect()) == {
        i: link_counts[i] for i in [*ids, None]
    }
    assert cluster_near_duplicates(docs.limit(0), count_links=True).collect() == []


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    def make_text(n_words, prefix):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        make_text(20, "a"),
        make_text(17, "a"),
        make_text(20, "b"),
        make_text(16, "b"),
    ]
    texts += [make_text(20, "b"), make_text(20, "b"), "smaller", make_text(20, "a")]
    docs = documents(spark, texts, [1, 2, 3, 4, 5, 5, 5, None])
    expected = {
        1: (20, 1),
        2: (17, 1),
        3: (20, 3),
        4: (16, 4),
        5: (20, 3),
        None: (20, None),
    }
    assert (
        collect_clusters(cluster_near_duplicates(docs, words=1, threshold=0.85))
        == expected
    )


def test_rejects_non_integer_ids(spark):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        cluster_near_duplicates(
            spark.sql("SELECT 'first' AS doc_id, 'some words' AS text")
        )


def test_link_counting_avoids_pairwise_comparison_of_close_duplicates(
    spark, monkeypatch
):
    base = prose(1, 300)
    assignment_counts = []
    original_in_tiles = jaccard._in_tiles
    texts = [apply_random_edits(base, n, 1) for n in range(200)] + [
        apply_random_edits(base, n, 5) for n in range(3)
    ]

    def spy_in_tiles(assignments_df, sets_df):
        assignment_counts.append(assignments_df.count())
        return original_in_tiles(assignments_df, sets_df)

    monkeypatch.setattr(jaccard, "_in_tiles", spy_in_tiles)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), 4, 0.85, tile_sets=8, count_links=True
    )
    link_counts = Counter(
        doc_id
        for pair in brute_force.links(dict(enumerate(texts)), 4, 85)
        for doc_id in pair
    )
    assert dict(clusters_df.select("doc_id", "n_links").collect()) == {
        n: link_counts[n] for n in range(203)
    }
    assert assignment_counts[-1] < 2 * assignment_counts[0]
