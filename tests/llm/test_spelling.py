"""Tests for spelling variant grouping, using synthetic words and misspellings."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from cliptrail.llm.spelling import LATIN_LETTERS, group_variants, extract_words
from tests.helpers import assert_rows, to_multiset
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, prose


def make_word_counts_df(spark, counts):
    rows = [(word, 0, 0) for word in Counter(counts).elements()]
    return make_df(
        spark, "word string, n int, count int", [*rows, (None, 0, 0)]
    ).repartition(3)


@pytest.mark.parametrize(("parts", "bucket_words"), [(3, 10_000), (6, 4), (7, 0)])
def test_dense_clusters_match_brute_force_regardless_of_bucketing(
    spark, parts, bucket_words
):
    rng = random.Random(parts)
    words = ["".join(w) for size in range(8) for w in product("ab", repeat=size)]
    words += [
        "".join(rng.choices("abcdeéfgß😀", k=rng.randint(2, 4))) for _ in range(600)
    ]
    counts = {word: rng.choice([1, 1, 2, 2, 3, 4, 8, 16]) for word in words}
    variants_df = group_variants(
        make_word_counts_df(spark, counts), 0, 1, parts=parts, bucket_words=bucket_words
    )
    assert to_multiset(variants_df.collect()) == to_multiset(
        brute_force.find_spelling_variants(counts)
    )


def test_preferred_forms_require_double_frequency_and_resolve_to_root(spark):
    chain = {"chain" + "s" * step: 3 * 2**step for step in range(7)}
    ties = {"house": 3, "mouse": 6, "Louse": 6, "hoùse": 6, "horse": 2, "hose": 50}
    variants_df = group_variants(
        make_word_counts_df(spark, chain | ties | {"table": 3, "cable": 5, "tabel": 9})
    )
    expected = [
        (word, word + "s", "chainssssss", 1 + (word != "chain"))
        for word in [*chain][:-1]
    ]
    expected += [
        ("chainssssss", None, "chainssssss", 1),
        ("house", "Louse", "Louse", 3),
    ]
    root_neighbor_counts = {
        "mouse": 2,
        "Louse": 2,
        "hoùse": 1,
        "table": 1,
        "cable": 1,
        "tabel": 0,
    }
    expected += [
        (word, None, word, n_neighbors)
        for word, n_neighbors in root_neighbor_counts.items()
    ]
    assert_rows(variants_df, "word form root n_near", expected)


def test_handles_edge_case_texts_and_very_long_words(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 2999, "x" * 3000, "Grö×e GRÖ×E", prose(1, 60)] * 3
    texts.append(prose(2, 30_000, "a b c"))
    tokens = (
        token
        for text in texts
        for token in re.findall(LATIN_LETTERS, brute_force.lower(text))
    )
    counts = {
        word: n for word, n in Counter(tokens).items() if len(word) >= 5 and n >= 3
    }
    docs = documents(spark, texts, [None, *[1] * (len(texts) - 1)])
    assert to_multiset(group_variants(extract_words(docs)).collect()) == to_multiset(
        brute_force.find_spelling_variants(counts)
    )
