"""Tests for benchmark contamination detection. All texts and benchmark items are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliptrail.llm.contamination import find_contamination, index_benchmark, search
from cliptrail.llm.tables import save
from cliptrail.llm.wu_manber import Matcher
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, make_df, prose

ITEMS_SCHEMA = "item_id long, text string"


@settings(max_examples=100)
@given(st.integers(0, 1000), st.integers(1, 7), st.integers(2, 30))
def test_wu_manber_finds_all_occurrences(seed, pattern_length, vocab_size):
    rng = np.random.default_rng(seed)
    word_ids = rng.integers(-1, vocab_size, 700, np.int32)
    windows = brute_force.windows(word_ids.tolist(), pattern_length)
    patterns = sorted({windows[i] for i in (0, -1, *rng.integers(0, len(windows), 8))})
    matches = zip(*Matcher(np.array(patterns, np.int32)).search(word_ids), strict=True)
    assert sorted(matches) == [
        (i, patterns.index(w)) for i, w in enumerate(windows) if w in patterns
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 6000])
def test_matches_brute_force_with_single_or_sharded_index(spark, part_bytes):
    long_item = prose(1, 2500)
    short_item = prose(2, 30)
    words = long_item.split()
    items = [
        (10, short_item),
        (9, short_item),
        (9, short_item),
        (3, long_item),
        (4, "ONE, two!"),
        (5, "école"),
        (6, "?"),
    ]
    items += [(7, None), (None, "no name"), (8, "a " * 20)]
    texts = [
        *EDGE_CASE_TEXTS,
        short_item.upper().replace(" ", "-_"),
        " ".join(words[1018:1031]),
        "x no name",
    ]
    texts += [
        " ".join(words[:12]),
        " ".join(words[12:24]),
        f"{prose(3, 40_000)} {long_item} one two",
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        part_bytes=part_bytes,
    )
    actual = [(row.n_words, row.spans, row["items"]) for row in by_id(result_df)]
    assert actual == list(brute_force.contamination(texts, items, 13))


def test_applies_five_percent_threshold_including_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark, [f"hit {prose(1, n)}" for n in (19, 19, 20)] + [None], [1, 1, None, 2]
    )
    result_df = find_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, "hit")]))
    assert_rows(
        result_df,
        "doc_id contaminated",
        [(1, True), (1, True), (None, False), (2, False)],
    )
    assert_rows(
        find_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, [])),
        "n_hit",
        [(0,)] * 4,
    )


def test_sharded_index_scans_documents_once_without_shuffle(spark):
    shared_ngram = prose(0, 13)
    items = [
        (item_id, f"{prose(item_id, item_id % 40)} {shared_ngram * (item_id % 3 == 0)}")
        for item_id in range(1, 300)
    ]
    texts = [
        shared_ngram,
        " ".join(text for _, text in items[::7]),
        None,
        *shared_ngram.split(" ", 1),
    ]
    index = index_benchmark(make_df(spark, ITEMS_SCHEMA, items), part_bytes=4000)
    result_df = search(save(documents(spark, texts)), index)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert len(index) > 8
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    actual = [(row.n_words, row.spans, row["items"]) for row in by_id(result_df)]
    assert actual == list(brute_force.contamination(texts, items, 13))
