"""Tests for repeated passage removal, using synthetic texts."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliptrail.llm.blocks import lengths_to_bounds
from cliptrail.llm.repeats import remove_repeats
from cliptrail.llm.suffix_sort import bucket_runs, find_tied_suffixes
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose

SMALL_ALPHABET_STRATEGY = st.text("ab\0", max_size=80).map(str.encode)
PASSAGE = prose(0, 40)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"{prose(n, n)} {PASSAGE} {prose(n + 50, 9)}" for n in range(1, 30)),
    *(apply_random_edits(PASSAGE, n, 2) for n in range(6)),
    prose(90, 30) * 2,
    prose(91, 30_000) + PASSAGE,
    prose(92, 40)[:39],
    prose(92, 40)[:39],
]


@settings(max_examples=200)
@given(SMALL_ALPHABET_STRATEGY, st.integers(1, 20))
def test_tied_suffixes_match_repeated_windows(data, depth):
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    starts = np.arange(len(windows))
    tied_starts = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, starts * 0, depth
    )
    assert sorted(tied_starts) == [
        i for i, window in enumerate(windows) if windows.count(window) > 1
    ]


@settings(max_examples=200)
@given(
    st.lists(SMALL_ALPHABET_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 10),
    st.integers(0, 9),
)
def test_each_window_maps_to_one_bucket_by_content(texts, anchor_size, extra_size):
    tokens = np.frombuffer(b"".join(texts), np.uint8)
    window_size = anchor_size + extra_size
    runs = bucket_runs(
        tokens, lengths_to_bounds([*map(len, texts)]), window_size, anchor_size
    )
    buckets = {}
    seen = []
    for text_index, start, n_windows, bucket, n_anchors in zip(*runs, strict=True):
        contents = [
            texts[text_index][i : i + window_size]
            for i in range(start, start + n_windows)
        ]
        assert all(
            buckets.setdefault(content, bucket) == bucket for content in contents
        )
        assert n_anchors > 1 or len(set(contents)) == n_windows
        seen += contents
    assert seen == [
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    ]


def test_byte_mode_matches_brute_force_when_buckets_are_repartitioned(spark):
    duplicate_text = prose(93, 30)
    shared_id_text = prose(94, 30)
    texts = [
        *TEXTS,
        duplicate_text,
        duplicate_text,
        shared_id_text,
        f"{PASSAGE} without id",
    ]
    ids = [*range(len(TEXTS)), -1, -1, -1, None]
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text), tuple(spans), brute_force.remove_spans(text, spans))
        for doc_id, text, spans in zip(
            ids,
            encoded_texts,
            brute_force.find_repeated_spans(encoded_texts, 40),
            strict=True,
        )
    ]
    rows = remove_repeats(
        documents(spark, texts, ids), window=40, bucket_rows=3
    ).collect()
    assert to_multiset(
        (r.doc_id, r.n_bytes, tuple(r.spans), r.kept) for r in rows
    ) == to_multiset(expected)


def test_word_mode_ignores_whitespace_differences(spark):
    texts = [*TEXTS, PASSAGE.replace(" ", " \n")]
    words = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    spans = brute_force.find_repeated_spans(
        [tuple(word[0] for word in doc_words) for doc_words in words], 12
    )
    rows = remove_repeats(
        documents(spark, texts), 12, "words", carry=["lang"]
    ).collect()
    assert {row.doc_id: (row.lang, row.spans) for row in rows} == {
        doc_id: (
            "en",
            [
                (words[doc_id][start].start(), words[doc_id][end - 1].end())
                for start, end in doc_spans
            ],
        )
        for doc_id, doc_spans in enumerate(spans)
    }


def test_window_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), window=0)
