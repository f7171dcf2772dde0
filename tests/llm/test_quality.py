"""Tests for quality filtering, using synthetic texts (some deliberately low quality) and labels."""

import math

import pytest
from pyspark.sql import functions as F

from cliptrail.llm import quality
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, make_df, prose

LABELS_SCHEMA = "doc_id long, quality int"


def make_text_with_symbols(seed, symbols_per_word):
    return prose(seed, 100) + "#" * round(100 * symbols_per_word)


def test_metrics_match_brute_force_without_python_udfs(spark):
    boundary_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text[:-12] + " a b c d e",
        "a a a a a",
        "a a a a a a <|>",
    ]
    texts += [prose(1, 60_000, "a b c"), *(prose(n, 40, "a") for n in range(20))]
    metrics_df = quality.compute_quality_metrics(documents(spark, texts))
    for row, text in zip(by_id(metrics_df), texts, strict=True):
        assert brute_force.quality_counts(text).items() <= row.asDict().items()
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many windows, about 20 pairs collide on the 33-bit hash used to select candidates.
    text = " ".join(map(str, [*range(600_000), *range(7)]))
    assert (
        quality.compute_quality_metrics(documents(spark, [text])).first().n_repeat_words
        == 14
    )


def test_binomial_tail_is_accurate_when_leading_terms_underflow(spark):
    cases = [(0, 1), (0, 90), (3, 200), (7, 7), (950, 20_000)]
    tail = quality.binomial_tail(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        make_df(spark, "k long, n long", cases).select("*", tail).collect()
    ):
        expected = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        assert actual == pytest.approx(expected, rel=1e-9)


def test_thresholds_are_calibrated_per_stratum_from_labels(spark):
    # (stratum, symbols per word, label, row count, kept). Acceptable ratios vary by stratum.
    cases = [
        ("prose", 0.0, 1, 100, True),
        ("prose", 0.3, 0, 10, False),
        ("prose", 0.3, None, 3, False),
        (None, 0.3, 1, 100, True),
        (None, 0.55, 0, 10, False),
        (None, 0.2, 0, 200, True),
        ("few labels", 0.0, 1, 70, True),
        ("few labels", 0.9, 0, 10, True),
    ]
    rows = [case for case in cases for _ in range(case[3])]
    texts = [make_text_with_symbols(doc_id, row[1]) for doc_id, row in enumerate(rows)]
    docs = documents(spark, texts, langs=[row[0] for row in rows])
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, row[2]) for doc_id, row in enumerate(rows)] * 2
    )
    # 70 positive labels reach significance for a single stratum, but not after Bonferroni
    # correction for three strata. Duplicate rows must not increase the sample size.
    assert 0.05 / 3 < 0.95**70 < 0.05
    result_df = quality.apply_quality_rules(docs.union(docs), labels_df)
    assert_rows(
        result_df,
        "doc_id kept",
        [(doc_id, row[4]) for doc_id, row in enumerate(rows)] * 2,
    )


def test_only_base_rules_apply_without_labels(spark):
    docs = documents(
        spark, [None, make_text_with_symbols(1, 5), "too short"], [1, None, 1]
    )
    result_df = quality.apply_quality_rules(
        docs, make_df(spark, LABELS_SCHEMA, [(None, 1)]), stratum=None
    )
    assert_rows(
        result_df,
        "doc_id kept level",
        [(1, False, None), (None, True, None), (1, False, None)],
    )
