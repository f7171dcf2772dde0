"""Tests for license detection, using synthetic notices."""

import re

from hypothesis import given
from hypothesis import strategies as st

from cliptrail.llm.license_rules import SIGNATURES, Signature
from cliptrail.llm.licenses import scan_licenses
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents

NOTICES = {
    "Released under the MIT\nLicense.": ["mit"],
    "Komm mit! No license; permit license; mit licenses": [],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License v3.0 or the Apache License, Version 2.0": [
        "apache-2.0",
        "gpl-3.0",
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike (CC BY-NC-SA 4.0)": [
        "cc-by-nc-sa"
    ],
    "It is not licensed under the GNU General Public License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
}
SAMPLE_STRATEGIES = [
    st.from_regex(rule.pattern.replace("[^ ]+", "x"), fullmatch=True)
    for rule in SIGNATURES
]


def detect_licenses_brute_force(text, signatures):
    """Run every signature without a prefilter, and compare every pair of matches."""
    normalized = " ".join(["", *brute_force.extract_normalized_words(text), ""])
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
            label,
            priority,
        )
        for rule_index, (label, priority, _, pattern) in enumerate(signatures)
        for match in re.finditer(f" (?:{pattern})(?= )", normalized)
    ]

    def suppresses(candidate, target):
        if candidate[4] != target[4]:
            return (
                candidate[4] > target[4]
                and candidate[0] < target[1]
                and target[0] < candidate[1]
            )
        if candidate[:2] == target[:2]:
            return candidate[2] < target[2]
        return candidate[0] <= target[0] and target[1] <= candidate[1]

    return sorted(
        (*target, any(suppresses(candidate, target) for candidate in detections))
        for target in detections
    )


def test_notices_get_most_specific_label(spark):
    rows = by_id(scan_licenses(documents(spark, [*NOTICES, *EDGE_CASE_TEXTS])))
    assert [row.labels for row in rows] == [
        *NOTICES.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)


@given(st.tuples(*SAMPLE_STRATEGIES))
def test_prefilter_and_overlap_resolution_match_brute_force(spark, samples):
    texts = [*samples, *(" ".join(samples[start::7]) for start in range(7))]
    for row, text in zip(
        by_id(scan_licenses(documents(spark, texts))), texts, strict=True
    ):
        assert row.detections == detect_licenses_brute_force(text, SIGNATURES)


def test_handles_ties_many_matches_and_null_or_duplicate_ids(spark):
    signatures = [Signature("first", 2, "a", "a b"), Signature("second", 2, "b", "a b")]
    docs = documents(spark, ["A b " * 20_000, "a b", "a b"], [None, 1, 1])
    assert_rows(
        scan_licenses(docs, signatures).selectExpr(
            "doc_id", "size(detections) n", "labels[0] label"
        ),
        "doc_id n label",
        [(None, 40_000, "first"), (1, 2, "first"), (1, 2, "first")],
    )
