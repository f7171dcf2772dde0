"""License detection with prioritized signatures, using only built-in DataFrame functions.

Each document is split into words once, and a signature's regex runs only if its keyword is present.
Document text is never shuffled; only match positions are, to resolve overlapping matches.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match, let, with_materialized_column
from cliptrail.llm.blocks import PLAIN_WORD_PATTERN
from cliptrail.llm.license_rules import HINT, NAME, SIGNATURES, WORDING, Signature
from cliptrail.llm.tables import save

CONFIDENCE = {HINT: 0.5, NAME: 0.9, WORDING: 1.0}
_SIGNATURES_SCHEMA = "array<struct<rule int, label string, priority int, keyword string, pattern string>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Detect licenses, returning `doc_id`, `n_words`, `detections`, `labels` and `score` per row.

    Each detection has a `rule` (its index in `signatures`) and a word span [`start`, `end`). It is
    marked `suppressed` if a higher-priority match overlaps it or an equal-priority match contains
    it; ties on identical spans go to the earlier signature. `labels` holds the sorted, distinct
    labels of unsuppressed detections, and `score` is their maximum confidence, or 0 if none.

    Null text yields no words or detections. Duplicate rows and null IDs are scanned normally. Long
    text is not truncated, empty input gives empty output, and only `doc_id` and `text` are read.
    """
    matches_df = save(
        _match_signatures(docs, signatures).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rule_window = Window.partitionBy("row", "rule").orderBy("nth")
    spans_df = (
        matches_df.repartition("row")
        .select("row", "doc_id", "n_words", F.inline_outer("matches"))
        .select("*", F.posexplode_outer("steps").alias("nth", "step"))
        .drop("steps")
        .withColumn(
            "end", F.sum(F.col("step.gap") + F.col("step.words")).over(rule_window)
        )
        .withColumn("start", F.col("end") - F.col("step.words"))
        .withColumn(
            "suppressed",
            _suppression_flags({signature.priority for signature in signatures}),
        )
    )
    detection = F.struct("start", "end", "rule", "label", "priority", "suppressed")
    is_accepted = ~F.col("suppressed") & F.col("label").isNotNull()
    confidence = first_match(
        ((F.col("priority") <= p, c) for p, c in CONFIDENCE.items()), 1.0
    )
    return (
        spans_df.groupBy("row", "doc_id", "n_words")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("rule") >= 0, detection))).alias(
                "detections"
            ),
            F.sort_array(F.collect_set(F.when(is_accepted, F.col("label")))).alias(
                "labels"
            ),
            F.max(F.when(is_accepted, confidence).otherwise(0.0)).alias("score"),
        )
        .drop("row")
    )


def _match_signatures(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Find matching signatures and their `steps`: each match's preceding gap and length in words."""
    # Each word is preceded by one space, so counting spaces counts words. (?i) is ASCII-only.
    rule_dicts = [
        signature._asdict()
        | {"rule": rule_id, "pattern": f"(?i) (?:{signature.pattern})(?= )"}
        for rule_id, signature in enumerate(signatures)
    ]
    rules = F.from_json(F.lit(json.dumps(rule_dicts)), _SIGNATURES_SCHEMA)
    keywords = F.split(
        F.lit(" ".join(sorted({rule["keyword"] for rule in rule_dicts}))), " "
    )

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def build_step(gap: Column, match: Column) -> Column:
        return F.struct(
            count_words(gap).alias("gap"), count_words(match).alias("words")
        )

    def apply_rules(text: Column) -> Column:
        def is_match(rule: Column) -> Column:
            return F.array_contains("present", rule["keyword"]) & F.rlike(
                text, rule["pattern"]
            )

        def extract_matches(rule: Column) -> Column:
            pattern = rule["pattern"]
            steps = F.zip_with(
                F.split(text, pattern),
                F.regexp_extract_all(text, pattern, 0),
                build_step,
            )
            steps = F.filter(steps, lambda step: step["words"].isNotNull())
            return rule.dropFields("keyword", "pattern").withField("steps", steps)

        return F.transform(F.filter(rules, is_match), extract_matches)

    words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(PLAIN_WORD_PATTERN), 0
    )
    words_df = with_materialized_column(docs.select("doc_id", "text"), "words", words)
    present_keywords = F.array_intersect(
        F.transform("words", lambda word: F.lower(word)), keywords
    )
    normalized_text = F.concat_ws(" ", F.lit(""), "words", F.lit(""))
    return with_materialized_column(words_df, "present", present_keywords).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.size("present") > 0, let(normalized_text, apply_rules)).alias(
            "matches"
        ),
    )


def _suppression_flags(priorities: set[int]) -> Column:
    """Flag suppressed detections, using two windows to check preceding and following spans."""
    start, end, priority, rule = map(F.col, ("start", "end", "priority", "rule"))
    sort_keys = [start, -end, -priority, rule]
    doc_window = Window.partitionBy("row")
    preceding = doc_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = doc_window.orderBy(*map(F.desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def is_suppressed(level: int) -> Column:
        return (
            (F.max(F.when(priority == level, end)).over(preceding) >= end)
            | (F.max(F.when(priority > level, end)).over(preceding) > start)
            | (F.min(F.when(priority > level, start)).over(following) < end)
        )

    return F.coalesce(
        *(F.when(priority == p, is_suppressed(p)) for p in priorities), F.lit(False)
    )
