"""Quality filters with statistically calibrated thresholds, using only DataFrame functions.

All rules tighten together over a grid of strictness levels fixed before any label is seen, so every
labelled document is a holdout. Each stratum tests its levels from lenient to strict with an exact
binomial test and stops at the first failure; the error probability is split across the strata.
This is "Learn then Test" (Angelopoulos et al., 2021) with fixed-sequence testing and a Bonferroni
correction.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.functions.binding import let, with_materialized_column
from cliptrail.llm.blocks import WHITESPACE_WORD_PATTERN
from cliptrail.llm.tables import row_key, save
from cliptrail.scratch import broadcast_if_small

LEVELS = 40
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Low bits of the packed sort key reserved for the start offset; enough for any array index.
_START_BITS = 31


class Rule(NamedTuple):
    """Rejects a document whose `count / per` exceeds a threshold between `lenient` and `strict`."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return self.lenient + level * ((self.strict - self.lenient) / LEVELS)

    def fails(self, level: Column) -> Column:
        return F.coalesce(
            F.try_divide(self.count, self.per) > self.cutoff(level), F.lit(False)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.6, 0.05),
    Rule("capitals", "n_capitals", "word_chars", 0.7, 0.2),
    Rule("non_letters", "n_non_letters", "word_chars", 0.9, 0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.8, 0.3),
    Rule("long_words", "word_chars", "n_words", 60.0, 10.0),
)


def compute_quality_metrics(docs: DataFrame, stratum: str | None = "lang") -> DataFrame:
    """Compute the per-row counts used by the rules and flag rows that fail the fixed base rules.

    Null text is treated as empty: its counts are 0 and it fails the minimum word count.
    """
    text = F.col("text")
    df = docs.select(
        "doc_id",
        *row_key(),
        (F.col(stratum) if stratum else F.lit(None)).cast("string").alias("stratum"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    df = with_materialized_column(
        df, "words", F.regexp_extract_all(text, F.lit(WHITESPACE_WORD_PATTERN), 0)
    )
    # Most characters are in none of the counted classes, so strip them once before the three scans.
    df = with_materialized_column(df, "unusual", F.regexp_replace(text, "[a-z ]+", ""))
    remaining_chars = F.col("unusual")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_characters(remaining_chars, r"[#*$%&|<>]"),
        "n_capitals": _count_characters(remaining_chars, r"\p{Lu}"),
        "n_non_letters": _count_characters(
            remaining_chars, r"[^\p{L}\x20\p{M}\x09-\x0D]"
        ),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    is_too_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        df.withColumn("lines", lines)
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("text", "words", "unusual", "lines")
        .withColumn("base_failed", is_too_short | is_repetitive)
    )


def calibrate_thresholds(
    metrics_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    error: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Select a `level` for each stratum and return it with its `cutoffs` and test statistics.

    With probability `1 - error`, simultaneously across strata, the thresholds reject at most a
    fraction `risk` of the good documents (`quality` 1) that pass the base rules. Among the levels
    that pass the test, the one with the fewest misclassifications is selected, taking the median on
    ties. Strata where no level passes are omitted. Null labels are ignored, and a document counts
    as good if any of its labels is good.
    """
    if not (0 < risk < 1 and 0 < error < 0.5):
        raise ValueError("risk must lie between 0 and 1, and error between 0 and 0.5")
    is_good = F.col("good")
    level = F.col("level")
    level_grid = F.sequence(F.lit(0), F.lit(LEVELS))
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    n_passed_levels = F.size(
        F.filter(
            level_grid,
            lambda candidate: F.size(_failed_rule_names(rules, candidate)) == 0,
        )
    )
    histogram_df = (
        metrics_df.filter(~F.col("base_failed"))
        .groupBy("doc_id", "stratum")
        .agg(F.min(n_passed_levels).alias("first_failure"))
        .join(doc_labels_df, "doc_id")
        .groupBy("stratum", "good", "first_failure")
        .count()
    )

    def count_docs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_rejected = F.col("first_failure") <= level
    level_stats_df = save(
        histogram_df.withColumn("level", F.explode(level_grid))
        .groupBy("stratum", "level")
        .agg(
            count_docs_where(is_good).alias("n_good"),
            count_docs_where(is_good & is_rejected).alias("good_rejected"),
            count_docs_where(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    n_strata = max(level_stats_df.filter(level == 0).count(), 1)
    # The p-value increases with the level, so the passing levels all precede the first failure.
    p_value = binomial_tail(F.col("good_rejected"), F.col("n_good"), risk)
    gain = F.col("bad_rejected") - F.col("good_rejected")
    stratum_window = Window.partitionBy("stratum")
    is_median = F.row_number().over(stratum_window.orderBy(level)) == F.ceil(
        F.count("*").over(stratum_window) / 2
    )
    return (
        level_stats_df.filter(F.col("good_rejected") < F.col("n_good") * risk)
        .withColumn("p_value", p_value)
        .filter(F.col("p_value") <= error / n_strata)
        .withColumn("chosen", gain == F.max(gain).over(stratum_window))
        .filter("chosen")
        .withColumn("chosen", is_median)
        .filter("chosen")
        .drop("chosen")
        .withColumn(
            "cutoffs",
            F.struct(*(rule.cutoff(level).alias(rule.name) for rule in rules)),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    risk: float = 0.05,
    error: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute metrics for all rows, calibrate on labelled rows, and add `failed_rules` and `kept`.

    Null is treated as its own stratum. If no level passes calibration, `level` is null and only the
    base rules apply. A value equal to its threshold passes. Duplicate rows are each evaluated but
    count once in calibration, and rows with a null id are unlabelled.
    Long texts are not truncated, empty input gives empty output, and other columns are not read.
    """
    metrics_df = save(compute_quality_metrics(docs, stratum))
    levels_df = calibrate_thresholds(metrics_df, labels, risk, error, rules)
    levels_df = broadcast_if_small(
        levels_df.select(F.col("stratum").alias("calibrated"), "level")
    )
    return (
        metrics_df.join(
            levels_df, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
        )
        .drop("calibrated")
        .withColumn("failed_rules", _failed_rule_names(rules, F.col("level")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, P(X <= `successes`), by summing terms in log space."""

    def add_term(acc: Column, index: Column) -> Column:
        log_term = acc["term"] + F.log(
            (trials - index + 1) / index * (probability / (1 - probability))
        )
        larger = F.greatest(log_term, acc["total"])
        smaller = F.least(log_term, acc["total"])
        return F.struct(
            log_term.alias("term"),
            (larger + F.log1p(F.exp(smaller - larger))).alias("total"),
        )

    log_p_zero = trials * math.log1p(-probability)
    initial = F.struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    log_cdf = F.aggregate(F.sequence(F.lit(1), successes), initial, add_term)["total"]
    return F.exp(F.when(successes > 0, log_cdf).otherwise(log_p_zero))


def _failed_rule_names(rules: Sequence[Rule], level: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(rule.fails(level), rule.name) for rule in rules))
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Hashing narrows the n-grams to a few duplicate candidates, and only those are compared as text.
    """

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def extract_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed_keys = F.transform(
            hashes,
            lambda ngram_hash, start: F.shiftleft(ngram_hash, _START_BITS) + start,
        )
        candidates = _find_duplicate_entries(
            packed_keys, lambda entry: F.shiftright(entry, _START_BITS)
        )
        duplicates = _find_duplicate_entries(
            F.transform(candidates, extract_ngram), lambda entry: entry["window"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(duplicates["start"]), count_covered_words)
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. The entries must sort primarily by that key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)
