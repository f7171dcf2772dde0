"""Group spelling variants with PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Each word is encoded as a binary vector with one dimension per "letter occurs at least k times". A
single edit flips at most two dimensions, so when the dimensions are partitioned, words at edit
distance 1 differ in at most two parts. A signature is computed for each choice of two parts to
exclude, words are self-joined on signature, and the candidate pairs are verified. There are no
false negatives.

Implemented entirely with the DataFrame API.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import with_materialized_column
from cliptrail.llm.tables import ascii_lower, join_sparse, save, temporary_tables
from cliptrail.operators.joins import join_skewed

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 6
BUCKET_WORDS = 512
_BALANCED_LETTERS = 256

PersistFn = Callable[[DataFrame], DataFrame]


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return one (doc_id, word) row per match of `pattern` in the ASCII-lowercased `text`.

    Null texts produce no rows, long texts are not truncated, and rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(tokens).alias("word"))


def group_variants(
    tokens: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    parts: int = PARTS,
    bucket_words: int = BUCKET_WORDS,
) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` for each distinct `word` in `tokens`.

    A word is included if it has at least `min_length` code points and its frequency `n` is at least
    `min_count`. Two words are neighbours if they differ by one inserted, deleted or substituted
    code point. A word's `form` is its most frequent neighbour, with ties broken in code point
    order, provided that neighbour is at least `dominance` times as frequent; otherwise it is null.
    `root` is the last word in the chain of forms.

    Null words are dropped, empty input gives empty output, and other columns are not read. `parts`
    and `bucket_words` only affect performance, never the result.
    """
    if dominance <= 1 or parts < 3:
        raise ValueError(
            "the dominance must be above 1, and there must be at least 3 parts"
        )
    counts = (
        tokens.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with temporary_tables(tokens.sparkSession) as persist:
        words = persist(counts.filter(F.col("n") >= min_count))
        pairs = _find_similar_pairs(words, parts, bucket_words, persist)
        edges = (_directed_edge(*aliases) for aliases in (("a", "b"), ("b", "a")))
        neighbours = (
            pairs.select(F.inline(F.array(*edges)))
            .groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
        )
        is_dominant = -F.col("best.rarity") >= dominance * F.col("n")
        forms = persist(
            words.join(neighbours, "word", "left").select(
                "word",
                F.when(is_dominant, F.col("best.word")).alias("form"),
                "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
            )
        )
        root = F.coalesce("root", "word").alias("root")
        with_roots = forms.join(_resolve_roots(forms, persist), "word", "left")
        return save(with_roots.select("word", "form", root, "n", "n_near", "form_n"))


@dataclass(frozen=True)
class _Partition:
    """Maps each letter's dimensions to one of `size` parts. Rare letters map by code point."""

    size: int
    assigned: dict[str, int]

    @classmethod
    def balanced(cls, words: DataFrame, size: int) -> "_Partition":
        """Greedily assign each frequent letter to the least loaded part."""
        letters = words.select(F.explode(F.split("word", "")).alias("letter")).filter(
            "letter <> ''"
        )
        letter_counts = (
            letters.groupBy("letter").count().orderBy(F.desc("count"), "letter")
        )
        loads, assigned = [0] * size, {}
        for letter, count in letter_counts.take(_BALANCED_LETTERS):
            assigned[letter] = loads.index(min(loads))
            loads[assigned[letter]] += count
        return cls(size, assigned)

    def parts_of(self, letters: Column) -> Column:
        """Return the part index of each code point in a string column."""
        codes = "".join(chr(self.size + part) for part in self.assigned.values())
        encoded = F.split(F.translate(letters, "".join(self.assigned), codes), "")
        return F.transform(encoded, lambda code: F.ascii(code) % self.size)


def _find_similar_pairs(
    words: DataFrame, parts: int, bucket_words: int, persist: PersistFn
) -> DataFrame:
    """Return each word pair at edit distance 1 exactly once, as a self-join aliased `a` and `b`.

    A pair that differs in two parts shares one signature. A pair that differs in a single part
    shares several, so it is only emitted for the signature that excludes that part and the next.
    """
    partition = _Partition.balanced(words, parts)
    signatures = _compute_signatures(
        persist(_add_word_vectors(words, partition)), parts
    )
    skewed_signatures = persist(
        signatures.groupBy("signature").count().filter(F.col("count") > bucket_words)
    )
    buckets = F.when(F.isnull("count"), F.array("signature")).otherwise(
        _split_bucket(partition)
    )
    bucketed = join_sparse(signatures, skewed_signatures, ["signature"], "left").select(
        F.explode(buckets).alias("bucket"), "word", "n", "bits", "first", "second"
    )

    def differs(col_name: str) -> Column:
        return F.col(f"a.{col_name}") != F.col(f"b.{col_name}")

    left_word = F.col("a.word")
    right_word = F.col("b.word")
    return bucketed.alias("a").join(
        bucketed.alias("b").hint("merge"),
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= 2)
        & differs("first")
        & F.coalesce(differs("second"), F.lit(True))
        & (left_word < right_word)
        & (F.levenshtein(left_word, right_word, 1) == 1),
    )


def _add_word_vectors(words: DataFrame, partition: _Partition) -> DataFrame:
    """Add each word's vector, both as per-part `hashes` and XOR-folded into 64 `bits`.

    Folding never increases the Hamming distance. A single edit changes the code point `sums` of
    exactly the parts it affects.
    """
    sorted_letters = F.array_join(F.sort_array(F.split("word", "")), "")
    # A run of k identical letters represents that letter's first k dimensions.
    letter_runs = F.regexp_extract_all(sorted_letters, F.lit(r"(?s)(.)\1*+"), 0)
    distinct_letters = F.array_join(
        F.transform("stacks", lambda run: run.substr(1, 1)), ""
    )
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def get_dimensions(run: Column) -> Column:
        start = F.pmod(F.hash(F.ascii(run)), F.lit(64))
        return F.sequence(start, start + F.length(run) - 1)

    def flip_bit(bits: Column, dimension: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", one, dimension % 64))

    def get_runs_in_part(part: Column) -> Column:
        return F.filter("stacks", lambda _, i: F.col("homes")[i] == part)

    def sum_code_points(runs: Column) -> Column:
        return F.aggregate(
            runs, zero, lambda acc, run: acc + one * F.ascii(run) * F.length(run)
        )

    runs_by_part = F.transform(
        F.sequence(F.lit(0), F.lit(partition.size - 1)), get_runs_in_part
    )
    words = with_materialized_column(words, "stacks", letter_runs)
    words = with_materialized_column(
        words, "homes", partition.parts_of(distinct_letters)
    )
    vectors = with_materialized_column(words, "by_part", runs_by_part).select(
        "word",
        "n",
        F.aggregate(
            F.flatten(F.transform("stacks", get_dimensions)), zero, flip_bit
        ).alias("bits"),
        F.transform("by_part", lambda runs, part: F.xxhash64(part, runs)).alias(
            "hashes"
        ),
        F.transform("by_part", sum_code_points).alias("sums"),
    )
    return vectors.withColumn(
        "whole", F.aggregate("hashes", zero, lambda a, b: a.bitwiseXOR(b))
    )


def _compute_signatures(vectors: DataFrame, parts: int) -> DataFrame:
    """Return one row per word and pair of excluded parts, with their sums and a hash of the rest."""
    part_pairs = [
        [j, i] if j - i == parts - 1 else [i, j]
        for i, j in combinations(range(parts), 2)
    ]
    first = F.col("left_out")[0]
    second = F.col("left_out")[1]
    hashes, sums = F.col("hashes"), F.col("sums")
    remaining_hash = F.col("whole").bitwiseXOR(hashes[first]).bitwiseXOR(hashes[second])
    return vectors.withColumn("left_out", F.explode(F.lit(part_pairs))).select(
        "word",
        "n",
        "bits",
        "left_out",
        F.xxhash64(first, second, remaining_hash).alias("signature"),
        sums[first].alias("first"),
        F.when(second != (first + 1) % parts, sums[second]).alias("second"),
    )


def _split_bucket(partition: _Partition) -> Column:
    """Return the sub-bucket keys of a word whose signature is skewed, e.g. by many anagrams.

    An edit between two words with the same signature involves a letter in an excluded part. They
    therefore share exactly one key: either the word itself or the word with one such letter deleted.
    """
    word = F.col("word")
    bucket_key = partial(F.xxhash64, "signature")

    def get_deletion_key(part: Column, index: Column) -> Column:
        variant = F.overlay(word, F.lit(""), index + 1, 1)
        return F.when(F.array_contains("left_out", part), bucket_key(variant))

    deletion_keys = F.array_compact(
        F.transform(partition.parts_of(word), get_deletion_key)
    )
    return F.array_union(deletion_keys, F.array(bucket_key(word)))


def _directed_edge(src: str, dst: str) -> Column:
    neighbour = F.struct(
        (-F.col(f"{dst}.n")).alias("rarity"), F.col(f"{dst}.word").alias("word")
    )
    return F.struct(F.col(f"{src}.word").alias("word"), neighbour.alias("near"))


def _resolve_roots(forms: DataFrame, persist: PersistFn) -> DataFrame:
    """Return (word, root) for each word that has a form, using pointer doubling."""
    ancestors = forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = persist(
            join_skewed(ancestors, ancestors.toDF("root", "next"), ["root"], "left")
        )
        if next_hops.filter(F.isnotnull("next")).isEmpty():
            return ancestors
        ancestors = next_hops.select("word", F.coalesce("next", "root").alias("root"))
