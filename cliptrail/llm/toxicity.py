"""Score toxicity using weak supervision (Ratner et al., NeurIPS 2016).

1. Hand-written lexicons and patterns (voters, or labelling functions) vote on every text. If labels
   are available, additional lexicons are mined from them.
2. A label model estimates the voters' accuracies and correlations from all the votes, and assigns
   each text a probability of being toxic.
3. A logistic regression on words and stems is fitted to those probabilities over the whole corpus.
   It picks up terms that no voter covers, and scoring only requires its weights.

Only labelled texts are shuffled. Tasks hold lists of at most `max_terms` terms, and the label
model receives one row per combination of at most `MAX_VOTERS` votes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.llm import blocks as B
from cliptrail.llm import label_model
from cliptrail.llm.label_model import UNKNOWN, LabelModel, sigmoid
from cliptrail.llm.tables import join_sparse, temporary_tables, utf8
from cliptrail.llm.voters import STEM_LENGTHS, VOTERS, Lexicon, TokenizedTexts, Voter
from cliptrail.operators.frames import create_literal_df, sum_or_zero
from cliptrail.schemas import DOUBLE, TEXT, build_schema

Batches = Iterator[pa.RecordBatch]

MAX_VOTERS = 20
MAX_TERMS = 20_000
# Term selection thresholds for mined lexicons and features: (min odds ratio, min G statistic).
_SURE = (16, 40)
_LIKELY = (8, 18)
_FEATURE = (4, 15)
# Minimum total weight for a text's lexicon matches to count as dense rather than incidental.
_DENSE_MIN_WEIGHT = 0.15
_DOMINANT_WORD_SHARE = 0.8
_REG_PARAM = 0.003
_CONTEXT_BITS = 64
_WORD_COUNTS_SCHEMA = "word string, toxic boolean, uses long, contexts long"
_WEIGHTS_SCHEMA = build_schema(term=TEXT, weight=DOUBLE)
_EXAMPLES_SCHEMA = (
    "indices array<int>, values array<double>, toxic double, other double"
)


@dataclass(frozen=True)
class VoterEnsemble:
    """A set of voters and the label model that combines their votes."""

    voters: Sequence[Voter]
    model: LabelModel

    def chances(self, texts: TokenizedTexts) -> np.ndarray:
        return self.model.posterior(_build_vote_matrix(texts, self.voters))


@dataclass(frozen=True)
class Classifier:
    """Linear classifier with one weight per term, fitted to labels from the `panel` ensemble."""

    terms: Sequence[str]
    weights: np.ndarray
    bias: float
    panel: VoterEnsemble | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new (term, weight) table with the bias under a null term. `panel` is not saved."""
        rows = [(None, self.bias), *zip(self.terms, self.weights.tolist(), strict=True)]
        create_literal_df(spark, _WEIGHTS_SCHEMA, rows).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved classifier to score another corpus. Collects at most `max_terms` terms."""
        weights = dict(spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).collect())
        bias = weights.pop(None)
        return cls([*weights], np.array([*weights.values()]), bias)


def train(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    max_terms: int = MAX_TERMS,
) -> Classifier:
    """Train on each document's full `text`, with optional `labels` (doc_id, toxic) for any subset.

    Null labels and labels with a null id are ignored, and conflicting labels resolve to toxic. Null
    texts are treated as empty. Rows are not deduplicated, but terms are selected by their number of
    distinct contexts, so many copies of one text do not make its words toxic. If no term is
    significant, e.g. for empty input, all texts get the same score. Other columns are not read.
    """
    texts = _prepare_texts(docs)
    with temporary_tables(docs.sparkSession) as persist:
        known_labels = persist(_known_labels(docs, labels))
        panel = _fit_ensemble(
            texts,
            known_labels,
            [*voters, *_mine_lexicons(texts, known_labels, max_terms)],
        )
        word_counts = texts.select("text").mapInArrow(
            partial(_count_words_by_class, panel=panel), _WORD_COUNTS_SCHEMA
        )
        (terms,) = _select_significant_terms(word_counts, [_FEATURE], max_terms)
        return Classifier(
            terms,
            *_fit_logistic_regression(
                persist(_build_training_examples(texts, panel, terms)), len(terms)
            ),
            panel,
        )


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if score >= 0.5) for each row.

    The score depends only on the text, so ids may be null or duplicated and identical texts get the
    same score. Null and empty texts score the same as any text with no known terms.
    Long texts are not truncated, empty input gives empty output, and other columns are not read.
    """
    terms = classifier.terms
    weights = classifier.weights
    bias = classifier.bias

    def score_batches(batches: Batches) -> Batches:
        for block in B.blocks(batches):
            texts = TokenizedTexts(block["text"])
            text_idx, term_idx, values = texts.matches(terms).by_term()
            logits = bias + np.bincount(
                text_idx, values * weights[term_idx], len(texts)
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "score": sigmoid(logits)})

    schema = StructType([docs.schema["doc_id"]]).add("score", "double")
    scored = _prepare_texts(docs).mapInArrow(score_batches, schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _prepare_texts(docs: DataFrame) -> DataFrame:
    sanitized = docs.select(
        "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    return sanitized.select("doc_id", utf8("text"))


def _known_labels(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        labels = docs.select("doc_id", F.lit(None).alias("toxic")).limit(0)
    doc_id = F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id")
    toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    return labels.groupBy(doc_id).agg(toxic).dropna()


def _mine_lexicons(
    texts: DataFrame, known_labels: DataFrame, max_terms: int
) -> list[Lexicon]:
    word_counts = join_sparse(texts, known_labels, ["doc_id"], "inner").mapInArrow(
        _count_words_by_class, _WORD_COUNTS_SCHEMA
    )
    mined_terms = zip(
        ("sure", "likely"),
        _select_significant_terms(word_counts, [_SURE, _LIKELY], max_terms),
        strict=True,
    )
    return [
        Lexicon(f"{name}_terms_{variant}", terms, *thresholds)
        for name, terms in mined_terms
        for variant, thresholds in {
            "once": (1, 0.0),
            "twice": (2, 0.0),
            "dense": (2, _DENSE_MIN_WEIGHT),
        }.items()
        if terms
    ]


def _fit_ensemble(
    texts: DataFrame, known_labels: DataFrame, voters: Sequence[Voter]
) -> VoterEnsemble:
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"1 to {MAX_VOTERS} voters fit, mined ones included, not {len(voters)}"
        )
    voter_bits = 1 << np.arange(len(voters))

    def apply_voters(batches: Batches) -> Batches:
        for block in B.blocks(batches):
            vote_masks = (
                _build_vote_matrix(TokenizedTexts(block["text"]), voters) @ voter_bits
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "ballot": vote_masks})

    vote_counts = (
        texts.mapInArrow(
            apply_voters, StructType([texts.schema["doc_id"]]).add("ballot", "long")
        )
        .join(known_labels, "doc_id", "left")
        .groupBy(
            "ballot",
            F.coalesce(F.col("toxic").cast("int"), F.lit(UNKNOWN)).alias("label"),
        )
        .count()
        .toArrow()
        .sort_by([("ballot", "ascending"), ("label", "ascending")])
    )
    vote_masks, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    return VoterEnsemble(
        voters, label_model.fit((vote_masks[:, None] & voter_bits) > 0, counts, labels)
    )


def _build_vote_matrix(texts: TokenizedTexts, voters: Sequence[Voter]) -> np.ndarray:
    return np.column_stack([voter.votes(texts) for voter in voters])


def _count_words_by_class(
    batches: Batches, panel: VoterEnsemble | None = None
) -> Batches:
    """Count word occurrences per class, using `panel` predictions if given and labels otherwise.

    `contexts` is a bitmap with one hashed bit set for each (previous word, next word) context.
    """
    for block in B.blocks(batches):
        texts = TokenizedTexts(block["text"])
        is_toxic = panel.chances(texts) >= 0.5 if panel else np.asarray(block["toxic"])
        group_keys = 2 * texts.words.codes + is_toxic[texts.owners]
        hashes = texts.words.hashes()
        prev_hashes, next_hashes = (
            np.where(
                np.roll(texts.owners, shift) == texts.owners, np.roll(hashes, shift), 0
            )
            for shift in (1, -1)
        )
        context_bits = np.uint64(1) << (
            B.mix(prev_hashes) ^ hashes ^ next_hashes
        ) % np.uint64(_CONTEXT_BITS)
        counts = np.bincount(group_keys)
        contexts = np.zeros(len(counts), np.uint64)
        observed_keys = np.flatnonzero(counts)
        np.bitwise_or.at(contexts, group_keys, context_bits)
        columns = {
            "word": texts.spellings.take(observed_keys // 2),
            "toxic": observed_keys % 2 == 1,
            "uses": counts[observed_keys],
            "contexts": contexts[observed_keys].view(np.int64),
        }
        yield pa.record_batch(columns)


def _select_significant_terms(
    word_counts: DataFrame, thresholds: Sequence[tuple[float, float]], max_terms: int
) -> list[list[str]]:
    """Return the most significant terms that meet each (odds ratio, G statistic) threshold."""
    toxic, other = F.col("toxic"), F.col("other")
    class_aggs = _estimate_distinct_contexts(toxic).alias(
        "toxic"
    ), _estimate_distinct_contexts(~toxic).alias("other")
    with temporary_tables(word_counts.sparkSession) as persist:
        words = persist(word_counts.groupBy("word").agg(*class_aggs))
        toxic_total, other_total = words.agg(
            sum_or_zero(toxic) + 1, sum_or_zero(other) + 1
        ).first()

        def compute_g_component(observed: Column, class_total: float) -> Column:
            expected = (toxic + other) * (class_total / (toxic_total + other_total))
            return F.coalesce(2 * observed * F.ln(observed / expected), F.lit(0.0))

        def meets_threshold(min_ratio: float, min_g: float) -> Column:
            return (toxic / toxic_total >= min_ratio * other / other_total) & (
                F.col("g") >= min_g
            )

        top_terms = (
            _aggregate_words_and_stems(words)
            .withColumn(
                "g",
                compute_g_component(toxic, toxic_total)
                + compute_g_component(other, other_total),
            )
            .withColumn(
                "met",
                F.array(*(meets_threshold(*threshold) for threshold in thresholds)),
            )
            .filter(F.array_max("met"))
            .orderBy(F.desc("g"), "term")
            .take(max_terms)
        )
    return [
        sorted(row.term for row in top_terms if row.met[i])
        for i in range(len(thresholds))
    ]


def _estimate_distinct_contexts(condition: Column) -> Column:
    """Return an aggregate that estimates a word's distinct contexts by linear counting.

    The estimate is capped at the occurrence count, which is also used if the bitmap is saturated.
    """
    unset_fraction = (
        1 - F.bit_count(F.bit_or(F.when(condition, F.col("contexts")))) / _CONTEXT_BITS
    )
    return F.least(
        -_CONTEXT_BITS * F.ln(unset_fraction),
        sum_or_zero(F.when(condition, F.col("uses"))),
    )


def _aggregate_words_and_stems(words: DataFrame) -> DataFrame:
    """Sum context counts per term, dropping stems whose toxic count is dominated by one word."""
    word = F.col("word")

    def extract_stem(length: int) -> Column:
        return F.when(
            F.length(word) > length, F.concat(word.substr(1, length), F.lit("*"))
        )

    terms = F.array_compact(F.array(word, *map(extract_stem, STEM_LENGTHS)))
    return (
        words.withColumn("term", F.explode(terms))
        .groupBy("term")
        .agg(
            *(F.sum(label).alias(label) for label in ("toxic", "other")),
            F.max("toxic").alias("top"),
        )
        .filter(
            ~F.col("term").endswith("*")
            | (F.col("top") < _DOMINANT_WORD_SHARE * F.col("toxic"))
        )
    )


def _build_training_examples(
    texts: DataFrame, panel: VoterEnsemble, terms: Sequence[str]
) -> DataFrame:
    """Return the distinct feature vectors with their expected counts of `toxic` and `other` texts.

    Trained only on full texts, the classifier would just reproduce the voters. Each text is
    therefore also emitted with either half of its terms masked, as in dropout, which forces the
    model to learn weights for terms that no voter covers.
    """

    def featurize(batches: Batches) -> Batches:
        for block in B.blocks(batches):
            texts = TokenizedTexts(block["text"])
            matches = texts.matches(terms)
            toxic_prob = panel.chances(texts)
            dropout_keys = (matches.terms.sum(axis=0) << 32) + texts.lengths[
                matches.text
            ]
            dropout_mask = B.rolling_hashes(dropout_keys, 1).view(np.int64) < 0
            for scale, sample_weight in (
                (1, 0.5),
                (2 * dropout_mask, 0.25),
                (2 * ~dropout_mask, 0.25),
            ):
                text_idx, term_idx, values = matches._replace(
                    weight=scale * matches.weight
                ).by_term()
                bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
                columns = {
                    "indices": B.list_column(term_idx.astype(np.int32), bounds),
                    "values": B.list_column(values, bounds),
                    "toxic": sample_weight * toxic_prob,
                    "other": sample_weight * (1 - toxic_prob),
                }
                yield pa.record_batch(columns)

    return (
        texts.select("text")
        .mapInArrow(featurize, _EXAMPLES_SCHEMA)
        .groupBy("indices", "values")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )


def _fit_logistic_regression(
    examples: DataFrame, size: int
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize expected loss, weighting labels by probability."""
    toxic_total, other_total = examples.agg(
        sum_or_zero("toxic"), sum_or_zero("other")
    ).first()
    if not size:
        return np.zeros(0), math.log((toxic_total + 0.1) / (other_total + 0.9))
    sparse_vector = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), "indices", "values"
    )
    schema = StructType().add("features", VectorUDT())
    features = F.from_json(
        F.to_json(F.struct(sparse_vector.alias("features"))), schema
    )["features"]
    training_df = examples.select(
        features.alias("features"),
        F.posexplode(F.array("other", "toxic")).alias("label", "weight"),
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM / (toxic_total + other_total),
        standardization=False,
        maxIter=60,
    )
    model = estimator.fit(training_df)
    return model.coefficients.toArray(), model.intercept
