"""Language identification that labels the spans of mixed-language text.

Each word is scored by its hashed character n-grams against the languages that use its script.
The Viterbi algorithm then finds the best label sequence for the whole text, with a penalty for
each language switch. Texts are never shuffled.

The model takes 256 KB per language. Tasks write it as part files to the shared folder and
memory-map it from there, so it scales to any number of labelled languages.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.llm import blocks as B
from cliptrail.llm import files
from cliptrail.llm.scripts import SCRIPT_CODES, Alphabet
from cliptrail.llm.tables import temporary_tables, utf8
from cliptrail.operators.joins import join_skewed
from cliptrail.scratch import make_scratch_path
from cliptrail.storage import Location

Batches = Iterator[pa.RecordBatch]

UNDETERMINED = "und"
GRAM_LENGTHS = (1, 2, 3, 4)
SLOT_BITS = 16
MIN_SCRIPT_SHARE = 0.02
# Caps how much a single word, such as a name or a checksum, can count against a language.
WORD_EVIDENCE = 6.0

_NUM_SLOTS = 1 << SLOT_BITS
# Counters per language: the n-gram hash slots, one padding slot, and one per script.
_NUM_COUNTERS = _NUM_SLOTS + 1 + SCRIPT_CODES
_LANGUAGES_PER_PART = 16
_LANGUAGES_PER_COUNT_BATCH = 128
_EXCLUDED_SCORE = -1e4
_SCORING_BUDGET_BYTES = 12 << 20
# Limits recomputation for a text whose Viterbi paths never converge.
_CURSORS_PER_TEXT = 64
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its sorted `languages` and the file URIs of its `parts`."""

    languages: list[str]
    parts: Sequence[str]
    alphabet: Alphabet


def train(docs: DataFrame) -> LanguageModel:
    """Train on the full `text` of every row whose `lang` is not null.

    Tasks aggregate counts into a fixed-size table per language. Only the language names and one
    combined table are collected to the driver.
    Rows are not deduplicated. If no labelled text contains a letter, the model predicts only "und".
    """
    labelled = docs.select(F.col("lang").cast("string"), utf8("text")).dropna(
        subset="lang"
    )
    names = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    spark, alphabet = docs.sparkSession, Alphabet()
    count_features = partial(_count, names=names, alphabet=alphabet)
    with temporary_tables(spark) as keep:
        counts = keep(
            labelled.mapInArrow(count_features, "language long, slot long, n long")
            .groupBy("language", "slot")
            .agg(F.sum("n").alias("n"))
        )
        ngram_counts = counts.filter(F.col("slot") < _NUM_SLOTS)
        totals = ngram_counts.groupBy("language").agg(F.sum("n").alias("total"))
        if not (seen_ids := sorted(language for language, _ in totals.collect())):
            return LanguageModel([UNDETERMINED], [], alphabet)
        mean_freq = F.sum(F.col("n") / F.col("total")) / len(seen_ids)
        slot_freqs = (
            join_skewed(ngram_counts, totals, ["language"])
            .groupBy("slot")
            .agg(mean_freq)
            .toArrow()
        )
        background_freqs = np.bincount(
            *(column.to_numpy() for column in slot_freqs.columns), _NUM_SLOTS
        )
        return LanguageModel(
            [names[i] for i in seen_ids],
            _write_parts(counts, background_freqs),
            alphabet,
        )


def identify(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score` and single-language `spans` in code points.

    `lang_pred` is the language with the most letters, with ties broken by name. `score` is its
    fraction of the letters times its posterior on those words. Null texts and texts without letters
    get "und", score 0 and no spans. Duplicate rows and null ids are labelled like any other row.
    Long texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select("doc_id", utf8("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return texts.mapInArrow(
        partial(_predict_batches, model=model, penalty=switch_penalty), schema
    )


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, stride: int = 250
) -> np.ndarray:
    """Return each word's label on its text's best path, given `scores[label, word]`.

    Cursors start `stride` words apart, each as if at the start of a text, and advance in lockstep.
    Each overwrites the results of the cursor ahead until the two agree. The result is identical to
    one sequential pass, and because paths converge quickly, a long text needs far fewer steps than
    it has words.
    """
    num_words = scores.shape[1]
    stride = max(stride, np.diff(bounds).max(initial=0) // _CURSORS_PER_TEXT)
    chunk_bounds = B.distinct(np.append(bounds, np.arange(0, num_words, stride)))
    is_interior = np.ones(num_words + 1, bool)
    is_interior[bounds] = False

    # `best_scores` holds the best path score for each label and word, relative to the top label.
    best_scores = np.full_like(scores, np.nan)
    cursors = chunk_bounds[:-1]
    current = scores.take(cursors, axis=1)
    while len(cursors):
        current -= current.max(axis=0)
        active = (current != best_scores.take(cursors, axis=1)).any(
            axis=0
        ) & is_interior[cursors + 1]
        best_scores[:, cursors] = current
        cursors = cursors[active] + 1
        current = current.compress(active, axis=1)
        current = scores.take(cursors, axis=1) + np.maximum(current, -penalty)

    top_labels = best_scores.argmax(axis=0)
    labels = np.full(num_words, -1)
    cursors = chunk_bounds[1:] - 1
    path = top_labels[cursors]
    while len(cursors):
        active = (path != labels[cursors]) & is_interior[cursors]
        labels[cursors] = path
        cursors, path = cursors[active] - 1, path[active]
        path = np.where(
            best_scores[path, cursors] >= -penalty, path, top_labels[cursors]
        )
    return labels


def _extract_features(
    vocabulary: pa.Array, alphabet: Alphabet
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the hash slots for each n-gram length, the padded word bounds, and each word's script."""
    data, byte_bounds = B.flat_bytes(vocabulary)
    code_points = data.view("<u4")
    lengths = np.diff(byte_bounds) // 4
    bounds = B.lengths_to_bounds(lengths + 1)
    padded = np.zeros(bounds[-1] + max(GRAM_LENGTHS), np.uint32)
    padded[B.concat_ranges(bounds[:-1] + 1, lengths)] = code_points
    remaining = np.repeat(bounds[1:], lengths + 1) - np.arange(bounds[-1]) + 1

    def hash_ngrams(length: int) -> np.ndarray:
        hashes = B.rolling_hashes(padded, length)[: bounds[-1]] >> np.uint64(
            64 - SLOT_BITS
        )
        return np.where(remaining >= length, hashes.view(np.int64), _NUM_SLOTS)

    return (
        [*map(hash_ngrams, GRAM_LENGTHS)],
        bounds,
        alphabet.script[code_points[byte_bounds[:-1] // 4]],
    )


def _count(batches: Batches, names: list[str], alphabet: Alphabet) -> Batches:
    totals = defaultdict(lambda: np.zeros(_NUM_COUNTERS))

    def flush_counts() -> Batches:
        while totals:
            language, counts = totals.popitem()
            slots = np.flatnonzero(counts)
            language_ids = np.full(len(slots), language)
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "slot": slots,
                    "n": counts[slots].astype(int),
                }
            )

    for block in B.blocks(batches):
        words = alphabet.words(block["text"])
        languages = pc.index_in(block["lang"], pa.array(names)).to_numpy()
        labels = np.repeat(languages, np.diff(words.bounds))
        for language in B.distinct(languages).tolist():
            word_counts = np.bincount(words.codes[labels == language])
            ngrams, bounds, script = _extract_features(
                words.spellings.take(np.flatnonzero(word_counts)), alphabet
            )
            word_counts = word_counts[word_counts > 0].astype(float)
            weights = np.repeat(word_counts, np.diff(bounds))
            totals[language] += sum(
                np.bincount(slots, weights, _NUM_COUNTERS) for slots in ngrams
            )
            totals[language][_NUM_SLOTS + 1 :] += np.bincount(
                script, word_counts, SCRIPT_CODES
            )
            if len(totals) > _LANGUAGES_PER_COUNT_BATCH:
                yield from flush_counts()
    yield from flush_counts()


def _write_parts(counts: DataFrame, background_freqs: np.ndarray) -> list[str]:
    """Smooth the counts towards `background_freqs`, write the log weights, and return the part URIs."""
    location = Location(
        counts.sparkSession, make_scratch_path(counts.sparkSession, "languages")
    )
    location.make_folder()
    folder = location.qualified()

    def write_part(rows: pa.Table) -> pa.Table:
        languages, col_indices = np.unique(
            rows["language"].to_numpy(), return_inverse=True
        )
        table = np.zeros((_NUM_COUNTERS, len(languages)))
        table[rows["slot"].to_numpy(), col_indices] = rows["n"].to_numpy()
        ngram_freqs, script_freqs = (
            part / part.sum(axis=0)
            for part in (table[:_NUM_SLOTS], table[_NUM_SLOTS + 1 :])
        )
        weights = np.zeros((_NUM_SLOTS + 1, len(languages)), np.float32)
        weights[:_NUM_SLOTS] = np.log(
            ngram_freqs + 0.01 * background_freqs[:, None] + 1e-12
        )
        uri = f"{folder}/{uuid.uuid4().hex}.arrow"
        files.write_arrays(uri, [weights.ravel(), script_freqs.ravel()])
        return pa.table({"first": languages[:1], "uri": [uri]})

    parts = counts.withColumn(
        "part", F.floor(F.col("language") / _LANGUAGES_PER_PART)
    ).groupBy("part")
    part_files = parts.applyInArrow(write_part, "first long, uri string")
    return [uri for _, uri in sorted(part_files.collect())]


class _MappedModel:
    """Memory-mapped `weights[slot, language]` per part, and one `candidates[script, language]` mask."""

    def __init__(self, model: LanguageModel):
        parts = [
            [array.to_numpy() for array in files.mmap_arrays(uri)]
            for uri in model.parts
        ]
        parts = parts or [
            (np.zeros(_NUM_SLOTS + 1, np.float32), np.zeros(SCRIPT_CODES))
        ]
        self._alphabet = model.alphabet
        self._weights = [weights.reshape(_NUM_SLOTS + 1, -1) for weights, _ in parts]
        script_freqs = np.hstack(
            [freqs.reshape(SCRIPT_CODES, -1) for _, freqs in parts]
        )
        self._candidates = script_freqs >= MIN_SCRIPT_SHARE
        self._candidates[~self._candidates.any(axis=1)] = True

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return `scores[language, word]`, the log-likelihood relative to the word's best language."""
        ngrams, bounds, script = _extract_features(vocabulary, self._alphabet)
        position_scores = (
            sum(weights.take(slots, axis=0) for slots in ngrams)
            for weights in self._weights
        )
        scores = np.hstack(
            [np.add.reduceat(part, bounds[:-1]) for part in position_scores]
        ) / len(ngrams)
        allowed = self._candidates[script].T
        scores = np.where(allowed, scores.T, -np.inf).astype(np.float32, order="C")
        return np.where(
            allowed,
            np.maximum(scores - scores.max(axis=0), -WORD_EVIDENCE),
            _EXCLUDED_SCORE,
        )


def _predict_batches(batches: Batches, model: LanguageModel, penalty: float) -> Batches:
    num_langs = len(model.languages)
    names = pa.array([*model.languages, UNDETERMINED])
    mapped_model = _MappedModel(model)
    for block in B.blocks(
        batches, size=min(_SCORING_BUDGET_BYTES // num_langs + 1, B.BLOCK_BYTES)
    ):
        words, num_texts = model.alphabet.words(block["text"]), len(block)
        scores = mapped_model.word_scores(words.spellings).take(words.codes, axis=1)
        labels, text_idx = viterbi(scores, words.bounds, penalty), B.owners(
            words.bounds
        )
        letter_counts = np.bincount(
            text_idx * num_langs + labels,
            words.ends - words.starts,
            num_texts * num_langs,
        )
        letter_counts = letter_counts.reshape(num_texts, num_langs)
        top_lang = letter_counts.argmax(axis=1)
        has_letters = letter_counts.any(axis=1)
        is_top_lang = labels == top_lang[text_idx]
        log_likelihoods = np.array(
            [np.bincount(text_idx, row * is_top_lang, num_texts) for row in scores]
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        posterior = likelihoods[top_lang, np.arange(num_texts)] / likelihoods.sum(
            axis=0
        )
        score = (
            posterior
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1)
        )
        runs = B.run_bounds(text_idx, labels)
        spans = pa.StructArray.from_arrays(
            [
                words.starts[runs[:-1]],
                words.ends[runs[1:] - 1],
                names.take(labels[runs[:-1]]),
            ],
            ["start", "end", "lang"],
        )
        result = {
            "doc_id": block["doc_id"],
            "lang_pred": names.take(np.where(has_letters, top_lang, num_langs)),
            "score": score * (model.languages != [UNDETERMINED]),
            "spans": B.list_column(spans, np.searchsorted(runs, words.bounds)),
        }
        yield pa.record_batch(result)
