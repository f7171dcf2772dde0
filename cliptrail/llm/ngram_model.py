"""Train an n-gram language model of arbitrary size and use it to score documents.

`index_words` encodes blocks of documents as word IDs by looking up each block's distinct words.
`train` shuffles each block's n-gram counts by shard and writes each shard to the shared folder as
an Elias-Fano trie. `score` shuffles n-grams the same way, so a task memory-maps one shard at a time
and returns only per-document sums. Neither the vocabulary nor the model is ever collected.
Sharding only affects storage: the model is the same for any shard size, up to quantization.

The n-grams are larger than the texts, so `score` processes the blocks in sequential waves. Each
wave's shuffle data is released before the next wave starts.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cliptrail.llm import blocks as B
from cliptrail.llm import ngram_slices
from cliptrail.llm.ngram_layout import (
    ShardLayout,
    repartition_by_shard,
    iter_groups,
    pack,
    argsort_by_shard,
    unpack,
)
from cliptrail.llm.ngram_trie import Trie, BackoffWeights, write_trie, write_weights
from cliptrail.llm.ngram_words import (
    Vocabulary,
    WordMessages,
    pack_words,
    emit_word_messages,
)
from cliptrail.llm.tables import save, temporary_tables, utf8
from cliptrail.scratch import broadcast_if_small, make_scratch_path
from cliptrail.storage import Location

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 6 << 20
NUM_WAVES = 2
# Blocks per task when processing n-grams and partial context counts, respectively.
_BLOCKS_PER_TASK, _TALLIED_BLOCKS = 2, 8
_MESSAGE_BYTES = 2 << 20
_MESSAGE_ROWS = 1 << 12
# Partial scores are summed as fixed-point integers so the result is independent of their order.
_FIXED_POINT_SCALE = 10**7
_BLOCK_SCHEMA = (
    "training array<boolean>, texts array<binary>, letters binary, numbers binary"
)
# Intermediate output of each training stage: written files and packed messages to shards.
_PART_SCHEMA = "kind string, shard long, uri string, tokens long, grams binary"


@dataclass(frozen=True)
class Corpus:
    """A tokenized corpus of `size` blocks. Each block's packed `texts` index into its `ids`."""

    blocks: DataFrame
    size: int
    vocabulary: Vocabulary


@dataclass(frozen=True)
class Model:
    """A manifest of shard files (shard, uri, tokens, weights) and one discount per context length.

    `word_weights` holds the log10 backoff weights of the context words that span multiple shards,
    indexed by word ID.
    """

    shards: DataFrame
    vocabulary: Vocabulary
    discounts: Sequence[float]
    word_weights: np.ndarray


def index_words(
    docs: DataFrame,
    training: Column | bool = True,
    vocabulary: Vocabulary | None = None,
    shard_tokens: int = 1 << 19,
) -> Corpus:
    """Tokenize each `text` on whitespace, lowercase ASCII letters and append one end token.

    If no model `vocabulary` is given, build one from all words in rows where `training` is true.
    A null text is treated as empty and contains only the end token.
    Long texts are not truncated, empty input produces no rows, and other columns are not read.
    """
    training_flag = F.coalesce(F.lit(training), F.lit(False)).alias("training")
    texts = docs.select("doc_id", training_flag, utf8("text"))
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "doc_ids", ArrayType(texts.schema[0].dataType)
    )
    with temporary_tables(docs.sparkSession) as save_temp:
        blocks = texts.mapInArrow(_tokenize_batches, schema)
        blocks = save_temp(blocks.withColumn("block", F.monotonically_increasing_id()))
        num_blocks = blocks.count()
        messages = WordMessages(
            save_temp(emit_word_messages(blocks, num_blocks + 1)), num_blocks + 1
        )
        vocabulary = vocabulary or messages.number_words(shard_tokens)
        texts = blocks.drop("letters", "numbers").repartition(messages.parts, "block")
        return Corpus(
            save(texts.join(messages.look_up(vocabulary), "block")),
            num_blocks,
            vocabulary,
        )


def train(corpus: Corpus, discounts: Sequence[float] = (0.9, 0.9)) -> Model:
    """Count all n-grams in the training rows and smooth with interpolated absolute discounting.

    The model order is `len(discounts) + 1`. The lowest order is an add-one smoothed unigram model.
    A discount below 1 retains every n-gram; at 1, singletons score the same as unseen n-grams.
    Duplicate rows are each counted. With no training rows, every token is out of vocabulary and
    has probability 1.
    """
    if not discounts or [*discounts] != sorted(d for d in discounts if 0 < d <= 1):
        raise ValueError(
            "discounts must lie above 0 and at most at 1, and must not fall"
        )
    spark = corpus.blocks.sparkSession
    layout = corpus.vocabulary.layout
    folder = Location(spark, make_scratch_path(spark, "trie"))
    folder.make_folder()
    common_kwargs = {"discounts": discounts, "folder": folder.qualified()}
    end_token_df = corpus.vocabulary.words.filter(F.col("word") == F.lit(b"")).agg(
        F.min("id")
    )
    counts = corpus.blocks.mapInArrow(
        partial(_emit_ngram_counts, layout=layout, depth=len(discounts)),
        "shard long, grams binary",
    )
    with temporary_tables(spark) as save_temp:

        def map_by_shard(
            messages: DataFrame,
            func: Callable,
            blocks_per_task: int = _BLOCKS_PER_TASK,
            **kwargs: object,
        ) -> DataFrame:
            partitioned = repartition_by_shard(
                messages, corpus.size // blocks_per_task + 1, F.col("shard"), "shard"
            )
            return save_temp(
                partitioned.mapInArrow(
                    partial(func, **common_kwargs, **kwargs), _PART_SCHEMA
                )
            )

        shard_outputs = map_by_shard(counts, _build_shards, layout=layout)
        partial_counts = shard_outputs.filter("kind = 'tallies'")
        context_outputs = map_by_shard(
            partial_counts, _sum_contexts, _TALLIED_BLOCKS, end=end_token_df.first()[0]
        )
        slice_inputs = shard_outputs.union(context_outputs).filter(
            "kind IN ('counts', 'sums')"
        )
        tries = shard_outputs.union(
            map_by_shard(slice_inputs, _build_slices, layout=layout)
        ).filter("kind = 'trie'")
        weights = context_outputs.filter("kind = 'weights'").select(
            "shard", F.col("uri").alias("weights")
        )
        shards = save(
            tries.select("shard", "uri", "tokens").join(weights, "shard", "full")
        )
        # Safe to collect: there are no more of these words than the layout already lists.
        packed = [
            row.grams for row in context_outputs.filter("kind = 'words'").collect()
        ]
    word_contexts = unpack(pa.array(packed, pa.binary()), len(discounts) + 3)[0]
    log_weights = np.log10(ngram_slices.backoff_weights(word_contexts, discounts))
    return Model(
        shards, corpus.vocabulary, discounts, np.bincount(word_contexts[0], log_weights)
    )


def score(corpus: Corpus, model: Model) -> DataFrame:
    """Return `doc_id`, `training`, `n_tokens`, `n_known`, `unigram_score` and `score` for each row.

    Scores are log10 probabilities of the full text. The quantization error of each stored value is
    at most 1/510 of its level's range. Duplicate rows and rows with null IDs are scored normally.
    """
    if corpus.vocabulary is not model.vocabulary:
        raise ValueError("index the texts with the model's vocabulary")
    common_kwargs = {"layout": model.vocabulary.layout, "depth": len(model.discounts)}
    # A very frequent bigram skews lookups toward its shard, so salt the key across several tasks.
    num_salts = F.ceil(
        F.coalesce("tokens", F.lit(1)) / (2 * model.vocabulary.layout.shard_tokens)
    )
    salted_key = F.col("shard") + F.pmod(F.xxhash64("block"), num_salts)
    shards = broadcast_if_small(model.shards)

    def compute_gains(wave: int) -> DataFrame:
        requests = (
            corpus.blocks.filter(
                F.pmod(F.xxhash64("block", F.lit("wave")), F.lit(NUM_WAVES)) == wave
            )
            .mapInArrow(
                partial(_emit_lookup_requests, **common_kwargs),
                "shard long, block long, grams binary",
            )
            .join(shards, "shard", "left")
        )
        return save(
            repartition_by_shard(
                requests,
                corpus.size // (NUM_WAVES * _BLOCKS_PER_TASK) + 1,
                salted_key,
                "shard",
            )
            .mapInArrow(
                partial(_score_lookup_requests, **common_kwargs),
                "block long, rows array<int>, gains array<long>",
            )
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(_sum_gains, "block long, row long, gain double")
        )

    gains = reduce(DataFrame.union, map(compute_gains, range(NUM_WAVES)))
    schema = StructType.fromDDL(
        "block long, row long, training boolean, n_tokens long, n_known long, unigram_score double"
    ).add("doc_id", corpus.blocks.schema["doc_ids"].dataType.elementType)
    score_words = partial(
        _score_words, layout=common_kwargs["layout"], weights=model.word_weights
    )
    gain = F.col("backoff") + F.coalesce("gain", F.lit(0.0))
    return (
        corpus.blocks.mapInArrow(score_words, schema.add("backoff", "double"))
        .join(gains, ["block", "row"], "left")
        .withColumn("score", F.col("unigram_score") + gain)
        .select("doc_id", "training", "n_tokens", "n_known", "unigram_score", "score")
    )


def _tokenize_batches(batches: Batches) -> Batches:
    for block in B.blocks(batches, size=BLOCK_BYTES):
        words = B.Words.of(block["text"], B.WHITESPACE_WORD_PATTERN)
        vocabulary = pa.concat_arrays([pa.array([b""]), words.vocabulary])
        codes = np.insert(words.codes + 1, words.bounds[1:], 0)
        bounds = words.bounds + np.arange(len(words.bounds))
        # Assign the smallest codes to the most frequent words.
        order = np.argsort(-np.bincount(codes), kind="stable")
        codes = np.argsort(order)[codes]
        is_training = np.repeat(
            block["training"].to_numpy(zero_copy_only=False), np.diff(bounds)
        )
        counts = np.bincount(codes[is_training], minlength=len(order))
        block_bounds = [0, len(block)]
        columns = {
            "training": B.list_column(block["training"], block_bounds),
            "texts": B.list_column(pack([codes], bounds), block_bounds),
            **pack_words(vocabulary.take(order), [counts], np.array([0, len(order)])),
            "doc_ids": B.list_column(block["doc_id"], block_bounds),
        }
        yield pa.record_batch(columns)


class _Block:
    """An unpacked row of `Corpus.blocks`."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.number = batch["block"][row].as_py()
        self.doc_ids = batch["doc_ids"][row].values
        self.training = batch["training"][row].values.to_numpy(zero_copy_only=False)
        (codes, ids), _ = unpack(batch["ids"][row].values, 2)
        self.ids = np.empty(len(ids), np.int64)
        self.ids[codes] = ids
        (codes,), self.bounds = unpack(batch["texts"][row].values, 1)
        self.codes = codes.astype(np.int32)

    def grams(self, depth: int) -> list[np.ndarray]:
        """Return token codes at lags 0 through `depth`, left-padding each text with end tokens."""
        columns = [self.codes]
        for _ in range(depth):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][self.bounds[:-1]] = self.codes[-1]
        return columns

    def messages(
        self,
        layout: ShardLayout,
        grams: list[np.ndarray],
        extra: np.ndarray,
        rising: bool = False,
    ) -> dict:
        """Pack the n-grams' word IDs and `extra` values into one message per shard.

        Small integers pack best, so the penultimate word is stored as an offset from its shard's
        minimum word ID, and `extra` is delta-encoded if `rising` is set.
        """
        shards = layout.shards(self.ids, grams[1], grams[0])
        order, runs = argsort_by_shard(shards)
        shards = shards[order[runs[:-1]]]
        run_starts = runs[:-1]
        columns = [
            *(self.ids.take(column.take(order)) for column in grams),
            extra.take(order),
        ]
        columns[1] -= np.repeat(layout.least_words(shards), np.diff(runs))
        if rising:
            columns[-1] = np.diff(columns[-1], prepend=0)
            columns[-1][run_starts] = extra[order[run_starts]]
        return {"shard": shards, "grams": pack(columns, runs)}


def _read_messages(
    packed: pa.Array, layout: ShardLayout, shard: int, depth: int, rising: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode one shard's `_Block.messages` output into rows and per-message bounds."""
    rows, bounds = unpack(packed, depth + 2)
    rows[1] += layout.least_words(shard)
    if rising:
        prefix_sums = B.lengths_to_bounds(rows[-1])
        rows[-1] = prefix_sums[1:] - np.repeat(
            prefix_sums[bounds[:-1]], np.diff(bounds)
        )
    return rows, bounds


def _iter_blocks(batches: Batches) -> Iterator[_Block]:
    return (_Block(batch, row) for batch in batches for row in range(len(batch)))


def _iter_shards(batches: Batches) -> Iterator[tuple[int, Batches]]:
    return iter_groups(B.blocks(batches, "grams", _MESSAGE_BYTES), "shard")


def _sum_counts_by_key(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the counts in the last column, grouping by all other columns."""
    *keys, counts = columns
    group_ids = reduce(lambda acc, key: B.distinct_pairs(acc, key)[2], keys)
    sums = np.bincount(group_ids, counts).astype(np.int64)
    row_indices = np.empty(len(sums), np.int64)
    row_indices[group_ids] = np.arange(len(group_ids))
    return [*(key[row_indices] for key in keys), sums]


def _count_distinct_rows(columns: Sequence[np.ndarray], bits: int) -> list[np.ndarray]:
    """Return the distinct rows of `bits`-bit integers and their counts.

    Uses a single sort if each row fits in an int64.
    """
    if bits * len(columns) > 63:
        return _sum_counts_by_key([*columns, np.ones(len(columns[0]), np.int8)])
    shifts = range(0, bits * len(columns), bits)
    keys = np.sort(
        sum(
            c.astype(np.int64) << shift
            for c, shift in zip(columns, shifts, strict=True)
        )
    )
    runs = B.run_bounds(keys)
    keys = keys[runs[:-1]]
    return [*(keys >> shift & (1 << bits) - 1 for shift in shifts), np.diff(runs)]


def _emit_ngram_counts(batches: Batches, layout: ShardLayout, depth: int) -> Batches:
    for block in _iter_blocks(batches):
        is_training = np.repeat(block.training, np.diff(block.bounds))
        grams = [column.compress(is_training) for column in block.grams(depth)]
        *grams, counts = _count_distinct_rows(grams, bits=len(block.ids).bit_length())
        yield pa.record_batch(block.messages(layout, grams, counts))


def _build_shards(
    batches: Batches, layout: ShardLayout, discounts: Sequence, folder: str
) -> Batches:
    for shard, messages in _iter_shards(batches):
        rows = np.empty((len(discounts) + 2, 0), np.int64)
        merge_threshold = 2 * layout.shard_tokens
        for message in messages:
            new_rows, _ = _read_messages(
                message["grams"], layout, shard, len(discounts)
            )
            rows = np.hstack([rows, new_rows])
            if rows.shape[1] > merge_threshold:
                rows = np.array(_sum_counts_by_key(rows))
                merge_threshold = max(merge_threshold, 2 * rows.shape[1])
        if not layout.is_slice(shard):
            yield _write_shard(shard, rows, layout, discounts, folder)
            continue
        rows = np.array(_sum_counts_by_key(rows))
        bounds = np.append(np.arange(0, rows.shape[1], _MESSAGE_ROWS), rows.shape[1])
        yield _build_parts_batch(
            "counts", np.full(len(bounds) - 1, shard), grams=pack(rows, bounds)
        )
        for owner_shards, partial_counts in ngram_slices.count_slice_contexts(
            layout, shard, rows[:-1], rows[-1]
        ):
            yield _pack_by_shard("tallies", owner_shards, partial_counts)


def _sum_contexts(
    batches: Batches, end: int, discounts: Sequence, folder: str
) -> Batches:
    """Merge partial counts for the contexts each shard owns and store their backoff weights."""
    depth = len(discounts)
    for shard, messages in _iter_shards(batches):
        partial_counts = [
            unpack(m["grams"], depth + ngram_slices.PARTIAL_COUNT_FIELDS)[0]
            for m in messages
        ]
        slices, sums, contexts = ngram_slices.merge_partial_counts(
            np.hstack(partial_counts)
        )
        yield _pack_by_shard("sums", slices, sums)
        # Only end tokens precede an end token in a context, so its ID determines all its weights.
        keyed_by_word = (contexts[depth] == 1) | (contexts[0] == end)
        yield _pack_by_shard(
            "words", np.full(keyed_by_word.sum(), shard), contexts[:, keyed_by_word]
        )
        if not keyed_by_word.all():
            uri = _new_shard_uri(folder, shard)
            contexts = contexts[:, ~keyed_by_word]
            weights = ngram_slices.backoff_weights(contexts, discounts)
            write_weights(uri, contexts[:depth], contexts[depth], weights)
            yield _build_parts_batch("weights", [shard], uri)


def _build_slices(
    batches: Batches, layout: ShardLayout, discounts: Sequence, folder: str
) -> Batches:
    field_counts = {"counts": len(discounts) + 2, "sums": ngram_slices.SUM_FIELDS}
    for shard, messages in _iter_shards(batches):
        parts = pa.concat_batches(list(messages))
        kinds = parts["kind"].to_numpy(zero_copy_only=False)
        rows, sums = (
            unpack(parts["grams"].filter(kinds == k), n)[0]
            for k, n in field_counts.items()
        )
        global_counts = ngram_slices.global_context_counts(rows[:-1], sums)
        yield _write_shard(shard, rows, layout, discounts, folder, global_counts)


def _write_shard(
    shard: int,
    rows: np.ndarray,
    layout: ShardLayout,
    discounts: Sequence,
    folder: str,
    global_counts: np.ndarray | None = None,
) -> pa.RecordBatch:
    uri = _new_shard_uri(folder, shard)
    write_trie(
        uri, rows[:-1], rows[-1], layout.unigram(rows[0]), discounts, global_counts
    )
    return _build_parts_batch("trie", [shard], uri, int(rows[-1].sum()))


def _new_shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/{shard}-{uuid.uuid4().hex}.arrow"


def _pack_by_shard(
    kind: str, shards: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    order, runs = argsort_by_shard(shards)
    return _build_parts_batch(
        kind, shards[order[runs[:-1]]], grams=pack([c[order] for c in columns], runs)
    )


def _build_parts_batch(
    kind: str,
    shards: Sequence[int],
    uri: str | None = None,
    tokens: int | None = None,
    grams: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a record batch that matches `_PART_SCHEMA`."""
    num_rows = len(shards)
    columns = {
        "kind": pa.array([kind] * num_rows, pa.string()),
        "shard": pa.array(shards, pa.int64()),
        "uri": pa.array([uri] * num_rows, pa.string()),
        "tokens": pa.array([tokens] * num_rows, pa.int64()),
        "grams": pa.nulls(num_rows, pa.binary()) if grams is None else grams,
    }
    return pa.record_batch(columns)


def _emit_lookup_requests(batches: Batches, layout: ShardLayout, depth: int) -> Batches:
    for block in _iter_blocks(batches):
        grams = block.grams(depth)
        # A token after an out-of-vocabulary word keeps its unigram probability, so skip the lookup.
        prev_is_known = (block.ids != layout.unknown)[grams[1]]
        rows = B.owners(block.bounds).compress(prev_is_known)
        requests = block.messages(
            layout, [c.compress(prev_is_known) for c in grams], rows, rising=True
        )
        block_ids = np.full(len(requests["shard"]), block.number)
        yield pa.record_batch(
            {"shard": requests["shard"], "block": block_ids, "grams": requests["grams"]}
        )


def _score_lookup_requests(
    batches: Batches, layout: ShardLayout, depth: int
) -> Batches:
    """Yield each shard's per-document gain in log probability over the unigram model."""
    for shard, messages in _iter_shards(batches):
        trie = weights = None
        for message in messages:
            uri = message["uri"][0].as_py()
            weights_uri = message["weights"][0].as_py()
            trie = trie or (uri and Trie(uri, depth))
            weights = weights or (weights_uri and BackoffWeights(weights_uri, depth))
            (*grams, rows), bounds = _read_messages(
                message["grams"], layout, shard, depth, True
            )
            unigram_scores = np.log10(layout.unigram(grams[0]))
            gain = (
                trie.log_probabilities(grams, unigram_scores)
                if trie
                else unigram_scores
            ) - unigram_scores
            if weights:
                sliced = np.flatnonzero(grams[0] < layout.sliced_words)
                gain[sliced] += weights.log_weights(
                    [column[sliced] for column in grams[:-1]]
                )
            gain = np.rint(gain * _FIXED_POINT_SCALE).astype(np.int64)
            block_ids = np.repeat(message["block"].to_numpy(), np.diff(bounds))
            doc_starts = B.run_bounds(block_ids, rows)[:-1]
            runs = B.run_bounds(block_ids[doc_starts])
            responses = {
                "block": block_ids[doc_starts[runs[:-1]]],
                "rows": B.list_column(rows[doc_starts].astype(np.int32), runs),
                "gains": B.list_column(np.add.reduceat(gain, doc_starts), runs),
            }
            yield pa.record_batch(responses)


def _sum_gains(batches: Batches) -> Batches:
    for block_id, responses in iter_groups(batches, "block"):
        totals = np.zeros(BLOCK_BYTES // B.ROW_OVERHEAD + 1, np.int64)
        for response in responses:
            np.add.at(
                totals,
                *(response[name].flatten().to_numpy() for name in ("rows", "gains")),
            )
        rows = np.flatnonzero(totals)
        gains = {
            "block": np.full(len(rows), block_id),
            "row": rows,
            "gain": totals[rows] / _FIXED_POINT_SCALE,
        }
        yield pa.record_batch(gains)


def _score_words(batches: Batches, layout: ShardLayout, weights: np.ndarray) -> Batches:
    for block in _iter_blocks(batches):
        is_known = block.ids != layout.unknown
        unigram_scores = np.log10(layout.unigram(block.ids))
        doc_starts = block.bounds[:-1]
        backoff = np.append(weights, 0.0).take(block.ids, mode="clip")
        result = {
            "block": np.full(len(doc_starts), block.number),
            "row": np.arange(len(doc_starts)),
            "training": block.training,
            "n_tokens": np.diff(block.bounds),
            "n_known": np.add.reduceat(
                is_known[block.codes], doc_starts, dtype=np.int64
            ),
            "unigram_score": np.add.reduceat(unigram_scores[block.codes], doc_starts),
            "doc_id": block.doc_ids,
            "backoff": np.add.reduceat(backoff[block.codes], doc_starts),
        }
        yield pa.record_batch(result)
