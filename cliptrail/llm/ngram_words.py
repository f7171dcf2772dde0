"""A distributed n-gram model vocabulary that no single task or table row holds in full.

Words are hash-partitioned by CRC32. Each block of texts sends each partition one packed message
containing its distinct words for that partition, their block-local codes and their counts. The
same messages are used first to count the words and then to look up their IDs.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.llm import blocks as B
from cliptrail.llm.ngram_layout import (
    ShardLayout,
    repartition_by_shard,
    iter_groups,
    pack,
    argsort_by_shard,
    unpack,
)
from cliptrail.llm.tables import save, temporary_tables

Batches = Iterator[pa.RecordBatch]

_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class Vocabulary:
    """A (word, id) table of the training words. The empty word is the end-of-text token."""

    words: DataFrame
    layout: ShardLayout


@dataclass(frozen=True)
class WordMessages:
    """Rows of (part, block, letters, numbers); `numbers` packs word lengths, counts and codes."""

    rows: DataFrame
    parts: int

    def number_words(self, shard_tokens: int) -> Vocabulary:
        """Build a vocabulary of the counted words, assigning IDs in descending frequency order."""
        totals = self._by_part(self.rows).mapInArrow(_count, "word binary, count long")
        # Most counts are tied. A fractional checksum tiebreaker avoids comparing words in the sort.
        sort_keys = [F.crc32("word") / 2**33 - F.col("count"), "word"]
        position_cols = {
            "range": F.spark_partition_id(),
            "serial": F.monotonically_increasing_id(),
        }
        partition_start = F.sum("size").over(Window.orderBy("range")) - F.col("size")
        with temporary_tables(self.rows.sparkSession) as save_temp:
            sorted_totals = (
                save_temp(totals)
                .repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
            )
            counts = save_temp(sorted_totals.withColumns(position_cols))
            offsets = (
                counts.groupBy("range")
                .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
                .select("range", (partition_start - F.col("first")).alias("shift"))
            )
            # The offsets table has one row per partition, so it is small enough to broadcast.
            words = counts.join(F.broadcast(offsets), "range")
            return Vocabulary(
                save(
                    words.select("word", (F.col("serial") + F.col("shift")).alias("id"))
                ),
                ShardLayout(
                    counts.groupBy("count").agg(F.count("*")).collect(), shard_tokens
                ),
            )

    def look_up(self, vocabulary: Vocabulary) -> DataFrame:
        """Return each `block` with its word `ids` as packed (code, id) pairs."""
        partition_key = (F.crc32("word") % self.parts).alias("part")
        vocab_df = vocabulary.words.select(
            partition_key, F.col("word").alias("letters"), "id"
        )
        look_up_ids = partial(_look_up, unknown=vocabulary.layout.unknown)
        return (
            self._by_part(self.rows.unionByName(vocab_df, allowMissingColumns=True))
            .mapInArrow(look_up_ids, "block long, ids binary")
            .repartition(self.parts, "block")
            .groupBy("block")
            .agg(F.collect_list("ids").alias("ids"))
        )

    def _by_part(self, df: DataFrame) -> DataFrame:
        """Repartition by `part`, sorting vocabulary rows (null `block`) before the messages."""
        return repartition_by_shard(
            df, self.parts // _PARTS_PER_TASK + 1, F.col("part"), "part", "block"
        )


def pack_words(words: pa.Array, columns: list[np.ndarray], bounds: np.ndarray) -> dict:
    """Pack each range of words into `letters` (bytes) and `numbers` (lengths and `columns`)."""
    word_bytes, word_bounds = B.flat_bytes(words)
    packed_fields = pack([np.diff(word_bounds), *columns], bounds)
    return {
        "letters": B.binary_column(word_bytes, word_bounds[bounds]),
        "numbers": packed_fields,
    }


def emit_word_messages(blocks: DataFrame, parts: int) -> DataFrame:
    """Build `WordMessages` rows from blocks of packed words and counts."""
    return blocks.select("block", "letters", "numbers").mapInArrow(
        partial(_partition_word_counts, parts=parts),
        "part long, block long, letters binary, numbers binary",
    )


def _unpack_words(
    batch: pa.RecordBatch, num_columns: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    fields, bounds = unpack(batch["numbers"], num_columns + 1)
    words = B.binary_column(
        B.flat_bytes(batch["letters"])[0], B.lengths_to_bounds(fields[0])
    )
    return words, fields[1:], bounds


def _partition_word_counts(batches: Batches, parts: int) -> Batches:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        words, (counts,), _ = _unpack_words(block, 1)
        checksums = map(zlib.crc32, words.to_numpy(zero_copy_only=False))
        partition_ids = np.fromiter(checksums, np.int64, len(words)) % parts
        codes, runs = argsort_by_shard(partition_ids)
        block_ids = np.full(len(runs) - 1, block["block"][0].as_py())
        packed = pack_words(words.take(codes), [counts[codes], codes], runs)
        yield pa.record_batch(
            {"part": partition_ids[codes[runs[:-1]]], "block": block_ids} | packed
        )


def _count(batches: Batches) -> Batches:
    for _, messages in iter_groups(B.blocks(batches, "letters"), "part"):
        words = pa.array([], pa.binary())
        totals = np.empty(0)
        for message in messages:
            message_words, (counts, _), _ = _unpack_words(message, 2)
            encoded = pa.concat_arrays([words, message_words]).dictionary_encode()
            words = encoded.dictionary
            totals = np.bincount(encoded.indices, np.append(totals, counts))
        yield pa.record_batch({"word": words, "count": totals.astype(np.int64)}).filter(
            totals > 0
        )


def _look_up(batches: Batches, unknown: int) -> Batches:
    for _, partition_batches in iter_groups(B.blocks(batches, "letters"), "part"):
        vocab_batches = []
        for batch in partition_batches:
            vocab_batches.append(
                batch.slice(0, batch["block"].null_count).select(["letters", "id"])
            )
            vocab_batches = [pa.concat_batches(vocab_batches)]
            requests = batch.slice(batch["block"].null_count)
            words, (_, codes), bounds = _unpack_words(requests, 2)
            ids = (
                vocab_batches[0]["id"]
                .take(pc.index_in(words, vocab_batches[0]["letters"]))
                .fill_null(unknown)
            )
            responses = pack([codes, ids.to_numpy()], bounds)
            yield pa.record_batch({"block": requests["block"], "ids": responses})
