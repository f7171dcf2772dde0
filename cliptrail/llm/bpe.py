"""BPE encoding with chunk-level deduplication, and decoding.

Content-defined chunking with a rolling hash splits a passage the same way wherever it appears.
Duplicate chunks are found by shuffling their digests rather than their text. Each shared chunk is
encoded once and its token IDs are joined back to the documents that contain it. The remaining text
is encoded per document, and tokens at chunk boundaries are repaired.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.llm import blocks as B
from cliptrail.llm.codec import ID, Codec, word_starts
from cliptrail.llm.tables import (
    ROW_KEY,
    join_sparse,
    row_key,
    save,
    temporary_tables,
    utf8,
)
from cliptrail.operators.joins import join_skewed

Batches = Iterator[pa.RecordBatch]

HASH_WINDOW_BYTES = 16
_MAX_SPLIT_WORD_BYTES = 64
_CHUNK_SCHEMA = "id_hash long, text_hash long, start long, end long, digest binary"


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return `doc_id`, `ids`, `n_tokens` and `reused_bytes`.

    `ids` matches the tokenizer's output for the full `text`, without added special tokens, packed
    as little-endian unsigned 32-bit integers. `reused_bytes` counts the text bytes in shared chunks.
    `with_decoded` adds a `decoded` column in the same pass, equivalent to calling `decode`. The
    tokenizer file is read on the driver and serialized with the tasks.

    Null text is treated as empty and has no tokens. Duplicate rows each produce a result. Document
    IDs are passed through, so they may be null or duplicated.
    Long texts are not truncated, empty input gives empty output, and other columns are not read.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    Codec(definition).check()
    texts_df = docs_df.select("doc_id", *row_key(), utf8("text"))
    shared_chunks_df = _encode_shared_chunks(
        texts_df.drop("doc_id"), definition, chunk_bytes
    )
    output_ddl = (
        "ids binary, n_tokens long, reused_bytes long"
        + ", decoded string" * with_decoded
    )
    return join_sparse(texts_df, shared_chunks_df, ROW_KEY, "left").mapInArrow(
        partial(_assemble_token_ids, definition=definition, with_decoded=with_decoded),
        StructType([texts_df.schema["doc_id"], *StructType.fromDDL(output_ddl)]),
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's packed `ids` and return `doc_id` and `text`. Null `ids` give empty text."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def decode_blocks(batches: Batches) -> Batches:
        codec = Codec(definition)
        for block in B.blocks(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "text": codec.decode(block["ids"])}
            )

    ids_df = encoded_df.select("doc_id", utf8("ids"))
    return ids_df.mapInArrow(
        decode_blocks, StructType([ids_df.schema["doc_id"]]).add("text", "string")
    )


def _encode_shared_chunks(
    texts_df: DataFrame, definition: str, chunk_bytes: int
) -> DataFrame:
    """Return each text's sorted shared `chunks` with their token IDs, omitting texts with none."""

    def encode_chunks(batches: Batches) -> Batches:
        codec = Codec(definition)
        for block in B.blocks(batches):
            yield pa.record_batch(
                {"digest": block["digest"], "ids": codec.encode(block["text"])}
            )

    with temporary_tables(texts_df.sparkSession) as materialize:
        chunks_df = materialize(
            texts_df.mapInArrow(
                partial(_emit_chunks, chunk_bytes=chunk_bytes), _CHUNK_SCHEMA
            )
        )
        first_occurrence = F.min(F.struct(*ROW_KEY, "start", "end")).alias("first")
        sources_df = materialize(
            chunks_df.groupBy("digest")
            .agg(F.count("*").alias("uses"), first_occurrence)
            .filter(F.col("uses") > 1)
            .select("digest", "first.*")
        )
        start = F.col("start").cast("int")
        length = (F.col("end") - F.col("start")).cast("int")
        encoded_df = materialize(
            join_sparse(texts_df, sources_df, ROW_KEY, "inner")
            .select("digest", F.substring("text", start + 1, length).alias("text"))
            .dropDuplicates(["digest"])
            .mapInArrow(encode_chunks, "digest binary, ids binary")
        )
        return save(
            join_skewed(chunks_df, encoded_df, ["digest"])
            .groupBy(*ROW_KEY)
            .agg(
                F.sort_array(F.collect_set(F.struct("start", "end", "ids"))).alias(
                    "chunks"
                )
            )
        )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk boundaries, splitting where the rolling hash is small, even within a word.

    Split points inside a character, too close to the previous one or in a very long word are
    dropped. This bounds the cost of boundary repair to a multiple of the cost of encoding the text.
    """
    threshold = np.uint64((2**64 - 1) // chunk_bytes)
    splits = (
        np.flatnonzero(B.rolling_hashes(data[:-1], HASH_WINDOW_BYTES) <= threshold)
        + HASH_WINDOW_BYTES
    )
    splits = splits[
        (data[splits] & 0xC0 != 0x80) & (np.diff(splits, prepend=0) > chunk_bytes // 8)
    ]
    splits = splits[
        splits - offsets[np.searchsorted(offsets, splits, "right") - 1]
        >= HASH_WINDOW_BYTES
    ]
    word_offsets = B.distinct(np.concatenate([word_starts(data), offsets]))
    next_word_idx = np.searchsorted(word_offsets, splits, "right")
    splits = splits[
        word_offsets[next_word_idx] - word_offsets[next_word_idx - 1]
        <= _MAX_SPLIT_WORD_BYTES
    ]
    return B.distinct(np.concatenate([splits, offsets]))


def _emit_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    for block in B.blocks(batches, size=B.BLOCK_BYTES // 8):
        data, offsets = B.flat_bytes(block["text"])
        boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        digests = (
            xxhash.xxh3_128_digest(data[a:b]) for a, b in pairwise(boundaries.tolist())
        )
        chunks = {
            "start": boundaries[:-1] - offsets[rows],
            "end": boundaries[1:] - offsets[rows],
            "digest": pa.array(digests, pa.binary()),
        }
        yield pa.record_batch(
            {name: block[name].take(rows) for name in ROW_KEY} | chunks
        )


def _segment_text(
    length: int, shared_chunks: list[dict]
) -> list[tuple[int, int, bytes | None]]:
    """Return (start, end, ids) segments for a text, with `ids=None` outside its shared chunks."""
    segments, offset = [], 0
    for chunk in shared_chunks:
        if chunk["start"] > offset:
            segments.append((offset, chunk["start"], None))
        if chunk["end"] > offset:
            segments.append((chunk["start"], chunk["end"], chunk["ids"]))
        offset = chunk["end"]
    return (
        segments
        if segments and offset == length
        else [*segments, (offset, length, None)]
    )


def _assemble_token_ids(
    batches: Batches, definition: str, with_decoded: bool
) -> Batches:
    codec = Codec(definition)
    for block in B.blocks(batches):
        rows = zip(block["text"].to_pylist(), block["chunks"].to_pylist(), strict=True)
        texts = [
            (text, _segment_text(len(text), shared_chunks or []))
            for text, shared_chunks in rows
        ]
        gaps = [
            text[a:b]
            for text, segments in texts
            for a, b, ids in segments
            if ids is None
        ]
        gap_ids = iter(codec.encode(pa.array(gaps, pa.binary())).to_pylist())
        chunked_texts, reused_bytes = [], []
        for text, segments in texts:
            chunks = [
                (end, next(gap_ids) if ids is None else ids) for _, end, ids in segments
            ]
            chunked_texts.append((text, chunks))
            reused_bytes.append(
                sum(end - start for start, end, ids in segments if ids is not None)
            )
        packed_ids = codec.join_all(chunked_texts)
        result = {
            "doc_id": block["doc_id"],
            "ids": pa.array(packed_ids, pa.binary()),
            "n_tokens": pa.array(
                [len(ids) // ID.itemsize for ids in packed_ids], pa.int64()
            ),
            "reused_bytes": pa.array(reused_bytes, pa.int64()),
        }
        if with_decoded:
            result["decoded"] = codec.decode(result["ids"])
        yield pa.record_batch(result)
