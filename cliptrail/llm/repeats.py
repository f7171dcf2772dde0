"""Remove all duplicate substrings using a suffix array sorted to a fixed depth.

A window is the first `window` tokens of a suffix. Only windows need sorting, and only against
potential duplicates, so the sort is partitioned into buckets:

1. Each window is bucketed by its anchor. Only fingerprints are shuffled, and windows whose anchor
   occurs once need no further processing.
2. The remaining windows are shuffled as text segments spanning consecutive windows. Identical
   segments are combined into one weighted row before the shuffle, so a passage stays cheap no
   matter how many texts contain it.
3. Oversized buckets are rebucketed with progressively longer anchors, up to the full window.
4. Tasks radix-sort the suffixes in their buckets by the actual tokens.

Hashes are only used for bucketing, so byte-level results are exact.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.llm import blocks as B
from cliptrail.llm.suffix_sort import MAX_WINDOW, Runs, bucket_runs, find_tied_suffixes
from cliptrail.llm.tables import (
    ROW_KEY,
    join_sparse,
    row_key,
    save,
    temporary_tables,
    utf8,
)
from cliptrail.operators.joins import join_skewed

Unit = Literal["bytes", "words"]
Batches = Iterator[pa.RecordBatch]

_TOKEN = {"bytes": np.dtype(np.uint8), "words": np.dtype(np.uint64)}
_RUNS_SCHEMA = (
    "id_hash long, text_hash long, start long, windows long, bucket long, anchors long"
)
_SEGMENTS_SCHEMA = (
    "id_hash long, text_hash long, start long, bucket long, tokens binary, weight long"
)
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)
_SORT_BYTES = 1 << 18


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    unit: Unit = "bytes",
    carry: Sequence[str] = (),
    bucket_rows: int = 512,
) -> DataFrame:
    """Remove from `text` every `window`-token sequence that occurs more than once in the corpus.

    For each row, returns `doc_id`, the `carry` columns, `n_bytes`, the removed byte `spans` and the
    `kept` bytes. All occurrences are removed, including overlapping ones and those within the same
    text. Tokens are either UTF-8 bytes or whitespace-delimited words compared by 64-bit hash; only
    word mode guarantees that no character is split. No task sorts a bucket of more than
    `bucket_rows` segments.

    Null text is treated as empty, and texts shorter than the window are unchanged. Duplicate rows
    count as repeated occurrences. Ids are only passed through, so they may be null or duplicated.
    Long texts are not truncated, empty input gives empty output, and other columns are not read.
    """
    if not 0 < window <= MAX_WINDOW or unit not in _TOKEN:
        raise ValueError(f"cannot search windows of {window} {unit}")
    texts_df = docs.select(*row_key(), utf8("text"))
    with temporary_tables(docs.sparkSession) as materialize:
        runs_df = materialize(
            texts_df.mapInArrow(
                partial(_list_runs, window=window, unit=unit), _RUNS_SCHEMA
            )
        )
        shared_runs_df = materialize(_runs_in_shared_buckets(runs_df))
        segments_df = join_sparse(
            texts_df, shared_runs_df, ROW_KEY, "inner"
        ).mapInArrow(
            partial(_split_into_segments, window=window, unit=unit), _SEGMENTS_SCHEMA
        )
        unique_runs_df = (
            _split_oversized_buckets(
                segments_df, window, unit, bucket_rows, materialize
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_sort_buckets, window=window, unit=unit),
                "id_hash long, text_hash long, start long, windows long",
            )
            .groupBy(*ROW_KEY)
            .agg(F.collect_list(F.struct("start", "windows")).alias("alone"))
        )
        doc_runs_df = save(shared_runs_df.join(unique_runs_df, ROW_KEY, "left"))
    passthrough_cols = ["doc_id", *carry]
    joined_df = join_sparse(
        docs.select(*row_key(), *passthrough_cols, utf8("text")),
        doc_runs_df,
        ROW_KEY,
        "left",
    )
    schema = StructType(
        [*docs.select(*passthrough_cols).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return joined_df.mapInArrow(
        partial(
            _remove_repeated_spans, window=window, unit=unit, passed=passthrough_cols
        ),
        schema,
    )


def _runs_in_shared_buckets(runs_df: DataFrame) -> DataFrame:
    bucket_sizes_df = runs_df.groupBy("bucket").agg(F.sum("anchors").alias("places"))
    return (
        join_skewed(
            runs_df, bucket_sizes_df.filter(F.col("places") > 1), ["bucket"], "semi"
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "windows", "bucket")).alias("shared"))
    )


def _split_oversized_buckets(
    segments_df: DataFrame,
    window: int,
    unit: Unit,
    bucket_rows: int,
    materialize: Callable,
) -> DataFrame:
    """Merge identical segments and rebucket oversized buckets until none remain."""
    completed_dfs = []
    longer_anchors = _anchor_lengths(window)[1:]
    while True:
        # The location of a merged segment is never read, since all of its windows are duplicates.
        location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start")]
        weight = F.sum("weight").alias("weight")
        merged_df = materialize(
            segments_df.groupBy("bucket", "tokens").agg(weight, *location_aggs)
        )
        oversized_df = materialize(
            merged_df.groupBy("bucket").count().filter(F.col("count") > bucket_rows)
        )
        if not longer_anchors or oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, merged_df)
        completed_dfs.append(join_sparse(merged_df, oversized_df, ["bucket"], "anti"))
        segments_df = join_sparse(
            merged_df, oversized_df, ["bucket"], "semi"
        ).mapInArrow(
            partial(
                _rebucket_segments,
                window=window,
                unit=unit,
                anchor=longer_anchors.pop(0),
            ),
            _SEGMENTS_SCHEMA,
        )


def _anchor_lengths(window: int) -> list[int]:
    lengths = [max(window // 4, 1)]
    while lengths[-1] < window:
        lengths.append(window - (window - lengths[-1]) // 20)
    return lengths


def _tokenize(texts: pa.Array, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    if unit == "bytes":
        return B.flat_bytes(texts)
    words = B.Words.of(texts, B.WHITESPACE_WORD_PATTERN, lower=False)
    return words.hashes(), words.bounds


def _build_keyed_batch(
    block: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch({name: block[name].take(rows) for name in ROW_KEY} | columns)


def _list_runs(batches: Batches, window: int, unit: Unit) -> Batches:
    for block in B.blocks(batches):
        runs = bucket_runs(
            *_tokenize(block["text"], unit), window, _anchor_lengths(window)[0]
        )
        columns = runs._asdict()
        yield _build_keyed_batch(block, columns.pop("text"), **columns)


def _extract_segments(
    tokens: np.ndarray, bounds: np.ndarray, runs: Runs, window: int
) -> pa.Array:
    starts = bounds[runs.text] + runs.start
    spans = zip(
        starts.tolist(), (starts + runs.windows + window - 1).tolist(), strict=True
    )
    return pa.array([tokens[start:end].tobytes() for start, end in spans], pa.binary())


def _split_into_segments(batches: Batches, window: int, unit: Unit) -> Batches:
    for block in B.blocks(batches):
        rows = pc.list_parent_indices(block["shared"]).to_numpy()
        ones = np.ones_like(rows)
        runs = Runs(
            rows,
            *(field.to_numpy() for field in block["shared"].flatten().flatten()),
            ones,
        )
        tokens = _extract_segments(*_tokenize(block["text"], unit), runs, window)
        yield _build_keyed_batch(
            block,
            rows,
            start=runs.start,
            bucket=runs.bucket,
            tokens=tokens,
            weight=ones,
        )


def _rebucket_segments(
    batches: Batches, window: int, unit: Unit, anchor: int
) -> Batches:
    for block in B.blocks(batches, "tokens", _SORT_BYTES):
        data, bounds = B.flat_bytes(block["tokens"])
        tokens = data.view(_TOKEN[unit])
        bounds = bounds // _TOKEN[unit].itemsize
        runs = bucket_runs(tokens, bounds, window, anchor)
        yield _build_keyed_batch(
            block,
            runs.text,
            start=block["start"].to_numpy()[runs.text] + runs.start,
            bucket=runs.bucket,
            tokens=_extract_segments(tokens, bounds, runs, window),
            weight=block["weight"].take(runs.text),
        )


def _sort_buckets(batches: Batches, window: int, unit: Unit) -> Batches:
    """Sort each bucket and yield runs of unique windows: those with weight 1 and no ties."""
    token_bytes = _TOKEN[unit].itemsize
    for block in B.align_batches_to_groups(
        B.blocks(batches, "tokens", _SORT_BYTES), ["bucket"]
    ):
        buckets = block["bucket"].to_numpy()
        is_singleton = block["weight"].to_numpy() == 1
        data, bounds = B.flat_bytes(block["tokens"])
        needs_sort = np.isin(buckets, buckets[is_singleton])
        window_counts = (np.diff(bounds) // token_bytes - window + 1) * needs_sort
        suffixes = B.concat_ranges(bounds[:-1] // token_bytes, window_counts)
        is_unique = np.zeros(len(data) // token_bytes + 1, np.int8)
        is_unique[suffixes] = np.repeat(is_singleton, window_counts)
        tied_offsets = find_tied_suffixes(
            data,
            suffixes * token_bytes,
            np.repeat(buckets, window_counts),
            window * token_bytes,
        )
        is_unique[tied_offsets // token_bytes] = 0
        split_points = B.distinct(
            np.concatenate([B.run_bounds(is_unique), bounds // token_bytes])
        )
        is_unique_run = is_unique[split_points[:-1]] == 1
        run_starts = split_points[:-1][is_unique_run]
        rows = np.searchsorted(bounds, run_starts * token_bytes, "right") - 1
        start = (
            block["start"].to_numpy()[rows] + run_starts - bounds[rows] // token_bytes
        )
        yield _build_keyed_batch(
            block, rows, start=start, windows=np.diff(split_points)[is_unique_run]
        )


def _repeated_spans(
    block: pa.RecordBatch, text_offsets: np.ndarray, window: int
) -> tuple:
    """Return the token spans of non-unique windows in shared runs, shifted by `text_offsets`."""
    positions, deltas = [], []
    for name, sign in (("shared", 1), ("alone", -1)):
        runs = block[name].flatten()
        start = (
            text_offsets[pc.list_parent_indices(block[name]).to_numpy()]
            + runs.field(0).to_numpy()
        )
        positions += [start, start + runs.field(1).to_numpy()]
        deltas += [np.full(len(runs), sign), np.full(len(runs), -sign)]
    positions = np.concatenate(positions)
    deltas = np.concatenate(deltas)
    order = np.argsort(positions)
    positions = positions[order]
    coverage = np.cumsum(deltas[order])
    repeat_indices = np.flatnonzero((coverage[:-1] > 0) & (np.diff(positions) > 0))
    return B.merge_spans(
        positions[repeat_indices], positions[repeat_indices + 1] + window - 1
    )


def _remove_repeated_spans(
    batches: Batches, window: int, unit: Unit, passed: Sequence[str]
) -> Batches:
    for block in B.blocks(batches):
        data, bounds = B.flat_bytes(block["text"])
        words = (
            B.Words.of(block["text"], B.WHITESPACE_WORD_PATTERN)
            if unit == "words"
            else None
        )
        # Pad each text by one position so that spans from adjacent texts are not merged.
        text_offsets = (words.bounds if words else bounds) + np.arange(len(bounds))
        starts, ends = _repeated_spans(block, text_offsets, window)
        span_bounds = np.searchsorted(starts, text_offsets)
        rows = B.owners(span_bounds)
        starts, ends = starts - rows, ends - rows
        if words:
            starts = words.starts[starts]
            ends = words.ends[ends - 1]
        split_points = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), bounds[-1:]]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
        ]
        spans = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
        )
        result = {
            "n_bytes": np.diff(bounds),
            "spans": B.list_column(spans, span_bounds),
            "kept": B.binary_column(
                retained_bytes, bounds - B.lengths_to_bounds(ends - starts)[span_bounds]
            ),
        }
        yield pa.record_batch({name: block[name] for name in passed} | result)
