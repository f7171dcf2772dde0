"""Find benchmark passages in documents with a Wu-Manber search.

Spark hash-partitions the benchmark into parts of bounded size, and tasks write each part's search
tables to shared storage. Documents are read and tokenized once, regardless of benchmark size, and
searched without a shuffle, with one part memory-mapped at a time. Words are compared exactly;
hashes are only used to skip positions and select candidate windows.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.functions.binding import with_materialized_column
from cliptrail.llm import blocks as B
from cliptrail.llm import files
from cliptrail.llm.tables import temporary_tables, utf8
from cliptrail.llm.wu_manber import Matcher, Tables
from cliptrail.scratch import make_scratch_path
from cliptrail.storage import Location

Batches = Iterator[pa.RecordBatch]

PART_BYTES = 4 << 20
_HITS_SCHEMA = "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>"
_TEXT_ITEM_SCHEMA = pa.schema({"text": pa.int64(), "item": pa.string()})
_WINDOWS_PER_CHUNK = 1024
_MAX_BLOCK_BYTES = 8 * B.BLOCK_BYTES


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `n_words`, matched word `spans`, `n_hit`, `items` and `contaminated` for each row.

    Text is split on ASCII punctuation and whitespace, and ASCII letters are lowercased. Every
    n-gram of `window` words in an item's `text` is searched for; shorter items must match in full.
    `items` holds the distinct matching `item_id`s, sorted as strings. A row is contaminated if it
    has matches and they cover at least `min_percent` of its words.

    Null text in either input has no words. Items that share an ID count once, and an item with a
    null ID matches but is not listed. Duplicate rows and null `doc_id`s are processed normally.
    Long texts are not truncated, empty input gives empty output, and other columns are not read.
    An empty benchmark produces no matches.
    """
    return search(
        docs_df, index_benchmark(benchmark_df, window, part_bytes), min_percent
    )


def index_benchmark(
    benchmark_df: DataFrame, window: int = 13, part_bytes: int = PART_BYTES
) -> list[str]:
    """Write one index file per roughly `part_bytes` of benchmark items and return their URIs."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = benchmark_df.sparkSession
    location = Location(spark, make_scratch_path(spark, "benchmark"))
    location.make_folder()
    index_dir = location.qualified()
    observation = Observation()

    def write_part(items: pa.Table) -> pa.Table:
        uri = f"{index_dir}/{uuid.uuid4().hex}.arrow"
        files.write_arrays(uri, _IndexPart.encode(items, window))
        return pa.table({"uri": [uri]})

    row_bytes = F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    with temporary_tables(spark) as materialize:
        chunks_df = materialize(
            _chunk_benchmark_items(benchmark_df, window).observe(
                observation, F.sum(row_bytes).alias("bytes")
            )
        )
        num_parts = (observation.get.get("bytes") or 0) // part_bytes + 1
        partitioned_df = chunks_df.withColumn(
            "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts))
        )
        uris_df = partitioned_df.groupBy("part").applyInArrow(write_part, "uri string")
        return [uri for (uri,) in uris_df.collect()]


def search(
    docs_df: DataFrame,
    index: Sequence[str],
    min_percent: int = 5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Run `find_contamination` against an `index_benchmark` index, reusable across corpora.

    The columns in `carry` are passed through, so filtering on the result needs no join.
    """
    passed = ["doc_id", *carry]
    texts_df = docs_df.select(*passed, utf8("text"))
    schema = StructType(
        [*texts_df.drop("text").schema, *StructType.fromDDL(_HITS_SCHEMA)]
    )
    hits_df = texts_df.mapInArrow(partial(_search, index=index, passed=passed), schema)
    meets_threshold = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return hits_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def _chunk_benchmark_items(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Split long items into overlapping chunks that cover every window. Drop items with no words."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items_df = with_materialized_column(
        items_df, "words", F.regexp_extract_all("text", F.lit(B.PLAIN_WORD_PATTERN), 0)
    )
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    chunk_texts = F.transform(
        F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_CHUNK)),
        lambda start: F.concat_ws(
            " ", F.slice("words", start, _WINDOWS_PER_CHUNK + window - 1)
        ),
    )
    chunks_df = items_df.filter(F.size("words") > 0).select(
        "item_id", F.explode(chunk_texts).alias("text")
    )
    return chunks_df.distinct()


class _IndexPart:
    """One partition of the benchmark index, searched in place in its file.

    There is one matcher per window length, so short items do not reduce the shifts of longer ones.
    Each distinct window is identified by the word offset of one of its occurrences in the items.
    """

    def __init__(self, uri: str):
        self._vocabulary, self._names, *numeric_arrays = files.mmap_arrays(uri)
        arrays = (array.to_numpy() for array in numeric_arrays)
        codes, self._matchers = next(arrays), []
        for length in next(arrays):
            tables = Tables(*(next(arrays) for _ in Tables._fields))
            matcher = Matcher(sliding_window_view(codes, length), tables)
            self._matchers.append((matcher, next(arrays), next(arrays)))

    @staticmethod
    def encode(items: pa.Table, window: int) -> list:
        words = B.Words.of(items["text"].combine_chunks(), B.PLAIN_WORD_PATTERN)
        item_ids = items["item_id"].combine_chunks().cast(pa.string())
        distinct_ids = item_ids.drop_null().unique()
        word_counts = np.diff(words.bounds)
        item_idx = pc.index_in(item_ids, distinct_ids).fill_null(-1).to_numpy()
        lengths = B.distinct(np.minimum(word_counts, window))
        arrays = [words.vocabulary, distinct_ids, words.codes, lengths]
        for length in lengths:
            window_counts = np.where(
                np.minimum(word_counts, window) == length, word_counts - length + 1, 0
            )
            starts = B.concat_ranges(words.bounds[:-1], window_counts)
            windows = sliding_window_view(words.codes, length)
            packed = B.binary_column(
                windows[starts], np.arange(len(starts) + 1) * 4 * length
            )
            inverse = packed.dictionary_encode().indices.to_numpy()
            pattern_starts = np.empty(inverse.max() + 1, np.int64)
            pattern_starts[inverse] = starts
            pattern_items = _distinct_pairs(
                pattern_starts[inverse], np.repeat(item_idx, window_counts)
            )
            arrays += [
                *Tables.of(windows, pattern_starts),
                *(column.astype(np.int32) for column in pattern_items),
            ]
        return arrays

    def occurrences(
        self, words: B.Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
        """Yield match starts, match ends and distinct (text, item) pairs for each matcher.

        Positions are word offsets within the block, with one padding position after each text so
        that spans from adjacent texts are not merged.
        """
        code_map = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        codes = code_map[words.codes]
        for matcher, patterns, items in self._matchers:
            starts, pattern_ids = matcher.search(codes)
            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            within_text = starts + matcher.length <= words.bounds[text_idx + 1]
            starts = (starts + text_idx)[within_text]
            text_idx, pattern_ids = _distinct_pairs(
                text_idx[within_text], pattern_ids[within_text]
            )
            pattern_ids = pattern_ids.astype(patterns.dtype)
            left, right = (
                patterns.searchsorted(pattern_ids, side) for side in ("left", "right")
            )
            item_idx = items[B.concat_ranges(left, right - left)]
            text_idx, item_idx = _distinct_pairs(
                np.repeat(text_idx, right - left), item_idx
            )
            matches = pa.table(
                [text_idx, self._names.take(item_idx)], schema=_TEXT_ITEM_SCHEMA
            )
            yield starts, starts + matcher.length, matches


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of small integers, dropping those where `second` is negative."""
    pairs = B.distinct((first.astype(np.int64) << 32 | second)[second >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _search(batches: Batches, index: Sequence[str], passed: Sequence[str]) -> Batches:
    open_part = lru_cache(maxsize=1)(_IndexPart)
    # Every block opens every index part, so scale the block size with the number of parts.
    for block in B.blocks(
        batches, size=min(B.BLOCK_BYTES * max(len(index), 1), _MAX_BLOCK_BYTES)
    ):
        words = B.Words.of(block["text"], B.PLAIN_WORD_PATTERN)
        rows = np.arange(len(block) + 1)
        span_starts = rows[:0]
        span_ends = rows[:0]
        match_tables = [_TEXT_ITEM_SCHEMA.empty_table()]
        for uri in index:
            for starts, ends, matches in open_part(uri).occurrences(words):
                span_starts, span_ends = B.merge_spans(
                    np.append(span_starts, starts), np.append(span_ends, ends)
                )
                match_tables.append(matches)
        text_offsets = words.bounds + rows
        span_offsets = np.searchsorted(span_starts, text_offsets)
        text_starts = text_offsets[B.owners(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
        )
        matches = (
            pa.concat_tables(match_tables)
            .group_by(_TEXT_ITEM_SCHEMA.names, use_threads=False)
            .aggregate([])
        )
        matches = matches.sort_by([("text", "ascending"), ("item", "ascending")])
        item_offsets = np.searchsorted(matches["text"].to_numpy(), rows)
        hits = {
            "n_words": np.diff(words.bounds),
            "n_hit": np.diff(
                B.lengths_to_bounds(span_ends - span_starts)[span_offsets]
            ),
            "spans": B.list_column(spans, span_offsets),
            "items": B.list_column(matches["item"].combine_chunks(), item_offsets),
        }
        yield pa.record_batch({name: block[name] for name in passed} | hits)
