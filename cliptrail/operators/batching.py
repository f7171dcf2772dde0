"""Split ordered records into upload batches by size.

A batch accumulates chunks of records until it reaches a size limit, then the next batch starts from
zero. Each boundary depends on all previous ones, so a running sum cannot compute it. The work is
distributed in three steps:

1. Group chunks into blocks. In parallel, compute each block's end state for every chunk at which a
   batch carried over from earlier blocks could close.
2. Scan these summaries, one row per block, in order to find each block's actual starting state.
3. In parallel again, assign a batch to each chunk in each block.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 2100
BATCH_BYTES = 100 * 1024 * 1024
BLOCK_CHUNKS = 1 << 18

# Chunks are sized as JSON lists, whose brackets and separators add this many bytes per record.
_LIST_BYTES_PER_RECORD = 2


def json_size(columns: Sequence[str]) -> Column:
    """Return the UTF-8 byte size of scalar columns serialized as one JSON object.

    The size includes a space after each colon and comma.
    """
    compact = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.octet_length(compact).cast("long") + (2 * len(columns) - 1)


def assign_batches(
    records: DataFrame,
    step: int = CHUNK_ROWS,
    limit: int = BATCH_BYTES,
    block_chunks: int = BLOCK_CHUNKS,
) -> DataFrame:
    """Add a `batch` column to records that have `record_bytes` and a contiguous, 0-based `pos`."""
    if step < 1 or limit < 1:
        raise ValueError("step and limit must be at least 1")
    chunked = records.withColumn("chunk", F.expr(f"pos div {step}"))
    blocks = (
        chunked.groupBy("chunk")
        .agg(F.sum(F.col("record_bytes") + _LIST_BYTES_PER_RECORD).alias("size"))
        .groupBy((F.col("chunk") - F.col("chunk") % block_chunks).alias("first_chunk"))
        .agg(
            F.sort_array(F.collect_list(F.struct("chunk", "size")))["size"].alias(
                "sizes"
            )
        )
    )
    summaries = blocks.mapInPandas(
        partial(_summarize_blocks, limit=limit),
        "first_chunk long, ends array<long>, closed array<long>, left_over array<long>",
    )
    offsets = (
        summaries.repartition(1)
        .sortWithinPartitions("first_chunk")
        .mapInPandas(
            partial(_compute_block_offsets, limit=limit),
            "first_chunk long, batch long, carried long",
        )
    )
    labels = blocks.join(offsets, "first_chunk").mapInPandas(
        partial(_label_chunks, limit=limit), "chunk long, batch long"
    )
    return chunked.join(labels, "chunk").select(*records.columns, "batch")


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from frame.itertuples(index=False)


def _summarize_blocks(
    blocks: Iterator[pd.DataFrame], limit: int
) -> Iterator[pd.DataFrame]:
    """Count closed batches and leftover bytes for each possible first batch boundary in a block."""
    for block in _rows(blocks):
        end_offsets = np.cumsum(block.sizes)
        next_boundary = np.searchsorted(end_offsets, end_offsets + limit)
        has_next = next_boundary < len(end_offsets)
        last_boundary = np.where(has_next, next_boundary, np.arange(len(end_offsets)))
        hops = has_next.astype(np.int64)
        # Use pointer doubling to follow every chunk's chain of batch boundaries to its end at once.
        for _ in range(len(end_offsets).bit_length()):
            hops = hops + hops[last_boundary]
            last_boundary = last_boundary[last_boundary]
        candidates = slice(np.searchsorted(end_offsets, limit) + 1)
        yield pd.DataFrame(
            {
                "first_chunk": [block.first_chunk],
                "ends": [end_offsets[candidates]],
                "closed": [hops[candidates] + 1],
                "left_over": [end_offsets[-1] - end_offsets[last_boundary[candidates]]],
            }
        )


def _compute_block_offsets(
    outlines: Iterator[pd.DataFrame], limit: int
) -> Iterator[pd.DataFrame]:
    """Yield the open batch at the start of each block and the bytes it already contains."""
    batch = carried_bytes = 0
    for frame in outlines:
        offsets = []
        for block in frame.itertuples(index=False):
            offsets.append((block.first_chunk, batch, carried_bytes))
            boundary = np.searchsorted(block.ends, limit - carried_bytes)
            if boundary == len(block.ends):
                carried_bytes += block.ends[-1]
            else:
                batch = batch + block.closed[boundary]
                carried_bytes = block.left_over[boundary]
        yield pd.DataFrame(offsets, columns=["first_chunk", "batch", "carried"])


def _label_chunks(blocks: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    for block in _rows(blocks):
        labels = []
        batch = block.batch
        batch_bytes = block.carried
        for size in block.sizes.tolist():
            labels.append(batch)
            batch_bytes += size
            if batch_bytes >= limit:
                batch, batch_bytes = batch + 1, 0
        yield pd.DataFrame(
            {"chunk": block.first_chunk + np.arange(len(labels)), "batch": labels}
        )
