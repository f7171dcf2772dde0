"""Helpers for materializing intermediate tables and for joins that avoid shuffling most texts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.scratch import make_scratch_path
from cliptrail.session import setting
from cliptrail.storage import StagingFolder

ROW_KEY = ["id_hash", "text_hash"]
FILTER_WORDS = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(col_name: str) -> Column:
    """Cast a text column to binary, keeping its name and replacing null with empty bytes."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b"")).alias(col_name)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Return the non-null `ROW_KEY` hash columns, which identify a row by its id and text."""
    return [
        F.xxhash64(id_col).alias("id_hash"),
        F.xxhash64(utf8(text_col)).alias("text_hash"),
    ]


def save(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet, clean up the upstream shuffle files, and read the table back.

    `path` defaults to a new location in the shared scratch directory.
    """
    spark = rows.sparkSession
    path = path or make_scratch_path(spark, "table")
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `save` function whose tables are deleted when the context exits."""
    staging_dir = StagingFolder(spark, make_scratch_path(spark, "steps"))
    table_ids = count()
    try:
        yield lambda rows: save(rows, (staging_dir / str(next(table_ids))).path)
    finally:
        staging_dir.discard()


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    words: int = FILTER_WORDS,
) -> DataFrame:
    """Join wide `rows` to a materialized `lookup` table that matches only some of them.

    `how` is "inner", "left", "semi" or "anti". A bitmap filter of the lookup's join keys, at most
    `words` 64-bit words in size, is broadcast so that only candidate matches are shuffled; a second
    scan reads the remaining rows. If `lookup` has more rows than the bitmap has bits, most rows
    would pass the filter, so this falls back to a regular join, which scans `rows` only once.
    """
    if lookup.count() > 64 * words:
        return rows.join(lookup, list(keys), how)
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = lookup.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bitmap), word_idx == F.col("_word"), "left")
    might_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    joined = (
        probed.filter(might_match).drop("_word", "_bits").join(lookup, list(keys), how)
    )
    if how in ("inner", "semi"):
        return joined
    unmatched = probed.filter(~might_match).drop("_word", "_bits")
    return joined.unionByName(unmatched, allowMissingColumns=True)
