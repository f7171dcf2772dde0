"""Hashing and decoding helpers for file contents, response bodies and rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(content: Column) -> list[Column]:
    """Return columns for the `length` in bytes and the `sha256` digest in lowercase hex."""
    return [
        F.length(content).cast("long").alias("length"),
        F.sha2(content, 256).alias("sha256"),
    ]


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of `columns` that, unlike `xxhash64`, is sensitive to null positions."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def try_decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))


def decode_utf8_lossy(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))
