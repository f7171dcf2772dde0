"""Helpers for literal DataFrames, schema enforcement and merging counts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from cliptrail.functions.binding import column_named
from cliptrail.functions.dates import parse_date, parse_timestamp
from cliptrail.functions.text import parse_flag
from cliptrail.schemas import DATE, FLAG, TEXT, TIMESTAMP

_TEXT_PARSERS = {DATE: parse_date, TIMESTAMP: parse_timestamp, FLAG: parse_flag}


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame that the optimizer can treat as a constant."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, raising `ValueError` if any are missing."""
    if missing := set(schema.names) - set(df.columns):
        raise ValueError(f"missing columns: {sorted(missing)}")
    # `DataFrame.to` rebuilds every array outside codegen, even if its type already matches.
    if any(isinstance(field.dataType, ArrayType) for field in schema):
        projected = df.select(*map(column_named, schema.names))
        if projected.schema.simpleString() == schema.simpleString():
            return projected
    return df.to(schema)


def enforce_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Enforce the column names, order and types of `schema`, placing the `keep` columns first.

    Missing columns and failed casts become null, and extra columns are dropped. All rows are kept.
    Names must match exactly, and strings must be in the strict format of their target type.
    """
    input_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in input_types:
            return F.lit(None).cast(field.dataType)
        if input_types[field.name] == TEXT and field.dataType in _TEXT_PARSERS:
            return _TEXT_PARSERS[field.dataType](F.col(field.name))
        return F.col(field.name).try_cast(field.dataType)

    casts = {
        f.name: cast_field(f) for f in schema if input_types.get(f.name) != f.dataType
    }
    return df.withColumns(casts).select(*keep, *schema.names)


def sum_or_zero(values: Column | str) -> Column:
    """Sum `values`, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def merge_counts(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge counts from several DataFrames by key, defaulting to 0. Null keys compare equal."""
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    counts = [
        sum_or_zero(name).alias(name) for name in combined.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*counts)
