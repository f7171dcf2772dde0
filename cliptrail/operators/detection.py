"""Infer a table schema from JSON records without sampling."""

import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from cliptrail.functions.binding import first_match, with_materialized_column
from cliptrail.functions.json_values import Json
from cliptrail.scratch import broadcast_if_small

# A key with more distinct nested names than this is a dictionary, too wide to plan as a struct.
MAX_NESTED_NAMES = 2000
_OPEN_TYPES = {"struct": "map<string,variant>", "array": "array<variant>"}

# A key gets the first type compatible with all of its non-null values, falling back to string.
_COMPATIBLE_KINDS = {
    "boolean": ["boolean"],
    "bigint": ["integer"],
    "double": ["integer", "number"],
    "struct": ["object"],
    "array": ["array"],
}


def profile_keys(records: DataFrame) -> DataFrame:
    """Return the type and the null and non-null counts per top-level key of the variant `record`.

    A key is `open_ended` if its values contain more than `MAX_NESTED_NAMES` distinct field names.
    Names are counted before schemas are merged, so no task accumulates more than that limit.
    """
    kind = F.col("kind")
    non_null_count = F.count_if(F.col("kind") != "null")
    data_type = first_match(
        (
            (
                (non_null_count > 0) & (F.count_if(kind.isin(kinds)) == non_null_count),
                name,
            )
            for name, kinds in _COMPATIBLE_KINDS.items()
        ),
        default="string",
    )
    entries = records.select(
        F.explode(Json(F.col("record")).fields()).alias("column_name", "value")
    )
    entries = with_materialized_column(
        entries, "kind", Json(F.col("value")).fine_kind()
    )
    is_nested = kind.isin("object", "array")
    inferable_value = F.when(is_nested & F.isnull("names"), F.col("value"))
    return (
        entries.join(
            broadcast_if_small(_find_open_ended_keys(entries.filter(is_nested))),
            "column_name",
            "left",
        )
        .groupBy("column_name")
        .agg(
            data_type.alias("data_type"),
            F.schema_of_variant_agg(inferable_value).alias("nested_type"),
            (F.count("names") > 0).alias("open_ended"),
            non_null_count.alias("filled"),
        )
        .withColumn("nulls", records.agg(F.count("*")).scalar() - F.col("filled"))
    )


def schema_from_key_profile(
    keys: Iterable[Row], reserved: Sequence[str] = ()
) -> StructType:
    """Build a schema from rows returned by `profile_keys`.

    Column names are case-insensitive but JSON keys are not, so duplicate or `reserved` names are
    suffixed with underscores. Each field's metadata stores its original JSON `key`. Open-ended
    objects become maps of variants, and open-ended arrays become arrays of variants.
    """
    schema = StructType()
    used_names = {"", *reserved}
    parse_ddl = cache(DataType.fromDDL)
    for key in sorted(keys, key=lambda key: key.column_name):
        name, ddl = key.column_name, key.data_type
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        if ddl in _OPEN_TYPES:
            ddl = _OPEN_TYPES[ddl] if key.open_ended else key.nested_type
            ddl = re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", ddl)
        schema.add(
            name, _to_storable_type(parse_ddl(ddl)), metadata={"key": key.column_name}
        )
    return schema


def cast_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast the variant `record` to the columns of `schema`. An invalid cast fails the job."""
    return cast_fields(
        records.select(Json(F.col("record")).fields().alias("fields")), schema
    )


def cast_fields(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the variant map `fields` as in `cast_records`, placing the `keep` columns first."""

    def cast_field(field: StructField) -> Column:
        value = F.try_element_at("fields", F.lit(field.metadata.get("key", field.name)))
        return value.cast(field.dataType).alias(field.name, metadata=field.metadata)

    return with_materialized_column(df, "fields", F.col("fields")).select(
        *keep, *map(cast_field, schema)
    )


def _find_open_ended_keys(nested_entries: DataFrame) -> DataFrame:
    """Return the keys whose count of distinct nested `names` exceeds `MAX_NESTED_NAMES`."""
    names = F.regexp_extract_all(
        F.schema_of_variant("value"), F.lit(r"((?:`[^`]*+`|\w)++):"), 1
    )
    return (
        nested_entries.select("column_name", F.explode(names).alias("name"))
        .groupBy("column_name")
        .agg(F.count_distinct("name").alias("names"))
        .filter(F.col("names") > MAX_NESTED_NAMES)
    )


def _to_storable_type(data_type: DataType) -> DataType:
    """Fall back to variant for nested types that a table column cannot represent."""
    match data_type:
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType))
        case StructType() if (
            0 < len(data_type) == len({n.lower() for n in data_type.names})
        ):
            return StructType(
                [StructField(f.name, _to_storable_type(f.dataType)) for f in data_type]
            )
        case StructType() | NullType():
            return VariantType()
    return data_type
