"""Type widening for columns that were stored with different data types.

Integers widen to the widest input type, or to double when mixed with a floating-point type. Dates
and timestamps widen to TIMESTAMP_NTZ in UTC. Strings mixed with binary widen to binary. Structs,
arrays and maps are widened recursively, with field names matched case-insensitively as in Spark.
Any other combination falls back to string: JSON for nested values, plain decimals for integers.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cliptrail.functions.dates import to_utc_timestamp_ntz
from cliptrail.schemas import BYTES, DOUBLE, TEXT, TIMESTAMP

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38


def common_type(types: Iterable[DataType]) -> DataType:
    """Return the common supertype of `types`. Input order affects only the order of fields."""
    types = [dtype for dtype in dict.fromkeys(types) if dtype != NullType()] or [TEXT]

    def all_instances_of(*classes: type) -> bool:
        return all(isinstance(dtype, classes) for dtype in types)

    if all_instances_of(StructType):
        fields_by_name = defaultdict(list)
        for field in (field for struct in types for field in struct):
            fields_by_name[field.name.lower()].append(field)
        fields = (
            (group[0].name, common_type(f.dataType for f in group))
            for group in fields_by_name.values()
        )
        return StructType([StructField(*field) for field in fields])
    if all_instances_of(ArrayType):
        return ArrayType(common_type(dtype.elementType for dtype in types))
    if all_instances_of(MapType):
        key_types, value_types = zip(
            *((dtype.keyType, dtype.valueType) for dtype in types), strict=True
        )
        return MapType(common_type(key_types), common_type(value_types))
    if len(types) == 1:
        return types[0]
    if all_instances_of(IntegralType):
        return max(types, key=_INTEGER_DIGITS.get)
    if all_instances_of(IntegralType, DecimalType):
        return _common_decimal(types)
    if all_instances_of(NumericType):
        return DOUBLE
    if all_instances_of(DateType, TimestampType, TimestampNTZType):
        return TIMESTAMP
    return BYTES if all_instances_of(BinaryType, StringType) else TEXT


def widen(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value from `source_type` to the common type `target_type`."""
    match source_type, target_type:
        case _ if source_type == target_type:
            return value
        case StructType(), StructType():
            return F.when(
                value.isNotNull(),
                F.struct(*widen_fields(value.getField, source_type, target_type)),
            )
        case ArrayType(elementType=item_type), ArrayType():
            return F.transform(
                value, lambda item: widen(item, item_type, target_type.elementType)
            )
        case MapType(keyType=key_type, valueType=item_type), MapType():
            rekeyed_map = F.transform_keys(
                value, lambda key, _: widen(key, key_type, target_type.keyType)
            )
            return F.transform_values(
                rekeyed_map,
                lambda _, item: widen(item, item_type, target_type.valueType),
            )
        case StructType() | ArrayType() | MapType(), _:
            return F.to_json(value, {"timeZone": "UTC"})
        case TimestampType(), _:
            return to_utc_timestamp_ntz(value).cast(target_type)
    return value.cast(target_type)


def widen_fields(
    get_column: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
) -> list[Column]:
    """Widen the fields of a row or struct to `target_schema`, filling missing fields with null."""
    source_fields = {field.name.lower(): field for field in source_schema}

    def widen_field(field: StructField) -> Column:
        source = source_fields.get(field.name.lower())
        value, dtype = (
            (get_column(source.name), source.dataType)
            if source
            else (F.lit(None), NullType())
        )
        return widen(value, dtype, field.dataType).alias(field.name)

    return [widen_field(field) for field in target_schema]


def _common_decimal(types: list[DataType]) -> DataType:
    """Return a decimal type that fits all `types`, or string if it would exceed max precision."""
    scale = max(getattr(dtype, "scale", 0) for dtype in types)
    int_digits = max(
        _INTEGER_DIGITS.get(dtype) or dtype.precision - dtype.scale for dtype in types
    )
    return (
        DecimalType(int_digits + scale, scale)
        if int_digits + scale <= _MAX_DECIMAL_PRECISION
        else TEXT
    )
