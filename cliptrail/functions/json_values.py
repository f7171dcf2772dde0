"""Strict JSON parsing built on Spark's variant type.

Payload schemas drift without notice, and jobs must distinguish missing, null, empty and wrongly
typed values. A fixed `from_json` schema turns all four into null, while a variant preserves the
difference. Each document is parsed once and then accessed by path.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.functions import json_text
from cliptrail.functions.binding import let

# Serialized forms of the variant scalars treated as zero and as empty.
ZERO_SCALARS = ("false", "0", "0.0", "-0.0")
EMPTY_SCALARS = ("null", '""', *ZERO_SCALARS)

_SCALAR_KINDS = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
}

MAX_JSON_DEPTH = 2000
# Text up to this length cannot exceed any default parser limit; the lowest is 1,000 digits.
_SAFE_TEXT_LENGTH = 1000
_UNLIMITED_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
# Variant construction is recursive, so it needs a depth limit.
_DEPTH_LIMITED_PARSER_OPTIONS = _UNLIMITED_PARSER_OPTIONS | {
    "maxNestingDepth": str(MAX_JSON_DEPTH + 2)
}
_ROW_ID_COLUMNS = ("path", "capture_id", "fetch_id", "response_id")


@dataclass(frozen=True)
class Json:
    """A JSON path into a variant column. Public methods other than `at` return a Column."""

    root: Column
    path: str = "$"

    def at(self, *segments: str | int) -> "Json":
        """Navigate by object keys and array indices; negative indices count from the end."""
        node = self
        for segment in segments:
            node = node._child(segment)
        return node

    def readable(self) -> Column:
        """Check whether the whole document parsed as valid JSON."""
        return self.root.isNotNull()

    def exists(self) -> Column:
        """Check whether a value exists at this path, including a JSON null."""
        return self.variant().isNotNull()

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_array(self) -> Column:
        return self._slots().isNotNull()

    def is_empty(self) -> Column:
        """Check whether the value is missing, null, false, 0, "", [] or {}."""
        size = F.coalesce(F.array_size(self.keys()), F.array_size(self._slots()))
        return F.coalesce(
            size == 0, F.to_json(self.variant()).isin(*EMPTY_SCALARS), F.lit(True)
        )

    def is_zero(self) -> Column:
        """Check whether the value is the number 0 or false."""
        return F.coalesce(F.to_json(self.variant()).isin(*ZERO_SCALARS), F.lit(False))

    def kind(self) -> Column:
        """Return the JSON type: object, array, string, number, boolean or null; NULL if missing."""
        return F.replace(self.fine_kind(), F.lit("integer"), F.lit("number"))

    def fine_kind(self) -> Column:
        """Like `kind`, but return `integer` for 64-bit numbers without a fraction or exponent."""
        type_map = F.create_map(
            *[F.lit(name) for pair in _SCALAR_KINDS.items() for name in pair]
        )
        return (
            F.when(self.is_object(), "object")
            .when(self.is_array(), "array")
            .when(self._is_marked_number(), "number")
            .otherwise(type_map[F.substring_index(self._type_name(), "(", 1)])
        )

    def size(self) -> Column:
        """The number of an object's keys or an array's elements; null for anything else."""
        keys = F.filter(self.keys(), lambda key: ~key.like(json_text.NAME_MARK))
        return F.coalesce(F.array_size(keys), F.array_size(self._slots()))

    def keys(self) -> Column:
        """Return an object's keys in no particular order. Only `fields` restores oversized keys."""
        return F.map_keys(self.cast("map<string,struct<>>"))

    def fields(self) -> Column:
        """Return an object as a map from key to variant."""
        return json_text.unmark_keys(self.cast("map<string,variant>"))

    def elements(self) -> Column:
        """Return an array's elements as variants."""
        return self.cast("array<variant>")

    def text(self) -> Column:
        """A string unchanged, null or missing as null, anything else as compact JSON."""
        return json_text.unmark(self.cast("string"))

    def source(self) -> Column:
        """Serialize the value to compact JSON with sorted keys."""
        return json_text.unmark(F.to_json(self.variant()))

    def string(self) -> Column:
        """Return the value if it is a string, else null."""
        return F.when(~self._is_marked_number(), self._only("STRING"))

    def integer(self) -> Column:
        """Return the value if it is a 64-bit integer without a fraction or exponent, else null."""
        return self._only("BIGINT")

    def boolean(self) -> Column:
        """Return the value if it is a boolean, else null."""
        return self._only("BOOLEAN")

    def variant(self) -> Column:
        """Extract the value as a standalone variant. This copies it, so prefer access by path."""
        return self.root if self.path == "$" else self.cast("variant")

    def cast(self, data_type: str) -> Column:
        """Cast the value to a Spark type, returning null if the cast fails."""
        return F.try_variant_get(self.root, self.path, data_type)

    def _child(self, segment: str | int) -> "Json":
        if isinstance(segment, int):
            if segment < 0:
                return Json(F.try_element_at(self.elements(), F.lit(segment)))
            return Json(self.root, f"{self.path}[{segment}]")
        if '"' in segment:
            return Json(F.try_element_at(self.fields(), F.lit(segment)))
        return Json(self.root, f'{self.path}["{segment}"]')

    def _slots(self) -> Column:
        """Cast to an array of empty structs, preserving the length without copying elements."""
        return self.cast("array<struct<>>")

    def _is_marked_number(self) -> Column:
        return self.cast("string").startswith(json_text.NUMBER_MARKER)

    def _type_name(self) -> Column:
        return F.schema_of_variant(self.variant())

    def _only(self, type_name: str) -> Column:
        return F.when(self._type_name() == type_name, self.cast(type_name))


def parse_json(
    df: DataFrame, column: str, exact_numbers: bool = False, set_aside: bool = False
) -> tuple[DataFrame, Json]:
    """Strictly parse a JSON column. Return `df` with a helper column, and a `Json` accessor.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its hash as a second, sentinel element, which is reached only if the
    text is exactly one JSON value. Duplicate keys keep their last value. That requires a session
    setting, which is enabled here and must stay enabled until the DataFrame is evaluated.

    Long inputs that fail are retried without the string, key and number limits. Valid JSON too big
    for a variant (over 128 MB or deeper than `MAX_JSON_DEPTH`) fails the job with an error that
    identifies the row. With `set_aside` it is treated as unreadable instead, and `is_too_large`
    distinguishes it from invalid JSON.
    With `exact_numbers`, `text` and `source` return numbers without loss of precision.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(column)
    wrapped = _wrap_with_sentinel(column, sentinel.cast("string"), exact_numbers)
    retry_input = F.concat(
        F.lit("["), let(wrapped, json_text.mark_long_keys), F.lit("]")
    )
    reparsed = F.get(
        F.from_json(retry_input, "array<variant>", _DEPTH_LIMITED_PARSER_OPTIONS), 0
    )
    fallback = _retry_parse(df, column, reparsed, set_aside)
    validated = F.filter(
        F.array(F.coalesce(F.try_parse_json(wrapped), fallback)),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "long") == sentinel,
    )
    # Use a generator to parse only once; a projection would be inlined into every filter using it.
    parsed_column = f"_{column}_json"
    return df.withColumn(parsed_column, F.explode_outer(validated)), Json(
        F.col(parsed_column), "$[0]"
    )


def parse_list(
    df: DataFrame, column: str, exact_numbers: bool = False, set_aside: bool = False
) -> Column:
    """Strictly parse a JSON array into an array of variants; return null for any other input.

    Each element is a separate variant, so the array as a whole may exceed the variant size limit.
    """
    sentinel = F.xxhash64(column)
    wrapped = _wrap_with_sentinel(
        column, F.format_string("[%d]", sentinel), exact_numbers
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            F.get(F.get(parsed, 1), 0).try_cast("long") == sentinel, F.get(parsed, 0)
        )

    def parse_elements(text: Column) -> Column:
        return let(
            F.from_json(text, "array<array<variant>>", _DEPTH_LIMITED_PARSER_OPTIONS),
            unwrap_if_valid,
        )

    fallback = _retry_parse(
        df, column, parse_elements(let(wrapped, json_text.mark_long_keys)), set_aside
    )
    return F.coalesce(parse_elements(wrapped), fallback)


def is_too_large(text: Column) -> Column:
    """Check whether text that failed to parse is nevertheless valid JSON."""
    # Only a single value is valid as both a member value and array content. The parser skips it.
    probe = F.concat(F.lit('{"a":'), text, F.lit(',"b":['), text, F.lit('],"reached":'))
    probe = F.concat(probe, F.xxhash64(text).cast("string"), F.lit("}"))
    return F.from_json(probe, "reached long", _UNLIMITED_PARSER_OPTIONS)[
        "reached"
    ] == F.xxhash64(text)


def _wrap_with_sentinel(column: str, sentinel: Column, exact_numbers: bool) -> Column:
    wrapped = F.concat(F.lit("["), F.col(column), F.lit(","), sentinel, F.lit("]"))
    return let(wrapped, json_text.mark_numbers) if exact_numbers else wrapped


def _retry_parse(df: DataFrame, column: str, parsed: Column, set_aside: bool) -> Column:
    """Return `parsed` for text long enough to have hit a parser limit.

    Unless `set_aside` is true, the expression raises an error if `parsed` is null for valid JSON.
    """
    text = F.col(column)
    row_id = next(
        (F.col(name) for name in _ROW_ID_COLUMNS if name in df.columns),
        text.substr(1, 80),
    )
    error = F.raise_error(
        F.format_string("%s: valid JSON, but too large or deep to read", row_id)
    )
    checked = (
        parsed if set_aside else F.coalesce(parsed, F.when(is_too_large(text), error))
    )
    return F.when(F.octet_length(text) > _SAFE_TEXT_LENGTH, checked)
