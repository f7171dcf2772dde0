"""Canonical JSON and YAML parsing. Spark has no YAML reader, so general YAML uses pandas UDFs."""

import io
import json
import sys
from base64 import b64encode
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import date
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from cliptrail.functions.json_values import MAX_JSON_DEPTH
from cliptrail.schemas import TEXT, build_schema

try:
    import yaml
except ImportError:
    yaml = None

# Spark serializes a variant canonically, with three exceptions: it keeps a fraction or exponent on
# floating-point numbers, writes \u escapes in uppercase, and sorts keys by UTF-16 code unit.
_NON_CANONICAL_PATTERN = (
    r"[0-9](?:\.[0-9]*0|[eE][-+]?[0-9]++)(?:[,\]}]|\z)|\\u00[01][A-F]|[\ue000-\uffff]"
)

# Characters that must be escaped in a double-quoted YAML scalar.
_YAML_CONTROL = r"\x00-\x1f\x7f-\x9f  ﻿￾￿"
_YAML_SPECIAL = rf'"\\{_YAML_CONTROL}'

# Scalars that are unambiguously strings: double-quoted with JSON escapes, single-quoted, or a
# single word that starts with a letter and is not a boolean or null literal.
_YAML_STRING = (
    rf'"(?:[^{_YAML_SPECIAL}]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{{XDigit}}{{4}})*+"'
    rf"|'(?:[^'{_YAML_CONTROL}]++|'{{2}})*+'"
    rf"|(?!(?i:yes|no|true|false|on|off|null)(?!\S))[A-Za-z][^ {_YAML_CONTROL}]*+(?<!:)"
)
_YAML_COMMENT = rf"#[^{_YAML_CONTROL}]*+"
_YAML_LINE = rf"(?:- ++(?:{_YAML_STRING})(?: ++(?:{_YAML_COMMENT})?+)?+| *+(?:{_YAML_COMMENT})?+)"

# The C loader is recursive and would overflow its stack at a few times this depth.
MAX_YAML_DEPTH = 10_000
# Matches the variant size limit. A large exponent or nested aliases can expand a few bytes past it.
MAX_DOCUMENT_LENGTH = 128 << 20


class _TooLargeError(Exception):
    """Raised when a valid value exceeds the JSON output limits or has a circular reference."""


def canonical_json(compact_json: Column) -> Column:
    """Canonicalize `Json.source()` output: keys in code point order, numbers as minimal decimals.

    Returns null if the result would exceed `MAX_DOCUMENT_LENGTH`. Only the rare documents that
    Spark may have serialized non-canonically are sent to the UDF.
    """

    def canonicalize(text: str) -> str | None:
        with suppress(_TooLargeError, InvalidOperation):
            return _dump_canonical_json(
                json.loads(text, parse_float=Decimal, parse_int=Decimal)
            )

    @F.pandas_udf(TEXT)
    def canonicalize_udf(texts: pd.Series) -> pd.Series:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 3 * MAX_JSON_DEPTH))
        return texts.map(canonicalize, na_action="ignore")

    needs_udf = compact_json.rlike(_NON_CANONICAL_PATTERN)
    return F.when(
        needs_udf, canonicalize_udf(F.when(needs_udf, compact_json))
    ).otherwise(compact_json)


def yaml_to_json(text: Column) -> Column:
    """Convert a single YAML 1.1 document without custom tags to canonical JSON.

    Returns a struct with the JSON in `value` or an error code in `problem`: `invalid`, `too_large`
    for a valid document that cannot be serialized, or `too_deep` for nesting beyond
    `MAX_YAML_DEPTH`, in which case the rest of the document is not parsed.
    """
    return _read_yaml(
        text,
        lambda document, loader: _dump_canonical_json(yaml.load(document, loader)),
        TEXT,
    )


def block_sequence(text: Column) -> Column:
    """Parse a YAML block sequence with one string per line; return null for any other input."""

    def unquote(scalar: Column) -> Column:
        content = F.substring(scalar, 2, F.length(scalar) - 2)
        return (
            F.when(scalar.startswith("'"), F.replace(content, F.lit("''"), F.lit("'")))
            .when(~scalar.startswith('"'), scalar)
            .when(scalar.contains("\\"), F.parse_json(scalar).cast("string"))
            .otherwise(content)
        )

    scalars = F.regexp_extract_all(text, F.lit(f"(?m)^- ++({_YAML_STRING})"), 1)
    is_simple_sequence = text.rlike(rf"\A(?:{_YAML_LINE}\r?+\n)*+{_YAML_LINE}\z")
    return F.when(is_simple_sequence, F.transform(scalars, unquote))


def parse_yaml_strings(text: Column) -> Column:
    """Parse a YAML sequence into a (`value`, `problem`) struct. Non-string entries become null.

    An empty document yields an empty array. For other valid non-sequences, both fields are null.
    """

    def parse_entries(document: str, loader: type) -> list[str | None] | None:
        node = yaml.compose(document, loader)
        if isinstance(node, yaml.SequenceNode):
            return [
                entry.value if _is_scalar(entry, "str") else None
                for entry in node.value
            ]
        return [] if node is None or _is_scalar(node, "null") else None

    return _read_yaml(text, parse_entries, ArrayType(TEXT))


def yaml_quote(text: Column) -> Column:
    """Format a string as a single-line, double-quoted YAML scalar."""

    def escape(token: Column) -> Column:
        escaped = F.format_string(r"\u%04X", F.ascii(token))
        return F.when(token.rlike(rf"\A[{_YAML_SPECIAL}]"), escaped).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(f"[^{_YAML_SPECIAL}]++|[{_YAML_SPECIAL}]"), 0
    )
    return F.concat(
        F.lit('"'), F.array_join(F.transform(tokens, escape), ""), F.lit('"')
    )


def _is_scalar(node: object, type_name: str) -> bool:
    return (
        isinstance(node, yaml.ScalarNode)
        and node.tag == f"tag:yaml.org,2002:{type_name}"
    )


def _is_within_depth_limit(document: str, loader: type) -> bool:
    """Check nesting depth from the event stream, as deep input overflows the C loader's stack."""
    depth = 0
    for event in yaml.parse(document, loader):
        depth += isinstance(event, yaml.CollectionStartEvent)
        depth -= isinstance(event, yaml.CollectionEndEvent)
        if depth > MAX_YAML_DEPTH:
            return False
    return True


def _read_yaml(
    text: Column, convert: Callable[[str, type], object], value_type: DataType
) -> Column:
    def parse_document(document: str | None) -> tuple[object, str | None]:
        if not isinstance(document, str):
            return None, None
        if yaml is None:
            raise ImportError("reading YAML needs the package PyYAML")
        loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
        try:
            if _is_within_depth_limit(document, loader):
                return convert(document, loader), None
            return None, "too_deep"
        except RecursionError:
            return None, "too_deep"
        except _TooLargeError:
            return None, "too_large"
        except (yaml.YAMLError, ValueError, LookupError, AttributeError):
            # Scalars that are invalid for their tag, e.g. impossible dates, raise built-in errors.
            return None, "invalid"

    @F.pandas_udf(build_schema(value=value_type, problem=TEXT))
    def read_yaml(documents: pd.Series) -> pd.DataFrame:
        sys.set_int_max_str_digits(0)
        return pd.DataFrame(
            map(parse_document, documents), columns=["value", "problem"]
        )

    return read_yaml(text)


def _dump_canonical_json(value: object) -> str:
    """Serialize a value to canonical JSON, using an explicit stack to avoid deep recursion."""
    buffer = io.StringIO()
    stack = [_iter_json_fragments(value)]
    while stack:
        match next(stack[-1], None):
            case None:
                stack.pop()
            case str(fragment):
                buffer.write(fragment)
            case child:
                stack.append(child)
        if buffer.tell() > MAX_DOCUMENT_LENGTH or len(stack) > 10 * MAX_YAML_DEPTH:
            raise _TooLargeError
    return buffer.getvalue()


def _iter_json_fragments(value: object) -> Iterator[str | Iterator]:
    """Yield a value's JSON fragments, with a lazy iterator in place of each nested value."""
    match value:
        case dict():
            members = {_as_text(key): item for key, item in value.items()}
            yield "{"
            for index, key in enumerate(sorted(members)):
                yield from (
                    "," if index else "",
                    _iter_json_fragments(key),
                    ":",
                    _iter_json_fragments(members[key]),
                )
            yield "}"
        case set():
            yield _iter_json_fragments(dict.fromkeys(value))
        case list() | tuple():
            yield "["
            for index, item in enumerate(value):
                yield from ("," if index else "", _iter_json_fragments(item))
            yield "]"
        case float() | Decimal():
            yield _format_number(value)
        case date() | bytes():
            yield _iter_json_fragments(_as_text(value))
        case _:
            yield json.dumps(value, ensure_ascii=False)


def _as_text(value: object) -> str:
    match value:
        case str():
            return value
        case date():
            return value.isoformat()
        case bytes():
            return b64encode(value).decode()
    return _dump_canonical_json(value)


def _format_number(value: float | Decimal) -> str:
    number = Decimal(str(value))
    if not number.is_finite():
        return "null"
    if not number:
        return "0"
    if abs(number.adjusted()) > MAX_DOCUMENT_LENGTH:
        raise _TooLargeError
    digits = format(number, "f")
    return digits.rstrip("0").rstrip(".") if "." in digits else digits
