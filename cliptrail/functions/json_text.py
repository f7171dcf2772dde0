"""Process raw JSON text to handle data that a variant cannot represent or does not preserve.

Two cases are encoded with markers before parsing and restored by `unmark` after serialization:
a number that would be rounded becomes a string, and an oversized key becomes two short-key members.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliptrail.functions.binding import let

_MARKER = "cliptrail5f1c9a7e42d84b36a0c3"
NUMBER_MARKER = f"{_MARKER}<"
NAME_MARK = f"{_MARKER}%k"
VALUE_MARK = f"{_MARKER}%v"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
# A variant has 38 digits of exact precision and stores any number with an exponent as a double.
_LOSSY_NUMBER = r"-?+(?=[0.]*+[1-9])(?:[0-9.]{39}|[0-9.]++[eE])"
# The parser limits keys to 50,000 UTF-16 code units, and the limit is not configurable.
_LONG_KEY = rf'(?="(?:[^"\\]|\\.){{25000}}+){_STRING}(?=\s*+:)'


def mark_numbers(document: Column) -> Column:
    """Quote and mark numbers inside an array or object that would lose precision in a variant."""
    skip_pattern = rf'(?:{_STRING}|[^"0-9-]++|(?!{_LOSSY_NUMBER})[-0-9][-+0-9.eE]*+)*+'
    marked = F.regexp_replace(
        document,
        rf"\G({skip_pattern})({_NUMBER})(?=\s*+[,\]}}])",
        f'$1"{NUMBER_MARKER}$2>{_MARKER}"',
    )
    return F.when(document.rlike(rf"[\[:, \t\r\n]{_LOSSY_NUMBER}"), marked).otherwise(
        document
    )


def mark_long_keys(document: Column) -> Column:
    """Split each member with an oversized key into one member for the key and one for the value."""

    def encode_long_key(token: Column) -> Column:
        key_prefix = F.concat(F.lit(f'"{_MARKER}'), F.md5(token))
        members = F.concat(
            key_prefix, F.lit('k":'), token, F.lit(","), key_prefix, F.lit('v"')
        )
        return F.when(token.rlike(r'\A"(?:[^"\\]|\\.){25000,}+"\z'), members).otherwise(
            token
        )

    token_pattern = rf'(?s){_LONG_KEY}|(?:[^"]++|(?!{_LONG_KEY}){_STRING})++|.++'
    return F.array_join(
        F.transform(
            F.regexp_extract_all(document, F.lit(token_pattern), 0), encode_long_key
        ),
        "",
    )


def unmark(serialized: Column) -> Column:
    """Restore marked numbers and keys. Variants sort keys, so a key's two members are adjacent."""
    marker_pattern = (
        rf'"?{NUMBER_MARKER}|>{_MARKER}"?|"{_MARKER}\w{{32}}k":|,"{_MARKER}\w{{32}}v"'
    )
    return F.when(
        serialized.contains(_MARKER), F.regexp_replace(serialized, marker_pattern, "")
    ).otherwise(serialized)


def unmark_keys(fields: Column) -> Column:
    """Restore the oversized keys in a `map<string,variant>` column."""

    def restore_keys(members: Column) -> Column:
        def get_original_key(key: Column, _: Column) -> Column:
            original_key = F.try_element_at(
                members, F.regexp_replace(key, "v$", "k")
            ).cast("string")
            return F.when(key.like(VALUE_MARK), original_key).otherwise(key)

        value_entries = F.map_filter(members, lambda key, _: ~key.like(NAME_MARK))
        has_marked_keys = F.exists(F.map_keys(members), lambda key: key.like(NAME_MARK))
        return F.when(
            has_marked_keys, F.transform_keys(value_entries, get_original_key)
        ).otherwise(members)

    return let(fields, restore_keys)


def extract_member_text(document: Column, key: str) -> Column:
    """Extract a top-level value verbatim from a valid JSON object; use the last if `key` repeats."""
    key_pattern = "".join(rf"(?:\x{{{ord(c):x}}}|\\u(?i:{ord(c):04x}))" for c in key)
    prefix_pattern = rf'\A\s*+"{key_pattern}"\s*+:'
    tokens = F.regexp_extract_all(
        document, F.lit(rf'\G(?:{_STRING}|[^"\[\]{{}},]++)*+[\[\]{{}},]'), 0
    )

    def scan_token(state: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        end = state["read"] + F.length(token)
        is_top_level = state["depth"] == 1
        is_member_start = is_top_level & token.rlike(prefix_pattern)
        in_member = is_member_start | state["inside"]
        depth_delta = (
            F.when(delimiter.isin("[", "{"), 1).when(delimiter == ",", 0).otherwise(-1)
        )
        return F.struct(
            (state["depth"] + depth_delta).alias("depth"),
            end.alias("read"),
            F.when(is_member_start, state["read"])
            .otherwise(state["start"])
            .alias("start"),
            F.when(in_member, end - 1).otherwise(state["end"]).alias("end"),
            (in_member & ~(is_top_level & delimiter.isin(",", "}"))).alias("inside"),
        )

    def extract_value(state: Column) -> Column:
        member = F.substring(
            document, state["start"] + 1, state["end"] - state["start"]
        )
        value = F.btrim(F.regexp_replace(member, prefix_pattern, ""), F.lit(" \t\r\n"))
        return F.when(state["end"] > 0, value)

    zeros = (F.lit(0).alias(name) for name in ("depth", "read", "start", "end"))
    return F.aggregate(
        tokens,
        F.struct(*zeros, F.lit(False).alias("inside")),
        scan_token,
        extract_value,
    )
