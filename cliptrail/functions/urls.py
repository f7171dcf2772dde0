"""Parse post URLs and build query strings for detail requests."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliptrail.functions.binding import let
from cliptrail.functions.text import first_group

# ROUTE captures the post type and the ID to request; TRAILING_ID captures the ID used for storage.
ROUTE = r"/(video|photo)/(\p{Nd}+)"
TRAILING_ID = r"/(\p{Nd}++)\n?\z"

# Query parameters: the post ID, and signatures that are valid for a single request.
ITEM_PARAMETER = "itemId"
STALE_PARAMETERS = ("X-Bogus", "X-Gnarly")


def post_kind(url: Column) -> Column:
    """Return `video` or `photo`, or null if the URL is not a post URL."""
    return first_group(url, ROUTE, 1)


def content_id(url: Column) -> Column:
    """Extract the ID to request from the first /video/<digits> or /photo/<digits> match."""
    return first_group(url, ROUTE, 2)


def post_id(url: Column) -> Column:
    """Extract the storage ID: the last segment if all digits, so null if a query string follows."""
    return first_group(url, TRAILING_ID)


def percent_decode(text: Column) -> Column:
    """Decode %XX as UTF-8. Invalid bytes become U+FFFD; malformed escapes and + are preserved."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # The JVM treats an encoded surrogate as one error, whereas Unicode counts one per byte.
    escaped = F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return F.when(
        text.contains("%"), F.url_decode(_replace(escaped, {"+": "%2B"}))
    ).otherwise(text)


def percent_encode(text: Column) -> Column:
    """Percent-encode everything except ASCII letters, digits and _.-~ using uppercase hex."""
    escaped = _replace(F.url_encode(text), {"+": "%20", "*": "%2A", "%7E": "~"})
    return F.when(text.rlike(r"[^\w.~-]"), escaped).otherwise(text)


def parse_query_parameters(url: Column) -> Column:
    """Return the (key, value) pairs in order, skipping empty values. Values are decoded twice."""
    query = F.regexp_extract(url, r"\A[^#?]*+\?([^#]*+)", 1)
    pairs = F.transform(
        F.split(_replace(query, {"+": " "}), "&"), lambda pair: F.split(pair, "=", 2)
    )
    return F.transform(
        F.filter(pairs, lambda pair: F.get(pair, 1) != ""),
        lambda pair: _parameter_struct(
            percent_decode(pair[0]), percent_decode(percent_decode(pair[1]))
        ),
    )


def build_item_query(
    url: Column, item_id: Column, drop_keys: Sequence[str] = STALE_PARAMETERS
) -> Column:
    """Normalize the query string of `url` and set its post ID; return null if `item_id` is null.

    Duplicate keys keep their first value and position, and keys in `drop_keys` are removed.
    """
    parameters = F.array_append(
        F.filter(
            parse_query_parameters(url), lambda pair: ~pair["key"].isin(*drop_keys)
        ),
        _parameter_struct(F.lit(ITEM_PARAMETER), item_id),
    )

    def encode_parameter(pair: Column) -> Column:
        value = F.when(pair["key"] == ITEM_PARAMETER, item_id).otherwise(pair["value"])
        return F.concat(percent_encode(pair["key"]), F.lit("="), percent_encode(value))

    encoded = F.transform(let(parameters, _deduplicate_by_key), encode_parameter)
    return F.when(item_id.isNotNull(), F.array_join(encoded, "&"))


def build_item_url(template_url: Column, item_id: Column) -> Column:
    """Build a post's detail request URL, using any earlier detail request as a template."""
    endpoint = F.regexp_extract(template_url, r"\A[^#?]*", 0)
    return F.concat(endpoint, F.lit("?"), build_item_query(template_url, item_id))


def _parameter_struct(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def _deduplicate_by_key(pairs: Column) -> Column:
    return F.filter(
        pairs,
        lambda pair, index: F.array_position(pairs["key"], pair["key"]) == index + 1,
    )


def _replace(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
