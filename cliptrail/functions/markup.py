"""Extract embedded state from HTML pages and detect CAPTCHA challenges.

The patterns consume whole comments, scripts and tags to avoid false matches inside them.
Quantifiers are possessive, so pages of any length match in linear time and constant stack space.
"""

import re
from html.entities import html5
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match, let
from cliptrail.functions.text import first_group

# The ID of the script containing the payload, and the text that identifies a block page.
STATE_SCRIPT_ID = "__UNIVERSAL_DATA_FOR_REHYDRATION__"
BLOCK_MARKER = "Security Check"


class ElementRule(NamedTuple):
    """Matches elements whose attribute equals or contains `value`; `tag=None` matches any tag."""

    tag: str | None
    attribute: str
    test: str
    value: str


# Challenge page detection rules, numbered from 1 in this order: element rules, then text rules.
ELEMENT_RULES = (
    ElementRule("iframe", "id", "contains", "captcha"),
    ElementRule(None, "class", "contains", "captcha"),
    ElementRule(None, "id", "equals", "captcha-verify-image"),
    ElementRule("div", "id", "contains", "captcha"),
    ElementRule(None, "id", "equals", "captcha-verify-container-main-page"),
    ElementRule("button", "id", "equals", "captcha_refresh_button"),
    ElementRule("button", "id", "equals", "captcha_switch_button"),
    ElementRule("button", "id", "equals", "captcha_close_button"),
)
TEXT_RULES = (
    r"verify|captcha",
    r"select\s++\d++\s++objects",
    r"same\s++shape",
    r"confirm",
)

# Every element rule's value contains this substring, so it can be used to prefilter tags.
_ELEMENT_HINT = "captcha"

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
_TAG_BODY = rf"[A-Za-z][^\s/>]*+{_ATTRIBUTES}"
_COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)"


def _raw_text_pattern(tag: str) -> str:
    """Build a regex for a raw text element's content, which only its own end tag terminates."""
    return rf"(?:[^<]++|<(?!/(?i:{tag}){_NAME_END}))*+"


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex that consumes a tag's attributes up to the first value of `attribute`."""
    name_pattern = rf"[\s/]*+(?i:{attribute})"
    return rf"(?:(?!{name_pattern}[\s/>=]){_ATTRIBUTE})*+{name_pattern}\s*+=\s*+"


_MARKUP = "|".join(
    [
        _COMMENT,
        rf"<(?i:script){_NAME_END}{_ATTRIBUTES}>{_raw_text_pattern('script')}",
        rf"<(?i:style){_NAME_END}{_ATTRIBUTES}>{_raw_text_pattern('style')}",
        rf"</?{_TAG_BODY}>?",
        r"<[!?/][^>]*+>?",
    ]
)

# The only named entities that can match a text rule are those for whitespace or ASCII letters.
_NAMED_ENTITIES = {
    f"&{name}": text
    for name, text in html5.items()
    if text.isspace() or (text.isascii() and text.isalnum())
}
_ENTITY = r"\A(?:&#[0-9]++;?|&#[xX]\p{XDigit}++;?|%s)" % "|".join(
    sorted(_NAMED_ENTITIES, key=len, reverse=True)
)


def is_blocked(html: Column) -> Column:
    """Check whether the response is the site's block page."""
    return html.contains(BLOCK_MARKER)


def extract_script_content(html: Column, script_id: str = STATE_SCRIPT_ID) -> Column:
    """Return the raw content of the first script element with this ID, or null if not found."""
    escaped_id = re.escape(script_id)
    id_lookahead = rf"""(?={_attribute_prefix_pattern('id')}(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}[\s>]))"""
    start_tag = rf"<(?i:script){_NAME_END}{id_lookahead}{_ATTRIBUTES}>"
    prefix = rf"\A(?:[^<]++|(?!{start_tag})(?:{_MARKUP}|<))*+"
    return first_group(html, rf"{prefix}{start_tag}({_raw_text_pattern('script')})")


def challenge_rule(html: Column) -> Column:
    """Return the number of the first challenge rule the page matches, or null if none match."""
    start_tags = F.regexp_extract_all(
        html, F.lit(rf"(?=(<{_TAG_BODY}>)|<)(?:{_MARKUP})"), 1
    )
    candidate_tags = F.filter(start_tags, lambda tag: tag.contains(_ELEMENT_HINT))
    element_match = F.array_min(F.transform(candidate_tags, _match_element_rule))
    # Replace markup with a non-letter, non-space separator so no rule matches across text nodes.
    text = let(F.regexp_replace(html, f"(?=<)(?:{_MARKUP})", "<"), _decode_entities)
    return F.coalesce(
        F.when(html.contains(_ELEMENT_HINT), element_match), let(text, _match_text_rule)
    )


def _match_element_rule(tag: Column) -> Column:
    def matches(rule: ElementRule) -> Column:
        name_pattern = rf"(?i:{rule.tag}){_NAME_END}" if rule.tag else r"[^\s/>]++"
        value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
        value = F.regexp_extract(
            tag,
            rf"\A<{name_pattern}{_attribute_prefix_pattern(rule.attribute)}{value_pattern}",
            1,
        )
        return (
            value == rule.value if rule.test == "equals" else value.contains(rule.value)
        )

    return first_match(
        (matches(rule), number) for number, rule in enumerate(ELEMENT_RULES, 1)
    )


def _match_text_rule(text: Column) -> Column:
    numbered_rules = enumerate(TEXT_RULES, len(ELEMENT_RULES) + 1)
    return first_match(
        (text.rlike(f"(?iU){pattern}"), number) for number, pattern in numbered_rules
    )


def _decode_entities(text: Column) -> Column:
    def decode_leading_entity(token: Column) -> Column:
        entity = F.regexp_extract(token, _ENTITY, 0)
        rest = F.substr(token, F.length(entity) + 1)
        return F.when(entity == "", token).otherwise(
            F.concat(let(entity, _decode_entity), rest)
        )

    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def _decode_entity(entity: Column) -> Column:
    entity_map = F.map_from_arrays(
        F.lit(list(_NAMED_ENTITIES)), F.lit(list(_NAMED_ENTITIES.values()))
    )
    decimal = first_group(entity, r"&#0*([0-9]{1,7});?\z")
    hexadecimal = first_group(entity, r"&#[xX]0*(\p{XDigit}{1,6});?\z")
    code_point = F.coalesce(decimal, F.conv(hexadecimal, 16, 10)).cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark so the decoder cannot mistake the character itself for one.
    encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    return F.coalesce(
        F.try_element_at(entity_map, entity),
        F.when(is_valid, F.decode(encoded, "UTF-32")),
        F.lit("\ufffd"),
    )
