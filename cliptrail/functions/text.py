"""String functions for whitespace, counters, category names and hashtags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Captions, categories and config keys also treat the separators U+001C to U+001F as whitespace.
SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD = r"\p{L}\p{N}_"

# Three hashtag patterns: up to whitespace or the next #, up to whitespace, and word characters only.
SPLIT_TAG = rf"#([^#{_SPACE}]+)"
GREEDY_TAG = rf"#([^{_SPACE}]+)"
WORD_TAG = rf"#([{_WORD}]+)"

COUNTER_DIGITS = 15


def strip(text: Column, also: str = "") -> Column:
    """Trim Unicode whitespace and the characters in `also` from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE + also))


def first_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first regex match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def counter(text: Column) -> Column:
    """Parse a counter string as a long. Values such as 1.2K, -1 or an empty string yield null."""
    return F.when(
        text.rlike(rf"\A[0-9]{{1,{COUNTER_DIGITS}}}\z"), text.try_cast("long")
    )


def parse_flag(text: Column) -> Column:
    """Parse an integer from -128 to 127; return null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("tinyint"))


def clean_category(name: Column) -> Column:
    """Sanitize a name for paths and tables: replace symbols with underscores, drop ASCII spaces."""
    return F.replace(F.regexp_replace(name, rf"[^{_WORD}{_SPACE}]", "_"), F.lit(" "))


def split_hashtags(caption: Column) -> Column:
    """Extract hashtags delimited by whitespace or the next #, preserving order and duplicates."""
    return _extract_tags(caption, SPLIT_TAG)


def greedy_hashtags(caption: Column) -> Column:
    """Extract hashtags delimited only by whitespace, preserving order and duplicates."""
    return _extract_tags(caption, GREEDY_TAG)


def hashtag_set(caption: Column) -> Column:
    """Return the sorted, deduplicated union of greedy and word-only hashtags.

    Concatenated hashtags with two or more # after the leading one are excluded.
    """
    tags = F.array_union(greedy_hashtags(caption), _extract_tags(caption, WORD_TAG))
    return F.sort_array(F.filter(tags, lambda tag: ~tag.rlike("#[^#]*+#")))


def _extract_tags(caption: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(caption, F.lit("")), F.lit(pattern), 1)
