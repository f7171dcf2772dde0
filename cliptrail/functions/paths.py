"""Column functions for parsing slash-delimited object storage paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match
from cliptrail.functions.dates import parse_padded_date
from cliptrail.functions.text import first_group

# Content types of archived files, by extension.
CONTENT_TYPES = {
    ".json": "application/json",
    ".parquet": "application/octet-stream",
    ".html": "text/html",
    ".txt": "text/plain",
    ".jpg": "image/jpeg",
    ".jpeg": "image/jpeg",
}


def depth(path: Column) -> Column:
    """Count the slashes in the path."""
    return F.size(F.split(path, "/")) - 1


def segment(path: Column, index: int) -> Column:
    """Return the segment at a 1-based index (negative counts from the end), or null if absent."""
    return F.try_element_at(F.split(path, "/"), F.lit(index))


def file_name(path: Column) -> Column:
    """Return the text after the last slash, which is empty for a directory marker."""
    return F.substring_index(path, "/", -1)


def is_marker(path: Column) -> Column:
    """Check whether the object is a directory marker."""
    return path.endswith("/")


def leading_folders(path: Column, count: int) -> Column:
    """Return the first `count` segments with a trailing slash; null if the path is too shallow."""
    return F.when(
        depth(path) >= count, F.concat(F.substring_index(path, "/", count), F.lit("/"))
    )


def parse_folder_day(path: Column) -> Column:
    """Parse the day from a <root>/<Monday>/<day>/... path; return null for an invalid date."""
    return parse_padded_date(segment(path, 3))


def embedded_date(name: Column) -> Column:
    """Extract the first YYYY-MM-DD substring without validating it as a calendar date."""
    return first_group(name, r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}", 0)


def content_type(path: Column) -> Column:
    """Look up the content type by file extension, ignoring case; return null if unknown."""
    lower_path = F.lower(path)
    return first_match(
        (lower_path.endswith(ext), mime_type)
        for ext, mime_type in CONTENT_TYPES.items()
    )


def prefixes_ending_in(path: Column, suffix: str) -> Column:
    """Return every prefix of the path that ends in `suffix`.

    Using these as join keys turns a starts-with condition into an equi-join.
    """
    match_count = (F.length(path) - F.length(F.replace(path, F.lit(suffix)))) / len(
        suffix
    )
    return F.transform(
        F.array_repeat(F.lit(suffix), match_count.cast("int")),
        lambda sep, index: F.concat(
            F.call_function("substring_index", path, sep, index + 1), sep
        ),
    )
