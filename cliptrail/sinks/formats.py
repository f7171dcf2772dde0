"""Reader and writer options that let data round-trip through each file format."""

from collections.abc import Collection

# Spark's default timestamp format truncates to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    # CSV does not distinguish empty strings from nulls; both are read back as null.
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

FORMATS = tuple(_FORMAT_OPTIONS)


def get_format_options(name: str, allowed: Collection[str] = FORMATS) -> dict[str, str]:
    """Return a format's read and write options, or raise `ValueError` if it is not in `allowed`."""
    if name not in allowed:
        raise ValueError(f"unknown format {name!r}; use one of {', '.join(allowed)}")
    return dict(_FORMAT_OPTIONS[name])
