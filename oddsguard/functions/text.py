"""String normalization and content-hash ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match Unicode whitespace, since Spark's `trim` only removes the space character.
_WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return text.rlike(rf"^{_WHITESPACE_PATTERN}*+\z")


def build_padded_pattern(pattern: str) -> str:
    """Build an anchored regex that captures `pattern` as group 1 and allows surrounding whitespace."""
    return rf"^{_WHITESPACE_PATTERN}*+({pattern}){_WHITESPACE_PATTERN}*+\z"


def coalesce_non_empty(preferred: Column, fallback: Column) -> Column:
    """Return `preferred` if it is neither null nor empty, otherwise `fallback`."""
    return F.when(preferred != "", preferred).otherwise(fallback)


def normalize_side(side: Column) -> Column:
    """Lowercase the side, returning null if it is empty."""
    return F.when(side != "", F.lower(side))


def format_nullable(text: Column) -> Column:
    """Replace null with "None", the placeholder used in ids and reject reasons."""
    return F.coalesce(text, F.lit("None"))


def content_id(parts: Column) -> Column:
    """Join an array of strings with '|' and return the first 16 hex digits of its SHA-1 hash."""
    return F.substring(F.sha1(F.array_join(parts, "|", null_replacement="None")), 1, 16)
