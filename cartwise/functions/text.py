"""String helpers. Values are not trimmed or case-folded unless documented otherwise."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, col, lit, replace, split


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: Column | str) -> Column:
    """Return a filter condition that excludes null and empty strings."""
    return as_column(text) != ""


def matches(text: Column | str, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this rejects a trailing line break."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def tokens(text: Column | str, separator: str) -> Column:
    """Split a delimited string into non-empty tokens, preserving order."""
    return array_remove(split(text, separator), "")


def remove_substring(text: Column | str, substring: str) -> Column:
    """Remove every occurrence of ``substring`` in a single pass."""
    return replace(text, lit(substring))
