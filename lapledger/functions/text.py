"""Name matching and sorting. Name equality ignores case and trailing spaces, but is accent-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, contains, lit, lower, rtrim


def normalize_name(column: Column | str) -> Column:
    """Lowercase a name and trim trailing spaces for comparison."""
    return lower(rtrim(column))


def matches_name(column: str, name: str) -> Column:
    """Return true where the column equals the given name after normalization."""
    return normalize_name(column) == normalize_name(lit(name))


def contains_ignore_case(column: str, substring: str) -> Column:
    """Return true where the column contains the substring, ignoring case. ``%`` and ``_`` are not wildcards."""
    return contains(lower(column), lower(lit(substring)))


def alphabetical_sort_key(column: str) -> Column:
    """Return a case-insensitive sort key that orders accented letters next to their base letters."""
    return collate(column, "UNICODE_CI")
