"""Normalization helpers for text, emails and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind prevents repeated scans of long runs of interior whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
# Optional scheme, optional authority, then the path (RFC 3986).
_URL_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email for comparison; null if blank."""
    return null_if_empty(F.lower(F.trim(email)))


def extract_last_segment(text: Column) -> Column:
    """Extract the last path segment, ignoring trailing slashes."""
    return F.substring_index(F.btrim(text, F.lit("/")), "/", -1)


def extract_url_id(url: Column) -> Column:
    """Extract the ID at the end of a URL path, ignoring query and fragment; null for an empty URL."""
    return extract_last_segment(
        F.regexp_extract(null_if_empty(url), _URL_PATH_PATTERN, 1)
    )


def quote_identifier(name: str) -> str:
    """Quote an identifier so that its dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
