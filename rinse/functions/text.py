"""Line and field cleaning expressions for landed text files.

Cleaning follows the arrival job's rule: split a line on every comma (quotes
mean nothing), strip white space from each field, drop fields that are exactly
``NaN`` and join the rest with commas. Dropping a field shifts later fields left.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: every Unicode space
# (no-break and ideographic spaces included), tabs and line breaks, plus the
# four information separators U+001C to U+001F.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_EDGE_SPACES = rf"(?U)^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACES, "")


def split_fields(c: Column) -> Column:
    """Split on every comma, keeping empty fields at both ends."""
    return F.split(c, ",", -1)


def stripped_fields(c: Column) -> Column:
    return F.transform(split_fields(c), strip_spaces)


def clean_line(c: Column, token: str = "NaN", keep_positions: bool = False) -> Column:
    """Clean one comma-separated line.

    With ``keep_positions`` a ``NaN`` field is blanked instead of removed, so
    later fields keep their positions.
    """
    fields = stripped_fields(c)
    if keep_positions:
        kept = F.transform(fields, lambda f: F.when(f == F.lit(token), F.lit("")).otherwise(f))
    else:
        kept = F.filter(fields, lambda f: f != F.lit(token))
    return F.array_join(kept, ",")


def nan_field_count(c: Column, token: str = "NaN") -> Column:
    """How many fields of the line cleaning would remove."""
    return F.size(F.filter(stripped_fields(c), lambda f: f == F.lit(token)))


def contains_keyword(name: Column, keyword: str = "input") -> Column:
    """True when the Unicode lower case of ``name`` contains ``keyword``."""
    return F.lower(name).contains(keyword.lower())
