"""Column expressions shared by the operators."""

from rinse.functions.columns import (
    column,
    field_type,
    is_float,
    is_missing,
    is_numeric,
    is_string,
    lenient_cast,
    numeric_columns,
    present,
    quote,
    string_columns,
)
from rinse.functions.text import clean_line, contains_keyword, strip_spaces

__all__ = [
    "clean_line",
    "column",
    "contains_keyword",
    "field_type",
    "is_float",
    "is_missing",
    "is_numeric",
    "is_string",
    "lenient_cast",
    "numeric_columns",
    "present",
    "quote",
    "strip_spaces",
    "string_columns",
]
