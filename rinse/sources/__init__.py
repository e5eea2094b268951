"""Readers and writers for delimited, text and JSON files."""

__all__ = [
]
