"""Locale-independent text normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, regexp_extract_all, translate


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct alphanumeric tokens in the text, with ASCII letters lowercased."""
    words = regexp_extract_all(ascii_lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(words)
