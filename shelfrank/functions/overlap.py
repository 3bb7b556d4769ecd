"""Substring overlap between a processed search query and a processed product text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    octet_length,
    replace,
    size,
    trim,
    try_divide,
)

from shelfrank.functions.text import words


def count_phrase_occurrences(query: Column, text: Column) -> Column:
    """Count non-overlapping occurrences of the whole trimmed query in the text. Returns 0 for a blank query."""
    phrase = trim(query)
    matched_bytes = octet_length(text) - octet_length(replace(text, phrase))
    return coalesce(try_divide(matched_bytes, octet_length(phrase)), lit(0)).cast(
        "long"
    )


def count_matching_words(query: Column, text: Column) -> Column:
    """Count the query words, including duplicates, that occur in the text as substrings."""
    return size(F.filter(words(query), lambda word: contains(text, word))).cast("long")
