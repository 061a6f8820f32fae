"""Tokenising and cleaning text with built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r" \t\n\x0B\f\r"
TOKEN_PATTERN = rf"[^{ASCII_SPACE}]+"
EDGE_SPACE_PATTERN = rf"^[{ASCII_SPACE}]+|[{ASCII_SPACE}]+$"
NOT_WORD_CHAR_PATTERN = r"[^a-z0-9 ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; case, punctuation and non-ASCII kept."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def normalize(line: Column | str) -> Column:
    """Lower-case, strip leading and trailing whitespace, then keep only a-z, 0-9 and spaces.

    Stripping comes first, so a line like ``"* * *"`` keeps its inner spaces.
    """
    lowered = F.lower(_col(line))
    stripped = F.regexp_replace(lowered, EDGE_SPACE_PATTERN, "")
    return F.regexp_replace(stripped, NOT_WORD_CHAR_PATTERN, "")


def normalized_words(line: Column | str) -> Column:
    """Space-separated words of the normalised line, without empty strings."""
    return F.regexp_extract_all(normalize(line), F.lit("[a-z0-9]+"), 0)


def adjacent_pairs(words: Column) -> Column:
    """Array of ``struct(w1, w2)`` for each pair of neighbouring elements.

    Arrays of fewer than two elements give an empty array (``slice`` would reject the
    negative length ``size - 1`` of an empty array, so the length is clamped at 0).
    """
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, n),
        F.slice(words, 2, n),
        lambda a, b: F.struct(a.alias("w1"), b.alias("w2")),
    )
