"""Words of a text, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = "\t\n\x0b\x0c\r "
#: ASCII characters that end a word when only letters and digits count.
PUNCTUATION = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column, matching: str, replace: str) -> Column:
    # One pass maps characters, so the split itself needs no regular expression.
    mapped = F.translate(F.coalesce(text, F.lit("")), matching, replace)
    return F.array_remove(F.split(mapped, " "), "")


def tokens(text: Column) -> Column:
    """Runs of characters other than white space; NULL has none."""
    return _split(text, SPACES, " " * len(SPACES))


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters with A-Z lower-cased; NULL has none."""
    return _split(text, PUNCTUATION + UPPER, " " * len(PUNCTUATION) + LOWER)
