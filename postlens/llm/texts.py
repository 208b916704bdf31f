"""Word-level columns shared by the corpus operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. A NULL text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \\t\\n\\x0b\\x0c\\r"


def words(text: Column | str) -> Column:
    """The words of a text in order; an empty array for NULL or blank texts."""
    pieces = F.array_remove(F.split(text, f"[{BLANKS}]+"), "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def word_count(text: Column | str) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.size(words(text)).cast("long")
