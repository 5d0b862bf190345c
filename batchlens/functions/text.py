"""Column helpers for cleaning and tokenising free text.

Keyword reports clean each line by deleting every character except ASCII
letters and whitespace (no gap is left, so ``café`` becomes ``caf`` and
``well-known`` becomes ``wellknown``), lower-case it, and split it on the
single space character. Tabs and carriage returns are not separators and stay
inside words. All of it runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by cleaning: ASCII letters and the regex whitespace class
# (space, tab, newline, vertical tab, form feed, carriage return).
NOT_LETTER_OR_SPACE = r"[^a-zA-Z\s]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(c: Column | str) -> Column:
    """Delete all but ASCII letters and whitespace, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), NOT_LETTER_OR_SPACE, ""))


def has_ascii_letter(c: Column | str) -> Column:
    """True when the text holds an ASCII letter.

    Cleaning keeps exactly the ASCII letters and whitespace, so a line is
    blank after cleaning exactly when it has no ASCII letter. Testing the raw
    line avoids running the cleaning twice and can be pushed to the scan.
    """
    return _col(c).rlike("[A-Za-z]")


def has_visible_text(c: Column | str) -> Column:
    """True when the text holds a character that is not whitespace.

    Whitespace follows Java's definition (tabs, line breaks, form feeds,
    Unicode space separators and the ASCII separator controls), so a line of
    only tabs counts as blank, which trimming spaces alone would miss.
    """
    return _col(c).rlike(r"\P{javaWhitespace}")


def space_pieces(c: Column | str) -> Column:
    """Split on the single space character; repeated spaces give ''."""
    return F.split(_col(c), " ", -1)


def code_point_length(c: Column | str) -> Column:
    """Length in characters (code points)."""
    return F.length(_col(c))
