"""Tokenizing text lines into words.

A line splits at every single comma, pipe or space (a tab does not split).
Trailing empty pieces are dropped while leading and inner empty pieces stay as
the word ''.  So an empty line yields one '' and a line made only of
separators yields nothing – the behaviour of Java's ``String.split`` with the
pattern ``[,| ]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "[,| ]"


def split_words(line: str | Column, pattern: str = SEPARATORS) -> Column:
    """``array<string>`` of the line's words by the rule above."""
    c = F.col(line) if isinstance(line, str) else line
    trailing = f"{pattern}+\\z"  # the very end; $ would stop before a final line terminator
    stripped = F.regexp_replace(c, trailing, "")
    only_separators = (stripped == "") & (c != "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, pattern, -1))
