"""Text expressions: blank tests, case mapping, tokenising and substring flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between words: every character that is not an ASCII letter,
# ASCII digit or underscore (Java's \W without UNICODE_CHARACTER_CLASS).
WORD_SEPARATORS = r"[^A-Za-z0-9_]+"
# The six ASCII white-space characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]+"
# A character that is not Unicode White_Space (tabs, no-break and ideographic spaces are white space).
NON_WHITESPACE_CHAR = r"[^\p{IsWhite_Space}]"


def is_not_blank(line: Column) -> Column:
    """True when the line is non-null and holds a character that is not Unicode white space."""
    return line.isNotNull() & line.rlike(NON_WHITESPACE_CHAR)


def split_nonempty(text: Column, pattern: str) -> Column:
    """Split on a regex and drop empty pieces (Spark keeps them; Java drops trailing ones)."""
    return F.array_remove(F.split(text, pattern, -1), "")


def words(line: Column, lower: bool = False, pattern: str = WORD_SEPARATORS) -> Column:
    """The line's non-empty tokens, optionally after full-Unicode lower-casing."""
    src = F.lower(line) if lower else line
    return split_nonempty(src, pattern)


def contains_flag(text: Column, needle: str) -> Column:
    """1 when text contains needle, 0 when not, -1 when text is null."""
    return F.when(text.isNull(), F.lit(-1)).when(F.instr(text, needle) > 0, F.lit(1)).otherwise(F.lit(0))

