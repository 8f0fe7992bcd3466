"""Text functions, all JVM-side column expressions.

Tokens follow the rules of a Java ``String.split`` on ``\\W+`` applied to
lower-cased text: word characters are ASCII letters, digits and underscore;
a leading separator yields one empty token, trailing separators none,
non-empty text without a word character no token at all, and the empty text
one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the word count jobs: a run of characters that are not ASCII
# letters, digits or underscore (Java's default \W).
WORD_SEPARATOR = "[^A-Za-z0-9_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column, pattern: str = WORD_SEPARATOR) -> Column:
    """Array of lower-case tokens of ``text`` (null for null text)."""
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, "(?:" + pattern + ")\\z", "")
    return (
        F.when(lowered.isNull(), F.lit(None))
        .when((lowered != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def upper_text(text: str | Column) -> Column:
    """Upper-case by full Unicode rules (``ß`` becomes ``SS``)."""
    return F.upper(_col(text))


def repeat_text(text: str | Column) -> Column:
    """The text joined to itself (``foo`` gives ``foofoo``)."""
    c = _col(text)
    return F.concat(c, c)


def strip_digits(text: str | Column) -> Column:
    """Remove every ASCII digit, keeping all other characters in order."""
    return F.regexp_replace(_col(text), "[0-9]", "")


def is_blank(text: str | Column) -> Column:
    """True for null text or text that is only white space."""
    c = _col(text)
    return c.isNull() | c.rlike("\\A\\s*\\z")
