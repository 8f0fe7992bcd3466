"""Column expressions on whole texts, shared by the operators that use Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where a nested lambda reads it for every element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _replaced(text: Column, characters: str, by: str) -> Column:
    # replace() searches bytes, which is many times faster than translate() or a regular expression.
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def word_array(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than SPACES."""
    return F.array_remove(F.split(_replaced(text, SPACES[1:], " "), " "), "")


def without(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    return _replaced(text, characters, "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(without(text, characters))


def window_hashes(words: Column, size: int) -> Column:
    """A hash of every ``size`` consecutive words, in order; none for fewer words."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) < size, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))))
