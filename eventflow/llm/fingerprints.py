"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The fraction doesn't depend on a text's length, so fingerprints of a page and
of a book can be compared, and those of several texts can be merged by union.  Only
a text so short that no hash lies below the threshold is stood for by its smallest hash.
Shingles are five consecutive words in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.llm.expressions import let, window_hashes, word_array

WORDS_PER_SHINGLE = 5
#: One hash in this many is kept.
SCALE = 4
#: Bits of a hash that count, and the hexadecimal digits that they take.
BITS, DIGITS = 32, 8


def sketch(text: Column) -> Column:
    """The sorted distinct hashes below the threshold, as an array of longs.

    A text with one to four words has one shingle, all its words.  If no hash is
    below the threshold, the smallest one stands in.  Without words it is empty.
    """
    def hashes(words: Column) -> Column:
        few = F.array(F.xxhash64(F.array_join(words, " ")))
        return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).when(F.size(words) < WORDS_PER_SHINGLE, few).otherwise(window_hashes(words, WORDS_PER_SHINGLE))

    def kept(every: Column) -> Column:
        bits = lambda h: F.shiftrightunsigned(h, 64 - BITS)
        below = F.transform(F.filter(every, lambda h: bits(h) < (1 << BITS) // SCALE), bits)
        least = F.slice(F.array_sort(F.transform(every, bits)), 1, 1)
        return let(below, lambda b: F.when(F.size(b) > 0, F.array_sort(F.array_distinct(b))).otherwise(least))

    return let(let(word_array(F.lower(text)), hashes), kept)


def as_text(hashes: Column) -> Column:
    """A sketch as a string of fixed-width hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), DIGITS, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without words."""
    def share(common: Column) -> Column:
        every = F.size(a) + F.size(b) - common
        return F.when(every == 0, 1.0).otherwise(common / every)

    return let(F.size(F.array_intersect(a, b)), share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a``'s text that ``b``'s text has; null if ``a`` is empty."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))
