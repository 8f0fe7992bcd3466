"""Spelling variants: words that differ by one inserted, deleted or replaced letter, and the common form of each.

If two words differ by one letter, the letters before it are a common prefix and those
after it a common suffix, which together leave out one letter of the longer word at
most.  To find such pairs without comparing all words, each word is cut into PARTS parts
and listed once under all its letters but those of one part; the letter that
differs lies in one of them.  A word is also listed as if it had one letter more than a
shorter one.  Words of one length are then rows of a dense matrix of letters, in the
order of what they are listed under, and the matrix is compared with itself, one row further
on each time, as long as any rows still belong together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.tables import stored

#: A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
_RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
#: Distinct words that a task counts before it passes them on.
MOST_COUNTED = 1_000_000
PARTS = 5
#: Letters of a matrix.
CHUNK = 1 << 22


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (word, n): the lower-cased runs of letters."""
    def passed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    seen: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            seen.update(_RUN.findall((text.as_py() or "").encode().lower()))
            if len(seen) > MOST_COUNTED:
                yield passed()
                seen = Counter()
    yield passed()


def word_counts(docs: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """(word, n) for the words of all texts with ``letters`` letters and ``least`` occurrences at least.

    A word is a run of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
    """
    seen = docs.select(F.col("text").cast("string")).mapInArrow(_count, "word string, n long")
    return seen.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _listed(words: DataFrame) -> DataFrame:
    """(length, part, kept, word, n): ``kept`` is a hash of the letters outside a part of a word of ``length`` letters."""
    def entries(length: Column) -> Column:
        def one(part: Column) -> Column:
            begin, end = F.floor(part * length / PARTS).cast("int"), F.floor((part + 1) * length / PARTS).cast("int")
            after = F.when(end < length, F.substring("word", end - length, length - end)).otherwise("")
            return F.struct(length.alias("length"), part.alias("part"), F.xxhash64(length, part, F.substring("word", F.lit(1), begin), after).alias("kept"))
        return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), one)

    length = F.length("word")
    return words.select("word", "n", F.explode(F.concat(entries(length), entries(length - 1))).alias("at")).select("at.*", "word", "n")


def _letters(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, padded to ``width`` after the last letter and before the first."""
    return tuple(np.frombuffer(b"".join(fill(w, width, b"\0") for w in words), np.uint8).reshape(-1, width) for fill in (bytes.ljust, bytes.rjust))


def _near(length: int, part: np.ndarray, kept: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of words that one letter tells apart, once each.

    All words have ``length`` letters or one more, and those with equal ``kept`` stand together.
    """
    width = length + 1
    from_start, from_end = _letters(words, width)
    longer = from_start[:, length] > 0
    ends = (np.arange(1, PARTS + 1) * length) // PARTS
    found, step = [], 1
    here = np.flatnonzero(kept[1:] == kept[:-1])
    while len(here):
        there = here + step
        fits = ~(longer[here] & longer[there])  # two longer words are compared among those of their own length
        a, b = here[fits], there[fits]
        prefix = np.argmin(from_start[a] == from_start[b], axis=1)
        suffix = np.argmin((from_end[a] == from_end[b])[:, ::-1], axis=1)
        one_more = longer[a] != longer[b]
        # A letter that repeats its neighbour could stand in several parts; the first one counts.
        home = np.where(one_more, np.searchsorted(ends, length - suffix), np.searchsorted(ends, prefix, "right"))
        near = (prefix + suffix >= length - 1 + one_more) & (part[a] == home) & (part[b] == home)
        found.append((a[near], b[near]))
        step += 1
        here = here[here + step < len(kept)]
        here = here[kept[here] == kept[here + step]]
    return tuple(np.concatenate([f[side] for f in found]) if found else np.zeros(0, np.int64) for side in (0, 1))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about CHUNK letters in which no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.column("word").nbytes for b in held) >= CHUNK:
            rows = pa.Table.from_batches(held)
            kept = rows.column("kept").to_numpy()
            border = int(np.flatnonzero(kept != kept[-1]).max(initial=-1)) + 1
            yield rows.slice(0, border)
            held = rows.slice(border).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(length, part, kept, word, n), ordered by length and kept, to (word, other, n) in both directions."""
    for rows in _whole_groups(batches):
        length = rows.column("length").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(length)) + 1), len(length)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if first == last:
                continue
            own = rows.slice(first, last - first)
            words, n = own.column("word").combine_chunks(), own.column("n").combine_chunks()
            a, b = _near(int(length[first]), own.column("part").to_numpy(), own.column("kept").to_numpy(), [w.encode("latin-1") for w in words.to_pylist()])
            left, right = pa.array(np.append(a, b)), pa.array(np.append(b, a))
            yield pa.RecordBatch.from_arrays([words.take(left), words.take(right), n.take(right)], names=["word", "other", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, n): for each of the distinct ``words``, those that one letter tells apart from it, with their counts."""
    listed = _listed(words).repartition("length", "kept").sortWithinPartitions("length", "kept")
    return listed.mapInArrow(_pairs, "word string, other string, n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where a word's form, that one's form and so on end.

    Each round doubles the steps taken.  A form is several times as frequent as its word, so
    chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(roots.join(further.hint("merge"), "root", "left"), "forms")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, letters: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The words of all texts with their more common form, if they have one.

    ``docs`` needs ``text``; other columns are ignored.  A null text counts as empty, and
    repeated rows count as often as they occur.  For the words, see ``word_counts``.

    Returns word, form, root, n, n_near and form_n.  ``n_near`` is the number of words that
    one inserted, deleted or replaced letter tells apart.  ``form`` is the most
    frequent of them, or the first in code-point order of several, if it is at least
    ``times`` as frequent as the word, and ``root`` is where the forms of forms
    end: the word itself if it has none.
    """
    words = stored(word_counts(docs, letters, least), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("minus"), "other")).alias("best"))
    found = words.join(best.hint("merge"), "word", "left")
    common = -F.col("best.minus") >= F.col("n") * times
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.other")).alias("form"),
                                F.when(common, -F.col("best.minus")).alias("form_n")), "variants")
    roots = _roots(found.where("form is not null"))
    return (found.join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
