"""Tokens of each section of a document, from one encoding of the whole text.

Encoding sections on their own gives other tokens at their borders.  So the
whole text is encoded once with the character range of every token, and
each token goes to a section by where it lies.  A token that crosses a border goes
to the section that has most of its characters, the earlier one if they
have equally many.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Pieces of text whose tokens a Python worker keeps; it encodes further ones whenever they come.
MOST_PIECES = 500_000
LONGEST_PIECE = 64
# White space and what follows it up to the next white space. Byte-level vocabularies never join
# characters across the start of white space, so these pieces can be encoded one by one.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

COUNTS = "doc_id long, section long, start long, end long, n_tokens long, n_crossing long"


class TokenRanges(dict):
    """Maps a piece of text to the starts, then the ends of its tokens, in characters."""

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(vocabulary)

    def __missing__(self, piece: str) -> tuple[array, array]:
        offsets = self.tokenizer.encode(piece, add_special_tokens=False).offsets
        ranges = array("q", [a for a, _ in offsets]), array("q", [b for _, b in offsets])
        if len(self) < MOST_PIECES and len(piece) <= LONGEST_PIECE:
            self[piece] = ranges
        return ranges

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all tokens of the text."""
        pieces = PIECE.findall(text)
        ranges = list(map(self.__getitem__, pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.fromiter((len(starts) for starts, _ in ranges), np.int64, len(pieces))
        begin = np.repeat(np.cumsum(lengths) - lengths, counts)
        starts, ends = (np.frombuffer(b"".join([r[k].tobytes() for r in ranges]), np.int64) for k in (0, 1))
        return begin + starts, begin + ends


@lru_cache(maxsize=1)
def token_ranges(vocabulary: str) -> TokenRanges:
    """The encoder of this Python worker, with the pieces it has met so far."""
    return TokenRanges(vocabulary)


def attribute(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sections between neighbouring ``borders``: their tokens, and how many of these cross a border."""
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.maximum(np.searchsorted(borders, ends, "left") - 1, first)
    section = first.copy()
    crossing = np.flatnonzero(last > first)
    for t in crossing:
        inside = borders[first[t]:last[t] + 2].clip(starts[t], ends[t])
        section[t] += int(np.argmax(np.diff(inside)))
    sections = len(borders) - 1
    return np.bincount(section, minlength=sections), np.bincount(section[crossing], minlength=sections)


def _count(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ranges(vocabulary)
        for batch in batches:
            found = []
            for text, inner in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py() or ""
                cuts = {c for c in inner.as_py() or () if c is not None and 0 < c < len(text)}
                borders = np.array([0, *sorted(cuts), len(text)], np.int64)
                found.append((borders, *attribute(*encoder.of(text), borders)))
            sizes = [len(tokens) for _, tokens, _ in found]
            rows = np.repeat(np.arange(len(found)), sizes)
            column = lambda parts: pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), column(np.arange(n) for n in sizes), column(b[:-1] for b, _, _ in found),
                column(b[1:] for b, _, _ in found), column(t for _, t, _ in found), column(c for _, _, c in found)], names=names)

    return count


def line_borders(text: Column) -> Column:
    """The positions after each line feed, where a new line starts."""
    lengths = F.transform(F.split(text, "\n"), lambda line: F.length(line).cast("long") + 1)
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("all"))
    return F.aggregate(lengths, zero, lambda x, n: F.struct((x["at"] + n).alias("at"), F.concat(x["all"], F.array(x["at"] + n)).alias("all")))["all"]


def section_tokens(docs: DataFrame, vocabulary: str, borders: Column | None = None) -> DataFrame:
    """How many tokens each section of each document has.

    ``vocabulary`` is the path of a byte-level tokenizer file that every executor
    can read.  ``borders`` gives the positions at which a text is cut into
    sections, as an array of longs in any order; by default each line is one.
    Positions outside the text, repeated ones and nulls are ignored.  ``docs`` needs
    ``doc_id`` and ``text``.

    Returns one row for each section: doc_id, section (from 0), start, end (in
    characters), n_tokens and n_crossing (tokens that cross a border and
    were given to it).  A document's n_tokens add up to the tokens of its text.
    A null or empty text has one section without tokens.  Rows that repeat an id,
    or have none, are counted like any other.
    """
    text = F.col("text").cast("string")
    borders = line_borders(text) if borders is None else borders.cast("array<bigint>")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), borders.alias("borders")).mapInArrow(_count(vocabulary), COUNTS)
