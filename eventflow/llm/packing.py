"""Packing token ids into sequences of one length with sum-of-squares placement.

A document is cut into full sequences and a remainder.  Remainders are placed
one after another: among the fill levels of the open sequences, the one is taken
after which the squared counts of open sequences per level have the smallest
sum.  That keeps many different levels available, so that later remainders
close sequences exactly.  The counts are an array indexed by level.

What is open when a task's documents end is cut freely to fill the fullest
sequences, and the last one is cut into powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.tokens import ID, encoded

LENGTH = 2048
#: Sequence numbers of one task lie below this, so that numbers of all tasks differ.
PER_TASK = 1 << 40
SCHEMA = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"

# Part of a document: (doc_id, start, doc_tokens, ids).
Piece = tuple[int | None, int, int, bytes]


def _cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc, start, total, ids = piece
    return (doc, start, total, ids[:tokens * ID.itemsize]), (doc, start + tokens, total, ids[tokens * ID.itemsize:])


def _size(piece: Piece) -> int:
    return len(piece[3]) // ID.itemsize


class Packer:
    """Places pieces into sequences; ``place`` and ``finish`` yield the sequences that they complete."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length + 1)]

    def place(self, document: Piece) -> Iterator[list[Piece]]:
        while _size(document) >= self.length:
            full, document = _cut(document, self.length)
            yield [full]
        if size := _size(document):
            # Leaving a level with n open sequences changes the sum of squares by 1 - 2n, reaching one by
            # 2n + 1.  A new sequence leaves no level, and a full one reaches none.
            before, after = self.counts[:self.length + 1 - size], self.counts[size:]
            change = 2 * (after - before) + 2
            change[before == 0] = self.length * len(change) + 2 * after.max()
            change[0] = 2 * after[0] + 1
            if before[-1]:
                change[-1] = 1 - 2 * before[-1]
            level = int(np.flatnonzero(change == change.min())[-1])
            sequence = self.open[level].pop() if level else []
            self.counts[level] -= bool(level)
            sequence.append(document)
            if level + size == self.length:
                yield sequence
            else:
                self.open[level + size].append(sequence)
                self.counts[level + size] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Close every open sequence: the emptiest ones are cut to fill the fullest ones."""
        waiting = [s for level in self.open for s in level]
        spare: list[Piece] = []
        while waiting or spare:
            sequence = waiting.pop() if waiting else []
            room = self.length - sum(map(_size, sequence))
            while room and (spare or waiting):
                if not spare:
                    spare = waiting.pop(0)
                piece = spare.pop()
                if _size(piece) > room:
                    piece, rest = _cut(piece, room)
                    spare.append(rest)
                sequence.append(piece)
                room -= _size(piece)
            if room:
                yield from _powers_of_two(sequence)
            else:
                yield sequence
        self.__init__(self.length)


def _powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    left = sum(map(_size, sequence))
    while left:
        part, room = [], 1 << (left.bit_length() - 1)
        left -= room
        while room:
            piece = sequence.pop(0)
            if _size(piece) > room:
                piece, rest = _cut(piece, room)
                sequence.insert(0, rest)
            part.append(piece)
            room -= _size(piece)
        yield part


def _batches(sequences: Iterator[list[Piece]], first: int) -> Iterator[pa.RecordBatch]:
    columns: list[list] = [[] for _ in range(6)]

    def batch() -> pa.RecordBatch:
        types = [pa.int64()] * 5 + [pa.binary()]
        made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])
        for c in columns:
            c.clear()
        return made

    for number, sequence in enumerate(sequences, first):
        offset = 0
        for piece in sequence:
            for column, value in zip(columns, (*piece[:3], number, offset, piece[3]), strict=True):
                column.append(value)
            offset += _size(piece)
        if len(columns[0]) >= 2000:
            yield batch()
    yield batch()


def _pack(vocabulary: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length)

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                ids = encoded(vocabulary, (text.as_py() for text in batch.column(1)))
                for doc, own in zip(batch.column(0).to_pylist(), ids, strict=True):
                    yield from packer.place((doc, 0, len(own) // ID.itemsize, own))
            yield from packer.finish()

        yield from _batches(sequences(), TaskContext.get().partitionId() * PER_TASK)

    return pack


def packed_sequences(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """The token ids of all documents, cut into pieces and packed into sequences.

    ``vocabulary`` is the path of a tokenizer file that every executor can
    read.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's ids end with the end id, so a null or empty text has one id.

    Returns one row for each piece: doc_id, start (the document's ids before
    it), doc_tokens (all of the document's ids), sequence_id, offset (ids before
    it in the sequence) and ids (little-endian unsigned 32-bit).  A sequence
    holds ``length`` ids, or a smaller power of two at the end of a task.  Rows
    that repeat an id, or have none, are packed as documents of their own.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pack(vocabulary, length), SCHEMA)
