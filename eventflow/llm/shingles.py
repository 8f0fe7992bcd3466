"""Hashes of word shingles, computed over whole Arrow string columns with numpy.

A word is a maximal run of bytes other than ASCII white space; A-Z count as
a-z.  Every shingle of five consecutive words gets a 64-bit hash.  A text with
one to four words has one shingle, its whole word sequence, and a text without
words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
#: Bytes of text hashed at a time; temporary arrays take about forty times as much.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
# What each byte adds to the hash of a word; 0 for bytes between words.
BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
BYTES[[0x20, *range(0x09, 0x0E)]] = 0
_STEP = int(_random.integers(1 << 62, 1 << 63)) | 1
_PLACE = _random.integers(1, 1 << 63, WORDS_PER_SHINGLE, dtype=np.uint64) | np.uint64(1)
_LENGTH = _random.integers(1, 1 << 63, WORDS_PER_SHINGLE + 1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 borders of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    borders = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    borders = borders[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), borders


def in_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about CHUNK_BYTES; yield (first row, bytes, borders of the rows)."""
    data, borders = string_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(borders, borders[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        cuts = borders[first:last + 1]
        yield first, data[cuts[0]:cuts[-1]], cuts - cuts[0]
        first = last


def word_hashes(data: np.ndarray, cuts: np.ndarray, table: np.ndarray = BYTES) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, borders of the rows among them); ``table`` as BYTES."""
    values = table[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = cuts[:-1][cuts[:-1] < cuts[1:]]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(cuts), np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = values[starts[0]:] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, cuts)


def shingle_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, borders) for runs of a string column's rows.

    Row ``first + i`` has ``hashes[borders[i]:borders[i + 1]]``, in text order
    and with repetitions.
    """
    for first, data, cuts in in_runs(column):
        yield first, *_shingles(*word_hashes(data, cuts))


def _shingles(words: np.ndarray, word_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(words):
        return words, word_cuts
    n_words = np.diff(word_cuts)
    n_shingles = np.where(n_words >= WORDS_PER_SHINGLE, n_words - WORDS_PER_SHINGLE + 1, np.minimum(n_words, 1))
    borders = np.concatenate(([0], np.cumsum(n_shingles)))
    # The first word of each shingle: consecutive words from the start of the row.
    begin = np.arange(borders[-1]) + np.repeat(word_cuts[:-1] - borders[:-1], n_shingles)
    size = np.repeat(np.minimum(n_words, WORDS_PER_SHINGLE), n_shingles)
    total = _LENGTH[size]
    for k in range(WORDS_PER_SHINGLE):
        at = np.minimum(begin + k, len(words) - 1)
        total = total + np.where(k < size, words[at] * _PLACE[k], np.uint64(0))
    return mix(total), borders
