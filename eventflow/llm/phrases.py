"""Phrases whose words occur together more often than apart, from exact counts of all word sequences.

Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line ends, and
pieces into words.  No phrase spans two pieces.  Counts are kept per language.

A phrase of k words is two overlapping phrases of k - 1 words, its prefix and its
suffix, and neither can be rarer than it.  So frequent phrases are found length by
length, and only pairs of frequent neighbours are ever counted.  Texts are read once
and become blocks, which hold for each position the number of the phrase that begins
there.  A block sends each of its distinct pairs once, with its count, and gets back
which of them are frequent in the whole corpus.  A phrase that every text has makes one
row for each block.

The frequent phrases of one length are a stream that is ordered once by prefix and once
by suffix, and merge-joined with the next shorter one for the counts of its parts, and
with the next longer one for those of its extensions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.tables import discard, shuffles_removed, stored
from eventflow.session import workspace

#: Text of a block in bytes; each document counts as DOCUMENT_BYTES more.
BLOCK_BYTES, DOCUMENT_BYTES = 1 << 24, 64
#: Rows that a task passes on at a time.
BATCH_ROWS = 1 << 15
MOST_WORDS = 4
NO_LANGUAGE = "und"

# Everything that ends a piece becomes a full stop, which is then no part of any word.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_STOPS = bytes.maketrans(_ENDS, b"." * len(_ENDS))

#: An entry of a block has the key ``block << PLACE_BITS | place``, and a phrase the smallest key of its entries.
PLACE_BITS, NUMBER_BITS = 31, 10
# A block is one row with its places, and a row for each of its entries.
BLOCK = "block long, size long, places binary, key long, own long"
WORDS, PAIRS = f"{BLOCK}, lang string, word string", f"{BLOCK}, first long, second long"


def _packed(places: np.ndarray) -> bytes:
    """Numbers below 2^32, byte by byte: the upper bytes are mostly equal and take no room."""
    return pa.compress(places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    raw = pa.decompress(data, 4 * size, "zstd", asbytes=True) if size else b""
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class _Block:
    """The words of some documents by number; 0 stands between pieces."""

    def __init__(self) -> None:
        number = count(1)
        self.numbers: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(number.__next__))
        self.places: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        raw = text.encode().lower().translate(_STOPS)
        numbers = self.numbers[lang]
        numbers[b"."] = 0
        words = raw.replace(b".", b" . ").split()
        self.places += [np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)), np.zeros(1, np.uint32)]
        self.size += len(raw) + DOCUMENT_BYTES

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        places = np.concatenate(self.places)
        known = sorted((n, lang, word) for lang, own in self.numbers.items() for word, n in own.items() if n)
        counts = np.bincount(places, minlength=len(known) + 1)[1:]
        block = TaskContext.get().partitionId() << NUMBER_BITS | number
        return _rows(block, places, counts, lang=pa.array([k[1] for k in known], pa.string()), word=pa.array([k[2].decode() for k in known], pa.string()))


def _rows(block: int, places: np.ndarray, counts: np.ndarray, **names: pa.Array) -> Iterator[pa.RecordBatch]:
    """A block's places and entries; entry ``i`` is called ``i + 1`` in the places."""
    whole = {"block": pa.array([block]), "size": pa.array([len(places)]), "places": pa.array([_packed(places)], pa.binary())}
    entries = {"key": pa.array((block << PLACE_BITS) + np.arange(1, len(counts) + 1)), "own": pa.array(counts.astype(np.int64))} | names
    types = {k: v.type for k, v in (whole | entries).items()}
    for own in (whole, entries):
        for first in range(0, len(next(iter(own.values()))), BATCH_ROWS):
            part = {k: v.slice(first, BATCH_ROWS) for k, v in own.items()}
            n = len(next(iter(part.values())))
            yield pa.RecordBatch.from_arrays([part.get(k, pa.nulls(n, t)) for k, t in types.items()], names=list(types))


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to WORDS."""
    number, block = 0, _Block()
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            block.add(lang.as_py(), text.as_py())
            if block.size >= BLOCK_BYTES:
                yield from block.rows(number)
                number, block = number + 1, _Block()
                if number >> NUMBER_BITS:
                    raise ValueError("read the documents in smaller partitions (spark.sql.files.maxPartitionBytes)")
    if block.places:
        yield from block.rows(number)


def _pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, places, size, known places, their phrases) to PAIRS: the pairs of frequent phrases that begin at neighbouring positions."""
    for batch in batches:
        for block, packed, size, *known in zip(*batch.columns, strict=True):
            places = _unpacked(packed.as_py(), size.as_py())
            at, phrase = (k.values.to_numpy() for k in known)
            # Frequent phrases are numbered in the order of their keys, from 1.
            order = np.argsort(phrase)
            number = np.zeros(max(int(places.max(initial=0)), int(at.max())) + 1, np.int64)
            number[at[order]] = np.arange(1, len(at) + 1)
            here = number[places]
            both = np.flatnonzero((here[:-1] > 0) & (here[1:] > 0))
            pairs, inverse, counts = np.unique(here[both] << 32 | here[both + 1], return_inverse=True, return_counts=True)
            if not len(pairs):
                continue
            places = np.zeros(len(here), np.uint32)
            places[both] = inverse + 1
            keys = np.append(0, phrase[order])
            yield from _rows(block.as_py(), places, counts, first=pa.array(keys[pairs >> 32]), second=pa.array(keys[pairs & 0xFFFFFFFF]))


def _frequent(blocks: DataFrame, names: list[str], least: int) -> DataFrame:
    """(key, phrase, n, *names): the entries of all blocks that stand for a phrase with at least ``least`` occurrences in all."""
    same = Window.partitionBy(*names)
    entries = blocks.where("key is not null").select("key", *names, F.sum("own").over(same).alias("n"), F.min("key").over(same).alias("phrase"))
    return stored(entries.where(F.col("n") >= least), "phrase-counts")


def _next_blocks(blocks: DataFrame, frequent: DataFrame) -> DataFrame:
    """Blocks of phrases that are one word longer."""
    block, place = F.shiftright("key", PLACE_BITS), F.col("key").bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
    # Both lists get their values row by row, so they have the same order.
    known = frequent.groupBy(block.alias("block")).agg(F.collect_list(place).alias("known"), F.collect_list("phrase").alias("phrases"))
    return blocks.where("places is not null").select("block", "places", "size").join(known.hint("merge"), "block").mapInArrow(_pair_blocks, PAIRS)


def _with_parts(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with the counts of all their beginnings (``heads``) and endings (``tails``), shortest first."""
    first = shorter.select(F.col("phrase").alias("first"), "lang", "text", F.concat("heads", F.array("n")).alias("heads"))
    second = shorter.select(F.col("phrase").alias("second"), "last", F.concat("tails", F.array("n")).alias("tails"))
    return (longer.join(first.hint("merge"), "first").join(second.hint("merge"), "second")
            .select("phrase", "first", "second", "n", "lang", F.concat_ws(" ", "text", "last").alias("text"), "last", "heads", "tails"))


def _without_extended(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """``phrases`` but for those of which a phrase with one more word, on either side, has ``percent`` of the occurrences.

    A phrase that is inside a still longer one is inside one of these too, which is as frequent at least.
    """
    for side in ("first", "second"):
        most = longer.groupBy(F.col(side).alias("phrase")).agg(F.max("n").alias("extended"))
        few = F.col("extended").isNull() | (F.col("extended").cast("decimal(38,0)") * 100 < F.col("n").cast("decimal(38,0)") * percent)
        phrases = phrases.join(most.hint("merge"), "phrase", "left").where(few).drop("extended")
    return phrases


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, list[DataFrame]]:
    """The words of each language (lang, words), and the phrases of 1 to MOST_WORDS words with at least ``least`` occurrences.

    Each table of phrases has phrase (a number), lang, text, n, the counts of its
    ``heads`` and ``tails``, and from two words on the phrases ``first`` and ``second``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spark, path = docs.sparkSession, workspace(docs.sparkSession, "phrase-blocks")

    def written(blocks: DataFrame, words: int) -> DataFrame:
        # Numbers that ascend or are small take half the room of Spark's default compression.
        blocks.write.option("compression", "zstd").parquet(f"{path}/{words}")
        return spark.read.schema(blocks.schema).parquet(f"{path}/{words}")

    with shuffles_removed(spark):
        blocks = written(texts.mapInArrow(_word_blocks, WORDS), 1)
        totals = stored(blocks.where("key is not null").groupBy("lang").agg(F.sum("own").alias("words")), "words")
        frequent = _frequent(blocks, ["lang", "word"], least)
        none = F.array().cast("array<bigint>")
        found = [frequent.where("key = phrase").select("phrase", "lang", F.col("word").alias("text"), "n", F.col("word").alias("last"), none.alias("heads"), none.alias("tails"))]
        for words in range(2, MOST_WORDS + 1):
            blocks = written(_next_blocks(blocks, frequent), words)
            discard(spark, f"{path}/{words - 1}")
            frequent = _frequent(blocks, ["first", "second"], least)
            found.append(stored(_with_parts(frequent.where("key = phrase").select("phrase", "first", "second", "n"), found[-1]), "phrases"))
    return totals, found


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, percent: int = 80) -> DataFrame:
    """The ``most`` phrases of two to four words of each language that stick together best.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A null text counts
    as empty and a null language as ``und``.  Repeated rows count as often as they occur.

    A phrase needs ``least`` occurrences.  Its score is floor(2000000 * a / (l + r)) with
    its count ``a`` and those of its two parts, at the cut that gives the lowest score, or the
    first of several.  Phrases that occur inside one longer phrase in ``percent`` of all
    cases are left out.  Returns lang, rank, phrase, a, l, r, n (words of the language)
    and score; of equal scores the more frequent phrase comes first, then the
    smaller one.
    """
    totals, (_, *tables) = frequent_phrases(docs, least)
    kept = [_without_extended(t, longer, percent) for t, longer in zip(tables, tables[1:], strict=False)] + tables[-1:]
    exact = lambda c: c.cast("decimal(20,0)")

    def cut(left: Column, k: Column) -> Column:
        right = F.get(F.reverse("tails"), k)
        score = F.call_function("div", exact(F.col("n")) * 2_000_000, exact(left) + exact(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    columns = ["lang", "text", "n", "heads", "tails"]
    every = kept[0].select(columns)
    for table in kept[1:]:
        every = every.unionByName(table.select(columns))
    scored = every.select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), F.array_min(F.transform("heads", cut)).alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
