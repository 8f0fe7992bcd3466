"""Token ids of a corpus in compressed blocks that single documents can be read from.

A store is a Parquet folder with one row for each block of about a million
ids.  Inside a block, pairs of symbols that are frequent are replaced by a new
symbol, and again in the result, as in Re-Pair grammar compression; each round
replaces all pairs that are frequent enough instead of one.  No symbol spans two
documents, so a document is a range of a block's symbols.  Columns:

part, block     order of the blocks: documents ascend by id over both
doc_ids         the documents' ids, as an array
symbol_starts   where each document's symbols start, and the end of the last
token_starts    the same in ids
base            the first new symbol; smaller ones are token ids
rules           the two symbols that each new symbol stands for, unsigned 32-bit
lengths         how many ids each new symbol expands to, unsigned 32-bit
symbols         the compressed block, unsigned 16-bit or, beyond that range, 32-bit
wide            whether ``symbols`` has 32 bits
All integers are little-endian.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.tokens import END_ID, ID, encoded

BLOCK_IDS = 1 << 20
ROUNDS = 6
#: A pair is replaced if it occurs at least so often in a block, and a round must save this share to be followed by another.
FEWEST_USES, LEAST_SAVED = 16, 0.02
#: New symbols of a block; with up to 50,000 token ids, all symbols fit into 16 bits.
MOST_RULES = 15_000

STORE = ("part long, block long, n_tokens long, doc_ids array<long>, symbol_starts array<long>, token_starts array<long>, "
         "base long, rules binary, lengths binary, symbols binary, wide boolean")


def _in_order(pairs: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs, all smaller than ``below``, in ascending order, and the place of each. Overwrites ``pairs``."""
    bits = len(pairs).bit_length()
    if below.bit_length() + bits > 63:
        places = np.argsort(pairs, kind="stable")
        return pairs[places], places
    pairs <<= bits
    pairs |= np.arange(len(pairs))
    pairs.sort()
    places = (pairs & ((1 << bits) - 1)).astype(np.int32)
    pairs >>= bits
    return pairs, places


def compress(ids: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules): new symbol ``base + i`` stands for the two symbols ``rules[i]``."""
    symbols, rules, span = ids.astype(np.int64), np.zeros((0, 2), np.int64), base + MOST_RULES
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] * span
        pairs += symbols[1:]
        # Every document ends with the end id, so no symbol spans two; texts may have that id too.
        ends = symbols == END_ID
        pairs[ends[:-1] | ends[1:]] = -1
        ordered, places = _in_order(pairs, span * span)
        firsts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
        if ordered[0] >= 0:
            firsts = np.append(0, firsts)
        uses = np.diff(firsts, append=len(ordered))
        frequent = np.flatnonzero(uses >= FEWEST_USES)
        if len(frequent) > MOST_RULES - len(rules):
            frequent = np.sort(frequent[np.argsort(-uses[frequent], kind="stable")[:MOST_RULES - len(rules)]])
        chosen = ordered[firsts[frequent]]
        if not len(chosen):
            break
        # The new symbol that begins at each place, or 0.
        new = np.zeros(len(firsts), np.int32)
        new[frequent] = base + len(rules) + np.arange(len(chosen))
        begins = np.zeros(len(pairs), np.int32)
        begins[places[firsts[0]:]] = np.repeat(new, uses)
        here = np.flatnonzero(begins)
        # Of overlapping matches in a row, every other one is replaced.
        at = np.arange(len(here))
        here = here[(at - np.maximum.accumulate(np.where(np.diff(here, prepend=-2) > 1, at, 0))) % 2 == 0]
        symbols[here] = begins[here]
        kept = np.ones(len(symbols), bool)
        kept[here + 1] = False
        symbols = symbols[kept]
        rules = np.concatenate([rules, np.stack(np.divmod(chosen, span), axis=1)])
        if len(here) < LEAST_SAVED * len(pairs):
            break
    return symbols, rules


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each new symbol stands for. Rules refer to earlier rounds only."""
    lengths = np.zeros(len(rules), np.int64)
    while len(open_ := np.flatnonzero(lengths == 0)):
        sides = rules[open_]
        sizes = np.where(sides < base, 1, lengths[np.maximum(sides - base, 0)])
        lengths[open_] = np.where((sizes > 0).all(axis=1), sizes.sum(axis=1), 0)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that a range of symbols stands for."""
    while (new := symbols >= base).any():
        starts = np.cumsum(1 + new) - (1 + new)
        out = np.empty(len(symbols) + int(new.sum()), np.int64)
        sides = rules[symbols[new] - base]
        out[starts[~new]] = symbols[~new]
        out[starts[new]], out[starts[new] + 1] = sides[:, 0], sides[:, 1]
        symbols = out
    return symbols


def expand_block(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """The ids that all symbols of a block stand for, expanding each new symbol once."""
    known = np.append(np.arange(base), expand(np.arange(base, base + len(rules)), rules, base)).astype(ID)
    sizes = np.append(np.ones(base, np.int64), lengths)
    starts, sizes = (np.cumsum(sizes) - sizes)[symbols], sizes[symbols]
    ends = np.cumsum(sizes)
    return known[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def ids_between(block: dict, document: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of one document of a block, expanding only the symbols that hold them."""
    base = block["base"]
    rules = np.frombuffer(block["rules"], ID).astype(np.int64).reshape(-1, 2)
    symbols = _symbols(block)[slice(*block["symbol_starts"][document:document + 2])]
    lengths = np.append(np.frombuffer(block["lengths"], ID).astype(np.int64), 1)
    ends = np.cumsum(lengths[np.where(symbols < base, -1, symbols - base)])
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last], rules, base)[start - before:end - before]


def _symbols(block: dict) -> np.ndarray:
    return np.frombuffer(block["symbols"], ID if block["wide"] else np.dtype("<u2")).astype(np.int64)


def _blocks(vocabulary: str, base: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(STORE))

    def row(number: int, docs: list[int | None], parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), ID)
        symbols, rules = compress(ids, base)
        lengths = expansion_lengths(rules, base)
        ends = np.cumsum(np.append(lengths, 1)[np.where(symbols < base, -1, symbols - base)])
        token_starts = np.cumsum([0, *(len(p) // ID.itemsize for p in parts)])
        wide = bool(base + len(rules) > 1 << 16)
        value = {
            "part": TaskContext.get().partitionId(), "block": number, "n_tokens": len(ids), "doc_ids": docs,
            "symbol_starts": np.searchsorted(ends, token_starts, "right").tolist(), "token_starts": token_starts.tolist(),
            "base": base, "rules": rules.astype(ID).tobytes(), "lengths": lengths.astype(ID).tobytes(),
            "symbols": symbols.astype(ID if wide else np.dtype("<u2")).tobytes(), "wide": wide}
        return pa.RecordBatch.from_pylist([value], schema=schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, docs, parts = 0, 0, [], []
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoded(vocabulary, (t.as_py() for t in batch.column(1))), strict=True):
                docs.append(doc)
                parts.append(ids)
                size += len(ids) // ID.itemsize
                if size >= BLOCK_IDS:
                    yield row(number, docs, parts)
                    number, size, docs, parts = number + 1, 0, [], []
        if docs:
            yield row(number, docs, parts)

    return blocks


def write_token_store(docs: DataFrame, path: str, vocabulary: str, vocabulary_size: int) -> None:
    """Write the ids of all documents, in ascending order of ``doc_id``, as a new store at ``path``.

    ``vocabulary`` is the path of a tokenizer file that every executor can read,
    with ids below ``vocabulary_size``.  ``docs`` needs ``doc_id`` and ``text``; other columns
    are ignored.  A document's ids end with the end id, so a null or empty text
    has one id.  Rows without an id come first, and rows that repeat one are
    ordered by text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(_blocks(vocabulary, vocabulary_size), STORE).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            rules = np.frombuffer(block["rules"], ID).astype(np.int64).reshape(-1, 2)
            ids = expand_block(_symbols(block), rules, np.frombuffer(block["lengths"], ID).astype(np.int64), block["base"])
            starts = np.array(block["token_starts"])
            raw, cuts = ids.tobytes(), (starts * ID.itemsize).tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array(block["doc_ids"], pa.int64()), pa.array(block["before"] + starts[:-1]), pa.array(np.diff(starts)),
                pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: doc_id, start (ids of all documents before it), n_tokens and ids."""
    blocks = spark.read.schema(STORE).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # one row for each writing task
    up_to = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(up_to), F.lit(0)).alias("of_parts"))
    up_to = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(up_to), F.lit(0)).alias("of_blocks"))
              .join(parts, "part").select("part", "block", (F.col("of_parts") + F.col("of_blocks")).alias("before")))
    return blocks.join(before, ["part", "block"]).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")
