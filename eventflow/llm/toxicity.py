"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary documents.

An expression is a word; the models count in how many documents of their
class it occurs.  Each takes DISCOUNT off every count and spreads what it gains
over all words, by the number of documents of either class that have them.  So
both give a word that is rare in their class its shared probability, and the
ratio of the two is that of an unseen word.

A document is compared by the mean log ratio of its words and by how far its most
telling words stand out, for its length.  A logistic regression turns these
figures into a score.  It is fitted on figures that come from models which have not
seen the document.

Every word is counted under its full 64-bit hash, in tables that grow with the corpus
and are only joined by shuffle.  Texts are read once and become blocks: the distinct
words of about BLOCK_BYTES of text, and for each document the places of its words among
them.  A block asks for each of its words once, so a word that all documents have
makes one row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.shingles import BYTES, in_runs, word_hashes
from eventflow.llm.tables import stored

#: Text of a block; each document counts as DOCUMENT_BYTES more, so that empty ones fill a block too.
BLOCK_BYTES, DOCUMENT_BYTES = 1 << 24, 64
#: Places are written once and shuffled twice, so they are compressed more thoroughly than by default.
PLACES_LEVEL = 9
DISCOUNT = 2.5
#: Each example is scored by models of the other parts.
PARTS = 3
#: An example's kind is 2 * part + toxic.
KINDS = 2 * PARTS
#: At most about so many examples fit the logistic regression; the models count all.
MOST_FITTED = 20_000
#: A word with a larger log ratio counts as telling.
TELLING = 2.0

# Bytes of letters; digits, punctuation and white space stand between words.
_LETTERS = BYTES.copy()
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 0


BLOCKS = "block long, doc_ids array<long>, sizes array<int>, words array<long>, places binary"


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block(number: int, doc_ids: list[pa.Array], found: list[np.ndarray]) -> pa.RecordBatch:
    words, places = np.unique(np.concatenate(found), return_inverse=True)
    # Frequent words come first and a document's places ascend, so the steps between them are small and compress well byte by byte.
    sizes = np.array([len(f) for f in found], np.int32)
    order = np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    places = np.sort(np.repeat(np.arange(len(sizes)), sizes) << 32 | rank[places]).astype("<u4")
    steps = np.diff(places, prepend=np.zeros(1, "<u4")).view(np.uint8).reshape(-1, 4).T.tobytes()
    columns = [pa.array([TaskContext.get().partitionId() << 32 | number]), _one_list(pa.concat_arrays(doc_ids)), _one_list(pa.array(sizes)),
               _one_list(pa.array(words[order].view(np.int64))), pa.array([pa.Codec("zstd", PLACES_LEVEL).compress(steps, asbytes=True)], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["block", "doc_ids", "sizes", "words", "places"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to BLOCKS."""
    number, size, doc_ids, found = 0, 0, [], []
    for batch in batches:
        for first, data, cuts in in_runs(batch.column(1)):
            hashes, borders = word_hashes(data, cuts, _LETTERS)
            found += [np.unique(hashes[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]
            doc_ids.append(batch.column(0).slice(first, len(cuts) - 1))
            size += len(data) + DOCUMENT_BYTES * (len(cuts) - 1)
            if size >= BLOCK_BYTES:
                yield _block(number, doc_ids, found)
                number, size, doc_ids, found = number + 1, 0, [], []
    if found:
        yield _block(number, doc_ids, found)


def _places(sizes: pa.ListScalar, places: pa.BinaryScalar) -> list[np.ndarray]:
    """For each document of a block, the places of its words."""
    borders = np.cumsum(sizes.values.to_numpy(), dtype=np.int64)
    steps = pa.decompress(places.as_py(), 4 * int(borders[-1]), "zstd", asbytes=True)
    steps = np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.split(np.cumsum(steps, dtype=np.uint32), borders[:-1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(sizes, places, words, labels) to the words of a block's examples, with the number of examples of each kind that have them."""
    for batch in batches:
        for sizes, places, words, labels in zip(*batch.columns, strict=True):
            documents = _places(sizes, places)
            counts = np.zeros((KINDS, len(words.values)), np.int32)
            for label in labels.values.to_numpy():
                counts[label % KINDS, documents[label // KINDS]] += 1
            seen = np.flatnonzero(counts.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(words.values.to_numpy()[seen]), *(pa.array(c[seen]) for c in counts)],
                                             names=["word", *(f"kind{k}" for k in range(KINDS))])


def _asked(blocks: DataFrame) -> DataFrame:
    """(block, word, at): a row for each word of each block, with its place.

    In this order, shuffled rows compress better, since the zeros of ``at`` meet the equal start of the next row.
    """
    # A mere change of order would be optimized away.
    return blocks.select("block", F.posexplode("words").alias("at", "word")).select("block", "word", F.col("at").cast("long").alias("at"))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """(word, ratio0, ratio1, ...): log P(word | toxic) - log P(word | ordinary), less that of an unseen word.

    Model 0 knows all examples, and model ``i`` those outside part ``i - 1``.
    Words whose counts are discounted away in both classes are left out; their ratio is 0.
    """
    models = [[sum(F.col(f"kind{2 * part + toxic}") for part in range(PARTS) if part != left_out) for toxic in (0, 1)] for left_out in range(-1, PARTS)]
    sums = counts.agg(*(F.coalesce(F.sum(c).cast("double"), F.lit(0.0)) for model in models for n in model for c in (n, F.least(n, F.lit(DISCOUNT))))).first()

    def ratio(model: list[Column], ordinary: float, ordinary_gain: float, toxic: float, toxic_gain: float) -> Column:
        if not ordinary or not toxic:
            return F.lit(0.0)
        shared = (model[0] + model[1]) / (ordinary + toxic)
        p = [F.greatest(n - DISCOUNT, F.lit(0.0)) / total / shared + gain / total
             for n, total, gain in zip(model, (ordinary, toxic), (ordinary_gain, toxic_gain), strict=True)]
        unseen = float(np.log(toxic_gain / toxic) - np.log(ordinary_gain / ordinary))
        return F.when(F.greatest(*model) > DISCOUNT, F.log(p[1] / p[0]) - unseen).otherwise(0.0)

    ratios = [ratio(model, *sums[4 * i:4 * i + 4]).cast("float").alias(f"ratio{i}") for i, model in enumerate(models)]
    return counts.where(F.greatest(*models[0]) > DISCOUNT).select("word", *ratios)


def figures(ratios: np.ndarray) -> list[float]:
    """What the score of a document depends on, from the log ratios of its distinct words."""
    n = max(len(ratios), 1)
    top = np.sort(ratios)[::-1][:10]
    gains = np.maximum(ratios, 0).sum()
    return [ratios.sum() / n, top[:1].sum(), top[:3].sum() / 3, top.sum() / 10, ratios.sum() / n ** 0.5, np.log1p(n),
            gains / n ** 0.5, (ratios > TELLING).sum() / n ** 0.5, gains / n]


N_FIGURES = len(figures(np.zeros(0)))


def fitted(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights and intercept of a logistic regression on the columns of ``x``, by Newton's method."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (p - y) + ridge * weights)
    return np.append(weights[:-1] / scale, weights[-1] - (weights[:-1] / scale * mean).sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_ids, sizes, places, n_words, known, chosen) to (doc_id, kind, figures).

    Each document has a row without a kind, by the model of all examples, and each
    chosen example one with its kind, by the model that hasn't seen it.
    """
    for batch in batches:
        for doc_ids, sizes, places, n_words, known, chosen in zip(*batch.columns, strict=True):
            documents, ratios = _places(sizes, places), np.zeros((PARTS + 1, n_words.as_py()), np.float32)
            if known.is_valid:
                at, *columns = known.values.flatten()
                ratios[:, at.to_numpy()] = [c.to_numpy() for c in columns]
            chosen = chosen.values.to_numpy() if chosen.is_valid else np.zeros(0, np.int32)
            found = [figures(ratios[0][d]) for d in documents]
            found += [figures(ratios[1 + label % KINDS // 2][documents[label // KINDS]]) for label in chosen]
            ids = pa.concat_arrays([doc_ids.values, pa.nulls(len(chosen), pa.int64())])
            kinds = pa.concat_arrays([pa.nulls(len(documents), pa.int32()), pa.array(chosen % KINDS, pa.int32())])
            borders = pa.array(np.arange(0, (len(found) + 1) * N_FIGURES, N_FIGURES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([ids, kinds, pa.ListArray.from_arrays(borders, pa.array(np.ravel(found)))], names=["doc_id", "kind", "figures"])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score, from 0 to 1, of every row of ``docs``; higher is likelier toxic.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (0 or
    1); other columns are ignored.  The documents with a label are the examples.
    Nothing but the text decides a score.  Null texts count as empty; a label that
    isn't 0 or 1 is left out, and one that is repeated counts once.  If one class has no
    example, every score is the share of toxic examples, or 0 without any.  Rows that
    repeat an id are treated alike; those without one have no label.
    """
    blocks = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_blocks, BLOCKS), "word-blocks")
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).distinct()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    examples = (blocks.select("block", F.posexplode("doc_ids").alias("at", "doc_id")).join(labels.hint("merge"), "doc_id")
                .select("block", "doc_id", "toxic", (F.col("at") * KINDS + 2 * part + F.col("toxic")).alias("label")))
    examples = stored(examples, "examples")
    classes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(float(1 in classes)).alias("score"))

    counts = (blocks.join(examples.groupBy("block").agg(F.collect_list("label").alias("labels")).hint("merge"), "block").select("sizes", "places", "words", "labels")
              .mapInArrow(_count, ", ".join(["word long", *(f"kind{k} int" for k in range(KINDS))])))
    counts = stored(counts.groupBy("word").agg(*(F.sum(f"kind{k}").alias(f"kind{k}") for k in range(KINDS))), "word-counts")
    known = (_asked(blocks).join(_log_ratios(counts).hint("merge"), "word")
             .groupBy("block").agg(F.collect_list(F.struct("at", *(f"ratio{i}" for i in range(PARTS + 1)))).alias("known")))

    share = min(1.0, MOST_FITTED / sum(classes.values()))
    chosen = examples.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20))
    chosen = chosen.groupBy("block").agg(F.collect_list("label").alias("chosen"))
    measured = (blocks.select("block", "doc_ids", "sizes", "places", F.size("words").alias("n_words"))
                .join(known.hint("merge"), "block", "left").join(chosen.hint("merge"), "block", "left").drop("block"))
    measured = stored(measured.mapInArrow(_measure, "doc_id long, kind int, figures array<double>"), "figures")
    sample = measured.where("kind is not null").select("kind", "figures").toPandas()
    weights = fitted(np.stack(sample["figures"].to_list()), sample["kind"].to_numpy() % 2) if len(sample) else np.zeros(N_FIGURES + 1)
    terms = [F.get("figures", F.lit(i)) * float(w) for i, w in enumerate(weights[:-1])]
    return measured.where("kind is null").select("doc_id", (1 / (1 + F.exp(-(sum(terms) + float(weights[-1]))))).alias("score"))
