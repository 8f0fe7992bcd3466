"""Near-duplicate groups of documents by b-bit MinHash.

1. Every document gets the minima of 128 hash functions over its five-word
   shingles.  Five minima at a time form a band key; of each minimum only two
   bits are kept, packed into 32 bytes.
2. Documents with equal shingle sets are one node, named by the smallest id.
3. Nodes that share a band key are candidates.  Counting equal bits of their
   packed signatures, corrected for the quarter of the values that agree by
   chance, estimates their similarity.  Pairs clearly below the threshold are
   dropped, the rest joins nodes into candidate clusters.
4. Inside a cluster, the full shingle sets decide which documents are linked.

A pair at the threshold shares no band with probability 4e-7, and its estimate
is refused with probability 3e-7.  Large buckets and clusters are cut into
blocks, and every pair of blocks is a group of its own, so no task holds an
unbounded group; no pairs are written out, only what connects the members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.graphs import components, join_roots
from eventflow.llm.shingles import mix, shingle_hashes
from eventflow.llm.tables import stored

HASHES, BAND, KEPT_BITS = 128, 5, 2
BANDS = HASHES // BAND
#: Estimates may fall this many standard deviations below the threshold.
MARGIN = 5.0
#: Most members of a block of a bucket or cluster, and most shingles of a cluster's block.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 200_000

_random = np.random.default_rng(128)
_HASH = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_BAND = _random.integers(1, 1 << 63, (BANDS, BAND), dtype=np.uint64) | np.uint64(1)
_BAND = _random.integers(1, 1 << 63, BANDS, dtype=np.uint64)
_LOW_BITS = np.uint64(0x5555555555555555)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, n_shingles, digest, signature, bands)."""
    for batch in batches:
        for first, hashes, borders in shingle_hashes(batch.column(1)):
            rows = len(borders) - 1
            sizes, digests = np.zeros(rows, np.int64), [None] * rows
            full = np.flatnonzero(np.diff(borders))
            for i in full:
                own = np.unique(hashes[borders[i]:borders[i + 1]])
                sizes[i], digests[i] = len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            minima = np.zeros((HASHES, rows), np.uint64)
            if len(full):
                product = np.empty_like(hashes)
                for k in range(HASHES):
                    np.multiply(hashes, _HASH[k], out=product)
                    minima[k, full] = np.minimum.reduceat(product, borders[full])
            kept = (minima >> np.uint64(40)) & np.uint64(3)
            shifts = (np.arange(HASHES, dtype=np.uint64) % np.uint64(32)) * np.uint64(KEPT_BITS)
            packed = np.bitwise_or.reduce((kept << shifts[:, None]).reshape(4, 32, rows), axis=1).T.copy()
            bands = (minima[:BANDS * BAND].reshape(BANDS, BAND, rows) * _IN_BAND[:, :, None]).sum(axis=1, dtype=np.uint64)
            bands = mix(bands + _BAND[:, None]).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, rows).cast(pa.int64()),
                pa.array(sizes),
                pa.array(digests, pa.binary()),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), rows, [None, pa.py_buffer(packed)]).cast(pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, (rows + 1) * BANDS, BANDS, dtype=np.int32)), pa.array(bands.ravel())),
            ], names=["doc_id", "n_shingles", "digest", "signature", "bands"])


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cut batches sorted by their first ``keys`` columns so that no group is split.

    Yields a table with the number of each row's group.
    """
    def numbers(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        for k in range(keys):
            column = table.column(k).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.cumsum(new)

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        if len(rest):
            group = numbers(rest)
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield rest.slice(0, last), group[:last]
                rest = rest.slice(last)
    if rest is not None and len(rest):
        yield rest, numbers(rest)


def _emit(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    below = np.flatnonzero(ids[root] < ids)
    return pa.RecordBatch.from_arrays([pa.array(ids[below]), pa.array(ids[root[below]])], names=["node", "parent"])


def _alike(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Connect the members of each bucket whose signatures agree in enough places.

    Rows come sorted by (bucket, low, high, node).
    """
    chance = 1 / (1 << KEPT_BITS)
    agree = chance + (1 - chance) * least
    most_different = HASHES * (1 - agree + MARGIN * np.sqrt(agree * (1 - agree) / HASHES))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in _whole_groups(batches, 3):
            ids = table.column("node").to_numpy()
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(-1, 4)
            root = np.arange(len(ids))
            rows, ahead = root, 1
            # Compare each row with the first after it, the second, and so on, as far as groups reach.
            while len(rows := rows[rows + ahead < len(ids)]) and len(rows := rows[group[rows + ahead] == group[rows]]):
                different = signature[rows] ^ signature[rows + ahead]
                different = np.bitwise_count((different | different >> np.uint64(1)) & _LOW_BITS).sum(axis=1)
                near = rows[different <= most_different]
                root = join_roots(root, near, near + ahead)
                ahead += 1
            yield _emit(ids, root)

    return connect


def _linked(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Connect the documents of each cluster whose full shingle sets overlap enough.

    Rows come sorted by (cluster, low, high, node).
    """
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in _whole_groups(batches, 3):
            borders = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                part = table.slice(start, end - start)
                ids = part.column("node").to_numpy()
                sets = []
                for _, hashes, cuts in shingle_hashes(part.column("text").combine_chunks()):
                    sets += [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                a, b = np.nonzero(np.triu(overlapping(sets, percent), 1))
                yield _emit(ids, join_roots(np.arange(len(ids)), a, b))

    return connect


def overlapping(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    column = (np.cumsum(shared) - 1)[value]
    keep = shared[value]
    order = np.argsort(column[keep], kind="stable")
    owner, column = owner[keep][order], column[keep][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _in_blocks(members: DataFrame, key: str, blocks: str) -> DataFrame:
    """One row for every pair of blocks that a member takes part in, those pairs together and sorted."""
    own = F.pmod(F.xxhash64("node"), F.col(blocks))
    return (members.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "node"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked, directly or through others, by similar texts.

    Two documents are linked if the sets of their five-word shingles (A-Z
    taken as a-z) have 100 * intersection >= percent * union.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.

    Returns for each row of ``docs``: doc_id, n_shingles (size of the set),
    component_id (smallest id of the group) and kept (whether the document is
    the one that stands for its group).  A text without words, null or empty,
    has no shingle and is a group of its own.  Rows that repeat an id keep it
    and share its group.  A row without an id is kept only if no document of its
    group has one; its component_id is then null.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _sign, "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"), "signatures")
    nodes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes, "equal-sets")
    signatures = signed.join(nodes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"])

    banded = signatures.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").count().where("count > 1")
    members = (banded.join(shared, "bucket").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS))
               .join(signatures.select(F.col("doc_id").alias("node"), "signature"), "node"))
    grouped = _in_blocks(members, "bucket", "blocks").select("bucket", "low", "high", "node", "signature")
    clusters = components(grouped.mapInArrow(_alike(percent / 100), "node long, parent long"))

    member = clusters.select("node", F.col("parent").alias("cluster"))
    member = member.unionByName(clusters.select(F.col("parent").alias("node"), F.col("parent").alias("cluster")).distinct())
    member = member.join(signed.select(F.col("doc_id").alias("node"), "n_shingles").dropDuplicates(["node"]), "node")
    sizes = member.groupBy("cluster").agg(F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_ROWS)).alias("blocks"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    texts = member.join(sizes, "cluster").select("node", "cluster", "blocks").join(texts, "node")
    grouped = _in_blocks(texts, "cluster", "blocks").select("cluster", "low", "high", "node", "text")
    groups = components(grouped.mapInArrow(_linked(percent), "node long, parent long"))

    named = nodes.join(groups, "node", "left").select("digest", F.coalesce("parent", "node").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (found.withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))
