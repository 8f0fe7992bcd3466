"""Ordered folds per key.

``reset_fold`` and ``reset_fold_history`` compute the fold in which an update
either adds an amount to the state or replaces it (an inventory with
increments, decrements and replacements).  Such updates compose, which lets
the fold run as aggregations and bounded sorted windows instead of one
sequential pass per key.  ``fold_by_key`` runs any user fold, streaming each
key's rows through bounded batches, optionally in two levels (chunk
summaries, then the summaries of a key) so that a hot key is split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.joins import current_join

DEFAULT_CHUNK_OFFSETS = 1 << 20


def reset_fold(df: DataFrame, *, key: str, resets: str, amount: str,
               order: Sequence[str] = ("partition", "offset"),
               state_name: str = "count", copies_of: Sequence[str] | None = None) -> DataFrame:
    """Final state per key of the fold ``state = amount if resets else state + amount``
    applied in ``order`` from 0.

    Two aggregations: the last replacing update per key, then the sum of the
    amounts after it.  The first result has one row per key and reaches the
    second pass by a size-checked broadcast, so the update rows are never
    shuffled by key.  With ``copies_of`` (the record id columns), ``df`` may
    hold repeated copies of a record: the last replacement does not depend on
    copies, so only the updates after it are deduplicated.
    """
    pos = F.struct(*[F.col(c) for c in order])
    last = (df.groupBy(key)
            .agg(F.max_by(F.struct(pos.alias("p"), F.col(amount).alias("a")),
                          F.when(F.col(resets), pos)).alias("_last")))
    cols = list(dict.fromkeys([key, *order, *(copies_of or ()), resets, amount]))
    joined = current_join(df.select(*cols), last, on=key, how="inner")
    tail = joined.where(F.col("_last").isNull() | (pos > F.col("_last.p")))
    if copies_of:
        tail = tail.dropDuplicates(list(copies_of))
    after = tail.groupBy(key).agg(F.sum(F.col(amount).cast("bigint")).alias("_after"))
    return (last.join(after, on=key, how="left")
            .select(key, (F.coalesce(F.col("_last.a").cast("bigint"), F.lit(0))
                          + F.coalesce(F.col("_after"), F.lit(0))).alias(state_name)))


def reset_fold_history(df: DataFrame, *, key: str, resets: str, amount: str,
                       partition: str = "partition", offset: str = "offset",
                       state_name: str = "count",
                       chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Every row with the state right after it (the changelog of ``reset_fold``).

    Rows are cut into chunks of ``chunk_offsets`` consecutive offsets of a
    partition.  Per (key, chunk), two aggregations give the chunk's effect
    (does it replace the state, and what it adds or sets); a window over those
    small summaries gives the state at each chunk's start, which enters the
    chunk's sorted window as a first, replacing row.
    """
    cols = df.columns
    chunk = F.floor(F.col(offset) / F.lit(chunk_offsets))
    keyed = df.withColumn("_c", chunk)
    ck = [key, partition, "_c"]
    last = (keyed.groupBy(*ck)
            .agg(F.max_by(F.struct(F.col(offset).alias("o"), F.col(amount).alias("a")),
                          F.when(F.col(resets), F.col(offset))).alias("_last")))
    joined = current_join(keyed.select(*ck, offset, amount), last, on=ck, how="inner")
    after = (joined.where(F.col("_last").isNull() | (F.col(offset) > F.col("_last.o")))
             .groupBy(*ck).agg(F.sum(F.col(amount).cast("bigint")).alias("_after")))
    effect = (last.join(after, on=ck, how="left")
              .select(*ck, F.col("_last").isNotNull().alias("_sets"),
                      (F.coalesce(F.col("_last.a").cast("bigint"), F.lit(0))
                       + F.coalesce(F.col("_after"), F.lit(0))).alias("_b")))
    before = Window.partitionBy(key).orderBy(partition, "_c").rowsBetween(Window.unboundedPreceding, -1)
    effect = effect.withColumn("_cum", F.sum("_b").over(before))
    carry = (effect
             .withColumn("_reset_cum", F.last(F.when(F.col("_sets"), F.coalesce(F.col("_cum"), F.lit(0))),
                                              ignorenulls=True).over(before))
             .where(F.col("_cum").isNotNull())
             .select(*ck, F.lit(0).alias("_row"), F.lit(True).alias("_r"),
                     (F.col("_cum") - F.coalesce(F.col("_reset_cum"), F.lit(0))).alias("_a"),
                     F.lit(None).cast("bigint").alias("_o"),
                     F.lit(None).cast(df.select(F.struct(*cols).alias("x")).schema["x"].dataType).alias("_l")))
    rows = keyed.select(*ck, F.lit(1).alias("_row"), F.col(resets).alias("_r"),
                        F.col(amount).cast("bigint").alias("_a"), F.col(offset).alias("_o"),
                        F.struct(*cols).alias("_l"))
    w = (Window.partitionBy(*ck).orderBy("_row", "_o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    added = F.sum(F.when(~F.col("_r"), F.col("_a")).otherwise(F.lit(0))).over(w)
    out = rows.unionByName(carry).withColumn("_s", added)
    out = (out.withColumn("_ra", F.last(F.when(F.col("_r"), F.col("_a")), ignorenulls=True).over(w))
              .withColumn("_rs", F.last(F.when(F.col("_r"), F.col("_s")), ignorenulls=True).over(w)))
    state = F.when(F.col("_ra").isNull(), F.col("_s")).otherwise(F.col("_ra") + F.col("_s") - F.col("_rs"))
    return (out.where(F.col("_row") == 1)
            .select(*[F.col("_l")[c].alias(c) for c in cols], state.alias(state_name)))


def reset_step(state: int, resets: np.ndarray, amounts: np.ndarray) -> int:
    """Apply ordered updates to ``state``: a replacing update sets the state to
    its amount, any other adds its amount."""
    where = np.flatnonzero(resets)
    if len(where):
        last = where[-1]
        return int(amounts[last] + amounts[last + 1:].sum())
    return int(state + amounts.sum())


@dataclass(frozen=True)
class ChunkSummary:
    """How to fold a key's rows in independent chunks.

    ``step(summary, rows)`` folds consecutive, ordered rows of one chunk into
    a summary dict, starting from ``init``; ``schema`` declares the summary's
    fields as a DDL string.  The summaries of a key must be enough to continue
    the fold: the fold's own ``step`` then receives them, in chunk order, in
    place of the rows.
    """

    init: dict
    step: Callable[[dict, pd.DataFrame], dict]
    schema: str


def _key_runs(keys: Sequence[str], init, step, finish) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function folding runs of equal ``keys`` of input
    sorted by them; one output row per run, emitted in batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, out = None, None, []
        for batch in batches:
            if batch.empty:
                continue
            cols = [batch[k].to_numpy() for k in keys]
            change = np.zeros(len(batch) - 1, dtype=bool)
            for c in cols:
                change |= c[1:] != c[:-1]
            bounds = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                k = tuple(c[lo] for c in cols)
                if current is None or k != current:
                    if current is not None:
                        out.append(finish(current, state))
                    current, state = k, init
                state = step(state, batch.iloc[lo:hi])
            if len(out) >= 10_000:
                yield pd.DataFrame(out)
                out = []
        if current is not None:
            out.append(finish(current, state))
        if out:
            yield pd.DataFrame(out)

    return run


def fold_by_key(df: DataFrame, *, key: str, order: Sequence[str], init,
                step: Callable[[object, pd.DataFrame], object],
                output_schema: str,
                finish: Callable[[object, object], dict] | None = None,
                chunks: ChunkSummary | None = None,
                chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Apply a user fold per key in ``order`` and return the final state per key.

    ``step(state, rows)`` receives consecutive, ordered slices of one key's
    rows as a pandas DataFrame and returns the new state; ``finish(key,
    state)`` turns the final state into an output row (by default
    ``{key: key, "state": state}``).  Rows are hash-partitioned by key and
    sorted within partitions, then streamed through ``mapInPandas`` in Arrow
    batches, so memory stays bounded by the batch size however many rows a
    key has.

    Without ``chunks`` each key is folded by one task, so a key holding a
    large share of the rows is a long task.  With ``chunks`` (and ``order``
    being a partition column then an offset column) the fold has two levels:
    every chunk of ``chunk_offsets`` consecutive offsets of a partition is
    summarized by its own task, in parallel, and each key then folds only its
    summaries, one per chunk, in order.
    """
    finish = finish or (lambda k, s: {key: k, "state": s})
    rows = df.where(F.col(key).isNotNull())
    if chunks is None:
        return (rows.repartition(key)
                .sortWithinPartitions(key, *order)
                .mapInPandas(_key_runs([key], init, step, lambda k, s: finish(k[0], s)), output_schema))
    if len(order) != 2:
        raise ValueError("a chunked fold orders by a partition column and an offset column")
    partition, offset = order
    ck = [key, partition, "_chunk"]
    chunked = rows.withColumn("_chunk", F.floor(F.col(offset) / F.lit(chunk_offsets)))
    key_type = chunked.schema[key].dataType.simpleString()
    part_type = chunked.schema[partition].dataType.simpleString()
    summaries = (chunked.repartition(*ck)
                 .sortWithinPartitions(*ck, offset)
                 .mapInPandas(_key_runs(ck, chunks.init, chunks.step,
                                        lambda k, s: {key: k[0], partition: k[1], "_chunk": k[2], **s}),
                              f"`{key}` {key_type}, `{partition}` {part_type}, _chunk bigint, {chunks.schema}"))
    return (summaries.repartition(key)
            .sortWithinPartitions(key, partition, "_chunk")
            .mapInPandas(_key_runs([key], init, step, lambda k, s: finish(k[0], s)), output_schema))
