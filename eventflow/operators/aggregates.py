"""Grouped aggregations: latest value per key, counts, ordered text folds, top-k.

All of them aggregate partially before the shuffle, so a hot key costs one
partial row per map task rather than all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_OFFSETS = 1 << 20


def latest_by_key(df: DataFrame, *, key: str, order: Sequence[str], values: Sequence[str],
                  tombstone: str | None = None) -> DataFrame:
    """The latest row per key by ``order``, as a table.

    With ``tombstone`` set, a latest row whose ``tombstone`` column is null
    deletes the key (a compacted changelog); without it, nulls are kept as
    values.  Rows with a null key are ignored.  Output: key, values, order.
    """
    rank = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in dict.fromkeys([*values, *order])])
    latest = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.max_by(payload, rank).alias("_r"))
              .select(key, "_r.*"))
    if tombstone is not None:
        latest = latest.where(F.col(tombstone).isNotNull())
    return latest


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Number of rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def ordered_concat(df: DataFrame, *, key: str, value: str, partition: str = "partition",
                   offset: str = "offset", chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
                   text_name: str = "snapshot", count_name: str = "events") -> DataFrame:
    """Concatenate ``value`` per key in (partition, offset) order, no separator.

    Two levels keep each sort bounded: first within chunks of
    ``chunk_offsets`` consecutive offsets of one partition, then the chunk
    texts of a key in chunk order.  The chunk level collects a set of
    (offset, value), which also drops repeated copies of a record without a
    shuffle of its own.  Null values must be removed beforehand.
    """
    chunk = F.floor(F.col(offset) / F.lit(chunk_offsets)).alias("_chunk")
    pieces = (df.groupBy(key, partition, chunk)
              .agg(F.array_sort(F.collect_set(F.struct(F.col(offset).alias("o"), F.col(value).alias("v"))))
                   .alias("_items"))
              .select(key, partition, "_chunk",
                      F.array_join(F.transform("_items", lambda x: x["v"]), "").alias("_text"),
                      F.size("_items").alias("_n")))
    return (pieces.groupBy(key)
            .agg(F.expr(f"listagg(_text, '') WITHIN GROUP (ORDER BY `{partition}`, _chunk)").alias(text_name),
                 F.sum("_n").cast("bigint").alias(count_name)))


def top_k(df: DataFrame, *, k: int, order: Sequence, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    Planned as a take-ordered: each task keeps its own top ``k`` and only
    those meet in the final merge; the rank is numbered over those ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
