"""Time windows and running totals.

Tumbling and hopping windows are epoch-aligned (``start <= ts < end``).
Running totals are computed per (key, time bucket) with the sum of the
earlier buckets carried in (in two levels), so no key ever needs to sit in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 1
DEFAULT_SPAN_SECONDS = 3600


def window_counts(df: DataFrame, *, time: str, size: str, keys: Sequence[str | Column],
                  slide: str | None = None, count_name: str = "count") -> DataFrame:
    """Rows per (window, keys); window bounds as ``start`` and ``end``.

    Works unchanged on a stream (add a watermark upstream to bound state).
    """
    win = F.window(F.col(time), size, slide) if slide else F.window(F.col(time), size)
    return (df.groupBy(win.alias("_w"), *keys)
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(*[k if isinstance(k, str) else k for k in keys], count_name,
                    F.col("_w.start").alias("start"), F.col("_w.end").alias("end")))


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def running_sum(df: DataFrame, *, key: str, time: str, order: Sequence[str], value: str,
                total_name: str = "total", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                span_seconds: int = DEFAULT_SPAN_SECONDS) -> DataFrame:
    """Each row with the sum of ``value`` over its key's rows up to and
    including it, in (time, *order) order.

    Time is cut into buckets of ``bucket_seconds`` grouped in spans of
    ``span_seconds``.  Per-(key, bucket) and per-(key, span) sums are small
    partial aggregates; the total before each bucket is carried in two
    levels (span to span within a key, then bucket to bucket within a span)
    and enters the bucket's own sorted window as a first row.  Every window
    sorts a bounded number of rows however many rows one key has.  Rows
    with a null key or value must be removed beforehand.
    """
    if span_seconds % bucket_seconds:
        raise ValueError("span_seconds must be a whole number of buckets")
    span_buckets = span_seconds // bucket_seconds
    cols = df.columns
    b = _bucket(F.col(time), bucket_seconds)
    sums = (df.groupBy(F.col(key).alias("_k"), b.alias("_b")).agg(F.sum(value).cast("bigint").alias("_sum"))
            .withColumn("_s", F.floor(F.col("_b") / F.lit(span_buckets))))
    spans = sums.groupBy("_k", "_s").agg(F.sum("_sum").alias("_span_sum"))
    earlier_spans = Window.partitionBy("_k").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    into_span = spans.select("_k", "_s", F.coalesce(F.sum("_span_sum").over(earlier_spans),
                                                    F.lit(0).cast("bigint")).alias("_into_span"))
    earlier_buckets = Window.partitionBy("_k", "_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (sums.join(into_span, on=["_k", "_s"])
             .select("_k", "_b", F.lit(0).alias("_row"),
                     (F.col("_into_span") + F.coalesce(F.sum("_sum").over(earlier_buckets),
                                                       F.lit(0).cast("bigint"))).alias("_v"),
                     F.lit(None).cast(df.select(F.struct(*cols).alias("r")).schema["r"].dataType).alias("_l"))
             .where(F.col("_v") != 0))
    rows = df.select(F.col(key).alias("_k"), b.alias("_b"), F.lit(1).alias("_row"),
                     F.col(value).cast("bigint").alias("_v"), F.struct(*cols).alias("_l"))
    w = (Window.partitionBy("_k", "_b")
         .orderBy("_row", F.col("_l")[time], *[F.col("_l")[c] for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.unionByName(carry)
            .withColumn(total_name, F.sum("_v").over(w))
            .where(F.col("_row") == 1)
            .select(*[F.col("_l")[c].alias(c) for c in cols], total_name))


def prior_max(df: DataFrame, *, group: str, order: str, value: str, name: str,
              chunk: int = 1 << 20) -> DataFrame:
    """Each row with the largest ``value`` among rows of its ``group`` that
    have a smaller ``order`` (null for the first row of a group).

    The order axis is cut into chunks of ``chunk`` values: per-(group, chunk)
    maxima are a small partial aggregate, a window over them carries the
    maximum of earlier chunks into each chunk's own sorted window.  ``order``
    must be unique within a group (deduplicate first).
    """
    cols = df.columns
    c = F.floor(F.col(order) / F.lit(chunk))
    row_type = df.select(F.struct(*cols).alias("r")).schema["r"].dataType
    maxima = df.groupBy(F.col(group).alias("_g"), c.alias("_c")).agg(F.max(value).alias("_m"))
    before = Window.partitionBy("_g").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = (maxima.withColumn("_v", F.max("_m").over(before)).where(F.col("_v").isNotNull())
             .select("_g", "_c", F.lit(0).alias("_row"), F.lit(None).cast("bigint").alias("_o"), "_v",
                     F.lit(None).cast(row_type).alias("_l")))
    rows = df.select(F.col(group).alias("_g"), c.alias("_c"), F.lit(1).alias("_row"),
                     F.col(order).cast("bigint").alias("_o"), F.col(value).alias("_v"),
                     F.struct(*cols).alias("_l"))
    w = Window.partitionBy("_g", "_c").orderBy("_row", "_o").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.unionByName(carry.select(*rows.columns))
            .withColumn(name, F.max("_v").over(w))
            .where(F.col("_row") == 1)
            .select(*[F.col("_l")[x].alias(x) for x in cols], name))
