"""Sessions and periods of a key over time, worked out per time bucket and joined at the borders.

A key that holds most rows is spread over as many tasks as it has buckets with
data; only a summary of each bucket meets in the key's own window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(time: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000))


def gap_sessions(df: DataFrame, *, key: str, time: str, gap_seconds: int, sums: Mapping[str, Column], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions of each key that end when ``gap_seconds`` pass without a row: key, start, end and the ``sums``."""
    def numbered(rows: DataFrame, within: list[str], start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(start)
        apart = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order)) >= gap_seconds * 1_000_000
        return rows.withColumn("_new", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("_session", F.sum("_new").over(order))

    rows = df.select(key, F.col(time).alias("start"), F.col(time).alias("end"), _bucket(time, bucket_seconds).alias("_bucket"), *(c.alias(n) for n, c in sums.items()))
    for within in ([key, "_bucket"], [key]):
        rows = numbered(rows, within, "start", "end").groupBy(*within, "_session").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), *(F.sum(n).alias(n) for n in sums)).drop("_session")
    return rows.select(key, "start", "end", *sums)


def value_periods(changes: DataFrame, *, key: str, time: str, value: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """From when until when each key had each value: key, value, valid_from, valid_to.

    ``changes`` has at most one row for each key and time, whose null value ends a period.  Successive
    rows with one value form one period, and the last period has no end.
    """
    rows = changes.select(key, F.col(time).alias("valid_from"), value, _bucket(time, bucket_seconds).alias("_bucket"))
    inside, across = Window.partitionBy(key, "_bucket").orderBy("valid_from"), Window.partitionBy(key).orderBy("_bucket")
    # A struct tells a null value from no row before.
    last = rows.groupBy(key, "_bucket").agg(F.max_by(F.struct(value), "valid_from").alias("_last"))
    carried = last.select(key, "_bucket", F.lag("_last").over(across).alias("_carried"))
    before = F.coalesce(F.lag(F.struct(value)).over(inside), "_carried")
    starts = rows.join(carried, [key, "_bucket"]).withColumn("_before", before).where(F.col("_before").isNull() | ~F.col(f"_before.{value}").eqNullSafe(F.col(value)))
    first = starts.groupBy(key, "_bucket").agg(F.min("valid_from").alias("_first"))
    following = first.select(key, "_bucket", F.lead("_first").over(across).alias("_following"))
    ends = starts.join(following, [key, "_bucket"]).withColumn("valid_to", F.coalesce(F.lead("valid_from").over(inside), "_following"))
    return ends.where(F.col(value).isNotNull()).select(key, value, "valid_from", "valid_to")
