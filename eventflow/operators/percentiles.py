"""Exact percentiles without sorting the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a value that one pass tells apart; a group's histogram has 2^BITS rows at most.
BITS = 13


def exact_percentile(df: DataFrame, *, by: str, value: str, percent: int, bits: int = 63) -> DataFrame:
    """(by, value): the smallest ``value`` that occurs in a group such that at least ``percent`` percent of its rows have that or less.

    ``value`` is a non-negative long below ``2^bits``, never null.  Each pass counts the
    rows by their upper bits, finds the bucket that holds the wanted one and looks at that bucket alone
    in the next pass.  So no task sees more than a histogram of a group, however many
    rows the group has.  ``df`` is read once for each pass; store it first if it is costly.
    """
    ranks = df.groupBy(by).agg(F.ceil(F.count("*") * percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("_rank"))
    found = ranks.withColumn("_upper", F.lit(0).cast("long"))
    above = bits
    while above > 0:
        shift = max(above - BITS, 0)
        inside = df.join(found, by).where(F.shiftright(value, above) == F.col("_upper")) if above < 63 else df.join(found, by)
        histogram = inside.groupBy(by, F.shiftright(value, shift).alias("_bucket")).agg(F.count("*").alias("_n"), F.first("_rank").alias("_rank"))
        up_to = F.sum("_n").over(Window.partitionBy(by).orderBy("_bucket"))
        found = (histogram.withColumn("_up_to", up_to).where("_up_to >= _rank").groupBy(by)
                 .agg(F.min(F.struct("_bucket", (F.col("_rank") - F.col("_up_to") + F.col("_n")).alias("_rank"))).alias("_f"))
                 .select(by, F.col("_f._rank").alias("_rank"), F.col("_f._bucket").alias("_upper")))
        above = shift
    return found.select(by, F.col("_upper").alias(value))
