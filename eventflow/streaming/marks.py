"""Skipping redelivered records in micro-batch jobs.

A topic partition delivers its records in offset order, so a record at or
below the highest offset already processed in its partition is a
redelivered copy.  The marks are one row per partition (the partition
columns and ``_mark``), committed with each micro-batch under the job's
folder (``<root>/marks/batch=<id>``).  Their size is bounded by the topic's
partition count, so they are broadcast to each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.sinks.commits import last_committed

MARK = "_mark"


def _cols(partition: str | Sequence[str]) -> list[str]:
    return [partition] if isinstance(partition, str) else list(partition)


def marks_schema(records_schema: T.StructType, partition: str | Sequence[str] = "partition",
                 offset: str = "offset") -> T.StructType:
    """Schema of the marks of records with ``records_schema``; ``partition``
    names the column (or columns, such as topic and partition) that identify
    a partition."""
    return T.StructType([*[records_schema[c] for c in _cols(partition)],
                         T.StructField(MARK, records_schema[offset].dataType)])


def previous_marks(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The marks committed under ``root`` by the last batch before ``batch_id``."""
    prev = last_committed(spark, root, before=batch_id)
    if prev is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/marks/batch={prev}")


def fresh(records: DataFrame, marks: DataFrame, partition: str | Sequence[str] = "partition",
          offset: str = "offset") -> DataFrame:
    """The records above their partition's mark (all of them for a new partition)."""
    # One row per topic partition: bounded by the topic's partition count,
    # not by the data, so the marks are always broadcast.
    return (records.join(F.broadcast(marks), on=_cols(partition), how="left")
            .where(F.col(MARK).isNull() | (F.col(offset) > F.col(MARK)))
            .select(*records.columns))


def advance(marks: DataFrame, records: DataFrame, partition: str | Sequence[str] = "partition",
            offset: str = "offset") -> DataFrame:
    """The marks after ``records`` were processed."""
    cols = _cols(partition)
    return (marks.unionByName(records.groupBy(*cols).agg(F.max(offset).alias(MARK)))
            .groupBy(*cols).agg(F.max(MARK).alias(MARK)))
