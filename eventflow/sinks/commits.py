"""Atomic multi-output batches and read-committed consumers.

A batch writes every output under ``<root>/<output>/batch=<id>`` and then a
commit marker under ``<root>/_commits/batch=<id>``.  Readers see an output's
rows only for batches that have a marker, so the outputs of a batch become
visible together or not at all.  Replaying a batch rewrites the same folders
with the same rows (ids derive from the input records), so nothing doubles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def write_batch(outputs: Mapping[str, DataFrame], root: str, batch_id: int, split_by: str | None = None, commit: bool = True) -> None:
    """Write all outputs of one batch, then mark the batch committed (unless more outputs follow).

    ``split_by`` names a column that gets a folder for each of its values.
    """
    for name, df in outputs.items():
        writer = df.write.mode("overwrite")
        (writer.partitionBy(split_by) if split_by else writer).parquet(f"{root.rstrip('/')}/{name}/batch={batch_id}")
    if commit:
        mark_committed(next(iter(outputs.values())).sparkSession, root, batch_id)


def write_uncommitted(outputs: Mapping[str, DataFrame], root: str, batch_id: int) -> None:
    """Write the outputs of a batch without its marker (a batch that failed
    before its commit); readers do not see it."""
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/batch={batch_id}")


def mark_committed(spark: SparkSession, root: str, batch_id: int) -> None:
    """Write the commit marker of ``batch_id``, making its outputs visible."""
    marker = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("committed"),
                                   F.current_timestamp().alias("at"))
    marker.coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/{COMMITS}/batch={batch_id}")


def read_committed(spark: SparkSession, root: str, output: str, keep_batch: bool = False) -> DataFrame:
    """Rows of ``output`` from committed batches only; ``keep_batch`` keeps the column with the batch id."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/{output}")
    if last_committed(spark, root) is None:
        rows = rows.where(F.lit(False))
    else:
        marks = spark.read.schema("committed bigint, at timestamp").json(f"{root.rstrip('/')}/{COMMITS}")
        rows = rows.join(marks.select(F.col("committed").alias("batch")), on="batch", how="left_semi")
    return rows if keep_batch else rows.drop("batch")


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest committed batch id (below ``before`` when given), or None.

    Micro-batch ids are consecutive, so the batch just before ``before`` is
    looked up first with one file check; only when it has no marker are all
    markers read.
    """
    marks = f"{root.rstrip('/')}/{COMMITS}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(marks)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    # A marker folder counts once its write has finished (``_SUCCESS``).
    done = jvm.org.apache.hadoop.fs.Path(f"{marks}/batch={before - 1}/_SUCCESS") if before else None
    if done is not None and before > 0 and fs.exists(done):
        return before - 1
    ids = spark.read.schema("committed bigint, at timestamp").json(marks)
    if before is not None:
        ids = ids.where(F.col("committed") < before)
    top = ids.agg(F.max("committed").alias("m")).first()["m"]
    return None if top is None else int(top)


def read_latest_committed(spark: SparkSession, root: str, output: str, schema=None) -> DataFrame:
    """Rows of ``output`` written by the latest committed batch (an output
    that is replaced, not appended, batch by batch)."""
    batch = last_committed(spark, root)
    if batch is None:
        if schema is None:
            raise ValueError(f"no batch of {root} is committed yet")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{output}/batch={batch}")
