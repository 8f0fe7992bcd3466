"""Stream consumers that keep their own progress.

Each consumer is one streaming query with its own checkpoint (its consumer
group): a first run starts from the earliest file, later runs deliver only
what the group has not seen.  Outputs are published per micro-batch, so a
replayed batch replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sinks.commits import write_batch
from eventflow.sinks.topics import publish_batch
from eventflow.streaming.marks import advance, fresh, marks_schema, previous_marks
from eventflow.streaming.runner import run_available


def consume(stream: DataFrame, *, out: str, group_checkpoint: str, writer: str = "consumer",
            partition_by: Sequence[str] | None = None, offset: str = "offset") -> None:
    """Deliver the records the group has not seen yet into ``out``.

    With ``partition_by`` (the columns naming a topic partition), records
    redelivered by the source are delivered once: copies within a batch are
    dropped, and a record at or below the highest offset already delivered
    for its partition is skipped.  Those marks are committed per batch in the
    group's checkpoint folder, one row per partition.
    """
    marks_root = f"{group_checkpoint.rstrip('/')}/redelivery"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if partition_by is None:
            publish_batch(batch, out, writer=writer, batch_id=batch_id)
            return
        batch = batch.persist()
        try:
            marks = previous_marks(batch.sparkSession, marks_root, batch_id,
                                   marks_schema(batch.schema, partition_by, offset))
            new = fresh(batch, marks, partition_by, offset).dropDuplicates([*partition_by, offset])
            publish_batch(new, out, writer=writer, batch_id=batch_id)
            write_batch({"marks": advance(marks, batch, partition_by, offset)}, marks_root, batch_id)
        finally:
            batch.unpersist()

    run_available(stream, checkpoint=group_checkpoint, foreach_batch=deliver)


def delivered(spark: SparkSession, out: str) -> DataFrame:
    """Everything the consumer delivered over all its runs."""
    return spark.read.parquet(out).drop("writer", "batch")


def topic_stream(spark: SparkSession, folder: str, schema, *, pattern: str | None = None,
                 topic_name: str | None = None) -> DataFrame:
    """Records of a folder of record files as a stream, optionally only the
    topics whose whole name matches ``pattern`` or the one named ``topic_name``
    (new topics and files are picked up by later micro-batches and runs)."""
    df = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)
    if pattern is not None:
        df = df.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    if topic_name is not None:
        df = df.where(F.col("topic") == F.lit(topic_name))
    return df


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of each new text file of ``folder`` (column ``line``)."""
    return spark.readStream.text(folder).select(F.col("value").alias("line"))
