"""Consumers that forward batches of records, each batch exactly once.

A consumer has a folder of its own.  A batch's output and the consumer's progress, the last
offset of each topic partition, are committed there together.  A batch that dies before its
commit stays hidden and is processed again from the progress of the batch before it, so no
record is lost or doubled.  Consumers of one topic know nothing of each other: one may stop
while others go on, and catches up later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sinks.commits import read_committed
from eventflow.sinks.publishing import publish, published
from eventflow.sources.topics import utf8_text
from eventflow.streaming.marks import advance, fresh, marks_schema, previous_marks
from eventflow.streaming.runner import run_available

OUTPUT = "forwarded"


def forward(stream: DataFrame, process: Callable[[DataFrame], DataFrame], *, root: str, source: Sequence[str] = ("topic", "partition"),
            target: str | None = None) -> None:
    """Pass the new records of ``stream`` through ``process``, a batch at a time, and publish them under ``root``.

    ``source`` names a topic partition.  ``process`` gets the distinct new records of a
    batch and returns one row or none for each, with their partition and offset.
    They go to the topic ``target``, or to the one that their column ``topic`` names.
    """
    root = root.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            marks = previous_marks(batch.sparkSession, root, batch_id, marks_schema(batch.schema, source))
            new = fresh(batch, marks, source).dropDuplicates([*source, "offset"])
            made = process(new)
            publish({OUTPUT: made.withColumn("topic", F.lit(target)) if target else made}, root, batch_id,
                    order=[c for c in (*source, "offset") if c in made.columns and not (target and c == "topic")], state={"marks": advance(marks, batch, source)})
        finally:
            batch.unpersist()

    run_available(stream, checkpoint=f"{root}/checkpoint", foreach_batch=step)


def forwarded(spark: SparkSession, root: str) -> DataFrame:
    """What a reader of the consumer's output topics sees."""
    return published(spark, root, OUTPUT, offsets=False).drop("topic_partition")


def as_text(change: Callable[[Column], Column]) -> Callable[[DataFrame], DataFrame]:
    """A ``process`` that gives partition, offset and the changed text of each record; null stays null."""
    return lambda records: records.select("partition", "offset", change(utf8_text("value")).alias("value"))


def by_lists(change: Callable[[list[str | None]], list[str | None]], size: int = 500) -> Callable[[DataFrame], DataFrame]:
    """A ``process`` that hands lists of at most ``size`` texts to a Python function, which returns one text for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.slice(first, size)
                made = change(part.column("value").to_pylist())
                yield part.set_column(2, "value", pa.array(made, pa.string()))

    return lambda records: records.select("partition", "offset", utf8_text("value").alias("value")).mapInArrow(run, "partition int, offset bigint, value string")


def relayed(change: Callable[[Column], Column] | None = None) -> Callable[[DataFrame], DataFrame]:
    """A ``process`` that keeps the whole record, with its text changed if ``change`` is given."""
    if change is None:
        return lambda records: records
    return lambda records: records.withColumn("value", F.encode(change(utf8_text("value")), "UTF-8"))


def run_metrics(stream: DataFrame, *, root: str) -> None:
    """Pass all deliveries on unchanged, and commit with each batch what has passed through every topic partition in it."""
    def step(batch: DataFrame, batch_id: int) -> None:
        size = lambda c: F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("bigint")
        metrics = batch.groupBy("topic", "partition").agg(
            F.count("*").alias("records"), size("value").alias("value_bytes"), size("key").alias("key_bytes"), F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
        publish({OUTPUT: batch}, root, batch_id, order=["topic", "partition", "offset"], state={"metrics": metrics})

    run_available(stream, checkpoint=f"{root.rstrip('/')}/checkpoint", foreach_batch=step)


def metrics(spark: SparkSession, root: str) -> DataFrame:
    """Records, bytes, offsets and times of each topic partition over all committed batches."""
    merged = {"records": F.sum, "value_bytes": F.sum, "key_bytes": F.sum, "first_offset": F.min, "last_offset": F.max, "first_timestamp": F.min, "last_timestamp": F.max}
    return read_committed(spark, root, "metrics").groupBy("topic", "partition").agg(*(f(c).alias(c) for c, f in merged.items()))
