"""Windowed word counts as a Structured Streaming query.

Sentences are counted per word in epoch-aligned tumbling windows.  A window
accepts records until the stream time (the latest record time seen)
reaches the window's start plus the grace period.  The event-time watermark
is kept on each record's window end with a delay of the grace period: the
watermark is then the window end of the stream time minus the grace period,
and since window bounds and the grace period are whole numbers of windows,
"window end at or before the watermark" is exactly that rule.  Both stateful
steps, copy removal and counting, judge lateness on the same column and so
drop the same late records.  Spark's watermark is global and advances
between micro-batches, so a record is judged against the records of earlier
micro-batches.

State stays bounded: a window's count and the ids used to drop redelivered
copies are evicted once the watermark passes the window's end.  Each
micro-batch publishes the windows whose count changed; the current count of a
window is its latest published value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import tokens
from eventflow.plans.words import DEFAULT_GRACE_SECONDS, on_time_sentences, word_window_counts
from eventflow.sinks.commits import last_committed, read_committed, write_batch
from eventflow.sinks.topics import publish_batch
from eventflow.sources.topics import distinct_records
from eventflow.streaming.marks import advance, fresh, marks_schema, previous_marks
from eventflow.streaming.runner import run_available

REACHED = "partition int, reached timestamp"


def _window_bounds(ts: str, size_seconds: int) -> tuple:
    size_us = size_seconds * 1_000_000
    start_us = F.floor(F.unix_micros(F.col(ts)) / F.lit(size_us)) * F.lit(size_us)
    return F.timestamp_micros(start_us), F.timestamp_micros(start_us + F.lit(size_us))


def word_count_stream(sentences: DataFrame, *, size_seconds: int = 30,
                      grace_seconds: int = DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Changed (word, count, start, end) rows per micro-batch of a sentence
    stream with ``partition``, ``offset``, ``ts`` and ``text``."""
    if grace_seconds % size_seconds:
        raise ValueError("the grace period must be a whole number of windows")
    start, end = _window_bounds("ts", size_seconds)
    on_time = (sentences.select("partition", "offset", "text", start.alias("start"), end.alias("end"))
               .withWatermark("end", f"{grace_seconds} seconds")
               .dropDuplicatesWithinWatermark(["partition", "offset"]))
    words = on_time.where(F.col("text").isNotNull()).select(
        "start", "end", F.explode(tokens("text")).alias("word"))
    return words.groupBy("word", "start", "end").agg(F.count(F.lit(1)).alias("count"))


def run_word_count_stream(spark: SparkSession, sentences: DataFrame, *, out: str, checkpoint: str,
                          size_seconds: int = 30, grace_seconds: int = DEFAULT_GRACE_SECONDS) -> None:
    """Process the available sentences; publish each micro-batch's changed
    window counts under ``out``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, out, writer="word-count", batch_id=batch_id)

    counts = word_count_stream(sentences, size_seconds=size_seconds, grace_seconds=grace_seconds)
    run_available(counts, checkpoint=checkpoint, foreach_batch=publish, output_mode="update")


def published_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """word, count, start, end: the latest published count of every window
    (``batch`` comes from the folder names of the published micro-batches)."""
    rows = spark.read.parquet(out).select("word", "start", "end", "count", F.col("batch").cast("bigint"))
    return (rows.groupBy("word", "start", "end").agg(F.max_by("count", "batch").alias("count"))
            .select("word", "count", "start", "end"))


def run_on_time_word_counts(sentences: DataFrame, *, root: str, size_seconds: int = 30, grace_seconds: int = DEFAULT_GRACE_SECONDS) -> None:
    """Count words per window without the records that come after their window closed, by the stream time of their own partition.

    Spark's watermark is one for all partitions and moves between micro-batches.  Here each record is judged by the
    records before it in its partition, so the counts don't depend on where micro-batches end.  A micro-batch commits
    what it adds to each window together with the last offset and the stream time of every partition.
    """
    root = root.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            spark, marks_of = batch.sparkSession, marks_schema(batch.schema)
            before = last_committed(spark, root, before=batch_id)
            marks = previous_marks(spark, root, batch_id, marks_of)
            times = spark.createDataFrame([], REACHED) if before is None else spark.read.schema(REACHED).parquet(f"{root}/reached/batch={before}")
            new = distinct_records(fresh(batch, marks))
            counts = word_window_counts(on_time_sentences(new, size_seconds, grace_seconds, times), f"{size_seconds} seconds")
            now = times.unionByName(batch.select("partition", F.col("ts").alias("reached"))).groupBy("partition").agg(F.max("reached").alias("reached"))
            write_batch({"counts": counts, "marks": advance(marks, batch), "reached": now}, root, batch_id)
        finally:
            batch.unpersist()

    run_available(sentences.select("partition", "offset", "ts", "text"), checkpoint=f"{root}/checkpoint", foreach_batch=step)


def on_time_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """word, count, start, end over all committed micro-batches."""
    added = read_committed(spark, root, "counts")
    return added.groupBy("word", "start", "end").agg(F.sum("count").alias("count")).select("word", "count", "start", "end")
