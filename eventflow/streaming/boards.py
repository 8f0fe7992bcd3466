"""Board snapshots kept by a stream: event types per board in arrival order.

A snapshot only grows, so it is not kept as per-board state.  Each
micro-batch commits ordered text pieces per (board, partition, offset
chunk), each with its first offset and event count; a snapshot is its
board's committed pieces joined in (partition, first offset) order.  A
partition delivers in offset order, so a later piece of a (board,
partition) always starts after the earlier ones, and redelivered records are
skipped by the per-partition offset marks.  The final snapshots equal the
batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.folds import DEFAULT_CHUNK_OFFSETS
from eventflow.sinks.commits import last_committed, read_committed, write_batch
from eventflow.streaming.marks import advance, fresh, marks_schema
from eventflow.streaming.runner import run_available


def ordered_pieces(events: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """board_uuid, partition, first, text, events: the event types of each
    (board, partition, offset chunk) in offset order, copies counted once."""
    kept = events.where(F.col("board_uuid").isNotNull() & F.col("event_type").isNotNull())
    items = (kept.groupBy("board_uuid", "partition", F.floor(F.col("offset") / F.lit(chunk_offsets)).alias("_c"))
             .agg(F.array_sort(F.collect_set(F.struct(F.col("offset").alias("o"),
                                                      F.col("event_type").alias("v")))).alias("_items")))
    return items.select("board_uuid", "partition", F.col("_items")[0]["o"].alias("first"),
                        F.array_join(F.transform("_items", lambda x: x["v"]), "").alias("text"),
                        F.size("_items").cast("bigint").alias("events"))


def run_board_snapshot_stream(spark: SparkSession, events: DataFrame, *, root: str, checkpoint: str,
                              chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> None:
    """Process the available micro-batches of a board event stream
    (``partition``, ``offset``, ``board_uuid``, ``event_type``)."""
    root = root.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = batch.select(F.col("partition").cast("int").alias("partition"),
                                   F.col("offset").cast("bigint").alias("offset"), "board_uuid", "event_type")
            prev = last_committed(spark, root, before=batch_id)
            schema = marks_schema(records.schema)
            marks = (spark.createDataFrame([], schema) if prev is None
                     else spark.read.schema(schema).parquet(f"{root}/marks/batch={prev}"))
            pieces = ordered_pieces(fresh(records, marks), chunk_offsets)
            write_batch({"pieces": pieces, "marks": advance(marks, records)}, root, batch_id)
        finally:
            batch.unpersist()

    run_available(events, checkpoint=checkpoint, foreach_batch=step)


def streamed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """board_uuid, snapshot, events from the committed pieces."""
    pieces = read_committed(spark, root, "pieces")
    return (pieces.groupBy("board_uuid")
            .agg(F.expr("listagg(text, '') WITHIN GROUP (ORDER BY partition, first)").alias("snapshot"),
                 F.sum("events").cast("bigint").alias("events")))

