"""Product view counts and the most viewed products, kept up to date by a stream.

Each micro-batch of the product topic:

1. skips redelivered records: a partition delivers in offset order, so a
   record at or below the highest offset already seen in its partition is a
   copy (one mark per partition, carried between batches);
2. counts the batch's views per tracked id and adds them to the running
   counts in a bucketed keyed store, reading and rewriting only the buckets
   the batch touches;
3. merges the changed counts with the previous top ``k``.  Counts only grow,
   so an id whose count did not change cannot overtake the previous k-th, and
   the merge is exact without scanning all counts.

The top ``k``, the changed counts and the marks commit together per batch
(``eventflow.sinks.commits``).  A store row keeps its count from before the
batch that last changed it, so a batch replayed after a failure recomputes the
same counts instead of adding its views twice, and readers ignore changes
of a batch that never committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.payloads import int_id
from eventflow.operators.aggregates import top_k
from eventflow.plans.products import tracked
from eventflow.session import workspace
from eventflow.sinks.commits import last_committed, read_latest_committed, write_batch
from eventflow.sinks.store import lookup, upsert
from eventflow.sources.topics import distinct_records
from eventflow.streaming.marks import advance, fresh, marks_schema
from eventflow.streaming.runner import run_available

COUNTS = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("count", T.LongType()),
                       T.StructField("before", T.LongType()), T.StructField("batch", T.LongType())])
TOP = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("id", T.IntegerType()),
                    T.StructField("count", T.LongType())])
DEFAULT_BUCKETS = 64


def _store(root: str) -> str:
    return f"{root.rstrip('/')}/counts"


def run_product_count_stream(spark: SparkSession, events: DataFrame, *, root: str, checkpoint: str,
                             ids: Sequence[int] | None = None, k: int = 2,
                             buckets: int = DEFAULT_BUCKETS) -> None:
    """Process the available micro-batches of a product topic stream
    (``partition``, ``offset``, ``payload``); ``ids`` as in ``tracked``."""
    root = root.rstrip("/")

    def previous(name: str, prev: int | None, schema: T.StructType) -> DataFrame:
        if prev is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{root}/{name}/batch={prev}")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        delta = None
        try:
            prev = last_committed(spark, root, before=batch_id)
            records = batch.select(F.col("partition").cast("int").alias("partition"),
                                   F.col("offset").cast("bigint").alias("offset"), "payload")
            marks = previous("marks", prev, marks_schema(records.schema))
            views = distinct_records(tracked(
                fresh(records, marks).select("partition", "offset", int_id("payload").alias("id")), ids))
            # Read more than once, while payloads are slow to parse.
            delta = views.groupBy("id").agg(F.count(F.lit(1)).alias("_views")).persist()

            stored = lookup(spark, _store(root), delta, keys=["id"], schema=COUNTS, buckets=buckets)
            base = F.coalesce(F.when(F.col("batch") == batch_id, F.col("before")).otherwise(F.col("count")),
                              F.lit(0).cast("bigint"))
            workspace(spark, "product-counts")  # a shared checkpoint folder for the changed counts
            changed = (delta.join(stored, on="id", how="left")
                       .select("id", (base + F.col("_views")).alias("count"), base.alias("before"),
                               F.lit(batch_id).cast("bigint").alias("batch"))
                       .checkpoint(eager=True))
            upsert(spark, _store(root), changed, keys=["id"], order=["batch"], buckets=buckets)

            candidates = (previous("top", prev, TOP).select("id", "count")
                          .unionByName(changed.select("id", "count"))
                          .groupBy("id").agg(F.max("count").alias("count")))
            top = top_k(candidates, k=k, order=[F.desc("count"), F.asc("id")]).select("rank", "id", "count")
            new_marks = advance(marks, records)
            write_batch({"top": top, "changed": changed.select("id", "count"), "marks": new_marks},
                        root, batch_id)
        finally:
            if delta is not None:
                delta.unpersist()
            batch.unpersist()

    run_available(events, checkpoint=checkpoint, foreach_batch=step)


def streamed_top_products(spark: SparkSession, root: str) -> DataFrame:
    """rank, id, count: the top products as of the latest committed batch."""
    return read_latest_committed(spark, root, "top", schema=TOP)


def streamed_count_lookup(spark: SparkSession, root: str, ids: Sequence[int], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """id, found, count of each requested id as of the latest committed
    batch; an id never seen is not found."""
    requested = spark.createDataFrame([(int(i),) for i in dict.fromkeys(ids)], "id int")
    committed = last_committed(spark, root)
    stored = lookup(spark, _store(root), requested, keys=["id"], schema=COUNTS, buckets=buckets)
    if committed is None:
        stored = stored.where(F.lit(False))
    else:
        stored = stored.select("id", F.when(F.col("batch") > committed, F.col("before"))
                               .otherwise(F.col("count")).alias("count"))
    found = F.coalesce(F.col("count"), F.lit(0)) > 0
    return (requested.join(stored.select("id", "count"), on="id", how="left")
            .select("id", found.alias("found"), F.when(found, F.col("count")).alias("count")))
