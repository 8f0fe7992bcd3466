"""Clicks per region as a stream: the click stream joined to the region
changelog stream micro-batch by micro-batch, either as of each click or to
the current region table.

Each micro-batch commits the enriched clicks (region as of the click among
the region records arrived so far, or UNKNOWN) and its partial sums of valid
clicks per region; the totals are the sums of the committed partial sums, so
no micro-batch rereads earlier clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans.clicks import CLICK_COLUMNS, UNKNOWN, region_or_unknown, sum_valid_clicks_per_region
from eventflow.sinks.commits import last_committed, read_committed, write_batch
from eventflow.sinks.store import lookup, upsert
from eventflow.sources.topics import distinct_records
from eventflow.streaming.joins import asof_join_stream
from eventflow.streaming.marks import advance, fresh, marks_schema
from eventflow.streaming.runner import run_available


def run_clicks_per_region_stream(spark: SparkSession, clicks: DataFrame, regions: DataFrame, *, root: str,
                                 checkpoint: str) -> None:
    """Process the available micro-batches of the click and region streams."""
    def outputs(joined: DataFrame) -> dict[str, DataFrame]:
        enriched = joined.select(*CLICK_COLUMNS, region_or_unknown().alias("region"))
        return {"clicks": enriched, "totals": sum_valid_clicks_per_region(enriched)}

    asof_join_stream(spark, clicks.select(*CLICK_COLUMNS),
                     regions.select("partition", "offset", "ts", "user", "region"),
                     by="user", time="ts", values=["region"], root=root, checkpoint=checkpoint,
                     outputs=outputs)


def streamed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every click the stream has committed, with its region."""
    return read_committed(spark, root, "clicks")


def streamed_clicks_per_region(spark: SparkSession, root: str) -> DataFrame:
    """region, clicks: the committed partial sums added up."""
    return read_committed(spark, root, "totals").groupBy("region").agg(F.sum("clicks").alias("clicks"))


REGION_DOCS = T.StructType([T.StructField("user", T.StringType()), T.StructField("region", T.StringType()),
                            T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
                            T.StructField("offset", T.LongType())])


def run_clicks_current_region_stream(spark: SparkSession, clicks: DataFrame, regions: DataFrame, *, root: str,
                                     checkpoint: str, buckets: int = 64) -> None:
    """Clicks joined to the current region table, micro-batch by micro-batch.

    The region table is a keyed store of the latest region record per user
    (by time, then partition and offset; a null region deletes the user).
    Each micro-batch first upserts its region records, touching only their
    buckets, then looks up its new clicks in the buckets they hash to; the
    enriched clicks and per-region partial sums commit with the batch.  A
    region record of a micro-batch is visible to all clicks of that batch.
    Upserts keep the latest record, so a replayed batch finds the same table.
    """
    root = root.rstrip("/")
    store = f"{root}/regions"
    click_cols = [*CLICK_COLUMNS]
    both = (clicks.select(*click_cols).withColumn("_kind", F.lit("click"))
            .unionByName(regions.select("partition", "offset", "ts", "user", "region")
                         .withColumn("_kind", F.lit("region")), allowMissingColumns=True))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            prev = last_committed(spark, root, before=batch_id)
            records = batch.select(*click_cols, "region", "_kind")
            regs = (records.where((F.col("_kind") == "region") & F.col("user").isNotNull())
                    .select(*REGION_DOCS.fieldNames()))
            upsert(spark, store, regs, keys=["user"], order=["ts", "partition", "offset"], buckets=buckets)
            evs = records.where(F.col("_kind") == "click").select(*click_cols)
            schema = marks_schema(evs.schema)
            marks = (spark.createDataFrame([], schema) if prev is None
                     else spark.read.schema(schema).parquet(f"{root}/marks/batch={prev}"))
            new_clicks = distinct_records(fresh(evs.where(F.col("user").isNotNull()), marks))
            table = lookup(spark, store, new_clicks, keys=["user"], schema=REGION_DOCS, buckets=buckets)
            enriched = (new_clicks.join(table.select("user", F.col("region").alias("_region")), on="user",
                                        how="left")
                        .select(*click_cols, F.coalesce("_region", F.lit(UNKNOWN)).alias("region"))
                        .persist())
            try:
                write_batch({"clicks": enriched, "totals": sum_valid_clicks_per_region(enriched),
                             "marks": advance(marks, evs)}, root, batch_id)
            finally:
                enriched.unpersist()
        finally:
            batch.unpersist()

    run_available(both, checkpoint=checkpoint, foreach_batch=step)
