"""Clicks per region when both topics say when each record arrived.

A click takes its user's latest region, by time, among the region records that had
arrived when the click did.  So the result doesn't depend on how the streams are cut
into micro-batches: a click waits until the region stream has got past its
arrival, in every partition.  A region partition that falls silent holds clicks back;
``clicks_per_region_by_arrival`` counts those by what has arrived.

Every region record is kept in a bucketed history, of which a micro-batch reads the buckets
of its users.  Each micro-batch commits together, under ``root``:

``clicks``    the clicks that have got their region, without the rejected ones
``rejected``  rejected clicks with their region and the reason
``totals``    the clicks of each region so far
``waiting``   clicks that wait
``marks``     the last click offset of each partition
``progress``  the last arrival of each region partition
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.joins import asof_join_by_arrival
from eventflow.plans.clicks import click_error, region_or_unknown
from eventflow.sinks.commits import last_committed, write_batch
from eventflow.sources.topics import distinct_records
from eventflow.streaming.history import ChangeHistory
from eventflow.streaming.marks import advance, fresh, marks_schema
from eventflow.streaming.runner import run_available

_RECORD = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
           T.StructField("arrived", T.TimestampType()), T.StructField("user", T.StringType())]
CLICKS = T.StructType([*_RECORD, T.StructField("clicks", T.LongType())])
REGIONS = T.StructType([*_RECORD, T.StructField("region", T.StringType())])
PROGRESS = T.StructType([_RECORD[0], _RECORD[3]])
TOTALS = T.StructType([T.StructField("region", T.StringType()), T.StructField("clicks", T.LongType())])
BUCKETS = 64


def _history(spark: SparkSession, root: str, buckets: int) -> ChangeHistory:
    return ChangeHistory(spark, f"{root}/history", REGIONS, "user", buckets)


def _state(spark: SparkSession, root: str, name: str, batch: int | None, schema: T.StructType) -> DataFrame:
    if batch is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}/batch={batch}")


def _with_region(clicks: DataFrame, regions: DataFrame) -> DataFrame:
    """``clicks`` with ``region`` and, for those to reject, ``error``."""
    joined = asof_join_by_arrival(clicks, regions, by="user", time="ts", arrived="arrived", values=["region"])
    return joined.withColumn("region", region_or_unknown()).drop("matched").withColumn("error", click_error())


def _added(totals: DataFrame, clicks: DataFrame) -> DataFrame:
    more = clicks.where("error is null").groupBy("region").agg(F.sum("clicks").alias("clicks"))
    return totals.unionByName(more).groupBy("region").agg(F.sum("clicks").alias("clicks"))


def run_clicks_by_arrival_stream(spark: SparkSession, clicks: DataFrame, regions: DataFrame, *, root: str, checkpoint: str,
                                 buckets: int = BUCKETS) -> None:
    """Process the available micro-batches of both topics.

    Clicks without user or clicks are skipped, as are region records without user.
    Redelivered records count once.
    """
    root = root.rstrip("/")
    history = _history(spark, root, buckets)
    both = (clicks.select(*CLICKS.names).withColumn("_click", F.lit(True))
            .unionByName(regions.select(*REGIONS.names).withColumn("_click", F.lit(False)), allowMissingColumns=True))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        decided = None
        try:
            before = last_committed(spark, root, before=batch_id)
            new_clicks, new_regions = batch.where("_click").select(*CLICKS.names), batch.where("not _click").select(*REGIONS.names)
            progress = (_state(spark, root, "progress", before, PROGRESS).unionByName(new_regions.select(*PROGRESS.names))
                        .groupBy("partition").agg(F.max("arrived").alias("arrived")))
            reached = progress.agg(F.min("arrived")).first()[0]

            marks = _state(spark, root, "marks", before, marks_schema(CLICKS))
            counted = fresh(new_clicks, marks).where("user is not null and clicks is not null")
            waiting = distinct_records(counted).unionByName(_state(spark, root, "waiting", before, CLICKS))
            # A region record may still come with the very arrival that was reached.
            ready = F.lit(False) if reached is None else F.col("arrived") < F.lit(reached)
            due, changes = waiting.where(ready), new_regions.where("user is not null")
            known = changes.unionByName(history.of_keys(due, batch_id))
            decided = _with_region(due, known).persist()

            history.add(changes, batch_id)
            write_batch({"clicks": decided.where("error is null").drop("error"), "rejected": decided.where("error is not null"),
                         "totals": _added(_state(spark, root, "totals", before, TOTALS), decided), "waiting": waiting.where(~ready),
                         "marks": advance(marks, new_clicks), "progress": progress}, root, batch_id)
        finally:
            if decided is not None:
                decided.unpersist()
            batch.unpersist()

    run_available(both, checkpoint=checkpoint, foreach_batch=step)


def clicks_per_region_by_arrival(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """region, clicks: the committed totals and the clicks that still wait, by the region records that have arrived."""
    root, last = root.rstrip("/"), last_committed(spark, root)
    waiting = _state(spark, root, "waiting", last, CLICKS)
    totals = _state(spark, root, "totals", last, TOTALS)
    if last is None or waiting.isEmpty():
        return totals
    return _added(totals, _with_region(waiting, _history(spark, root, buckets).of_keys(waiting, last + 1)))


# Reference SQL (DuckDB).
CLICKS_PER_REGION_BY_ARRIVAL_SQL = """
WITH c AS (SELECT DISTINCT "partition", "offset", ts, arrived, "user" AS u, clicks FROM visitor_clicks
           WHERE "user" IS NOT NULL AND clicks IS NOT NULL),
r AS (SELECT DISTINCT "partition" AS rp, "offset" AS ro, ts AS rt, arrived AS ra, "user" AS u, region FROM visitor_regions),
j AS (SELECT c."partition", c."offset", c.clicks, arg_max({'region': region}, (rt, rp, ro)) FILTER (ro IS NOT NULL) AS found
      FROM c LEFT JOIN r ON r.u = c.u AND ra <= c.arrived AND rt <= c.ts GROUP BY ALL)
SELECT coalesce(found.region, 'UNKNOWN') AS region, sum(clicks)::BIGINT AS clicks FROM j
WHERE clicks >= 0 AND coalesce(found.region, 'UNKNOWN') <> '' GROUP BY 1"""
