"""A consumer group that skips redelivered records, on small built streams."""

from __future__ import annotations

from eventflow.session import workspace
from eventflow.streaming.consumers import consume, delivered

RECORDS = "topic string, partition int, offset bigint, value string"


def test_redelivered_records_are_delivered_once(spark):
    run = workspace(spark, "consumer-test")
    # Made-up records of two topics that share partition numbers.  Run 1
    # holds a copy within the batch; run 2 redelivers a record of run 1 and
    # brings new ones, one of them in a partition not seen before.
    runs = [
        [("a", 0, 1, "a1"), ("a", 0, 2, "a2"), ("a", 0, 2, "a2"), ("b", 0, 1, "b1")],
        [("a", 0, 2, "a2"), ("a", 0, 3, "a3"), ("b", 0, 2, "b2"), ("b", 1, 1, "b1'")],
    ]
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, RECORDS).write.parquet(f"{run}/in/{i}")
        consume(spark.readStream.schema(RECORDS).parquet(f"{run}/in/*"), out=f"{run}/out",
                group_checkpoint=f"{run}/group", partition_by=["topic", "partition"])
    got = sorted(tuple(r) for r in delivered(spark, f"{run}/out").collect())
    assert got == [("a", 0, 1, "a1"), ("a", 0, 2, "a2"), ("a", 0, 3, "a3"),
                   ("b", 0, 1, "b1"), ("b", 0, 2, "b2"), ("b", 1, 1, "b1'")]
