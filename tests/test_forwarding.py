"""Forwarding consumers that stop, fail and go on, on small made-up records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.session import workspace
from eventflow.sinks import commits
from eventflow.sinks.publishing import published
from eventflow.streaming.forwarding import OUTPUT, as_text, forward, forwarded, relayed

RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, headers array<struct<key:string,value:binary>>"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def deliver(spark, folder: str, offsets) -> None:
    rows = [("t", p, o, T0, None, None if o % 5 == 0 else f"straße {o}".encode(), [("h", b"\x01")]) for p in (0, 1) for o in offsets]
    spark.createDataFrame(rows, RECORDS).write.mode("append").parquet(folder)


def test_a_batch_that_dies_is_hidden_and_repeated(spark, monkeypatch):
    run = workspace(spark, "forward-test")
    stream = lambda: spark.readStream.schema(RECORDS).parquet(f"{run}/in")
    consumers = {"upper": as_text(F.upper), "copy": relayed()}
    deliver(spark, f"{run}/in", range(1, 7))
    for name, process in consumers.items():
        forward(stream(), process, root=f"{run}/{name}", target="out")
    deliver(spark, f"{run}/in", range(5, 12))  # two records of each partition come again

    def fail(*_):
        raise RuntimeError("died before the commit")

    with monkeypatch.context() as broken:
        broken.setattr(commits, "mark_committed", fail)
        with pytest.raises(Exception, match="died before the commit"):
            forward(stream(), consumers["upper"], root=f"{run}/upper", target="out")
    assert sorted(r.offset for r in forwarded(spark, f"{run}/upper").collect()) == sorted([*range(1, 7)] * 2)
    for name, process in consumers.items():  # the other consumer was not held back
        forward(stream(), process, root=f"{run}/{name}", target="out")
    got = forwarded(spark, f"{run}/upper").collect()
    assert sorted((r.partition, r.offset, r.value or "") for r in got) == [(p, o, f"STRASSE {o}" if o % 5 else "") for p in (0, 1) for o in range(1, 12)]
    places = [(r.topic, r.topic_partition, r.topic_offset) for r in published(spark, f"{run}/upper", OUTPUT).orderBy("partition", "offset").collect()]
    assert places == [("out", p, o) for p in (0, 1) for o in range(11)]
    copied = forwarded(spark, f"{run}/copy").drop("topic")
    given = spark.read.parquet(f"{run}/in").drop("topic").dropDuplicates(["partition", "offset"]).select(*copied.columns)
    assert copied.exceptAll(given).isEmpty() and copied.count() == 22
