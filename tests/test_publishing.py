"""Offsets and visibility of published records, on small made-up batches."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventflow.session import workspace
from eventflow.sinks import commits, publishing
from eventflow.sinks.commits import mark_committed
from eventflow.sinks.publishing import publish, published

RECORDS = "partition int, offset bigint, topic string, key binary, headers array<struct<key:string,value:binary>>"


def batch(rng, first: int) -> list[tuple]:
    rows = [(p, first + i, rng.choice(["a", "a", "a", "b", "c d/é", "007"]), None if i % 3 else b"\x00k", [("h", b"1"), ("h", b"")]) for p in range(3) for i in range(50)]
    rng.shuffle(rows)
    return rows


def places(spark, root) -> dict:
    return {(r.partition, r.offset): (r.topic, r.topic_partition, r.topic_offset) for r in published(spark, root, "out").collect()}


def test_offsets_go_on_and_survive_a_replay(spark, monkeypatch):
    monkeypatch.setattr(publishing, "CHUNK_OFFSETS", 7)
    rng, root, seen = random.Random(3), workspace(spark, "publish-test"), {}
    for number in range(3):
        rows = batch(rng, 50 * number)
        publish({"out": spark.createDataFrame(rows, RECORDS)}, root, number, partition=F.col("offset") % 2)
        first = places(spark, root)
        publish({"out": spark.createDataFrame(rows[::-1], RECORDS).repartition(5)}, root, number, partition=F.col("offset") % 2)
        assert places(spark, root) == first  # the same records have the same offsets
        assert {k: v for k, v in first.items() if k in seen} == seen
        seen = first
    assert len(seen) == 450
    by_target = {}
    for source, (topic, partition, offset) in seen.items():
        by_target.setdefault((topic, partition), []).append((offset, source))
    for found in by_target.values():
        found.sort()
        assert [f[0] for f in found] == list(range(len(found)))
        for p in range(3):  # source order is kept
            offsets = [o for _, (q, o) in found if q == p]
            assert offsets == sorted(offsets)
    row = published(spark, root, "out", "c d/é").where("key is not null").first()
    assert bytes(row.key) == b"\x00k" and [(h.key, bytes(h.value)) for h in row.headers] == [("h", b"1"), ("h", b"")]


def test_results_without_source_and_uncommitted_batches(spark, monkeypatch):
    root = workspace(spark, "publish-test")
    counts = spark.createDataFrame([(w, i) for i, w in enumerate("abcdefgh")], "word string, n long")
    rejects = spark.createDataFrame([(0, 1, "why")], "partition int, offset bigint, reason string")
    order = {"counts": ["word"], "rejects": ["partition", "offset"]}
    publish({"counts": counts, "rejects": rejects}, root, 0, order=order)
    publish({"counts": counts.limit(0), "rejects": rejects.limit(0)}, root, 1, order=order)
    got = published(spark, root, "counts").collect()
    assert sorted((r.word, r.n) for r in got) == sorted((w, i) for i, w in enumerate("abcdefgh")) and {r.topic for r in got} == {"counts"}
    assert published(spark, root, "rejects").select("reason", "topic_offset").collect() == [("why", 0)]
    # A batch is written but not committed.
    monkeypatch.setattr(commits, "mark_committed", lambda *_: None)
    publish({"counts": counts.limit(0), "rejects": rejects}, root, 2, order=order)
    assert published(spark, root, "rejects").count() == 1
    mark_committed(spark, root, 2)
    assert sorted(r.topic_offset for r in published(spark, root, "rejects").collect()) == [0, 1]
