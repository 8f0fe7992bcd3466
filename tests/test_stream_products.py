"""Product counts kept by a stream, on small built streams, across a replay."""

from __future__ import annotations

import os

from eventflow.session import workspace
from eventflow.streaming.products import run_product_count_stream, streamed_count_lookup, streamed_top_products

EVENTS = "partition int, offset bigint, payload string"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _run(spark, run):
    run_product_count_stream(spark, spark.readStream.schema(EVENTS).parquet(f"{run}/in/*"),
                             root=f"{run}/out", checkpoint=f"{run}/ck")


def _state(spark, run):
    top = [tuple(r) for r in streamed_top_products(spark, f"{run}/out").orderBy("rank").collect()]
    found = {r.id: (r.found, r["count"]) for r in streamed_count_lookup(spark, f"{run}/out", [7, 8, 9, 10]).collect()}
    return top, found


def test_counts_top_and_replay(spark):
    run = workspace(spark, "product-stream-test")
    # Made-up product views; piece 1 repeats a record of piece 0 and holds an
    # unreadable payload.
    pieces = [
        [(0, 1, '{"id": 7}'), (0, 2, '{"id": 7}'), (0, 3, '{"id": 8}'), (1, 1, '{"id": 9}')],
        [(0, 3, '{"id": 8}'), (0, 4, '{"id": 9}'), (0, 5, '{"id": "9"}'), (1, 2, '{"id": 9.5}'),
         (1, 3, '{"id": 9}')],
    ]
    for i, rows in enumerate(pieces):
        spark.createDataFrame(rows, EVENTS).write.parquet(f"{run}/in/{i}")
        _run(spark, run)
    final = ([(1, 9, 4), (2, 7, 2)], {7: (True, 2), 8: (True, 1), 9: (True, 4), 10: (False, None)})
    assert _state(spark, run) == final

    # The job dies after updating the store for batch 1 but before its commit:
    # readers see batch 0, and the replayed batch counts its views once.
    for name in ("1", ".1.crc"):
        commit = os.path.join(_local(run), "ck", "commits", name)
        if os.path.exists(commit):
            os.remove(commit)
    marker = os.path.join(_local(run), "out", "_commits", "batch=1")
    for name in os.listdir(marker):
        os.remove(os.path.join(marker, name))
    os.rmdir(marker)
    assert _state(spark, run) == ([(1, 7, 2), (2, 8, 1)],
                                  {7: (True, 2), 8: (True, 1), 9: (True, 1), 10: (False, None)})
    _run(spark, run)
    assert _state(spark, run) == final
