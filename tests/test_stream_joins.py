"""The micro-batch stream-table join on small built streams."""

from __future__ import annotations

import datetime as dt

from eventflow.session import workspace
from eventflow.streaming.clicks import run_clicks_per_region_stream, streamed_clicks, streamed_clicks_per_region

CLICKS = "partition int, offset bigint, ts timestamp, user string, clicks bigint"
REGIONS = "partition int, offset bigint, ts timestamp, user string, region string"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_late_clicks_and_copies(spark):
    run = workspace(spark, "stream-join-test")
    # Made-up streams.  Piece 0: three region changes of u1, one click.
    # Piece 1: a redelivered click, three late clicks, one of them 30 days late,
    # a null user, a tombstone of u2 and a click after it.
    regions = [
        [(0, 1, _at(-720), "u1", "x"), (0, 2, _at(1), "u1", "y"), (0, 3, _at(10), "u1", "z"),
         (1, 1, _at(0), "u2", "w")],
        [(1, 2, _at(3), "u2", None)],
    ]
    clicks = [
        [(0, 10, _at(5), "u1", 4)],
        [(0, 10, _at(5), "u1", 4), (0, 11, _at(9), "u1", 1), (0, 12, _at(2), "u1", 2),
         (0, 13, _at(0.5 - 720), "u1", 8), (0, 14, _at(1), None, 16), (1, 10, _at(4), "u2", 32),
         (1, 11, _at(2), "u2", 64)],
    ]
    for i in range(2):
        spark.createDataFrame(regions[i], REGIONS).write.parquet(f"{run}/in/regions/{i}")
        spark.createDataFrame(clicks[i], CLICKS).write.parquet(f"{run}/in/clicks/{i}")
        run_clicks_per_region_stream(
            spark, spark.readStream.schema(CLICKS).parquet(f"{run}/in/clicks/*"),
            spark.readStream.schema(REGIONS).parquet(f"{run}/in/regions/*"),
            root=f"{run}/out", checkpoint=f"{run}/ck")
    got = {r.offset if r.partition == 0 else 100 + r.offset: r.region
           for r in streamed_clicks(spark, f"{run}/out").collect()}
    assert got == {
        10: "y",        # 5h: latest change at or before is y (1h)
        11: "y",        # 9h: z (10h) is later than the click
        12: "y",        # 2h
        13: "x",        # long before the change to y
        110: "UNKNOWN",  # 4h: u2 was deleted at 3h
        111: "w",        # 2h: before the deletion
    }
    assert {r.region: r.clicks for r in streamed_clicks_per_region(spark, f"{run}/out").collect()} == {
        "y": 7, "x": 8, "UNKNOWN": 32, "w": 64}
