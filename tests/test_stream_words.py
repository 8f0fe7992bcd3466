"""The streaming word count's grace period on small built streams."""

from __future__ import annotations

import datetime as dt

from eventflow.session import workspace
from eventflow.streaming.words import published_word_counts, run_word_count_stream

SENTENCES = "partition int, offset bigint, ts timestamp, text string"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_grace_boundary_and_copies(spark):
    run = workspace(spark, "word-stream-test")
    # Made-up sentences, 30-second windows and a 60-second grace period.
    # After piece 0 the stream time is 90 s.
    pieces = [
        [(0, 1, _at(0), "a b"), (0, 2, _at(90), "a")],
        [(0, 3, _at(29), "late"),      # window 0-30 s closed at 60 s
         (0, 4, _at(40), "edge"),      # window 30-60 s closes at exactly 90 s
         (0, 5, _at(60), "kept"),      # window 60-90 s closes at 120 s
         (0, 2, _at(90), "a"),         # a redelivered copy
         (0, 6, _at(95), None)],       # no text
    ]
    for i, rows in enumerate(pieces):
        spark.createDataFrame(rows, SENTENCES).write.parquet(f"{run}/in/{i}")
        run_word_count_stream(spark, spark.readStream.schema(SENTENCES).parquet(f"{run}/in/*"),
                              out=f"{run}/out", checkpoint=f"{run}/ck", size_seconds=30, grace_seconds=60)
    got = {(r.word, r.start.astimezone(dt.timezone.utc), r.end.astimezone(dt.timezone.utc)): r["count"]
           for r in published_word_counts(spark, f"{run}/out").collect()}
    assert got == {
        ("a", _at(0), _at(30)): 1,
        ("b", _at(0), _at(30)): 1,
        ("a", _at(90), _at(120)): 1,
        ("kept", _at(60), _at(90)): 1,
    }
