"""The word count by each partition's own stream time, on made-up sentences cut at different places."""

from __future__ import annotations

import datetime as dt
import random

from eventflow.plans.words import on_time_sentences, word_window_counts
from eventflow.session import workspace
from eventflow.sources.topics import distinct_records
from eventflow.streaming.words import on_time_word_counts, run_on_time_word_counts

SENTENCES = "partition int, offset bigint, ts timestamp, text string"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_borders_of_micro_batches_do_not_matter(spark):
    rng = random.Random(2)
    rows = [(p, o, T0 + dt.timedelta(seconds=20 * o * (p + 1) - rng.choice([0, 0, 0, 100, 900])), rng.choice(["a b", "b", None, "A"])) for p in range(3) for o in range(60)]
    whole = spark.createDataFrame(rows, SENTENCES)
    want = sorted(map(tuple, word_window_counts(on_time_sentences(distinct_records(whole), 30, 300), "30 seconds").collect()))
    assert len(want) < word_window_counts(whole, "30 seconds").count()
    run = workspace(spark, "late-words-test")
    for i, (first, last) in enumerate(((0, 7), (5, 33), (33, 60))):  # two sentences of each partition come again
        spark.createDataFrame([r for r in rows if first <= r[1] < last], SENTENCES).write.parquet(f"{run}/in/{i}")
        run_on_time_word_counts(spark.readStream.schema(SENTENCES).parquet(f"{run}/in/*"), root=f"{run}/out", grace_seconds=300)
    assert sorted(map(tuple, on_time_word_counts(spark, f"{run}/out").collect())) == want
