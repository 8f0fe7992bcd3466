"""Clicks by arrival, on small made-up streams cut at different places."""

from __future__ import annotations

import datetime as dt
import random

from eventflow.session import workspace
from eventflow.streaming.arrivals import CLICKS, REGIONS, clicks_per_region_by_arrival, run_clicks_by_arrival_stream

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def records(rng: random.Random, n: int, value) -> list[tuple]:
    """Rows whose arrivals rise within each partition; some are late, some come twice."""
    rows, arrived, offsets = [], [0, 0], [0, 0]
    for _ in range(n):
        p = rng.randrange(2)
        arrived[p] += rng.randrange(3)
        offsets[p] += 1
        ts = arrived[p] - rng.choice([0, 0, 0, 1, 8])
        user = rng.choice(["hot", "hot", "hot", "a", "b", None])
        rows.append((p, offsets[p], T0 + dt.timedelta(seconds=ts), T0 + dt.timedelta(seconds=arrived[p]), user, value()))
        rows += rows[-1:] * (rng.random() < 0.1)
    return rows


def expected(clicks, regions) -> dict:
    totals = {}
    for _, _, ts, arrived, user, n in set(clicks):
        if user is None or n is None:
            continue
        known = [(r[2], r[0], r[1], r[5]) for r in regions if r[4] == user and r[3] <= arrived and r[2] <= ts]
        region = max(known, key=lambda k: k[:3])[3] if known else None
        region = "UNKNOWN" if region is None else region
        if n >= 0 and region != "":
            totals[region] = totals.get(region, 0) + n
    return totals


def test_borders_of_micro_batches_do_not_matter(spark):
    rng = random.Random(1)
    clicks = records(rng, 300, lambda: rng.choice([1, 2, 3, -1, None]))
    regions = records(rng, 120, lambda: rng.choice(["x", "y", "z", "", None]))
    run = workspace(spark, "arrivals-test")
    cuts = [sorted(rng.sample(range(len(rows)), 2)) for rows in (clicks, regions)]
    for i in range(3):
        for name, rows, (a, b), schema in (("clicks", clicks, cuts[0], CLICKS), ("regions", regions, cuts[1], REGIONS)):
            piece = (rows[:a], rows[max(a - 5, 0):b], rows[b:])[i]  # the second piece repeats some of the first
            spark.createDataFrame(piece, schema).write.parquet(f"{run}/{name}/{i}")
        streams = [spark.readStream.schema(s).parquet(f"{run}/{name}/*") for name, s in (("clicks", CLICKS), ("regions", REGIONS))]
        run_clicks_by_arrival_stream(spark, *streams, root=f"{run}/out", checkpoint=f"{run}/ck", buckets=4)
    got = {r.region: r.clicks for r in clicks_per_region_by_arrival(spark, f"{run}/out", buckets=4).collect()}
    assert got == expected(clicks, regions) and len(got) == 4
