"""Sessions, periods and percentiles against plain loops, with one hot key."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from eventflow.operators.percentiles import exact_percentile
from eventflow.operators.sessions import gap_sessions, value_periods

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_sessions_span_buckets(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 4 + ["a", "b"]), rng.randrange(4000), rng.randint(-2, 5)) for _ in range(600)]
    want = {}
    for key, t, n in sorted(rows):
        own = want.setdefault(key, [])
        if own and t - own[-1][1] < 10:
            own[-1] = (own[-1][0], t, own[-1][2] + 1, own[-1][3] + n)
        else:
            own.append((t, t, 1, n))
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=t), n) for k, t, n in rows], "user string, ts timestamp, clicks int")
    for bucket in (1, 7, 3600):
        got = gap_sessions(df, key="user", time="ts", gap_seconds=10, sums={"records": F.lit(1), "clicks": F.col("clicks")}, bucket_seconds=bucket)
        at = lambda t: F.unix_seconds(t) - int(T0.timestamp())
        assert sorted(map(tuple, got.select("user", at("start"), at("end"), "records", "clicks").collect())) == sorted((k, *s) for k, own in want.items() for s in own)


def test_periods_span_buckets(spark):
    rng = random.Random(5)
    rows = {(rng.choice(["hot"] * 4 + ["a", "b"]), rng.randrange(500)): rng.choice(["x", "x", "y", "", None]) for _ in range(400)}
    want, current = [], {}
    for (key, t), value in sorted(rows.items(), key=lambda r: r[0]):
        if key in current and current[key][0] == value:
            continue
        if key in current and current[key][0] is not None:
            want.append((key, *current[key], t))
        current[key] = (value, t)
    want += [(key, value, t, -1) for key, (value, t) in current.items() if value is not None]
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=t), v) for (k, t), v in rows.items()], "user string, ts timestamp, region string")
    for bucket in (1, 9, 3600):
        got = value_periods(df, key="user", time="ts", value="region", bucket_seconds=bucket)
        at = lambda t: F.coalesce(F.unix_seconds(t) - int(T0.timestamp()), F.lit(-1))
        assert sorted(map(tuple, got.select("user", "region", at("valid_from"), at("valid_to")).collect())) == sorted(want)


def test_percentile_equals_a_sort(spark):
    rng = random.Random(6)
    rows = [("hot", int(10 ** rng.uniform(0, 11))) for _ in range(3000)] + [("one", 7)] + [("ties", rng.randrange(3)) for _ in range(200)]
    df = spark.createDataFrame(rows, "topic string, late long")
    for percent in (50, 99, 100):
        want = {}
        for topic in ("hot", "one", "ties"):
            own = sorted(v for t, v in rows if t == topic)
            want[topic] = own[math.ceil(len(own) * percent / 100) - 1]
        assert dict(map(tuple, exact_percentile(df, by="topic", value="late", percent=percent, bits=39).collect())) == want
