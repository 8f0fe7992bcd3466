"""The as-of join against a brute-force lookup on small built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LEFT = "partition int, offset bigint, ts timestamp, k string, n bigint"
RIGHT = "partition int, offset bigint, ts timestamp, k string, v string"


def _rows(seed: int):
    # Made-up events: key "hot" holds most rows; times repeat so that left and
    # right rows share instants; some right values are null (deletions), some
    # keys are null and some left rows are delivered twice.
    rng = random.Random(seed)

    def at(ms):
        return T0 + dt.timedelta(milliseconds=ms)

    keys = ["hot"] * 6 + ["a", "b", None]
    right = [(rng.randrange(3), o, at(rng.randrange(0, 40_000, 250)), rng.choice(keys),
              rng.choice(["x", "y", "z", None])) for o in range(60)]
    left = [(rng.randrange(3), 1000 + o, at(rng.randrange(-2_000, 45_000, 250)), rng.choice(keys), o)
            for o in range(300)]
    left += rng.sample(left, 30)
    return left, right


def _expected(left, right):
    out = {}
    for p, o, ts, k, n in left:
        if k is None:
            out[(p, o)] = (n, None, False)
            continue
        before = [r for r in right if r[3] == k and r[2] <= ts]
        if before:
            best = max(before, key=lambda r: (r[2], r[0], r[1]))
            out[(p, o)] = (n, best[4], True)
        else:
            out[(p, o)] = (n, None, False)
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_running_sum_matches_brute_force(spark, seed):
    from eventflow.operators.windows import running_sum
    left, _ = _rows(seed)
    rows = [r for r in dict(((p, o), (p, o, ts, k, n)) for p, o, ts, k, n in left).values() if r[3] is not None]
    out = running_sum(spark.createDataFrame(rows, LEFT), key="k", time="ts", order=["partition", "offset"],
                      value="n", bucket_seconds=1, span_seconds=4)
    got = {(r.partition, r.offset): r.total for r in out.collect()}
    expected = {}
    for p, o, ts, k, n in rows:
        expected[(p, o)] = sum(r[4] for r in rows if r[3] == k and (r[2], r[0], r[1]) <= (ts, p, o))
    assert got == expected
