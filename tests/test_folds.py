"""The generic ordered fold against a plain Python fold on small built rows."""

from __future__ import annotations

import random

import pytest

from eventflow.operators.folds import fold_by_key
from eventflow.plans import inventory


def _rows():
    # Made-up stock updates: one product holds most rows, spread over three
    # partitions and many offsets; odd rows include a replacement first, a
    # negative result and a product with a single update.
    rng = random.Random(7)
    rows = []
    for p in range(3):
        for o in range(400):
            code = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
            action = rng.choice(["INC", "INC", "DEC", "REP"])
            rows.append((code, p, o * 3 + p, action, rng.randint(0, 9)))
    rows += [("first-replaced", 0, 5000, "REP", 4), ("first-replaced", 1, 5001, "INC", 2),
             ("negative", 2, 6000, "DEC", 8), ("single", 1, 7000, "INC", 1)]
    return rows


def _expected(rows):
    state = {}
    for code, _, _, action, delta in sorted(rows, key=lambda r: (r[1], r[2])):
        current = state.get(code, 0)
        state[code] = delta if action == "REP" else current + (-delta if action == "DEC" else delta)
    return state


@pytest.mark.parametrize("chunk_offsets", [None, 1, 7, 1 << 20])
def test_fold_matches_python(spark, chunk_offsets):
    rows = _rows()
    df = spark.createDataFrame(rows, "product_code string, partition int, offset bigint, action string, delta int")
    kwargs = dict(key="product_code", order=["partition", "offset"], init=0,
                  output_schema="product_code string, count bigint",
                  finish=lambda k, s: {"product_code": k, "count": s})
    if chunk_offsets is None:
        out = fold_by_key(df, step=inventory.inventory_step, **kwargs)
    else:
        out = fold_by_key(df, step=inventory.apply_effects, chunks=inventory.INVENTORY_CHUNKS,
                          chunk_offsets=chunk_offsets, **kwargs)
    got = {r.product_code: r["count"] for r in out.collect()}
    assert got == _expected(rows)


def test_chunked_fold_needs_partition_and_offset(spark):
    df = spark.createDataFrame([("a", 1, "INC", 1)], "product_code string, offset bigint, action string, delta int")
    with pytest.raises(ValueError):
        fold_by_key(df, key="product_code", order=["offset"], init=0, step=inventory.apply_effects,
                    output_schema="product_code string, count bigint", chunks=inventory.INVENTORY_CHUNKS)


@pytest.mark.parametrize("chunk_offsets", [1, 5, 1 << 20])
def test_changelog_matches_python(spark, chunk_offsets):
    from eventflow.operators.folds import reset_fold, reset_fold_history
    rows = _rows()
    df = inventory.with_effect(spark.createDataFrame(
        rows, "product_code string, partition int, offset bigint, action string, delta int"))
    history = reset_fold_history(df, key="product_code", resets="_resets", amount="_amount",
                                 chunk_offsets=chunk_offsets)
    got = {(r.partition, r.offset): r["count"] for r in history.collect()}
    state, expected = {}, {}
    for code, p, o, action, delta in sorted(rows, key=lambda r: (r[1], r[2])):
        current = state.get(code, 0)
        state[code] = delta if action == "REP" else current + (-delta if action == "DEC" else delta)
        expected[(p, o)] = state[code]
    assert got == expected
    final = {r.product_code: r["count"] for r in reset_fold(
        df, key="product_code", resets="_resets", amount="_amount").collect()}
    assert final == _expected(rows)
