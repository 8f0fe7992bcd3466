"""The inventory stream on small streams built for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from eventflow.plans.inventory import current_counts, with_effect
from eventflow.session import workspace
from eventflow.streaming import inventory
from eventflow.streaming.inventory import published_changelog, published_counts, run_inventory_stream, saved_counts

UPDATES = "product_code string, partition int, offset bigint, action string, delta int"


@pytest.mark.parametrize("first", [0, 1])
def test_a_product_in_two_partitions_that_arrive_in_any_order(spark, first):
    run = workspace(spark, "inventory-partitions")
    pieces = [[("p", 0, 0, "INC", 7), ("p", 0, 1, "RESET", 1)], [("p", 1, 0, "INC", 5), ("q", 1, 1, "REP", 2), ("p", 1, 0, "INC", 5)]]
    for i, piece in enumerate([pieces[first], pieces[1 - first], [("q", 1, 2, "DEC", 3), ("p", 0, 2, "DEC", 1)]]):
        spark.createDataFrame(piece, UPDATES).write.parquet(f"{run}/in/{i}")
        run_inventory_stream(spark, spark.readStream.schema(UPDATES).parquet(f"{run}/in/*"), out=f"{run}/out", checkpoint=f"{run}/ck")
    assert {r[0]: r[1] for r in published_counts(spark, f"{run}/out").collect()} == {"p": 11, "q": -1}
    balances = {(r.product_code, r.partition, r.offset): r["count"] for r in published_changelog(spark, f"{run}/out").collect()}
    assert balances == {("p", 0, 0): 7, ("p", 0, 2): 6, ("p", 1, 0): 11, ("q", 1, 1): 2, ("q", 1, 2): -1}


def test_decrement_by_the_smallest_int(spark):
    df = spark.createDataFrame([("p", 0, 0, "DEC", -2**31)], UPDATES)
    assert current_counts(with_effect(df)).first()["count"] == 2**31


def test_many_products_take_few_calls_of_the_fold(spark, monkeypatch):
    monkeypatch.setattr(inventory, "PRODUCT_GROUPS", 2)
    run, rng, rows = workspace(spark, "inventory-groups"), np.random.default_rng(5), []
    for i in range(3):
        rows += [(f"p{rng.integers(40)}", int(p), 100 * i + o, str(rng.choice(["INC", "DEC", "REP", "?"])), int(rng.integers(9))) for p in range(2) for o in range(100)]
        # Each piece brings some records of the last one again.
        spark.createDataFrame(rows[-250:], UPDATES).write.parquet(f"{run}/in/{i}")
        run_inventory_stream(spark, spark.readStream.schema(UPDATES).parquet(f"{run}/in/*"), out=f"{run}/out", checkpoint=f"{run}/ck")
    want, balances = {}, {}
    for code, partition, offset, action, delta in sorted(rows, key=lambda r: r[1:3]):
        if action != "?":
            want[code] = {"INC": want.get(code, 0) + delta, "DEC": want.get(code, 0) - delta, "REP": delta}[action]
            balances[partition, offset] = want[code]
    assert {r[0]: r[1] for r in published_counts(spark, f"{run}/out").collect()} == want
    assert {(r.partition, r.offset): r["count"] for r in published_changelog(spark, f"{run}/out").collect()} == balances
    asked = spark.createDataFrame([(c,) for c in [*want, "never"]], "product_code string")
    assert {r.product_code: r["count"] for r in saved_counts(spark, f"{run}/ck", asked).collect()} == {**want, "never": None}
    assert spark.read.format("statestore").load(f"{run}/ck").count() <= 4
