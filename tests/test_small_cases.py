"""Small worked cases, each built row by row in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.functions.text import strip_digits
from eventflow.operators.folds import reset_fold_history
from eventflow.operators.routing import target_partition
from eventflow.plans import inventory
from eventflow.session import workspace
from eventflow.streaming.clicks import run_clicks_per_region_stream, streamed_clicks_per_region
from eventflow.streaming.products import run_product_count_stream, streamed_count_lookup, streamed_top_products
from eventflow.streaming.words import published_word_counts, run_word_count_stream

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
CLICKS = "partition int, offset bigint, ts timestamp, user string, clicks bigint"
REGIONS = "partition int, offset bigint, ts timestamp, user string, region string"


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _stream_in_pieces(spark, run, pieces):
    """Write each piece of (clicks, regions) rows, then run the stream."""
    for i, (clicks, regions) in enumerate(pieces):
        spark.createDataFrame(clicks, CLICKS).write.parquet(f"{run}/in/clicks/{i}")
        spark.createDataFrame(regions, REGIONS).write.parquet(f"{run}/in/regions/{i}")
        run_clicks_per_region_stream(spark, spark.readStream.schema(CLICKS).parquet(f"{run}/in/clicks/*"),
                                     spark.readStream.schema(REGIONS).parquet(f"{run}/in/regions/*"),
                                     root=f"{run}/out", checkpoint=f"{run}/ck")
    return {r.region: r.clicks for r in streamed_clicks_per_region(spark, f"{run}/out").collect()}


# Invented for the test: five users with their clicks and region changes, in the order they happen.
CLICK_ROWS = [("nils", 3), ("oda", 11), ("pia", 7), ("nils", 20), ("quin", 2), ("oda", 5)]
REGION_ROWS = [("nils", "africa"), ("oda", "oceania"), ("pia", "africa"), ("nils", "asia"), ("rolf", "asia")]


def _clicks(start: int):
    return [(0, i, _at(start + i), u, c) for i, (u, c) in enumerate(CLICK_ROWS)]


def _regions(start: int):
    return [(0, i, _at(start + i), u, r) for i, (u, r) in enumerate(REGION_ROWS)]


@pytest.mark.parametrize("order,expected", [
    ("regions first", {"asia": 23, "oceania": 16, "africa": 7, "UNKNOWN": 2}),
    ("nils moves between two clicks", {"asia": 20, "oceania": 16, "africa": 10, "UNKNOWN": 2}),
    ("clicks first", {"UNKNOWN": 48}),
])
def test_clicks_per_region_by_arrival_order(spark, order, expected):
    run = workspace(spark, "small-clicks")
    if order == "regions first":
        pieces = [([], _regions(0)), (_clicks(100), [])]
    elif order == "nils moves between two clicks":
        regions = _regions(0)
        moved = [r for r in regions if not (r[3] == "nils" and r[4] == "asia")]
        # The change to asia comes after nils's first click, before the second.
        pieces = [([], moved), (_clicks(100)[:1], [(1, 0, _at(102), "nils", "asia")]),
                  (_clicks(100)[1:], [])]
    else:
        pieces = [(_clicks(0), []), ([], _regions(100))]
    assert _stream_in_pieces(spark, run, pieces) == expected


def test_late_record_dropped_after_the_grace_period(spark):
    # 30-second windows, 24-hour grace; three runs on one checkpoint.
    run = workspace(spark, "small-late")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    schema = "partition int, offset bigint, ts timestamp, text string"
    runs = [[1, 200000], [200001], [2, 199000]]
    offset = 0
    for i, seconds in enumerate(runs):
        rows = []
        for s in seconds:
            rows.append((0, offset, epoch + dt.timedelta(seconds=s), "w"))
            offset += 1
        spark.createDataFrame(rows, schema).write.parquet(f"{run}/in/{i}")
        run_word_count_stream(spark, spark.readStream.schema(schema).parquet(f"{run}/in/*"),
                              out=f"{run}/out", checkpoint=f"{run}/ck")
    got = {int(r.start.replace(tzinfo=dt.timezone.utc).timestamp()): r["count"]
           for r in published_word_counts(spark, f"{run}/out").collect()}
    assert got == {0: 1, 198990: 1, 199980: 2}


def test_inventory_changelog_small(spark):
    steps = [("INC", 5), ("DEC", 8), ("REP", 10), ("INC", 2), ("REP", 0), ("DEC", 1)]
    df = spark.createDataFrame([("p", 0, i, a, d) for i, (a, d) in enumerate(steps)],
                               "product_code string, partition int, offset bigint, action string, delta int")
    history = reset_fold_history(inventory.with_effect(df), key="product_code", resets="_resets",
                                 amount="_amount")
    assert [r["count"] for r in history.orderBy("offset").collect()] == [5, -3, 10, 12, 0, -1]


def test_product_counts_top_two_and_lookup(spark):
    run = workspace(spark, "small-products")
    schema = "partition int, offset bigint, payload string"
    ids = [123, 124, 125, 123, 123, 123]
    spark.createDataFrame([(0, i, f'{{"id":"{p}"}}') for i, p in enumerate(ids)], schema) \
        .write.parquet(f"{run}/in/0")
    run_product_count_stream(spark, spark.readStream.schema(schema).parquet(f"{run}/in/*"),
                             root=f"{run}/out", checkpoint=f"{run}/ck")
    assert [tuple(r) for r in streamed_top_products(spark, f"{run}/out").orderBy("rank").collect()] == \
        [(1, 123, 4), (2, 124, 1)]
    lookup = {r.id: (r.found, r["count"]) for r in streamed_count_lookup(spark, f"{run}/out", [123, 125, 126])
              .collect()}
    assert lookup == {123: (True, 4), 125: (True, 1), 126: (False, None)}


def test_strip_digits_and_partition_by_length(spark):
    df = spark.createDataFrame([("3dc2e76d-d483-4cf8-98b8-44320124920a",)], "v string")
    assert df.select(strip_digits("v")).first()[0] == "dced-d-cf-b-a"
    words = spark.createDataFrame([("f",), ("fo",), ("foo",), ("fooz",)], "v string")
    placed = words.select("v", target_partition(F.length("v"), 4).alias("p")).collect()
    assert {r.v: r.p for r in placed} == {"f": 0, "fo": 1, "foo": 2, "fooz": 3}


def test_tracked_ids_as_a_table(spark):
    from eventflow.plans.products import tracked
    views = spark.createDataFrame([(0, i, p) for i, p in enumerate([123, 124, None, 125, 123])],
                                  "partition int, offset bigint, id int")
    as_list = tracked(views, [123, 125]).select("offset").collect()
    as_table = tracked(views, spark.createDataFrame([(123,), (125,), (125,)], "id int")).select("offset").collect()
    assert sorted(r.offset for r in as_list) == sorted(r.offset for r in as_table) == [0, 3, 4]
    assert tracked(views, []).count() == 0
