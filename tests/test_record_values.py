"""Values of raw records: decoding, case, numbers and headers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventflow.functions.payloads import int_id
from eventflow.operators.schemas import WriterSchema, decode_versions
from eventflow.plans import records

TOPIC = ("topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
         "headers array<struct<key:string,value:binary>>")


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    """A folder of tables with a few records invented for the tests."""
    def row(topic, offset, value, **headers):
        return (topic, 0, offset, None, None, value if value is None else value.encode(), [(k, v.encode()) for k, v in headers.items()])

    rows = [row("words-in", 0, "straße ǆ İx"), row("words-in", 1, "first", destination="out-a"), row("words-in", 2, None),
            row("users", 0, '{"name":"Uma","email":"uma@mail.example"}'), row("users", 1, '{"name":"Vic","email":"vic@mail.example"} tail'),
            row("kinesis-orders", 0, '{"id":"1","subject":{"id":"s1","name":"n"},"type":"t","originator":"o"} tail'),
            row("orders-menus", 0, '{"id":"7","price":1.5} tail', event_type="ORDER_EVENT"), row("orders-menus", 1, '{"id":"8","price":2.5}', event_type="ORDER_EVENT")]
    spark.createDataFrame(rows, TOPIC).write.parquet(f"{scratch_dir}/values/topic_records.parquet")
    return f"{scratch_dir}/values"


def test_product_ids_need_one_json_object(spark):
    cases = {'{"id":7}': 7, '{"id":-7}': -7, '{"id":"7"}': 7, '{"id":" 7 "}': 7, '{"id":"-5"}': None, '{"id":7} tail': None, '{"id":7},{"id":8}': None,
             '{"id":7.5}': None, '{"id":null}': None, "{}": None, "": None, '{"id":1,"id":"2"}': 2, '{"id":7': None}
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    assert {r.payload: r.id for r in df.select("payload", int_id("payload").alias("id")).collect()} == cases


def test_readings_with_trailing_text_are_quarantined(spark):
    df = spark.createDataFrame([('{"a":1}',), ('{"a":1} tail',)], "text string")
    out = decode_versions(df, version=F.lit(1), text=F.col("text"), writers={1: WriterSchema("a int", ("a",), {"b": "a"})}, reader={"b": "int"})
    assert [(r.b, r["_reason"]) for r in out.collect()] == [(1, None), (None, "value is not JSON")]


def test_upper_case_follows_unicode(spark, folder):
    words = {0: "straße ǆ İx", 1: "first"}
    upper = {r.offset: r.value for r in records.uppercase_values(spark, folder).collect() if r.value is not None}
    assert upper == {k: v.upper() for k, v in words.items()}
    twice = {r.offset: r.value for r in records.repeat_uppercase(spark, folder).collect() if r.value is not None}
    assert twice == {k: v.upper() * 2 for k, v in words.items()}
