import json

from eventflow.plans import sensors
from oracle import assert_same


def test_evolve_matches_reference_sql(spark, sf001, duck_sf001):
    assert_same(sensors.evolve_sensor_schema(spark, sf001), duck_sf001, sensors.EVOLVE_SENSOR_SCHEMA_SQL)


def test_evolve_odd_rows(spark, odd, duck_odd):
    assert_same(sensors.evolve_sensor_schema(spark, odd), duck_odd, sensors.EVOLVE_SENSOR_SCHEMA_SQL)


def test_accepted_plus_quarantined_is_input(spark, sf001):
    decoded = sensors.decoded_sensors(spark, sf001)
    total = decoded.count()
    ok = sensors.evolve_sensor_schema(spark, sf001).count()
    bad = sensors.quarantined_sensors(decoded).count()
    assert ok + bad == total and bad > 0


def test_v1_null_is_not_defaulted(spark):
    # Made-up readings: a v1 reading with a null velocity must be rejected.
    rows = [(0, 1, '{"id":"a","temperature":1.0,"acceleration":2.0,"velocity":null}', 1),
            (0, 2, '{"id":"b","temperature":1.0,"acceleration":2.0,"velocity":3.0}', 1),
            (0, 3, '{"id":"c","internalTemperature":1.0,"externalTemperature":5.0,'
                   '"acceleration":2.0,"velocity":3.0,"accelerometer":null}', 2),
            (0, 4, '{"id":"d","temperature":1.0', 1)]
    df = spark.createDataFrame(rows, "partition int, offset long, text string, v int")
    from pyspark.sql import functions as F
    from eventflow.operators.schemas import decode_versions
    out = decode_versions(df, version=F.col("v"), text=F.col("text"), writers=sensors.WRITERS,
                          reader=sensors.READER).orderBy("offset").collect()
    assert [r["_reason"] is None for r in out] == [False, True, True, False]
    assert out[1]["external_temperature"] == 0.0 and out[2]["external_temperature"] == 5.0


def test_published_values_decode_back(spark, sf001):
    rows = sensors.publish_versioned_sensors(spark, sf001, naming="both").limit(100).collect()
    assert rows and all(r["subject"] == "sensor-topic-Sensor" and r["version"] == 1 for r in rows)
    for r in rows:
        body = json.loads(r["value"])
        assert set(body) == {"id", "internalTemperature", "externalTemperature", "acceleration", "velocity"}
        assert r["key"].decode() == body["id"]
