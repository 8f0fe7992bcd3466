"""Sensor readings written under two schema versions, read as one.

The writer version is named by the ``contentType`` header.  v1 has
``temperature``; v2 splits it into internal and external temperatures and adds
two float arrays, which the reader drops.  The reader's external temperature
defaults to 0.0 for v1 writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.headers import header, last_header_text
from eventflow.operators.schemas import WriterSchema, decode_versions
from eventflow.sources.topics import read_topic, utf8_text

# Content types of the two readable writer versions.
CONTENT_TYPES = {
    "application/vnd.sensor.v1+json": 1,
    "application/vnd.sensor.v2+json": 2,
}
WRITERS = {
    1: WriterSchema(
        ddl="id string, temperature float, acceleration float, velocity float",
        required=("id", "temperature", "acceleration", "velocity"),
        mapping={"id": "id", "internal_temperature": "temperature",
                 "acceleration": "acceleration", "velocity": "velocity"},
        defaults={"external_temperature": 0.0}),
    2: WriterSchema(
        ddl=("id string, internalTemperature float, externalTemperature float, acceleration float, "
             "velocity float, accelerometer array<float>, magneticField array<float>"),
        required=("id", "internalTemperature", "externalTemperature", "acceleration", "velocity"),
        mapping={"id": "id", "internal_temperature": "internalTemperature",
                 "external_temperature": "externalTemperature",
                 "acceleration": "acceleration", "velocity": "velocity"}),
}
READER = {"id": "string", "internal_temperature": "float", "external_temperature": "float",
          "acceleration": "float", "velocity": "float"}
READER_COLUMNS = list(READER)

# Subject names of the reader schema under the three naming strategies.
SUBJECTS = {"topic": "sensor-topic", "record": "Sensor", "both": "sensor-topic-Sensor"}
READER_VERSION = 1


def decoded_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sensor records decoded, with ``_reason`` for the unreadable."""
    df = read_topic(spark, root, "sensor_messages", columns=["timestamp", "key", "value", "headers"])
    content_type = last_header_text("headers", "contentType")
    version = None
    for name, v in CONTENT_TYPES.items():
        cond = content_type == F.lit(name)
        version = F.when(cond, F.lit(v)) if version is None else version.when(cond, F.lit(v))
    return decode_versions(df, version=version, text=utf8_text("value"), writers=WRITERS, reader=READER)


def quarantined_sensors(decoded: DataFrame) -> DataFrame:
    """Rejected records with their raw bytes and the reason."""
    return decoded.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", "timestamp", "key", "value", "headers", F.col("_reason").alias("reason"))


def evolve_sensor_schema(spark: SparkSession, root: str) -> DataFrame:
    """Readings of v1 and v2 writers in the reader schema."""
    decoded = decoded_sensors(spark, root)
    return decoded.where(F.col("_reason").isNull()).select("partition", "offset", *READER_COLUMNS)


def versioned_records(readings: DataFrame, naming: str = "topic") -> DataFrame:
    """Readings as records tagged with the reader schema's subject and version.

    The value is the reader-schema JSON; subject and version are also set as
    the ``subject`` and ``version`` headers for consumers that decode by them.
    """
    subject = SUBJECTS[naming]
    value = F.to_json(F.struct(F.col("id"), F.col("internal_temperature").alias("internalTemperature"),
                               F.col("external_temperature").alias("externalTemperature"),
                               "acceleration", "velocity"), {"ignoreNullFields": "false"})
    return readings.select(
        F.encode("id", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
        F.lit(subject).alias("subject"), F.lit(READER_VERSION).alias("version"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.array(header("subject", F.lit(subject)),
                header("version", F.lit(str(READER_VERSION)))).alias("headers"))


def publish_versioned_sensors(spark: SparkSession, root: str, naming: str = "topic") -> DataFrame:
    """Normalized readings ready to publish with their schema subject and version."""
    return versioned_records(evolve_sensor_schema(spark, root), naming).drop("headers")


# ------------------------------------------------ reference SQL (DuckDB)
EVOLVE_SENSOR_SCHEMA_SQL = """
WITH d AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
                  decode(list_filter(headers, lambda h: h.key = 'contentType')[-1].value) AS ct,
                  try(json(decode(value))) AS j
           FROM sensor_messages),
v AS (SELECT *, CASE ct WHEN 'application/vnd.sensor.v1+json' THEN 1
                        WHEN 'application/vnd.sensor.v2+json' THEN 2 END AS ver FROM d)
SELECT "partition", "offset", j->>'id' AS id,
       (CASE ver WHEN 1 THEN j->>'temperature' ELSE j->>'internalTemperature' END)::FLOAT AS internal_temperature,
       (CASE ver WHEN 1 THEN '0.0' ELSE j->>'externalTemperature' END)::FLOAT AS external_temperature,
       (j->>'acceleration')::FLOAT AS acceleration, (j->>'velocity')::FLOAT AS velocity
FROM v
WHERE ver IS NOT NULL AND j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND j->>'id' IS NOT NULL AND j->>'acceleration' IS NOT NULL AND j->>'velocity' IS NOT NULL
  AND ((ver = 1 AND j->>'temperature' IS NOT NULL)
    OR (ver = 2 AND j->>'internalTemperature' IS NOT NULL AND j->>'externalTemperature' IS NOT NULL))"""
