"""Jobs over raw broker records of several small topics (``topic_records``).

Each record carries topic, partition, offset, timestamp, key and value
bytes and an ordered list of headers.  These jobs relay, transform, route,
decode and measure records; payloads are decoded with JVM-side expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.binary import decode_int32, decode_int64, encode_big_endian
from eventflow.functions.headers import last_header_text, set_header
from eventflow.functions.payloads import parse_int_strict, whole_json
from eventflow.functions.text import repeat_text, strip_digits, upper_text
from eventflow.operators.percentiles import exact_percentile
from eventflow.operators.routing import first_match, target_partition
from eventflow.operators.windows import prior_max
from eventflow.session import workspace
from eventflow.sources.topics import (MULTI_TOPIC_RECORD_ID, distinct_records, read_table, read_topic,
                                      utf8_text)

RECORDS = "topic_records"
ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value", "headers"]

# Output destinations of the routing jobs.
DEFAULT_DESTINATION = "words-out"
FIRST_OUT = "first-out"
SECOND_OUT = "second-out"
# Handlers picked by the event_type header of orders-menus.
HANDLERS = {"ORDER_EVENT": "orderConsumer", "MENU_EVENT": "menuConsumer"}
# Error message and outcomes of the number-processing jobs with error outputs.
FAILURE_TEXT = "Something went wrong, Error"
OUTCOME_OK = "Success"
OUTCOME_FAILED = "error"
PARTITION_COUNT = 4


def records(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Distinct records of one topic of the shared record table."""
    return read_topic(spark, root, RECORDS, name=topic)


def _text() -> Column:
    return utf8_text("value")


def original() -> list[str | Column]:
    """``keep`` of the jobs below, to carry the original record along with what is made of it."""
    return ["key", F.col("value").alias("original"), "headers", "timestamp"]


# ------------------------------------------------------------ transforms


def uppercase_values(spark: SparkSession, root: str) -> DataFrame:
    """words-in payloads upper-cased (full Unicode rules), headers unchanged."""
    return records(spark, root, "words-in").select(
        "partition", "offset", upper_text(_text()).alias("value"), "headers")


def repeat_uppercase(spark: SparkSession, root: str) -> DataFrame:
    """Two composed functions: upper-case the payload, then join it to itself."""
    steps = [upper_text, repeat_text]
    value = _text()
    for step in steps:
        value = step(value)
    return records(spark, root, "words-in").select("partition", "offset", value.alias("value"))


def strip_uuid_digits(spark: SparkSession, root: str) -> DataFrame:
    """uuids payloads with every ASCII digit removed."""
    return records(spark, root, "uuids").select(
        "partition", "offset", strip_digits(_text()).alias("value"))


def process_batches(spark: SparkSession, root: str) -> DataFrame:
    """words-in records mapped to upper-cased output messages (per batch or not,
    the result is the same)."""
    return records(spark, root, "words-in").select(
        "partition", "offset", upper_text(_text()).alias("value"))


def transactional_batch_forward(spark: SparkSession, root: str) -> DataFrame:
    """The forwarded, upper-cased records as a read-committed reader sees them."""
    return process_batches(spark, root)


def project_record(spark: SparkSession, root: str) -> DataFrame:
    """words-in payloads as typed person records and their JSON form."""
    person = F.struct(_text().alias("name"))
    return records(spark, root, "words-in").select(
        "partition", "offset", person["name"].alias("name"),
        F.to_json(person, {"ignoreNullFields": "false"}).alias("json"))


def topic_relay(spark: SparkSession, root: str, transform: str = "none") -> DataFrame:
    """words-in copied unchanged, or with its text upper-cased (``transform='upper'``)."""
    df = records(spark, root, "words-in")
    if transform == "upper":
        df = df.withColumn("value", F.encode(upper_text(_text()), "UTF-8"))
    elif transform != "none":
        raise ValueError(f"unknown transform {transform!r}")
    return df.select("partition", "offset", "timestamp", "key", "value", "headers")


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Two independent consumers of words-in: one upper-cases, one lower-cases."""
    words = records(spark, root, "words-in").select("partition", "offset", _text().alias("_t"))
    consumers = {"upper": F.upper, "lower": F.lower}
    outs = [words.select(F.lit(name).alias("consumer"), "partition", "offset", fn("_t").alias("value"))
            for name, fn in consumers.items()]
    return outs[0].unionByName(outs[1])


# --------------------------------------------------------------- routing


def route_by_content(spark: SparkSession, root: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """words-in records to first-out when the text is exactly ``first``, else second-out."""
    dest = first_match([(_text() == F.lit("first"), FIRST_OUT)], default=SECOND_OUT)
    return records(spark, root, "words-in").select("partition", "offset", dest.alias("destination"), _text().alias("value"), *keep)


def _header_destination() -> Column:
    return F.coalesce(last_header_text("headers", "destination"), F.lit(DEFAULT_DESTINATION))


def route_by_header(spark: SparkSession, root: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """words-in records to the destination named in their ``destination`` header."""
    return records(spark, root, "words-in").select(
        "partition", "offset", _header_destination().alias("destination"), _text().alias("value"), *keep)


def relay_uppercase_routed(spark: SparkSession, root: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """words-in relayed upper-cased, each to the destination its header names."""
    return records(spark, root, "words-in").select(
        "partition", "offset", _header_destination().alias("destination"),
        upper_text(_text()).alias("value"), *keep)


ORDER_MENU_SCHEMA = "id string, price double, name string"


def dispatch_by_type(spark: SparkSession, root: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """orders-menus records handed to the handler named by their event_type header.

    Orders keep id and price, menus id and name; a record with a missing or
    unknown type has no handler (a reject) and keeps every decoded field.
    """
    df = records(spark, root, "orders-menus")
    event_type = last_header_text("headers", "event_type")
    handler = first_match([(event_type == F.lit(t), h) for t, h in HANDLERS.items()])
    body = F.from_json(whole_json(_text()), ORDER_MENU_SCHEMA)
    is_order = handler == F.lit(HANDLERS["ORDER_EVENT"])
    is_menu = handler == F.lit(HANDLERS["MENU_EVENT"])
    return df.select(
        "partition", "offset", handler.alias("handler"), body["id"].alias("id"),
        F.when(~is_menu | handler.isNull(), body["price"]).alias("price"),
        F.when(~is_order | handler.isNull(), body["name"]).alias("name"), *keep)


def _partitioned(spark: SparkSession, root: str) -> DataFrame:
    df = records(spark, root, "partitioned").where(F.col("value").isNotNull())
    return df.withColumn("_text", _text()).withColumn("_len", F.char_length("_text"))


def partition_by_expression(spark: SparkSession, root: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """partitioned records with a partitionKey of payload length and the output
    partition abs(length - 1) mod 4 it is placed in."""
    df = _partitioned(spark, root)
    return df.select("partition", "offset", F.col("_text").alias("value"),
                     F.col("_len").cast("int").alias("partition_key"),
                     target_partition(F.col("_len"), PARTITION_COUNT).alias("target_partition"), *keep)


def enrich_headers(spark: SparkSession, root: str) -> DataFrame:
    """partitioned records with header partitionKey (payload length) set last."""
    df = _partitioned(spark, root)
    return df.select("partition", "offset", "value",
                     set_header("headers", "partitionKey", F.col("_len").cast("string")).alias("headers"))


def union_topics(spark: SparkSession, root: str) -> DataFrame:
    """words-in, numbers and uuids merged into one stream, equal payloads kept."""
    names = ["words-in", "numbers", "uuids"]
    df = distinct_records(read_table(spark, root, RECORDS).where(F.col("topic").isin(*names)),
                          MULTI_TOPIC_RECORD_ID)
    return df.select("topic", "partition", "offset", "timestamp", _text().alias("value"))


def topic_pattern_scan(spark: SparkSession, root: str, pattern: str = ".*r.*") -> DataFrame:
    """Every record of the topics whose whole name matches ``pattern``."""
    df = read_table(spark, root, RECORDS).where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return distinct_records(df, MULTI_TOPIC_RECORD_ID).select(*ENVELOPE)


# -------------------------------------------------------------- decoding


def decode_dead_letter(spark: SparkSession, root: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """int-values decoded as 4-byte ints; anything else is dead, raw bytes kept."""
    df = records(spark, root, "int-values")
    value = decode_int32("value")
    return df.select("partition", "offset", value.alias("value"),
                     value.isNull().alias("dead"), F.col("value").alias("raw"), *keep)


def decode_primitive_values(spark: SparkSession, root: str) -> DataFrame:
    """int-values read as 4-byte ints or 8-byte longs and written back."""
    df = records(spark, root, "int-values")
    size = F.octet_length("value")
    width = F.when(size == 4, F.lit(4)).when(size == 8, F.lit(8))
    number = F.when(size == 4, decode_int32("value").cast("bigint")).otherwise(decode_int64("value"))
    return df.select("partition", "offset", width.alias("width"), number.alias("number"),
                     encode_big_endian(number, width).alias("encoded"))


def _processed_numbers(spark: SparkSession, root: str, divisor: int) -> DataFrame:
    df = records(spark, root, "numbers").withColumn("_text", _text())
    n = parse_int_strict("_text")
    failed = n.isNull() | (F.pmod(n, F.lit(divisor)) == 0)
    reason = (F.when(F.col("_text").isNull(), F.lit("Cannot parse null string: null"))
              .when(n.isNull(), F.format_string('For input string: "%s"', F.col("_text")))
              .otherwise(F.lit(FAILURE_TEXT)))
    return df.withColumn("_failed", failed).withColumn("_reason", reason)


def process_dead_letter(spark: SparkSession, root: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """numbers processed; a value that fails (unparsable or a multiple of 5)
    goes to the error output as the original record."""
    df = _processed_numbers(spark, root, 5)
    outcome = F.when(F.col("_failed"), F.lit(OUTCOME_FAILED)).otherwise(F.lit(OUTCOME_OK))
    return df.select("partition", "offset", outcome.alias("outcome"), F.col("_text").alias("value"), *keep)


def process_recover(spark: SparkSession, root: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """numbers processed with a recovery handler; failures (unparsable or a
    multiple of 4) carry a message built from the record and the error."""
    df = _processed_numbers(spark, root, 4)
    outcome = F.when(F.col("_failed"), F.lit(OUTCOME_FAILED)).otherwise(F.lit(OUTCOME_OK))
    key_text = F.coalesce(utf8_text("key"), F.lit("null"))
    message = F.format_string("Record{key=%s, value=%s, timestamp=%s}:%s", key_text,
                              F.coalesce(F.col("_text"), F.lit("null")),
                              F.unix_millis("timestamp").cast("string"), F.col("_reason"))
    return df.select("partition", "offset", outcome.alias("outcome"), F.col("_text").alias("value"),
                     F.when(F.col("_failed"), message).alias("message"), *keep)


# --------------------------------------------------------------- metrics


def stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, payload bytes, offset and time ranges per topic partition."""
    df = read_table(spark, root, RECORDS)
    return df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.coalesce(F.sum(F.octet_length("key")), F.lit(0)).cast("bigint").alias("key_bytes"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


def lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late the records of each topic arrive, in seconds, to choose the grace period of windowed jobs.

    A record is as late as the time of some earlier record of its partition is ahead of its own.
    """
    source = F.struct("topic", "partition").alias("source")
    df = distinct_records(read_table(spark, root, RECORDS).select("topic", "partition", "offset", "timestamp"), MULTI_TOPIC_RECORD_ID)
    seen = prior_max(df.select(source, "offset", F.unix_micros("timestamp").alias("at")), group="source", order="offset", value="at", name="reached")
    late = seen.select("source.topic", F.greatest(F.coalesce(F.col("reached") - F.col("at"), F.lit(0)), F.lit(0)).alias("late"))
    workspace(spark, "lateness")  # makes sure a shared checkpoint folder is set
    late = late.checkpoint()
    totals = late.groupBy("topic").agg(F.count("*").alias("records"), F.count_if(F.col("late") > 0).alias("late_records"), F.max("late").alias("most"))
    seconds = lambda c: F.col(c) / F.lit(1e6)
    return (totals.join(exact_percentile(late, by="topic", value="late", percent=99), "topic")
            .select("topic", "records", "late_records", seconds("late").alias("p99_seconds"), seconds("most").alias("max_seconds")))


def flatten_batches(batches: DataFrame) -> DataFrame:
    """Lists of raw records (``partition``, ``records: array<struct<offset, value>>``)
    flattened to one UTF-8 text row per element, with its position in the list."""
    return batches.select("partition", F.posexplode("records").alias("position", "r")).select(
        "partition", F.col("r.offset").alias("offset"), F.col("position").cast("int").alias("position"),
        utf8_text(F.col("r.value")).alias("text"))


# ------------------------------------------------ reference SQL (DuckDB)
# Statements over the raw record table for the jobs whose result DuckDB can
# state exactly (its upper() and lower() use simple case mapping, so the
# case-changing jobs are checked against Python's full mapping instead).


def _distinct(topic: str) -> str:
    return (f"(SELECT DISTINCT ON (\"partition\", \"offset\") * FROM topic_records "
            f"WHERE topic = '{topic}')")


def _last_header(key: str) -> str:
    return (f"decode(list_filter(headers, lambda h: h.key = '{key}')[-1].value)")


ROUTE_BY_CONTENT_SQL = f"""
SELECT "partition", "offset",
       CASE WHEN decode(value) = 'first' THEN 'first-out' ELSE 'second-out' END AS destination,
       decode(value) AS value
FROM {_distinct('words-in')}"""

ROUTE_BY_HEADER_SQL = f"""
SELECT "partition", "offset", coalesce({_last_header('destination')}, 'words-out') AS destination,
       decode(value) AS value
FROM {_distinct('words-in')}"""

STRIP_UUID_DIGITS_SQL = f"""
SELECT "partition", "offset", regexp_replace(decode(value), '[0-9]', '', 'g') AS value
FROM {_distinct('uuids')}"""

PROJECT_RECORD_SQL = f"""
SELECT "partition", "offset", decode(value) AS name,
       to_json({{'name': decode(value)}})::VARCHAR AS json
FROM {_distinct('words-in')}"""

DISPATCH_BY_TYPE_SQL = f"""
WITH d AS (SELECT "partition", "offset",
                  CASE {_last_header('event_type')} WHEN 'ORDER_EVENT' THEN 'orderConsumer'
                       WHEN 'MENU_EVENT' THEN 'menuConsumer' END AS handler,
                  try(json(decode(value))) AS j
           FROM {_distinct('orders-menus')})
SELECT "partition", "offset", handler, j->>'id' AS id,
       CASE WHEN handler IS DISTINCT FROM 'menuConsumer' THEN (j->>'price')::DOUBLE END AS price,
       CASE WHEN handler IS DISTINCT FROM 'orderConsumer' THEN j->>'name' END AS name
FROM d"""

PARTITION_BY_EXPRESSION_SQL = f"""
SELECT "partition", "offset", decode(value) AS value, length(decode(value))::INT AS partition_key,
       (abs(length(decode(value)) - 1) % 4)::INT AS target_partition
FROM {_distinct('partitioned')} WHERE value IS NOT NULL"""

UNION_TOPICS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
       decode(value) AS value
FROM topic_records WHERE topic IN ('words-in', 'numbers', 'uuids')"""

TOPIC_PATTERN_SCAN_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       topic, "partition", "offset", "timestamp", "key", value, headers
FROM topic_records WHERE regexp_full_match(topic, '.*r.*')"""

DECODE_DEAD_LETTER_SQL = f"""
WITH d AS (SELECT "partition", "offset", value,
                  CASE WHEN octet_length(value) = 4 THEN
                       (CASE WHEN ('0x' || hex(value))::BIGINT >= 2147483648
                             THEN ('0x' || hex(value))::BIGINT - 4294967296
                             ELSE ('0x' || hex(value))::BIGINT END)::INT END AS n
           FROM {_distinct('int-values')})
SELECT "partition", "offset", n AS value, n IS NULL AS dead, value AS raw FROM d"""

PROCESS_DEAD_LETTER_SQL = f"""
WITH d AS (SELECT "partition", "offset", decode(value) AS t FROM {_distinct('numbers')}),
p AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS INTEGER) END AS n FROM d)
SELECT "partition", "offset", CASE WHEN n IS NULL OR n % 5 = 0 THEN 'error' ELSE 'Success' END AS outcome,
       t AS value
FROM p"""

STREAM_METRICS_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       coalesce(sum(octet_length("key")), 0)::BIGINT AS key_bytes,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_records GROUP BY topic, "partition\""""


def partition_scan(spark: SparkSession, root: str, index: int = 0) -> DataFrame:
    """Publish the partitioned topic into 4 output partitions, then consume
    only the assigned partition ``index`` (its folder alone is read)."""
    from eventflow.sinks.topics import publish_partitioned
    out = f"{workspace(spark, 'partitioned')}/topic"
    placed = partition_by_expression(spark, root).select(
        "value", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("target_partition").alias("partition"))
    publish_partitioned(placed, out, partition_column="partition", partitions=PARTITION_COUNT)
    assigned = spark.read.parquet(out).where(F.col("partition") == F.lit(index))
    return assigned.select("value", F.col("partition").cast("int").alias("partition"),
                           "source_partition", "source_offset")


PARTITION_SCAN_SQL = f"""
SELECT decode(value) AS value, 0 AS "partition", "partition" AS source_partition, "offset" AS source_offset
FROM {_distinct('partitioned')} WHERE value IS NOT NULL AND abs(length(decode(value)) - 1) % 4 = 0"""

FLATTEN_BATCHES_SQL = f"""
SELECT "partition", "offset", ((row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) % 5)::INT
       AS position, decode(value) AS text
FROM {_distinct('words-in')}"""

TOPIC_SCAN_RESUME_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", value, headers
FROM topic_records WHERE topic = 'numbers'"""

FILE_LINES_SCAN_SQL = 'SELECT text AS line FROM (SELECT DISTINCT "partition", "offset", text FROM sentences) WHERE text IS NOT NULL'

LATENESS_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM topic_records),
p AS (SELECT topic, greatest(coalesce(epoch_us(max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts), 0), 0) AS late FROM d)
SELECT topic, count(*)::BIGINT AS records, count(*) FILTER (late > 0)::BIGINT AS late_records,
       quantile_disc(late, 0.99) / 1e6 AS p99_seconds, max(late) / 1e6 AS max_seconds
FROM p GROUP BY topic"""
