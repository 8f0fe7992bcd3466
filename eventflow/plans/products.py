"""Product view counts from the products topic.

A payload is a JSON object whose ``id`` field names the product, as a JSON
integer or a string of ASCII digits (see ``eventflow.functions.payloads``);
records without a readable id are skipped.  Counts are over distinct records
of tracked ids, all-time or per window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.payloads import int_id
from eventflow.functions.times import time_of_day
from eventflow.operators.aggregates import top_k
from eventflow.operators.windows import window_counts
from eventflow.sources.topics import distinct_records, read_table

# Product ids tracked by default, and ids looked up by default.
DEFAULT_TRACKED = (123, 124, 125)
DEFAULT_LOOKUP = (123, 126, 1000)


def product_views(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Records with their product id (null when it cannot be read), copies
    removed unless ``distinct`` is false."""
    df = read_table(spark, root, "product_events").select(
        "partition", "offset", "ts", int_id("payload").alias("id"))
    return distinct_records(df) if distinct else df


def tracked(views: DataFrame, ids: Sequence[int] | DataFrame | None) -> DataFrame:
    """Views of the tracked ids; ``None`` tracks every id, an empty set none.

    A large set can be given as a DataFrame with an ``id`` column: it is
    joined as a left semi-join, which Spark broadcasts when its size
    statistics show it small and shuffles otherwise.
    """
    views = views.where(F.col("id").isNotNull())
    if ids is None:
        return views
    if isinstance(ids, DataFrame):
        return views.join(ids.select(F.col("id").cast("int").alias("id")).distinct(), on="id", how="left_semi")
    if len(ids) == 0:
        return views.where(F.lit(False))
    return views.where(F.col("id").isin(*[int(i) for i in ids]))


def tracked_views(spark: SparkSession, root: str, ids: Sequence[int] | None) -> DataFrame:
    """Distinct views of tracked ids.  Copies are exact, so the id filter runs
    first and only the tracked records are shuffled to drop copies."""
    return distinct_records(tracked(product_views(spark, root, distinct=False), ids))


def filter_tracked_products(spark: SparkSession, root: str,
                            ids: Sequence[int] | None = DEFAULT_TRACKED) -> DataFrame:
    """The distinct product views whose id is tracked."""
    return tracked_views(spark, root, ids).select("partition", "offset", "ts", "id")


def product_window_counts(spark: SparkSession, root: str, ids: Sequence[int] | None = DEFAULT_TRACKED,
                          zone: str = "UTC") -> DataFrame:
    """Tracked views per id in 60-second tumbling windows, bounds also as time of day."""
    counts = window_counts(tracked_views(spark, root, ids), time="ts", size="60 seconds",
                           keys=["id"])
    return counts.select("id", "count", "start", "end",
                         time_of_day("start", zone).alias("start_time"),
                         time_of_day("end", zone).alias("end_time"))


def product_hopping_counts(spark: SparkSession, root: str,
                           ids: Sequence[int] | None = DEFAULT_TRACKED) -> DataFrame:
    """Tracked views per id in 60-second windows starting every 30 seconds."""
    counts = window_counts(tracked_views(spark, root, ids), time="ts", size="60 seconds",
                           slide="30 seconds", keys=["id"])
    return counts.select("id", "count", "start", "end")


def window_time_of_day(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Bounds of the product window counts as time of day in ``zone``."""
    windows = product_window_counts(spark, root)
    return windows.select("id", "start", time_of_day("start", zone).alias("start_time"),
                          time_of_day("end", zone).alias("end_time"))


def view_counts(views: DataFrame) -> DataFrame:
    """id, count of distinct views."""
    return views.groupBy("id").agg(F.count(F.lit(1)).alias("count"))


def product_counts(spark: SparkSession, root: str, ids: Sequence[int] | None = DEFAULT_TRACKED) -> DataFrame:
    """All-time views per tracked id; ids never seen have no row."""
    return view_counts(tracked_views(spark, root, ids))


def top_two_products(spark: SparkSession, root: str, ids: Sequence[int] | None = None) -> DataFrame:
    """The two ids with the most views (ties by id)."""
    counts = view_counts(tracked_views(spark, root, ids))
    return top_k(counts, k=2, order=[F.desc("count"), F.asc("id")]).select("rank", "id", "count")


def product_count_lookup(spark: SparkSession, root: str,
                         ids: Sequence[int] = DEFAULT_LOOKUP) -> DataFrame:
    """Current count of each requested id; an id never seen is not found."""
    counts = view_counts(tracked_views(spark, root, None))
    requested = spark.createDataFrame([(int(i),) for i in dict.fromkeys(ids)], "id int")
    return (requested.join(counts, on="id", how="left")
            .select("id", F.col("count").isNotNull().alias("found"), "count"))


def decode_product_json(spark: SparkSession, root: str) -> DataFrame:
    """Payloads decoded to typed records (id) and re-encoded as JSON."""
    views = product_views(spark, root)
    ok = F.col("id").isNotNull()
    return views.select("partition", "offset", "id", ok.alias("ok"),
                        F.when(ok, F.to_json(F.struct("id"))).alias("json"))


# ------------------------------------------------ reference SQL (DuckDB)
# DuckDB's JSON reader keeps the first of repeated keys, so the id is taken
# from the last "id" member with a pattern over the text, on payloads that
# parse as a JSON object.
_VIEWS = r"""
WITH d AS (SELECT DISTINCT "partition", "offset", ts, payload FROM product_events),
j AS (SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS obj FROM d),
m AS (SELECT *, regexp_extract_all(obj, '"id"\s*:\s*("(?:[^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*|null|true|false|\{[^}]*\}|\[[^\]]*\])') AS ids FROM j),
r AS (SELECT *, regexp_extract(ids[-1], '"id"\s*:\s*(.*)$', 1) AS raw FROM m),
t AS (SELECT *, CASE WHEN raw LIKE '"%' THEN trim(substr(raw, 2, length(raw) - 2), ' ') ELSE raw END AS txt,
             raw LIKE '"%' AS quoted FROM r),
v AS (SELECT "partition", "offset", ts,
             CASE WHEN (quoted AND regexp_full_match(txt, '[0-9]+')) OR (NOT quoted AND regexp_full_match(txt, '-?[0-9]+'))
                  THEN try_cast(txt AS INTEGER) END AS id FROM t)
"""

FILTER_TRACKED_PRODUCTS_SQL = _VIEWS + 'SELECT "partition", "offset", ts, id FROM v WHERE id IN (123, 124, 125)'

PRODUCT_WINDOW_COUNTS_SQL = _VIEWS + """
SELECT id, count(*)::BIGINT AS count, to_timestamp(floor(epoch(ts) / 60) * 60) AS start,
       to_timestamp(floor(epoch(ts) / 60) * 60 + 60) AS "end",
       strftime(to_timestamp(floor(epoch(ts) / 60) * 60), '%H:%M:%S') AS start_time,
       strftime(to_timestamp(floor(epoch(ts) / 60) * 60 + 60), '%H:%M:%S') AS end_time
FROM v WHERE id IN (123, 124, 125) GROUP BY ALL"""

PRODUCT_HOPPING_COUNTS_SQL = _VIEWS + """
, h AS (SELECT id, floor(epoch(ts) / 30) * 30 AS s1 FROM v WHERE id IN (123, 124, 125)),
w AS (SELECT id, s1 AS s FROM h UNION ALL SELECT id, s1 - 30 AS s FROM h)
SELECT id, count(*)::BIGINT AS count, to_timestamp(s) AS start, to_timestamp(s + 60) AS "end"
FROM w GROUP BY ALL"""

WINDOW_TIME_OF_DAY_SQL = _VIEWS + """
SELECT DISTINCT id, to_timestamp(floor(epoch(ts) / 60) * 60) AS start,
       strftime(to_timestamp(floor(epoch(ts) / 60) * 60), '%H:%M:%S') AS start_time,
       strftime(to_timestamp(floor(epoch(ts) / 60) * 60 + 60), '%H:%M:%S') AS end_time
FROM v WHERE id IN (123, 124, 125)"""

PRODUCT_COUNTS_SQL = _VIEWS + "SELECT id, count(*)::BIGINT AS count FROM v WHERE id IN (123, 124, 125) GROUP BY id"

TOP_TWO_PRODUCTS_SQL = _VIEWS + """
, c AS (SELECT id, count(*)::BIGINT AS count FROM v WHERE id IS NOT NULL GROUP BY id)
SELECT row_number() OVER (ORDER BY count DESC, id)::INT AS rank, id, count FROM c
ORDER BY count DESC, id LIMIT 2"""

PRODUCT_COUNT_LOOKUP_SQL = _VIEWS + """
, c AS (SELECT id, count(*)::BIGINT AS count FROM v WHERE id IS NOT NULL GROUP BY id),
q AS (SELECT unnest([123, 126, 1000]) AS id)
SELECT q.id::INT AS id, c.count IS NOT NULL AS found, c.count FROM q LEFT JOIN c USING (id)"""

DECODE_PRODUCT_JSON_SQL = _VIEWS + """
SELECT "partition", "offset", id, id IS NOT NULL AS ok,
       CASE WHEN id IS NOT NULL THEN '{"id":' || id || '}' END AS json FROM v"""
