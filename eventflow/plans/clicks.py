"""Clicks enriched with the user's region.

Inputs are two topics: ``click_events`` (user, clicks) and ``user_regions``,
a changelog of each user's region in which a null region deletes the user.
A click takes the region current at its own time (stream-table join) or the
latest region of the whole changelog (replicated-table join); a user without
one is ``UNKNOWN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.aggregates import count_by_key, latest_by_key
from eventflow.operators.joins import asof_join, current_join
from eventflow.operators.sessions import gap_sessions, value_periods
from eventflow.operators.windows import running_sum
from eventflow.sinks.publishing import through_topics
from eventflow.sources.topics import distinct_records, read_table

UNKNOWN = "UNKNOWN"
CLICK_COLUMNS = ["partition", "offset", "ts", "user", "clicks"]

# Reasons a click is rejected, checked in this order.
REJECT_EMPTY_REGION = "region must be set"
REJECT_NEGATIVE_CLICKS = "clicks must not be negative"
REJECT_MISSING_CLICKS = "clicks missing"


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_events").select(*CLICK_COLUMNS)


def _regions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_regions").select("partition", "offset", "ts", "user", "region")


def region_or_unknown(matched: str = "matched", region: str = "region"):
    """The matched region, or UNKNOWN for a miss or a deleted user."""
    return F.when(F.col(matched) & F.col(region).isNotNull(), F.col(region)).otherwise(F.lit(UNKNOWN))


def clicks_with_region_asof(clicks: DataFrame, regions: DataFrame) -> DataFrame:
    """Each distinct click with its user's region as of the click, or UNKNOWN."""
    joined = asof_join(clicks.where(F.col("user").isNotNull()), regions.where(F.col("user").isNotNull()),
                       by="user", left_time="ts", right_time="ts", values=["region"], keep_null_keys=False)
    return joined.select(*CLICK_COLUMNS, region_or_unknown().alias("region"))


def current_regions(regions: DataFrame) -> DataFrame:
    """The region changelog compacted to a table: latest region per user,
    users whose latest record is a tombstone removed."""
    return latest_by_key(regions, key="user", order=["ts", "partition", "offset"],
                         values=["region"], tombstone="region").select("user", "region", "ts")


def clicks_with_region_current(clicks: DataFrame, regions: DataFrame) -> DataFrame:
    """Each distinct click with its user's current region, or UNKNOWN."""
    table = current_regions(regions).select("user", F.col("region").alias("_region"))
    clicks = distinct_records(clicks.where(F.col("user").isNotNull()))
    joined = current_join(clicks, table, on="user", how="left")
    return joined.select(*CLICK_COLUMNS, F.coalesce(F.col("_region"), F.lit(UNKNOWN)).alias("region"))


def click_error():
    """Reason a click with its region is rejected; null when valid."""
    return (F.when(F.col("region") == F.lit(""), F.lit(REJECT_EMPTY_REGION))
            .when(F.col("clicks") < 0, F.lit(REJECT_NEGATIVE_CLICKS))
            .when(F.col("clicks").isNull(), F.lit(REJECT_MISSING_CLICKS)))


def sum_valid_clicks_per_region(enriched: DataFrame) -> DataFrame:
    """Total clicks per region over valid clicks (the rejects are left out)."""
    valid = enriched.where(F.col("clicks").isNotNull()).where(click_error().isNull())
    return valid.groupBy("region").agg(F.sum("clicks").alias("clicks"))


# ---------------------------------------------------------------- jobs


def stream_table_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct click with the region its user had at the click's time."""
    return clicks_with_region_asof(_clicks(spark, root), _regions(spark, root))


def global_table_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct click with its user's current region from the replicated table."""
    return clicks_with_region_current(_clicks(spark, root), _regions(spark, root))


def clicks_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks summed per region, regions taken as of each click."""
    return sum_valid_clicks_per_region(stream_table_left_join(spark, root))


def clicks_per_region_current(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks summed per region, regions taken from the final table."""
    return sum_valid_clicks_per_region(global_table_left_join(spark, root))


def latest_region_by_user(spark: SparkSession, root: str) -> DataFrame:
    """The region changelog materialized as a table keyed by user."""
    return current_regions(_regions(spark, root))


def validate_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct click with its as-of region and a reject reason (null when valid)."""
    enriched = stream_table_left_join(spark, root)
    return enriched.select("partition", "offset", "user", "region", "clicks", click_error().alias("error"))


def running_click_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each user's running click total after every click, in (ts, partition, offset) order."""
    clicks = distinct_records(_clicks(spark, root)
                              .where(F.col("user").isNotNull() & F.col("clicks").isNotNull()))
    totals = running_sum(clicks, key="user", time="ts", order=["partition", "offset"], value="clicks")
    return totals.select("user", "partition", "offset", "ts", "clicks", "total")


def count_clicks_by_user(spark: SparkSession, root: str) -> DataFrame:
    """All-time number of distinct click records per user (null clicks skipped)."""
    clicks = distinct_records(_clicks(spark, root).where(F.col("clicks").isNotNull())
                              .select("partition", "offset", "user"))
    return count_by_key(clicks, "user")


def region_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From when until when each user had each region, written as a table for later runs.

    Of a user's records with one time, the latest by partition and offset counts.
    """
    changes = _regions(spark, root).where(F.col("user").isNotNull())
    latest = changes.groupBy("user", "ts").agg(F.max_by(F.struct("region"), F.struct("partition", "offset")).alias("r")).select("user", "ts", "r.region")
    periods = value_periods(latest, key="user", time="ts", value="region")
    return through_topics(periods, "region-history", root=out, order=["user", "valid_from"])


SESSION_GAP_SECONDS = 30 * 60


def click_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's clicks in sessions that end after ``gap_seconds`` without a record."""
    clicks = distinct_records(_clicks(spark, root).where(F.col("user").isNotNull() & F.col("clicks").isNotNull()))
    return gap_sessions(clicks, key="user", time="ts", gap_seconds=gap_seconds, sums={"records": F.lit(1), "clicks": F.col("clicks")})


# ------------------------------------------------ reference SQL (DuckDB)
# Each statement states a job's result over the raw tables, registered as
# views under their table names; the tests compare the job with it.

_CLICKS_ASOF_CTE = """
WITH c AS (SELECT DISTINCT "partition", "offset", ts, "user", clicks FROM click_events
           WHERE "user" IS NOT NULL),
r AS (SELECT DISTINCT "partition", "offset", ts, "user", region FROM user_regions
      WHERE "user" IS NOT NULL),
j AS (SELECT c."partition", c."offset", c.ts, c."user", c.clicks,
             arg_max({'reg': r.region}, [epoch_us(r.ts), r."partition", r."offset"]) AS hit
      FROM c LEFT JOIN r ON r."user" = c."user" AND r.ts <= c.ts
      GROUP BY ALL),
e AS (SELECT "partition", "offset", ts, "user", clicks, coalesce(hit.reg, 'UNKNOWN') AS region FROM j)
"""

STREAM_TABLE_LEFT_JOIN_SQL = _CLICKS_ASOF_CTE + "SELECT * FROM e"

CLICKS_PER_REGION_SQL = _CLICKS_ASOF_CTE + """
SELECT region, sum(clicks)::BIGINT AS clicks FROM e
WHERE clicks IS NOT NULL AND clicks >= 0 AND region <> ''
GROUP BY region"""

VALIDATE_CLICKS_SQL = _CLICKS_ASOF_CTE + """
SELECT "partition", "offset", "user", region, clicks,
       CASE WHEN region = '' THEN 'region must be set'
            WHEN clicks < 0 THEN 'clicks must not be negative'
            WHEN clicks IS NULL THEN 'clicks missing' END AS error
FROM e"""

_CURRENT_REGION_CTE = """
WITH c AS (SELECT DISTINCT "partition", "offset", ts, "user", clicks FROM click_events
           WHERE "user" IS NOT NULL),
r AS (SELECT "user", arg_max({'reg': region, 'ts': ts}, [epoch_us(ts), "partition", "offset"]) AS last
      FROM user_regions WHERE "user" IS NOT NULL GROUP BY "user"),
t AS (SELECT "user", last.reg AS region, last.ts AS ts FROM r WHERE last.reg IS NOT NULL),
e AS (SELECT c.*, coalesce(t.region, 'UNKNOWN') AS region FROM c LEFT JOIN t USING ("user"))
"""

GLOBAL_TABLE_LEFT_JOIN_SQL = _CURRENT_REGION_CTE + \
    'SELECT "partition", "offset", ts, "user", clicks, region FROM e'

CLICKS_PER_REGION_CURRENT_SQL = _CURRENT_REGION_CTE + """
SELECT region, sum(clicks)::BIGINT AS clicks FROM e
WHERE clicks IS NOT NULL AND clicks >= 0 AND region <> ''
GROUP BY region"""

LATEST_REGION_BY_USER_SQL = _CURRENT_REGION_CTE + 'SELECT "user", region, ts FROM t'

RUNNING_CLICK_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT "partition", "offset", ts, "user", clicks FROM click_events
           WHERE "user" IS NOT NULL AND clicks IS NOT NULL)
SELECT "user", "partition", "offset", ts, clicks,
       sum(clicks) OVER (PARTITION BY "user" ORDER BY ts, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM c"""

COUNT_CLICKS_BY_USER_SQL = """
WITH c AS (SELECT DISTINCT "partition", "offset", "user" FROM click_events
           WHERE "user" IS NOT NULL AND clicks IS NOT NULL)
SELECT "user", count(*)::BIGINT AS count FROM c GROUP BY "user\""""

REGION_HISTORY_SQL = """
WITH r AS (SELECT "user", ts, arg_max({'region': region}, ("partition", "offset")).region AS region
           FROM user_regions WHERE "user" IS NOT NULL GROUP BY "user", ts),
c AS (SELECT *, lag(region) OVER w AS before, row_number() OVER w AS n FROM r WINDOW w AS (PARTITION BY "user" ORDER BY ts)),
s AS (SELECT *, lead(ts) OVER (PARTITION BY "user" ORDER BY ts) AS valid_to FROM c WHERE n = 1 OR region IS DISTINCT FROM before)
SELECT "user", region, ts AS valid_from, valid_to FROM s WHERE region IS NOT NULL"""

CLICK_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT "partition", "offset", ts, "user", clicks FROM click_events WHERE "user" IS NOT NULL AND clicks IS NOT NULL),
g AS (SELECT *, coalesce((ts - lag(ts) OVER w >= INTERVAL 30 MINUTE)::INT, 0) AS new FROM c WINDOW w AS (PARTITION BY "user" ORDER BY ts)),
n AS (SELECT *, sum(new) OVER (PARTITION BY "user" ORDER BY ts) AS session FROM g)
SELECT "user", min(ts) AS start, max(ts) AS "end", count(*)::BIGINT AS records, sum(clicks)::BIGINT AS clicks
FROM n GROUP BY "user", session"""
