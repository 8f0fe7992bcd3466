"""Board snapshots: the event types of each board concatenated in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.aggregates import ordered_concat, top_k
from eventflow.sources.topics import read_table

# A board id that never occurs, looked up to show the not-found answer.
ABSENT_BOARD = "00000000-0000-0000-0000-000000000000"


def snapshots(events: DataFrame) -> DataFrame:
    """board_uuid, snapshot (types in (partition, offset) order), events."""
    kept = events.where(F.col("board_uuid").isNotNull() & F.col("event_type").isNotNull())
    return ordered_concat(kept, key="board_uuid", value="event_type")


def board_event_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot text of every board."""
    # Copies of a record are dropped inside the ordered concatenation.
    events = read_table(spark, root, "board_events").select("partition", "offset", "board_uuid", "event_type")
    return snapshots(events)


def lookup_snapshots(table: DataFrame, requested: DataFrame) -> DataFrame:
    """board_uuid, found, snapshot for each distinct requested id (``board_uuid``)."""
    ids = requested.select("board_uuid").distinct()
    hits = table.select("board_uuid", "snapshot")
    return (ids.join(hits, on="board_uuid", how="left")
            .select("board_uuid", F.col("snapshot").isNotNull().alias("found"), "snapshot"))


def board_snapshot_lookup(spark: SparkSession, root: str,
                          boards: Sequence[str] | None = None) -> DataFrame:
    """Snapshots of the requested boards; by default the three busiest boards
    (ties by id) and one id that does not exist."""
    table = board_event_snapshots(spark, root)
    if boards is None:
        busiest = top_k(table, k=3, order=[F.desc("events"), F.asc("board_uuid")]).select("board_uuid")
        requested = busiest.unionByName(spark.createDataFrame([(ABSENT_BOARD,)], "board_uuid string"))
    else:
        requested = spark.createDataFrame([(b,) for b in boards], "board_uuid string")
    return lookup_snapshots(table, requested)


# ------------------------------------------------ reference SQL (DuckDB)
_SNAPSHOTS = """
WITH e AS (SELECT DISTINCT "partition", "offset", board_uuid, event_type FROM board_events
           WHERE board_uuid IS NOT NULL AND event_type IS NOT NULL),
s AS (SELECT board_uuid, string_agg(event_type, '' ORDER BY "partition", "offset") AS snapshot,
             count(*)::BIGINT AS events FROM e GROUP BY board_uuid)
"""

BOARD_EVENT_SNAPSHOTS_SQL = _SNAPSHOTS + "SELECT board_uuid, snapshot, events FROM s"

BOARD_SNAPSHOT_LOOKUP_SQL = _SNAPSHOTS + f"""
, r AS ((SELECT board_uuid FROM s ORDER BY events DESC, board_uuid LIMIT 3)
        UNION SELECT '{ABSENT_BOARD}')
SELECT r.board_uuid, s.snapshot IS NOT NULL AS found, s.snapshot FROM r LEFT JOIN s USING (board_uuid)"""
