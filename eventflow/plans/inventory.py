"""Inventory counts from a topic of stock updates.

Per product code, valid updates apply in (partition, offset) order from 0:
``INC`` adds ``delta``, ``DEC`` subtracts it and ``REP`` replaces the count
with it.  An update with any other action, or without a delta, is invalid and
quarantined instead of applied.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.folds import ChunkSummary, fold_by_key, reset_fold, reset_fold_history, reset_step
from eventflow.sources.topics import distinct_records, read_table

# Valid update actions.
INCREMENT, DECREMENT, REPLACE = "INC", "DEC", "REP"
REJECT_ACTION = "unknown action"
REJECT_DELTA = "delta missing"


def updates(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Update records with a product code; copies removed unless ``distinct``
    is false (copies are exact, so filters may run before or after)."""
    df = read_table(spark, root, "inventory_updates") \
        .select("partition", "offset", "ts", "product_code", "action", "delta") \
        .where(F.col("product_code").isNotNull())
    return distinct_records(df) if distinct else df


def update_error():
    """Why an update is invalid; null for a valid one."""
    return (F.when(F.col("action").isNull() | ~F.col("action").isin(INCREMENT, DECREMENT, REPLACE),
                   F.lit(REJECT_ACTION))
            .when(F.col("delta").isNull(), F.lit(REJECT_DELTA)))


def with_effect(valid: DataFrame) -> DataFrame:
    """Adds ``_resets`` (a replacement) and ``_amount`` (signed delta)."""
    delta = F.col("delta").cast("bigint")
    return valid.withColumn("_resets", F.col("action") == F.lit(REPLACE)) \
        .withColumn("_amount", F.when(F.col("action") == F.lit(DECREMENT), -delta).otherwise(delta))


def split_updates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid updates, quarantined updates with a ``reason``)."""
    checked = df.withColumn("reason", update_error())
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def current_counts(valid: DataFrame, with_copies: bool = False) -> DataFrame:
    """product_code, count after its last valid update (``with_copies``: the
    input may still hold repeated copies of a record)."""
    return reset_fold(with_effect(valid), key="product_code", resets="_resets", amount="_amount",
                      copies_of=["partition", "offset"] if with_copies else None)


def inventory_count(spark: SparkSession, root: str) -> DataFrame:
    """Current stock count per product code."""
    valid, _ = split_updates(updates(spark, root, distinct=False))
    return current_counts(valid, with_copies=True)


def inventory_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The stock balance right after every valid update."""
    valid, _ = split_updates(updates(spark, root))
    history = reset_fold_history(with_effect(valid), key="product_code", resets="_resets", amount="_amount")
    return history.select("product_code", "partition", "offset", "action", "delta", "count")


def _effects(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    action = rows["action"].to_numpy()
    delta = rows["delta"].to_numpy(dtype="int64")
    return action == REPLACE, np.where(action == DECREMENT, -delta, delta)


def inventory_step(state: int, rows: pd.DataFrame) -> int:
    """The inventory update rule as a user fold over an ordered slice of rows."""
    return reset_step(state, *_effects(rows))


def chunk_effect(summary: dict, rows: pd.DataFrame) -> dict:
    """What a run of updates does to any count: whether it replaces the count
    (``sets``) and the amount it then sets or adds (``value``)."""
    resets, amounts = _effects(rows)
    return {"sets": bool(summary["sets"] or resets.any()),
            "value": reset_step(summary["value"], resets, amounts)}


def apply_effects(state: int, effects: pd.DataFrame) -> int:
    """Continue the count over chunk effects in order."""
    return reset_step(state, effects["sets"].to_numpy(dtype=bool), effects["value"].to_numpy(dtype="int64"))


INVENTORY_CHUNKS = ChunkSummary(init={"sets": False, "value": 0}, step=chunk_effect,
                                schema="sets boolean, value bigint")


def fold_inventory_by_key(spark: SparkSession, root: str, chunk_offsets: int | None = None) -> DataFrame:
    """The inventory count computed through the generic ordered fold, in two
    levels: chunks of each partition are summarized in parallel, then each
    product folds its chunk summaries, so a busy product is not one long task."""
    valid, _ = split_updates(updates(spark, root))
    extra = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    return fold_by_key(valid.select("product_code", "partition", "offset", "action", "delta"),
                       key="product_code", order=["partition", "offset"], init=0, step=apply_effects,
                       output_schema="product_code string, count bigint",
                       finish=lambda k, s: {"product_code": k, "count": s},
                       chunks=INVENTORY_CHUNKS, **extra)


# ------------------------------------------------ reference SQL (DuckDB)
_VALID = """
WITH u AS (SELECT DISTINCT "partition", "offset", product_code, action, delta FROM inventory_updates
           WHERE product_code IS NOT NULL AND action IN ('INC', 'DEC', 'REP') AND delta IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN action = 'REP' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY product_code ORDER BY "partition", "offset") AS seg FROM u),
h AS (SELECT *, sum(CASE WHEN action = 'DEC' THEN -delta ELSE delta END)
                  OVER (PARTITION BY product_code, seg ORDER BY "partition", "offset")::BIGINT AS count FROM s)
"""

INVENTORY_CHANGELOG_SQL = _VALID + 'SELECT product_code, "partition", "offset", action, delta, count FROM h'

INVENTORY_COUNT_SQL = _VALID + """
SELECT product_code, arg_max(count, ["partition", "offset"]) AS count FROM h GROUP BY product_code"""

INVENTORY_STATE_LOOKUP_SQL = f"""
SELECT p.product_code, c.count IS NOT NULL AS found, c.count
FROM (SELECT DISTINCT product_code FROM inventory_updates WHERE product_code IS NOT NULL) p LEFT JOIN ({INVENTORY_COUNT_SQL}) c USING (product_code)"""
