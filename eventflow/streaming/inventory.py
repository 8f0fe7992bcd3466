"""The inventory fold as a stateful stream.

Updates apply in (partition, offset) order, whatever the order in which
partitions arrive.  So the state says for each product code and partition what the
partition's updates do to any count (replace it, or add to it), the amount, and
the last applied offset.  A partition delivers in offset order, so an update at or
below that offset is a copy and is skipped.  Readers combine a product's
partitions in order.  Each micro-batch publishes the effects it changed, the valid
updates and the quarantined ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventflow.plans.inventory import DECREMENT, REPLACE, update_error
from eventflow.sinks.topics import publish_batch
from eventflow.streaming.runner import run_available

OUTPUT_SCHEMA = ("kind string, product_code string, partition int, sets boolean, value bigint, offset bigint, "
                 "action string, delta int, reason string")
# One entry for each product.  ``counted``: whether any update was valid.
STATE_SCHEMA = "codes array<string>, sets array<boolean>, amounts array<long>, last_offsets array<long>, counted array<boolean>"
# Products are folded in so many groups at once.  A checkpoint keeps to the number that it was started with.
PRODUCT_GROUPS = 256


def effects(products: np.ndarray, sets: np.ndarray, values: np.ndarray, resets: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a partition's updates do to the count of their product, right after each of the given ones: whether they
    replace it, and the amount they then set or add.  The updates are sorted by product; ``sets`` and
    ``values`` say what it was for each one's product before them."""
    first = np.append(True, products[1:] != products[:-1])
    segment = np.cumsum(resets | first)
    running = pd.Series(amounts).groupby(segment).cumsum().to_numpy()
    replaced = pd.Series(resets).groupby(np.cumsum(first)).cummax().to_numpy()
    return sets | replaced, np.where(replaced, running, values + running).astype("int64")


def _fold(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["product_code", "offset"]).drop_duplicates(["product_code", "offset"])
    codes, *saved = state.get if state.exists else ([], [], [], [], [])
    known = pd.Index(codes, dtype=object)
    new = pd.Index(rows["product_code"].unique(), dtype=object).difference(known, sort=False)
    sets, values, last, counted = (np.array([*old, *[unseen] * len(new)], dtype=kind) for old, unseen, kind in
                                   zip(saved, (False, 0, -1, False), ("bool", "int64", "int64", "bool"), strict=True))
    known = known.append(new)
    rows["place"] = known.get_indexer(rows["product_code"])
    rows = rows[rows["offset"].to_numpy() > last[rows["place"]]]
    if rows.empty:
        return
    out = [rows[rows["reason"].notna()].assign(kind="reject")]
    good = rows[rows["reason"].isna()]
    if not good.empty:
        place, delta = good["place"].to_numpy(), good["delta"].to_numpy(dtype="int64")
        after = effects(place, sets[place], values[place], (good["action"] == REPLACE).to_numpy(), np.where(good["action"] == DECREMENT, -delta, delta))
        good = good.assign(kind="change", sets=after[0], value=after[1])
        latest = good.drop_duplicates("place", keep="last")
        sets[latest["place"]], values[latest["place"]], counted[latest["place"]] = latest["sets"], latest["value"], True
        out += [good, latest[["product_code", "sets", "value"]].assign(kind="effect")]
    ends = rows.drop_duplicates("place", keep="last")
    last[ends["place"]] = ends["offset"]
    state.update((known.tolist(), sets.tolist(), values.tolist(), last.tolist(), counted.tolist()))
    yield pd.concat([x for x in out if not x.empty], ignore_index=True).assign(partition=key[1]).reindex(
        columns=["kind", "product_code", "partition", "sets", "value", "offset", "action", "delta", "reason"])


def inventory_fold_stream(updates: DataFrame) -> DataFrame:
    """Per micro-batch of an update stream: the effect of each product and partition that changed
    (``kind='effect'``), the effect right after each valid update (``kind='change'``) and
    quarantined updates (``kind='reject'``).

    Most products have few updates in a micro-batch, so a call of the fold takes a group of products.
    """
    group = F.pmod(F.xxhash64("product_code"), F.lit(PRODUCT_GROUPS)).alias("product_group")
    checked = (updates.where(F.col("product_code").isNotNull())
               .select(group, "product_code", "partition", "offset", "action", "delta", update_error().alias("reason")))
    return checked.groupBy("product_group", "partition").applyInPandasWithState(
        _fold, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run_inventory_stream(spark: SparkSession, updates: DataFrame, out: str, checkpoint: str) -> None:
    """Process the available updates; publish effects, valid updates and
    quarantined updates, one folder per micro-batch."""
    outputs = {
        "effects": ("effect", ["product_code", "partition", "sets", "value"]),
        "changelog": ("change", ["product_code", "partition", "offset", "action", "delta", "sets", "value"]),
        "quarantine": ("reject", ["product_code", "partition", "offset", "action", "delta", "reason"]),
    }

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for folder, (kind, columns) in outputs.items():
            publish_batch(batch.where(F.col("kind") == kind).select(columns), f"{out}/{folder}", writer="inventory", batch_id=batch_id)
        batch.unpersist()

    run_available(inventory_fold_stream(updates), checkpoint=checkpoint, foreach_batch=publish,
                  output_mode="update")


def _published_effects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/effects").groupBy("product_code", "partition").agg(
        F.max_by(F.struct("sets", "value"), "batch").alias("effect")).select("product_code", "partition", "effect.*")


def _partition_counts(latest: DataFrame) -> DataFrame:
    """product_code, partition, count after it, and ``before``, the count that its updates start from."""
    # A product's partitions: at most as many rows as the topic has partitions.
    order = Window.partitionBy("product_code").orderBy("partition")
    latest = latest.withColumn("segment", F.sum(F.col("sets").cast("int")).over(order))
    inside = Window.partitionBy("product_code", "segment").orderBy("partition")
    counts = latest.withColumn("count", F.sum("value").over(inside))
    return counts.select("product_code", "partition", "count", F.coalesce(F.lag("count").over(order), F.lit(0)).alias("before"))


def published_changelog(spark: SparkSession, out: str) -> DataFrame:
    """Every valid update with the balance right after it."""
    changes = spark.read.parquet(f"{out}/changelog")
    before = _partition_counts(_published_effects(spark, out)).select("product_code", "partition", "before")
    count = F.col("value") + F.when(F.col("sets"), F.lit(0)).otherwise(F.col("before"))
    return changes.join(before, ["product_code", "partition"]).select("product_code", "partition", "offset", "action", "delta", count.alias("count"))


def published_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current count per product."""
    return _final(_published_effects(spark, out))


def _final(latest: DataFrame) -> DataFrame:
    return _partition_counts(latest).groupBy("product_code").agg(F.max_by("count", "partition").alias("count"))


def saved_counts(spark: SparkSession, checkpoint: str, requested: DataFrame) -> DataFrame:
    """product_code, found and count of each requested product, from the state that the stream has saved in ``checkpoint``.

    No output of the stream is needed.  A product that never had a valid update isn't found.
    """
    wanted = requested.select("product_code").where("product_code is not null").distinct()
    saved = spark.read.format("statestore").load(checkpoint).select("key.partition", "value.groupState.*")
    products = saved.select("partition", F.inline(F.arrays_zip("codes", "sets", "amounts", "counted")).alias("product_code", "sets", "value", "counted"))
    state = products.where("counted").drop("counted").join(wanted, "product_code", "left_semi")
    return (wanted.join(_final(state), "product_code", "left")
            .select("product_code", F.col("count").isNotNull().alias("found"), "count"))
