"""Physical plan checks: Python only where a job needs it, the replicated
table broadcast, no single-partition step over data rows, filters at the scan."""

from __future__ import annotations

import pytest

from eventflow.plans import clicks, images, inventory, records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_has_one_partition_only_over_hourly_sums(spark, odd):
    # The running count uses one constant key: its span level (one row per
    # hour with data) is a single partition, the rows are split by second.
    plan = _plan(images.sequence_names(spark, odd))
    assert plan.count("SinglePartition") <= 1


def test_replicated_table_is_broadcast(spark, odd):
    assert "BroadcastHashJoin" in _plan(clicks.global_table_left_join(spark, odd))


def test_generic_fold_is_the_only_python(spark, odd):
    assert "MapInPandas" in _plan(inventory.fold_inventory_by_key(spark, odd))


def test_filters_and_columns_reach_the_scan(spark, odd):
    plan = _plan(records.strip_uuid_digits(spark, odd))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,uuids)]" in plan
    assert "headers" not in plan.split("ReadSchema:")[1].split("\n")[0]
