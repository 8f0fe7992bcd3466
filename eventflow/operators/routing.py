"""Routing: pick a destination, branch or partition per record.

A destination is a column, so one scan and one write serve every output;
writers partition the output folder by it (see ``eventflow.sinks``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """The name of the first rule whose predicate holds, else ``default``."""
    out = None
    for predicate, name in rules:
        out = F.when(predicate, F.lit(name)) if out is None else out.when(predicate, F.lit(name))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default)) if default is not None else out


def target_partition(partition_key: Column, partitions: int) -> Column:
    """Output partition ``abs(key - 1) mod partitions`` of a payload-length key."""
    return F.pmod(F.abs(partition_key - F.lit(1)), F.lit(partitions)).cast("int")
