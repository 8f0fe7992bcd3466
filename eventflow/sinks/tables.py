"""Row sinks: SQL tables and named files."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Insert every row into a SQL table over a database connection, without
    deduplication; the table is created when missing."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def append_table(df: DataFrame, table: str) -> None:
    """Insert every row into a table of the session catalog (created when missing)."""
    df.write.mode("append").saveAsTable(table)


def safe_relative_name(name: Column) -> Column:
    """True when ``name`` is a relative path that stays inside its folder."""
    parts = F.split(name, "/")
    return (name.isNotNull() & (name != F.lit("")) & ~name.startswith("/")
            & ~F.array_contains(parts, "..") & ~name.contains("\\"))


def write_named_files(df: DataFrame, folder: str, *, name: str = "file_name",
                      content: str = "content") -> DataFrame:
    """Write each row's bytes to ``folder/<name>``, replacing an existing file.

    Runs on the executors (``mapInPandas``), so ``folder`` must be storage
    every executor mounts.  Returns file_name, size and md5 of what was
    written, computed from the bytes each task wrote.
    """
    root = folder.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, sizes, sums = [], [], []
            for file_name, data in zip(batch[name], batch[content]):
                data = bytes(data)
                target = os.path.join(root, file_name)
                os.makedirs(os.path.dirname(target), exist_ok=True)
                with open(target, "wb") as fh:
                    fh.write(data)
                names.append(file_name)
                sizes.append(len(data))
                sums.append(hashlib.md5(data).hexdigest())
            yield pd.DataFrame({"file_name": names, "size": sizes, "md5": sums})

    return df.select(name, content).mapInPandas(write, "file_name string, size bigint, md5 string")
