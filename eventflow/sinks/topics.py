"""Publishing records to topic folders.

A topic folder holds Parquet files of records.  Each writer publishes one
micro-batch into its own ``writer=<name>/batch=<id>`` sub-folder, replacing it
when the batch is replayed, so several writers can share a topic and a
replay never duplicates records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def batch_path(folder: str, writer: str, batch_id: int) -> str:
    """Folder of one writer's micro-batch in a topic folder."""
    return f"{folder.rstrip('/')}/writer={writer}/batch={batch_id}"


def publish_batch(df: DataFrame, folder: str, *, writer: str, batch_id: int,
                  partition_by: Sequence[str] = ()) -> str:
    """Write one batch of records; a replay of the same batch id replaces it."""
    path = batch_path(folder, writer, batch_id)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def publish_partitioned(df: DataFrame, folder: str, *, partition_column: str, partitions: int) -> None:
    """Write records into ``partitions`` output partitions named by
    ``partition_column`` (one sub-folder each), so a consumer of one
    partition reads only its own files.  ``folder`` must not exist yet."""
    (df.repartition(partitions, partition_column)
       .write.mode("errorifexists").partitionBy(partition_column).parquet(folder))
