"""Running Structured Streaming queries to completion of the available input.

Jobs that consume a topic as a stream run with the ``availableNow`` trigger:
every file present when the query starts is processed, in as many
micro-batches as the source's rate limit asks for, and the query stops.  The
checkpoint records the files and state already processed, so the next run
of the same query resumes where this one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_available(stream: DataFrame, *, checkpoint: str, foreach_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process all available input of ``stream`` through ``foreach_batch`` and stop."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(foreach_batch).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()  # raises what the query failed with


def table_stream(spark: SparkSession, folder: str, table: str, *, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """A Parquet table of ``folder`` as a stream; new files are picked up by later runs.

    The table is one file ``<table>.parquet``, several that begin so, or folders of files with such names.
    """
    if schema is None:
        schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")
