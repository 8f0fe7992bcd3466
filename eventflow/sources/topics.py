"""Reading topics.

A topic is stored as a Parquet table with the columns of a consumer record:
``partition``, ``offset``, a broker time stamp and the payload columns.  A
record is named by its (partition, offset), or (topic, partition, offset)
when one table holds several topics.  Delivery is at least once, so a record
may appear more than once as an exact copy; ``distinct_records`` keeps one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ("partition", "offset")
MULTI_TOPIC_RECORD_ID = ("topic", "partition", "offset")


def table_path(root: str, name: str) -> str:
    """Location of the Parquet table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def distinct_records(df: DataFrame, id_columns: Iterable[str] = RECORD_ID) -> DataFrame:
    """Keep one copy of each record.

    Copies of a record are exact, so any copy will do.  This is a single
    hash-partitioned aggregation on the record id, which spreads evenly
    whatever the skew of the message keys.  On a stream it keeps the seen ids
    as state; bound that state with a watermark when the source allows it.
    """
    return df.dropDuplicates(list(id_columns))


def topic(df: DataFrame, name: str) -> DataFrame:
    """Records of one topic of a multi-topic table (filter pushed to the scan)."""
    return df.where(F.col("topic") == F.lit(name))


def read_topic(spark: SparkSession, root: str, table: str, name: str | None = None,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Distinct records of a topic table, optionally one topic of a shared table.

    ``columns`` prunes the scan; the record id columns are always kept.
    """
    df = read_table(spark, root, table)
    id_columns = MULTI_TOPIC_RECORD_ID if name is not None else RECORD_ID
    if name is not None:
        df = topic(df, name)
    if columns is not None:
        keep = list(dict.fromkeys([*id_columns, *columns]))
        df = df.select(*keep)
    return distinct_records(df, id_columns)


def read_topic_stream(spark: SparkSession, folder: str, schema, *,
                      max_files_per_trigger: int | None = None,
                      path_glob: str = "*.parquet") -> DataFrame:
    """A topic folder of Parquet files as a stream, from the earliest file.

    The file source tracks which files it has delivered in the query's
    checkpoint, so a restarted query delivers only files it has not seen
    (the consumer-group behaviour of a broker source).
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", path_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def utf8_text(column: str | Column) -> Column:
    """Decode a binary payload as UTF-8; invalid bytes become U+FFFD."""
    col = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(col.cast("string"))
