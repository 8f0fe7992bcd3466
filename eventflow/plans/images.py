"""Uploaded images: sequential names and files named by the record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.aggregates import latest_by_key
from eventflow.operators.windows import running_sum
from eventflow.session import workspace
from eventflow.sinks.tables import safe_relative_name, write_named_files
from eventflow.sources.topics import read_table

ARRIVAL = ["received_at", "image_id"]


def _images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images")


def numbered(df: DataFrame, name: str = "n") -> DataFrame:
    """Rows numbered 1, 2, ... in (received_at, image_id) order.

    A running count over time buckets, so no single task holds all rows.
    """
    counted = running_sum(df.withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1)),
                          key="_all", time="received_at", order=["image_id"], value="_one",
                          total_name=name)
    return counted.drop("_all", "_one")


def sequence_file_name(n: str = "n") -> F.Column:
    """``thumbnail-<n>.jpg`` for the sequence number in column ``n``."""
    return F.format_string("thumbnail-%d.jpg", F.col(n))


def sequence_names(spark: SparkSession, root: str) -> DataFrame:
    """Every image named thumbnail-N.jpg, N counting from 1 in arrival order."""
    df = numbered(_images(spark, root).select("image_id", "received_at"))
    return df.select("image_id", "n", sequence_file_name().alias("file_name"))


def files_to_write(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per target file, the later upload winning; rejected rows with a reason)."""
    ok = safe_relative_name(F.col("file_name"))
    reason = (F.when(~ok, F.lit("file name leaves the output folder"))
              .when(F.col("content").isNull(), F.lit("content missing")))
    checked = images.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull())
    latest = latest_by_key(accepted, key="file_name", order=ARRIVAL, values=["content"])
    return latest.select("file_name", "content"), checked.where(F.col("reason").isNotNull())


def named_file_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each upload's bytes to its own file name under the output folder."""
    files, _ = files_to_write(_images(spark, root))
    folder = out or f"{workspace(spark, 'named-files')}/files"
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    return write_named_files(files, local)


# ------------------------------------------------ reference SQL (DuckDB)
SEQUENCE_NAMES_SQL = """
SELECT image_id, row_number() OVER (ORDER BY received_at, image_id) AS n,
       'thumbnail-' || row_number() OVER (ORDER BY received_at, image_id) || '.jpg' AS file_name
FROM images"""

NAMED_FILE_SINK_SQL = """
WITH a AS (SELECT * FROM images
           WHERE content IS NOT NULL AND file_name <> '' AND NOT starts_with(file_name, '/')
             AND NOT list_contains(string_split(file_name, '/'), '..') AND NOT contains(file_name, '\\'))
SELECT file_name, octet_length(arg_max(content, [epoch_us(received_at), image_id])) AS size,
       md5(arg_max(content, [epoch_us(received_at), image_id])) AS md5
FROM a GROUP BY file_name"""
