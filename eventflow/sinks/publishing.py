"""Output topics: results, rejects and dead letters that other consumers read.

An output is a set of records under ``<root>/<output>/batch=<id>``, split into one folder for
each destination topic if the records name theirs.  All outputs of a batch become visible
together (see ``eventflow.sinks.commits``).

Every record has a ``topic_partition`` and a ``topic_offset``.  Offsets count up from 0 within a topic
partition and go on where the last committed batch ended.  They follow from the records'
``order`` alone, so a batch that is replayed numbers its records as before.  The numbering is
spread out: records are written with their place in a chunk, and where each chunk starts
is added up from the sizes of the chunks and committed with them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.session import workspace
from eventflow.sinks.commits import last_committed, read_committed, write_batch

#: Source offsets, or shares of all keys, that are numbered together.
CHUNK_OFFSETS, KEY_CHUNKS = 1 << 16, 1 << 10
TARGET = ["topic", "topic_partition"]
# The column that names a topic's folder; a reader would take a name such as 007 for a number.
FOLDER = "_topic"


def _placed(records: DataFrame, order: Sequence[str], partition: Column | None, partitions: int) -> DataFrame:
    """``records`` with their topic partition and their place in a chunk of it; chunks ascend like the source offset, if there is one."""
    if order[-1].endswith("offset"):
        chunk = F.struct(*order[:-1], F.floor(F.col(order[-1]) / CHUNK_OFFSETS).alias("part"))
    else:
        chunk = F.struct(F.pmod(F.xxhash64(*order), F.lit(KEY_CHUNKS)).alias("part"))
    if partition is None:
        partition = F.col("partition") if "partition" in order else F.pmod(F.xxhash64(*order), F.lit(partitions))
    placed = records.withColumns({"topic_partition": F.coalesce(partition.cast("int"), F.lit(0)), "_chunk": chunk, FOLDER: F.col("topic")})
    # Sorted by folder first, the records need no second sort to be written.
    return placed.withColumn("_place", F.row_number().over(Window.partitionBy(FOLDER, "topic_partition", "_chunk").orderBy(*order)) - 1)


def _starts(written: DataFrame, before: DataFrame | None) -> DataFrame:
    """Where each chunk starts in its topic partition and, in rows without a chunk, where each topic partition ends."""
    sizes = written.groupBy(*TARGET, "_chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*TARGET).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*TARGET, "_chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    ends = sizes.select(*TARGET, "n")
    if before is not None:
        before = before.where("_chunk is null").select(*TARGET, F.col("start").alias("n"))
        starts = starts.join(before, TARGET, "left").select(*TARGET, "_chunk", (F.col("start") + F.coalesce("n", F.lit(0))).alias("start"))
        ends = ends.unionByName(before)
    ends = ends.groupBy(*TARGET).agg(F.sum("n").alias("start")).withColumn("_chunk", F.lit(None).cast(written.schema["_chunk"].dataType))
    return starts.unionByName(ends)


def publish(outputs: Mapping[str, DataFrame], root: str, batch_id: int = 0, *, order: Mapping[str, Sequence[str]] | Sequence[str] = ("partition", "offset"),
            partition: Column | None = None, partitions: int = 4, state: Mapping[str, DataFrame] | None = None) -> None:
    """Append a batch of records to the topics of each output and commit it.

    Records with a column ``topic`` go to the topic that it names, others, and those where it is null,
    to the one called like the output.  ``order`` must tell all records of an output apart.  If
    its last column is an offset, records keep their order within a source partition; else
    their order is arbitrary but fixed.  ``partition`` computes a record's partition; without
    it, records keep that of their source, or are dealt out by ``order`` if they have none.
    ``state`` holds what the writer needs to go on from this batch; it is committed with the records.
    """
    spark, root = next(iter(outputs.values())).sparkSession, root.rstrip("/")
    before, starts = last_committed(spark, root, before=batch_id), {}
    for name, records in outputs.items():
        own = list(order[name] if isinstance(order, Mapping) else order)
        topic = F.coalesce("topic", F.lit(name)) if "topic" in records.columns else F.lit(name)
        placed = _placed(records.withColumn("topic", topic), own, partition, partitions)
        write_batch({name: placed}, root, batch_id, split_by=FOLDER, commit=False)
        read = lambda folder, batch, schema: spark.read.schema(schema).parquet(f"{root}/{folder}/batch={batch}")
        found = _starts(read(name, batch_id, placed.schema), None)
        if before is not None:
            found = _starts(read(name, batch_id, placed.schema), read(f"{name}-starts", before, found.schema))
        starts[f"{name}-starts"] = found
    write_batch({**starts, **(state or {})}, root, batch_id)


def published(spark: SparkSession, root: str, output: str, topic: str | None = None, offsets: bool = True) -> DataFrame:
    """The committed records of an output, or of one of its topics; without ``offsets``, the column topic_offset is left out."""
    records = read_committed(spark, root, output, keep_batch=True)
    if topic is not None:
        records = records.where((F.col(FOLDER) == topic) & (F.col("topic") == topic))
    if offsets:
        # Records may have a column start of their own.
        starts = spark.read.parquet(f"{root.rstrip('/')}/{output}-starts").withColumnRenamed("start", "_start")
        records = records.join(starts, ["batch", *TARGET, "_chunk"]).withColumn("topic_offset", F.col("_start") + F.col("_place"))
    return records.drop("batch", "_start", "_chunk", "_place", FOLDER)


def through_topics(records: DataFrame, name: str, *, root: str | None = None, topic: Column | None = None, **options) -> DataFrame:
    """Publish ``records`` as one batch under ``root`` (a new shared folder if not given) and return what consumers of the topics read."""
    spark, columns = records.sparkSession, records.columns
    root = root or workspace(spark, name)
    publish({name: records if topic is None else records.withColumn("topic", topic)}, root, **options)
    return published(spark, root, name, offsets=False).select(*columns)
